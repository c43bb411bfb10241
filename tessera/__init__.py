"""tessera: batch text, series, clustering, regression and tree-ensemble jobs on Spark.

Every job is a function from DataFrames to DataFrames built with the DataFrame API,
so Catalyst plans the scans, shuffles and joins.  The ``plans`` modules hold the
whole jobs; ``sources``, ``functions`` and ``operators`` hold the pieces they are
made of, and ``streaming`` holds the incremental versions of the post jobs.
"""

__all__ = ["session"]
