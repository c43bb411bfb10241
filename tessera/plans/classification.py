"""Tree ensembles on labelled CSV data: class balance, sampling, splits and depth sweeps.

Examples are parsed in the JVM (see ``sources.labeled_csv``) and given to
``pyspark.ml`` as vectors with ``array_to_vector``.  Samples and splits come from
per-row hash uniforms, so they do not depend on partitioning, and one split is
reused for every model.  Each fitted model scores both splits in one pass and one
aggregation.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.random import uniform
from tessera.session import run_dir
from tessera.sources.labeled_csv import COLLISION, COVER, CsvLayout, parse
from tessera.sources.models import load_model, save_model
from tessera.sources.tables import read_table, write_table

SEED = 255
TRAIN_FRACTION = 0.7
SAMPLE_FRACTION = 0.1
SAMPLE_SALT = "sample"
SPLIT_SALT = "split"
GBT_ITERATIONS = 10
FOREST_TREES = 10
GBT_DEPTHS = (1, 3, 6, 10)
FOREST_DEPTHS = (1, 3, 6, 10, 15, 20)
# Models of a sweep trained at the same time.
PARALLEL_FITS = 4
# Cover type treated as the positive class: Lodgepole Pine.
POSITIVE_COVER = 2.0
COVER_STEP = 0.4
COLLISION_STEP = 0.6
# Depth of the forest that tells all cover types apart.
CONFUSION_DEPTH = 20
# Names of the forest cover types, by label.
COVER_NAMES = {
    1.0: "Spruce/Fir",
    2.0: "Lodgepole Pine",
    3.0: "Ponderosa Pine",
    4.0: "Cottonwood/Willow",
    5.0: "Aspen",
    6.0: "Douglas-fir",
    7.0: "Krummholz",
}
COLLISION_NAMES = {1.0: "signal", 0.0: "background"}


# DataFrame-level steps ------------------------------------------------------------

def class_distribution(examples: DataFrame, names: dict[float, str]) -> DataFrame:
    """Count, percentage and name per label; the total is summed over the small grouped result."""
    counts = examples.groupBy("label").agg(F.count(F.lit(1)).alias("cnt"))
    name_map = F.create_map(*[x for k, v in sorted(names.items()) for x in (F.lit(k), F.lit(v))])
    total = F.sum("cnt").over(Window.partitionBy(F.lit(1)))
    return counts.select(
        "label", F.try_element_at(name_map, F.col("label")).alias("name"), "cnt", (F.lit(100.0) * F.col("cnt") / total).alias("pct")
    )


def sample(examples: DataFrame, fraction: float, seed: int, salt: str = SAMPLE_SALT) -> DataFrame:
    """Keep each row independently with probability ``fraction``, by a hash of row_id."""
    return examples.filter(uniform(seed, salt, F.col("row_id")) < F.lit(fraction))


def with_split(examples: DataFrame, train_fraction: float, seed: int, salt: str = SPLIT_SALT) -> DataFrame:
    return examples.withColumn(
        "split", F.when(uniform(seed, salt, F.col("row_id")) < F.lit(train_fraction), "train").otherwise("test")
    )


def binarize(examples: DataFrame, positive: float) -> DataFrame:
    return examples.withColumn("label", F.when(F.col("label") == F.lit(positive), 1.0).otherwise(0.0))


def as_vectors(examples: DataFrame) -> DataFrame:
    return examples.withColumn("vec", array_to_vector("features"))


def gbt(depth: int, step: float, seed: int = SEED) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="vec", labelCol="label", maxIter=GBT_ITERATIONS, maxDepth=depth, stepSize=step,
        lossType="logistic", maxBins=32, seed=seed,
    )


def forest(depth: int, seed: int = SEED) -> RandomForestClassifier:
    """Each example's tree nodes stay cached while training: otherwise every pass sends all
    trees grown so far to every task and walks each example down from the root."""
    return RandomForestClassifier(
        featuresCol="vec", labelCol="label", numTrees=FOREST_TREES, maxDepth=depth, impurity="gini",
        featureSubsetStrategy="auto", maxBins=32, seed=seed, cacheNodeIds=True,
    )


def errors(scored: DataFrame) -> DataFrame:
    """(split, n, error) in one aggregation over both splits."""
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("label") != F.col("prediction")).cast("double")).alias("error")
    )


def _fit_grid(examples: DataFrame, step: float, seed: int, parallelism: int) -> list[tuple]:
    """(model, depth, split, n, error, seconds of training) of boosted trees and forests at each
    depth; up to ``parallelism`` models train at once over the same cached examples, the
    deepest first, so that the longest fit doesn't start when the others have ended."""
    data = as_vectors(examples).persist()
    try:
        train = data.filter(F.col("split") == "train")
        grid = [("gbt", d, gbt(d, step, seed)) for d in GBT_DEPTHS] + [("forest", d, forest(d, seed)) for d in FOREST_DEPTHS]

        def run(item):
            name, depth, estimator = item
            started = time.time()
            model = estimator.fit(train)
            seconds = time.time() - started
            return [(name, depth, r["split"], int(r["n"]), float(r["error"]), seconds) for r in errors(model.transform(data)).collect()]

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            fits = {item[:2]: pool.submit(run, item) for item in sorted(grid, key=lambda item: -item[1])}
            return [row for item in grid for row in fits[item[:2]].result()]
    finally:
        data.unpersist()


def sweep(
    spark: SparkSession, examples: DataFrame, step: float, seed: int = SEED, parallelism: int = PARALLEL_FITS, fraction: float = 1.0
) -> DataFrame:
    """Train and test error of boosted trees and forests at each depth, one split for all.

    ``fraction`` below 1 trains and tests on a reproducible sample of the examples.
    """
    used = examples if fraction >= 1 else sample(examples, fraction, seed)
    rows = [row[:5] for row in _fit_grid(used, step, seed, parallelism)]
    return spark.createDataFrame(rows, "model string, depth int, split string, n bigint, error double")


def training_times(examples: DataFrame, step: float, seed: int = SEED) -> list[tuple]:
    """(model, depth, seconds), each model trained with nothing else running."""
    data = _fit_grid(examples, step, seed, 1)
    return sorted({(name, depth, seconds) for name, depth, _, _, _, seconds in data})


def scores(model, examples: DataFrame) -> DataFrame:
    return model.transform(as_vectors(examples)).select("row_id", "split", "label", "prediction")


def confusion(scored: DataFrame) -> DataFrame:
    """How often each label got each prediction, by split."""
    return scored.groupBy("split", "label", "prediction").agg(F.count(F.lit(1)).alias("cnt"))


# Queries over a folder of tables ----------------------------------------------------

def _examples(spark: SparkSession, data_dir: str, table: str, layout: CsvLayout, job: str) -> DataFrame:
    """Parse a CSV table, write its quarantine and examples, and return the stored examples."""
    examples, quarantine = parse(read_table(spark, data_dir, table), layout)
    out = run_dir(spark, job)
    write_table(quarantine, f"{out}/quarantine")
    write_table(examples, f"{out}/examples")
    return spark.read.parquet(f"{out}/examples")


def _cover(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return _examples(spark, data_dir, "forest_cells", COVER, job)


def _collision(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return _examples(spark, data_dir, "collisions", COLLISION, job)


def _binary_cover(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return with_split(binarize(_cover(spark, data_dir, job), POSITIVE_COVER), TRAIN_FRACTION, SEED)


def cover_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cover(spark, data_dir, "cover_examples")


def collision_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _collision(spark, data_dir, "collision_examples")


def cover_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_distribution(parse(read_table(spark, data_dir, "forest_cells"), COVER)[0], COVER_NAMES)


def collision_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_distribution(parse(read_table(spark, data_dir, "collisions"), COLLISION)[0], COLLISION_NAMES)


def sample_examples(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SEED) -> DataFrame:
    return sample(parse(read_table(spark, data_dir, "forest_cells"), COVER)[0], fraction, seed)


def train_test_split(spark: SparkSession, data_dir: str, train_fraction: float = TRAIN_FRACTION, seed: int = SEED) -> DataFrame:
    return with_split(parse(read_table(spark, data_dir, "forest_cells"), COVER)[0], train_fraction, seed).select("row_id", "split")


def cover_tree_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweep(spark, _binary_cover(spark, data_dir, "cover_tree_sweep"), COVER_STEP)


def collision_tree_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = with_split(_collision(spark, data_dir, "collision_tree_sweep"), TRAIN_FRACTION, SEED)
    return sweep(spark, examples, COLLISION_STEP)


def tree_training_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds that each model of the two sweeps takes to train."""
    collisions = with_split(_collision(spark, data_dir, "tree_training_times"), TRAIN_FRACTION, SEED)
    runs = {"cover": (_binary_cover(spark, data_dir, "tree_training_times"), COVER_STEP), "collision": (collisions, COLLISION_STEP)}
    rows = [(name, *row) for name, (examples, step) in runs.items() for row in training_times(examples, step)]
    return spark.createDataFrame(rows, "examples string, model string, depth int, seconds double")


def boosted_tree_scores(spark: SparkSession, data_dir: str, depth: int = 6) -> DataFrame:
    examples = _binary_cover(spark, data_dir, "boosted_tree_scores")
    model = gbt(depth, COVER_STEP).fit(as_vectors(examples.filter(F.col("split") == "train")))
    return scores(model, examples)


def forest_scores(spark: SparkSession, data_dir: str, depth: int = 20) -> DataFrame:
    examples = _binary_cover(spark, data_dir, "forest_scores")
    model = forest(depth).fit(as_vectors(examples.filter(F.col("split") == "train")))
    return scores(model, examples)


def cover_type_confusion(spark: SparkSession, data_dir: str, depth: int = CONFUSION_DEPTH) -> DataFrame:
    """Predict every cell's cover type with one forest, write the predictions and count them against the actual types."""
    examples = with_split(_examples(spark, data_dir, "forest_cells", COVER, "cover_type_confusion"), TRAIN_FRACTION, SEED)
    model = forest(depth).fit(as_vectors(examples.filter(F.col("split") == "train")))
    path = run_dir(spark, "cover_types")
    write_table(scores(model, examples), path)
    return confusion(spark.read.parquet(path))


def tree_model_roundtrip(spark: SparkSession, data_dir: str, depth: int = 20) -> DataFrame:
    """Fit the forest, store it, reload it in a new session and score the test rows with both."""
    out = run_dir(spark, "tree_model_roundtrip")
    examples = _binary_cover(spark, data_dir, "tree_model_roundtrip")
    model = forest(depth).fit(as_vectors(examples.filter(F.col("split") == "train")))
    save_model(model, f"{out}/model")
    reloaded = load_model(spark.newSession(), f"{out}/model", "forest")
    reloaded.setPredictionCol("after").setRawPredictionCol("after_raw").setProbabilityCol("after_prob")
    test = as_vectors(examples.filter(F.col("split") == "test"))
    both = reloaded.transform(model.transform(test).withColumnRenamed("prediction", "before").drop("rawPrediction", "probability"))
    return both.select("row_id", "before", "after")


# The same results as DuckDB SQL over the CSV line tables ---------------------------------------

def _examples_sql(table: str, fields: int, label_at: int, labels: tuple[float, ...]) -> str:
    from tessera.sources.labeled_csv import FIELD_BODY

    label_list = ", ".join(repr(x) for x in labels)
    keep = [i for i in range(1, fields + 1) if i != label_at + 1]
    features = "[" + ", ".join(f"CAST(trim(f[{i}], ' \t') AS DOUBLE)" for i in keep) + "]"
    return f"""WITH split_lines AS (
  SELECT row_id, string_split(regexp_replace(line, '\\r\\z', ''), ',') AS f FROM {table}
),
valid AS (
  SELECT * FROM split_lines
  WHERE len(f) = {fields} AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '{FIELD_BODY}')))
    AND TRY_CAST(trim(f[{label_at + 1}], ' \t') AS DOUBLE) IN ({label_list})
),
examples AS (
  SELECT row_id, CAST(trim(f[{label_at + 1}], ' \t') AS DOUBLE) AS label, {features} AS features FROM valid
)"""


def _distribution_sql(base: str, names: dict[float, str]) -> str:
    cases = " ".join(f"WHEN label = {k!r} THEN '{v}'" for k, v in sorted(names.items()))
    return base + f"""
SELECT label, CASE {cases} END AS name, COUNT(*) AS cnt, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct FROM examples GROUP BY label"""


_COVER_BASE = _examples_sql("forest_cells", 55, 54, COVER.labels)
_COLLISION_BASE = _examples_sql("collisions", 29, 0, COLLISION.labels)
COVER_EXAMPLES_SQL = _COVER_BASE + "\nSELECT row_id, label, features FROM examples"
COLLISION_EXAMPLES_SQL = _COLLISION_BASE + "\nSELECT row_id, label, features FROM examples"
COVER_CLASS_DISTRIBUTION_SQL = _distribution_sql(_COVER_BASE, COVER_NAMES)
COLLISION_CLASS_DISTRIBUTION_SQL = _distribution_sql(_COLLISION_BASE, COLLISION_NAMES)


def _uniform(salt: str) -> str:
    from tessera.functions.random import uniform_sql

    return uniform_sql(SEED, salt, "row_id")


SAMPLE_EXAMPLES_SQL = _COVER_BASE + f"\nSELECT row_id, label, features FROM examples WHERE {_uniform(SAMPLE_SALT)} < {SAMPLE_FRACTION}"
TRAIN_TEST_SPLIT_SQL = _COVER_BASE + f"\nSELECT row_id, CASE WHEN {_uniform(SPLIT_SALT)} < {TRAIN_FRACTION} THEN 'train' ELSE 'test' END AS split FROM examples"
