"""Column expressions for sentences, words and n-grams.

All of them are built-in Spark expressions, so they run in the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sentence ends at a period followed by one space.
SENTENCE_BREAK = r"\. "
# Words are runs of lower-case ASCII letters and digits; everything else separates.
WORD = r"[a-z0-9]+"
# Phrase lengths counted by the phrase job.
ORDERS = (1, 2, 3, 4, 5)


def split_sentences(text: Column) -> Column:
    """The non-empty pieces of ``text`` between sentence breaks, in order."""
    return F.filter(F.split(text, SENTENCE_BREAK, -1), lambda s: s != F.lit(""))


def normalize_words(sentence: Column, word_pattern: str = WORD) -> Column:
    """Lower-case ``sentence`` and return its words in order."""
    return F.regexp_extract_all(F.lower(sentence), F.lit(word_pattern), 0)


def ngrams(words: Column, orders: tuple[int, ...] = ORDERS, carried: Column | None = None) -> Column:
    """Every run of n consecutive words for each n in ``orders``.

    Returns ``array<struct<n int, ngram string>>``; overlapping runs all appear and
    a sentence shorter than n gives none of order n.  Runs within the first ``carried``
    words, if given, are left out; there must be more words than these.
    """
    lengths = F.filter(F.array(*[F.lit(n) for n in orders]), lambda n: n <= F.size(words))
    first = lambda n: F.lit(1) if carried is None else F.greatest(F.lit(1), carried - n + 2)
    return F.flatten(
        F.transform(
            lengths,
            lambda n: F.transform(
                F.sequence(first(n), F.size(words) - n + 1),
                lambda i: F.struct(n.cast("int").alias("n"), F.array_join(F.slice(words, i, n), " ").alias("ngram")),
            ),
        )
    )
