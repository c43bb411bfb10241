"""Find stretches of text that repeat a sequence of words over and over.

A run with period q and at least four rounds matches itself at distance q over at least 3q
words.  So the word sequences of a fixed length k, the longest that every run of periods up
to k must repeat, are indexed, and each one's next occurrence in the same text gives a seed
on the diagonal of that distance.  As k is at least q, no seed of a run is hidden by a closer
occurrence.  Longer periods get longer sequences, each about three times the last, of which
only those whose beginning repeats are looked at.

Each seed is extended to the whole run.  A table of how far each diagonal has been covered
keeps the other seeds of a run from being extended again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_udf import apply_to_texts
from tessera.llm.words import SPACES, Words, covered, sequence_hashes, word_blocks

#: A run has at least so many words, and repeats its period at least so many times.
MIN_WORDS, MIN_ROUNDS = 6, 4
RUNS_TYPE = "runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string"


def _matching(words: np.ndarray, a: int, b: int, end: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on, before ``end``."""
    n, step = 0, 64
    while b + n < end:
        to = min(step, end - b - n)
        differ = np.flatnonzero(words[a + n : a + n + to] != words[b + n : b + n + to])
        if len(differ):
            return n + int(differ[0])
        n, step = n + to, step * 2
    return n


def _find_runs(words: Words) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period; starts count the words of the whole block."""
    of, found = words.text_of_word(), []
    size, shortest, places = MIN_WORDS - 1, 1, np.arange(len(of))
    while len(places):
        places = places[places + size <= len(of)]
        places = places[of[places] == of[places + size - 1]]
        keys = sequence_hashes(words.hashes, size, places) + of[places].astype(np.uint64)
        order = np.argsort(keys, kind="stable")
        same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        at, after = places[order[same]], places[order[same + 1]]
        near = (of[at] == of[after]) & (after - at >= shortest) & (after - at <= size)
        found.append(_extend(words, of, at[near], (after - at)[near]))
        repeated = np.zeros(len(places), bool)
        repeated[order[same]] = repeated[order[same + 1]] = True
        places, shortest = places[repeated], size + 1
        size = (MIN_ROUNDS - 1) * shortest
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _extend(words: Words, of: np.ndarray, starts: np.ndarray, lags: np.ndarray) -> np.ndarray:
    """The runs around seeds: each seed is a place whose following words recur ``lags`` later."""
    order = np.lexsort((starts, lags))
    starts, lags = starts[order], lags[order]
    # A seed right behind another one of its diagonal lies in the same run.
    first = np.ones(len(starts), bool)
    first[1:] = (lags[1:] != lags[:-1]) | (starts[1:] != starts[:-1] + 1)
    runs, reached = [], {}
    for start, lag in zip(starts[first].tolist(), lags[first].tolist()):
        if start < reached.get(lag, 0):
            continue
        # No run begins earlier: the place before would have been a seed too.
        length = lag + _matching(words.hashes, start, start + lag, int(words.cuts[of[start] + 1]))
        reached[lag] = start + length - lag
        if length >= max(MIN_WORDS, MIN_ROUNDS * lag):
            runs.append((start, length, lag))
    return np.array(runs, np.int64).reshape(-1, 3)


def _describe(words: Words) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Each text's runs (with the number of runs before each text), and its words without later rounds."""
    runs = _find_runs(words)
    start, length, period = runs.T
    keep = ~covered(start + period, length - period, len(words.hashes))
    cuts = np.searchsorted(start, words.cuts)
    texts = []
    for i in range(len(words)):
        own = words.data[words.bounds[i] : words.bounds[i + 1]].tobytes().split()
        texts.append(b" ".join(compress(own, keep[words.cuts[i] : words.cuts[i + 1]].tolist()) if cuts[i] < cuts[i + 1] else own))
    runs[:, 0] -= np.repeat(words.cuts[:-1], np.diff(cuts))
    return runs, cuts, texts


def _described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        runs, cuts, texts = [np.zeros((0, 3), np.int64)], [np.zeros(1, np.int64)], []
        for words in word_blocks(batch, SPACES):
            found, at, own = _describe(words)
            runs.append(found)
            cuts.append(at[1:] + cuts[-1][-1])
            texts += own
        items = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(runs).T], names=["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(cuts), pa.int32()), items)
        yield pa.StructArray.from_arrays([lists, pa.array(texts, pa.binary()).cast(pa.string())], names=["runs", "collapsed"])


def periodic_runs(text: Column | str) -> Column:
    """Struct of a text's ``runs`` and the text ``collapsed`` to one round of each.

    A run is a longest stretch of words that repeat with a smallest ``period``, at least
    MIN_ROUNDS times and over at least MIN_WORDS words; ``start`` is its first word, from 0.
    Runs come by start, then period, and may overlap.  ``collapsed`` has the words that no run
    repeats from its own beginning, joined by single blanks.  Words are runs without ASCII white
    space, compared with their case.  A null text is an empty one: no runs and no words.
    """
    return apply_to_texts(_described, RUNS_TYPE, text)


def summarize_runs(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """For every row of ``docs``: its id, the number of runs, the longest one (nulls if none) with
    the thousandths of its rounds, and digests of all runs and of the collapsed text."""
    found = docs.select(F.col(doc_id).alias("doc_id"), periodic_runs(text).alias("found")).select("doc_id", "found.*")
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, length, period = -F.col("best.start"), F.col("best.length"), -F.col("best.period")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
