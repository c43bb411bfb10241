"""Find and remove passages of evaluation benchmarks in training texts.

Each block of training texts gets an FM-index over its words; all test phrases are
searched in it backwards, their occurrences located, and overlapping ones merged
into spans to remove.  Only words of the phrases get symbols: a run of such words is
a piece of the indexed text, and a run shorter than the shortest phrase is left out,
since no phrase can occur in it.
"""

from __future__ import annotations

import os
import pickle
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.fm_index import FMIndex
from tessera.llm.text_udf import apply_to_texts, mounted
from tessera.llm.words import LETTERS_AND_DIGITS, Words, covered, sums_between, word_blocks
from tessera.session import run_dir
from tessera.sources.tables import read_table

WINDOW_WORDS = 13
#: Benchmark text that a worker searches for at a time.
PHRASE_BYTES = 8 << 20
#: Training text under one index.
INDEX_BYTES = 2 << 20
MIN_SHARE_OF_WORDS = 20  # contaminated from one hit word in twenty

SEPARATORS = bytes(b for b in range(256) if b not in LETTERS_AND_DIGITS)
FOUND_TYPE = "n_words: bigint, n_hit: bigint, spans: array<struct<first: bigint, last: bigint, start: bigint, end: bigint>>, items: array<string>"
_SPAN = pa.struct([(c, pa.int64()) for c in ("first", "last", "start", "end")])
_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])


class Phrases:
    """The distinct windows of a block of benchmark items, as rows of symbols."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        ids, texts = [i for i, _ in items], pa.array([t for _, t in items], pa.string())
        words = [w.hashes[a:b] for w in word_blocks(texts, SEPARATORS, True) for a, b in zip(w.cuts[:-1], w.cuts[1:])]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, hashes in zip(ids, words):
            symbols = (np.searchsorted(self.vocabulary, hashes) + 1).tolist()
            for at in range(max(1, len(symbols) - window + 1) if symbols else 0):
                owners.setdefault(tuple(symbols[at : at + window]), set()).update([item] if item is not None else [])
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.rows = np.zeros((len(owners), window), np.int64)
        for row, phrase in zip(self.rows, owners):
            row[window - len(phrase) :] = phrase
        self.owners = [sorted(o) for o in owners.values()]
        self.shortest = int(self.lengths.min()) if owners else 0


def _occurrences(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(first word, phrase) of every occurrence in a block of texts."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not phrases.shortest or not len(words.hashes):
        return none
    slot = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[slot] == words.hashes
    edge = known.copy()
    starts_text = np.zeros(len(known) + 1, bool)
    starts_text[words.cuts] = True
    edge[1:] = known[1:] & (~known[:-1] | starts_text[1:-1])
    starts = np.flatnonzero(edge)
    stops = np.flatnonzero(known & np.append(~known[1:] | starts_text[1:-1], True)) + 1
    long = stops - starts >= phrases.shortest
    starts, sizes = starts[long], (stops - starts)[long]
    if not len(starts):
        return none
    # each piece's words followed by a zero, and the word that each position stands for
    offsets = np.cumsum(sizes + 1) - (sizes + 1)
    at = np.arange(int((sizes + 1).sum())) + np.repeat(starts - offsets, sizes + 1)
    text = slot[np.minimum(at, len(slot) - 1)] + 1
    text[offsets + sizes] = 0
    index = FMIndex(text, len(phrases.vocabulary))
    low, high = index.search(phrases.rows, phrases.lengths)
    times = high - low
    phrase = np.repeat(np.arange(len(times)), times)
    rows = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
    return at[index.locate(rows)], phrase


def _search(path: str, blocks: list[int], window: int) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def block(words: Words, before: list[dict | None], phrases: Phrases) -> list[dict]:
        first, phrase = _occurrences(words, phrases)
        hit = covered(first, phrases.lengths[phrase], len(words.hashes))
        items: list[set[str]] = [set((b or {}).get("items") or ()) for b in before]
        text = np.searchsorted(words.cuts, first, "right") - 1
        for t, p in np.unique(np.stack([text, phrase]), axis=1).T.tolist():
            items[t].update(phrases.owners[p])
        for t, b in enumerate(before):
            for s in (b or {}).get("spans") or ():
                hit[words.cuts[t] + s["first"] : words.cuts[t] + s["last"]] = True
        counts = sums_between(hit, words.cuts)
        out = [{"n_words": n, "n_hit": h, "spans": [], "items": sorted(i)} for n, h, i in zip(words.counts.tolist(), counts.tolist(), items)]
        for t in np.flatnonzero(counts).tolist():
            a, b = words.cuts[t], words.cuts[t + 1]
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b].astype(np.int8), [0]])))
            letters = np.concatenate([[0], np.cumsum((words.data[words.bounds[t] : words.bounds[t + 1]] & 0xC0) != 0x80)])
            for first_word, last_word in edges.reshape(-1, 2).tolist():
                start, end = words.starts[a + first_word] - words.bounds[t], words.ends[a + last_word - 1] - words.bounds[t]
                out[t]["spans"].append({"first": first_word, "last": last_word, "start": int(letters[start]), "end": int(letters[end])})
        return out

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found: list[dict | None] = [None] * len(texts)
            for phrases in (_stored_phrases(path, n) for n in blocks) if blocks else [Phrases([], window)]:
                before, found = found, []
                for words in word_blocks(texts, SEPARATORS, True, INDEX_BYTES):
                    found += block(words, before[len(found) : len(found) + len(words)], phrases)
            yield pa.array(found, _FOUND)

    return run


@lru_cache(maxsize=1)
def _stored_phrases(path: str, block: int) -> Phrases:
    with open(f"{path}/{block}", "rb") as file:
        return pickle.load(file)


def _store_phrases(items: DataFrame, path: str, window: int, most_bytes: int) -> list[int]:
    """Write the phrases of ``items`` (item, text) to one file for each ``most_bytes`` of text, and return the files' numbers."""

    def store(rows: pa.Table) -> pa.Table:
        block = rows["block"][0].as_py()
        os.makedirs(path, exist_ok=True)
        unfinished = f"{path}/{block}-{uuid.uuid4().hex}"
        with open(unfinished, "wb") as file:
            pickle.dump(Phrases(list(zip(rows["item"].to_pylist(), rows["text"].to_pylist())), window), file)
        os.replace(unfinished, f"{path}/{block}")  # a repeated task writes the same phrases
        return pa.table({"block": [block]})

    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("item", "text"), F.lit(size // most_bytes + 1))
    stored = items.distinct().withColumn("block", block).groupBy("block").applyInArrow(store, "block: bigint")
    return sorted(r["block"] for r in stored.collect())


def find_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW_WORDS, out: str = "found", phrase_bytes: int = PHRASE_BYTES,
) -> DataFrame:
    """Add struct ``out`` (replacing a column of that name) with what ``docs`` hold of ``items``.

    Words are runs of ASCII letters, digits and non-ASCII characters, without regard to
    the case of A-Z.  A phrase is any ``window`` consecutive words of an item, or all
    words of a shorter one.  ``n_hit`` counts the words inside any occurrence, ``spans``
    holds the merged occurrences (``first`` to ``last`` word, ``start`` to ``end``
    character), ``items`` the ids of the items found, as sorted strings.  A null text has
    no words; an item whose id is null marks words but isn't listed.

    Tasks write the phrases to the shared folder, in blocks of about ``phrase_bytes`` of
    benchmark text.  Workers search each batch of documents for one block after another, so
    they hold one at a time; the documents are read once, without a shuffle.
    """
    path = f"{mounted(run_dir(docs.sparkSession, 'benchmark'))}/phrases"
    blocks = _store_phrases(items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")), path, window, phrase_bytes)
    return docs.withColumn(out, apply_to_texts(_search(path, blocks, window), FOUND_TYPE, F.col(text)))


def is_contaminated(found: Column) -> Column:
    """True from one hit word in twenty."""
    return (found.n_hit > 0) & (MIN_SHARE_OF_WORDS * found.n_hit >= found.n_words)


def without_spans(text: Column, found: Column) -> Column:
    """The text without the spans found in it."""
    ends = F.concat(F.array(F.lit(0).cast("long")), found.spans.end)
    starts = F.concat(found.spans.start, F.array(F.length(text).cast("long")))
    pieces = F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")), lambda s: F.substring(text, (s["a"] + 1).cast("int"), (s["b"] - s["a"]).cast("int")))
    return F.when(F.size(found.spans) > 0, F.array_join(pieces, "")).otherwise(text)


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows that hold no larger part of any benchmark, without the passages found in their texts."""
    out = "_found"
    while out in docs.columns:
        out += "_"
    clean = find_passages(docs, items, text, out=out).filter(~is_contaminated(F.col(out)))
    return clean.withColumn(text, without_spans(F.col(text), F.col(out))).drop(out)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    f = F.col("found")
    return find_passages(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id", f.n_words.alias("n_words"), f.n_hit.alias("n_hit"), F.size(f["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(f["items"], ",").cast("binary"), 256).alias("items_sha256"), is_contaminated(f).alias("contaminated"), f.spans.alias("spans"),
    )
