"""Quality rules on how much of a text repeats itself.

Rolling hashes of several window lengths find the repeated word sequences of each
text; the rules measure the share of its characters that lie in them, and in
repeated lines, and reject texts above a share per window length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_udf import apply_to_texts
from tessera.llm.words import SPACES, Words, byte_mask, covered, sums_between, window_hashes, word_blocks
from tessera.sources.tables import read_table

#: Largest share of a text's word characters inside later copies of a sequence of so many words.
REPEATED_WINDOW_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's word characters inside lines equal to an earlier line.
REPEATED_LINE_SHARE = 0.20
MIN_WORDS = 50
MAX_REPEATED_WORDS_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SHARES = ("dup_line_share", "dup_window_excess")
QUALITY_TYPE = ", ".join([*(f"{c}: bigint" for c in _COUNTS), *(f"{c}: double" for c in _SHARES)])


def _repeats(keys: np.ndarray, later_only: bool = False) -> np.ndarray:
    """Positions of the keys found more than once; ``later_only`` leaves out each key's first."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64)
    slot = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    at = np.flatnonzero(twice[slot] == keys)
    if later_only:
        first = np.unique(slot[at], return_index=True)[1]
        at = np.delete(at, first)
    return at


def _measure(words: Words) -> dict[str, np.ndarray]:
    of = words.text_of_word()
    letters = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum((words.data & 0xC0) != 0x80, out=letters[1:])
    chars = letters[words.ends] - letters[words.starts]
    total = sums_between(chars, words.cuts)
    own = np.uint64(0x9E3779B97F4A7C15) * (of.astype(np.uint64) + np.uint64(1))

    def windows(n: int, later_only: bool) -> np.ndarray:
        whole = np.flatnonzero(of[: len(of) - n + 1] == of[n - 1 :]) if len(of) >= n else np.zeros(0, np.int64)
        keys = window_hashes(words.hashes, n)[whole] ^ own[whole]  # a text only repeats itself
        return covered(whole[_repeats(keys, later_only)], n, len(of))

    newlines = np.flatnonzero(words.data == 10)
    starts = np.sort(np.concatenate([words.bounds[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.bounds[1:], newlines]))
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    filled = np.flatnonzero(last > first)
    line_text = of[first[filled]]
    keys = words.hash_ranges(starts[filled], ends[filled]) ^ own[first[filled]]
    again = _repeats(keys, later_only=True)
    repeated = filled[again]
    until = np.concatenate([[0], np.cumsum(chars)])  # word characters before each word, as the shares are of these
    line_chars = np.bincount(line_text[again], until[last[repeated]] - until[first[repeated]], len(words))
    share = lambda part: part / np.maximum(total, 1)
    excess = np.full(len(words), -1.0)
    for n, most in REPEATED_WINDOW_SHARES.items():
        excess = np.maximum(excess, share(sums_between(chars * windows(n, True), words.cuts)) - most)
    return {
        "n_words": words.counts,
        "word_chars": total,
        "n_symbols": sums_between(byte_mask(SYMBOLS)[words.data], words.bounds),
        "n_dup_lines": np.bincount(line_text[again], minlength=len(words)),
        "n_repeat_words": sums_between(windows(3, False), words.cuts),
        "dup_line_share": share(line_chars),
        "dup_window_excess": excess,
    }


def _repetition(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        found = [_measure(words) for words in word_blocks(batch, SPACES)]
        names = [*_COUNTS, *_SHARES]
        kinds = [*[np.int64] * len(_COUNTS), *[np.float64] * len(_SHARES)]
        yield pa.StructArray.from_arrays(
            [pa.array(np.concatenate([f[c] for f in found] or [np.zeros(0)]).astype(k)) for c, k in zip(names, kinds)], names=names
        )


def repetition(text: Column | str) -> Column:
    """Struct of a text's word, symbol and repetition counts and its shares of repeated characters.

    Words are runs without ASCII white space, compared with their case.  A null text
    counts as an empty one: no words, all counts and shares zero.
    """
    return apply_to_texts(_repetition, QUALITY_TYPE, text)  # so that Spark evaluates it once a row


def judge(docs: DataFrame, text: str = "text", out: str = "quality") -> DataFrame:
    """Add struct ``out`` (replacing a column of that name): the figures of ``repetition``,
    ``base_failed`` (too short, or mostly repeated three-word sequences) and ``kept``
    (false too if any share of repeated characters is over its limit)."""
    q = F.col(out)
    failed = (q.n_words < MIN_WORDS) | (100 * q.n_repeat_words > MAX_REPEATED_WORDS_PERCENT * q.n_words)
    kept = ~failed & (q.dup_line_share <= REPEATED_LINE_SHARE) & (q.dup_window_excess <= 0)
    return docs.withColumn(out, repetition(text)).withColumn(out, q.withField("base_failed", failed).withField("kept", kept))


def drop_low_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes every rule, with their columns unchanged."""
    out = "_quality"
    while out in docs.columns:
        out += "_"
    return judge(docs, text, out).filter(F.col(out).kept).drop(out)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document."""
    judged = judge(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *(F.col(f"quality.{c}") for c in (*_COUNTS, "base_failed", "kept", *_SHARES)))
