"""Byte-pair encoding and decoding with a published vocabulary whose words end in a mark.

A word's parts and the merge ranks of neighbouring parts lie in two contiguous arrays.
The lowest rank is found by scanning, its boundary deleted, and the ranks on both
sides refreshed, until no pair can merge.  Words are short, so scanning beats a heap;
many words of one length are rows of one array and take each step together.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_udf import apply_to_texts
from tessera.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Distinct words and pieces after which a worker forgets those that it hasn't met lately.
REMEMBERED_WORDS = 200_000
#: Words up to this many bytes are merged many at a time.
_SHORT = 64
_NEVER = np.int32(2**31 - 1)


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if visible, else the next from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a vocabulary file of word-end byte-pair encoding."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids, self.mark = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in {**ids, **self.special}.items()}
        letters = _byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int32)
        self.final = np.array([ids[c + self.mark] for c in letters], np.int32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.fixed = {f" {t}": np.array([i], "<u4").tobytes() for t, i in self.special.items()}
        self.known: dict[str, bytes] = dict(self.fixed)
        self.earlier: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (right >= 0), self.ranks[at], _NEVER)

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Encode words of one length: row by row, parts and the ranks of neighbouring parts."""
        raw = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)
        parts = self.inner[raw]
        parts[:, -1] = self.final[raw[:, -1]]
        size = np.full(len(words), parts.shape[1])
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        out: list[bytes] = [b""] * len(words)
        rows = np.arange(len(words))
        while True:
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            lowest = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), _NEVER)
            done = lowest == _NEVER
            width, flat = parts.shape[1] * 4, parts[done].astype("<u4").tobytes()
            for at_row, (r, n) in enumerate(zip(rows[done].tolist(), size[done].tolist())):
                out[r] = flat[at_row * width : at_row * width + 4 * n]
            go = ~done
            if not go.any():
                return out
            rows, size, at, lowest = rows[go], size[go] - 1, at[go][:, None], lowest[go]
            # Delete the boundary behind `at`: everything after it moves one place to the left.
            columns = np.arange(parts.shape[1] - 1)
            parts = np.take_along_axis(parts[go], columns + (columns > at), 1)
            np.put_along_axis(parts, at, self.merged[lowest][:, None], 1)
            columns = np.arange(ranks.shape[1] - 1)
            padded = np.pad(ranks[go], ((0, 0), (0, 1)), constant_values=_NEVER)
            ranks = np.take_along_axis(padded, columns + (columns >= at), 1)
            # Refresh the ranks on both sides of the merged part.
            here, before, after = np.arange(len(rows)), at[:, 0] - 1, at[:, 0] + 1
            has = before >= 0
            ranks[here[has], before[has]] = self._rank(parts[here[has], before[has]], parts[here[has], before[has] + 1])
            has = after < size
            ranks[here[has], after[has] - 1] = self._rank(parts[here[has], after[has] - 1], parts[here[has], after[has]])

    def _merge_long(self, word: bytes) -> bytes:
        """Encode a long word: a boundary is deleted by linking its neighbours, and all
        places of the lowest rank are merged in one scan."""
        raw = np.frombuffer(word, np.uint8)
        parts = self.inner[raw]
        parts[-1] = self.final[raw[-1]]
        while len(parts) > 1:
            ranks = self._rank(parts[:-1], parts[1:])
            lowest = ranks.min()
            if lowest == _NEVER:
                break
            places = np.flatnonzero(ranks == lowest)
            # Of overlapping places (a run of one part) every other one merges, from the left.
            run = np.concatenate([[0], np.cumsum(np.diff(places) > 1)])
            first = places[np.concatenate([[True], np.diff(run) > 0])]
            places = places[(places - first[run]) % 2 == 0]
            parts[places] = self.merged[lowest]
            parts = np.delete(parts, places + 1)
        return parts.astype("<u4").tobytes()

    def _learn(self, pieces: set[str]) -> None:
        words = {p: self.words.findall(p) for p in pieces if not p.isalpha()}  # letters alone are one word
        self._learn_words(pieces.difference(words).union(*words.values()).difference(self.known))
        self.known.update({p: b"".join(map(self.known.__getitem__, w)) for p, w in words.items() if w != [p]})

    def _learn_words(self, words: set[str]) -> None:
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            raw = word.encode()
            by_length.setdefault(len(raw), []).append((word, raw))
        for length, group in by_length.items():
            for at in range(0, len(group), 4096):
                names, raws = zip(*group[at : at + 4096])
                self.known.update(zip(names, self._merge(list(raws)) if length <= _SHORT else map(self._merge_long, raws)))

    def split(self, text: str) -> list[str]:
        """The text in normal form, cut at blanks and line breaks, which no word crosses.
        A special token is a piece of its own, told apart by a leading blank."""
        out: list[str] = []
        for piece in self.specials.split(text) if "<|" in text else (text,):
            # Lower case letter by letter: sigma has no form of its own at a word's end.
            out += [f" {piece}"] if piece in self.special else normalize("NFC", piece).replace("\u03a3", "\u03c3").lower().replace("\n", " ").split(" ")
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        split = [self.split(t) for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.earlier, self.known = self.known, dict(self.fixed)
        new = set().union(*split).difference(self.known)
        again = new.intersection(self.earlier)
        self.known.update(zip(again, map(self.earlier.__getitem__, again)))
        self._learn(new - again)
        known = self.known.__getitem__
        return [b"".join(map(known, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """Token names joined by spaces, special tokens included."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def _load(vocabulary: str) -> WordBpe:
    """One encoder for each worker and vocabulary, with the words it remembers."""
    return WordBpe(vocabulary)


def _in_slices(texts: pa.Array, most_bytes: int = 2 << 20) -> Iterator[list]:
    """The array's values in lists of a few megabytes, whatever the length of each."""
    part, size = [], 0
    for value in texts:
        value = value.as_py()
        part.append(value)
        size += len(value or "")
        if size > most_bytes:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode(text: Column | str, vocabulary: str) -> Column:
    """Token ids of a text as binary little-endian unsigned 32-bit integers.

    ``vocabulary`` is the content of the vocabulary file.  A null text has no tokens.
    The names of special tokens inside a text become those tokens.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _load(vocabulary)
        for texts in batches:
            for part in _in_slices(texts):
                yield pa.array(bpe.encode([t or "" for t in part]), pa.binary())

    return apply_to_texts(run, "binary", text)


def decode(ids: Column | str, vocabulary: str) -> Column:
    """Text of binary token ids: the tokens' names joined by spaces (null: empty)."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _load(vocabulary)
        for rows in batches:
            for part in _in_slices(rows):
                yield pa.array([bpe.decode(ids or b"") for ids in part], pa.string())

    return apply_to_texts(run, "string", ids)


def round_trip(text: Column | str, vocabulary: str) -> Column:
    """Struct of a text's ``ids``, as ``encode`` gives them, and ``decoded``, as ``decode`` reads them."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _load(vocabulary)
        for texts in batches:
            for part in _in_slices(texts):
                ids = bpe.encode([t or "" for t in part])
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())], names=["ids", "decoded"])

    return apply_to_texts(run, "ids: binary, decoded: string", text)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file's content, read on the driver (a few megabytes); ``folder``
    defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and its decoded text."""
    return token_digests(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def token_digests(docs: DataFrame, text: str = "text", folder: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, and SHA-256 of a text's token ids and of the text decoded from them."""
    t = F.col("_tokens")
    return docs.select("doc_id", round_trip(text, read_vocabulary(folder)).alias("_tokens")).select(
        "doc_id", (F.octet_length(t.ids) / 4).cast("long").alias("n_tokens"), F.sha2(t.ids, 256).alias("ids_sha256"), F.sha2(t.decoded.cast("binary"), 256).alias("decoded_sha256")
    )
