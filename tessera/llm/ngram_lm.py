"""Text probability under an interpolated modified Kneser-Ney n-gram model.

Words are counted first and numbered.  Then Spark counts the n-grams of the highest order,
and from each order's distinct n-grams those of the next lower one.  Every n-gram goes to
the bucket of its own hash, so a frequent word's n-grams spread over all buckets.  Hashes
are stored sorted, in one file of arrays for each bucket and order, and workers map these
files into memory to score texts.  The model holds every n-gram of the training texts, unpruned.

An n-gram takes about six bytes: the slot it lies in gives the first bits of its hash, the next
32 are stored, and a byte names its counts in a table of the bucket's most usual ones.

The shared folder has to be mounted under the same path on every machine, since
only a file can be mapped into memory.
"""

from __future__ import annotations

import json
import mmap
import os
import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_udf import apply_to_texts, mounted
from tessera.llm.words import SPACES, Words, mix, sums_between, word_blocks
from tessera.session import run_dir
from tessera.sources.tables import read_table

ORDER = 3
#: Bytes of training text for each bucket of the model; a bucket is counted in one task's memory.
BUCKET_BYTES = 12 << 20
#: Tokens whose n-grams a task adds up before it passes them on.
COUNTED_TOKENS = 800_000
#: Bytes of text that are scored at once.
SCORED_BYTES = 1 << 20
HELD_OUT_FOLD, FOLDS = 2, 7
_START, _END = np.uint64(0x6C62272E07BB0142), np.uint64(0x27D4EB2F165667C5)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SLOT = 8  #: hashes in a slot, on average
_RARE = 255  #: stands for counts that aren't in a bucket's table
_LOW = np.uint64(0xFFFFFFFF)
#: A mapped file needs no descriptor, so the number of open files doesn't grow with the model.
_UNTRACKED = {"trackfd": False} if sys.version_info >= (3, 13) else {}
_PACKED = "bucket int, size int, parts array<binary>"


@dataclass(frozen=True)
class Vocabulary:
    """The words of the training texts, in files under ``path``.  Frequent words have small numbers,
    which take less room; 0 stands before a text and ``distinct`` + 1 for every unknown word."""

    path: str
    buckets: int
    tokens: int  #: training tokens, an end after each text included
    distinct: int  #: different ones


@dataclass(frozen=True)
class Model:
    """A trained model's words, and for each order its discounts."""

    words: Vocabulary
    discounts: tuple[tuple[float, ...], ...]  #: taken from an n-gram's count of 1, 2, and 3 or more
    any_word: tuple[int, ...]  #: sum of the single words' counts, and how many are 1, 2, and 3 or more

    @property
    def order(self) -> int:
        return len(self.discounts)

    @property
    def buckets(self) -> int:
        return self.words.buckets

    @property
    def tokens(self) -> int:
        return self.words.tokens

    @property
    def distinct(self) -> int:
        return self.words.distinct


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    n = np.uint64(buckets)
    return ((hashes >> np.uint64(32)) * n + ((hashes & _LOW) * n >> np.uint64(32)) >> np.uint64(32)).astype(np.int64)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Tokens, and the first token of each text: every text has an end token."""
    cuts = words.cuts + np.arange(len(words) + 1)
    tokens = np.empty(cuts[-1], np.uint64)
    tokens[cuts[1:] - 1] = _END
    tokens[np.arange(len(words.hashes)) + words.text_of_word()] = words.hashes
    return tokens, cuts


def _grams(numbers: np.ndarray, cuts: np.ndarray, order: int) -> list[np.ndarray]:
    """Each token's number, after those of the ``order`` - 1 tokens before it in its text."""
    place = np.arange(len(numbers)) - np.repeat(cuts[:-1], np.diff(cuts))
    columns = [numbers]
    for back in range(1, order):
        earlier = np.zeros_like(numbers)
        earlier[back:] = numbers[:-back]
        earlier[place < back] = 0
        columns.insert(0, earlier)
    return columns


def _key(gram: list[np.ndarray]) -> np.ndarray:
    key = np.full(len(gram[0]), len(gram), np.uint64)
    for number in gram:
        key = mix(key * _FACTOR + number)
    return key


def _order(columns: list[np.ndarray]) -> np.ndarray:
    """Order of the rows by their columns, the first one first."""
    bits = [int(c.max()).bit_length() if len(c) else 0 for c in columns]
    if len(columns) > 1 and sum(bits) > 64:
        return np.lexsort(columns[::-1])
    joined = columns[0]
    for column, width in zip(columns[1:], bits[1:]):
        joined = joined << np.uint64(width) | column
    return np.argsort(joined)


def _sum_equal(gram: list[np.ndarray], values: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Sort rows and add up the ``values`` of those with equal n-grams."""
    order = _order(gram)
    gram = [g[order] for g in gram]
    if not len(order):
        return gram, values
    new = np.ones(len(order), bool)
    new[1:] = np.any([g[1:] != g[:-1] for g in gram], axis=0)
    starts = np.flatnonzero(new)
    return [g[starts] for g in gram], [np.add.reduceat(v[order], starts) for v in values]


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed, all lowest bytes first; sorted ones take little room."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes(), 1)


def _unpack(part: pa.Buffer, size: int) -> np.ndarray:
    out, parts = np.zeros((size, 8), np.uint8), zstandard.decompress(part)
    out[:, : len(parts) // size] = np.frombuffer(parts, np.uint8).reshape(-1, size).T
    return out.view("<u8")[:, 0]


def _packed(bucket: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """A row for each bucket, holding its part of each column; rows are sorted by the first column,
    of which the differences are kept."""
    order = np.argsort(bucket.astype(np.uint16) if len(bucket) and bucket.max() < 1 << 16 else bucket, kind="stable")
    columns = [c[order] for c in columns]
    present, starts = np.unique(bucket[order], return_index=True)
    ends = np.append(starts[1:], len(bucket))
    parts = [[_pack(np.diff(columns[0][a:b], prepend=columns[0].dtype.type(0))), *(_pack(c[a:b]) for c in columns[1:])] for a, b in zip(starts, ends)]
    return pa.RecordBatch.from_pydict({"bucket": pa.array(present, pa.int32()), "size": pa.array(ends - starts, pa.int32()), "parts": pa.array(parts, pa.list_(pa.binary()))})


def _unpacked(table: pa.Table) -> list[np.ndarray]:
    rows = [[_unpack(part.as_buffer(), size.as_py()) for part in parts] for size, parts in zip(table["size"], table["parts"])]
    return [np.concatenate([np.cumsum(c) for c in column] if at == 0 else column) for at, column in enumerate(zip(*rows))]


def _save(path: str, name: str, bucket: int, **arrays: np.ndarray) -> None:
    """Write arrays into one file, whose name appears only when it is complete, so a task may run again."""
    head, at = {}, 0
    for part, values in arrays.items():
        head[part] = values.dtype.str, values.shape, at
        at += -(-values.nbytes // 64) * 64
    head = json.dumps(head).encode()
    head = (len(head).to_bytes(8, "little") + head).ljust(-(-(len(head) + 8) // 64) * 64)
    target = f"{path}/{name}-{bucket}.arrays"
    with open(unfinished := f"{target}.{uuid.uuid4().hex}", "wb") as f:
        f.write(head)
        for values in arrays.values():
            f.write(np.ascontiguousarray(values).tobytes().ljust(-(-values.nbytes // 64) * 64, b"\0"))
    os.replace(unfinished, target)


@cache
def _mapped(path: str, name: str, bucket: int) -> dict[str, np.ndarray] | None:
    """The arrays of a file of the model, mapped into memory; None if no training text fell in the bucket."""
    file = f"{path}/{name}-{bucket}.arrays"
    if not os.path.exists(file):
        return None
    with open(file, "rb") as f:
        view = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ, **_UNTRACKED)
    size = 8 + int.from_bytes(view[:8], "little")
    first = -(-size // 64) * 64
    return {part: np.ndarray(shape, kind, view, first + at) for part, (kind, shape, at) in json.loads(view[8:size]).items()}


def _indexed(keys: np.ndarray, buckets: int, exact: bool = False) -> dict[str, np.ndarray]:
    """Arrays to find a bucket's sorted ``keys`` in: where each slot begins, and for each key its next
    32 bits, or, if ``exact``, all of them.  Two keys of a slot that share these are taken for one."""
    bits = max(1, (len(keys) // _SLOT).bit_length())
    place = keys * np.uint64(buckets)  # what is left of a key within its bucket, in the same order
    slots = np.searchsorted(place >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    return {"slots": slots.astype(np.uint32), "keys": place if exact else (place >> np.uint64(32 - bits)).astype(np.uint32)}


def _find(stored: dict[str, np.ndarray], keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``keys`` a bucket holds, and their places in it."""
    slots, own, place = stored["slots"], stored["keys"], keys * np.uint64(buckets)
    bits = len(slots).bit_length() - 1
    slot = (place >> np.uint64(64 - bits)).astype(np.int64)
    want = place if own.dtype == np.uint64 else (place >> np.uint64(32 - bits)).astype(np.uint32)
    low, end = slots[slot].astype(np.int64), slots[slot + 1].astype(np.int64)
    if not len(own):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    high = end
    for _ in range(int((end - low).max(initial=0)).bit_length()):
        middle = low + high >> 1
        after = (own[np.minimum(middle, len(own) - 1)] < want) & (low < high)
        low, high = np.where(after, middle + 1, low), np.where(after, high, middle)
    hit = np.flatnonzero((low < end) & (own[np.minimum(low, len(own) - 1)] == want))
    return hit, low[hit]


def _few(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype(np.int64)


def _discounts(few: list[int]) -> tuple[float, ...]:
    """Modified Kneser-Ney discounts from the numbers of counts 1 to 4.

    They stay above zero, so that unseen tokens keep a chance even if, say, every
    training text occurs twice.
    """
    if not few[0]:
        return 0.5, 1.0, 1.5
    y = few[0] / (few[0] + 2 * few[1])
    return tuple(min(max(k - (k + 1) * y * few[k] / few[k - 1], 0.1), float(k)) if few[k - 1] else 0.5 * k for k in (1, 2, 3))


def _found(path: str, name: str, buckets: int, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, dict[str, np.ndarray]]]:
    """For each bucket: its number, which ``keys`` it holds, their places in it, and its arrays."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(new)  # equal keys are looked up once
    times, keys = np.diff(first, append=len(keys)), keys[first]
    present, starts = np.unique(_bucket(keys, buckets), return_index=True)
    for bucket, start, end in zip(present.tolist(), starts, np.append(starts[1:], len(keys))):
        if (stored := _mapped(path, name, bucket)) is not None:
            hit, places = _find(stored, keys[start:end], buckets)
            n = times[start:end][hit]
            rows = np.repeat(first[start:end][hit] - np.cumsum(n) + n, n) + np.arange(n.sum())
            yield bucket, order[rows], np.repeat(places, n), stored


def _size(n: np.ndarray) -> np.ndarray:
    """Class of a count by its number of bits; larger counts come first."""
    return 63 - np.frexp(n.astype(np.float64))[1]


def _numbers(tokens: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Number of each token, and how often training met it."""
    numbers, n = np.full(len(tokens), words.distinct + 1, np.uint64), np.zeros(len(tokens), np.int64)
    first = _mapped(words.path, "first", 0)["number"]
    for bucket, at, places, stored in _found(words.path, "word", words.buckets, tokens):
        n[at] = stored["n"][places]
        numbers[at] = first[_size(n[at]), bucket] + stored["within"][places]
    numbers[tokens == _START] = 0
    return numbers, n


def _count_words(texts: DataFrame, path: str, buckets: int) -> Vocabulary:
    def summed(found: list[np.ndarray]) -> pa.RecordBatch:
        tokens = np.concatenate(found)
        (word,), (n,) = _sum_equal([tokens], [np.ones(len(tokens), np.int64)])
        return _packed(_bucket(word, buckets), [word, n])

    def count(table: pa.Table) -> pa.Table:
        at, (word, n) = table["bucket"][0].as_py(), _unpacked(table)
        (word,), (n,) = _sum_equal([word], [n.astype(np.int64)])
        sizes = np.bincount(_size(n), minlength=64)
        by_size, within = np.argsort(_size(n), kind="stable"), np.zeros(len(n), np.uint32)
        within[by_size] = np.arange(len(n)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        _save(path, "word", at, n=n, within=within, **_indexed(word, buckets, exact=True))
        return pa.table({"bucket": pa.array([at], pa.int32()), "sizes": pa.array([sizes], pa.list_(pa.int64())), "tokens": [int(n.sum())]})

    rows = texts.mapInArrow(lambda batches: map(summed, _portions(batches, lambda words: _tokens(words)[0])), _PACKED)
    found = rows.groupBy("bucket").applyInArrow(count, "bucket int, sizes array<bigint>, tokens bigint").collect()
    sizes = np.zeros((64, buckets), np.int64)
    for r in found:
        sizes[:, r.bucket] = r.sizes
    _save(path, "first", 0, number=1 + (np.cumsum(sizes) - sizes.ravel()).reshape(sizes.shape))
    return Vocabulary(path, buckets, sum(r.tokens for r in found), int(sizes.sum()))


def _portions(batches: Iterator[pa.RecordBatch], of: Callable[[Words], np.ndarray]) -> Iterator[list[np.ndarray]]:
    """What ``of`` gives for each block of texts, in lists of about COUNTED_TOKENS tokens."""
    found, size = [], 0
    for batch in batches:
        for words in word_blocks(batch.column(0), SPACES, True):
            found.append(of(words))
            size += found[-1].shape[-1]
            if size >= COUNTED_TOKENS:
                yield found
                found, size = [], 0
    if found:
        yield found


def _coded(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Rows of counts as a byte each, with the table of the most usual rows, and the other rows apart."""
    small = (counts < 256).all(axis=1)
    joined = np.zeros(len(counts), np.uint64)
    for column in counts.T:
        joined = joined << np.uint64(8) | np.minimum(column, 255).astype(np.uint64)
    names, first, n = np.unique(joined[small], return_index=True, return_counts=True)
    usual = np.sort(np.argsort(-n, kind="stable")[:_RARE])
    table = counts[small][first[usual]]
    code = np.searchsorted(names[usual], joined)
    known = small & (code < len(usual))
    known[known] = names[usual][code[known]] == joined[known]
    rare = np.flatnonzero(~known)
    return {"code": np.where(known, code, _RARE).astype(np.uint8), "table": table, "rare": rare, "rare_counts": counts[rare]}


def _spread(n: np.ndarray) -> list[np.ndarray]:
    """The count itself, and whether it is 1, 2, and 3 or more."""
    return [n, *((n == k).astype(np.int64) for k in (1, 2)), (n > 2).astype(np.int64)]


def _counter(path: str, buckets: int, order: int) -> Callable[[pa.Table], pa.Table]:
    """Function that stores a bucket's n-grams of ``order`` and gives its part of the next lower order.

    Below the highest order, an n-gram's count is the number of different tokens before it, or
    that of its occurrences if it begins a text.  With it stand the sum of the counts of the
    n-grams that continue it by a token, and how many of these are 1, 2, and 3 or more.
    """
    def count(table: pa.Table) -> pa.Table:
        at, columns = table["bucket"][0].as_py(), _unpacked(table)
        gram, counts = columns[:order], [c.astype(np.int64) for c in columns[order:]]
        del columns
        gram, counts = _sum_equal(gram, counts)
        n = counts[0]
        whole = gram[1] > 0 if order > 1 else np.ones(len(n), bool)  # others reach back beyond the text's start
        key = _key([g[whole] for g in gram])
        by_key = np.argsort(key)
        few = np.array([*_few(n[whole]), *(c[whole].sum() for c in _spread(n))])
        _save(path, f"gram{order}", at, few=few, **_indexed(key[by_key], buckets), **_coded(np.stack([c[whole][by_key] for c in counts], axis=1)))
        del key, by_key
        if order == 1:
            return table.slice(0, 0)
        none = np.zeros(len(n), np.int64)
        shorter = [np.concatenate([a, b[whole]]) for a, b in zip(gram[1:], gram[:-1])]
        values = [np.concatenate([a, b[whole]]) for a, b in zip([np.where(whole, 1, n), *[none] * 4], [none, *_spread(n)])]
        shorter, values = _sum_equal(shorter, values)
        return pa.Table.from_batches([_packed(_bucket(_key(shorter), buckets), [*shorter, *values])])

    return count


@contextmanager
def _shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove each job's shuffle files when it ends: they are larger than the texts."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def train(texts: DataFrame, text: str = "text", bucket_bytes: int = BUCKET_BYTES, order: int = ORDER) -> Model:
    """Count the n-grams of up to ``order`` tokens of all rows of ``texts`` and store the model in the shared folder."""
    spark = texts.sparkSession
    with _shuffle_files_removed(spark):
        return _train(spark, texts, text, bucket_bytes, order)


def _train(spark: SparkSession, texts: DataFrame, text: str, bucket_bytes: int, order: int) -> Model:
    texts = texts.select(F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // bucket_bytes))
    path = mounted(run_dir(spark, "ngram-model")) + "/arrays"
    os.makedirs(path)
    words = _count_words(texts, path, buckets)

    def numbered(block: Words) -> np.ndarray:
        tokens, cuts = _tokens(block)
        return np.stack(_grams(_numbers(tokens, words)[0], cuts, order))

    def summed(found: list[np.ndarray]) -> pa.RecordBatch:
        gram = list(np.concatenate(found, axis=1))
        gram, n = _sum_equal(gram, [np.ones(len(gram[0]), np.int64)])
        return _packed(_bucket(_key(gram), buckets), [*gram, *n])

    rows = texts.mapInArrow(lambda batches: map(summed, _portions(batches, numbered)), _PACKED)
    for k in range(order, 0, -1):
        rows = rows.groupBy("bucket").applyInArrow(_counter(path, buckets, k), _PACKED)
    rows.count()
    few = [sum((m["few"] for b in range(buckets) if (m := _mapped(path, f"gram{k}", b))), np.zeros(8, np.int64)).tolist() for k in range(1, order + 1)]
    return Model(words, tuple(_discounts(f[:4]) for f in few), tuple(few[0][4:]))


def _look_up(model: Model, gram: list[np.ndarray]) -> np.ndarray:
    """Stored counts of each n-gram, a row each; zeros for those not in the model."""
    out = np.zeros((len(gram[0]), 5), np.int64)
    for _, at, places, stored in _found(model.words.path, f"gram{len(gram)}", model.buckets, _key(gram)):
        code = stored["code"][places]
        counts = stored["table"][np.minimum(code, len(stored["table"]) - 1)] if len(stored["table"]) else np.zeros((len(code), stored["rare_counts"].shape[1]), np.int64)
        rare = np.flatnonzero(code == _RARE)
        counts[rare] = stored["rare_counts"][np.searchsorted(stored["rare"], places[rare])]
        out[at, : counts.shape[1]] = counts
    return out


def _chances(model: Model, n: list[np.ndarray], context: list[np.ndarray]) -> np.ndarray:
    """Probability of tokens.  For each order from one up, ``n`` has the n-gram's count, and
    ``context`` the counts of what continues the tokens before."""
    chance = np.full(len(n[0]), 1 / (model.distinct + 1))
    for discounts, count, (total, *few) in zip(model.discounts, n, context):
        taken, rest = np.array([0.0, *discounts]), sum(d * f for d, f in zip(discounts, few))
        chance = np.where(total > 0, (count - taken[np.minimum(count, 3)] + rest * chance) / np.maximum(total, 1), chance)
    return chance


def token_chances(tokens: np.ndarray, before: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each token after those before it, and how often training met the token.

    ``before`` has the token before each, or a row for each place before it, the nearest last.
    """
    numbers, n = _numbers(tokens, model.words)
    gram = [*(_numbers(b, model.words)[0] for b in np.atleast_2d(before)), numbers]
    orders = range(1, min(len(gram), model.order) + 1)
    context = [np.array(model.any_word)[:, None], *(_look_up(model, gram[-k:-1])[:, 1:].T for k in orders[1:])]
    return _chances(model, [_look_up(model, gram[-k:])[:, 0] for k in orders], context), n


def _score(words: Words, model: Model) -> dict[str, np.ndarray]:
    tokens, cuts = _tokens(words)
    numbers, n = _numbers(tokens, model.words)
    # With the start of each text as a token, what continues a token's n-gram stands one place before.
    starts = cuts[:-1] + np.arange(len(words))
    token = np.ones(len(tokens) + len(words), bool)
    token[starts] = False
    whole = np.zeros(len(token), np.uint64)
    whole[token] = numbers
    counts = [_look_up(model, _grams(whole, np.append(starts, len(whole)), k)) for k in range(1, model.order + 1)]
    places = np.flatnonzero(token)
    context = [np.array(model.any_word)[:, None], *(c[places - 1, 1:].T for c in counts[:-1])]
    chance = _chances(model, [c[places, 0] for c in counts], context)
    add = lambda values: np.add.reduceat(values, cuts[:-1])
    return {
        "n_tokens": np.diff(cuts), "n_known": sums_between(n > 0, cuts),
        "base_score": add(np.log10((n + 1) / (model.tokens + model.distinct + 1))), "score": add(np.log10(chance)),
    }


def log_probability(text: Column | str, model: Model) -> Column:
    """Struct of a text's ``n_tokens`` (an end token included), ``n_known`` (those met in training),
    ``base_score`` (log10 probability with add-one unigrams) and ``score`` (with the model).

    The perplexity is 10 to the power of -score / n_tokens.  A null text is an empty one.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [_score(w, model) for w in word_blocks(texts, SPACES, True, SCORED_BYTES)]
            kinds = {"n_tokens": np.int64, "n_known": np.int64, "base_score": np.float64, "score": np.float64}
            yield pa.StructArray.from_arrays([pa.array(np.concatenate([f[c] for f in found] or [np.zeros(0)]).astype(k)) for c, k in kinds.items()], names=list(kinds))

    return apply_to_texts(run, "n_tokens: bigint, n_known: bigint, base_score: double, score: double", text)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a model of those outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT_FOLD
    model = train(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), log_probability("text", model).alias("s"), F.lit(model.tokens).cast("long").alias("train_tokens")).select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known", "train_tokens", "s.base_score", "s.score"
    )
