"""Chat conversations as training text, with the tokens that count towards the loss.

Each conversation is rendered as a whole and encoded once with character offsets.
The spans of its turns and of its tokens are both sorted, so binary search finds the
tokens of the assistant's words, and the mask never covers marks or other turns.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

from tessera.llm.text_udf import apply_to_texts

#: A turn is START role TURN text END; the three marks are single tokens.
START, TURN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
VOCABULARY = "byte_bpe_50k.json"
LEARNED_ROLES = frozenset({"assistant"})
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(TURN)}(.*?){re.escape(END)}", re.DOTALL)
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FORMATTED = pa.struct([("formatted", pa.string()), ("ids", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.bool_())), ("loss_spans", pa.list_(_SPAN))])
FORMATTED_TYPE = "formatted: string, ids: array<int>, loss_mask: array<boolean>, loss_spans: array<struct<start: bigint, end: bigint>>"


def escape(text: str) -> str:
    """The text without ``<|``, with which all marks begin: ``<``, any number of ``=`` and
    ``|`` get one more ``=``."""
    return re.sub(r"<(=*)\|", r"<=\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<=(=*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the character span of each turn's text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{TURN}", escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at = spans[-1][1] + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@cache
def _tokenizer(spec: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.add_special_tokens([START, TURN, END])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # a token's span keeps its leading blank
    return tokenizer


def _format(turns: list[dict], spec: str) -> dict:
    turns = [(t["role"] or "", t["text"] or "") for t in turns]
    text, spans = render(turns)
    encoded = _tokenizer(spec).encode(text, add_special_tokens=False)
    starts, ends = [s for s, _ in encoded.offsets], [e for _, e in encoded.offsets]
    mask, learned = [False] * len(starts), []
    for (role, _), (start, end) in zip(turns, spans):
        if role in LEARNED_ROLES and end > start:
            first, last = bisect_right(ends, start), bisect_left(starts, end)
            mask[first:last] = [True] * (last - first)
            learned.append({"start": starts[first], "end": ends[last - 1]})
    return {"formatted": text, "ids": encoded.ids, "loss_mask": mask, "loss_spans": learned}


def _formatted(turns: Column, spec: str) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for conversations in batches:
            yield pa.array((_format(c.as_py() or [], spec) for c in conversations), _FORMATTED, size=len(conversations))

    return apply_to_texts(run, FORMATTED_TYPE, turns)


def format_conversations(turns: DataFrame, folder: str | None = None, vocabulary: str = VOCABULARY) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` text, token ``ids``, the ``loss_mask``
    of each token and ``loss_spans``, the characters under it.

    ``turns`` has one row per turn (``conv_id``, ``turn``, ``role``, ``text``); repeated rows
    stay, and turns of equal number follow in order of role and text.  Null roles and
    texts are empty ones; a null ``conv_id`` is a conversation of its own.  A conversation
    is formatted as a whole, so it has to fit in one task.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], vocabulary), encoding="utf-8") as f:
        spec = f.read()
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return whole.select("conv_id", _formatted(F.col("turns"), spec).alias("f")).select("conv_id", "f.*")


def check_conversations(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: number and digest of the turns,
    length and digest of the text under the loss mask, and the formatted length."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(([{"role": r, "text": t} for r, t in read_turns(x.as_py() or "")] for x in texts), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), size=len(texts))

    turns = formatted.withColumn("turns", apply_to_texts(run, "array<struct<role: string, text: string>>", "formatted"))
    said = F.transform("loss_spans", lambda s: F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
    said = F.array_join(F.transform(said, lambda t: F.regexp_replace(t, r"<=(=*)\|", r"<$1|")), "")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(said).cast("long").alias("loss_chars"), F.sha2(said.cast("binary"), 256).alias("loss_sha256"), F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
