import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


def _odd_texts():
    """Random mixes of characters that normal forms, case and word patterns treat differently."""
    draw = random.Random(1)
    letters = [*"aabbAB's'tΣσςİKß 's're    \x1c\x85\t\n12٣½²日本語éé😀👍🏽.,!?…​̀ǅŉ", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "the", "ing"]
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(3000)]
    return texts + ["a" * n for n in range(60, 140)] + ["ab" * n for n in range(30, 70)] + ["!" * 5000, "x" * 3001, "", " \n"]


def test_ids_and_text_equal_the_public_library(library):
    encoder, texts = bpe.WordBpe(bpe.read_vocabulary()), _odd_texts()
    for text, ids in zip(texts, encoder.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, repr(text[:80])
        assert encoder.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_forgetting_words_changes_nothing(library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 20)
    encoder, texts = bpe.WordBpe(bpe.read_vocabulary()), _odd_texts()[:300]
    for text in texts:
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_digests_of_odd_rows(spark, library):
    rows = [(1, "Hello, WORLD"), (1, "Hello, WORLD"), (None, None), (3, ""), (4, "word " * 60_000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, ids string")
    want = []
    for doc, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digest = lambda b: hashlib.sha256(b).hexdigest()
        want.append((doc, len(ids), digest(np.array(ids, "<u4").tobytes()), digest(library.decode(ids, skip_special_tokens=False).encode())))
    assert sorted(map(tuple, bpe.token_digests(docs).collect()), key=str) == sorted(want, key=str)
    assert bpe.token_digests(docs.limit(0)).count() == 0


def test_encode_and_decode_as_columns(spark):
    vocabulary = bpe.read_vocabulary()
    docs = spark.createDataFrame([("two words",), (None,)], "text string")
    ids = docs.withColumn("ids", bpe.encode("text", vocabulary))
    assert [r.t for r in ids.select(bpe.decode("ids", vocabulary).alias("t")).collect()] == ["two</w> words</w>", ""]
