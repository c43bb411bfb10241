import numpy as np

import corpus_pipeline
from tessera.llm import bpe


def test_encoded_documents_keep_their_columns_and_token_ids(spark):
    rows = [(1, "Two words", "en", "web"), (2, "", "de", "books"), (3, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    _, last = corpus_pipeline.STAGES[-1]
    out = last(spark, docs, "").orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, r.lang, r.source) for r in out] == rows
    encoder = bpe.WordBpe(bpe.read_vocabulary())
    assert [r.token_ids for r in out] == encoder.encode([t or "" for _, t, _, _ in rows])
    assert [r.n_tokens for r in out] == [len(np.frombuffer(r.token_ids, "<u4")) for r in out] and out[0].n_tokens > 0
    assert [r.n_chars for r in out] == [9, 0, None]


def test_the_whole_pipeline(spark, tmp_path):
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    passage = own("quiz", 20)
    rows = [(i, f"{own(i, 80)}\nshared line", "en", "web") for i in range(12)]
    rows += [(20, rows[3][1], "en", "web"), (21, "too short", "en", "web"), (22, None, None, None), (23, f"{own(23, 60)} {passage}", "en", "web")]
    kinds = "doc_id long, text string, lang string, source string"
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(rows, kinds).write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text) for r in out) == [(i, own(i, 80)) for i in range(12)]
    assert all(r.n_tokens > 80 and len(r.token_ids) == 4 * r.n_tokens for r in out)


def test_the_pipeline_without_documents(spark, tmp_path):
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
