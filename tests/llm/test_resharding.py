from itertools import product
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tessera.llm import resharding


def test_flows_cost_the_least():
    cost = [[1, 4, 2], [3, 1, 5], [2, 2, 9]]
    sizes, room = [2, 1, 2], [2, 2, 2]
    found = resharding.cheapest_flows(sizes, room, cost)
    units = [i for i, n in enumerate(sizes) for _ in range(n)]
    options = [to for to in product(range(3), repeat=5) if all(to.count(j) <= room[j] for j in range(3))]
    least = min(sum(cost[i][j] for i, j in zip(units, to)) for to in options)
    assert sum(cost[i][j] * n for (i, j), n in found.items()) == least
    assert [sum(n for (i, _), n in found.items() if i == k) for k in range(3)] == sizes


def test_sizes_become_even_and_slots_have_no_gap(spark, tmp_path):
    rows = [(i, "copy " * 40 if i % 3 == 0 else f"text {i} " * (i % 60)) for i in range(3000)] + [(None, None), (None, "x"), (1, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", resharding.stored_bytes("text")).withColumn("old", F.pmod(F.crc32(F.coalesce("text", F.lit("")).cast("binary")), F.lit(8)).cast("int"))
    out = resharding.number_slots(resharding.reshard(docs, F.col("old"), F.col("size"), [F.col("doc_id"), F.col("text")], 8)).collect()
    assert Counter((r.doc_id, r.text) for r in out) == Counter(rows)
    sizes, slots = Counter(), defaultdict(list)
    for r in out:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(sizes) == 8 and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    new = spark.createDataFrame([(1, 0, 0), (2, 1, 2), (3, 3, 3)], "doc_id long, old int, shard int")
    assert resharding.rewrite_shards(new, f"{tmp_path}/out", "old") == [1, 2]
    assert [r.doc_id for r in spark.read.parquet(f"{tmp_path}/out").collect()] == [2]
    assert resharding.number_slots(resharding.reshard(docs.limit(0), F.col("old"), F.col("size"), [F.col("doc_id")], 8)).count() == 0


def test_changed_shards_are_written_with_their_texts(spark, tmp_path):
    rows = [(i, "copy " * 40 if i % 3 == 0 else f"text {i} " * (i % 60), "en") for i in range(2000)] + [(2000, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    out, _ = resharding.reshard_documents(docs, f"{tmp_path}/out", 8)
    assert Counter((r.doc_id, r.text, r.lang) for r in out.collect()) == Counter(rows)
    written = spark.read.parquet(f"{tmp_path}/out")
    shards = {r.shard for r in written.select("shard").distinct().collect()}
    texts = {d: t for d, t, _ in rows}
    assert shards and all(r.text == texts[r.doc_id] for r in written.collect())
    assert written.count() == out.filter(F.col("shard").isin(shards)).count()


def test_the_documents_own_columns_stay(spark, tmp_path):
    rows = [(i, "copy " * 40 if i % 3 == 0 else f"text {i}", -i, f"s{i}", i + 7, i + 8, i + 9) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long, shard string, old_shard long, _task long, text_crc32 long")
    out, shard = resharding.reshard_documents(docs, f"{tmp_path}/out", 4)
    assert shard == "shard_" and out.columns == [*docs.columns, shard]
    assert sorted(tuple(r)[:-1] for r in out.collect()) == rows
    assert {tuple(r)[:-1] for r in spark.read.parquet(f"{tmp_path}/out").collect()} <= set(rows)
    slots = resharding.number_slots(out, shard)
    assert sorted(tuple(r)[:7] for r in slots.select(*docs.columns).collect()) == rows


def test_the_job_writes_shard_files(spark, tmp_path, monkeypatch):
    rows = [(i, "copy " * 40 if i % 3 == 0 else f"text {i} " * (i % 60)) for i in range(500)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(resharding, "run_dir", lambda _, job: f"{tmp_path}/{job}")
    found = {r.doc_id: r for r in resharding.document_shards(spark, str(tmp_path)).collect()}
    written = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert len(found) == 500 and written
    assert all(r.text == rows[r.doc_id][1] and r.shard == found[r.doc_id].shard for r in written)
