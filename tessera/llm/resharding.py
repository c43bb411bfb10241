"""Move the fewest bytes between shards so that their sizes fit new capacities.

The documents of each old shard fall into small blocks.  From the shards' sizes and
the new capacities a minimum-cost flow decides how many bytes go from which shard to
which; whole blocks then make up each transfer.  The driver only sees block sizes, a
fixed number per shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.columns import fresh
from tessera.session import run_dir
from tessera.sources.tables import read_table

SHARDS = 16
BLOCKS_PER_SHARD = 1024


def cheapest_flows(sizes: Sequence[int], capacities: Sequence[int], cost: Sequence[Sequence[int]] | None = None) -> dict[tuple[int, int], int]:
    """Bytes from old shard to new shard at the least total ``cost`` (per byte; by default
    0 to stay and 1 to move).  ``capacities`` must hold all ``sizes``.

    Sends bytes along the cheapest open path until all are placed; a path may take back
    an earlier transfer.  Potentials keep all path costs at zero or above.
    """
    n, m = len(sizes), len(capacities)
    cost = cost or [[int(i != j) for j in range(m)] for i in range(n)]
    supply, room = list(sizes), list(capacities)
    if sum(supply) > sum(room):
        raise ValueError("the new shards can't hold all bytes")
    flow: dict[tuple[int, int], int] = {}
    potential = [0] * (n + m)
    while any(supply):
        start = next(i for i in range(n) if supply[i])
        distance, before = {start: 0}, {}
        heap, done = [(0, start)], set()
        while heap:
            d, at = heapq.heappop(heap)
            if at in done:
                continue
            done.add(at)
            arcs = [(n + j, cost[at][j]) for j in range(m)] if at < n else [(i, -cost[i][at - n]) for i in range(n) if flow.get((i, at - n))]
            for to, c in arcs:
                new = d + c + potential[at] - potential[to]
                if new < distance.get(to, new + 1):
                    distance[to], before[to] = new, at
                    heapq.heappush(heap, (new, to))
        end = min((n + j for j in range(m) if room[j]), key=lambda x: distance[x] + potential[x])
        furthest = distance[end]
        for x in range(n + m):
            potential[x] += min(distance.get(x, furthest), furthest)
        path, at = [], end
        while at != start:
            path.append((before[at], at))
            at = before[at]
        amount = min([supply[start], room[end - n], *(flow[b, a - n] for a, b in path if a >= n)])
        for a, b in path:
            key, sign = ((a, b - n), 1) if a < n else ((b, a - n), -1)
            flow[key] = flow.get(key, 0) + sign * amount
        supply[start] -= amount
        room[end - n] -= amount
    return {k: v for k, v in flow.items() if v}


def plan_transfers(blocks: dict[tuple[int, int], int], capacities: Sequence[int]) -> dict[tuple[int, int], int]:
    """New shard of every block that moves, given the bytes of each (old shard, block)."""
    old = max([s for s, _ in blocks], default=0) + 1
    sizes = [0] * old
    for (shard, _), size in blocks.items():
        sizes[shard] += size
    moves: dict[tuple[int, int], int] = {}
    free: list[list[tuple[int, int]]] = [[] for _ in range(old)]
    for (shard, block), size in sorted(blocks.items(), key=lambda b: (-b[1], b[0])):
        free[shard].append((size, block))
    for (source, target), amount in sorted(cheapest_flows(sizes, capacities).items(), key=lambda f: (-f[1], f[0])):
        if source == target:
            continue
        left = []
        for size, block in free[source]:  # the largest block that still fits, then smaller ones
            if size <= amount:
                moves[source, block], amount = target, amount - size
            else:
                left.append((size, block))
        if left and 2 * amount > left[-1][0]:
            moves[source, left.pop()[1]] = target
        free[source] = left
    return moves


def stored_bytes(text: Column | str) -> Column:
    """UTF-8 bytes of a text and one for its end; a null text has none of its own."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _block(columns: list[Column]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BLOCKS_PER_SHARD)).cast("int")


def reshard(docs: DataFrame, old: Column, size: Column, spread: list[Column], shards: int = SHARDS, out: str = "shard") -> DataFrame:
    """Add ``out`` (replacing a column of that name), the new shard of every row, so that all
    shards hold nearly the same number of bytes and the fewest bytes leave the shard ``old``.

    ``spread`` tells the rows of a block apart; rows alike in all of these columns stay
    together.  The sizes differ by about one block.  Null columns count as values.
    """
    keyed = docs.select(old.alias("old"), _block(spread).alias("block"), size.alias("size"))
    rows = keyed.groupBy("old", "block").agg(F.sum("size").alias("size")).collect()  # at most BLOCKS_PER_SHARD a shard
    total = sum(r["size"] for r in rows)
    capacities = [total // shards + (s < total % shards) for s in range(shards)]
    moves = plan_transfers({(r["old"], r["block"]): r["size"] for r in rows}, capacities)
    table = np.repeat(np.arange(max([s for s, _ in moves], default=0) + 1), BLOCKS_PER_SHARD)
    for (source, block), target in moves.items():
        table[source * BLOCKS_PER_SHARD + block] = target
    moved = F.get(F.from_json(F.lit(str(table.tolist())), "array<int>"), old * BLOCKS_PER_SHARD + _block(spread))
    return docs.withColumn(out, F.coalesce(moved, old).cast("int"))


def number_slots(rows: DataFrame, shard: str = "shard", out: str = "slot") -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each shard, without bringing a shard to one task.

    The rows are stored once; each task counts its own rows per shard, and the counts of
    earlier tasks, one small row per task and shard, give the offsets.
    """
    fields = rows.drop(out)
    at_task, at_own, before = (fresh(fields, c) for c in ("_task", "_own", "_before"))
    schema = f"{', '.join(f'`{c}` {t}' for c, t in fields.dtypes)}, {at_task} int, {at_own} bigint"

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            of = batch.column(batch.schema.get_field_index(shard)).to_numpy(zero_copy_only=False)
            own = np.zeros(len(of), np.int64)
            for s in np.unique(of).tolist():
                at = np.flatnonzero(of == s)
                own[at] = np.arange(len(at)) + seen.get(s, 0)
                seen[s] = seen.get(s, 0) + len(at)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(of), task, np.int32)), pa.array(own)], names=[*batch.schema.names, at_task, at_own])

    path = run_dir(rows.sparkSession, "slots")
    fields.mapInArrow(number, schema).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    counts = stored.groupBy(shard, at_task).agg(F.count(F.lit(1)).alias(before))
    earlier = Window.partitionBy(shard).orderBy(at_task).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(shard, at_task, F.coalesce(F.sum(before).over(earlier), F.lit(0)).alias(before))
    return stored.join(offsets, [shard, at_task]).withColumn(out, F.col(before) + F.col(at_own)).select(*fields.columns, out)


def rewrite_shards(docs: DataFrame, path: str, old: str, new: str = "shard") -> list[int]:
    """Write the shards that gain or lose rows under ``path``, a folder per shard, and
    return their numbers; the files of all others can stay as they are."""
    changed = docs.filter(F.col(old) != F.col(new))
    affected = sorted({r[0] for r in changed.select(old).union(changed.select(new)).distinct().collect()})
    docs.filter(F.col(new).isin(affected)).drop(old).write.partitionBy(new).parquet(path)
    return affected


def reshard_documents(docs: DataFrame, path: str, shards: int = SHARDS) -> tuple[DataFrame, str]:
    """Even out shards laid out by a hash of the text, write those that change under ``path``
    with all columns of their documents, and return the documents of all shards and the name of
    the column added for the shard: ``shard``, with underscores if the documents have one.

    Shards laid out so keep equal texts together, and grow uneven with them.
    """
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    new, old = fresh(docs, "shard"), fresh(docs, "old_shard")
    rows = docs.withColumn(old, F.pmod(crc, F.lit(shards)).cast("int"))
    spread = reshard(rows, F.col(old), stored_bytes("text"), [crc, F.col("doc_id")], shards, new)
    affected = rewrite_shards(spread, path, old, new)
    kept = spread.filter(~F.col(new).isin(affected)).drop(old)
    if not affected:
        return kept, new
    return docs.sparkSession.read.schema(kept.schema).parquet(path).unionByName(kept), new


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, read from the shards as they are after evening out their sizes."""
    docs, shard = reshard_documents(read_table(spark, data_dir, "documents"), run_dir(spark, "shards"))
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    rows = docs.select("doc_id", stored_bytes("text").alias("size"), crc.alias("text_crc32"), F.lit("bytes").alias("law"), F.col(shard).alias("shard"))
    return number_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
