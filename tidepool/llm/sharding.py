"""Move a sharded table to new shard capacities while moving as few bytes as possible.

The old layout is a folder of Parquet files below ``shard=<number>``.  Shard
sizes and new capacities make a flow problem: a surplus leaves its shard, a
deficit takes it in, and a byte that changes shards costs one.  Its minimum-cost
flow says how many bytes go from each shard to each other one.  Whole files
carry the flow first; a file at the edge is divided by documents.  Only files
that lose documents are written again, all others stay where they are.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidepool.session import read_table, run_dir

SHARDS = 8


def byte_size(text: str = "text") -> F.Column:
    """UTF-8 bytes of a text (null: none) plus one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def cheapest_transfers(sizes: Sequence[int], capacities: Sequence[int]) -> dict[tuple[int, int], int]:
    """Bytes to move between shards at minimum total cost: ``{(from, to): bytes}``.

    Shards are numbered by position; ``capacities`` may have more or fewer
    shards than ``sizes`` and must hold the same total.  Staying costs nothing,
    moving a byte costs one.  Successive cheapest paths in the residual graph
    give the optimum; the graph has two nodes per shard, whatever the data.
    """
    if sum(sizes) != sum(capacities):
        raise ValueError("capacities must add up to the size of the data")
    n, m = len(sizes), len(capacities)
    left, room = list(sizes), list(capacities)
    flow = {(i, j): 0 for i in range(n) for j in range(m)}
    while any(left):
        # nodes 0..n-1 are old shards, n..n+m-1 new ones
        cost = {i: 0 for i in range(n) if left[i]}
        came, queue = dict.fromkeys(cost), deque(cost)
        while queue:
            u = queue.popleft()
            steps = [(n + j, int(u != j)) for j in range(m)] if u < n else \
                [(i, -int(i != u - n)) for i in range(n) if flow[i, u - n]]
            for v, c in steps:
                if cost[u] + c < cost.get(v, 1 << 60):
                    cost[v], came[v] = cost[u] + c, u
                    queue.append(v)
        end = min((n + j for j in range(m) if room[j]), key=cost.__getitem__)
        path = [end]
        while came[path[-1]] is not None:
            path.append(came[path[-1]])
        path.reverse()
        edges = list(zip(path, path[1:], strict=False))
        amount = min([left[path[0]], room[end - n], *(flow[v, u - n] for u, v in edges if u >= n)])
        for u, v in edges:
            if u < n:
                flow[u, v - n] += amount
            else:
                flow[v, u - n] -= amount
        left[path[0]] -= amount
        room[end - n] -= amount
    return {k: v for k, v in flow.items() if v and k[0] != k[1]}


def even_capacities(total: int, shards: int = SHARDS) -> list[int]:
    """``total`` bytes over ``shards``, at most one byte apart."""
    return [total // shards + (i < total % shards) for i in range(shards)]


def _files(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(folder).withColumns({
        "_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index"), "_size": byte_size()})


def _fit(group: pd.DataFrame) -> pd.DataFrame:
    """Choose documents of one file for each shard it owes bytes to, largest first."""
    owed = dict(zip(group["to"].iloc[0], group["bytes"].iloc[0], strict=True))
    moved = []
    for size, row in sorted(zip(group["_size"], group["_row"], strict=True), key=lambda x: (-x[0], x[1])):
        to = max(owed, key=lambda k: (owed[k], -k))
        if size <= owed[to]:
            owed[to] -= size
            moved.append((group["_file"].iloc[0], row, to))
    return pd.DataFrame(moved, columns=["_file", "_row", "to"])


def reshard(docs: DataFrame, old_shard: F.Column, folder: str, capacities: Sequence[int] | None = None,
            shards: int = SHARDS) -> DataFrame:
    """Store ``docs`` by ``old_shard``, then move documents until the shards have ``capacities``.

    ``old_shard`` numbers shards from 0 to ``shards - 1``; a null counts as 0.
    Without ``capacities`` all shards get the same number of bytes.  Sizes come
    out right to within a document, because documents are not divided.
    Returns the columns of ``docs`` with ``shard``, ``slot`` (places in the
    shard from 0, without gaps) and ``moved``.  Other columns named ``shard``,
    ``slot`` or ``moved`` are replaced.  Rows are kept as they are, nulls and
    repeated rows included.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot", "moved")
    (docs.withColumn("shard", F.coalesce(old_shard.cast("int"), F.lit(0)))
     .write.partitionBy("shard").parquet(f"{folder}/old"))
    stored = T.StructType([*docs.schema.fields, T.StructField("shard", T.IntegerType())])
    old = _files(spark, f"{folder}/old", stored)
    old.groupBy("shard", "_file").agg(F.sum("_size").alias("bytes")).write.parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    found = {r.shard: r.bytes for r in files.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}
    sizes = [found.get(i, 0) for i in range(max([shards, *(i + 1 for i in found)]))]
    transfers = cheapest_transfers(sizes, capacities or even_capacities(sum(sizes), shards))

    # Lay each shard's files end to end and its transfers after one another: a file serves those it overlaps.
    ranges, place = [], {}
    for (source, to), amount in sorted(transfers.items()):
        start = place.get(source, 0)
        ranges.append((source, to, start, start + amount))
        place[source] = start + amount
    ranges = spark.createDataFrame(ranges, "shard int, to int, start bigint, stop bigint")
    ends = files.withColumn("_end", F.sum("bytes").over(Window.partitionBy("shard").orderBy("bytes", "_file")))
    served = (ends.join(F.broadcast(ranges), "shard")
              .withColumn("part", F.least("_end", "stop") - F.greatest(F.col("_end") - F.col("bytes"), "start"))
              .filter("part > 0"))
    served = served.groupBy("_file", "bytes").agg(
        F.collect_list("to").alias("to"), F.collect_list("part").alias("part"))
    served.write.parquet(f"{folder}/affected")
    affected = spark.read.parquet(f"{folder}/affected")
    # Tables of files are broadcast: Spark's driver has listed those files already.
    whole = affected.filter((F.size("to") == 1) & (F.col("part")[0] == F.col("bytes")))
    divided = affected.join(whole, "_file", "left_anti").select("_file", "to", F.col("part").alias("bytes"))
    chosen = (old.select("_file", "_row", "_size").join(F.broadcast(divided), "_file")
              .groupBy("_file").applyInPandas(_fit, "_file string, _row bigint, to int"))
    new = old.join(F.broadcast(whole.select("_file", F.col("to")[0].alias("to"))), "_file").unionByName(
        old.join(F.broadcast(divided.select("_file")), "_file", "left_semi").join(chosen, ["_file", "_row"], "left"))
    (new.withColumn("moved", F.col("to").isNotNull()).withColumn("shard", F.coalesce("to", "shard"))
     .select(*docs.columns, "moved", "shard").write.partitionBy("shard").parquet(f"{folder}/new"))

    kept = old.join(F.broadcast(affected.select("_file")), "_file", "left_anti").withColumn("moved", F.lit(False))
    rewritten = T.StructType([*docs.schema.fields, T.StructField("moved", T.BooleanType()), stored["shard"]])
    laid = kept.unionByName(_files(spark, f"{folder}/new", rewritten))
    counts = laid.groupBy("shard", "_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (laid.join(F.broadcast(offsets), ["shard", "_file"])
            .select(*docs.columns, F.col("shard").cast("int").alias("shard"),
                    (F.col("_before") + F.col("_row")).alias("slot"), "moved"))


def by_source(shards: int = SHARDS) -> F.Column:
    """A layout that keeps each source's documents in one shard, as corpora often arrive."""
    return F.pmod(F.xxhash64("source"), F.lit(shards)).cast("int")


def even_document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Documents stored by source, moved to eight shards of equal bytes.

    One row per document: its size and CRC-32, its shard and its place there.
    """
    laid = reshard(read_table(spark, base, "documents"), by_source(), run_dir(spark, "shards"))
    return laid.select(
        "doc_id", byte_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "moved")
