import itertools
import os

import pytest
from pyspark.sql import functions as F

from tidepool.llm import sharding


def fewest_bytes(sizes, capacities):
    """Every byte beyond a shard's capacity has to move once, no others."""
    return sum(max(0, s - c) for s, c in itertools.zip_longest(sizes, capacities, fillvalue=0))


@pytest.mark.parametrize("sizes, capacities", [
    ([10, 0, 5], [5, 5, 5]), ([7, 1, 0, 4], [3, 3, 3, 3]), ([5, 5], [5, 5]), ([0, 0], [0, 0]),
    ([6, 6], [4, 4, 4]), ([4, 4, 4], [6, 6]), ([1, 2, 3, 4, 5, 6], [6, 5, 4, 3, 2, 1])])
def test_transfers_move_the_fewest_bytes(sizes, capacities):
    moves = sharding.cheapest_transfers(sizes, capacities)
    assert sum(moves.values()) == fewest_bytes(sizes, capacities)
    after = dict(enumerate(sizes))
    for (source, to), amount in moves.items():
        after[source] -= amount
        after[to] = after.get(to, 0) + amount
    assert [after.get(i, 0) for i in range(len(capacities))] == capacities
    with pytest.raises(ValueError):
        sharding.cheapest_transfers([1], [2])


def test_documents_survive_and_shards_are_even(spark, tmp_path):
    rows = [(i, None if i % 50 == 0 else "é" * (i * 37 % 90), "a" if i % 3 else None, i) for i in range(600)]
    docs = spark.createDataFrame(rows + rows[:9], "doc_id long, text string, source string, slot int").repartition(5)
    laid = sharding.reshard(docs, sharding.by_source(4), str(tmp_path / "t"), shards=4).cache()
    key = ["doc_id", "text", "source"]
    assert sorted(map(repr, laid.select(key).collect())) == sorted(map(repr, docs.select(key).collect()))
    shards = laid.groupBy("shard").agg(F.sum(sharding.byte_size()).alias("size"), F.count("*").alias("n"),
                                       F.sort_array(F.collect_list("slot")).alias("slots")).collect()
    assert len(shards) == 4 and max(r.size for r in shards) - min(r.size for r in shards) < 180
    assert all(r.slots == list(range(r.n)) for r in shards)


def test_even_shards_stay_untouched(spark, tmp_path):
    docs = spark.createDataFrame([(i, "ab") for i in range(8)], "doc_id long, text string")
    laid = sharding.reshard(docs, F.col("doc_id") % 4, str(tmp_path / "t"), shards=4)
    assert all(r.shard == r.doc_id % 4 and not r.moved for r in laid.collect())


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    laid = sharding.reshard(docs, F.lit(0), str(tmp_path / "t"))
    assert laid.columns == ["doc_id", "text", "shard", "slot", "moved"] and laid.count() == 0


def test_odd_documents(spark, odd):
    laid = sharding.even_document_shards(spark, odd)
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    assert laid.count() == docs.count()
    assert laid.select("shard", "slot").distinct().count() == docs.count()
