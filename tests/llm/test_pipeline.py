import os

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_hand_documents_on(spark, sf0001):
    result = pipeline.run(spark, sf0001)
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    assert result.columns == [*docs.columns, "shard", "slot", "moved"]
    assert 0 < result.select("doc_id").distinct().count() < docs.count()
    assert result.select("shard", "slot").distinct().count() == result.count()
