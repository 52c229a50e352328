"""Tables stored as one file and as many give the same streams and samples."""

import os

import pytest

from compare import rows_of
from tidepool.plans import visits
from tidepool.session import if_written


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name, key in (("order_events", "arrival_seq"), ("ad_messages", "offset_no")):
        spark.read.parquet(f"{source}/{name}.parquet").repartitionByRange(24, key).write.parquet(f"{base}/{name}.parquet")
    return source, base


def test_sample_does_not_depend_on_splits(spark, sf0001):
    before = rows_of(visits.visit_sample_with_replacement_query(spark, sf0001))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert rows_of(visits.visit_sample_with_replacement_query(spark, sf0001)) == before
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_only_missing_tables_count_as_empty(spark, tmp_path):
    assert if_written(lambda: spark.read.parquet(str(tmp_path / "none"))) is None
    with pytest.raises(Exception):
        if_written(lambda: spark.read.text(str(tmp_path)).select("no_such_column"))
