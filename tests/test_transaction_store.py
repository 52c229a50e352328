import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, rows_of
from tidepool.plans import transaction_store as ts
from tidepool.plans.transactions import txn_lines
from tidepool.session import run_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_log(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(ts.incremental_transaction_load_query(spark, base), base, ts.INCREMENTAL_TRANSACTION_LOAD_SQL)


def stored_files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder)
            for f in names if f.endswith(".parquet")}


def test_days_load_one_by_one_and_again(spark, sf0001):
    lines = txn_lines(spark, sf0001).filter("file_name < 'flow/2024-03-07'").cache()
    at_once, by_day = run_dir(spark, "store"), run_dir(spark, "store")
    ts.load_days(lines, at_once)
    days = [r[0] for r in lines.filter("file_name LIKE 'flow/%'").select(ts.load_day()).distinct().orderBy(ts.load_day()).collect()]
    for day in days:
        before = stored_files(f"{by_day}/transactions")
        ts.load_days(lines.filter(ts.load_day() <= day), by_day)
        after = stored_files(f"{by_day}/transactions")
        assert before.items() <= after.items()  # no stored file was touched
        assert all(f"load_day={day}" in path for path in after.keys() - before.keys())
    whole = {read: rows_of(read(spark, at_once)) for read in (ts.read_log, ts.read_transactions, ts.read_rejects)}
    assert all(rows_of(read(spark, by_day)) == rows for read, rows in whole.items())
    log = ts.read_log(spark, by_day)
    assert log.agg(F.sum("added")).first()[0] == len(whole[ts.read_transactions]) and log.count() == len(days)

    ts.load_days(lines, by_day)
    assert stored_files(f"{by_day}/transactions") == after
    ts.load_days(lines.filter(ts.load_day() == days[1]), by_day, again=True)
    assert all(rows_of(read(spark, by_day)) == rows for read, rows in whole.items())
