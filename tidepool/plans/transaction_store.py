"""One table of card transactions, fed by the daily flow files.

The table is stored by transaction date and, below that, by the day that
brought the rows.  Loading a day therefore only adds or replaces that day's own
folders: dates without new rows stay as they are, and a day that is loaded
again, or whose load stopped midway, ends up with the same files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.plans.transactions import FLOW_PREFIX, KEY, TXN_COLUMNS, TXN_CTE_SQL, split_lines, txn_lines
from tidepool.session import read_back, run_dir

TABLE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TXN_COLUMNS] + [
    T.StructField("txn_ts", T.TimestampType()), T.StructField("LOCAL_DATE", T.DateType()), T.StructField("load_day", T.StringType())])
COUNTS = ["lines", "rejected", "added", "resent", "late", "dates_changed"]
LOG_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField("load_day", T.StringType())])
REJECTS_SCHEMA = T.StructType([T.StructField(c, T.IntegerType() if c == "line_no" else T.StringType())
                               for c in ("file_name", "line_no", "line", "reason", "load_day")])


def load_day() -> Column:
    """The day folder of a flow file, such as ``2024-03-05`` in ``flow/2024-03-05/part-007.txt``."""
    return F.split_part("file_name", F.lit("/"), F.lit(2))


def _replace(df: DataFrame, path: str, *parts: str) -> None:
    """Write the folders that ``df`` has rows for, in place of what they held."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def load_days(lines: DataFrame, store: str, again: bool = False) -> None:
    """Load flow files below ``store``: all days that its log does not hold yet, or all of ``lines`` if ``again``.

    A backlog of days loads in one pass, with the result of one load per day in
    ascending order.  ``store`` gets three tables: ``transactions`` (each card,
    time and trace number once), ``rejects`` and ``log``, which
    is written last: a load that stopped midway is done again.
    """
    spark = lines.sparkSession
    flow = lines.filter(F.col("file_name").startswith(FLOW_PREFIX)).withColumn("load_day", load_day())
    if not again:
        flow = flow.join(read_log(spark, store).select("load_day"), "load_day", "left_anti")
    parsed = split_lines(flow).withColumn("load_day", load_day())
    _replace(parsed.filter("reason IS NOT NULL").select(*REJECTS_SCHEMA.names), f"{store}/rejects", "load_day")

    valid = parsed.filter("reason IS NULL").select(
        *[F.col("_f")[i].alias(c) for i, c in enumerate(TXN_COLUMNS)], "txn_ts", F.to_date("txn_ts").alias("LOCAL_DATE"),
        "load_day", "file_name", "line_no")
    others = [c for c in TABLE_SCHEMA.names if c not in KEY]
    first = valid.groupBy(*KEY).agg(F.min_by(F.struct(*others), F.struct("load_day", "file_name", "line_no")).alias("row"))
    first = first.select(*KEY, *[F.col(f"row.{c}").alias(c) for c in others])
    known = read_transactions(spark, store).select(*KEY, "LOCAL_DATE", F.col("load_day").alias("brought_by"))
    new = first.join(known, [*[first[k] == known[k] for k in [*KEY, "LOCAL_DATE"]], first["load_day"] != known["brought_by"]],
                     "left_anti")
    # Rows of a date go together, but Spark splits dates that are too large for one task.
    _replace(new.select(*TABLE_SCHEMA.names).hint("rebalance", "LOCAL_DATE"), f"{store}/transactions", "LOCAL_DATE", "load_day")

    read = parsed.groupBy("load_day").agg(F.count("*").alias("lines"), F.count("reason").alias("rejected"))
    added = read_transactions(spark, store).groupBy("load_day").agg(
        F.count("*").alias("added"), F.count_if(F.col("LOCAL_DATE").cast("string") < F.col("load_day")).alias("late"),
        F.count_distinct("LOCAL_DATE").alias("dates_changed"))
    log = read.join(added, "load_day", "left").fillna(0).withColumn("resent", F.expr("lines - rejected - added"))
    _replace(log.select(*LOG_SCHEMA.names), f"{store}/log", "load_day")


def read_transactions(spark: SparkSession, store: str) -> DataFrame:
    return read_back(spark, f"{store}/transactions", TABLE_SCHEMA)


def read_rejects(spark: SparkSession, store: str) -> DataFrame:
    return read_back(spark, f"{store}/rejects", REJECTS_SCHEMA)


def read_log(spark: SparkSession, store: str) -> DataFrame:
    """One row per loaded day: lines, rejected and added ones, resent ones, late ones, and dates that gained rows."""
    return read_back(spark, f"{store}/log", LOG_SCHEMA).select("load_day", *COUNTS)


def incremental_transaction_load_query(spark: SparkSession, base: str) -> DataFrame:
    """Load all flow files into a new store and return its log."""
    store = run_dir(spark, "transaction_store")
    load_days(txn_lines(spark, base), store)
    return read_log(spark, store)


INCREMENTAL_TRANSACTION_LOAD_SQL = f"""
WITH {TXN_CTE_SQL},
l AS (SELECT split_part(file_name, '/', 2) AS load_day, count(*) AS lines FROM txn_lines WHERE starts_with(file_name, 'flow/') GROUP BY 1),
v AS (SELECT split_part(file_name, '/', 2) AS load_day, count(*) AS valid FROM valid_lines WHERE starts_with(file_name, 'flow/') GROUP BY 1),
a AS (SELECT split_part(file_name, '/', 2) AS load_day, count(*) AS added,
             count(*) FILTER (strftime(txn_ts, '%Y-%m-%d') < split_part(file_name, '/', 2)) AS late,
             count(DISTINCT CAST(txn_ts AS DATE)) AS dates_changed FROM flow_first GROUP BY 1)
SELECT load_day, lines, lines - coalesce(valid, 0) AS rejected, coalesce(added, 0) AS added,
       coalesce(valid, 0) - coalesce(added, 0) AS resent, coalesce(late, 0) AS late, coalesce(dates_changed, 0) AS dates_changed
FROM l LEFT JOIN v USING (load_day) LEFT JOIN a USING (load_day)
"""
