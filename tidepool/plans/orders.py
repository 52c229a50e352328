"""Timed-order analytics over ``order_events``.

``order_events`` rows arrive in ``arrival_seq`` order; ``event_time`` (epoch
milliseconds) lags arrival, sometimes by hours, and some orders are delivered
twice.  One user may hold a large share of the rows, so nothing here windows
over a whole user: per-user order is handled by the bucketed helpers in
:mod:`tidepool.operators.positions`, and groupings carry a second key.

Event-time rules that depend on micro-batches (watermarks, lateness) use a
*batch column* - arrival time floored to the second - so that the answer is a
pure function of the data and equals what a stream with those batch cuts
emits.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidepool.operators.positions import seq_bucket, time_bucket, with_position, with_running_max
from tidepool.session import read_table, run_dir

WINDOW = "5 seconds"
WINDOW_SECONDS = 5
WATERMARK_DELAY_SECONDS = 3
ALLOWED_LATENESS_SECONDS = 3
SESSION_GAP_SECONDS = 10


def orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_events")


def with_event_ts(df: DataFrame) -> DataFrame:
    return df.withColumn("event_ts", F.timestamp_millis(F.col("event_time")))


# ---------------------------------------------------------------- arrival windows

def order_window_lists(df: DataFrame) -> DataFrame:
    """Per user and closed 5 s arrival window: end, row count and order ids in arrival order."""
    w = F.window("arrival_ts", WINDOW)
    return (df.groupBy("user_id", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sort_array(F.collect_list(F.struct("arrival_seq", "order_id"))).alias("_ids"))
            .select("user_id", F.col("w.end").alias("window_end"), "orders",
                    F.transform("_ids", lambda s: s["order_id"]).alias("order_ids")))


def order_arrival_windows(df: DataFrame) -> DataFrame:
    """Money sum and row count per user in 5 s tumbling arrival-time windows."""
    return (df.groupBy("user_id", F.window("arrival_ts", WINDOW).alias("w"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("money").alias("money_sum"))
            .select("user_id", F.col("w.start").alias("window_start"), "orders", "money_sum"))


# ---------------------------------------------------------------- event-time windows

def arrival_second(df: DataFrame) -> DataFrame:
    """Batch column for replays: arrival time floored to the second."""
    return df.withColumn("batch", F.date_trunc("second", "arrival_ts"))


def _batch_high_water(rows: DataFrame) -> DataFrame:
    """Per batch, the largest event time of all earlier batches (batches ordered by ``batch``)."""
    batches = rows.groupBy("batch").agg(F.max("event_ts").alias("batch_max"))
    order_bucket = (time_bucket("batch", 86400) if dict(batches.dtypes)["batch"] == "timestamp"
                    else seq_bucket("batch"))
    return with_running_max(batches, [], ["batch"], order_bucket,
                            "batch_max", "high_water", inclusive=False).select("batch", "high_water")


def classify_lateness(df: DataFrame, delay_s: int = WATERMARK_DELAY_SECONDS,
                      lateness_s: int = ALLOWED_LATENESS_SECONDS, batches=arrival_second) -> DataFrame:
    """Tag every row ``on_time``, ``correction`` or ``too_late`` for its 5 s event-time window.

    ``H`` is the largest event time seen in earlier batches (global).  A row
    whose window ends at ``E`` is on time if ``H < E + delay``, a correction if
    ``H < E + delay + lateness``, and too late otherwise.  ``batches`` adds the
    ``batch`` column that orders the micro-batches (arrival seconds by default).
    """
    rows = batches(with_event_ts(df)).withColumn("w", F.window("event_ts", WINDOW))
    hw = _batch_high_water(rows)
    e = F.col("w.end")
    status = (F.when(F.col("high_water").isNull() | (F.col("high_water") < e + F.expr(f"INTERVAL {delay_s} SECONDS")),
                     F.lit("on_time"))
              .when(F.col("high_water") < e + F.expr(f"INTERVAL {delay_s + lateness_s} SECONDS"), F.lit("correction"))
              .otherwise(F.lit("too_late")))
    return rows.join(hw, "batch", "left").withColumn("status", status)


def late_order_rows(df: DataFrame) -> DataFrame:
    """Every row's lateness class: arrival_seq, user_id, window_end, status."""
    return classify_lateness(df).select("arrival_seq", "user_id", F.col("w.end").alias("window_end"), "status")


def write_late_split(df: DataFrame, main_path: str, late_path: str) -> None:
    """Write kept rows and too-late rows (the side output) to separate folders."""
    tagged = classify_lateness(df).drop("w", "event_ts", "batch", "high_water").cache()
    try:
        tagged.where(F.col("status") != "too_late").write.parquet(main_path)
        tagged.where(F.col("status") == "too_late").write.parquet(late_path)
    finally:
        tagged.unpersist()


def order_event_time_windows(df: DataFrame, batches=arrival_second) -> DataFrame:
    """Per user and 5 s event-time window: count, sum, max and min of money, late rows dropped."""
    kept = classify_lateness(df, lateness_s=0, batches=batches).where(F.col("status") == "on_time")
    return (kept.groupBy("user_id", "w")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("money").alias("money_sum"),
                 F.max("money").alias("money_max"), F.min("money").alias("money_min"))
            .select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "orders", "money_sum", "money_max", "money_min"))


def order_allowed_lateness(df: DataFrame, batches=arrival_second) -> DataFrame:
    """Final money sum per user and window after corrections from rows up to 3 s late."""
    kept = classify_lateness(df, batches=batches).where(F.col("status") != "too_late")
    return (kept.groupBy("user_id", "w")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("money").alias("money_sum"))
            .select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "orders", "money_sum"))


def order_sessions(df: DataFrame, gap_s: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Money per user session; rows at most ``gap_s`` apart in event time share a session.

    Sessions are found inside each hour of a user first.  Only an hour's first
    and last session can go on in a neighbouring hour, so at most two small
    rows per user and hour are stitched together over the user's history.
    """
    gap = F.lit(gap_s * 1_000_000)

    def numbered(rows: DataFrame, keys: list[str], first: str, last: str) -> DataFrame:
        """``rows`` with ``session``, which rises by one after each pause longer than the gap."""
        ordered = Window.partitionBy(*keys).orderBy(first)
        pause = F.unix_micros(first) - F.lag(F.unix_micros(last)).over(ordered) > gap
        return rows.withColumn("pause", F.coalesce(pause.cast("int"), F.lit(0))).withColumn(
            "session", F.sum("pause").over(ordered)).drop("pause")

    total = [F.min("session_start").alias("session_start"), F.max("last").alias("last"),
             F.sum("orders").alias("orders"), F.sum("money").alias("money")]
    hour = ["user_id", "hour"]
    rows = with_event_ts(df).select("user_id", F.date_trunc("hour", "event_ts").alias("hour"), F.col("event_ts").alias("session_start"),
                                    F.col("event_ts").alias("last"), F.lit(1).alias("orders"), "money")
    parts = numbered(rows, hour, "session_start", "last").groupBy(*hour, "session").agg(*total)
    parts = parts.withColumn("inside", (F.col("session") > 0) & (F.col("session") < F.max("session").over(Window.partitionBy(*hour))))
    edges = numbered(parts.filter("NOT inside"), ["user_id"], "session_start", "last").groupBy("user_id", "session").agg(*total)
    found = parts.filter("inside").select("user_id", "session_start", "last", "orders", "money").unionByName(edges.drop("session"))
    return found.select("user_id", "session_start", (F.col("last") + F.expr(f"INTERVAL {gap_s} SECONDS")).alias("session_end"),
                        "orders", F.col("money").alias("money_sum"))


# ---------------------------------------------------------------- count windows

def order_count_windows(df: DataFrame, size: int = 5) -> DataFrame:
    """Money sum of every ``size`` consecutive orders of a user; an incomplete tail emits nothing."""
    pos = with_position(df, ["user_id"], ["arrival_seq"], seq_bucket("arrival_seq"), "r")
    return (pos.withColumn("window_no", F.floor((F.col("r") - 1) / size) + 1)
            .groupBy("user_id", "window_no")
            .agg(F.count(F.lit(1)).alias("_n"), F.max("arrival_seq").alias("last_seq"), F.sum("money").alias("money_sum"))
            .where(F.col("_n") == size)
            .select("user_id", F.col("window_no").cast("bigint"), "last_seq", "money_sum"))


def order_sliding_count_windows(df: DataFrame, size: int = 5, slide: int = 3) -> DataFrame:
    """Each ``slide``-th order of a user emits the money sum of the user's latest ``size`` orders.

    Every row is sent to the (at most ``ceil(size/slide)``) emitting rows whose
    window covers it, then summed there - no per-user sliding frame.
    """
    pos = with_position(df, ["user_id"], ["arrival_seq"], seq_bucket("arrival_seq"), "r")
    targets = F.filter(F.sequence(F.col("r"), F.col("r") + size - 1), lambda x: x % slide == 0)
    spread = (pos.select("user_id", "money", F.explode(targets).alias("emit_r"))
              .groupBy("user_id", "emit_r").agg(F.sum("money").alias("money_sum")))
    emitters = pos.where(F.col("r") % slide == 0).select("user_id", F.col("r").alias("emit_r"),
                                                       F.col("arrival_seq").alias("emit_seq"))
    return (emitters.join(spread, ["user_id", "emit_r"], "inner")
            .select("user_id", "emit_seq", F.least(F.col("emit_r"), F.lit(size)).cast("int").alias("rows_in_window"),
                    "money_sum"))


# ---------------------------------------------------------------- running state

def running_max_order(df: DataFrame) -> DataFrame:
    """Per user, the whole row with the highest money; the earliest arrival wins ties."""
    cols = df.columns
    best = (df.where(F.col("money").isNotNull())
            .groupBy("user_id")
            .agg(F.max_by(F.struct(*cols), F.struct(F.col("money"), -F.col("arrival_seq"))).alias("r")))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def running_max_money_per_row(df: DataFrame) -> DataFrame:
    """For every row, the user's highest money up to and including it in arrival order."""
    out = with_running_max(df.select("arrival_seq", "user_id", "money"), ["user_id"], ["arrival_seq"],
                           seq_bucket("arrival_seq"), "money", "max_so_far")
    return out.select("arrival_seq", "user_id", "money", "max_so_far")


# ---------------------------------------------------------------- folds and means

def integer_mean_order_money(df: DataFrame) -> DataFrame:
    """Per user: sum, count and truncated integer mean of non-null money."""
    return (df.where(F.col("money").isNotNull())
            .groupBy("user_id")
            .agg(F.sum("money").alias("total"), F.count("money").alias("n"))
            .select("user_id", "total", "n", (F.col("total") / F.col("n")).cast("bigint").alias("mean_money")))


TRUNCATED_MEAN_FUNCTION_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION truncated_mean(total BIGINT, n BIGINT) RETURNS BIGINT "
    "RETURN CASE WHEN n = 0 THEN NULL ELSE CAST(total DIV n AS BIGINT) END"
)


def register_integer_mean(spark: SparkSession) -> None:
    """Register SQL aggregates for the integer mean.

    ``int_mean(x)`` is a grouped-aggregate function callable from SQL (it
    gathers each group's values in Python, so use it on modest groups);
    ``truncated_mean(sum(x), count(x))`` gives the same answer with built-in
    partial aggregation and is the form for large or skewed groups.
    """
    @F.pandas_udf("long")
    def int_mean(v: pd.Series) -> int:
        v = v.dropna()
        if len(v) == 0:
            return None
        total, n = int(v.sum()), len(v)
        q = abs(total) // n
        return q if total >= 0 else -q

    spark.udf.register("int_mean", int_mean)
    spark.sql(TRUNCATED_MEAN_FUNCTION_SQL)


def integer_mean_order_money_sql(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The integer mean through the registered SQL function."""
    register_integer_mean(spark)
    return spark.sql(
        "SELECT user_id, sum(money) AS total, count(money) AS n, truncated_mean(sum(money), count(money)) AS mean_money "
        "FROM {orders} WHERE money IS NOT NULL GROUP BY user_id", orders=df)


def seeded_shard_fold(spark: SparkSession, df: DataFrame, seed: int = 10, shards: int = 4) -> DataFrame:
    """Fold money with a seed entering once per shard and once more at the merge."""
    per_shard = (df.groupBy(F.pmod(F.col("arrival_seq"), F.lit(shards)).alias("shard"))
                 .agg(F.sum("money").alias("s")))
    all_shards = spark.range(shards).select(F.col("id").alias("shard"))
    return (all_shards.join(per_shard, "shard", "left")
            .agg((F.lit(seed) + F.sum(F.lit(seed) + F.coalesce(F.col("s"), F.lit(0)))).cast("bigint").alias("total")))


def sum_of_shard_maxima(df: DataFrame, shards: int = 4, seed: int = 0) -> DataFrame:
    """Per user, the sum over shards of max(seed, largest money in the shard)."""
    per = (df.groupBy("user_id", F.pmod(F.col("arrival_seq"), F.lit(shards)).alias("shard"))
           .agg(F.greatest(F.lit(seed), F.coalesce(F.max("money"), F.lit(seed))).alias("m")))
    return per.groupBy("user_id").agg(F.sum("m").cast("bigint").alias("total"))


# ---------------------------------------------------------------- routing, top-k, union

def parity_route():
    """``even``, ``odd`` (by absolute value) or ``none`` (null money)."""
    return (F.when(F.col("money").isNull(), F.lit("none"))
            .when(F.pmod(F.col("money"), F.lit(2)) == 0, F.lit("even"))
            .otherwise(F.lit("odd")))


def split_orders_by_money_parity(df: DataFrame) -> DataFrame:
    """Route of each order by the parity of its money."""
    return df.select("arrival_seq", parity_route().alias("route"))


def write_parity_routes(df: DataFrame, path: str) -> None:
    """Write each route to its own output folder (``route=even`` ...)."""
    df.withColumn("route", parity_route()).write.partitionBy("route").parquet(path)


def largest_orders(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` orders with the highest money (ties by earlier arrival)."""
    top = (df.where(F.col("money").isNotNull())
           .orderBy(F.col("money").desc(), F.col("arrival_seq").asc()).limit(n))
    w = Window.orderBy(F.col("money").desc(), F.col("arrival_seq").asc())
    return top.select(F.row_number().over(w).alias("position"), "arrival_seq", "order_id", "user_id", "money")


def merged_order_activity(order_events: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders and order items, two differently shaped streams, as one activity stream."""
    a = order_events.select(F.lit("order").alias("source"), F.col("order_id").alias("id"),
                            F.timestamp_millis("event_time").alias("ts"), F.col("money").cast("bigint").alias("amount"))
    b = order_items.select(F.lit("item").alias("source"), F.col("item_id").alias("id"),
                           F.col("event_ts").alias("ts"), F.col("qty").cast("bigint").alias("amount"))
    return a.unionByName(b)


# ---------------------------------------------------------------- metrics while writing

def write_with_metrics(df: DataFrame, path: str) -> dict:
    """Write the rows and gather counts and sums in the same pass (no second scan)."""
    from pyspark.sql import Observation

    obs = Observation("order_metrics")
    late = (F.unix_micros("arrival_ts") - F.col("event_time") * 1000) > 60_000_000
    observed = df.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("money").isNull()).alias("null_money"),
        F.count_if(F.col("money") < 0).alias("negative_money"),
        F.sum("money").cast("bigint").alias("money_sum"),
        F.count_if(late).alias("late_rows"),
    )
    observed.write.parquet(path)
    return obs.get


def order_stream_metrics(spark: SparkSession, base: str) -> DataFrame:
    metrics = write_with_metrics(orders(spark, base), run_dir(spark, "order_metrics") + "/rows")
    return spark.createDataFrame(
        [(metrics["rows"], metrics["null_money"], metrics["negative_money"], metrics["money_sum"], metrics["late_rows"])],
        "rows bigint, null_money bigint, negative_money bigint, money_sum bigint, late_rows bigint")


# ---------------------------------------------------------------- latest per key (final states of the sinks)

def latest_per(df: DataFrame, key: str, seq: str = "arrival_seq") -> DataFrame:
    """The row with the greatest ``seq`` per ``key`` (a partial/final aggregation)."""
    cols = df.columns
    return df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(seq)).alias("r")).select(
        *[F.col(f"r.{c}").alias(c) for c in cols])


def latest_money_per_user_hash(df: DataFrame) -> DataFrame:
    """Hash content field=user_id -> money of the user's latest non-null-money order."""
    latest = latest_per(df.where(F.col("money").isNotNull()), "user_id")
    return latest.select(F.col("user_id").cast("string").alias("field"), F.col("money").cast("string").alias("value"))


def orders_as_documents(df: DataFrame) -> DataFrame:
    """One JSON document per order id, from its latest copy."""
    latest = latest_per(df, "order_id")
    src = F.to_json(F.struct("order_id", "user_id", "money", "event_time"), {"ignoreNullFields": "false"})
    return latest.select(F.col("order_id").alias("doc_id"), src.alias("source"))


def user_order_wide_rows(df: DataFrame) -> DataFrame:
    """One wide row per user with a ``latest`` family holding the newest order."""
    latest = latest_per(df, "user_id")
    return latest.select("user_id", F.struct("order_id", "money", "event_time").alias("latest"))


def order_json_messages(df: DataFrame) -> DataFrame:
    """Orders with positive money as JSON messages keyed by order id."""
    kept = df.where(F.col("money").isNotNull() & (F.col("money") > 0))
    value = F.to_json(F.struct("order_id", "user_id", "money", "event_time", "arrival_seq"))
    return kept.select("arrival_seq", F.col("order_id").alias("msg_key"), value.alias("value"))


# ---------------------------------------------------------------- jobs over a table folder

def order_window_lists_query(spark: SparkSession, base: str) -> DataFrame:
    return order_window_lists(orders(spark, base))


def order_arrival_windows_query(spark: SparkSession, base: str) -> DataFrame:
    return order_arrival_windows(orders(spark, base))


def order_event_time_windows_query(spark: SparkSession, base: str) -> DataFrame:
    return order_event_time_windows(orders(spark, base))


def order_allowed_lateness_query(spark: SparkSession, base: str) -> DataFrame:
    return order_allowed_lateness(orders(spark, base))


def late_order_rows_query(spark: SparkSession, base: str) -> DataFrame:
    return late_order_rows(orders(spark, base))


def order_sessions_query(spark: SparkSession, base: str) -> DataFrame:
    return order_sessions(orders(spark, base))


def order_count_windows_query(spark: SparkSession, base: str) -> DataFrame:
    return order_count_windows(orders(spark, base))


def order_sliding_count_windows_query(spark: SparkSession, base: str) -> DataFrame:
    return order_sliding_count_windows(orders(spark, base))


def running_max_order_query(spark: SparkSession, base: str) -> DataFrame:
    return running_max_order(orders(spark, base))


def running_max_money_per_row_query(spark: SparkSession, base: str) -> DataFrame:
    return running_max_money_per_row(orders(spark, base))


def integer_mean_order_money_query(spark: SparkSession, base: str) -> DataFrame:
    return integer_mean_order_money_sql(spark, orders(spark, base))


def seeded_shard_fold_query(spark: SparkSession, base: str) -> DataFrame:
    return seeded_shard_fold(spark, orders(spark, base))


def sum_of_shard_maxima_query(spark: SparkSession, base: str) -> DataFrame:
    return sum_of_shard_maxima(orders(spark, base))


def split_orders_by_money_parity_query(spark: SparkSession, base: str) -> DataFrame:
    return split_orders_by_money_parity(orders(spark, base))


def largest_orders_query(spark: SparkSession, base: str) -> DataFrame:
    return largest_orders(orders(spark, base))


def merged_order_activity_query(spark: SparkSession, base: str) -> DataFrame:
    return merged_order_activity(orders(spark, base), read_table(spark, base, "order_items"))


def latest_money_per_user_hash_query(spark: SparkSession, base: str) -> DataFrame:
    return latest_money_per_user_hash(orders(spark, base))


def orders_as_documents_query(spark: SparkSession, base: str) -> DataFrame:
    return orders_as_documents(orders(spark, base))


def user_order_wide_rows_query(spark: SparkSession, base: str) -> DataFrame:
    return user_order_wide_rows(orders(spark, base))


def order_json_relay_query(spark: SparkSession, base: str) -> DataFrame:
    return order_json_messages(orders(spark, base))


# ---------------------------------------------------------------- the same answers in plain SQL (tables as views)

ORDER_WINDOW_LISTS_SQL = """
SELECT user_id, ws + INTERVAL 5 SECOND AS window_end, count(*) AS orders, list(order_id ORDER BY arrival_seq) AS order_ids
FROM (SELECT *, make_timestamp(CAST(floor(epoch_us(arrival_ts) / 5000000) AS BIGINT) * 5000000) AS ws FROM order_events)
GROUP BY user_id, ws
"""

ORDER_ARRIVAL_WINDOWS_SQL = """
SELECT user_id, ws AS window_start, count(*) AS orders, sum(money) AS money_sum
FROM (SELECT *, make_timestamp(CAST(floor(epoch_us(arrival_ts) / 5000000) AS BIGINT) * 5000000) AS ws FROM order_events)
GROUP BY user_id, ws
"""

# Rows with their 5 s event-time window and the largest event time of all
# earlier arrival seconds (batches).
_LATENESS_CTE_SQL = """
r AS (SELECT *, epoch_ms(event_time) AS t, date_trunc('second', arrival_ts) AS batch,
             epoch_ms(CAST(floor(event_time / 5000) AS BIGINT) * 5000) AS ws
      FROM order_events),
b AS (SELECT batch, max(t) AS bmax FROM r GROUP BY batch),
h AS (SELECT batch, max(bmax) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw FROM b),
x AS (SELECT r.*, h.hw, r.ws + INTERVAL 5 SECOND AS we FROM r JOIN h USING (batch))
"""

ORDER_EVENT_TIME_WINDOWS_SQL = f"""
WITH {_LATENESS_CTE_SQL}
SELECT user_id, ws AS window_start, we AS window_end, count(*) AS orders, sum(money) AS money_sum,
       max(money) AS money_max, min(money) AS money_min
FROM x WHERE hw IS NULL OR hw < we + INTERVAL 3 SECOND
GROUP BY user_id, ws, we
"""

ORDER_ALLOWED_LATENESS_SQL = f"""
WITH {_LATENESS_CTE_SQL}
SELECT user_id, ws AS window_start, we AS window_end, count(*) AS orders, sum(money) AS money_sum
FROM x WHERE hw IS NULL OR hw < we + INTERVAL 6 SECOND
GROUP BY user_id, ws, we
"""

LATE_ORDER_ROWS_SQL = f"""
WITH {_LATENESS_CTE_SQL}
SELECT arrival_seq, user_id, we AS window_end,
       CASE WHEN hw IS NULL OR hw < we + INTERVAL 3 SECOND THEN 'on_time'
            WHEN hw < we + INTERVAL 6 SECOND THEN 'correction' ELSE 'too_late' END AS status
FROM x
"""

ORDER_SESSIONS_SQL = """
WITH r AS (SELECT *, epoch_ms(event_time) AS t FROM order_events),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 10 SECOND THEN 1 ELSE 0 END AS starts
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY t, arrival_seq)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY t, arrival_seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(t) AS session_start, max(t) + INTERVAL 10 SECOND AS session_end, count(*) AS orders,
       sum(money) AS money_sum
FROM s GROUP BY user_id, sid
"""

ORDER_COUNT_WINDOWS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrival_seq) AS rn FROM order_events)
SELECT user_id, (rn - 1) // 5 + 1 AS window_no, max(arrival_seq) AS last_seq, sum(money) AS money_sum
FROM r GROUP BY user_id, (rn - 1) // 5 + 1 HAVING count(*) = 5
"""

ORDER_SLIDING_COUNT_WINDOWS_SQL = """
WITH r AS (SELECT *, row_number() OVER w AS rn,
                  sum(money) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s
           FROM order_events WINDOW w AS (PARTITION BY user_id ORDER BY arrival_seq))
SELECT user_id, arrival_seq AS emit_seq, CAST(least(rn, 5) AS INTEGER) AS rows_in_window, s AS money_sum
FROM r WHERE rn % 3 = 0
"""

RUNNING_MAX_ORDER_SQL = """
SELECT arrival_seq, order_id, user_id, money, event_time, arrival_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY money DESC, arrival_seq) AS rn
  FROM order_events WHERE money IS NOT NULL)
WHERE rn = 1
"""

RUNNING_MAX_MONEY_PER_ROW_SQL = """
SELECT arrival_seq, user_id, money,
       max(money) OVER (PARTITION BY user_id ORDER BY arrival_seq ROWS UNBOUNDED PRECEDING) AS max_so_far
FROM order_events
"""

INTEGER_MEAN_ORDER_MONEY_SQL = """
SELECT user_id, sum(money) AS total, count(money) AS n,
       sign(sum(money)) * (abs(sum(money)) // count(money)) AS mean_money
FROM order_events WHERE money IS NOT NULL GROUP BY user_id
"""

SEEDED_SHARD_FOLD_SQL = """
SELECT CAST(10 + sum(10 + coalesce(s, 0)) AS BIGINT) AS total
FROM range(4) r(shard)
LEFT JOIN (SELECT arrival_seq % 4 AS shard, sum(money) AS s FROM order_events GROUP BY 1) USING (shard)
"""

SUM_OF_SHARD_MAXIMA_SQL = """
SELECT user_id, CAST(sum(m) AS BIGINT) AS total FROM (
  SELECT user_id, arrival_seq % 4 AS shard, greatest(0, coalesce(max(money), 0)) AS m
  FROM order_events GROUP BY 1, 2)
GROUP BY user_id
"""

SPLIT_ORDERS_BY_MONEY_PARITY_SQL = """
SELECT arrival_seq, CASE WHEN money IS NULL THEN 'none' WHEN abs(money) % 2 = 0 THEN 'even' ELSE 'odd' END AS route
FROM order_events
"""

LARGEST_ORDERS_SQL = """
SELECT position, arrival_seq, order_id, user_id, money FROM (
  SELECT *, row_number() OVER (ORDER BY money DESC, arrival_seq) AS position FROM order_events WHERE money IS NOT NULL)
WHERE position <= 10
"""

MERGED_ORDER_ACTIVITY_SQL = """
SELECT 'order' AS source, order_id AS id, epoch_ms(event_time) AS ts, CAST(money AS BIGINT) AS amount FROM order_events
UNION ALL
SELECT 'item' AS source, item_id AS id, event_ts AS ts, CAST(qty AS BIGINT) AS amount FROM order_items
"""

LATEST_MONEY_PER_USER_HASH_SQL = """
SELECT CAST(user_id AS VARCHAR) AS field, CAST(arg_max(money, arrival_seq) AS VARCHAR) AS value
FROM order_events WHERE money IS NOT NULL GROUP BY user_id
"""

ORDERS_AS_DOCUMENTS_SQL = """
SELECT order_id AS doc_id,
       CAST(json_object('order_id', order_id, 'user_id', user_id, 'money', money, 'event_time', event_time) AS VARCHAR)
         AS source
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY arrival_seq DESC) AS rn FROM order_events)
WHERE rn = 1
"""

USER_ORDER_WIDE_ROWS_SQL = """
SELECT user_id, struct_pack(order_id := order_id, money := money, event_time := event_time) AS latest
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrival_seq DESC) AS rn FROM order_events)
WHERE rn = 1
"""

ORDER_JSON_RELAY_SQL = """
SELECT arrival_seq, order_id AS msg_key,
       CAST(json_object('order_id', order_id, 'user_id', user_id, 'money', money, 'event_time', event_time,
                        'arrival_seq', arrival_seq) AS VARCHAR) AS value
FROM order_events WHERE money IS NOT NULL AND money > 0
"""

ORDER_STREAM_METRICS_SQL = """
SELECT count(*) AS rows, count_if(money IS NULL) AS null_money, count_if(money < 0) AS negative_money,
       CAST(coalesce(sum(money), 0) AS BIGINT) AS money_sum,
       count_if(epoch_us(arrival_ts) - event_time * 1000 > 60000000) AS late_rows
FROM order_events
"""
