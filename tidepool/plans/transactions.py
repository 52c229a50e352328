"""Card-transaction risk features.

Input is ``txn_lines``: one row per line of the daily flow files
(``flow/yyyy-MM-dd/part-NNN.txt``) and of the known-fraud reports
(``black/...``).  A line holds 43 ``|``-separated text fields.

Pipeline:

* :func:`parse_lines` splits, trims and validates lines (43 fields, card and
  country all digits, a parseable ``DD_DATE``); :func:`quarantine` keeps the
  rejected lines with a reason.
* :func:`transactions` keeps one row per (card, time, trace) of the flow
  files - flow lines are resent in later files - and adds typed helper columns.
* Feature groups are column builders over that table: conditional measures,
  trailing time and row frames per card, previous-event features, same-value
  counts, hourly and daily rollups.  :func:`transaction_features` puts them
  together for training samples or for scoring.

No task holds the whole history of a card: frames of rows are read in blocks,
frames of time by the hour (``operators/history.py``).  Hourly and daily
rollups aggregate first, so their windows run over at most one row per card
and hour or day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidepool.operators.history import BLOCK_ROWS, Measure, row_blocks, spread, trailing
from tidepool.operators.positions import time_bucket
from tidepool.session import read_back, read_table, run_dir

# The 43 fields of a transaction line, in file order.
TXN_COLUMNS = [
    "DD_DATE", "SD_FIID", "SD_TRAN_CDE", "MD_TRAN_AMT1", "MD_TRAN_AMT2", "MD_TRAN_AMT3", "SD_MSG_TYP",
    "SD_APPRV_CDE", "SD_RESP_CDE", "SD_CRD_VRFY_FLG", "SD_CVD_PRESENT_FLG", "SD_ORIG_CRNCY_CDE",
    "SD_ACQ_INST_ID_NUM", "SD_FRWD_INST_ID_NUM", "SD_RETL_ID", "SD_PT_SRV_COND_CDE", "SD_PT_SRV_ENTRY_MDE",
    "SD_PIN_IND", "SD_E_COM_FLG", "SD_TRACK1_2_IND", "SD_AUTH_SRC", "SD_ACCT_TYP", "SD_ACCT_STAT",
    "SD_TERM_ID", "SD_TERM_NAME_LOC", "SD_PAN", "SD_PIN_VERIFY_FLAG", "SD_ORIG_WIR_CNTRY_CDE",
    "SD_RETL_SIC_CDE", "SD_TRACE_NBR", "SD_PROC_CDE", "SD_TRAN_CDE_CAT", "SD_TRANRSPOUT", "ND_SIGN_ACCU",
    "SD_PIN_CHK", "SD_PIN_FLAG", "SD_PROD_IND", "SD_CITYNO", "SD_ICFLG", "SD_FALL_BACK", "SD_VISAECI_FLAG",
    "SD_MCUCAF_FLAG", "SD_MOTO_FLAG",
]
TIME_PATTERN = "yyyyMMdd HH:mm:ss.SSS"
FLOW_PREFIX = "flow/"
REPORT_PREFIX = "black/"
HOME = "156"
KEY = ["SD_PAN", "DD_DATE", "SD_TRACE_NBR"]
# The fields that features are made of.
FEATURE_FIELDS = [*KEY, "MD_TRAN_AMT1", "MD_TRAN_AMT3", "SD_ORIG_CRNCY_CDE", "SD_RETL_ID", "SD_ORIG_WIR_CNTRY_CDE",
                  "SD_RETL_SIC_CDE", "SD_TRAN_CDE_CAT", "SD_CITYNO"]

# Risk rules: country and merchant-code lists (codes compare as text).
HIGH_RISK_COUNTRIES_A = ["840", "372", "250"]
HIGH_RISK_MCC_A = ["5735", "4121"]
HIGH_RISK_COUNTRIES_C = ["076", "484", "356", "428", "124", "528"]
HIGH_RISK_MCC_C = ["4816", "5047", "5968", "0780", "5967", "5816"]

DAY = 86400
# Trailing horizons in seconds with their column labels.
TIME_HORIZONS = [(3600, "1h"), (12 * 3600, "12h"), (DAY, "1d"), (7 * DAY, "7d"), (15 * DAY, "15d"), (30 * DAY, "30d")]
ROW_SIZES = [1, 7, 15, 30]
SAME_VALUE_DAYS = [1, 7, 30]
# Defaults used to fill feature gaps: seconds since the previous transaction
# when there is none (30 days), flags false, other numbers 0.
GAP_DEFAULT = 30 * DAY


# ---------------------------------------------------------------- parsing

def _fields() -> Column:
    return F.transform(F.split(F.col("line"), "\\|", -1), lambda x: F.trim(x))


def split_lines(lines: DataFrame) -> DataFrame:
    """Trimmed fields, field count, parsed time and a rejection reason per line."""
    f = _fields()
    df = lines.select("file_name", "line_no", "line", f.alias("_f"))
    n = F.size("_f")
    pan_country = F.concat(F.col("_f")[25], F.col("_f")[27])
    ts = F.try_to_timestamp(F.col("_f")[0], F.lit(TIME_PATTERN))
    reason = (F.when(F.trim(F.col("line")) == "", F.lit("blank line"))
              .when(n != len(TXN_COLUMNS), F.concat(F.lit("field count "), n.cast("string")))
              .when(~pan_country.rlike("^[0-9]+$"), F.lit("card or country not digits"))
              .when(ts.isNull(), F.lit("bad DD_DATE")))
    return df.withColumn("txn_ts", F.when(n == len(TXN_COLUMNS), ts)).withColumn("reason", reason)


def parse_lines(lines: DataFrame, prefix: str = FLOW_PREFIX, keep_source: bool = False) -> DataFrame:
    """Valid lines of files starting with ``prefix`` as 43 trimmed text columns plus time columns."""
    df = split_lines(lines.where(F.col("file_name").startswith(prefix))).where(F.col("reason").isNull())
    cols = [F.col("_f")[i].alias(c) for i, c in enumerate(TXN_COLUMNS)]
    src = [F.col("file_name"), F.col("line_no")] if keep_source else []
    return df.select(*src, *cols, "txn_ts",
                     F.to_date("txn_ts").alias("LOCAL_DATE"),
                     F.date_format("txn_ts", "HH:mm:ss").alias("LOCAL_TIME"))


def quarantine(lines: DataFrame, prefix: str = FLOW_PREFIX) -> DataFrame:
    """Rejected lines with file name, line number and reason."""
    return (split_lines(lines.where(F.col("file_name").startswith(prefix)))
            .where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"))


def ingest_card_transactions(lines: DataFrame, out_path: str, quarantine_path: str | None = None,
                             mode: str = "errorifexists") -> None:
    """Store valid flow lines as Parquet partitioned by ``LOCAL_DATE``; rejected lines go to ``quarantine_path``.

    ``mode`` is the save mode (``"overwrite"`` replaces an earlier load).
    """
    # Rows of a date go together, but Spark splits dates that are too large for one task.
    (parse_lines(lines).hint("rebalance", "LOCAL_DATE")
     .write.mode(mode).partitionBy("LOCAL_DATE").parquet(out_path))
    if quarantine_path:
        quarantine(lines).write.mode(mode).parquet(quarantine_path)


INGESTED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TXN_COLUMNS]
    + [T.StructField("txn_ts", T.TimestampType()), T.StructField("LOCAL_TIME", T.StringType()),
       T.StructField("LOCAL_DATE", T.DateType())])


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """Read an ingested folder back in the ingest column order."""
    return read_back(spark, path, INGESTED_SCHEMA).select(*TXN_COLUMNS, "txn_ts", "LOCAL_DATE", "LOCAL_TIME")


def one_per_key(df: DataFrame, keys=KEY) -> DataFrame:
    """One row per key; of several copies, the one from the earliest file and line."""
    payload = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*payload), F.struct("file_name", "line_no")).alias("r"))
    return best.select(*keys, *[F.col(f"r.{c}").alias(c) for c in payload])


def _amount(col: str) -> Column:
    return F.when(F.col(col) == "", F.lit(0).cast("decimal(18,2)")).otherwise(F.col(col).try_cast("decimal(18,2)"))


def transactions(lines: DataFrame, prefix: str = FLOW_PREFIX, fields: list[str] = FEATURE_FIELDS) -> DataFrame:
    """De-duplicated valid transactions: the given ``fields`` and typed helper columns.

    ``secs`` is whole epoch seconds, ``amt`` the authorised amount
    (``MD_TRAN_AMT3``, empty as 0) and ``purchase`` that amount for purchases
    (category ``PU``), else null.
    """
    needed = parse_lines(lines, prefix, keep_source=True).select(
        "file_name", "line_no", *fields, "txn_ts", "LOCAL_DATE", "LOCAL_TIME")
    df = one_per_key(needed).drop("file_name", "line_no")
    return (df.withColumn("secs", F.unix_seconds("txn_ts"))
            .withColumn("amt", _amount("MD_TRAN_AMT3"))
            .withColumn("purchase", F.when(F.col("SD_TRAN_CDE_CAT") == "PU", F.col("amt"))))


# ---------------------------------------------------------------- measures

def measure_columns(repayment: Column | None = None) -> dict[str, Column]:
    """Conditional amounts: the amount where a rule holds, else null."""
    amt = F.col("amt")
    cat = F.col("SD_TRAN_CDE_CAT")
    c = F.col("SD_ORIG_WIR_CNTRY_CDE")
    m = F.col("SD_RETL_SIC_CDE")
    pu = cat == "PU"
    abroad = c != HOME
    rules = {
        "cash_amt": cat == "CA",
        "consume_amt": pu,
        "china_amt": pu & (c == HOME),
        "abroad_amt": pu & abroad,
        "high_risk_country_a_amt": pu & c.isin(*HIGH_RISK_COUNTRIES_A),
        "high_risk_mcc_a_amt": pu & abroad & m.isin(*HIGH_RISK_MCC_A),
        "high_risk_country_c_amt": pu & c.isin(*HIGH_RISK_COUNTRIES_C),
        "high_risk_mcc_c_amt": pu & abroad & m.isin(*HIGH_RISK_MCC_C),
        "rmb_amt": pu & (F.col("SD_ORIG_CRNCY_CDE") == HOME),
        "no_rmb_amt": pu & abroad,
    }
    out = {name: F.when(rule, amt) for name, rule in rules.items()}
    if repayment is not None:
        out["repayment_amt"] = F.when(repayment, amt)
    return out


def conditional_amount_measures(txn: DataFrame) -> DataFrame:
    return txn.select(*KEY, *[v.alias(k) for k, v in measure_columns().items()])


# ---------------------------------------------------------------- per-transaction windows

def card_blocks(txn: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Transactions in window groups that hold the 30 rows before each of their own rows."""
    return row_blocks(txn, ["SD_PAN"], ["txn_ts", "SD_TRACE_NBR"], time_bucket("txn_ts"), max(ROW_SIZES), block_rows)


def card_rows() -> Window:
    return Window.partitionBy("SD_PAN", "block").orderBy("txn_ts", "SD_TRACE_NBR")


def _prev_rows(n: int) -> Window:
    return card_rows().rowsBetween(-n, -1)


def time_frames(txn: DataFrame, *measures: Measure, points: DataFrame | None = None, keep: Sequence[str] = (),
                times: DataFrame | None = None) -> DataFrame:
    """``measures`` over each card's earlier transactions, the current second left out; keeps ``secs``.

    One row for each of ``points``, transactions of ``txn``, with their columns ``keep``; by default for all.
    ``times`` is as in :func:`~tidepool.operators.history.trailing`.
    """
    return trailing(txn, txn if points is None else points, ["SD_PAN"], [*KEY, "secs", *keep], measures, "secs", times)


def amount_measures(horizons: list[tuple[int, str]] = TIME_HORIZONS) -> list[Measure]:
    return [Measure(f, "purchase", {f"purchase_{f}_{label}": h // 3600 for h, label in horizons})
            for f in ("sum", "count", "max")]


ACTIVE_HOURS = [Measure("min", "LOCAL_TIME", {"earliest_time": 720}), Measure("max", "LOCAL_TIME", {"latest_time": 720})]


def trailing_row_columns() -> list[Column]:
    p = F.col("purchase").cast("double")
    cols = []
    for n in ROW_SIZES:
        w = _prev_rows(n)
        cols += [F.max(p).over(w).alias(f"purchase_max_{n}t"),
                 F.avg(p).over(w).alias(f"purchase_avg_{n}t"),
                 F.stddev_pop(p).over(w).alias(f"purchase_std_{n}t")]
    return cols


def previous_event_columns() -> list[Column]:
    w = card_rows()
    prev_s = F.lag("secs").over(w)
    prev_c = F.lag("SD_ORIG_WIR_CNTRY_CDE").over(w)
    c = F.col("SD_ORIG_WIR_CNTRY_CDE")
    return [(F.col("secs") - prev_s).alias("gap_seconds"),
            prev_c.alias("prev_country"),
            (c != prev_c).alias("country_changed"),
            ((c == HOME) == (prev_c == HOME)).alias("same_home_abroad")]


def with_same_value_rows(rows: DataFrame, values: dict[str, str], row_sizes=ROW_SIZES) -> DataFrame:
    """Add same-value counts over row frames of a block: the ``n`` previous rows plus the current one.

    For each ``prefix -> column``, how many rows of the frame hold its newest
    non-null value; 0 if it has none.  The frame of the largest size is read
    once, at most 31 rows; smaller ones are its first part.
    """
    frame = card_rows().rowsBetween(-max(row_sizes), 0)
    recent = F.reverse(F.collect_list(F.struct(*[F.col(c).alias(p) for p, c in values.items()])).over(frame))

    def like_newest(found: Column) -> Column:
        # The frame's values are bound to a variable: inside the filter, they would be gathered again for each value.
        return F.transform(F.array(F.array_compact(found)), lambda known: F.size(F.filter(known, lambda v: v == known[0])))[0]

    counts = {f"{p}_{n}t": like_newest(F.slice(F.col("_recent")[p], 1, n + 1)) for p in values for n in row_sizes}
    return rows.withColumn("_recent", recent).withColumns(counts).drop("_recent")


def with_last_values(txn: DataFrame, values: dict[str, str]) -> tuple[DataFrame, list[Measure]]:
    """Columns and measures that find the newest non-null value of each ``prefix -> column`` before a transaction."""
    known = {f"known_{p}": F.when(F.col(c).isNotNull(), F.struct("txn_ts", "SD_TRACE_NBR", F.col(c).cast("string").alias("v")))
             for p, c in values.items()}
    span = max(SAME_VALUE_DAYS) * 24
    return txn.withColumns(known), [Measure("max", f"known_{p}", {f"last_{p}": span}) for p in values]


def same_value_time_counts(known: DataFrame, last: DataFrame, prefixes: list[str], days=SAME_VALUE_DAYS) -> DataFrame:
    """Same-value counts over time frames: how many of the card's rows share the frame's last non-null value.

    ``known`` has the columns of :func:`with_last_values`, ``last`` its
    measures.  Rows are counted per card and value, so this is a look back over
    the history of that pair.
    """
    def by_value(rows: DataFrame, column: str, *more: str) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(p).alias("series"), F.col(f"{column}_{p}.v").alias("value")) for p in prefixes]))
        return rows.select("SD_PAN", "secs", *more, pairs.alias("pair")).select(
            "SD_PAN", "secs", *more, "pair.*").filter("value IS NOT NULL")

    frames = {f"n_{d}": d * 24 for d in days}
    points = by_value(last, "last", *KEY[1:]).withColumn("card", F.col("SD_PAN"))
    counted = trailing(by_value(known, "known"), points, ["SD_PAN", "series", "value"],
                       ["card", *KEY[1:], F.col("series").alias("of")], [Measure("count", "SD_PAN", frames)])
    return counted.groupBy(F.col("card").alias("SD_PAN"), *KEY[1:]).agg(*[
        F.max(F.when(F.col("of") == p, F.col(f"n_{d}"))).cast("int").alias(f"{p}_{d}d") for p in prefixes for d in days])


def _ratio(num: Column, den: Column) -> Column:
    return F.when(num.isNull() | den.isNull() | (F.abs(den) < 1e-9), F.lit(None).cast("double")).otherwise(num / den)


def deviation_columns() -> list[Column]:
    p = F.col("purchase").cast("double")
    a = F.col("amt").cast("double")
    w = _prev_rows(30)
    mx, mu, sd = F.max(p).over(w), F.avg(p).over(w), F.stddev_pop(p).over(w)
    return [_ratio(a, mx).alias("amt_to_max"), _ratio(a, mu).alias("amt_to_mean"),
            _ratio(a - mu, sd).alias("amt_zscore")]


def trend_time_columns() -> list[Column]:
    """Ratios of mean purchases over days, from the columns of :func:`amount_measures`."""
    mean = {d: F.col(f"purchase_sum_{d}d").cast("double") / F.col(f"purchase_count_{d}d") for d in (1, 7, 15)}
    return [_ratio(mean[1], mean[7]).alias("ratio_1d_7d"), _ratio(mean[7], mean[15]).alias("ratio_7d_15d")]


def trend_row_columns() -> list[Column]:
    mean = {n: F.avg(F.col("purchase").cast("double")).over(_prev_rows(n)) for n in (1, 7, 15)}
    return [_ratio(mean[1], mean[7]).alias("ratio_1t_7t"), _ratio(mean[7], mean[15]).alias("ratio_7t_15t")]


def _row_features(txn: DataFrame, columns: list[Column], block_rows: int) -> DataFrame:
    return card_blocks(txn, block_rows).select("own", *KEY, *columns).filter("own").drop("own")


def previous_transaction_features(txn: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    return _row_features(txn, previous_event_columns(), block_rows)


def same_merchant_counts(txn: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    m = txn.withColumn("_m", F.when(F.col("SD_RETL_ID") != "", F.col("SD_RETL_ID")))
    rows = with_same_value_rows(card_blocks(m, block_rows), {"same_merchant": "_m"}).filter("own").select(
        *KEY, *[f"same_merchant_{n}t" for n in ROW_SIZES])
    known, measures = with_last_values(m, {"same_merchant": "_m"})
    last = stored(time_frames(known, *measures), "last_merchants")  # read three times
    counts = same_value_time_counts(known, last, ["same_merchant"])
    return rows.join(counts, KEY, "left").fillna(0)


def card_active_hours(txn: DataFrame) -> DataFrame:
    return time_frames(txn, *ACTIVE_HOURS).drop("secs")


def amount_deviation_features(txn: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    return _row_features(txn, deviation_columns(), block_rows)


def card_trend_ratios(txn: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    rows = _row_features(txn, [F.col("secs"), F.col("place"), *trend_row_columns()], block_rows).dropna(subset=KEY)
    # Ratios over rows travel with their transaction, so the two kinds need no join; its place tells repeated keys apart.
    ratios = ["ratio_1t_7t", "ratio_7t_15t"]
    found = time_frames(txn, *amount_measures([(d * DAY, f"{d}d") for d in (1, 7, 15)])[:2],
                        points=rows, keep=["place", *ratios], times=txn)
    return found.select(*KEY, *trend_time_columns(), *ratios)


def amount_columns() -> list[Column]:
    """Sum, count and maximum for each horizon, as typed columns."""
    kinds = {"sum": "decimal(28,2)", "count": "bigint", "max": "decimal(18,2)"}
    return [F.col(f"purchase_{k}_{label}").cast(t).alias(f"purchase_{k}_{label}") for _, label in TIME_HORIZONS
            for k, t in kinds.items()]


def card_trailing_amount_features(txn: DataFrame) -> DataFrame:
    return time_frames(txn, *amount_measures()).select(*KEY, *amount_columns())


def card_trailing_row_features(txn: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    return _row_features(txn, trailing_row_columns(), block_rows)


# ---------------------------------------------------------------- hourly buckets

def card_merchant_hourly_buckets(txn: DataFrame) -> DataFrame:
    """Purchase and cash max, count and sum per card, merchant and clock hour."""
    amt = F.col("amt")
    pu = F.when(F.col("SD_TRAN_CDE_CAT") == "PU", amt)
    ca = F.when(F.col("SD_TRAN_CDE_CAT") == "CA", amt)
    return (txn.groupBy("SD_PAN", "SD_RETL_ID", F.date_trunc("hour", "txn_ts").alias("hour_start"))
            .agg(F.max(pu).alias("purchase_max"), F.count(pu).alias("purchase_count"), F.sum(pu).alias("purchase_sum"),
                 F.max(ca).alias("cash_max"), F.count(ca).alias("cash_count"), F.sum(ca).alias("cash_sum")))


HOURLY_MEASURES = ["cash_amt", "consume_amt", "china_amt", "abroad_amt", "high_risk_country_a_amt",
                   "high_risk_mcc_a_amt", "rmb_amt"]


def _deviation(n: Column, total: Column, squares: Column) -> Column:
    """Population deviation of ``n`` decimals from their sum and sum of squares; exact before the root unless they are huge."""
    exact = F.try_subtract(F.try_multiply(n, squares), F.try_multiply(total, total)).cast("double")
    rough = F.greatest(n * squares.cast("double") - total.cast("double") * total.cast("double"), F.lit(0.0))
    return F.when(n > 0, F.sqrt(F.coalesce(exact, rough)) / n)


def hourly_rollup_features(txn: DataFrame) -> DataFrame:
    """Per (card, merchant, hour) bucket aggregates rolled over six horizons per card.

    Buckets hold max, count and sum of each hourly measure.  Rolled frames are
    the card's buckets of the preceding hours (the current hour left out);
    rolled counts add up transactions.  Also the population deviation of bucket
    purchase sums per card, purchase count and sum per (card, merchant) over
    the same horizons, and short-over-long ratios of mean amounts.

    A card's frames are the same for all its merchants in an hour, so they are
    read from one row per card and hour.
    """
    measures = measure_columns()
    base = txn.select("SD_PAN", "SD_RETL_ID", F.date_trunc("hour", "txn_ts").alias("hour_start"),
                      *[measures[m].alias(m) for m in HOURLY_MEASURES])
    aggs = []
    for m in HOURLY_MEASURES:
        aggs += [F.max(m).alias(f"{m}_max_hour"), F.count(m).alias(f"{m}_count_hour"), F.sum(m).alias(f"{m}_sum_hour")]
    buckets = stored(base.groupBy("SD_PAN", "SD_RETL_ID", "hour_start").agg(*aggs).withColumn(
        "hour_secs", F.unix_seconds("hour_start")), "hourly_buckets")
    merge = {"max": F.max, "count": F.sum, "sum": F.sum}
    spent = F.col("consume_amt_sum_hour")
    hours = buckets.groupBy("SD_PAN", "hour_secs").agg(
        *[f(f"{m}_{k}_hour").alias(f"{m}_{k}") for m in HOURLY_MEASURES for k, f in merge.items()],
        F.count(spent).alias("buckets"), F.try_sum(F.try_multiply(spent, spent)).alias("squares"))

    card = Window.partitionBy("SD_PAN").orderBy("hour_secs")
    pair = Window.partitionBy("SD_PAN", "SD_RETL_ID").orderBy("hour_secs")
    of_card, of_pair, deviations = [], [], []
    for h, label in TIME_HORIZONS:
        w = card.rangeBetween(-h, -1)
        for m in HOURLY_MEASURES:
            of_card += [F.max(f"{m}_max").over(w).alias(f"{m}_max_card_{label}"),
                        F.coalesce(F.sum(f"{m}_count").over(w), F.lit(0)).alias(f"{m}_count_card_{label}"),
                        F.sum(f"{m}_sum").over(w).alias(f"{m}_sum_card_{label}")]
        of_card += [F.sum("buckets").over(w).alias(f"buckets_{label}"), F.try_sum("squares").over(w).alias(f"squares_{label}")]
        deviations.append(_deviation(F.col(f"buckets_{label}"), F.col(f"consume_amt_sum_card_{label}"),
                                     F.col(f"squares_{label}")).alias(f"consume_amt_std_card_{label}"))
        wp = pair.rangeBetween(-h, -1)
        of_pair += [F.coalesce(F.sum("consume_amt_count_hour").over(wp), F.lit(0)).alias(f"consume_amt_count_pair_{label}"),
                    F.sum("consume_amt_sum_hour").over(wp).alias(f"consume_amt_sum_pair_{label}")]
    by_hour = spread(hours, "SD_PAN").select("SD_PAN", "hour_secs", *of_card).select("*", *deviations)
    rolled = spread(buckets, "SD_PAN", "SD_RETL_ID").select("*", *of_pair).join(by_hour, ["SD_PAN", "hour_secs"])
    ratios = []
    for m in ("cash_amt", "consume_amt"):
        mean = {lbl: F.col(f"{m}_sum_card_{lbl}").cast("double") / F.col(f"{m}_count_card_{lbl}")
                for lbl in ("1d", "7d", "15d")}
        ratios += [_ratio(mean["1d"], mean["7d"]).alias(f"{m}_mean_ratio_1d_7d"),
                   _ratio(mean["7d"], mean["15d"]).alias(f"{m}_mean_ratio_7d_15d")]
    rolled_names = [c for _, label in TIME_HORIZONS for c in (
        *[f"{m}_{k}_card_{label}" for m in HOURLY_MEASURES for k in merge], f"consume_amt_std_card_{label}",
        f"consume_amt_count_pair_{label}", f"consume_amt_sum_pair_{label}")]
    return rolled.select(*buckets.columns, *rolled_names, *ratios).drop("hour_secs")


# ---------------------------------------------------------------- daily rollups

DAILY_SUM_COUNT_MAX = ["cash_amt", "consume_amt", "repayment_amt"]
DAILY_WITH_AVG = ["no_rmb_amt", "rmb_amt", "china_amt", "abroad_amt", "high_risk_country_a_amt",
                  "high_risk_country_c_amt", "high_risk_mcc_a_amt", "high_risk_mcc_c_amt"]
DAILY_ROLL_DAYS = [7, 15, 30]


def card_daily_rollup_features(txn: DataFrame, repayment: Column | None = None) -> DataFrame:
    """45 daily aggregates per (card, day), then 23 sums and 11 maxima over 7, 15 and 30 days.

    Daily: sum, count and max of cash, purchase and repayment amounts; sum,
    count, max and mean of eight geography and risk measures; the day's lists
    of purchase amounts, cities and merchants; and the sum of squared purchase
    amounts.  Rolling windows end on the day (today included).  Repayment is a
    caller's rule (``repayment``); without one it stays null.
    """
    measures = measure_columns(repayment if repayment is not None else F.lit(False))
    base = txn.select("SD_PAN", "LOCAL_DATE", "SD_CITYNO", "SD_RETL_ID",
                      *[measures[m].alias(m) for m in DAILY_SUM_COUNT_MAX + DAILY_WITH_AVG])
    aggs = []
    for m in DAILY_SUM_COUNT_MAX:
        aggs += [F.sum(m).alias(f"{m}_sum_day"), F.count(m).alias(f"{m}_count_day"), F.max(m).alias(f"{m}_max_day")]
    for m in DAILY_WITH_AVG:
        aggs += [F.sum(m).alias(f"{m}_sum_day"), F.count(m).alias(f"{m}_count_day"),
                 F.max(m).alias(f"{m}_max_day"), F.avg(m).alias(f"{m}_avg_day")]
    aggs += [F.collect_list("consume_amt").alias("consume_amt_list_day"),
             F.collect_list("SD_CITYNO").alias("city_list_day"),
             F.collect_list("SD_RETL_ID").alias("merchant_list_day"),
             F.sum(F.col("consume_amt") * F.col("consume_amt")).alias("consume_amt_square_sum_day")]
    daily = base.groupBy("SD_PAN", "LOCAL_DATE").agg(*aggs).withColumn("_day", F.unix_date("LOCAL_DATE"))
    measures_all = DAILY_SUM_COUNT_MAX + DAILY_WITH_AVG
    summed = [f"{m}_{k}_day" for m in measures_all for k in ("sum", "count")] + ["consume_amt_square_sum_day"]
    maxed = [f"{m}_max_day" for m in measures_all]
    cols = []
    for n in DAILY_ROLL_DAYS:
        w = Window.partitionBy("SD_PAN").orderBy("_day").rangeBetween(-(n - 1), 0)
        cols += [F.sum(c).over(w).alias(c.replace("_day", f"_{n}d")) for c in summed]
        cols += [F.max(c).over(w).alias(c.replace("_day", f"_{n}d")) for c in maxed]
    return daily.select("*", *cols).drop("_day")


def card_merchant_daily_pairs(txn: DataFrame) -> DataFrame:
    """Per (card, merchant, day with a purchase): purchase sum and count over 7 and 15 days."""
    daily = (txn.where(F.col("purchase").isNotNull())
             .groupBy("SD_PAN", "SD_RETL_ID", F.col("LOCAL_DATE").alias("txn_date"))
             .agg(F.sum("purchase").alias("_s"), F.count("purchase").alias("_n"))
             .withColumn("_day", F.unix_date("txn_date")))
    cols = []
    for n in (7, 15):
        w = Window.partitionBy("SD_PAN", "SD_RETL_ID").orderBy("_day").rangeBetween(-(n - 1), 0)
        cols += [F.sum("_s").over(w).cast("decimal(28,2)").alias(f"sum_{n}d"),
                 F.sum("_n").over(w).alias(f"count_{n}d")]
    return daily.select("SD_PAN", "SD_RETL_ID", "txn_date", *cols)


# ---------------------------------------------------------------- training and scoring

def per_transaction_features(txn: DataFrame, block_rows: int = BLOCK_ROWS, wanted: Column | None = None) -> DataFrame:
    """All per-transaction history features, one row per ``wanted`` transaction; every transaction is history.

    One pass over blocks of rows, one over time frames and one that counts
    repeated values; the three are joined on the transaction key.
    """
    txn = txn.withColumns({"_m": F.when(F.col("SD_RETL_ID") != "", F.col("SD_RETL_ID")),
                           "_city": F.when(F.col("SD_CITYNO") != "", F.col("SD_CITYNO")),
                           "wanted": F.lit(True) if wanted is None else wanted})
    same = {"same_purchase": "purchase", "same_city": "_city", "same_merchant": "_m"}
    rows = with_same_value_rows(card_blocks(txn, block_rows), same)
    geo = []
    for m, rule in measure_columns().items():
        if m in ("china_amt", "abroad_amt", "high_risk_country_a_amt", "high_risk_mcc_a_amt"):
            v = rule.cast("double")
            for n in ROW_SIZES:
                geo += [F.avg(v).over(_prev_rows(n)).alias(f"{m}_avg_{n}t"), F.max(v).over(_prev_rows(n)).alias(f"{m}_max_{n}t")]
    rows = rows.select(
        "own", "wanted", *KEY, "SD_RETL_ID", "txn_ts", "LOCAL_DATE", "MD_TRAN_AMT1",
        *[f"{p}_{n}t" for p in same for n in ROW_SIZES],
        *previous_event_columns(), *trailing_row_columns(), *deviation_columns(), *trend_row_columns(), *geo,
    ).filter("own AND wanted").drop("own", "wanted")

    known, last_values = with_last_values(txn, same)
    times = stored(time_frames(known, *amount_measures(), *ACTIVE_HOURS, *last_values, points=known.filter("wanted")),
                   "time_frames")
    counts = same_value_time_counts(known, times, list(same))
    times = times.select(*KEY, *amount_columns(), "earliest_time", "latest_time", *trend_time_columns())
    return rows.join(times, KEY).join(counts, KEY, "left").fillna(0, [f"{p}_{d}d" for p in same for d in SAME_VALUE_DAYS])


def _fill_defaults(df: DataFrame) -> DataFrame:
    """Gap becomes 30 days, flags false, other numbers 0; empty or 'null' text a default."""
    fills = {}
    for f in df.schema.fields:
        t = f.dataType.typeName()
        if f.name == "gap_seconds":
            fills[f.name] = F.coalesce(F.col(f.name), F.lit(GAP_DEFAULT))
        elif t == "boolean":
            fills[f.name] = F.coalesce(F.col(f.name), F.lit(False))
        elif t in ("integer", "long", "double", "decimal", "float", "short"):
            fills[f.name] = F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType))
        elif t == "string" and f.name in ("prev_country",):
            fills[f.name] = F.when(F.col(f.name).isNull() | F.col(f.name).isin("", "null"), F.lit("none")) \
                .otherwise(F.col(f.name))
    return df.withColumns(fills)


def transaction_features(txn: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Hourly and per-transaction features of ``wanted`` transactions joined on real keys, gaps filled.

    Hourly features join on (card, merchant, hour) and per-transaction features
    on the transaction key, so no transaction is repeated.
    """
    per_txn = per_transaction_features(txn, wanted=wanted).withColumn("hour_start", F.date_trunc("hour", "txn_ts"))
    hourly = hourly_rollup_features(txn)
    # The running hour holds the transaction itself and later ones; only earlier hours are history.
    hourly = hourly.drop(*(c for c in hourly.columns if c.endswith("_hour")))
    joined = per_txn.join(hourly, ["SD_PAN", "SD_RETL_ID", "hour_start"], "left")
    return _fill_defaults(joined)


def transaction_training_features(txn: DataFrame, samples: DataFrame, out_path: str | None = None) -> DataFrame:
    """Features for every row of every numbered sample set; optionally export CSV.

    Sample rows name a transaction by card, time text and trace number; rows
    that match no transaction keep their key with default features.
    """
    s = samples.select("sample_set", F.col("card_no").alias("SD_PAN"), F.col("txn_time").alias("DD_DATE"),
                       F.col("trace_no").alias("SD_TRACE_NBR"))
    feats = transaction_features(txn)
    out = _fill_defaults(s.join(feats, KEY, "left"))
    if out_path:
        out = stored(out, "training_rows")  # computed once for the export and the caller
        (out.drop("LOCAL_DATE").write.mode("errorifexists").option("header", True)
         .partitionBy("sample_set").csv(out_path))
    return out


def transaction_scoring_features(txn: DataFrame, start: str) -> DataFrame:
    """Features for transactions dated ``start`` or later with non-negative filter amount.

    Frames are read for these transactions only, but over the full history:
    rows before ``start`` and with other amounts still feed the features.
    """
    amt1 = F.col("MD_TRAN_AMT1").try_cast("decimal(18,2)")
    return transaction_features(txn, (F.col("LOCAL_DATE") >= F.lit(start).cast("date")) & (amt1 >= 0))


# ---------------------------------------------------------------- lookup tables and reports

def class_lines(mcc_lines: DataFrame) -> DataFrame:
    """Class lines in file order: trimmed, holding ``=``, not comments."""
    return (mcc_lines.select("line_no", F.trim("line").alias("t"))
            .where(F.col("t").contains("=") & ~F.col("t").startswith("#")))


def merchant_classes(mcc_lines: DataFrame) -> DataFrame:
    """``(code, class_index)`` from ``name=code,code`` lines; a repeated code keeps the last class.

    The class table is a small fixed list, so numbering its lines with one
    global window is cheap.
    """
    numbered = class_lines(mcc_lines).withColumn(
        "class_index", (F.row_number().over(Window.orderBy("line_no")) - 1).cast("int"))
    codes = numbered.select("class_index", F.explode(F.split(F.expr("substr(t, instr(t, '=') + 1)"), ",")).alias("c"))
    codes = codes.select(F.trim("c").alias("code"), "class_index").where(F.col("code") != "")
    return codes.groupBy("code").agg(F.max("class_index").alias("class_index"))


def merchant_class_codes(lines: DataFrame, mcc_lines: DataFrame) -> DataFrame:
    """Class position of every merchant code seen in valid flow lines; unknown codes get the class count."""
    classes = merchant_classes(mcc_lines)
    n_classes = class_lines(mcc_lines).agg(F.count(F.lit(1)).cast("int")).scalar()
    codes = parse_lines(lines).select(F.col("SD_RETL_SIC_CDE").alias("code")).distinct()
    # The class table is a small, fixed lookup list: broadcast it.
    return (codes.join(F.broadcast(classes), "code", "left")
            .select("code", F.coalesce(F.col("class_index"), n_classes).cast("int").alias("class_index")))


def reported_cards_seen_in_flow(lines: DataFrame) -> DataFrame:
    flow = parse_lines(lines, FLOW_PREFIX).select("SD_PAN")
    reported = parse_lines(lines, REPORT_PREFIX).select("SD_PAN")
    return reported.intersect(flow)


def flow_rows_not_reported(lines: DataFrame) -> DataFrame:
    flow = parse_lines(lines, FLOW_PREFIX, keep_source=True).select("file_name", "line_no", *KEY)
    reported = parse_lines(lines, REPORT_PREFIX).select(*KEY)
    return flow.join(reported, KEY, "left_anti").select("file_name", "line_no", *KEY)


def dedupe_fraud_reports(lines: DataFrame) -> DataFrame:
    """One row per (card, time, trace) of valid fraud-report lines."""
    rep = parse_lines(lines, REPORT_PREFIX, keep_source=True).select(
        "file_name", "line_no", *KEY, "SD_TRAN_CDE_CAT", "MD_TRAN_AMT3", "SD_RETL_ID", "txn_ts")
    return one_per_key(rep).select(*KEY, "SD_TRAN_CDE_CAT", "MD_TRAN_AMT3", "SD_RETL_ID", "txn_ts")


def write_fraud_reports(reports: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store de-duplicated reports as Parquet partitioned by transaction date."""
    reports.withColumn("LOCAL_DATE", F.to_date("txn_ts")).write.mode(mode).partitionBy("LOCAL_DATE").parquet(path)


def whole_file_texts(lines: DataFrame) -> DataFrame:
    """Each file reassembled as one row: lines in order joined by a line feed."""
    return (lines.groupBy("file_name")
            .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_l"), F.count(F.lit(1)).alias("n_lines"))
            .select("file_name", F.array_join(F.transform("_l", lambda x: x["line"]), "\n").alias("content"), "n_lines"))


def lines_containing(lines: DataFrame, text: str) -> DataFrame:
    """File and line number of lines holding ``text`` (case-sensitive)."""
    return lines.where(F.col("line").contains(text)).select("file_name", "line_no")


def read_merged_schemas(spark: SparkSession, path: str) -> DataFrame:
    """Read date-partitioned Parquet whose files differ in columns, merging the schemas."""
    return spark.read.option("mergeSchema", True).parquet(path)


# ---------------------------------------------------------------- jobs over a table folder

def txn_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "txn_lines")


def flow(spark: SparkSession, base: str) -> DataFrame:
    return transactions(txn_lines(spark, base))


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written once below the shared folder and read back."""
    path = run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return read_back(table.sparkSession, path, table.schema)


def stored_flow(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned flow transactions written once below the shared folder and read back.

    Feature builders read the cleaned table several times (per-card windows,
    same-value counts, hourly rollups); storing it once avoids re-parsing the
    text lines for each and cuts the lineage, so a lost executor recomputes
    from the stored table rather than from the raw lines.
    """
    return stored(flow(spark, base), "flow_transactions")


def ingest_card_transactions_query(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "ingest")
    ingest_card_transactions(txn_lines(spark, base), f"{out}/flow", f"{out}/quarantine", mode="overwrite")
    return read_ingested(spark, f"{out}/flow")


def dedupe_fraud_reports_query(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "fraud_reports")
    reports = dedupe_fraud_reports(txn_lines(spark, base))
    write_fraud_reports(reports, out)
    schema = T.StructType(reports.schema.fields + [T.StructField("LOCAL_DATE", T.DateType())])
    return read_back(spark, out, schema).select(*KEY, "SD_TRAN_CDE_CAT", "MD_TRAN_AMT3", "SD_RETL_ID", "txn_ts")


def conditional_amount_measures_query(spark: SparkSession, base: str) -> DataFrame:
    return conditional_amount_measures(flow(spark, base))


def previous_transaction_features_query(spark: SparkSession, base: str) -> DataFrame:
    return previous_transaction_features(stored_flow(spark, base))


def same_merchant_counts_query(spark: SparkSession, base: str) -> DataFrame:
    return same_merchant_counts(stored_flow(spark, base))


def card_active_hours_query(spark: SparkSession, base: str) -> DataFrame:
    return card_active_hours(stored_flow(spark, base))


def amount_deviation_features_query(spark: SparkSession, base: str) -> DataFrame:
    return amount_deviation_features(stored_flow(spark, base))


def card_trend_ratios_query(spark: SparkSession, base: str) -> DataFrame:
    return card_trend_ratios(stored_flow(spark, base))


def card_trailing_amount_features_query(spark: SparkSession, base: str) -> DataFrame:
    return card_trailing_amount_features(stored_flow(spark, base))


def card_trailing_row_features_query(spark: SparkSession, base: str) -> DataFrame:
    return card_trailing_row_features(stored_flow(spark, base))


def card_merchant_hourly_buckets_query(spark: SparkSession, base: str) -> DataFrame:
    return card_merchant_hourly_buckets(flow(spark, base))


def card_merchant_daily_pairs_query(spark: SparkSession, base: str) -> DataFrame:
    return card_merchant_daily_pairs(flow(spark, base))


def card_daily_rollup_features_query(spark: SparkSession, base: str) -> DataFrame:
    return card_daily_rollup_features(flow(spark, base))


def transaction_training_features_query(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "training_features")
    return transaction_training_features(stored_flow(spark, base), read_table(spark, base, "txn_samples"), out)


def transaction_scoring_features_query(spark: SparkSession, base: str) -> DataFrame:
    return transaction_scoring_features(stored_flow(spark, base), "2024-03-15")


def merchant_class_codes_query(spark: SparkSession, base: str) -> DataFrame:
    return merchant_class_codes(txn_lines(spark, base), read_table(spark, base, "mcc_lines"))


def reported_cards_seen_in_flow_query(spark: SparkSession, base: str) -> DataFrame:
    return reported_cards_seen_in_flow(txn_lines(spark, base))


def flow_rows_not_reported_query(spark: SparkSession, base: str) -> DataFrame:
    return flow_rows_not_reported(txn_lines(spark, base))


def whole_file_texts_query(spark: SparkSession, base: str) -> DataFrame:
    return whole_file_texts(txn_lines(spark, base))


def txn_lines_containing_query(spark: SparkSession, base: str) -> DataFrame:
    return lines_containing(txn_lines(spark, base), "CASHW")


# ---------------------------------------------------------------- the same answers in plain SQL (tables as views)

# Valid lines (43 trimmed fields, card and country digits, parseable time) and
# the de-duplicated flow transactions ``t`` with typed helper columns.
TXN_CTE_SQL = """
lines_split AS (
  SELECT file_name, line_no, list_transform(string_split(line, '|'), lambda x: trim(x)) AS f FROM txn_lines
),
valid_lines AS (
  SELECT file_name, line_no, f, try_strptime(f[1], '%Y%m%d %H:%M:%S.%g') AS txn_ts
  FROM lines_split
  WHERE len(f) = 43 AND regexp_full_match(f[26] || f[28], '[0-9]+')
    AND try_strptime(f[1], '%Y%m%d %H:%M:%S.%g') IS NOT NULL
),
flow_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY f[26], f[1], f[30] ORDER BY file_name, line_no) AS rn
    FROM valid_lines WHERE starts_with(file_name, 'flow/'))
  WHERE rn = 1
),
t AS (
  SELECT f[26] AS SD_PAN, f[1] AS DD_DATE, f[30] AS SD_TRACE_NBR, txn_ts, epoch_ms(txn_ts) // 1000 AS secs,
         f[32] AS cat, f[28] AS country, f[12] AS currency, f[15] AS merchant, f[29] AS mcc, f[38] AS cityno,
         f[4] AS amt1,
         CASE WHEN f[6] = '' THEN CAST(0 AS DECIMAL(18,2)) ELSE TRY_CAST(f[6] AS DECIMAL(18,2)) END AS amt,
         CASE WHEN f[32] = 'PU' THEN
           CASE WHEN f[6] = '' THEN CAST(0 AS DECIMAL(18,2)) ELSE TRY_CAST(f[6] AS DECIMAL(18,2)) END END AS p
  FROM flow_first
)
"""

_TIME_FRAME = "PARTITION BY SD_PAN ORDER BY secs RANGE BETWEEN {h} PRECEDING AND 1 PRECEDING"
_ROW_FRAME = "PARTITION BY SD_PAN ORDER BY txn_ts, SD_TRACE_NBR ROWS BETWEEN {n} PRECEDING AND {end}"
_HORIZONS_SQL = [(3600, "1h"), (43200, "12h"), (86400, "1d"), (604800, "7d"), (1296000, "15d"), (2592000, "30d")]

CARD_TRAILING_AMOUNT_FEATURES_SQL = f"""
WITH {TXN_CTE_SQL}
SELECT SD_PAN, DD_DATE, SD_TRACE_NBR,
""" + ",\n".join(
    f"  sum(p) OVER ({_TIME_FRAME.format(h=h)}) AS purchase_sum_{lbl}, "
    f"count(p) OVER ({_TIME_FRAME.format(h=h)}) AS purchase_count_{lbl}, "
    f"max(p) OVER ({_TIME_FRAME.format(h=h)}) AS purchase_max_{lbl}"
    for h, lbl in _HORIZONS_SQL) + "\nFROM t"

CARD_TRAILING_ROW_FEATURES_SQL = f"""
WITH {TXN_CTE_SQL}
SELECT SD_PAN, DD_DATE, SD_TRACE_NBR,
""" + ",\n".join(
    f"  max(CAST(p AS DOUBLE)) OVER ({_ROW_FRAME.format(n=n, end='1 PRECEDING')}) AS purchase_max_{n}t, "
    f"avg(CAST(p AS DOUBLE)) OVER ({_ROW_FRAME.format(n=n, end='1 PRECEDING')}) AS purchase_avg_{n}t, "
    f"stddev_pop(CAST(p AS DOUBLE)) OVER ({_ROW_FRAME.format(n=n, end='1 PRECEDING')}) AS purchase_std_{n}t"
    for n in (1, 7, 15, 30)) + "\nFROM t"

PREVIOUS_TRANSACTION_FEATURES_SQL = f"""
WITH {TXN_CTE_SQL}
SELECT SD_PAN, DD_DATE, SD_TRACE_NBR,
       secs - lag(secs) OVER w AS gap_seconds,
       lag(country) OVER w AS prev_country,
       country <> lag(country) OVER w AS country_changed,
       (country = '156') = (lag(country) OVER w = '156') AS same_home_abroad
FROM t WINDOW w AS (PARTITION BY SD_PAN ORDER BY txn_ts, SD_TRACE_NBR)
"""

CARD_ACTIVE_HOURS_SQL = f"""
WITH {TXN_CTE_SQL}
SELECT SD_PAN, DD_DATE, SD_TRACE_NBR,
       min(strftime(txn_ts, '%H:%M:%S')) OVER w AS earliest_time,
       max(strftime(txn_ts, '%H:%M:%S')) OVER w AS latest_time
FROM t WINDOW w AS ({_TIME_FRAME.format(h=2592000)})
"""

AMOUNT_DEVIATION_FEATURES_SQL = f"""
WITH {TXN_CTE_SQL},
s AS (SELECT *, CAST(amt AS DOUBLE) AS a,
             max(CAST(p AS DOUBLE)) OVER w AS mx, avg(CAST(p AS DOUBLE)) OVER w AS mu,
             stddev_pop(CAST(p AS DOUBLE)) OVER w AS sd
      FROM t WINDOW w AS ({_ROW_FRAME.format(n=30, end='1 PRECEDING')}))
SELECT SD_PAN, DD_DATE, SD_TRACE_NBR,
       CASE WHEN mx IS NULL OR abs(mx) < 1e-9 THEN NULL ELSE a / mx END AS amt_to_max,
       CASE WHEN mu IS NULL OR abs(mu) < 1e-9 THEN NULL ELSE a / mu END AS amt_to_mean,
       CASE WHEN sd IS NULL OR abs(sd) < 1e-9 OR mu IS NULL THEN NULL ELSE (a - mu) / sd END AS amt_zscore
FROM s
"""

CARD_TREND_RATIOS_SQL = f"""
WITH {TXN_CTE_SQL},
s AS (SELECT *,
        avg(CAST(p AS DOUBLE)) OVER ({_TIME_FRAME.format(h=86400)}) AS d1,
        avg(CAST(p AS DOUBLE)) OVER ({_TIME_FRAME.format(h=604800)}) AS d7,
        avg(CAST(p AS DOUBLE)) OVER ({_TIME_FRAME.format(h=1296000)}) AS d15,
        avg(CAST(p AS DOUBLE)) OVER ({_ROW_FRAME.format(n=1, end='1 PRECEDING')}) AS t1,
        avg(CAST(p AS DOUBLE)) OVER ({_ROW_FRAME.format(n=7, end='1 PRECEDING')}) AS t7,
        avg(CAST(p AS DOUBLE)) OVER ({_ROW_FRAME.format(n=15, end='1 PRECEDING')}) AS t15
      FROM t)
SELECT SD_PAN, DD_DATE, SD_TRACE_NBR,
       CASE WHEN d1 IS NULL OR d7 IS NULL OR abs(d7) < 1e-9 THEN NULL ELSE d1 / d7 END AS ratio_1d_7d,
       CASE WHEN d7 IS NULL OR d15 IS NULL OR abs(d15) < 1e-9 THEN NULL ELSE d7 / d15 END AS ratio_7d_15d,
       CASE WHEN t1 IS NULL OR t7 IS NULL OR abs(t7) < 1e-9 THEN NULL ELSE t1 / t7 END AS ratio_1t_7t,
       CASE WHEN t7 IS NULL OR t15 IS NULL OR abs(t15) < 1e-9 THEN NULL ELSE t7 / t15 END AS ratio_7t_15t
FROM s
"""


def _same_as_last_sql(frame: str) -> str:
    items = f"list_sort(list(struct_pack(ts := txn_ts, tr := SD_TRACE_NBR, m := m)) OVER ({frame}))"
    last = f"list_filter({items}, lambda x: x.m IS NOT NULL)[-1].m"
    return (f"CAST(CASE WHEN {last} IS NULL THEN 0 "
            f"ELSE len(list_filter({items}, lambda x: x.m = {last})) END AS INTEGER)")


SAME_MERCHANT_COUNTS_SQL = f"""
WITH {TXN_CTE_SQL},
tm AS (SELECT *, CASE WHEN merchant <> '' THEN merchant END AS m FROM t)
SELECT SD_PAN, DD_DATE, SD_TRACE_NBR,
""" + ",\n".join(
    [f"  {_same_as_last_sql(_ROW_FRAME.format(n=n, end='CURRENT ROW'))} AS same_merchant_{n}t" for n in (1, 7, 15, 30)]
    + [f"  {_same_as_last_sql(_TIME_FRAME.format(h=d * 86400))} AS same_merchant_{d}d" for d in (1, 7, 30)]
) + "\nFROM tm"

CARD_MERCHANT_HOURLY_BUCKETS_SQL = f"""
WITH {TXN_CTE_SQL}
SELECT SD_PAN, merchant AS SD_RETL_ID, date_trunc('hour', txn_ts) AS hour_start,
       max(CASE WHEN cat = 'PU' THEN amt END) AS purchase_max,
       count(CASE WHEN cat = 'PU' THEN amt END) AS purchase_count,
       sum(CASE WHEN cat = 'PU' THEN amt END) AS purchase_sum,
       max(CASE WHEN cat = 'CA' THEN amt END) AS cash_max,
       count(CASE WHEN cat = 'CA' THEN amt END) AS cash_count,
       sum(CASE WHEN cat = 'CA' THEN amt END) AS cash_sum
FROM t GROUP BY 1, 2, 3
"""

CARD_MERCHANT_DAILY_PAIRS_SQL = f"""
WITH {TXN_CTE_SQL},
d AS (SELECT SD_PAN, merchant AS SD_RETL_ID, CAST(txn_ts AS DATE) AS txn_date, sum(p) AS s, count(p) AS n
      FROM t WHERE p IS NOT NULL GROUP BY 1, 2, 3),
e AS (SELECT *, date_diff('day', DATE '1970-01-01', txn_date) AS dn FROM d)
SELECT SD_PAN, SD_RETL_ID, txn_date,
       sum(s) OVER (PARTITION BY SD_PAN, SD_RETL_ID ORDER BY dn RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS sum_7d,
       sum(n) OVER (PARTITION BY SD_PAN, SD_RETL_ID ORDER BY dn RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS count_7d,
       sum(s) OVER (PARTITION BY SD_PAN, SD_RETL_ID ORDER BY dn RANGE BETWEEN 14 PRECEDING AND CURRENT ROW) AS sum_15d,
       sum(n) OVER (PARTITION BY SD_PAN, SD_RETL_ID ORDER BY dn RANGE BETWEEN 14 PRECEDING AND CURRENT ROW) AS count_15d
FROM e
"""

CONDITIONAL_AMOUNT_MEASURES_SQL = f"""
WITH {TXN_CTE_SQL}
SELECT SD_PAN, DD_DATE, SD_TRACE_NBR,
  CASE WHEN cat = 'CA' THEN amt END AS cash_amt,
  CASE WHEN cat = 'PU' THEN amt END AS consume_amt,
  CASE WHEN cat = 'PU' AND country = '156' THEN amt END AS china_amt,
  CASE WHEN cat = 'PU' AND country <> '156' THEN amt END AS abroad_amt,
  CASE WHEN cat = 'PU' AND country IN ('840', '372', '250') THEN amt END AS high_risk_country_a_amt,
  CASE WHEN cat = 'PU' AND country <> '156' AND mcc IN ('5735', '4121') THEN amt END AS high_risk_mcc_a_amt,
  CASE WHEN cat = 'PU' AND country IN ('076', '484', '356', '428', '124', '528') THEN amt END AS high_risk_country_c_amt,
  CASE WHEN cat = 'PU' AND country <> '156' AND mcc IN ('4816', '5047', '5968', '0780', '5967', '5816') THEN amt END
    AS high_risk_mcc_c_amt,
  CASE WHEN cat = 'PU' AND currency = '156' THEN amt END AS rmb_amt,
  CASE WHEN cat = 'PU' AND country <> '156' THEN amt END AS no_rmb_amt
FROM t
"""

REPORTED_CARDS_SEEN_IN_FLOW_SQL = f"""
WITH {TXN_CTE_SQL}
SELECT f[26] AS SD_PAN FROM valid_lines WHERE starts_with(file_name, 'black/')
INTERSECT
SELECT f[26] FROM valid_lines WHERE starts_with(file_name, 'flow/')
"""

FLOW_ROWS_NOT_REPORTED_SQL = f"""
WITH {TXN_CTE_SQL}
SELECT v.file_name, v.line_no, v.f[26] AS SD_PAN, v.f[1] AS DD_DATE, v.f[30] AS SD_TRACE_NBR
FROM valid_lines v
WHERE starts_with(v.file_name, 'flow/') AND NOT EXISTS (
  SELECT 1 FROM valid_lines b
  WHERE starts_with(b.file_name, 'black/') AND b.f[26] = v.f[26] AND b.f[1] = v.f[1] AND b.f[30] = v.f[30])
"""

WHOLE_FILE_TEXTS_SQL = """
SELECT file_name, string_agg(line, chr(10) ORDER BY line_no) AS content, count(*) AS n_lines
FROM txn_lines GROUP BY file_name
"""

TXN_LINES_CONTAINING_SQL = "SELECT file_name, line_no FROM txn_lines WHERE contains(line, 'CASHW')"

MERCHANT_CLASS_CODES_SQL = f"""
WITH {TXN_CTE_SQL},
cl AS (SELECT line_no, trim(line) AS t FROM mcc_lines WHERE contains(trim(line), '=') AND NOT starts_with(trim(line), '#')),
numbered AS (SELECT t, row_number() OVER (ORDER BY line_no) - 1 AS idx FROM cl),
codes AS (SELECT trim(c) AS code, idx FROM (SELECT unnest(string_split(substr(t, instr(t, '=') + 1), ',')) AS c, idx
                                        FROM numbered) WHERE trim(c) <> ''),
cls AS (SELECT code, max(idx) AS idx FROM codes GROUP BY code),
seen AS (SELECT DISTINCT f[29] AS code FROM valid_lines WHERE starts_with(file_name, 'flow/'))
SELECT s.code, CAST(coalesce(c.idx, (SELECT count(*) FROM cl)) AS INTEGER) AS class_index
FROM seen s LEFT JOIN cls c USING (code)
"""

DEDUPE_FRAUD_REPORTS_SQL = f"""
WITH {TXN_CTE_SQL}
SELECT f[26] AS SD_PAN, f[1] AS DD_DATE, f[30] AS SD_TRACE_NBR, f[32] AS SD_TRAN_CDE_CAT, f[6] AS MD_TRAN_AMT3,
       f[15] AS SD_RETL_ID, txn_ts
FROM (SELECT *, row_number() OVER (PARTITION BY f[26], f[1], f[30] ORDER BY file_name, line_no) AS rn
      FROM valid_lines WHERE starts_with(file_name, 'black/'))
WHERE rn = 1
"""

INGEST_CARD_TRANSACTIONS_SQL = f"""
WITH {TXN_CTE_SQL}
SELECT """ + ", ".join(f"f[{i + 1}] AS {c}" for i, c in enumerate(TXN_COLUMNS)) + """,
       txn_ts, CAST(txn_ts AS DATE) AS LOCAL_DATE, strftime(txn_ts, '%H:%M:%S') AS LOCAL_TIME
FROM valid_lines WHERE starts_with(file_name, 'flow/')
"""


def transaction_line_quarantine_query(spark: SparkSession, base: str) -> DataFrame:
    """Flow-file lines rejected at ingest, with file name, line number and reason."""
    return quarantine(txn_lines(spark, base))


def card_hourly_rollup_features_query(spark: SparkSession, base: str) -> DataFrame:
    """Per (card, merchant, hour) measure buckets rolled over six horizons per card."""
    return hourly_rollup_features(flow(spark, base))


TRANSACTION_LINE_QUARANTINE_SQL = """
WITH s AS (SELECT file_name, line_no, line, list_transform(string_split(line, '|'), lambda x: trim(x)) AS f
           FROM txn_lines WHERE starts_with(file_name, 'flow/'))
SELECT file_name, line_no, line,
       CASE WHEN trim(line) = '' THEN 'blank line'
            WHEN len(f) <> 43 THEN 'field count ' || len(f)
            WHEN NOT regexp_full_match(f[26] || f[28], '[0-9]+') THEN 'card or country not digits'
            ELSE 'bad DD_DATE' END AS reason
FROM s
WHERE NOT (len(f) = 43 AND regexp_full_match(f[26] || f[28], '[0-9]+')
           AND try_strptime(f[1], '%Y%m%d %H:%M:%S.%g') IS NOT NULL)
"""


# Hourly rollups in plain SQL: measure buckets per (card, merchant, hour), then
# frames over the card's (and the pair's) buckets of the preceding hours.
_HOURLY_MEASURE_SQL = {
    "cash_amt": "cat = 'CA'",
    "consume_amt": "cat = 'PU'",
    "china_amt": "cat = 'PU' AND country = '156'",
    "abroad_amt": "cat = 'PU' AND country <> '156'",
    "high_risk_country_a_amt": "cat = 'PU' AND country IN ('840', '372', '250')",
    "high_risk_mcc_a_amt": "cat = 'PU' AND country <> '156' AND mcc IN ('5735', '4121')",
    "rmb_amt": "cat = 'PU' AND currency = '156'",
}


def _hourly_rollup_sql() -> str:
    bucket_cols = ",\n".join(
        f"  max(CASE WHEN {rule} THEN amt END) AS {m}_max_hour, count(CASE WHEN {rule} THEN amt END) AS {m}_count_hour, "
        f"sum(CASE WHEN {rule} THEN amt END) AS {m}_sum_hour" for m, rule in _HOURLY_MEASURE_SQL.items())
    card = "PARTITION BY SD_PAN ORDER BY hour_secs RANGE BETWEEN {h} PRECEDING AND 1 PRECEDING"
    pair = "PARTITION BY SD_PAN, SD_RETL_ID ORDER BY hour_secs RANGE BETWEEN {h} PRECEDING AND 1 PRECEDING"
    rolled = []
    for h, lbl in _HORIZONS_SQL:
        for m in _HOURLY_MEASURE_SQL:
            rolled += [f"max({m}_max_hour) OVER ({card.format(h=h)}) AS {m}_max_card_{lbl}",
                       f"coalesce(sum({m}_count_hour) OVER ({card.format(h=h)}), 0)::BIGINT AS {m}_count_card_{lbl}",
                       f"sum({m}_sum_hour) OVER ({card.format(h=h)}) AS {m}_sum_card_{lbl}"]
        rolled += [f"stddev_pop(consume_amt_sum_hour) OVER ({card.format(h=h)}) AS consume_amt_std_card_{lbl}",
                   f"coalesce(sum(consume_amt_count_hour) OVER ({pair.format(h=h)}), 0)::BIGINT AS consume_amt_count_pair_{lbl}",
                   f"sum(consume_amt_sum_hour) OVER ({pair.format(h=h)}) AS consume_amt_sum_pair_{lbl}"]
    ratios = []
    for m in ("cash_amt", "consume_amt"):
        mean = {lbl: f"(CAST({m}_sum_card_{lbl} AS DOUBLE) / {m}_count_card_{lbl})" for lbl in ("1d", "7d", "15d")}
        for a, b in (("1d", "7d"), ("7d", "15d")):
            ratios.append(f"CASE WHEN {mean[a]} IS NULL OR {mean[b]} IS NULL OR abs({mean[b]}) < 1e-9 THEN NULL "
                          f"ELSE {mean[a]} / {mean[b]} END AS {m}_mean_ratio_{a}_{b}")
    bucket_names = ", ".join(f"{m}_{k}_hour" for m in _HOURLY_MEASURE_SQL for k in ("max", "count", "sum"))
    rolled_names = ", ".join(r.rsplit(" AS ", 1)[1] for r in rolled)
    return f"""
WITH {TXN_CTE_SQL},
b AS (SELECT SD_PAN, merchant AS SD_RETL_ID, date_trunc('hour', txn_ts) AS hour_start,
{bucket_cols}
      FROM t GROUP BY 1, 2, 3),
r AS (SELECT *, epoch(hour_start) AS hour_secs FROM b),
w AS (SELECT *, {", ".join(rolled)} FROM r)
SELECT SD_PAN, SD_RETL_ID, hour_start, {bucket_names}, {rolled_names}, {", ".join(ratios)} FROM w
"""


CARD_HOURLY_ROLLUP_FEATURES_SQL = _hourly_rollup_sql()
