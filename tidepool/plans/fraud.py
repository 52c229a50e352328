"""Reports for fraud review: likely places of card theft, risky merchant classes, changed behaviour.

All jobs read ``txn_lines``: transactions from the flow files, one per card,
time and trace number, and reported frauds from the ``black/`` files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans.transactions import KEY, TXN_CTE_SQL, class_lines, parse_lines, transactions, txn_lines
from tidepool.session import read_table

REPORT_PREFIX = "black/"
NO_CLASS = "(none)"


def common_purchase_points(lines: DataFrame) -> DataFrame:
    """Merchants by the share of their cards that bought there before fraud on the card began.

    ``lift`` compares the share with that of all merchants together; it is null
    if no card was exposed anywhere.  A card counts once per merchant.
    """
    began = parse_lines(lines, REPORT_PREFIX).groupBy("SD_PAN").agg(F.min("txn_ts").alias("began"))
    bought = (transactions(lines, fields=[*KEY, "SD_RETL_ID", "SD_TRAN_CDE_CAT", "MD_TRAN_AMT3"])
              .where((F.col("SD_TRAN_CDE_CAT") == "PU") & (F.col("SD_RETL_ID") != "")))
    first = bought.groupBy("SD_RETL_ID", "SD_PAN").agg(F.min("txn_ts").alias("first"))
    merchants = (first.join(began, "SD_PAN", "left").groupBy("SD_RETL_ID")
                 .agg(F.count(F.lit(1)).alias("cards"), F.count_if(F.col("first") < F.col("began")).alias("exposed")))
    overall = merchants.agg((F.sum("exposed") / F.sum("cards")).alias("overall"))
    return (merchants.join(F.broadcast(overall)).withColumn("share", F.col("exposed") / F.col("cards"))
            .select("SD_RETL_ID", "cards", "exposed", "share", F.try_divide("share", "overall").alias("lift")))


def fraud_rate_by_merchant_class(lines: DataFrame, mcc_lines: DataFrame) -> DataFrame:
    """Transactions, amounts and reported frauds per merchant class.

    A merchant code in several class lines belongs to the last of them; codes
    in none count as ``(none)``.
    """
    line = F.col("t")
    codes = (class_lines(mcc_lines).select("line_no", F.trim(F.substring_index(line, "=", 1)).alias("class_name"),
                                           F.explode(F.split(F.substr(line, F.instr(line, "=") + 1), ",")).alias("code"))
             .withColumn("code", F.trim("code")).where(F.col("code") != "")
             .groupBy(F.col("code").alias("SD_RETL_SIC_CDE")).agg(F.max_by("class_name", "line_no").alias("class_name")))
    reports = parse_lines(lines, REPORT_PREFIX).select(*KEY).distinct().withColumn("is_reported", F.lit(True))
    txn = transactions(lines, fields=[*KEY, "SD_RETL_SIC_CDE", "SD_TRAN_CDE_CAT", "MD_TRAN_AMT3"]).join(reports, KEY, "left")
    # Counted per code before the join, so that a frequent code is one row there.
    per_code = txn.groupBy("SD_RETL_SIC_CDE").agg(
        F.count(F.lit(1)).alias("transactions"), F.count("is_reported").alias("reported"), F.sum("amt").alias("amount"),
        F.sum(F.when(F.col("is_reported"), F.col("amt"))).alias("reported_amount"))
    return (per_code.join(codes, "SD_RETL_SIC_CDE", "left")
            .groupBy(F.coalesce("class_name", F.lit(NO_CLASS)).alias("class_name"))
            .agg(F.sum("transactions").alias("transactions"), F.sum("reported").alias("reported"),
                 F.sum("amount").cast("decimal(28,2)").alias("amount"),
                 F.coalesce(F.sum("reported_amount"), F.lit(0)).cast("decimal(28,2)").alias("reported_amount"))
            .withColumn("reported_share", F.col("reported") / F.col("transactions")))


def card_behaviour_shift(lines: DataFrame, end: str = "2024-03-31", days: int = 7) -> DataFrame:
    """Each card's purchases, countries and merchants of the last ``days`` against the month before.

    Recent transactions need an amount of at least 0 in ``MD_TRAN_AMT1``; cards
    without any are left out.
    """
    start = dt.date.fromisoformat(end) - dt.timedelta(days=days - 1)
    day = F.col("LOCAL_DATE")
    recent = (day >= F.lit(start)) & (day <= F.lit(end).cast("date")) & (F.col("MD_TRAN_AMT1").try_cast("decimal(18,2)") >= 0)
    past = (day >= F.add_months(F.lit(start), -1)) & (day < F.lit(start))
    fields = [*KEY, "MD_TRAN_AMT1", "MD_TRAN_AMT3", "SD_TRAN_CDE_CAT", "SD_ORIG_WIR_CNTRY_CDE", "SD_RETL_ID"]
    txn = (transactions(lines, fields=fields).withColumn("recent", F.coalesce(recent, F.lit(False)))
           .where(F.col("recent") | past))
    now, before = (F.when(c, F.col("purchase")) for c in (F.col("recent"), ~F.col("recent")))
    is_purchase = F.col("SD_TRAN_CDE_CAT") == "PU"
    totals = txn.groupBy("SD_PAN").agg(
        F.max("recent").alias("active"),
        F.count_if(is_purchase & F.col("recent")).alias("recent_count"), F.sum(now).alias("recent_sum"), F.max(now).alias("recent_max"),
        F.count_if(is_purchase & ~F.col("recent")).alias("past_count"), F.sum(before).alias("past_sum"),
        F.max(before).alias("past_max")).where("active").drop("active")
    seen = (txn.select("SD_PAN", "recent", F.explode(F.array(
                F.struct(F.lit("country").alias("kind"), F.col("SD_ORIG_WIR_CNTRY_CDE").alias("value")),
                F.struct(F.lit("merchant").alias("kind"), F.col("SD_RETL_ID").alias("value")))).alias("s"))
            .where(F.col("s.value") != "").groupBy("SD_PAN", "s.kind", "s.value").agg(F.min("recent").alias("new"))
            .groupBy("SD_PAN").agg(F.count_if(F.col("new") & (F.col("kind") == "country")).alias("new_countries"),
                                   F.count_if(F.col("new") & (F.col("kind") == "merchant")).alias("new_merchants")))
    reports = parse_lines(lines, REPORT_PREFIX).select("SD_PAN").distinct().withColumn("reported", F.lit(True))
    return (totals.join(seen, "SD_PAN", "left").join(reports, "SD_PAN", "left")
            .na.fill(0, ["new_countries", "new_merchants"]).na.fill(False, ["reported"]))


# ---------------------------------------------------------------- jobs over a table folder

def common_purchase_points_query(spark: SparkSession, base: str) -> DataFrame:
    return common_purchase_points(txn_lines(spark, base))


def fraud_rate_by_merchant_class_query(spark: SparkSession, base: str) -> DataFrame:
    return fraud_rate_by_merchant_class(txn_lines(spark, base), read_table(spark, base, "mcc_lines"))


def card_behaviour_shift_query(spark: SparkSession, base: str) -> DataFrame:
    return card_behaviour_shift(txn_lines(spark, base))


# ---------------------------------------------------------------- the same questions in SQL

COMMON_PURCHASE_POINTS_SQL = f"""
WITH {TXN_CTE_SQL},
b AS (SELECT f[26] AS SD_PAN, min(txn_ts) AS began FROM valid_lines WHERE starts_with(file_name, 'black/') GROUP BY 1),
m AS (SELECT merchant, count(DISTINCT SD_PAN) AS cards, count(DISTINCT SD_PAN) FILTER (txn_ts < began) AS exposed
      FROM t LEFT JOIN b USING (SD_PAN) WHERE cat = 'PU' AND merchant <> '' GROUP BY 1)
SELECT merchant AS SD_RETL_ID, cards, exposed, exposed / cards AS share,
       exposed / cards / nullif((SELECT sum(exposed) / sum(cards) FROM m), 0) AS lift
FROM m
"""

FRAUD_RATE_BY_MERCHANT_CLASS_SQL = f"""
WITH {TXN_CTE_SQL},
cl AS (SELECT line_no, trim(line) AS l FROM mcc_lines WHERE contains(line, '=') AND NOT starts_with(trim(line), '#')),
c AS (SELECT line_no, trim(string_split(l, '=')[1]) AS class_name,
             trim(unnest(string_split(substr(l, instr(l, '=') + 1), ','))) AS code FROM cl),
k AS (SELECT code, arg_max(class_name, line_no) AS class_name FROM c WHERE code <> '' GROUP BY code),
r AS (SELECT t.*, EXISTS (SELECT 1 FROM valid_lines b WHERE starts_with(b.file_name, 'black/') AND b.f[26] = t.SD_PAN
                          AND b.f[1] = t.DD_DATE AND b.f[30] = t.SD_TRACE_NBR) AS rep FROM t)
SELECT coalesce(class_name, '(none)') AS class_name, count(*) AS transactions, count(*) FILTER (rep) AS reported,
       sum(amt) AS amount, coalesce(sum(amt) FILTER (rep), 0) AS reported_amount, count(*) FILTER (rep) / count(*) AS reported_share
FROM r LEFT JOIN k ON k.code = r.mcc GROUP BY 1
"""

CARD_BEHAVIOUR_SHIFT_SQL = f"""
WITH {TXN_CTE_SQL},
n AS (SELECT * FROM t WHERE txn_ts >= '2024-03-25' AND txn_ts < '2024-04-01' AND TRY_CAST(amt1 AS DECIMAL(18,2)) >= 0),
h AS (SELECT * FROM t WHERE txn_ts >= '2024-02-25' AND txn_ts < '2024-03-25'),
a AS (SELECT SD_PAN, count(*) FILTER (cat = 'PU') AS rc, sum(p) AS rs, max(p) AS rm FROM n GROUP BY 1),
b AS (SELECT SD_PAN, count(*) AS pc, sum(p) AS ps, max(p) AS pm FROM h WHERE cat = 'PU' GROUP BY 1),
c AS (SELECT SD_PAN, count(DISTINCT country) AS k FROM n WHERE country <> ''
      AND NOT EXISTS (SELECT 1 FROM h WHERE h.SD_PAN = n.SD_PAN AND h.country = n.country) GROUP BY 1),
m AS (SELECT SD_PAN, count(DISTINCT merchant) AS k FROM n WHERE merchant <> ''
      AND NOT EXISTS (SELECT 1 FROM h WHERE h.SD_PAN = n.SD_PAN AND h.merchant = n.merchant) GROUP BY 1)
SELECT a.SD_PAN, rc AS recent_count, rs AS recent_sum, rm AS recent_max, coalesce(pc, 0) AS past_count, ps AS past_sum,
       pm AS past_max, coalesce(c.k, 0) AS new_countries, coalesce(m.k, 0) AS new_merchants,
       a.SD_PAN IN (SELECT f[26] FROM valid_lines WHERE starts_with(file_name, 'black/')) AS reported
FROM a LEFT JOIN b USING (SD_PAN) LEFT JOIN c USING (SD_PAN) LEFT JOIN m USING (SD_PAN)
"""
