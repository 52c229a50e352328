"""E-commerce visit analytics over the ``visit_actions`` log.

Each row of ``visit_actions`` is one search, click, order or pay action of a
user session.  ``product_info`` and ``city_info`` are bounded dimensions
(products grow to at most 20,000 rows, cities are a fixed list of 120), so
joins against them broadcast the dimension and never shuffle the log.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import read_table

# Label of the remainder share in a city remark ("other").
OTHER_LABEL = "其他"

VISIT_COLUMNS = [
    "action_date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
    "pay_category_ids", "pay_product_ids", "city_id",
]

# Ranked clicks per area, written as SQL over the three registered views.
# City shares are folded per (area, product name) from per-city counts, so the
# only shuffles are one partial/final aggregation and two small windows.
TOP_PRODUCTS_BY_AREA_SPARK_SQL = """
WITH clicks AS (
  SELECT c.area, p.product_name, c.city_name
  FROM user_visit_action v
  JOIN product_info p ON v.click_product_id = p.product_id
  JOIN city_info c ON v.city_id = c.city_id
  WHERE v.click_product_id > -1
),
city_counts AS (
  SELECT area, product_name, city_name, count(*) AS n
  FROM clicks GROUP BY area, product_name, city_name
),
ranked_cities AS (
  SELECT area, product_name, city_name, n,
         row_number() OVER (PARTITION BY area, product_name ORDER BY n DESC, city_name) AS pos,
         sum(n) OVER (PARTITION BY area, product_name) AS total,
         count(*) OVER (PARTITION BY area, product_name) AS n_cities
  FROM city_counts
),
groups AS (
  SELECT area, product_name,
         max(total) AS click_count,
         max(n_cities) AS n_cities,
         max(CASE WHEN pos = 1 THEN city_name END) AS city1,
         max(CASE WHEN pos = 1 THEN n * 100 DIV total END) AS pct1,
         max(CASE WHEN pos = 2 THEN city_name END) AS city2,
         max(CASE WHEN pos = 2 THEN n * 100 DIV total END) AS pct2
  FROM ranked_cities WHERE pos <= 2
  GROUP BY area, product_name
),
ranked AS (
  SELECT area, product_name, click_count,
         rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS rank,
         concat_ws(', ',
           concat(city1, ' ', pct1, '%'),
           CASE WHEN city2 IS NOT NULL THEN concat(city2, ' ', pct2, '%') END,
           CASE WHEN n_cities > 2 THEN concat(:other_label, ' ', 100 - pct1 - pct2, '%') END
         ) AS city_remark
  FROM groups
)
SELECT area, product_name, click_count, rank, city_remark
FROM ranked WHERE rank <= :top_n
"""

# The same answer in plain SQL for an independent engine (tables as views).
TOP_PRODUCTS_BY_AREA_SQL = """
WITH clicks AS (
  SELECT c.area, p.product_name, c.city_name
  FROM visit_actions v
  JOIN product_info p ON v.click_product_id = p.product_id
  JOIN city_info c ON v.city_id = c.city_id
  WHERE v.click_product_id > -1
),
cc AS (
  SELECT area, product_name, city_name, count(*) AS n FROM clicks GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY area, product_name ORDER BY n DESC, city_name) AS pos,
         sum(n) OVER (PARTITION BY area, product_name) AS total,
         count(*) OVER (PARTITION BY area, product_name) AS k
  FROM cc
),
g AS (
  SELECT area, product_name, max(total) AS click_count, max(k) AS k,
         max(CASE WHEN pos = 1 THEN city_name END) AS c1,
         max(CASE WHEN pos = 1 THEN (n * 100) // total END) AS p1,
         max(CASE WHEN pos = 2 THEN city_name END) AS c2,
         max(CASE WHEN pos = 2 THEN (n * 100) // total END) AS p2
  FROM r WHERE pos <= 2 GROUP BY area, product_name
)
SELECT area, product_name, click_count, rank, city_remark FROM (
  SELECT area, product_name, click_count,
         rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS rank,
         concat_ws(', ', c1 || ' ' || p1 || '%',
                   CASE WHEN c2 IS NOT NULL THEN c2 || ' ' || p2 || '%' END,
                   CASE WHEN k > 2 THEN '其他 ' || (100 - p1 - p2) || '%' END) AS city_remark
  FROM g)
WHERE rank <= 3
"""


def register_visit_views(spark: SparkSession, visits: DataFrame, products: DataFrame, cities: DataFrame) -> None:
    """Register the three inputs under the catalog names the SQL jobs use."""
    visits.createOrReplaceTempView("user_visit_action")
    products.createOrReplaceTempView("product_info")
    cities.createOrReplaceTempView("city_info")


def top_products_by_area(spark: SparkSession, visits: DataFrame, products: DataFrame, cities: DataFrame,
                         top_n: int = 3, other_label: str = OTHER_LABEL, save_to: str | None = None) -> DataFrame:
    """The ``top_n`` most-clicked product names per area with a city-share remark.

    Ties share a rank, so an area can return more than ``top_n`` rows.  When
    ``save_to`` is given the ranked rows are also written there as Parquet.
    """
    register_visit_views(spark, visits, products, cities)
    out = spark.sql(TOP_PRODUCTS_BY_AREA_SPARK_SQL, args={"top_n": top_n, "other_label": other_label})
    if save_to:
        out.write.parquet(save_to)
    return out


def top_products_by_area_query(spark: SparkSession, base: str) -> DataFrame:
    return top_products_by_area(
        spark,
        read_table(spark, base, "visit_actions"),
        read_table(spark, base, "product_info"),
        read_table(spark, base, "city_info"),
    )


def visits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "visit_actions")


def products(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "product_info")


def cities(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "city_info")


def product_click_star_join(v: DataFrame, p: DataFrame, c: DataFrame) -> DataFrame:
    """Every click joined to its product name, city name and area (bounded dimensions broadcast)."""
    clicks = v.where(F.col("click_product_id") > -1)
    return (clicks.join(F.broadcast(p.select(F.col("product_id").alias("click_product_id"), "product_name")),
                        "click_product_id")
            .join(F.broadcast(c.select("city_id", "city_name", "area")), "city_id")
            .select("user_id", "session_id", "action_time", "click_product_id", "product_name", "city_id",
                    "city_name", "area"))


def product_clicks_with_zero(v: DataFrame, p: DataFrame) -> DataFrame:
    """Click count of every product, 0 for products nobody clicked.

    Clicks are counted per product id first (partial aggregation absorbs a
    product favoured by a crawler), then joined to the product list.
    """
    counts = (v.where(F.col("click_product_id") > -1).groupBy(F.col("click_product_id").alias("product_id"))
              .agg(F.count(F.lit(1)).alias("clicks")))
    return (p.select("product_id", "product_name").join(counts, "product_id", "left")
            .select("product_id", "product_name", F.coalesce(F.col("clicks"), F.lit(0)).alias("clicks")))


def _keywords(v: DataFrame) -> DataFrame:
    return v.where(F.col("search_keyword").isNotNull() & (F.col("search_keyword") != "null"))


def search_keyword_counts(v: DataFrame) -> DataFrame:
    """Word frequencies, splitting on single spaces after dropping trailing spaces, case kept.

    Keywords of spaces only give no words; a leading space or a double space
    gives an empty word, which is counted.
    """
    kw = _keywords(v).where(~F.col("search_keyword").rlike("^ +$"))
    words = F.explode(F.split(F.rtrim(F.col("search_keyword")), " ", -1)).alias("word")
    return kw.select(words).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def frequent_keywords(v: DataFrame, min_uses: int = 2) -> DataFrame:
    """Whole keywords used at least ``min_uses`` times."""
    return (_keywords(v).groupBy("search_keyword").agg(F.count(F.lit(1)).alias("uses"))
            .where(F.col("uses") >= min_uses))


def visits_by_hour_of_day(v: DataFrame) -> DataFrame:
    ts = F.try_to_timestamp(F.col("action_time"), F.lit("yyyy-MM-dd HH:mm:ss"))
    return (v.select(ts.alias("ts")).where(F.col("ts").isNotNull())
            .groupBy(F.date_format("ts", "HH").alias("hour")).agg(F.count(F.lit(1)).alias("actions")))


def distinct_visit_actions(v: DataFrame) -> DataFrame:
    return v.select(*VISIT_COLUMNS).distinct()


def ordered_product_ids(v: DataFrame) -> DataFrame:
    """One row per integer product id in an order action, with its 1-based list position."""
    rows = v.where(F.col("order_product_ids").isNotNull()).select(
        "session_id", "action_time", F.posexplode(F.split("order_product_ids", ",", -1)).alias("i", "piece"))
    piece = F.trim("piece")
    return (rows.where(piece.rlike("^[+-]?[0-9]+$") & piece.try_cast("bigint").isNotNull())
            .select("session_id", "action_time", (F.col("i") + 1).cast("int").alias("position"),
                    piece.try_cast("bigint").alias("product_id")))


def products_grouped_by_initial(p: DataFrame) -> DataFrame:
    """Product ids grouped by the first character of the name (at most the product count per group)."""
    return (p.groupBy(F.substring("product_name", 1, 1).alias("initial"))
            .agg(F.sort_array(F.collect_list("product_id")).alias("product_ids")))


PREFIX_FUNCTION_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION prefix_name(name STRING) RETURNS STRING "
    "RETURN concat('Name: ', name)"
)


def register_prefix_name(spark: SparkSession) -> None:
    """Register ``prefix_name(x)`` = ``'Name: ' || x`` as a SQL function (runs in the JVM)."""
    spark.sql(PREFIX_FUNCTION_SQL)


def prefixed_product_names(spark: SparkSession, p: DataFrame) -> DataFrame:
    register_prefix_name(spark)
    return spark.sql("SELECT product_id, prefix_name(product_name) AS label FROM {products}", products=p)


def sample_with_replacement(v: DataFrame, copies: float = 2.0, seed: int = 7) -> DataFrame:
    """Poisson sample of a stored table: each row appears k times with mean ``copies``.

    k comes from a hash of the seed and the row's place in its file, so the
    same seed and files give the same rows however the files are split.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index")), F.lit(1 << 40)) / (1 << 40)
    chance, reached, times = math.exp(-copies), 0.0, F.lit(0)
    for k in range(1, math.ceil(copies + 10 * math.sqrt(copies)) + 10):
        reached += chance
        times += (draw >= reached).cast("int")
        chance *= copies / k
    return (v.select(*VISIT_COLUMNS, F.explode(F.array_repeat(F.lit(1), times)).alias("_copy")).drop("_copy"))


def _normalize_batches(batches):
    import re

    import pandas as pd

    spaces = re.compile(r"\s+")
    for pdf in batches:
        raw = pdf["search_keyword"]
        norm = raw.map(lambda s: None if s is None else spaces.sub(" ", s.strip()).lower())
        norm = norm.where(norm != "null", None)
        yield pd.DataFrame({"session_id": pdf["session_id"], "action_time": pdf["action_time"],
                            "raw": raw, "normalized": norm})


def normalized_search_keywords(v: DataFrame) -> DataFrame:
    """Keywords normalized by a batch function: trimmed, inner white space collapsed, lower-cased.

    The text ``null`` in any case becomes null.  The function runs once per
    Arrow batch, compiling its pattern once per batch iterator.
    """
    kw = v.where(F.col("search_keyword").isNotNull()).select("session_id", "action_time", "search_keyword")
    return kw.mapInPandas(_normalize_batches, "session_id string, action_time string, raw string, normalized string")


def partition_skew_profile(v: DataFrame, shards: int = 8) -> DataFrame:
    """Rows and largest clicked product per shard (``city_id mod shards``), to show skew."""
    return (v.groupBy(F.pmod("city_id", F.lit(shards)).alias("shard"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.max(F.when(F.col("click_product_id") > -1, F.col("click_product_id"))),
                            F.lit(-1)).cast("bigint").alias("max_product")))


# ---------------------------------------------------------------- jobs over a table folder

def product_click_star_join_query(spark: SparkSession, base: str) -> DataFrame:
    return product_click_star_join(visits(spark, base), products(spark, base), cities(spark, base))


def product_clicks_with_zero_query(spark: SparkSession, base: str) -> DataFrame:
    return product_clicks_with_zero(visits(spark, base), products(spark, base))


def search_keyword_counts_query(spark: SparkSession, base: str) -> DataFrame:
    return search_keyword_counts(visits(spark, base))


def frequent_keywords_query(spark: SparkSession, base: str) -> DataFrame:
    return frequent_keywords(visits(spark, base))


def visits_by_hour_of_day_query(spark: SparkSession, base: str) -> DataFrame:
    return visits_by_hour_of_day(visits(spark, base))


def distinct_visit_actions_query(spark: SparkSession, base: str) -> DataFrame:
    return distinct_visit_actions(visits(spark, base))


def ordered_product_ids_query(spark: SparkSession, base: str) -> DataFrame:
    return ordered_product_ids(visits(spark, base))


def products_grouped_by_initial_query(spark: SparkSession, base: str) -> DataFrame:
    return products_grouped_by_initial(products(spark, base))


def prefixed_product_names_query(spark: SparkSession, base: str) -> DataFrame:
    return prefixed_product_names(spark, products(spark, base))


def visit_sample_with_replacement_query(spark: SparkSession, base: str) -> DataFrame:
    return sample_with_replacement(visits(spark, base))


def normalized_search_keywords_query(spark: SparkSession, base: str) -> DataFrame:
    return normalized_search_keywords(visits(spark, base))


def partition_skew_profile_query(spark: SparkSession, base: str) -> DataFrame:
    return partition_skew_profile(visits(spark, base))


# ---------------------------------------------------------------- the same answers in plain SQL (tables as views)

PRODUCT_CLICK_STAR_JOIN_SQL = """
SELECT v.user_id, v.session_id, v.action_time, v.click_product_id, p.product_name, v.city_id, c.city_name, c.area
FROM visit_actions v
JOIN product_info p ON v.click_product_id = p.product_id
JOIN city_info c ON v.city_id = c.city_id
WHERE v.click_product_id > -1
"""

PRODUCT_CLICKS_WITH_ZERO_SQL = """
SELECT p.product_id, p.product_name, count(v.click_product_id) AS clicks
FROM product_info p LEFT JOIN visit_actions v ON v.click_product_id = p.product_id AND v.click_product_id > -1
GROUP BY p.product_id, p.product_name
"""

SEARCH_KEYWORD_COUNTS_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split(rtrim(search_keyword, ' '), ' ')) AS word
  FROM visit_actions
  WHERE search_keyword IS NOT NULL AND search_keyword <> 'null' AND NOT regexp_full_match(search_keyword, ' +'))
GROUP BY word
"""

FREQUENT_KEYWORDS_SQL = """
SELECT search_keyword, count(*) AS uses FROM visit_actions
WHERE search_keyword IS NOT NULL AND search_keyword <> 'null'
GROUP BY search_keyword HAVING count(*) >= 2
"""

VISITS_BY_HOUR_OF_DAY_SQL = """
SELECT strftime(ts, '%H') AS hour, count(*) AS actions
FROM (SELECT try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts FROM visit_actions)
WHERE ts IS NOT NULL GROUP BY 1
"""

DISTINCT_VISIT_ACTIONS_SQL = "SELECT DISTINCT * FROM visit_actions"

ORDERED_PRODUCT_IDS_SQL = """
SELECT session_id, action_time, CAST(i AS INTEGER) AS position, CAST(trim(piece) AS BIGINT) AS product_id
FROM (SELECT session_id, action_time,
             unnest(string_split(order_product_ids, ',')) AS piece,
             unnest(generate_series(1, len(string_split(order_product_ids, ',')))) AS i
      FROM visit_actions WHERE order_product_ids IS NOT NULL)
WHERE regexp_full_match(trim(piece), '[+-]?[0-9]+') AND try_cast(trim(piece) AS BIGINT) IS NOT NULL
"""

PRODUCTS_GROUPED_BY_INITIAL_SQL = """
SELECT substring(product_name, 1, 1) AS initial, list(product_id ORDER BY product_id) AS product_ids
FROM product_info GROUP BY 1
"""

PREFIXED_PRODUCT_NAMES_SQL = "SELECT product_id, 'Name: ' || product_name AS label FROM product_info"

PARTITION_SKEW_PROFILE_SQL = """
SELECT city_id % 8 AS shard, count(*) AS rows,
       coalesce(max(CASE WHEN click_product_id > -1 THEN click_product_id END), -1) AS max_product
FROM visit_actions GROUP BY 1
"""

NORMALIZED_SEARCH_KEYWORDS_SQL = """
SELECT session_id, action_time, search_keyword AS raw,
       CASE WHEN lower(regexp_replace(trim(search_keyword, ' ' || chr(9) || chr(10) || chr(13)), '\\s+', ' ', 'g')) = 'null'
            THEN NULL
            ELSE lower(regexp_replace(trim(search_keyword, ' ' || chr(9) || chr(10) || chr(13)), '\\s+', ' ', 'g')) END
         AS normalized
FROM visit_actions WHERE search_keyword IS NOT NULL
"""
