"""How visitors move through the shop: funnels, page transitions, baskets and favourite categories.

All jobs read ``visit_actions``, one row per search, click, order or payment
of a session.  Lists of ids are comma-separated text.  Counts are aggregated
before anything is ranked, and no task holds all rows of a page, product or
category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidepool.session import read_table


def listed_ids(ids: str) -> Column:
    """The numbers in a comma-separated list; other pieces are skipped, and a null list is empty."""
    pieces = F.transform(F.split(F.coalesce(ids, F.lit("")), ","), lambda p: F.trim(p))
    return F.transform(F.filter(pieces, lambda p: p.rlike("^[0-9]+$")), lambda p: p.cast("bigint"))


def category_purchase_funnel(visits: DataFrame) -> DataFrame:
    """Per day and category: sessions that clicked it, then ordered it, then paid for it.

    An order counts at or after the session's first click on the category, a
    payment at or after the first such order.  The day is that of the first
    click.  Each step is one minimum per session and category.
    """
    def step(kind: str, ids: Column) -> Column:
        return F.transform(ids, lambda c: F.struct(c.alias("category_id"), F.lit(kind).alias("kind")))

    clicked = F.when(F.col("click_category_id") != -1, F.array("click_category_id")).otherwise(F.array().cast("array<bigint>"))
    steps = visits.select("session_id", "action_time", F.explode(F.concat(
        step("click", clicked), step("order", listed_ids("order_category_ids")),
        step("pay", listed_ids("pay_category_ids")))).alias("s")).select("session_id", "s.*", "action_time").distinct()
    group = Window.partitionBy("session_id", "category_id")
    first_click = F.min(F.when(F.col("kind") == "click", F.col("action_time"))).over(group)
    first_order = F.min(F.when((F.col("kind") == "order") & (F.col("action_time") >= F.col("clicked_at")),
                               F.col("action_time"))).over(group)
    sessions = (steps.withColumn("clicked_at", first_click).where(F.col("clicked_at").isNotNull())
                .withColumn("ordered_at", first_order)
                .groupBy("session_id", "category_id", "clicked_at", "ordered_at")
                .agg(F.coalesce(F.max((F.col("kind") == "pay") & (F.col("action_time") >= F.col("ordered_at"))),
                                F.lit(False)).alias("paid")))
    counts = sessions.groupBy(F.to_date("clicked_at").alias("day"), "category_id").agg(
        F.count(F.lit(1)).alias("clicked"), F.count("ordered_at").alias("ordered"), F.count_if("paid").alias("paid"))
    return counts.withColumns({"order_rate": F.col("ordered") / F.col("clicked"),
                               "pay_rate": F.try_divide(F.col("paid"), F.col("ordered"))})


def page_transition_rates(visits: DataFrame) -> DataFrame:
    """Direct moves from page to page inside sessions, and their share of the first page's views.

    Repeated rows count once.  Views of equal time are ordered by page.
    """
    views = visits.distinct().select("session_id", "action_time", "page_id")
    following = F.lead("page_id").over(Window.partitionBy("session_id").orderBy("action_time", "page_id"))
    pairs = (views.select(F.col("page_id").alias("from_page"), following.alias("to_page"))
             .groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("moves")))
    # A view that ends its session has no next page, but is a view all the same.
    return (pairs.withColumn("from_views", F.sum("moves").over(Window.partitionBy("from_page")))
            .where(F.col("to_page").isNotNull()).withColumn("rate", F.col("moves") / F.col("from_views")))


def products_ordered_together(visits: DataFrame, products: DataFrame, keep: int = 10) -> DataFrame:
    """The ``keep`` products most often ordered together with each product.

    ``confidence`` is the share of the product's orders that hold the other one
    too, ``lift`` that share against the other one's share of all orders.  Each
    order pairs only its own few products.
    """
    listed = visits.distinct().select(
        F.sha2(F.to_json(F.struct("*")), 256).alias("order_key"),
        F.explode(F.array_distinct(listed_ids("order_product_ids"))).alias("product_id"))
    orders = (listed.join(products.select("product_id"), "product_id", "left_semi")
              .groupBy("order_key").agg(F.collect_list("product_id").alias("basket")))
    single = orders.select(F.explode("basket").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (orders.where(F.size("basket") > 1)
             .select(F.explode("basket").alias("product_id"), "basket")
             .select("product_id", F.explode("basket").alias("other_id")).where(F.col("product_id") != F.col("other_id"))
             .groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("orders_together")))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "other_id"))
    best = pairs.withColumn("item_rank", rank).where(F.col("item_rank") <= keep)
    others = single.select(F.col("product_id").alias("other_id"), F.col("n").alias("other_n"))
    names = products.select(F.col("product_id").alias("other_id"), F.col("product_name").alias("other_name"))
    total = orders.agg(F.count(F.lit(1)).alias("total"))
    return (best.join(single, "product_id").join(others, "other_id").join(names, "other_id").join(F.broadcast(total))
            .withColumn("confidence", F.col("orders_together") / F.col("n"))
            .select("product_id", "item_rank", "other_id", "other_name", "orders_together", "confidence",
                    (F.col("confidence") / (F.col("other_n") / F.col("total"))).alias("lift")))


def top_categories_with_sessions(visits: DataFrame, categories: int = 10, sessions: int = 10) -> DataFrame:
    """The most popular categories, each with the sessions that clicked it most.

    Categories rank by clicks, then orders, then payments, then id.
    """
    rows = visits.distinct()
    one = F.lit(1).cast("bigint")
    clicks = (rows.where(F.col("click_category_id") != -1)
              .groupBy(F.col("click_category_id").alias("category_id"), "session_id").agg(F.count(F.lit(1)).alias("session_clicks")))
    none = F.lit(0).cast("bigint")
    bought = rows.select(F.explode(F.concat(
        F.transform(listed_ids("order_category_ids"), lambda c: F.struct(c.alias("category_id"), one.alias("orders"), none.alias("pays"))),
        F.transform(listed_ids("pay_category_ids"), lambda c: F.struct(c.alias("category_id"), none.alias("orders"), one.alias("pays")))
    )).alias("b")).select("b.category_id", none.alias("clicks"), "b.orders", "b.pays")
    counted = (clicks.select("category_id", F.col("session_clicks").alias("clicks"), none.alias("orders"), none.alias("pays"))
               .unionByName(bought).groupBy("category_id")
               .agg(*(F.sum(c).alias(c) for c in ("clicks", "orders", "pays"))))
    order = [F.desc("clicks"), F.desc("orders"), F.desc("pays"), F.asc("category_id")]
    # The limit keeps the window below to a handful of rows.
    top = (counted.orderBy(*order).limit(categories)
           .withColumn("category_rank", F.row_number().over(Window.orderBy(*order))))
    rank = F.row_number().over(Window.partitionBy("category_id").orderBy(F.desc("session_clicks"), "session_id"))
    return (clicks.join(F.broadcast(top), "category_id").withColumn("session_rank", rank)
            .where(F.col("session_rank") <= sessions)
            .select("category_id", "category_rank", "clicks", "orders", "pays", "session_id", "session_rank", "session_clicks"))


# ---------------------------------------------------------------- jobs over a table folder

def category_purchase_funnel_query(spark: SparkSession, base: str) -> DataFrame:
    return category_purchase_funnel(read_table(spark, base, "visit_actions"))


def page_transition_rates_query(spark: SparkSession, base: str) -> DataFrame:
    return page_transition_rates(read_table(spark, base, "visit_actions"))


def products_ordered_together_query(spark: SparkSession, base: str) -> DataFrame:
    return products_ordered_together(read_table(spark, base, "visit_actions"), read_table(spark, base, "product_info"))


def top_categories_with_sessions_query(spark: SparkSession, base: str) -> DataFrame:
    return top_categories_with_sessions(read_table(spark, base, "visit_actions"))


# ---------------------------------------------------------------- the same questions in SQL

_LISTED = "unnest(list_filter(list_transform(string_split({c}, ','), lambda x: trim(x)), lambda x: regexp_full_match(x, '[0-9]+')))"

CATEGORY_PURCHASE_FUNNEL_SQL = f"""
WITH c AS (SELECT session_id, click_category_id AS cat, min(CAST(action_time AS TIMESTAMP)) AS since FROM visit_actions
           WHERE click_category_id <> -1 GROUP BY ALL),
o AS (SELECT session_id, CAST({_LISTED.format(c='order_category_ids')} AS BIGINT) AS cat, CAST(action_time AS TIMESTAMP) AS since
      FROM visit_actions),
p AS (SELECT session_id, CAST({_LISTED.format(c='pay_category_ids')} AS BIGINT) AS cat, CAST(action_time AS TIMESTAMP) AS since
      FROM visit_actions),
s AS (SELECT c.*, (SELECT min(o.since) FROM o WHERE o.session_id = c.session_id AND o.cat = c.cat AND o.since >= c.since) AS ordered
      FROM c),
f AS (SELECT s.*, EXISTS (SELECT 1 FROM p WHERE p.session_id = s.session_id AND p.cat = s.cat AND p.since >= s.ordered) AS paid
      FROM s)
SELECT CAST(since AS DATE) AS day, cat AS category_id, count(*) AS clicked, count(ordered) AS ordered,
       count(*) FILTER (paid) AS paid, count(ordered) / count(*) AS order_rate,
       count(*) FILTER (paid) / nullif(count(ordered), 0) AS pay_rate
FROM f GROUP BY 1, 2
"""

PAGE_TRANSITION_RATES_SQL = """
WITH v AS (SELECT DISTINCT * FROM visit_actions),
n AS (SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS next_page FROM v),
viewed AS (SELECT page_id, count(*) AS views FROM v GROUP BY page_id)
SELECT n.page_id AS from_page, next_page AS to_page, count(*) AS moves, any_value(views) AS from_views,
       count(*) / any_value(views) AS rate
FROM n JOIN viewed USING (page_id) WHERE next_page IS NOT NULL GROUP BY 1, 2
"""

PRODUCTS_ORDERED_TOGETHER_SQL = f"""
WITH v AS (SELECT row_number() OVER () AS k, order_product_ids FROM (SELECT DISTINCT * FROM visit_actions)),
l AS (SELECT DISTINCT k, CAST(x AS BIGINT) AS id FROM (SELECT k, {_LISTED.format(c='order_product_ids')} AS x FROM v)),
o AS (SELECT * FROM l WHERE id IN (SELECT product_id FROM product_info)),
n AS (SELECT id, count(*) AS n FROM o GROUP BY id),
pairs AS (SELECT a.id, b.id AS other, count(*) AS c FROM o a JOIN o b ON a.k = b.k AND a.id <> b.id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY c DESC, other) AS item_rank FROM pairs)
SELECT r.id AS product_id, item_rank, other AS other_id, product_name AS other_name, c AS orders_together,
       c / x.n AS confidence, c / x.n / (y.n / (SELECT count(DISTINCT k) FROM o)) AS lift
FROM r JOIN n x ON x.id = r.id JOIN n y ON y.id = other JOIN product_info ON product_id = other WHERE item_rank <= 10
"""

TOP_CATEGORIES_WITH_SESSIONS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM visit_actions),
e AS (SELECT click_category_id AS cat, 1 AS c, 0 AS o, 0 AS p FROM v WHERE click_category_id <> -1
      UNION ALL SELECT CAST({_LISTED.format(c='order_category_ids')} AS BIGINT), 0, 1, 0 FROM v
      UNION ALL SELECT CAST({_LISTED.format(c='pay_category_ids')} AS BIGINT), 0, 0, 1 FROM v),
t AS (SELECT cat, CAST(sum(c) AS BIGINT) AS clicks, CAST(sum(o) AS BIGINT) AS orders, CAST(sum(p) AS BIGINT) AS pays
      FROM e GROUP BY cat),
r AS (SELECT *, row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC, cat) AS category_rank FROM t),
s AS (SELECT click_category_id AS cat, session_id, count(*) AS session_clicks FROM v GROUP BY ALL),
q AS (SELECT *, row_number() OVER (PARTITION BY cat ORDER BY session_clicks DESC, session_id) AS session_rank FROM s)
SELECT cat AS category_id, category_rank, clicks, orders, pays, session_id, session_rank, session_clicks
FROM r JOIN q USING (cat) WHERE category_rank <= 10 AND session_rank <= 10
"""
