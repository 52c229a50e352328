"""Readers and writers on small files the tests write; results do not depend on partitioning."""

import os

from compare import rows_of
from tidepool.plans import orders, visits
from tidepool.session import read_table


def test_answers_do_not_depend_on_partitioning(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    v, p, c = visits.visits(spark, base), visits.products(spark, base), visits.cities(spark, base)
    one = visits.top_products_by_area(spark, v.coalesce(1), p, c)
    many = visits.top_products_by_area(spark, v.repartition(17), p, c)
    assert rows_of(one) == rows_of(many)
    o = read_table(spark, base, "order_events")
    assert rows_of(orders.order_sliding_count_windows(o.repartition(13))) == rows_of(
        orders.order_sliding_count_windows(o.coalesce(1)))
