"""Physical plans: no all-pairs joins, no row-at-a-time Python, and scans read only what they need."""

import contextlib
import io
import os

import pytest
from tidepool.plans import orders as od
from tidepool.plans import visits as vs


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_scan_prunes_columns_and_pushes_filters(spark, base):
    plan = plan_of(vs.product_clicks_with_zero_query(spark, base))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "click_product_id" in line]
    assert scan and "session_id" not in scan[0]
    assert "PushedFilters: [IsNotNull(click_product_id), GreaterThan(click_product_id,-1)]" in plan


def test_top_k_is_not_a_full_sort(spark, base):
    plan = plan_of(od.largest_orders_query(spark, base))
    assert "TakeOrderedAndProject" in plan or "WindowGroupLimit" in plan


def test_dimension_joins_broadcast(spark, base):
    plan = plan_of(vs.product_click_star_join_query(spark, base))
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan
