"""Flattened lists, sessions stitched over hours, and aggregates with a partial step."""

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from tidepool.functions.aggregates import Aggregate, aggregate_by, integer_mean
from tidepool.plans import orders, vectors


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embedding_values(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(vectors.embedding_values_query(spark, base), base, vectors.EMBEDDING_VALUES_SQL)


def test_lists_and_single_values_share_a_column(spark):
    # Made-up JSON texts.
    rows = [(1, "[1, null, [2]]"), (2, "7"), (3, "[]"), (4, None), (5, '{"a": 1}'), (6, '"x"'), (7, "null")]
    mixed = spark.createDataFrame(rows, "id int, text string").select("id", F.parse_json("text").alias("v"))
    found = vectors.flatten_values(mixed, "v", "at", "item").select("id", "at", F.to_json("item").alias("item")).collect()
    assert sorted(map(tuple, found), key=str) == [
        (1, 0, "1"), (1, 1, "null"), (1, 2, "[2]"), (2, 0, "7"), (5, 0, '{"a":1}'), (6, 0, '"x"'), (7, 0, "null")]


def test_array_elements_stay_in_order(spark):
    lists = spark.createDataFrame([(1, [3, None, 3]), (2, []), (3, None)], "id int, v array<int>")
    assert list(map(tuple, vectors.flatten_values(lists, "v").collect())) == [(1, 0, 3), (1, 1, None), (1, 2, 3)]


def test_sessions_equal_a_plain_walk(spark):
    choose = random.Random(3)
    hour = 3_600_000
    times = {1: [0, 10_000, 20_001, hour - 5_000, hour + 5_000, 2 * hour, 2 * hour + 10_000, 2 * hour + 10_000],
             2: [i * 9_000 for i in range(1500)],  # one session over several hours
             3: [choose.randrange(6 * hour) for _ in range(900)], 4: [hour]}
    rows = [(u, t, choose.choice([None, 1, 5])) for u, ts in times.items() for t in ts]
    expected = []
    for u in times:
        own = sorted((t, m) for v, t, m in rows if v == u)
        sessions = [[own[0]]]
        for r in own[1:]:
            if r[0] - sessions[-1][-1][0] <= 10_000:
                sessions[-1].append(r)
            else:
                sessions.append([r])
        for s in sessions:
            money = [m for _, m in s if m is not None]
            expected.append((u, s[0][0], s[-1][0] + 10_000, len(s), sum(money) if money else None))
    found = orders.order_sessions(spark.createDataFrame(rows, "user_id long, event_time long, money int")).select(
        "user_id", F.unix_millis("session_start"), F.unix_millis("session_end"), "orders", "money_sum")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_integer_mean_equals_built_in_aggregates(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = orders.orders(spark, base).repartition(5)
    found = aggregate_by(rows, ["user_id"], "money", integer_mean(), "mean_money").filter("mean_money IS NOT NULL")
    assert sorted(map(tuple, found.collect())) == sorted(
        map(tuple, orders.integer_mean_order_money(rows).select("user_id", "mean_money").collect()))


def test_a_hot_key_sends_one_state_per_partition(spark):
    rows = spark.range(0, 20_000, 1, 4).selectExpr("if(id % 10 = 0, id % 7, null) AS k", "id % 3 = 0 AS b", "id AS v")
    merges = Aggregate(lambda: 1, lambda s, v: s, lambda a, b: a + b, lambda s: s, "int")
    states = {r.k: r.n for r in aggregate_by(rows, ["k"], "v", merges, "n").collect()}
    assert set(states) == {None, *range(7)} and set(states.values()) == {4}

    longest = Aggregate(lambda: [], lambda s, v: sorted([*s, v])[-2:], lambda a, b: sorted(a + b)[-2:], lambda s: s, "array<bigint>")
    expected = defaultdict(list)
    for i in range(20_000):
        expected[i % 7 if i % 10 == 0 else None, i % 3 == 0].append(i)
    found = aggregate_by(rows, ["k", "b"], "v", longest, "top").collect()
    assert {(r.k, r.b): r.top for r in found} == {k: v[-2:] for k, v in expected.items()}
    assert [r.top for r in aggregate_by(rows, [], "v", longest, "top").collect()] == [[19_998, 19_999]]
    assert aggregate_by(rows.limit(0), ["k"], "v", longest, "top").count() == 0
