"""Small hand-built inputs with known answers, including odd rows.

All rows below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidepool.operators.positions import seq_bucket, with_position
from tidepool.plans import  orders, transactions, visits


def ts(seconds, base="2024-03-01 00:00:00"):
    return dt.datetime.fromisoformat(base) + dt.timedelta(seconds=seconds)


ORDER_SCHEMA = "arrival_seq bigint, order_id string, user_id bigint, money int, event_time bigint, arrival_ts timestamp"


def order_rows(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def test_city_remark_shares(spark):
    # Product "P" clicked 3x in city A, 2x in B, 1x in C; product "Q" 2x in A, 1x in B.
    visits_rows = []
    for pid, city, n in [(1, 1, 3), (1, 2, 2), (1, 3, 1), (2, 1, 2), (2, 2, 1)]:
        visits_rows += [("2024-03-01", 9, "s", 1, "2024-03-01 00:00:00", None, 1, pid, None, None, None, None, city)] * n
    v = spark.createDataFrame(visits_rows, ", ".join(
        f"{c} {t}" for c, t in zip(visits.VISIT_COLUMNS, ["string", "bigint", "string", "bigint", "string", "string",
                                                           "bigint", "bigint", "string", "string", "string", "string",
                                                           "bigint"])))
    p = spark.createDataFrame([(1, "P", None), (2, "Q", None)], "product_id bigint, product_name string, extend_info string")
    c = spark.createDataFrame([(1, "A", "north"), (2, "B", "north"), (3, "C", "north")],
                              "city_id bigint, city_name string, area string")
    got = {r.product_name: (r.click_count, r.rank, r.city_remark)
           for r in visits.top_products_by_area(spark, v, p, c).collect()}
    assert got == {"P": (6, 1, "A 50%, B 33%, 其他 17%"), "Q": (3, 2, "A 66%, B 33%")}


def test_running_max_per_row_and_final(spark):
    rows = [(i, f"o{i}", u, m, 1_000 * i, ts(i)) for i, (u, m) in
            enumerate([(1, 1), (2, 2), (1, 6), (2, 8), (1, 3), (2, 4)])]
    df = order_rows(spark, rows)
    per_row = {r.arrival_seq: r.max_so_far for r in orders.running_max_money_per_row(df).collect()}
    assert [per_row[i] for i in (0, 2, 4)] == [1, 6, 6]
    assert [per_row[i] for i in (1, 3, 5)] == [2, 8, 8]
    final = {r.user_id: r.money for r in orders.running_max_order(df).collect()}
    assert final == {1: 6, 2: 8}


def test_count_windows(spark):
    df = order_rows(spark, [(i, f"o{i}", 1, i, 0, ts(i)) for i in range(1, 10)])
    assert [r.money_sum for r in orders.order_count_windows(df).collect()] == [15]
    sliding = sorted((r.emit_seq, r.rows_in_window, r.money_sum) for r in orders.order_sliding_count_windows(df).collect())
    assert sliding == [(3, 3, 6), (6, 5, 20), (9, 5, 35)]


def test_count_windows_across_position_buckets(spark):
    # Rows of one user spread over many sequence buckets still number 1, 2, 3 ...
    df = order_rows(spark, [(i * 7, f"o{i}", 1, 1, 0, ts(i)) for i in range(40)])
    pos = with_position(df, ["user_id"], ["arrival_seq"], seq_bucket("arrival_seq", 16), "r")
    assert sorted(r.r for r in pos.collect()) == list(range(1, 41))


def test_lateness_classes(spark):
    # Event times 1, 8, 2, 11, 3 s arriving one per second.
    rows = [(i, f"o{i}", 1, 1, 1_700_000_000_000 + t * 1000, ts(i, "2023-11-14 22:14:00")) for i, t in
            enumerate([1, 8, 2, 11, 3])]
    df = order_rows(spark, rows)
    got = {r.arrival_seq: r.status for r in orders.late_order_rows(df).collect()}
    assert got == {0: "on_time", 1: "on_time", 2: "correction", 3: "on_time", 4: "too_late"}


def test_session_gap_of_exactly_ten_seconds_merges(spark):
    rows = [(0, "a", 1, 5, 0, ts(0)), (1, "b", 1, 7, 10_000, ts(1)), (2, "c", 1, None, 20_001, ts(2))]
    got = sorted((r.session_start, r.orders, r.money_sum) for r in orders.order_sessions(order_rows(spark, rows)).collect())
    assert got == [(dt.datetime(1970, 1, 1), 2, 12), (dt.datetime(1970, 1, 1, 0, 0, 20, 1000), 1, None)]


def test_seeded_fold_and_shard_maxima(spark):
    df = order_rows(spark, [(0, "a", 1, 1, 0, ts(0)), (2, "b", 1, 2, 0, ts(0)),
                            (1, "c", 1, 3, 0, ts(0)), (3, "d", 1, 4, 0, ts(0))])
    assert orders.seeded_shard_fold(spark, df, seed=10, shards=2).first().total == 40
    assert orders.sum_of_shard_maxima(df, shards=2).first().total == 6


def test_integer_mean_truncates(spark):
    rows = [(i, "o", u, m, 0, ts(0)) for i, (u, m) in enumerate([(1, 1), (1, 2), (1, 6), (2, 3), (2, 4), (2, 5),
                                                                (3, 1), (3, 2), (4, -1), (4, -2), (5, None)])]
    got = {r.user_id: r.mean_money for r in orders.integer_mean_order_money_sql(spark, order_rows(spark, rows)).collect()}
    assert got == {1: 3, 2: 4, 3: 1, 4: -1}


def _messages(spark, rows):
    return spark.createDataFrame(
        [("ad_click", 0, i, None, v, a) for i, (v, a) in enumerate(rows)],
        "topic string, part_no int, offset_no bigint, msg_key string, value string, arrival_ts timestamp")


def test_merchant_classes(spark):
    # A made-up class table: comments, blanks, trailing comma, a code in two classes.
    mcc = spark.createDataFrame([(i + 1, line) for i, line in enumerate(
        ["# classes", "", "a=5013, 5021,", "b=6011", "c=9498", "d= 9498,0780"])], "line_no int, line string")
    got = {r.code: r.class_index for r in transactions.merchant_classes(mcc).collect()}
    assert got == {"5013": 0, "5021": 0, "6011": 1, "9498": 3, "0780": 3}


def test_keyword_words_follow_single_space_split(spark):
    kws = [" phone case", "   ", "a  b", "x ", "Kettle", "kettle", "null", None, ""]
    v = spark.createDataFrame([(k,) for k in kws], "search_keyword string")
    got = {r.word: r["count"] for r in visits.search_keyword_counts(v).collect()}
    assert got == {"": 3, "phone": 1, "case": 1, "a": 1, "b": 1, "x": 1, "Kettle": 1, "kettle": 1}


def test_ordered_product_ids_positions(spark):
    v = spark.createDataFrame([("s", "t", " 12, x, ,7,")], "session_id string, action_time string, order_product_ids string")
    got = [(r.position, r.product_id) for r in visits.ordered_product_ids(v).orderBy("position").collect()]
    assert got == [(1, 12), (4, 7)]


def test_trailing_frames_leave_out_the_current_second(spark):
    # Three purchases of one card: two in the same second, one a second later.
    line = "|".join(["{d}", "F", "P", "10", "10", "{a}", "0200", "", "", "", "", "156", "", "", "m1", "", "", "", "",
                     "", "", "", "", "", "", "6200000000000001", "", "156", "5411", "{t}", "", "PU", "", "", "", "",
                     "", "1111", "", "", "", "", ""])
    lines = spark.createDataFrame([
        ("flow/a.txt", 1, line.format(d="20240301 10:00:00.100", a="5", t="1")),
        ("flow/a.txt", 2, line.format(d="20240301 10:00:00.900", a="7", t="2")),
        ("flow/a.txt", 3, line.format(d="20240301 10:00:01.000", a="11", t="3")),
    ], "file_name string, line_no int, line string")
    txn = transactions.transactions(lines)
    got = {r.SD_TRACE_NBR: (r.purchase_count_1h, r.purchase_sum_1h)
           for r in transactions.card_trailing_amount_features(txn).collect()}
    assert got == {"1": (0, None), "2": (0, None), "3": (2, Decimal("12.00"))}
    prev = {r.SD_TRACE_NBR: r.gap_seconds for r in transactions.previous_transaction_features(txn).collect()}
    assert prev == {"1": None, "2": 0, "3": 1}


def test_splitting_busy_cards_changes_no_feature(spark):
    import os
    from compare import rows_of
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    txn = transactions.stored_flow(spark, base)
    for job in (transactions.previous_transaction_features, transactions.same_merchant_counts,
                transactions.amount_deviation_features, transactions.card_trend_ratios,
                transactions.card_trailing_row_features, transactions.per_transaction_features):
        assert rows_of(job(txn, block_rows=40)) == rows_of(job(txn)), job.__name__


def _txn_line(date="20240301 10:00:00.100", pan="6200000000000001", country="156", fields=43, pad=""):
    f = [""] * fields
    f[0], f[5], f[25], f[27], f[29], f[31] = date, "12.50", pan, country, "000001", "PU"
    return "|".join(pad + x + pad for x in f)


def test_line_validation_and_quarantine_reasons(spark):
    # Made-up transaction lines covering the dirty forms of the flow files.
    rows = [
        ("flow/d/a.txt", 1, _txn_line(pad="  ")),
        ("flow/d/a.txt", 2, _txn_line(fields=42)),
        ("flow/d/a.txt", 3, _txn_line(fields=44)),
        ("flow/d/a.txt", 4, _txn_line(date="2024-03-01 10:00:00.100")),
        ("flow/d/a.txt", 5, _txn_line(pan="62000000000A0001")),
        ("flow/d/a.txt", 6, _txn_line(pan="620000000000001")),
        ("flow/d/a.txt", 7, _txn_line(pan="")),
        ("flow/d/a.txt", 8, _txn_line(country="CN")),
        ("flow/d/a.txt", 9, "   "),
        ("black/r.txt", 1, _txn_line()),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    valid = {r.line_no: (r.SD_PAN, r.MD_TRAN_AMT3, r.LOCAL_TIME) for r in transactions.parse_lines(lines, keep_source=True).collect()}
    assert valid == {1: ("6200000000000001", "12.50", "10:00:00"), 6: ("620000000000001", "12.50", "10:00:00"),
                     7: ("", "12.50", "10:00:00")}
    reasons = {r.line_no: r.reason for r in transactions.quarantine(lines).collect()}
    assert reasons == {2: "field count 42", 3: "field count 44", 4: "bad DD_DATE", 5: "card or country not digits",
                       8: "card or country not digits", 9: "blank line"}


def test_history_features_do_not_look_ahead(spark):
    import os
    from compare import rows_of
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    txn = transactions.flow(spark, base)
    cut = F.lit("2024-03-15 00:00:00").cast("timestamp")
    full = transactions.per_transaction_features(txn).where(F.col("txn_ts") < cut)
    early = transactions.per_transaction_features(txn.where(F.col("txn_ts") < cut))
    assert rows_of(full) == rows_of(early)


def test_lookback_period(spark):
    import datetime as dt_
    from tidepool.functions.dates import lookback_period, within_lookback
    h, s = lookback_period("2024-03-31", 7)
    h2, s2 = lookback_period("2024-03-31")
    row = spark.range(1).select(h.alias("h"), s.alias("s"), h2.alias("h2"), s2.alias("s2")).first()
    assert (row.s, row.h) == (dt_.date(2024, 3, 25), dt_.date(2024, 2, 25))
    assert (row.s2, row.h2) == (dt_.date(2024, 3, 1), dt_.date(2024, 2, 1))
    days = spark.createDataFrame([(dt_.date(2024, 2, d),) for d in (24, 25)] + [(dt_.date(2024, 4, 1),)], "d date")
    assert [r.d.day for r in days.where(within_lookback("d", "2024-03-31", 7)).collect()] == [25]
