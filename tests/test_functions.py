"""Column expressions on small rows built here, odd rows included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopwright.functions import columns as C


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_parse_timestamp_formats(spark):
    texts = [
        "2025-11-03T14:05:09", "2025-11-03 14:05:09", "2025-11-03T14:05:09.123456",
        "2025-11-03T14:05:09+02:00", "2025-11-03T14:05:09Z", "2025-11-03", "2025-02-30T10:00:00",
        "31/12/2025 10:00", "junk", "", "NaN", None,
    ]
    got = _one(spark, [(t,) for t in texts], "t string", C.parse_timestamp("t"))
    assert got == [
        dt.datetime(2025, 11, 3, 14, 5, 9), dt.datetime(2025, 11, 3, 14, 5, 9),
        dt.datetime(2025, 11, 3, 14, 5, 9, 123456), dt.datetime(2025, 11, 3, 12, 5, 9),
        dt.datetime(2025, 11, 3, 14, 5, 9), dt.datetime(2025, 11, 3), None, None, None, None,
        None, None,
    ]


def test_page_type_rules(spark):
    urls = ["/cart/checkout", "/product/cart", "/cartoons", "/products", "/Checkout", "/home",
            None, "/blog/cartography-for-beginners"]
    got = _one(spark, [(u,) for u in urls], "u string", C.classify_page_type("u"))
    assert got == ["conversion", "cart", "cart", "product_view", "browse", "browse", "browse", "cart"]


def test_money_and_flag(spark):
    rows = [(1.005,), (0.004,), (float("nan"),), (99.996,), (100.0,), (None,)]
    money = _one(spark, rows, "a double", C.cast_money("a"))
    assert money == [Decimal("1.01"), Decimal("0.00"), None, Decimal("100.00"), Decimal("100.00"), None]
    flags = _one(spark, rows, "a double", C.flag_high_value("a"))
    assert flags == [False, False, True, False, True, False]


def test_trim_keeps_tabs_and_case_rules(spark):
    rows = [(" completed ",), ("COMPLETED\t",), (None,)]
    assert _one(spark, rows, "s string", C.normalize_upper("s")) == ["COMPLETED", "COMPLETED\t", None]
    # A made-up address for the test.
    assert _one(spark, [(" A@Example.COM ",)], "s string", C.normalize_lower("s")) == ["a@example.com"]


def test_surrogate_keys(spark):
    rows = [("CUST-0001", dt.datetime(2026, 3, 1))]
    key = _one(spark, rows, "c string, t timestamp_ntz",
               C.surrogate_key(C.versioned_key_text(F.col("c"), F.col("t"))))
    assert key == ["79eaccc1b4c48353ccbd5abbb2672c7f"]
    assert _one(spark, [("PROD-001",)], "p string", C.surrogate_key("p")) == ["09cacd5bbcd239a39859a90c6162ae9e"]
    assert _one(spark, [(1,)], "x int", C.unknown_member_key()) == ["696b031073e74bf2cb98e5ef201d4aa3"]
    assert _one(spark, [("CUST-0001", None)], "c string, t timestamp_ntz",
                C.versioned_key_text(F.col("c"), F.col("t"))) == ["CUST-0001_"]


def test_exact_rounding_is_half_away_from_zero(spark):
    # 1.0049998 average would round up twice with a 6-place intermediate.
    rows = [(10049998, 100000), (5, 2), (-5, 2), (1, 3), (7, 0)]
    got = _one(spark, rows, "n long, d long", C.ratio_half_away(F.col("n"), F.col("d") * 100))
    assert got == [Decimal("1.00"), Decimal("0.03"), Decimal("-0.03"), Decimal("0.00"), None]


def test_url_helpers(spark):
    rows = [("/cart/add?item=PROD-00001&qty=2",), ("/cart/add?qty=1&item=PROD-00002",), ("/cart/add",)]
    assert _one(spark, rows, "u string", C.url_path("u")) == ["/cart/add"] * 3
    assert _one(spark, rows, "u string", C.url_query_param("u", "item")) == ["PROD-00001", "PROD-00002", None]


def test_trailing_distinct_counts_at_window_edges(spark):
    from shopwright.operators.windows import trailing_distinct_counts

    d0 = dt.date(2026, 1, 1)
    days = {"a": [0, 7, 14, 15], "b": [0, 6], "c": [30], "d": [0, 0]}
    rows = [(k, d0 + dt.timedelta(days=x)) for k, xs in days.items() for x in xs] + [(None, d0)]
    got = {r.d: (r.dau, r.wau, r.mau) for r in trailing_distinct_counts(
        spark.createDataFrame(rows, "k string, d date"), "k", "d", {"dau": 1, "wau": 7, "mau": 30}).collect()}
    active = sorted({d0 + dt.timedelta(days=x) for xs in days.values() for x in xs})
    for day in active:
        def count(width):
            return sum(any(0 <= (day - (d0 + dt.timedelta(days=x))).days < width for x in xs)
                       for xs in days.values())
        assert got[day] == (count(1), count(7), count(30))
    assert set(got) == set(active)
