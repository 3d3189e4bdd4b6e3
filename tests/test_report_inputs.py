"""Reports count each order once and read URLs to their end."""

import datetime as dt

from shopwright.plans import clicks, sales, silver, staging


def test_repeated_orders_and_catalog_rows_count_once(spark):
    # Order A comes in two drops, and its product stands twice in the catalog.
    orders = [
        ("A", "c1", "p1", 1, 10.0, 10.0, "PENDING", "2025-01-01 10:00:00", dt.date(2025, 1, 1)),
        ("A", "c1", "p1", 1, 12.0, 12.0, "COMPLETED", "2025-01-01 10:00:00", dt.date(2025, 1, 2)),
        ("B", "c1", "p2", 1, 5.0, 5.0, "COMPLETED", "2025-01-01 11:00:00", dt.date(2025, 1, 1)),
    ]
    raw = spark.createDataFrame(
        orders,
        "order_id string, customer_id string, product_id string, quantity int, unit_price double,"
        "total_amount double, status string, order_timestamp string, batch_date date",
    )
    catalog = spark.createDataFrame(
        [("p1", "Lamp", "Home", 12.0), ("p1", "Lamp", "Light", 11.0), ("p2", "Cup", "Home", 5.0)],
        "product_id string, name string, category string, base_price double",
    )
    latest = staging.latest_orders(silver.silver_orders(raw, catalog))
    basket = sales.basket_size_daily(latest).first()
    assert (basket.baskets, basket.mean_items, basket.max_items, basket.mean_amount) == (1, 2.0, 2, 17.0)
    assert float(sales.customer_lifetime_value(latest).first().completed_revenue) == 17.0


def test_search_term_far_into_the_url_is_counted(spark):
    url = "/search?from=" + "x" * 300 + "&q=red+shoes"
    events = spark.createDataFrame(
        [("e1", "s1", None, url, "mobile", None, "2025-01-01 10:00:00", dt.date(2025, 1, 1))],
        "event_id string, session_id string, customer_id string, url string, device string,"
        "referral_source string, event_timestamp string, batch_date date",
    )
    staged = staging.stg_clickstream(silver.silver_clickstream(events), whole_urls=True)
    assert [(r.term, r.searches) for r in clicks.search_terms_daily(staged).collect()] == [("red shoes", 1)]
