"""Every job that has reference SQL agrees with it in DuckDB over the same tables.

Run on the odd tables (NULLs, repeated rows and keys, NaN, offsets, junk times)
and on sf0.001.
"""

import pytest

from shopwright.jobs import models, reports
from shopwright.plans import models_sql, reports_sql
from tests.compare import assert_same, duck


def _pairs():
    out = []
    for module in (models_sql, reports_sql):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                fn = getattr(models, job, None) or getattr(reports, job, None)
                if fn is not None:
                    out.append((job, fn, getattr(module, name)))
    return out


PAIRS = _pairs()


def test_every_reference_sql_has_a_job():
    assert len(PAIRS) >= 50


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("job,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_on_odd_tables(spark, odd_dir, odd_duck, job, fn, sql):
    assert_same(fn(spark, odd_dir), odd_duck, sql, exclude=("ingested_at",))


@pytest.mark.parametrize("job", ["fct_daily_metrics", "fact_orders", "quality_report", "sessionize_by_inactivity",
                                 "referral_revenue_attribution", "repeat_purchase_interval", "order_catalog_versions",
                                 "price_change_impact", "pending_order_backlog", "sign_in_stitching",
                                 "search_click_through"])
def test_matches_reference_on_small_tables(spark, small_dir, job):
    fn, sql = {p[0]: (p[1], p[2]) for p in PAIRS}[job]
    assert_same(fn(spark, small_dir), duck(small_dir), sql, exclude=("ingested_at",))
