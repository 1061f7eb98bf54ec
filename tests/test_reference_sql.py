"""The warehouse jobs against the reference SQL, run in DuckDB on the same tables."""

import duckdb
import pytest

from starmart.plans import allocation, audits, buying, checks, dimensions, feed_sql, report_jobs, sales_sql, warehouse

TABLES = ["categories", "stores", "products", "customers", "order_headers", "order_lines", "payments"]

CASES = {
    "sales_by_year": (report_jobs.sales_by_year, sales_sql.SALES_BY_YEAR),
    "rollup_time": (report_jobs.rollup_time, sales_sql.ROLLUP_TIME),
    "rollup_product": (report_jobs.rollup_product, sales_sql.ROLLUP_PRODUCT),
    "cube_sales": (report_jobs.cube_sales, sales_sql.CUBE_SALES),
    "cube_revenue": (report_jobs.cube_revenue, sales_sql.CUBE_REVENUE),
    "grouping_sets_sales": (report_jobs.grouping_sets_sales, sales_sql.GROUPING_SETS_SALES),
    "product_ranking": (report_jobs.product_ranking, sales_sql.PRODUCT_RANKING),
    "ytd_revenue": (report_jobs.ytd_revenue, sales_sql.YTD_REVENUE),
    "period_growth": (report_jobs.period_growth, sales_sql.PERIOD_GROWTH),
    "revenue_share": (report_jobs.revenue_share, sales_sql.REVENUE_SHARE),
    "revenue_anomalies": (report_jobs.revenue_anomalies, sales_sql.REVENUE_ANOMALIES),
}


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _sorted(rows):
    def norm(v):
        return round(v, 6) if isinstance(v, float) else v

    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_facts_match_reference(spark, folder):
    got = warehouse.fact_sales(spark, folder).drop("sale_key").collect()
    want = _duck(folder).execute(sales_sql.SALES_FACTS).fetchall()
    assert len(got) == len(want)
    assert _sorted(got) == _sorted(want)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference(spark, folder, name):
    job, sql = CASES[name]
    got = _sorted(job(spark, folder).collect())
    want = _sorted(_duck(folder).execute(sql).fetchall())
    assert got == want


def test_sale_keys_unique(spark, folder):
    f = warehouse.fact_sales(spark, folder)
    assert f.select("sale_key").distinct().count() == f.count()
    assert f.select("item_id", "payment_id").distinct().count() == f.count()


MORE_CASES = {
    "sales_by_payment_method": (report_jobs.sales_by_payment_method, sales_sql.SALES_BY_PAYMENT_METHOD),
    "revenue_by_currency": (report_jobs.revenue_by_currency, sales_sql.REVENUE_BY_CURRENCY),
    "store_ranking": (report_jobs.store_ranking, sales_sql.STORE_RANKING),
    "customer_lifetime_revenue": (report_jobs.customer_lifetime_revenue, sales_sql.CUSTOMER_LIFETIME_REVENUE),
    "sales_by_calendar_flags": (report_jobs.sales_by_calendar_flags, sales_sql.SALES_BY_CALENDAR_FLAGS),
    "store_month_anomalies": (report_jobs.store_month_anomalies, sales_sql.STORE_MONTH_ANOMALIES),
    "tier_transitions": (dimensions.tier_transitions, sales_sql.TIER_TRANSITIONS),
    "scd2_expire": (dimensions.scd2_expire, sales_sql.SCD2_EXPIRE),
    "product_margin_ranking": (report_jobs.product_margin_ranking, sales_sql.PRODUCT_MARGIN_RANKING),
    "store_type_mix": (report_jobs.store_type_mix, sales_sql.STORE_TYPE_MIX),
    "customer_retention": (report_jobs.customer_retention, sales_sql.CUSTOMER_RETENTION),
    "product_affinity": (report_jobs.product_affinity, sales_sql.PRODUCT_AFFINITY),
    "price_to_profit": (buying.price_to_profit, sales_sql.PRICE_TO_PROFIT),
    "price_change_effect": (buying.price_change_effect, sales_sql.PRICE_CHANGE_EFFECT),
    "payment_allocation": (allocation.payment_allocation, sales_sql.PAYMENT_ALLOCATION),
    "customer_version_revenue": (report_jobs.customer_version_revenue, sales_sql.CUSTOMER_VERSION_REVENUE),
}


@pytest.mark.parametrize("name", sorted(MORE_CASES))
def test_more_match_reference(spark, folder, name):
    job, sql = MORE_CASES[name]
    got = _sorted(job(spark, folder).collect())
    want = _sorted(_duck(folder).execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want


def _without(df, *cols):
    return df.drop(*cols)


DIMENSION_CASES = {
    "scd2_merge": (lambda s, f: dimensions.scd2_merge(s, f).drop("customer_key"), sales_sql.CUSTOMER_DIMENSION),
    "scd1_merge": (lambda s, f: dimensions.scd1_merge(s, f).drop("store_key"), sales_sql.STORE_DIMENSION),
    "scd3_merge": (lambda s, f: dimensions.scd3_merge(s, f).drop("product_key"), sales_sql.PRODUCT_DIMENSION),
    "point_in_time_join": (dimensions.point_in_time_join, sales_sql.POINT_IN_TIME_JOIN),
    "dim_customer_as_of": (dimensions.dim_customer_as_of, sales_sql.DIM_CUSTOMER_AS_OF),
    "age_bands": (dimensions.age_bands, sales_sql.AGE_BANDS),
    "sales_by_age_group": (report_jobs.sales_by_age_group, sales_sql.SALES_BY_AGE_GROUP),
}


@pytest.mark.parametrize("name", sorted(DIMENSION_CASES))
def test_dimension_matches_reference(spark, folder, name):
    job, sql = DIMENSION_CASES[name]
    got = _sorted(job(spark, folder).collect())
    want = _sorted(_duck(folder).execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want


TREE_AND_AUDIT_CASES = {
    "dropped_order_lines": (audits.dropped_order_lines, sales_sql.DROPPED_ORDER_LINES),
    "category_move_revenue": (report_jobs.category_move_revenue, sales_sql.CATEGORY_MOVE_REVENUE),
    "category_root_rollup": (dimensions.category_root_rollup, sales_sql.CATEGORY_ROOT_ROLLUP),
    "category_paths": (dimensions.category_paths, feed_sql.CATEGORY_PATHS),
    "check_unique": (checks.check_unique, feed_sql.CHECK_UNIQUE),
}


@pytest.mark.parametrize("name", sorted(TREE_AND_AUDIT_CASES))
def test_tree_and_audit_match_reference(spark, folder, name):
    job, sql = TREE_AND_AUDIT_CASES[name]
    got = _sorted(job(spark, folder).collect())
    want = _sorted(_duck(folder).execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
