"""The reports as jobs over the raw feeds.

Each job takes the source folder, builds the warehouse from it once per
session (see :func:`starmart.plans.warehouse.shared_warehouse`) and runs one
report over the published tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import analytics, buying, reports
from starmart.plans.warehouse import shared_warehouse
from starmart.session import new_work_dir
from starmart.sources.store import Warehouse


def _job(report: Callable[[Warehouse], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return report(shared_warehouse(spark, source_dir))

    job.__name__, job.__doc__ = report.__name__, report.__doc__
    return job


sales_by_year = _job(reports.sales_by_year)
rollup_time = _job(reports.rollup_time)
rollup_product = _job(reports.rollup_product)
cube_sales = _job(reports.cube_sales)
grouping_sets_sales = _job(reports.grouping_sets_sales)
product_ranking = _job(reports.product_ranking)
ytd_revenue = _job(reports.ytd_revenue)
period_growth = _job(reports.period_growth)
revenue_share = _job(reports.revenue_share)
revenue_anomalies = _job(reports.revenue_anomalies)
cube_revenue = _job(reports.cube_revenue)
sales_by_age_group = _job(reports.sales_by_age_group)
sales_by_calendar_flags = _job(reports.sales_by_calendar_flags)
category_move_revenue = _job(reports.category_move_revenue)
store_ranking = _job(reports.store_ranking)
revenue_by_currency = _job(reports.revenue_by_currency)
customer_lifetime_revenue = _job(reports.customer_lifetime_revenue)
store_month_anomalies = _job(reports.store_month_anomalies)
sales_by_payment_method = _job(reports.sales_by_payment_method)
product_margin_ranking = _job(reports.product_margin_ranking)
store_type_mix = _job(reports.store_type_mix)
customer_version_revenue = _job(reports.customer_version_revenue)
approx_monthly_buyers = _job(analytics.approx_monthly_buyers)
approx_line_revenue_quantiles = _job(analytics.approx_line_revenue_quantiles)
approx_top_products = _job(analytics.approx_top_products)
customer_segments = _job(analytics.customer_segments)
monthly_revenue_forecast = _job(analytics.monthly_revenue_forecast)
customer_retention = _job(buying.customer_retention)
product_affinity = _job(buying.product_affinity)


def report_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """All eleven reports, each written as its own table in a new report folder."""
    return reports.report_suite(shared_warehouse(spark, source_dir), new_work_dir(spark, "reports"))
