"""Results worked out by hand on a small shop (see tests/seed.py)."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import calendar
from starmart.plans import reports
from starmart.plans.warehouse import facts, refresh
from starmart.sources.store import Warehouse
from tests.seed import AS_OF, write_seed


@pytest.fixture(scope="module")
def seed_dir(spark, tmp_path_factory):
    return write_seed(spark, str(tmp_path_factory.mktemp("seed")))


@pytest.fixture(scope="module")
def wh(spark, seed_dir, tmp_path_factory):
    w = Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    refresh(spark, seed_dir, w, as_of=AS_OF)
    return w


def test_fact_measures(wh):
    got = {(r.item_id, r.payment_id): (r.revenue, r.cost, r.profit, r.soul_equivalent_usd) for r in facts(wh).collect()}
    # The cancelled order has no fact; the line paid in two parts has one per payment.
    assert got == {
        (1, 601): (D("80.00"), D("50.00"), D("30.00"), D("66600.00")),
        (2, 601): (D("45.00"), D("20.00"), D("25.00"), D("0.00")),
        (3, 602): (D("40.00"), D("15.00"), D("25.00"), D("0.00")),
        (3, 603): (D("40.00"), D("15.00"), D("25.00"), D("0.00")),
        (5, 605): (D("30.00"), D("25.00"), D("5.00"), D("333000.00")),
    }


def test_sales_by_year(wh):
    assert [tuple(r) for r in reports.sales_by_year(wh).collect()] == [
        (2021, 4, D("16.000"), D("205.00"), D("105.00"), D("51.25")),
        (2022, 1, D("1.000"), D("30.00"), D("5.00"), D("30.00")),
    ]


def test_monthly_reports(wh):
    ytd = [(r.year, r.month_num, r.revenue, r.ytd) for r in reports.ytd_revenue(wh).collect()]
    assert ytd == [(2021, 2, D("125.00"), D("125.00")), (2021, 3, D("80.00"), D("205.00")), (2022, 7, D("30.00"), D("30.00"))]
    assert [r.mom_pct for r in reports.period_growth(wh).collect()] == [None, D("-36.00"), D("-62.50")]
    # Months of 125, 80 and 30: mean 78.33, squared deviations 4516.67, sample deviation 47.52.
    months = {(r.year, r.month_num): (r.mean, r.std, r.z_score, r.status) for r in reports.revenue_anomalies(wh).collect()}
    assert months == {
        (2021, 2): (78.33, 47.52, 0.98, "OK"),
        (2021, 3): (78.33, 47.52, 0.04, "OK"),
        (2022, 7): (78.33, 47.52, 1.02, "OK"),
    }


def test_subtotals(wh):
    # Three months, two quarters, two years and the total; three products, two categories and the total.
    assert reports.rollup_time(wh).count() == 8
    assert reports.rollup_product(wh).count() == 6


def test_ranking_and_shares(wh):
    ranks = {(r.year, r.product): (r.rnk, r.dense_rnk, r.row_num) for r in reports.product_ranking(wh).collect()}
    assert ranks == {
        (2021, "Black Ink"): (1, 1, 1),
        (2021, "Brass Lamp"): (1, 1, 2),
        (2021, "Blue Ink"): (3, 2, 3),
        (2022, "Brass Lamp"): (1, 1, 1),
    }
    shares = {r.product: (r.global_pct, r.category_pct) for r in reports.revenue_share(wh).collect()}
    assert shares == {
        "Brass Lamp": (D("46.81"), D("100.00")),
        "Black Ink": (D("34.04"), D("64.00")),
        "Blue Ink": (D("19.15"), D("36.00")),
    }


def test_age_groups_at_load(wh):
    assert {r.customer_id: r.age_group for r in wh.read("dim_customer").collect()} == {71: "26-35", 72: "18-25"}


def test_without_backdating_no_fact_loads(spark, seed_dir, tmp_path):
    w = Warehouse(spark, str(tmp_path / "wh"))
    refresh(spark, seed_dir, w, as_of=AS_OF, initial_valid_from=None)
    assert facts(w).count() == 0


def test_calendar_counts(spark):
    cal = calendar(spark)
    got = cal.agg(
        F.count(F.lit(1)), F.sum("is_weekend"), F.sum("is_cursed_day"), F.sum("is_full_moon")
    ).first()
    assert tuple(got) == (2922, 834, 13, 102)
    first = cal.where("date_key = 20180101").first()
    assert first.is_full_moon == 1 and first.day_of_week == 2 and first.day_name == "PONIEDZIAŁEK"
    assert cal.where("date_key = 20230101").first().week_of_year == 52


def test_category_moves_shuffle_no_sums_per_day(wh):
    plan = reports.category_move_revenue(wh)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "date_key" in line]
