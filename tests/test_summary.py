"""The stored summary equals one worked out from all facts, whatever changed between two loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans import summary, warehouse
from starmart.sources.store import Warehouse
from tests.seed import at, product


def _from_all_facts(wh):
    tiers, names = wh.read("dim_customer"), wh.read("dim_product").select("product_key", "category_name")
    rows = warehouse.read_facts(wh).join(tiers.select("customer_key", "loyalty_tier"), "customer_key").join(names, "product_key")
    month = F.to_date(F.concat(F.substring(F.col("date_key").cast("string"), 1, 6), F.lit("01")), "yyyyMMdd")
    return rows.groupBy(month.alias("sale_month"), "category_name", "store_id", "loyalty_tier").agg(
        F.count("*").alias("transactions"), F.sum("quantity").cast("decimal(22,3)").alias("units"),
        *[F.sum(c).cast("decimal(24,2)").alias(c) for c in ("revenue", "cost", "profit")],
    )


def _equal(wh, got):
    want = _from_all_facts(wh)
    assert got.count() == want.count() > 0
    assert got.drop("last_run").exceptAll(want).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_two_refreshes_equal_all_facts(spark, data_dir, tmp_path, name):
    wh, store = Warehouse(spark, str(tmp_path / "wh")), Warehouse(spark, str(tmp_path / "summary"))
    warehouse.refresh(spark, f"{data_dir}/{name}", wh, as_of="2022-01-01 00:00:00")
    first = summary.update_summary(wh, store).drop("last_run")
    _equal(wh, first)
    warehouse.refresh(spark, f"{data_dir}/{name}", wh)
    second = summary.update_summary(wh, store)
    _equal(wh, second)
    assert second.where("last_run = 1").drop("last_run").exceptAll(first).count() == 0
    assert second.where("last_run = 2").drop("last_run").intersect(first).count() == 0
    commit = store.last_commit()
    assert summary.update_summary(wh, store).count() == second.count() and store.last_commit() is commit
