"""Warehouse storage: commits survive a reopen, refreshes resume and reruns change nothing."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F
from starmart.plans.warehouse import FACT_COLUMNS, facts, refresh
from starmart.sources.store import Warehouse
from tests.seed import AS_OF, EXTRACT, FEEDS, at, customer, line, write_feeds, write_seed


def test_commit_is_read_back_by_a_new_handle(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    path = wh.write_piece("numbers", 1, df)
    wh.commit(1, "2020-01-01 00:00:00", {"numbers": [path]}, {"numbers": df.schema})
    again = Warehouse(spark, str(tmp_path / "wh"))
    assert again.last_commit().run_id == 1
    assert sorted(r.x for r in again.read("numbers").collect()) == [0, 2, 4, 6, 8]


def test_refresh_twice_then_rerun_changes_nothing(spark, tmp_path):
    seed = write_seed(spark, str(tmp_path / "seed"))
    root = str(tmp_path / "wh")
    wh = Warehouse(spark, root)
    first = refresh(spark, seed, wh, as_of="2023-03-01 00:00:00")
    assert facts(wh).count() == 0  # every extract of the shop is dated 2024-01-10
    refresh(spark, seed, wh, as_of=None)
    after = sorted(tuple(r) for r in facts(wh).collect())
    reopened = Warehouse(spark, root)
    third = refresh(spark, seed, reopened, as_of=None)
    assert third.run_id == first.run_id + 1
    assert sorted(tuple(r) for r in facts(reopened).collect()) == after
    assert len(after) == 5


def test_full_refresh_loads_what_arrived_since(spark, tmp_path):
    seed = write_seed(spark, str(tmp_path / "seed"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    refresh(spark, seed, wh)
    before = {r.sale_key: r for r in facts(wh).collect()}
    later = EXTRACT + dt.timedelta(days=30)
    write_feeds(
        spark,
        seed,
        {
            "customers": [customer(71, dt.date(1990, 5, 20), "gold_apostate", later)],
            "order_headers": [(9005, 71, 3, dt.date(2024, 3, 1), "completed", at("2024-03-01"))],
            "order_lines": [line(6, 9005, 503, "3", "8.00", "0", "0", "2024-03-01")],
            "payments": [(606, 9005, dt.date(2024, 3, 1), D("24.00"), "USD", "blik")],
        },
    )
    second = refresh(spark, seed, wh)
    after = {r.sale_key: r for r in facts(wh).collect()}
    added = [r for key, r in after.items() if key not in before]
    assert {k: r for k, r in after.items() if k in before} == before
    assert [(r.item_id, r.payment_id, r.revenue, r.customer_valid_from) for r in added] == [(6, 606, D("24.00"), later)]
    assert added[0].sale_key > max(before)
    versions = wh.read("dim_customer").where("customer_id = 71").orderBy("valid_from").collect()
    assert [r.loyalty_tier for r in versions] == ["silver_sinner", "gold_apostate"]
    assert refresh(spark, seed, wh).run_id == second.run_id
    assert {r.sale_key: r for r in facts(wh).collect()} == after


def measured_facts(wh: Warehouse) -> list[tuple]:
    return sorted(tuple(r) for r in facts(wh).select(*[c for c in FACT_COLUMNS if c != "sale_key"]).collect())


def test_files_in_any_order_give_the_facts_of_a_build_from_empty(spark, tmp_path):
    """The feeds come in parts that share stamps or are older than what was loaded, by refreshes with and without a cut."""
    late_extract = EXTRACT - dt.timedelta(days=400)
    rows = {**FEEDS, "customers": [*FEEDS["customers"], customer(71, dt.date(1990, 5, 20), "gold_apostate", late_extract)]}
    parts = [
        {"categories": rows["categories"], "stores": rows["stores"], "customers": rows["customers"][:1],
         "products": rows["products"][1:], "order_headers": rows["order_headers"], "order_lines": rows["order_lines"][1:3],
         "payments": rows["payments"][1:]},
        {"customers": rows["customers"][1:2], "order_lines": rows["order_lines"][3:]},
        {"products": rows["products"][:1], "payments": rows["payments"][:1]},
        {"order_lines": rows["order_lines"][:1]},
    ]
    folder = str(tmp_path / "parts")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for part, as_of in zip(parts, (None, AS_OF, None, AS_OF)):
        refresh(spark, write_feeds(spark, folder, part), wh, as_of=as_of)
    whole = Warehouse(spark, str(tmp_path / "whole"))
    refresh(spark, write_feeds(spark, str(tmp_path / "all"), FEEDS), whole)
    assert measured_facts(wh) == measured_facts(whole)

    keys = {(r.customer_id, r.loyalty_tier): r.customer_key for r in wh.read("dim_customer").collect()}
    refresh(spark, write_feeds(spark, folder, {"customers": rows["customers"][2:]}), wh)
    versions = wh.read("dim_customer").where("customer_id = 71").orderBy("valid_from").collect()
    assert [r.loyalty_tier for r in versions] == ["gold_apostate", "silver_sinner"]
    assert keys[71, "silver_sinner"] in {r.customer_key for r in versions}
    assert facts(wh).join(wh.read("dim_customer"), "customer_key", "left_anti").count() == 0
