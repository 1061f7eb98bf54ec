"""Edge cases of the dimension operators and report operators on small made-up rows."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from starmart.operators import olap, quality
from starmart.operators.keys import assign_keys
from starmart.operators.scd import lookup_version
from starmart.plans import warehouse as W
from starmart.schema import CUSTOMERS, STORES

T0 = dt.datetime(2017, 12, 31)


def customers(spark, rows):
    """Customer extracts (id, tier, status, banned, city, extracted_at); names are invented."""
    data = [
        (cid, "Ann", "Test", f"c{cid}@example.test", dt.date(1990, 1, 1), city, "R", "Polska", status, tier, None, banned, at)
        for cid, tier, status, banned, city, at in rows
    ]
    return spark.createDataFrame(data, CUSTOMERS.schema)


def orders_on(spark, cid, days):
    return spark.createDataFrame([(i, cid, d) for i, d in enumerate(days)], "order_id long, customer_id long, order_date date")


def matched(spark, dim, cid, days):
    joined = lookup_version(orders_on(spark, cid, days), dim, "customer_id", F.col("_row.order_date").cast("timestamp_ntz"))
    return {r.order_date: r.tier for r in joined.select(F.col("_row.order_date").alias("order_date"), F.col("_ver.loyalty_tier").alias("tier")).collect()}


def test_version_gap_after_midday_change(spark):
    dim = W.load_customers(None, customers(spark, [(1, "regular_damned", "intact", 0, "A", T0),
                                                    (1, "gold_apostate", "intact", 0, "A", dt.datetime(2025, 8, 10, 12))]), 0)
    days = [dt.date(2025, 8, 9), dt.date(2025, 8, 10), dt.date(2025, 8, 11)]
    assert matched(spark, dim, 1, days) == {days[0]: "regular_damned", days[2]: "gold_apostate"}


def test_midnight_change_leaves_no_gap(spark):
    dim = W.load_customers(None, customers(spark, [(1, "regular_damned", "intact", 0, "A", T0),
                                                    (1, "gold_apostate", "intact", 0, "A", dt.datetime(2025, 8, 10))]), 0)
    days = [dt.date(2025, 8, 9), dt.date(2025, 8, 10), dt.date(2025, 8, 11)]
    assert matched(spark, dim, 1, days) == {days[0]: "regular_damned", days[1]: "gold_apostate", days[2]: "gold_apostate"}


def test_untracked_null_and_banned_changes_open_no_version(spark):
    rows = [
        (1, "regular_damned", "intact", 0, "A", T0), (1, "regular_damned", "intact", 0, "B", dt.datetime(2020, 1, 1)),
        (2, "regular_damned", "intact", 0, "A", T0), (2, None, None, 0, "A", dt.datetime(2020, 1, 1)),
        (3, "regular_damned", "intact", 0, "A", T0), (3, "gold_apostate", "intact", 1, "A", dt.datetime(2020, 1, 1)),
    ]
    dim = W.load_customers(None, customers(spark, rows), 0)
    assert dim.count() == 3
    assert dim.where("is_current = 1").count() == 3


def test_null_tier_defaults_and_change_after_default(spark):
    rows = [(1, None, "sold", 0, "A", T0), (1, "cursed_newcomer", "sold", 0, "A", dt.datetime(2019, 1, 1)),
            (1, "silver_sinner", None, 0, "A", dt.datetime(2020, 1, 1))]
    dim = W.load_customers(None, customers(spark, rows), 0).orderBy("valid_from").collect()
    assert [(r.loyalty_tier, r.soul_status, r.is_current) for r in dim] == [
        ("cursed_newcomer", "sold", 0), ("silver_sinner", "intact", 1)
    ]
    assert dim[0].valid_to == dt.datetime(2019, 12, 31)
    assert dim[0].valid_from == dt.datetime(1900, 1, 1)


def test_incremental_type2_equals_full_replay(spark):
    rows = [(c, t, "intact", 0, "A", at) for c, t, at in [
        (1, "regular_damned", T0), (1, "gold_apostate", dt.datetime(2020, 5, 1)), (1, "silver_sinner", dt.datetime(2023, 1, 1)),
        (2, "regular_damned", dt.datetime(2021, 1, 1)), (2, "regular_damned", dt.datetime(2022, 6, 1)),
    ]]
    all_rows = customers(spark, rows)
    cut = F.col("extracted_at") < F.lit("2021-06-01").cast("timestamp_ntz")
    first = W.load_customers(None, all_rows.where(cut), 1 << 47)
    first = spark.createDataFrame(first.collect(), first.schema)
    second = W.load_customers(first, all_rows.where(~cut), 2 << 47)
    once = W.load_customers(None, all_rows, 1 << 47)
    cols = ["customer_id", "valid_from", "valid_to", "loyalty_tier", "is_current"]
    assert sorted(second.select(cols).collect()) == sorted(once.select(cols).collect())
    keys_before = {(r.customer_id, r.valid_from): r.customer_key for r in first.collect()}
    after = {(r.customer_id, r.valid_from): r.customer_key for r in second.collect()}
    assert all(after[k] == v for k, v in keys_before.items())
    assert min(v for k, v in after.items() if k not in keys_before) > max(keys_before.values())


def stores(spark, rows):
    data = [(sid, name, "Realm", None, "dreamscape", 2, manager, None, is_open, at) for sid, name, manager, is_open, at in rows]
    return spark.createDataFrame(data, STORES.schema)


def test_type1_closed_store_untouched_and_null_overwrites(spark):
    first = W.load_stores(None, stores(spark, [(1, "Old", "Mgr", 1, T0), (2, "Two", "Boss", 1, T0)]), 0)
    first = spark.createDataFrame(first.collect(), first.schema)
    later = stores(spark, [(1, "Renamed", "Mgr", 0, dt.datetime(2020, 1, 1)), (2, "Two", None, 1, dt.datetime(2020, 1, 1))])
    out = {r.store_id: r for r in W.load_stores(first, later, 1 << 47).collect()}
    assert out[1].name == "Old"
    assert out[2].manager_name is None
    before = {r.store_id: r.store_key for r in first.collect()}
    assert {k: out[k].store_key for k in out} == before


def test_type3_keeps_previous_category(spark):
    cats = spark.createDataFrame([(1, "A", None, 1), (2, "B", None, 1), (3, "C", None, 1)],
                                 "category_id long, name string, parent_id long, danger_level int")
    schema = ("product_id long, name string, category_id long, unit_price decimal(14,2), unit_cost decimal(14,2), currency string, "
              "is_cursed int, is_active int, origin_realm string, requires_ritual int, extracted_at timestamp_ntz")
    loads = [1, 2, 2, 3]
    target, prev = None, []
    for i, cat in enumerate(loads):
        rows = spark.createDataFrame([(7, "P", cat, D("1.00"), D("1.00"), "USD", 0, 1, "X", 0, dt.datetime(2020 + i, 1, 1))], schema)
        target = W.load_products(target, rows, cats, i << 47)
        target = spark.createDataFrame(target.collect(), target.schema)
        prev.append(target.first().prev_category_name)
    assert prev == [None, "A", "A", "B"]
    assert target.first().category_changed_at == dt.datetime(2023, 1, 1)


def test_keys_unique_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v"))
    keyed = assign_keys(df, "k", ["v"], 5).orderBy("v").collect()
    keys = [r.k for r in keyed]
    assert len(set(keys)) == 1000 and keys == sorted(keys) and keys[0] > 5


def test_rank_ties(spark):
    df = spark.createDataFrame([(1, "a", D("10")), (1, "b", D("10")), (1, "c", D("5"))], "y int, p string, r decimal(10,2)")
    got = [(r.rnk, r.dense_rnk, r.row_num) for r in olap.rank_within(df, ["y"], "r", "p").orderBy("row_num").collect()]
    assert got == [(1, 1, 1), (1, 1, 2), (3, 2, 3)]


def test_zscores_single_and_outlier(spark):
    one = olap.zscores(spark.createDataFrame([(D("5"),)], "v decimal(10,2)"), "v").first()
    assert (one.std, one.z_score, one.status) == (0.0, None, "OK")
    df = spark.createDataFrame([(i, D(v)) for i, v in enumerate(["1", "1", "1", "1", "1", "100"])], "i int, v decimal(10,2)")
    last = olap.zscores(df, "v").where("i = 5").first()
    assert (last.z_score, last.status) == (2.04, "ANOMALIA!")


def test_growth_after_zero_and_share_of_zero(spark):
    df = spark.createDataFrame([(1, D("0")), (2, D("5"))], "m int, v decimal(10,2)")
    assert [r.pct for r in olap.growth(df, ["m"], "v").orderBy("m").collect()] == [None, None]
    s = spark.createDataFrame([("c", "p", D("0")), ("d", "q", D("10"))], "c string, p string, v decimal(10,2)")
    got = {r.p: r.group_pct for r in olap.shares(s, ["c"], "v").collect()}
    assert got == {"p": None, "q": D("100.00")}


def test_unique_keys_and_shared_emails(spark):
    from starmart.operators import quality

    # Made-up extracts: customer 1 sends two different rows at one time, customer 2 a harmless copy,
    # customers 3 and 4 share one exact email, customer 5 the same email in upper case.
    at = dt.datetime(2020, 1, 1)
    rows = [
        (1, "regular_damned", "intact", 0, "A", at), (1, "gold_apostate", "intact", 0, "A", at),
        (2, "regular_damned", "intact", 0, "A", at), (2, "regular_damned", "intact", 0, "A", at),
    ]
    df = customers(spark, rows)
    shared = spark.createDataFrame(
        [(c, "N", "S", e, None, "C", "R", None, None, None, None, 0, at)
         for c, e in [(3, "x@example.test"), (4, "x@example.test"), (5, "X@example.test")]],
        CUSTOMERS.schema,
    )
    out = {(r.key_name, r.key_id, r.key_text): r.distinct_rows for r in quality.check_unique({"customers": df.unionByName(shared)}).collect()}
    assert out == {("primary_key", 1, None): 2, ("email", None, "x@example.test"): 2}


def test_rules_pass_on_null_and_flag_bad_values(spark):
    from starmart.operators import quality
    from starmart.schema import ORDER_LINES

    lines = spark.createDataFrame(
        [(1, 1, 1, D("0"), D("1.00"), None, None, T0), (2, 1, 1, D("1"), None, D("150"), None, T0),
         (3, 1, 1, D("2"), D("3.00"), D("10"), None, T0)],
        ORDER_LINES.schema,
    )
    got = sorted((r.row_id, r.rule) for r in quality.check_rules({"order_lines": lines}).collect())
    assert got == [(1, "chk_qty"), (2, "chk_dsc")]
    req = sorted((r.row_id, r.column_name, r.rule) for r in quality.check_required({"order_lines": lines}).collect())
    assert req == [(2, "unit_price", "not_null")]


def test_moon_cycle_runs_backwards_only_when_asked(spark):
    from starmart.functions import dates

    # Anchor 2018-01-02 with a 29-day cycle: 2017-12-04 is one whole cycle before it.
    days = [dt.date(2017, 12, 4), dt.date(2017, 12, 5), dt.date(2018, 1, 1), dt.date(2018, 1, 2), dt.date(2018, 1, 31)]
    df = spark.createDataFrame([(d,) for d in days], "full_date date")
    signed = {r.full_date: r.is_full_moon for r in dates.with_day_flags(df).collect()}
    back = {r.full_date: r.is_full_moon for r in dates.with_day_flags(df, extend_back=True).collect()}
    assert [signed[d] for d in days] == [1, 1, 1, 1, 1]
    assert [back[d] for d in days] == [1, 0, 0, 1, 1]


def test_days_spanning_years_covers_whole_years(spark):
    from starmart.functions import dates

    df = spark.createDataFrame([(dt.date(2019, 6, 5),), (None,), (dt.date(2020, 2, 1),)], "d date")
    days = [r.full_date for r in dates.days_spanning_years(df, "d").orderBy("full_date").collect()]
    assert days[0] == dt.date(2019, 1, 1) and days[-1] == dt.date(2020, 12, 31) and len(days) == 365 + 366
    empty = spark.createDataFrame([(None,)], "d date")
    assert dates.days_spanning_years(empty, "d").count() == 0


def test_scd2_prefilter_changes_nothing(spark, monkeypatch):
    import random

    from starmart.operators import scd

    # Made-up extracts: few values, many repeats, NULLs and rows sharing a time.
    rng = random.Random(7)
    rows = []
    for cid in range(1, 30):
        for _ in range(rng.randint(1, 12)):
            t = dt.datetime(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 15))
            rows.append((cid, t, rng.choice([None, "a", "b"]), rng.choice([None, "x", "y"]), rng.choice([None, "p", "q"])))
    source = spark.createDataFrame(rows, "cid long, at timestamp_ntz, status string, tier string, city string")

    def load():
        first = scd.scd2(None, source.where("cid <= 20"), "cid", ["status", "tier"], ["city"], "at", "vkey", 0,
                         {"status": "a0", "tier": "x0"})
        first = spark.createDataFrame(first.collect(), first.schema)
        later = scd.scd2(first, source.where("cid > 10"), "cid", ["status", "tier"], ["city"], "at", "vkey", 1000,
                         {"status": "a0", "tier": "x0"})
        return sorted((tuple(r) for r in later.drop("vkey").collect()), key=repr)

    with_filter = load()
    monkeypatch.setattr(scd, "_change_rows", lambda rows, key, tracked: rows)
    assert load() == with_filter


def test_rule_lists_are_built_for_broken_rows_only(spark):
    rows = [(1, "regular_damned", "intact", 0, "A", T0), (None, "regular_damned", "intact", 0, "A", T0)]
    flagged = quality.flag_rows(customers(spark, rows), CUSTOMERS)
    assert [r.broken_rules for r in flagged.orderBy(F.col("customer_id").desc()).collect()] == [[], ["not_null_customer_id"]]
    assert "THEN filter(" in flagged._jdf.queryExecution().analyzed().toString()
