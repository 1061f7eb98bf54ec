"""A small monthly sales summary that is kept up to date without rereading the facts.

Sums per month, product, store and loyalty tier are kept, one piece per load.  After a
load only its own facts are read.  Category names are looked up when the summary
is made, so a product that moves takes its earlier sales along.  If a customer
version got another tier, its facts are taken out under the old one and put in
under the new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import key_to_date
from starmart.plans import warehouse as W
from starmart.session import new_work_dir
from starmart.sources.store import Warehouse

GRAIN = ["sale_month", "product_key", "store_id", "loyalty_tier"]
GROUP = ["sale_month", "category_name", "store_id", "loyalty_tier"]
SUMS = {
    "transactions": "bigint", "units": "decimal(22,3)", "revenue": "decimal(24,2)", "cost": "decimal(24,2)", "profit": "decimal(24,2)",
}


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()])


def fact_sums(facts: DataFrame, tiers: DataFrame, sign: int = 1) -> DataFrame:
    """Sums of facts at the kept grain, under the tier that ``tiers`` gives their customer version; negative for ``sign`` -1."""
    def signed(value: Column) -> Column:
        return value * F.lit(sign)

    rows = facts.join(tiers.select("customer_key", "loyalty_tier"), "customer_key").select(
        F.trunc(key_to_date(F.col("date_key")), "month").alias("sale_month"), "product_key", "store_id", "loyalty_tier",
        F.lit(sign).alias("transactions"), signed(F.col("quantity")).alias("units"),
        *[signed(F.col(c)).alias(c) for c in ("revenue", "cost", "profit")],
    )
    return _summed(rows, GRAIN)


def _changes(wh: Warehouse, seen: dict[str, list[str]]) -> DataFrame:
    """What the sums at the kept grain gained and lost since the tables in ``seen`` were summed."""
    spark, now = wh.spark, wh.last_commit().tables
    tiers = wh.read("dim_customer").select("customer_key", "loyalty_tier")
    before, after = set(seen.get("fact_sales", [])), set(now["fact_sales"])
    changes = fact_sums(W.read_fact_paths(spark, sorted(after - before)), tiers)
    old_tiers = spark.read.schema(tiers.schema).parquet(*seen["dim_customer"]) if seen else None
    if before - after:  # a correction replaced these facts
        changes = changes.unionByName(fact_sums(W.read_fact_paths(spark, sorted(before - after)), old_tiers, -1))
    if seen and seen["dim_customer"] != now["dim_customer"]:
        pairs = old_tiers.withColumnRenamed("loyalty_tier", "old_tier").join(tiers, "customer_key")
        moved = pairs.where(~F.col("old_tier").eqNullSafe(F.col("loyalty_tier")))
        if not moved.isEmpty():
            kept = W.read_fact_paths(spark, sorted(before & after))
            out_of = moved.select("customer_key", F.col("old_tier").alias("loyalty_tier"))
            changes = changes.unionByName(fact_sums(kept, out_of, -1)).unionByName(fact_sums(kept, moved))
    return changes


def update_summary(wh: Warehouse, store: Warehouse) -> DataFrame:
    """Brings the summary in ``store`` up to the warehouse's last load and returns it.

    ``last_run`` is the load after which a group last changed.  Groups without facts
    are gone.  Without a new load nothing is written.
    """
    load, last = wh.last_commit(), store.last_commit()
    if last and last.run_id == load.run_id:
        return store.read("summary")
    piece = store.write_piece("sums", load.run_id, _changes(wh, last.seen if last else {}))
    pieces = [*store.paths("sums"), piece]
    sums = _summed(wh.spark.read.parquet(*pieces), GRAIN)

    # The dimension is joined to sums, not facts, and grouped by name, as categories may share one.
    names = wh.read("dim_product").select("product_key", "category_name")
    groups = _summed(sums.join(names, "product_key"), GROUP).where("transactions > 0")
    numbers = F.struct(*SUMS)
    both = groups.select(*GROUP, numbers.alias("new"), F.lit(None).cast("int").alias("last_run"))
    old = store.read("summary")
    if old is not None:
        both = both.unionByName(old.select(*GROUP, numbers.alias("old"), "last_run"), allowMissingColumns=True)
        both = both.groupBy(*GROUP).agg(*[F.max(c).alias(c) for c in ("new", "old", "last_run")]).where("new IS NOT NULL")
        both = both.withColumn("last_run", F.when(F.col("new") == F.col("old"), F.col("last_run")))
    summary = both.select(*GROUP, "new.*", F.coalesce("last_run", F.lit(load.run_id).cast("int")).alias("last_run"))
    tables = {"sums": pieces, "summary": [store.write_piece("summary", load.run_id, summary)]}
    seen = {name: load.tables[name] for name in ("fact_sales", "dim_customer")}
    store.commit(load.run_id, load.as_of, tables, {"summary": summary.schema}, seen)
    return store.read("summary")


def sales_summary_refresh(spark: SparkSession, source_dir: str, first_as_of="2022-01-01 00:00:00") -> DataFrame:
    """The monthly summary after two refreshes of the warehouse, on an early cut and then on everything."""
    wh, store = (Warehouse(spark, new_work_dir(spark, purpose)) for purpose in ("warehouse", "summary"))
    for as_of in (first_as_of, None):
        W.refresh(spark, source_dir, wh, as_of=as_of)
        summary = update_summary(wh, store)
    return summary
