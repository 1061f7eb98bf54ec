"""Jobs over the dimensions and the feeds' history.

Each job reads the raw feeds from ``source_dir`` and returns a DataFrame.
Dimension jobs load the dimension from every extract, check the extracts,
write the result as a snapshot in a new folder of the shared work area and
return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import dates
from starmart.operators import quality
from starmart.operators.keys import largest_key
from starmart.operators.latest import latest_customers, order_lines_once
from starmart.operators.scd import closed_versions, insert_missing, lookup_version
from starmart.operators.tree import walk_to_root
from starmart.plans import warehouse as W
from starmart.session import new_work_dir
from starmart.sources.raw import read_source, seen_before
from starmart.sources.store import Warehouse


def _snapshot(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    path = f"{new_work_dir(spark, name)}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    stores = read_source(spark, source_dir, "stores")
    quality.require_no_conflicts({"stores": (stores, ["store_id", "extracted_at"])})
    return _snapshot(spark, "dim_store", W.load_stores(None, stores, 0))


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    products = read_source(spark, source_dir, "products")
    quality.require_no_conflicts({"products": (products, ["product_id", "extracted_at"])})
    categories = read_source(spark, source_dir, "categories")
    return _snapshot(spark, "dim_product", W.load_products(None, products, categories, 0))


def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = read_source(spark, source_dir, "customers")
    quality.require_no_conflicts({"customers": (customers, ["customer_id", "extracted_at"])})
    return _snapshot(spark, "dim_customer", W.load_customers(None, customers, 0))


def scd1_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-1 store dimension after every store extract."""
    return store_dimension(spark, source_dir).select("store_key", "store_id", *W.STORE_ATTRIBUTES)


def scd3_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-3 product dimension after every product extract."""
    return product_dimension(spark, source_dir).select(
        "product_key", "product_id", "name", "category_name", "prev_category_name", "category_changed_at",
        "origin_realm", "currency", "is_cursed", "danger_level", "is_active",
    )


CUSTOMER_DIM_COLUMNS = [
    "customer_key", "customer_id", "first_name", "last_name", "email", "city", "region", "age_group",
    "soul_status", "loyalty_tier", "how_found_us", "valid_from", "valid_to", "is_current",
]


def scd2_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 customer dimension after every customer extract."""
    return customer_dimension(spark, source_dir).select(*CUSTOMER_DIM_COLUMNS)


def scd2_expire(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer versions the type-2 load closed, with their end time."""
    return closed_versions(customer_dimension(spark, source_dir)).select(
        "customer_id", "valid_from", "valid_to", "soul_status", "loyalty_tier", "is_current"
    )


def surrogate_keys(spark: SparkSession, source_dir: str, first_load_before="2022-01-01 00:00:00") -> DataFrame:
    """Customer version keys after two loads: extracts before a cut, then the rest.

    The second load keeps every key the first one gave and gives larger keys
    to the versions it creates.
    """
    customers = read_source(spark, source_dir, "customers")
    quality.require_no_conflicts({"customers": (customers, ["customer_id", "extracted_at"])})
    first = _snapshot(spark, "dim_customer", W.load_customers(None, seen_before(customers, "customers", first_load_before), 0))
    later = customers.where(F.col("extracted_at") >= F.lit(first_load_before).cast("timestamp_ntz"))
    second = _snapshot(spark, "dim_customer", W.load_customers(first, later, largest_key(first, "customer_key")))
    return second.select("customer_id", "valid_from", "customer_key")


def age_bands(spark: SparkSession, source_dir: str, as_of="2026-01-01 00:00:00") -> DataFrame:
    """Age and age band on ``as_of`` from each customer's latest birth date."""
    latest = latest_customers(read_source(spark, source_dir, "customers"))
    at = F.lit(as_of).cast("timestamp_ntz")
    return latest.select(
        "customer_id", "birth_date",
        dates.age_years(F.col("birth_date"), at).alias("age_years"),
        dates.age_band(F.col("birth_date"), at).alias("age_group"),
    )


def point_in_time_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with the customer version valid on its order date."""
    orders = W.current_orders(read_source(spark, source_dir, "order_headers"))
    versions = customer_dimension(spark, source_dir)
    joined = lookup_version(orders, versions, "customer_id", F.col("_row.order_date").cast("timestamp_ntz"))
    return joined.select(
        F.col("_row.order_id").alias("order_id"), F.col("_row.customer_id").alias("customer_id"),
        F.col("_row.order_date").alias("order_date"), F.col("_ver.valid_from").alias("valid_from"),
        F.col("_ver.soul_status").alias("soul_status"), F.col("_ver.loyalty_tier").alias("loyalty_tier"),
        F.col("_ver.age_group").alias("age_group"),
    )


def dim_customer_as_of(spark: SparkSession, source_dir: str, at="2023-06-30 00:00:00") -> DataFrame:
    """The customer version valid at ``at``, per customer."""
    versions = customer_dimension(spark, source_dir)
    t = F.lit(at).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= t) & (t <= F.col("valid_to"))).select(
        "customer_id", "valid_from", "valid_to", "soul_status", "loyalty_tier", "age_group",
        F.col("is_current").alias("is_current_now"),
    )


def tier_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How customers moved between loyalty tiers from one version to the next."""
    versions = customer_dimension(spark, source_dir)
    # A customer has one version per change, so ordering them per customer is cheap.
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    pairs = versions.select(
        "customer_id", F.lag("loyalty_tier").over(w).alias("from_tier"), F.col("loyalty_tier").alias("to_tier"),
        F.lag("valid_from").over(w).alias("_prev"),
    ).where(F.col("_prev").isNotNull())
    return pairs.groupBy("from_tier", "to_tier").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("customer_id").alias("customers")
    )


def order_lines_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order line, with its first arrival and number of deliveries."""
    return order_lines_once(read_source(spark, source_dir, "order_lines"))


def store_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store, what changed between consecutive extracts."""
    stores = read_source(spark, source_dir, "stores").distinct()
    w = Window.partitionBy("store_id").orderBy("extracted_at")

    def differs(c: str):
        prev = F.lag(c).over(w)
        return (F.lag("extracted_at").over(w).isNotNull() & ~F.col(c).eqNullSafe(prev)).cast("int")

    marked = stores.select(
        "store_id", "is_open",
        differs("name").alias("_rename"),
        differs("manager_name").alias("_manager"),
        differs("store_type").alias("_type"),
        differs("dimension").alias("_location"),
        ((F.lag("is_open").over(w) == 1) & (F.col("is_open") == 0)).cast("int").alias("_closing"),
    )
    return marked.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("extracts"),
        F.sum("_rename").cast("bigint").alias("renames"),
        F.sum("_manager").cast("bigint").alias("manager_changes"),
        F.sum("_type").cast("bigint").alias("type_changes"),
        F.sum("_location").cast("bigint").alias("location_changes"),
        F.coalesce(F.sum("_closing"), F.lit(0)).cast("bigint").alias("closings"),
        F.max((F.col("is_open") == 1).cast("int")).alias("ever_open"),
    )


def dim_date(spark: SparkSession, source_dir: str, locale: str = "pl") -> DataFrame:
    """The calendar dimension for every year that has orders: one row per day from
    January 1 of the first order year to December 31 of the last."""
    headers = read_source(spark, source_dir, "order_headers")
    return dates.day_attributes(dates.days_spanning_years(headers, "order_date"), locale)


def calendar_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order date with its weekend, full-moon and Friday-the-13th flags and the
    number of orders placed on it (by each order's current header).

    Orders are counted per day before the flags are computed, so the flag
    expressions run once per day; the moon cycle runs backwards from its anchor
    for days before it.
    """
    orders = W.current_orders(read_source(spark, source_dir, "order_headers")).where(F.col("order_date").isNotNull())
    per_day = orders.groupBy(F.col("order_date").alias("full_date")).agg(F.count(F.lit(1)).alias("orders"))
    flagged = dates.with_day_flags(per_day, "full_date", extend_back=True)
    return flagged.select(
        F.col("full_date").alias("order_date"), dates.date_key(F.col("full_date")).alias("date_key"),
        "is_weekend", "is_full_moon", "is_cursed_day", "orders",
    )


def insert_missing_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """The warehouse calendar (2018-2025) extended with every order date it lacks.

    Days are inserted by date key and never rewritten, so the calendar's own
    days keep their attributes; inserted days carry the same attributes, with
    the moon cycle run backwards for days before its anchor.
    """
    headers = read_source(spark, source_dir, "order_headers").where(F.col("order_date").isNotNull())
    order_days = headers.select(F.col("order_date").alias("full_date")).distinct()
    described = dates.with_day_flags(dates.day_attributes(order_days), "full_date", extend_back=True)
    return insert_missing(dates.calendar(spark), described, ["date_key"])


def category_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Root, depth and name path of every category, flagging broken walks."""
    cats = read_source(spark, source_dir, "categories")
    walked = walk_to_root(cats, "category_id", "parent_id", "name")
    return walked.select(
        F.col("node_id").alias("category_id"), "root_id", F.col("depth").cast("int").alias("depth"),
        F.array_join("labels", " > ").alias("path"), F.col("broken").cast("int").alias("broken"),
    )


def category_root_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of each category including every category below it."""
    wh = W.shared_warehouse(spark, source_dir)
    cats = read_source(spark, source_dir, "categories")
    products = read_source(spark, source_dir, "products")
    usable = products.join(cats.select("category_id"), on="category_id", how="left_semi")
    product_category = W.latest_rows(usable.select("product_id", "extracted_at", "category_id"), "product_id", "extracted_at")
    own = (
        W.facts(wh).groupBy("product_id").agg(F.sum("revenue").alias("revenue"))
        .join(product_category, on="product_id", how="inner")
        .groupBy("category_id").agg(F.sum("revenue").alias("own_revenue"))
    )
    walked = walk_to_root(cats, "category_id", "parent_id", "name")
    zero = F.lit(0).cast("decimal(24,2)")
    contributions = walked.select(F.col("node_id").alias("category_id"), F.explode("visited").alias("ancestor")).join(
        own, on="category_id", how="inner"
    )
    subtree = contributions.groupBy(F.col("ancestor").alias("category_id")).agg(F.sum("own_revenue").alias("subtree_revenue"))
    all_cats = cats.select("category_id").distinct()
    return all_cats.join(own, on="category_id", how="left").join(subtree, on="category_id", how="left").select(
        "category_id",
        F.coalesce(F.col("own_revenue"), zero).cast("decimal(24,2)").alias("own_revenue"),
        F.coalesce(F.col("subtree_revenue"), zero).cast("decimal(24,2)").alias("subtree_revenue"),
    )
