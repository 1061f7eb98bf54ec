"""The sales warehouse: dimension loads, the fact load and the refresh job.

A refresh with ``as_of`` sees the feed rows stamped before it (payments dated
before it).  Each refresh applies the rows that arrived since the previous one
to the dimensions, then loads facts for order lines not loaded yet, checks
every new table and publishes them together in one commit.  Dimensions are
written as new snapshots; facts are appended.  A stopped refresh leaves
nothing visible, so a restart simply runs it again, and a refresh whose
``as_of`` was already published does nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import dates, money
from starmart.operators import quality
from starmart.operators.keys import unique_keys
from starmart.operators.latest import latest_rows, order_lines_once
from starmart.operators.scd import insert_missing, lookup_version, scd1, scd2, scd3
from starmart.schema import CUSTOMER_VERSION_DEFAULTS, PAYMENT_METHOD_DICTIONARY, SOURCES
from starmart.session import new_work_dir
from starmart.sources.raw import read_source, table_path
from starmart.sources.store import Commit, Warehouse

STORE_ATTRIBUTES = ["name", "dimension", "access_method", "store_type", "danger_rating", "manager_name", "manager_species"]
PRODUCT_ATTRIBUTES = ["name", "origin_realm", "currency", "is_cursed", "danger_level", "is_active"]
CUSTOMER_TRACKED = ["soul_status", "loyalty_tier"]
CUSTOMER_CARRIED = ["first_name", "last_name", "email", "city", "region", "age_group", "how_found_us"]
INITIAL_VALID_FROM = "1900-01-01 00:00:00"

FACT_COLUMNS = [
    "sale_key", "item_id", "payment_id", "order_id", "date_key", "customer_id", "customer_valid_from",
    "product_id", "store_id", "method_code", "quantity", "unit_price", "discount_pct", "soul_fraction",
    "revenue", "cost", "profit", "soul_equivalent_usd",
]
FACT_KEYS = ["customer_key", "product_key", "store_key", "payment_method_key"]

DIMENSION_KEYS = {
    "dim_date": ["date_key"], "dim_payment_method": ["method_code"], "dim_store": ["store_id"],
    "dim_product": ["product_id"], "dim_customer": ["customer_id", "valid_from"],
}


# -- dimensions --------------------------------------------------------------

def payment_method_rows(spark: SparkSession) -> DataFrame:
    schema = "method_code string, currency string, is_soul_based int, risk_level string"
    return spark.createDataFrame(PAYMENT_METHOD_DICTIONARY, schema)


def load_payment_methods(spark: SparkSession, target: DataFrame | None, base: int) -> DataFrame:
    return insert_missing(target, payment_method_rows(spark), ["method_code"], "payment_method_key", base)


def load_calendar(spark: SparkSession, target: DataFrame | None, start, end) -> DataFrame:
    return insert_missing(target, dates.calendar(spark, start, end), ["date_key"])


def load_stores(target: DataFrame | None, stores: DataFrame, base: int) -> DataFrame:
    """Type-1 store dimension: open stores upserted, closed ones left alone."""
    return scd1(
        target, stores, ["store_id"], STORE_ATTRIBUTES, "extracted_at", "store_key", base,
        applies=F.col("is_open") == 1,
    )


def usable_product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product extracts whose category exists, with the category's name and danger level."""
    # No broadcast hint: the category table grows with the shop, so adaptive
    # execution broadcasts it only when its measured size is under the
    # threshold and keeps a shuffle join otherwise.
    cats = categories.select("category_id", F.col("name").alias("category_name"), "danger_level").dropDuplicates(["category_id"])
    return products.join(cats, on="category_id", how="inner")


def load_products(target: DataFrame | None, products: DataFrame, categories: DataFrame, base: int) -> DataFrame:
    """Type-3 product dimension keeping the previous category name."""
    return scd3(
        target,
        usable_product_rows(products, categories),
        ["product_id"],
        "category_name",
        "prev_category_name",
        "category_changed_at",
        "extracted_at",
        PRODUCT_ATTRIBUTES,
        "product_key",
        base,
    )


def customer_version_rows(customers: DataFrame) -> DataFrame:
    """Customer extracts that can open or close a version, with their age band at extract time."""
    return customers.where(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("email").isNotNull() & (F.col("is_banned") == 0)
    ).withColumn("age_group", dates.age_band(F.col("birth_date"), F.col("extracted_at")))


def load_customers(target: DataFrame | None, customers: DataFrame, base: int, initial_valid_from=INITIAL_VALID_FROM) -> DataFrame:
    """Type-2 customer dimension: a version per change of soul status or loyalty tier."""
    return scd2(
        target,
        customer_version_rows(customers),
        "customer_id",
        CUSTOMER_TRACKED,
        CUSTOMER_CARRIED,
        "extracted_at",
        "customer_key",
        base,
        CUSTOMER_VERSION_DEFAULTS,
        initial_valid_from,
    )


def with_known_keys(new: DataFrame, old: DataFrame | None, entity: str, key_column: str) -> DataFrame:
    """A dimension built anew, with the surrogate keys that its rows had before.

    A version of a customer takes the key of the old version that began within
    it, so that facts find their version again when a late extract moves its start.
    """
    if old is None:
        return new
    known = old.select(entity, F.col(key_column).alias("_old_key"), *(["valid_from"] if "valid_from" in old.columns else []))
    if "valid_from" not in old.columns:
        both = new.join(known, entity, "left")
    else:
        ends = F.col("valid_to") + F.make_dt_interval(F.lit(1))
        spans = new.select(entity, F.col("valid_from").alias("_from"), ends.alias("_end")).join(known, entity)
        inside = spans.where((F.col("valid_from") >= F.col("_from")) & (F.col("valid_from") < F.col("_end")))
        first = inside.groupBy(entity, "_from").agg(F.min_by("_old_key", "valid_from").alias("_old_key"))
        both = new.join(first.withColumnRenamed("_from", "valid_from"), [entity, "valid_from"], "left")
    return both.withColumn(key_column, F.coalesce("_old_key", key_column)).select(*new.columns)


# -- facts -------------------------------------------------------------------

def current_orders(order_headers: DataFrame) -> DataFrame:
    """The latest row of each order."""
    return latest_rows(order_headers, "order_id", "updated_at")


def sellable(orders: DataFrame) -> DataFrame:
    """Orders whose latest status counts as a sale: not NULL and not exactly 'cancelled'."""
    return orders.where(F.col("status").isNotNull() & (F.col("status") != "cancelled"))


def usable_payments(payments: DataFrame, dim_payment_method: DataFrame, also: list[str] | None = None) -> DataFrame:
    """Payments whose method is exactly a dictionary code, with the method's key."""
    # The payment-method dictionary is a fixed list of seven codes.
    methods = F.broadcast(dim_payment_method.select("payment_method_key", F.col("method_code")))
    return payments.join(methods, payments["method"] == methods["method_code"], "inner").select(
        "payment_id", "order_id", "method_code", "payment_method_key", *(also or [])
    )


def product_costs(products: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product in the dimension: its key and the unit cost of its latest extract."""
    latest = latest_rows(products.select("product_id", "extracted_at", "unit_cost"), "product_id", "extracted_at")
    return latest.join(dim_product.select("product_id", "product_key"), on="product_id", how="inner").select(
        "product_id", "product_key", "unit_cost"
    )


@dataclass
class FactInputs:
    lines: DataFrame
    order_headers: DataFrame
    payments: DataFrame
    products: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame
    dim_customer: DataFrame
    dim_payment_method: DataFrame
    calendar_start: dt.date
    calendar_end: dt.date


def resolved_orders(inputs: FactInputs) -> DataFrame:
    """Sellable orders with store, customer version and each usable payment resolved.

    Everything here is at order grain, so the costly joins run before the
    order lines multiply the rows.
    """
    orders = sellable(current_orders(inputs.order_headers)).select("order_id", "customer_id", "store_id", "order_date")
    # Stores are not hinted: adaptive execution broadcasts them when measured small.
    stores = inputs.dim_store.select("store_id", "store_key")
    orders = orders.join(stores, on="store_id", how="inner")
    versions = inputs.dim_customer.select("customer_id", "customer_key", "valid_from", "valid_to")
    with_version = lookup_version(orders, versions, "customer_id", F.col("_row.order_date").cast("timestamp_ntz")).select(
        F.col("_row.order_id").alias("order_id"),
        F.col("_row.customer_id").alias("customer_id"),
        F.col("_row.store_id").alias("store_id"),
        F.col("_row.store_key").alias("store_key"),
        F.col("_row.order_date").alias("order_date"),
        F.col("_ver.customer_key").alias("customer_key"),
        F.col("_ver.valid_from").alias("customer_valid_from"),
    )
    return with_version.join(usable_payments(inputs.payments, inputs.dim_payment_method), on="order_id", how="inner")


def fact_candidates(inputs: FactInputs, loaded_items: DataFrame | None = None) -> DataFrame:
    """One row per order line and usable payment of its order, with measures and rule flags."""
    lines = order_lines_once(inputs.lines)
    if loaded_items is not None:
        lines = lines.join(loaded_items, on="item_id", how="left_anti")
    return priced_lines(
        lines, resolved_orders(inputs), product_costs(inputs.products, inputs.dim_product), inputs.calendar_start, inputs.calendar_end
    )


def priced_lines(
    lines: DataFrame, orders: DataFrame, costs: DataFrame, calendar_start=dates.CALENDAR_START, calendar_end=dates.CALENDAR_END
) -> DataFrame:
    """Lines joined with :func:`resolved_orders` and :func:`product_costs`, with measures and rule flags."""
    joined = lines.join(orders, on="order_id", how="inner").join(costs, on="product_id", how="inner")
    return with_measures(joined, ["payment_id", "method_code", *FACT_KEYS], calendar_start, calendar_end)


def with_measures(
    lines: DataFrame, also: list[str], calendar_start=dates.CALENDAR_START, calendar_end=dates.CALENDAR_END
) -> DataFrame:
    """Resolved order lines with their measures, the columns in ``also`` and the fact rules they break."""
    d = money.discount_or_zero(F.col("discount_pct"))
    s = money.fraction_or_zero(F.col("soul_fraction"))
    rev = money.gross_revenue(F.col("quantity"), F.col("unit_price"), F.col("discount_pct"))
    cost = money.gross_cost(F.col("quantity"), F.col("unit_cost"))
    start_key, end_key = (int(dates._as_date(day).strftime("%Y%m%d")) for day in (calendar_start, calendar_end))
    out = lines.select(
        "item_id", "order_id",
        dates.date_key(F.col("order_date")).alias("date_key"),
        "customer_id", "customer_valid_from", "product_id", "store_id",
        "quantity", "unit_price",
        d.alias("discount_pct"),
        s.alias("soul_fraction"),
        money.to_money(rev).alias("revenue"),
        money.to_money(cost).alias("cost"),
        money.to_money(rev - cost).alias("profit"),
        money.soul_equivalent(F.col("soul_fraction")).alias("soul_equivalent_usd"),
        *also,
    )
    broken = quality.broken_names({
        "null_measure": F.col("revenue").isNull() | F.col("cost").isNull() | F.col("profit").isNull(),
        "bad_quantity": F.col("quantity") <= 0,
        "bad_discount": ~F.col("discount_pct").between(0, 100),
        "date_outside_calendar": ~F.col("date_key").between(start_key, end_key),
    })
    return out.withColumn("broken_rules", broken)


# -- refresh -----------------------------------------------------------------

FACT_SCHEMA = T.StructType(
    [
        T.StructField(n, t)
        for n, t in [
            ("sale_key", T.LongType()), ("item_id", T.LongType()), ("payment_id", T.LongType()),
            ("order_id", T.LongType()), ("date_key", T.IntegerType()), ("customer_id", T.LongType()),
            ("customer_valid_from", T.TimestampNTZType()), ("product_id", T.LongType()), ("store_id", T.LongType()),
            ("method_code", T.StringType()), ("quantity", T.DecimalType(12, 3)), ("unit_price", T.DecimalType(14, 2)),
            ("discount_pct", T.DecimalType(5, 2)), ("soul_fraction", T.DecimalType(5, 4)),
            ("revenue", T.DecimalType(14, 2)), ("cost", T.DecimalType(14, 2)), ("profit", T.DecimalType(14, 2)),
            ("soul_equivalent_usd", T.DecimalType(14, 2)), ("customer_key", T.LongType()), ("product_key", T.LongType()),
            ("store_key", T.LongType()), ("payment_method_key", T.LongType()),
        ]
    ]
)


def stamp(name: str) -> Column:
    """When a row of a feed arrived; NULL for categories, which carry no time."""
    if name == "payments":
        return F.col("payment_date").cast("timestamp_ntz")
    column = SOURCES[name].time_column
    return F.col(column) if column else F.lit(None).cast("timestamp_ntz")


def feed_files(spark: SparkSession, source_dir: str) -> str:
    """A digest of the names, sizes and times of all feed files; lists folders but reads no file."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(source_dir, n) for n in SOURCES])
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return str(files.agg(F.count("*"), digest).first())


@dataclass
class Arrivals:
    """What a refresh sees of the feeds, and which part of it is new."""

    seen: dict[str, DataFrame]
    new: dict[str, DataFrame]  # rows stamped later than all seen before
    late: set[str]  # feeds that also brought rows stamped earlier
    extent: dict[str, list]  # rows seen and newest stamp per feed


def arrivals(feeds: dict[str, DataFrame], as_of, last: Commit | None) -> Arrivals:
    """Compares the feeds with what the last refresh saw, in one job.

    What was seen once stays seen, whatever ``as_of`` says later.  A feed has late
    rows if it now holds more rows up to the newest stamp seen than it did then.
    """
    seen, new, extents = {}, {}, []
    for name, df in feeds.items():
        rows, newest = last.seen.get(name, (0, None)) if last else (0, None)
        before = F.coalesce(stamp(name) <= F.lit(newest).cast("timestamp_ntz"), F.lit(newest is None and rows > 0))
        timeless = as_of is None or name == "categories"
        cut = F.lit(True) if timeless else stamp(name) < F.lit(as_of).cast("timestamp_ntz")
        seen[name] = df.where(cut | before)
        new[name] = seen[name].where(~before)
        extents.append(seen[name].agg(
            F.lit(name).alias("feed"), F.count("*").alias("rows"), F.max(stamp(name)).cast("string").alias("newest"),
            (F.count_if(before) != rows).alias("late"),
        ))
    found = reduce(DataFrame.unionByName, extents).collect()
    return Arrivals(seen, new, {r.feed for r in found if r.late}, {r.feed: [r.rows, r.newest] for r in found})


def read_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The seven raw feeds with their declared types."""
    return {n: read_source(spark, source_dir, n) for n in SOURCES}


def extract_changes(new: dict[str, DataFrame]) -> dict[str, int]:
    """New rows per extract feed, in one job; raises if one extract holds two different rows for a key.

    A merge cannot apply two different rows for one key at one time, so such
    an extract stops the load before anything is written.
    """
    keys = {"stores": "store_id", "products": "product_id", "customers": "customer_id"}
    probes = None
    for name, key in keys.items():
        df = new[name]
        per_key = df.distinct().groupBy(key, "extracted_at").agg(F.count(F.lit(1)).alias("n"))
        probe = per_key.groupBy().agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count_if(F.col("n") > 1).alias("conflicts")
        ).select(F.lit(name).alias("feed"), "rows", "conflicts")
        probes = probe if probes is None else probes.unionByName(probe)
    found = {r.feed: r for r in probes.collect()}
    bad = {k: v.conflicts for k, v in found.items() if v.conflicts}
    if bad:
        raise ValueError(f"different rows share one key in one extract: {bad}")
    return {k: int(v.rows) for k, v in found.items()}


def check_fact_piece(
    spark: SparkSession, piece: str, dims: dict[str, DataFrame], unique: dict[str, tuple[DataFrame, list[str]]] | None = None
) -> dict[str, int]:
    """Rows per outcome of one fact load and its largest key (``last_key``), in one job that also checks every fact key against its
    dimension and that the keys of the ``unique`` tables (new dimension snapshots) neither repeat nor are NULL."""
    loaded = spark.read.schema(LOAD_SCHEMA).parquet(piece)
    facts_only = loaded.where(F.col("outcome") == "fact")
    probes = loaded.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("rows").alias("kind"), F.col("outcome").alias("name"), "n"
    )
    for column, dim in quality.FACT_DIMENSION_KEYS:
        keys = facts_only.select(column)
        bad = keys.where(F.col(column).isNull()).unionByName(quality.orphans(keys, column, dims[dim], column))
        probes = probes.unionByName(
            bad.groupBy().agg(F.count(F.lit(1)).alias("n")).select(F.lit("orphans").alias("kind"), F.lit(column).alias("name"), "n")
        )
    largest = loaded.agg(F.max("sale_key").alias("n"))
    for df, _ in (unique or {}).values():
        for column in {"customer_key", "product_key", "store_key", "payment_method_key"} & set(df.columns):
            largest = largest.unionByName(df.agg(F.max(column).alias("n")))
    probes = probes.unionByName(
        largest.agg(F.coalesce(F.max("n"), F.lit(0)).alias("n")).select(F.lit("keys").alias("kind"), F.lit("last_key").alias("name"), "n")
    )
    for name, (df, key) in (unique or {}).items():
        probes = probes.unionByName(quality.bad_key_count(df, key).select(F.lit("bad_keys").alias("kind"), F.lit(name).alias("name"), "n"))
    result = probes.collect()
    orphaned = {r.name: r.n for r in result if r.kind == "orphans" and r.n}
    if orphaned:
        raise ValueError(f"fact_sales: keys point outside the dimensions: {orphaned}")
    repeated = {r.name: r.n for r in result if r.kind == "bad_keys" and r.n}
    if repeated:
        raise ValueError(f"repeated or missing dimension keys: {repeated}")
    return {r.name: int(r.n) for r in result if r.kind in ("rows", "keys")}


def built_dimensions(
    wh: Warehouse, seen: dict[str, DataFrame], base: int, run_id: int
) -> tuple[dict[str, DataFrame], dict[str, str], dict[str, list[str]]]:
    """Writes all dimensions anew from the rows seen, keeping the keys of the last commit; returns them, their schemas and paths."""
    spark = wh.spark
    builders = {
        "dim_date": lambda: wh.read("dim_date") or load_calendar(spark, None, dates.CALENDAR_START, dates.CALENDAR_END),
        "dim_payment_method": lambda: wh.read("dim_payment_method") or load_payment_methods(spark, None, base),
        "dim_store": lambda: with_known_keys(load_stores(None, seen["stores"], base), wh.read("dim_store"), "store_id", "store_key"),
        "dim_product": lambda: with_known_keys(
            load_products(None, seen["products"], seen["categories"], base), wh.read("dim_product"), "product_id", "product_key"
        ),
        "dim_customer": lambda: with_known_keys(
            load_customers(None, seen["customers"], base), wh.read("dim_customer"), "customer_id", "customer_key"
        ),
    }

    def write(name: str) -> tuple[DataFrame, str]:
        df = builders[name]()
        path = wh.write_piece(name, run_id, df)
        return spark.read.schema(df.schema).parquet(path), path

    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        written = dict(zip(builders, pool.map(write, builders)))
    return (
        {name: df for name, (df, _) in written.items()},
        {name: df.schema.json() for name, (df, _) in written.items()},
        {name: [path] for name, (_, path) in written.items()},
    )


def refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse,
    as_of=None,
    initial_valid_from=INITIAL_VALID_FROM,
    calendar_start=dates.CALENDAR_START,
    calendar_end=dates.CALENDAR_END,
    sources: dict[str, DataFrame] | None = None,
    validate_sources: bool = True,
) -> Commit:
    """Run one warehouse refresh as of ``as_of`` (``None`` sees every row) and publish it.

    ``sources`` may hold the typed feeds already read (see :func:`read_feeds`).
    ``validate_sources=False`` skips the report of source rule violations (fact
    rules still quarantine).

    Steps: compare the feeds with what was seen before; check the new extracts;
    load the dimensions that have new rows and write them as new snapshots (in
    parallel); record source rule violations while loading the facts of lines
    not loaded yet (facts and quarantined lines in one pass); check the facts'
    keys against every dimension; commit.  Nothing is visible before the commit.

    Rows may arrive in any order.  New extract rows are merged into a dimension
    if all are later than those seen before; otherwise it is built anew from all
    extracts seen, keeping its keys.  Without new rows or files nothing happens.
    """
    last = warehouse.last_commit()
    as_of_text = None if as_of is None else str(as_of)
    files = feed_files(spark, source_dir)
    if last is not None and last.seen.get("files") == files and last.as_of in (None, as_of_text):
        return last
    src = sources or read_feeds(spark, source_dir)
    arrived = arrivals(src, as_of, last)
    seen, new, late = arrived.seen, arrived.new, arrived.late
    run_id = (last.run_id + 1) if last else 1
    base = warehouse.last_key()
    changed = extract_changes({n: seen[n] if n in late else new[n] for n in src})

    tables: dict[str, list[str]] = {}
    schemas: dict[str, T.StructType] = {}
    first = last is None

    def publish(name: str, df: DataFrame) -> DataFrame:
        path = warehouse.write_piece(name, run_id, df)
        tables[name] = [path]
        schemas[name] = df.schema
        return spark.read.schema(df.schema).parquet(path)

    def keep(name: str) -> DataFrame:
        tables[name] = warehouse.paths(name)
        return warehouse.read(name)

    def merged(name: str, feed: str, load: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
        old = warehouse.read(name)
        if feed in late or "categories" in late:
            return with_known_keys(load(None, seen[feed]), old, f"{feed[:-1]}_id", f"{feed[:-1]}_key")
        return load(old, new[feed])

    builders = {
        "dim_date": (first, lambda: load_calendar(spark, None, calendar_start, calendar_end)),
        "dim_payment_method": (first, lambda: load_payment_methods(spark, None, base)),
        "dim_store": (
            first or changed["stores"] > 0,
            lambda: merged("dim_store", "stores", lambda old, rows: load_stores(old, rows, base)),
        ),
        "dim_product": (
            first or changed["products"] > 0 or "categories" in late,
            lambda: merged("dim_product", "products", lambda old, rows: load_products(old, rows, src["categories"], base)),
        ),
        "dim_customer": (
            first or changed["customers"] > 0,
            lambda: merged("dim_customer", "customers", lambda old, rows: load_customers(old, rows, base, initial_valid_from)),
        ),
    }
    dims: dict[str, DataFrame] = {}
    # Plans are built and written in worker threads: Spark runs the small jobs
    # side by side, and source validation overlaps the dimension and fact loads.
    with ThreadPoolExecutor(max_workers=len(builders) + 1) as pool:
        violations = pool.submit(
            lambda: warehouse.write_piece("source_violations", run_id, quality.source_violations(new, seen))
        ) if validate_sources else None
        futures = {
            name: pool.submit(lambda n=name, b=build: publish(n, b())) for name, (rebuild, build) in builders.items() if rebuild
        }
        for name, (rebuild, _) in builders.items():
            dims[name] = futures[name].result() if rebuild else keep(name)
        inputs = FactInputs(
            seen["order_lines"], seen["order_headers"], seen["payments"], seen["products"],
            dims["dim_product"], dims["dim_store"], dims["dim_customer"], dims["dim_payment_method"],
            dates._as_date(calendar_start), dates._as_date(calendar_end),
        )
        loaded = read_facts(warehouse).select("item_id")
        piece = warehouse.write_piece(
            "fact_load", run_id, load_outcomes(fact_candidates(inputs, loaded), base), partition_by=["outcome"]
        )
        rebuilt = {n: (dims[n], DIMENSION_KEYS[n]) for n in futures}
        outcomes = check_fact_piece(spark, piece, dims, rebuilt)
        tables["source_violations"] = warehouse.paths("source_violations") + ([violations.result()] if violations else [])
    tables["fact_sales"] = warehouse.paths("fact_sales") + ([f"{piece}/outcome=fact"] if outcomes.get("fact") else [])
    # Every run judges all lines not loaded yet, so its own quarantine is the complete one.
    tables["fact_quarantine"] = [f"{piece}/outcome=quarantine"] if outcomes.get("quarantine") else []
    return warehouse.commit(run_id, as_of_text, tables, schemas, {**arrived.extent, "files": files}, outcomes["last_key"])


def load_outcomes(candidates: DataFrame, base: int) -> DataFrame:
    """Candidates with a sale key and ``outcome`` 'fact' or 'quarantine' (by broken fact rules).

    Both outcomes are written in one pass; facts are read back without the
    (empty) ``broken_rules`` column, since each outcome folder has its own schema.
    """
    keyed = unique_keys(candidates, "sale_key", base)
    return keyed.select(
        *FACT_COLUMNS, *FACT_KEYS, "broken_rules",
        F.when(F.size("broken_rules") == 0, F.lit("fact")).otherwise(F.lit("quarantine")).alias("outcome"),
    )


QUARANTINE_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("broken_rules", T.ArrayType(T.StringType()))])
LOAD_SCHEMA = T.StructType([*QUARANTINE_SCHEMA.fields, T.StructField("outcome", T.StringType())])


def read_fact_paths(spark: SparkSession, paths: list[str], quarantine: bool = False) -> DataFrame:
    schema = QUARANTINE_SCHEMA if quarantine else FACT_SCHEMA
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_facts(wh: Warehouse) -> DataFrame:
    """The committed fact table."""
    return read_fact_paths(wh.spark, wh.paths("fact_sales"))


def read_quarantine(wh: Warehouse) -> DataFrame:
    """Lines not loaded so far because they break a fact rule, with the rules they break."""
    return read_fact_paths(wh.spark, wh.paths("fact_quarantine"), quarantine=True)


def build_warehouse(spark: SparkSession, source_dir: str, as_of=None, root: str | None = None, **kw) -> Warehouse:
    """Build a warehouse from empty with one refresh and return it."""
    wh = Warehouse(spark, root or new_work_dir(spark, "warehouse"))
    refresh(spark, source_dir, wh, as_of=as_of, **kw)
    return wh


_BUILT: dict[tuple[str, str], Warehouse] = {}


def shared_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """A warehouse built once per application and source folder, for reports that share it.

    Later calls load what arrived meanwhile, which is nothing but a file listing when nothing did.
    """
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
    if key not in _BUILT:
        _BUILT[key] = build_warehouse(spark, source_dir)
    else:
        refresh(spark, source_dir, _BUILT[key])
    return _BUILT[key]


def shared_dimensions(spark: SparkSession, source_dir: str) -> Warehouse:
    """A warehouse with the dimensions of all feed rows, for jobs that load facts themselves.

    It is the shared warehouse if that was built already; otherwise only dimensions are built and checked.
    """
    if (spark.sparkContext.applicationId, source_dir.rstrip("/")) in _BUILT:
        return shared_warehouse(spark, source_dir)
    wh, seen = Warehouse(spark, new_work_dir(spark, "dimensions")), read_feeds(spark, source_dir)
    extract_changes(seen)
    dims, schemas, paths = built_dimensions(wh, seen, 0, 1)
    checks = [quality.bad_key_count(df, DIMENSION_KEYS[name]).select(F.lit(name).alias("name"), "n") for name, df in dims.items()]
    repeated = {r.name: r.n for r in reduce(DataFrame.unionByName, checks).collect() if r.n}
    if repeated:
        raise ValueError(f"repeated or missing dimension keys: {repeated}")
    wh.commit_all([Commit(1, None, paths, schemas)])
    return wh


def facts(wh: Warehouse) -> DataFrame:
    return read_facts(wh)


# -- jobs --------------------------------------------------------------------

def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales facts loaded from empty over every feed row."""
    return facts(build_warehouse(spark, source_dir)).select(*FACT_COLUMNS)


def raw_to_yearly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """From the raw feeds to revenue and profit by year, building the warehouse on the way."""
    from starmart.plans.reports import sales_by_year

    return sales_by_year(build_warehouse(spark, source_dir))


def warehouse_refresh(spark: SparkSession, source_dir: str, first_as_of="2022-01-01 00:00:00") -> DataFrame:
    """Two refreshes, on an early cut and then on everything; the fact table after both."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    refresh(spark, source_dir, wh, as_of=first_as_of)
    refresh(spark, source_dir, wh, as_of=None)
    return facts(wh).select(*FACT_COLUMNS)


def partitioned_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The facts written split into yearly ranges by sale year, read back."""
    from starmart.sources.partitioned import SALE_YEAR_BOUNDS, with_range_label, write_range_partitioned

    path = new_work_dir(spark, "fact_sales_by_year")
    f = facts(shared_warehouse(spark, source_dir)).withColumn("sale_year", (F.col("date_key") / 10000).cast("int"))
    write_range_partitioned(f, path, "sale_year", SALE_YEAR_BOUNDS)
    return spark.read.parquet(path).select("item_id", "payment_id", "sale_year", "range_label", "revenue", "profit")
