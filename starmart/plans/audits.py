"""Audits of the order feeds: why lines do not become facts, payments that do
not match, and lines that arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import money
from starmart.operators.latest import latest_customers, order_lines_once
from starmart.operators.scd import lookup_version
from starmart.plans import warehouse as W
from starmart.schema import PAYMENT_METHODS
from starmart.sources.raw import read_source

DROP_REASONS = [
    "unknown_order", "bad_status", "no_payment", "unknown_product", "unknown_store", "no_customer_version", "quarantined",
]


def _usable(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("method").isin(PAYMENT_METHODS))


def dropped_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line without a sales fact, with the first reason it was left out."""
    wh = W.shared_warehouse(spark, source_dir)
    lines = order_lines_once(read_source(spark, source_dir, "order_lines")).select("item_id", "order_id", "product_id")
    dropped = lines.join(W.facts(wh).select("item_id").distinct(), on="item_id", how="left_anti")

    orders = W.current_orders(read_source(spark, source_dir, "order_headers"))
    order_flags = orders.select("order_id", "status", "store_id", "customer_id", "order_date", F.lit(True).alias("_known"))
    paid = _usable(read_source(spark, source_dir, "payments")).select("order_id").distinct().withColumn("_paid", F.lit(True))
    in_products = read_source(spark, source_dir, "products").select("product_id").distinct()
    dim_product = wh.read("dim_product").select("product_id")
    known_products = in_products.join(dim_product, on="product_id", how="inner").distinct().withColumn("_product", F.lit(True))
    stores = wh.read("dim_store").select("store_id").withColumn("_store", F.lit(True))
    versions = wh.read("dim_customer").select("customer_id", "valid_from", "valid_to")
    with_version = (
        lookup_version(orders.select("order_id", "customer_id", "order_date"), versions, "customer_id",
                       F.col("_row.order_date").cast("timestamp_ntz"))
        .select(F.col("_row.order_id").alias("order_id")).distinct().withColumn("_version", F.lit(True))
    )
    flagged = (
        dropped.join(order_flags, on="order_id", how="left")
        .join(paid, on="order_id", how="left")
        .join(known_products, on="product_id", how="left")
        .join(stores, on="store_id", how="left")
        .join(with_version, on="order_id", how="left")
    )
    reason = (
        F.when(F.col("_known").isNull(), "unknown_order")
        .when(F.col("status").isNull() | (F.col("status") == "cancelled"), "bad_status")
        .when(F.col("_paid").isNull(), "no_payment")
        .when(F.col("_product").isNull(), "unknown_product")
        .when(F.col("_store").isNull(), "unknown_store")
        .when(F.col("_version").isNull(), "no_customer_version")
        .otherwise("quarantined")
    )
    return flagged.select("item_id", "order_id", reason.alias("reason"))


def unpaid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellable orders without a payment of a known method."""
    orders = W.sellable(W.current_orders(read_source(spark, source_dir, "order_headers")))
    payments = read_source(spark, source_dir, "payments")
    usable = _usable(payments).select("order_id").distinct()
    counts = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payment_rows"))
    lines = read_source(spark, source_dir, "order_lines").groupBy("order_id").agg(F.count_distinct("item_id").alias("line_count"))
    unpaid = orders.join(usable, on="order_id", how="left_anti")
    return unpaid.join(counts, on="order_id", how="left").join(lines, on="order_id", how="left").select(
        "order_id", "customer_id", "order_date", "status",
        F.coalesce(F.col("payment_rows"), F.lit(0)).cast("bigint").alias("payment_rows"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
    )


def _line_revenue(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "line_revenue", money.line_revenue(F.col("quantity"), F.col("unit_price"), F.col("discount_pct"))
    )


def payment_fanout_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose order has several usable payments, so they load once per payment."""
    usable = _usable(read_source(spark, source_dir, "payments")).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("usable_payments")
    ).where(F.col("usable_payments") >= 2)
    lines = _line_revenue(order_lines_once(read_source(spark, source_dir, "order_lines")))
    return lines.join(usable, on="order_id", how="inner").select(
        "item_id", "order_id", "usable_payments", "line_revenue",
        (F.col("line_revenue") * F.col("usable_payments")).cast("decimal(24,2)").alias("loaded_revenue"),
    )


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each order's lines are worth against what was paid for it."""
    lines = _line_revenue(order_lines_once(read_source(spark, source_dir, "order_lines")))
    worth = lines.groupBy("order_id").agg(F.sum("line_revenue").alias("line_total"))
    paid = read_source(spark, source_dir, "payments").groupBy("order_id").agg(F.sum("amount").alias("paid"))
    zero = F.lit(0).cast("decimal(24,2)")
    out = worth.join(paid, on="order_id", how="left").select(
        "order_id",
        F.coalesce(F.col("line_total"), zero).cast("decimal(24,2)").alias("line_total"),
        F.coalesce(F.col("paid"), zero).cast("decimal(24,2)").alias("paid"),
    )
    diff = (F.col("paid") - F.col("line_total")).cast("decimal(25,2)")
    return out.withColumn("difference", diff).withColumn(
        "outcome", F.when(F.col("difference") == 0, "match").when(F.col("difference") < 0, "under").otherwise("over")
    )


def late_order_lines(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Lines that first arrived ``days`` or more after their order date."""
    lines = order_lines_once(read_source(spark, source_dir, "order_lines")).select("item_id", "order_id", "first_loaded_at")
    orders = W.current_orders(read_source(spark, source_dir, "order_headers")).select("order_id", "order_date")
    return late_lines(lines, orders, days)


def late_lines(lines: DataFrame, orders: DataFrame, days: int = 30) -> DataFrame:
    joined = lines.join(orders, on="order_id", how="inner").where(F.col("order_date").isNotNull())
    late = joined.withColumn("days_late", F.datediff(F.to_date("first_loaded_at"), F.col("order_date")).cast("int"))
    return late.where(F.col("days_late") >= days).select("item_id", "order_id", "order_date", "first_loaded_at", "days_late")


def email_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails shared by several customers once case and surrounding blanks are ignored."""
    latest = latest_customers(read_source(spark, source_dir, "customers")).where(F.col("email").isNotNull())
    norm = F.lower(F.regexp_replace(F.col("email"), r"(?U)^\s+|\s+$", ""))
    per = latest.select(norm.alias("email_norm"), "customer_id").distinct()
    return per.groupBy("email_norm").agg(
        F.count(F.lit(1)).alias("customer_count"), F.array_sort(F.collect_list("customer_id")).alias("customer_ids")
    ).where(F.col("customer_count") >= 2)
