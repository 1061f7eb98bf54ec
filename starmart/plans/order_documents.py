"""Orders as nested documents, for a lookup service or a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.latest import latest_rows
from starmart.session import new_work_dir
from starmart.sources.raw import read_source

CUSTOMER_FIELDS = ["first_name", "last_name", "email", "city", "country"]
STORE_FIELDS = ["name", "dimension"]
LINE_FIELDS = ["item_id", "product_id", "product_name", "quantity", "unit_price", "discount_pct"]
PAYMENT_FIELDS = ["payment_id", "payment_date", "amount", "currency", "method"]


def _current(rows: DataFrame, key: str, time: str, fields: list[str]) -> DataFrame:
    """The latest row per key; fields take part in nothing but their own copy."""
    return latest_rows(rows.select(key, time, *fields), key, time)


def _gathered(rows: DataFrame, name: str, fields: list[str]) -> DataFrame:
    """One sorted list of structs per order; its first field orders it."""
    return rows.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def order_documents(feeds: dict[str, DataFrame]) -> DataFrame:
    """One document per order known from its headers, with its customer, store, lines and payments.

    Every part shows its latest state and repeated rows count once.  An unknown id
    keeps its place with NULL fields; an order without lines or payments has an empty list.
    """
    orders = latest_rows(feeds["order_headers"], "order_id", "updated_at")
    customers = _current(feeds["customers"], "customer_id", "extracted_at", CUSTOMER_FIELDS)
    stores = _current(feeds["stores"], "store_id", "extracted_at", STORE_FIELDS)
    names = _current(feeds["products"], "product_id", "extracted_at", ["name"]).select("product_id", F.col("name").alias("product_name"))
    lines = latest_rows(feeds["order_lines"], "item_id", "loaded_at").join(names, "product_id", "left")

    documents = orders.join(customers, "customer_id", "left").join(stores, "store_id", "left").select(
        "order_id", "order_date", "status", "updated_at",
        F.struct("customer_id", *CUSTOMER_FIELDS).alias("customer"), F.struct("store_id", *STORE_FIELDS).alias("store"),
    )
    parts = {"lines": (lines, LINE_FIELDS), "payments": (feeds["payments"].distinct(), PAYMENT_FIELDS)}
    for name, (rows, fields) in parts.items():
        documents = documents.join(_gathered(rows, name, fields), "order_id", "left").withColumn(name, F.coalesce(name, F.array()))
    return documents


def publish_order_documents(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Writes the documents of all orders to the new folder ``target`` and returns them as a service would load them."""
    path = target or new_work_dir(spark, "order_documents")
    names = ("order_headers", "order_lines", "payments", "customers", "stores", "products")
    order_documents({n: read_source(spark, source_dir, n) for n in names}).write.parquet(path)
    return spark.read.parquet(path)
