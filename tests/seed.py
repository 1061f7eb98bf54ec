"""A small stationery and lamp shop as raw feed tables, for results worked out by hand.

Everything here is made up for the tests.  The shop has an order that is
cancelled after it completed, one that completes by an update, and one that is
paid in two parts.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from starmart.schema import SOURCES

EXTRACT = dt.datetime(2024, 1, 10, 2, 0)
AS_OF = "2024-02-01 00:00:00"


def at(day: str, hour: int = 9) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


def product(product_id: int, name: str, category_id: int, price: str, cost: str, when: dt.datetime = EXTRACT) -> tuple:
    return (product_id, name, category_id, D(price), D(cost), "USD", 0, 1, "Workshop", 0, when)


def customer(customer_id: int, born: dt.date, tier: str, when: dt.datetime = EXTRACT) -> tuple:
    mail = f"reader{customer_id}@example.test"
    return (customer_id, "Ada", f"Reader {customer_id}", mail, born, "Port", "Coast", "Polska", "intact", tier, "tarot_card", 0, when)


def store(store_id: int, name: str, place: str) -> tuple:
    return (store_id, name, place, "portal", "dreamscape", 2, "Keeper", "Imp", 1, EXTRACT)


def line(item_id: int, order_id: int, product_id: int, quantity: str, price: str, discount: str, fraction: str, day: str) -> tuple:
    return (item_id, order_id, product_id, D(quantity), D(price), D(discount), D(fraction), at(day, 12))


FEEDS = {
    "categories": [(10, "Lamps", None, 1), (20, "Writing", None, 2), (21, "Inks", 20, 3)],
    "products": [
        product(501, "Brass Lamp", 10, "40.00", "25.00"),
        product(502, "Blue Ink", 21, "12.50", "5.00"),
        product(503, "Black Ink", 21, "8.00", "3.00"),
    ],
    "customers": [customer(71, dt.date(1990, 5, 20), "silver_sinner"), customer(72, dt.date(2000, 1, 15), "gold_apostate")],
    "stores": [store(3, "Harbour", "Quay"), store(4, "Attic", "Hill")],
    "order_headers": [
        (9001, 71, 3, dt.date(2021, 2, 3), "completed", at("2021-02-03")),
        (9002, 72, 4, dt.date(2021, 3, 15), "pending", at("2021-03-15")),
        (9002, 72, 4, dt.date(2021, 3, 15), "completed", at("2021-03-18")),
        (9003, 71, 4, dt.date(2022, 7, 1), "completed", at("2022-07-01")),
        (9003, 71, 4, dt.date(2022, 7, 1), "cancelled", at("2022-07-05")),
        (9004, 72, 3, dt.date(2022, 7, 20), "completed", at("2022-07-20")),
    ],
    "order_lines": [
        line(1, 9001, 501, "2", "40.00", "0", "0.10", "2021-02-03"),
        line(2, 9001, 502, "4", "12.50", "10", "0", "2021-02-03"),
        line(3, 9002, 503, "5", "8.00", "0", "0", "2021-03-15"),
        line(4, 9003, 502, "9", "12.50", "0", "0", "2022-07-01"),
        line(5, 9004, 501, "1", "40.00", "25", "0.50", "2022-07-20"),
    ],
    "payments": [
        (601, 9001, dt.date(2021, 2, 3), D("125.00"), "USD", "blik"),
        (602, 9002, dt.date(2021, 3, 15), D("15.00"), "USD", "blik"),
        (603, 9002, dt.date(2021, 3, 18), D("25.00"), "USD", "dark_card"),
        (604, 9003, dt.date(2022, 7, 1), D("112.50"), "USD", "blik"),
        (605, 9004, dt.date(2022, 7, 20), D("30.00"), "USD", "blik"),
    ],
}


def write_feeds(spark: SparkSession, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Append rows to the feeds' Parquet folders under ``folder``."""
    for name, data in rows.items():
        feed = spark.createDataFrame(data, SOURCES[name].schema)
        feed.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


def write_seed(spark: SparkSession, folder: str) -> str:
    """Write the whole shop under ``folder``."""
    return write_feeds(spark, folder, FEEDS)
