"""Sold lines split over the payments of their orders, to the cent.

A fact repeats its line's whole revenue for every payment of the order, so sums by
payment method count a line once per payment.  Allocated amounts add up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans.warehouse import facts, shared_warehouse
from starmart.sources.raw import read_source


def _cents(amount: str) -> Column:
    return (F.col(amount) * 100).cast("decimal(14,0)")


def split_by_weight(rows: DataFrame, amount: str, weight: str, group: str, order: str) -> DataFrame:
    """``amount``, the same in all rows of a ``group``, split over them in proportion to the whole number ``weight``.

    Shares are rounded down to cents.  The cents left over go to the shares that lost
    most, among equals to the smallest ``order``.
    """
    whole = Window.partitionBy(group)
    total = F.sum(weight).over(whole)
    exact = _cents(amount) * F.col(weight)
    lost = F.pmod(exact, total)
    share = F.call_function("div", exact - lost, total)
    left_over = _cents(amount) - F.sum("_share").over(whole)
    place = F.row_number().over(whole.orderBy(F.desc("_lost"), order))
    split = rows.withColumns({"_lost": lost, "_share": share})
    split = split.withColumn("_cents", F.col("_share") + F.when(place <= left_over, 1).otherwise(0))
    return split.withColumn(f"allocated_{amount}", (F.col("_cents").cast("decimal(14,0)") / 100).cast("decimal(14,2)")).drop(
        "_lost", "_share", "_cents"
    )


def allocate(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Facts with their share of the line's revenue and profit.

    Shares follow the payments' amounts, or are equal if one of them isn't positive.
    """
    amounts = payments.groupBy("payment_id").agg(F.max("amount").alias("amount"))
    paid = sales.select("item_id", "payment_id", "order_id", "method_code", "revenue", "profit").join(amounts, "payment_id", "left")
    all_positive = F.min(F.coalesce(F.col("amount") > 0, F.lit(False))).over(Window.partitionBy("item_id"))
    weighted = paid.withColumn("weight", F.when(all_positive, _cents("amount")).otherwise(F.lit(1).cast("decimal(14,0)")))
    for amount in ("revenue", "profit"):
        weighted = split_by_weight(weighted, amount, "weight", "item_id", "payment_id")
    return weighted.select("item_id", "payment_id", "order_id", "method_code", "allocated_revenue", "allocated_profit")


def payment_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and profit of every sold line, split over the payments of its order."""
    return allocate(facts(shared_warehouse(spark, source_dir)), read_source(spark, source_dir, "payments"))
