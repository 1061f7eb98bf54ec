"""How customers buy: repeat purchases, products bought together, and what prices and discounts do to profit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR_END, CALENDAR_START, key_to_date
from starmart.plans.warehouse import facts, shared_warehouse
from starmart.sources.raw import read_source
from starmart.sources.store import Warehouse

MONEY_SUM = "decimal(24,2)"


def customer_retention(wh: Warehouse) -> DataFrame:
    """Per month of first purchase and months since then: buyers, their orders, revenue and share of the cohort.

    Facts are first summed per order and then per customer and month, so a
    wholesale customer's orders are counted in many tasks.
    """
    month = F.trunc(key_to_date(F.col("date_key")), "month")
    orders = facts(wh).groupBy("customer_id", month.alias("month"), "order_id").agg(F.sum("revenue").alias("revenue"))
    months = orders.groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    placed = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    cells = placed.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")
    )
    # Every customer of a cohort bought in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "buyers", "orders", "revenue",
        (F.col("buyers") / F.col("cohort_size")).alias("retention"),
    )


def product_affinity(wh: Warehouse) -> DataFrame:
    """Pairs of products bought in one order, and how much more often than chance (``lift``).

    Pairs are made within an order, which has few lines, and counted before
    the products' own order counts are joined.
    """
    baskets = facts(wh).select("order_id", "product_id").distinct()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    all_orders = baskets.agg(F.count_distinct("order_id")).scalar()
    a = baskets.withColumnRenamed("product_id", "product_a")
    b = baskets.withColumnRenamed("product_id", "product_b")
    pairs = a.join(b, on="order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_both")
    )
    return pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), on="product_a").join(
        sold.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), on="product_b"
    ).select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b",
        (F.col("orders_both").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


def sale_day_prices(sale_days: DataFrame, products: DataFrame) -> DataFrame:
    """List price and unit cost of each product on each of its ``sale_days`` (product_id, order_date).

    They come from the latest extract with a cost up to the end of that day, else
    from the first one later.  Days and extracts are put in one time line per
    product, which is no longer than the days on which it was sold or sent.
    """
    extracts = products.where(F.col("unit_cost").isNotNull()).select(
        "product_id", F.lit(None).cast("date").alias("order_date"), F.col("extracted_at").alias("at"),
        F.struct("unit_price", "unit_cost").alias("price"),
    ).distinct()
    days = sale_days.select("product_id", "order_date", F.date_add("order_date", 1).cast("timestamp_ntz").alias("at"))
    # A day ends just before an extract taken at the next midnight.
    timeline = Window.partitionBy("product_id").orderBy("at", F.col("order_date").isNull())
    so_far = timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = timeline.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    price = F.coalesce(F.last("price", ignorenulls=True).over(so_far), F.first("price", ignorenulls=True).over(later))
    return days.unionByName(extracts, allowMissingColumns=True).withColumn("price", price).where(
        F.col("order_date").isNotNull()
    ).select("product_id", "order_date", F.col("price.unit_price").alias("list_price"), F.col("price.unit_cost").alias("day_cost"))


def price_effects(wh: Warehouse, products: DataFrame) -> DataFrame:
    """Per product and year, the way from list value through price deviations and discounts to revenue and profit."""
    sales = facts(wh).select(
        "product_id", key_to_date(F.col("date_key")).alias("order_date"), "quantity", "unit_price", "revenue"
    )
    prices = sale_day_prices(sales.select("product_id", "order_date").distinct(), products)

    def worth(price: str) -> Column:
        return F.round(F.col("quantity") * F.col(price), 2)

    # Joining by product and day spreads a best-selling product over many tasks.
    amounts = sales.join(prices, on=["product_id", "order_date"]).select(
        "product_id", F.year("order_date").alias("year"), "revenue",
        worth("list_price").alias("list_value"), worth("unit_price").alias("line_value"), worth("day_cost").alias("sale_day_cost"),
    )
    sums = amounts.groupBy("product_id", "year").agg(
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in ("revenue", "list_value", "line_value", "sale_day_cost")]
    )
    return sums.select(
        "product_id", "year", "list_value",
        (F.col("line_value") - F.col("list_value")).cast(MONEY_SUM).alias("price_effect"),
        (F.col("revenue") - F.col("line_value")).cast(MONEY_SUM).alias("discount_effect"),
        "revenue", "sale_day_cost",
        (F.col("revenue") - F.col("sale_day_cost")).cast(MONEY_SUM).alias("sale_day_profit"),
    )


def price_to_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit per product and year explained at the prices and costs valid on the day of sale."""
    return price_effects(shared_warehouse(spark, source_dir), read_source(spark, source_dir, "products"))


def price_periods(products: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """The days (``valid_from`` to ``valid_to``) of every list price a product has had, within the calendar.

    The first price reaches back to the calendar's start.  A price replaced on the day it came has no period.
    """
    rows = products.select("product_id", "extracted_at", "unit_price").distinct()
    history = Window.partitionBy("product_id").orderBy("extracted_at")
    changes = rows.withColumns({
        "first": F.row_number().over(history) == 1, "before": F.lag("unit_price").over(history),
    }).where(F.col("first") | ~F.col("unit_price").eqNullSafe(F.col("before")))
    day = F.to_date("extracted_at")
    low, high = (F.lit(d).cast("date") for d in (start, end))
    periods = changes.select(
        "product_id", "unit_price",
        F.when(F.col("first"), low).otherwise(F.greatest(day, low)).alias("valid_from"),
        F.least(F.coalesce(F.date_sub(F.lead(day).over(history), 1), high), high).alias("valid_to"),
    )
    return periods.where("valid_from <= valid_to")


def price_changes(wh: Warehouse, products: DataFrame) -> DataFrame:
    """Units sold at each list price of a product and their share of all units sold in the same days, beside the price before."""
    lines = facts(wh).select("item_id", "product_id", "date_key", "quantity").dropDuplicates(["item_id"])
    daily = lines.groupBy("product_id", key_to_date(F.col("date_key")).alias("day")).agg(F.sum("quantity").alias("units"))
    periods = price_periods(products)
    # At most one row per day of the calendar on each side of a product.
    sold = periods.join(daily, "product_id").where("day BETWEEN valid_from AND valid_to")
    sold = sold.groupBy("product_id", "valid_from").agg(F.sum("units").cast("decimal(22,3)").alias("units"))

    # Units of all products up to each day, so that two look-ups give those of any period.  The calendar bounds their number.
    days = wh.read("dim_date").select(key_to_date(F.col("date_key")).alias("day")).join(
        daily.groupBy("day").agg(F.sum("units").alias("units")), "day", "left"
    )
    so_far = F.sum(F.coalesce("units", F.lit(0).cast("decimal(22,3)"))).over(Window.orderBy("day"))
    totals = days.select("day", so_far.alias("so_far"), (so_far - F.coalesce("units", F.lit(0).cast("decimal(22,3)"))).alias("before_day"))
    first = F.broadcast(totals.select(F.col("day").alias("valid_from"), "before_day"))
    last = F.broadcast(totals.select(F.col("day").alias("valid_to"), "so_far"))

    shares = periods.join(sold, ["product_id", "valid_from"], "left").join(first, "valid_from").join(last, "valid_to")
    units = F.coalesce("units", F.lit(0).cast("decimal(22,3)"))
    everything = (F.col("so_far") - F.col("before_day")).cast("double")
    share = F.when(everything != 0, F.try_divide(units.cast("double"), everything))
    earlier = Window.partitionBy("product_id").orderBy("valid_from")
    return shares.select(
        "product_id", "valid_from", "valid_to", "unit_price", units.alias("units"), share.alias("units_share")
    ).withColumns({"previous_price": F.lag("unit_price").over(earlier), "previous_share": F.lag("units_share").over(earlier)})


def price_change_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each product sold at each of its list prices."""
    return price_changes(shared_warehouse(spark, source_dir), read_source(spark, source_dir, "products"))
