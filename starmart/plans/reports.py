"""Sales reports over a built warehouse.

Every report starts from the fact table and aggregates it to the grain it
needs *before* joining a dimension, so the joins see at most one row per
dimension key and period, and a best-selling product or a wholesale customer
never concentrates fact rows in one join task.  Money sums keep their exact
decimal types; percentages and averages are rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import key_to_date
from starmart.operators import olap
from starmart.plans.warehouse import facts
from starmart.sources.store import Warehouse

REVENUE = "decimal(24,2)"
UNITS = "decimal(22,3)"


def _periods(df: DataFrame) -> DataFrame:
    """Add year, quarter and month_num from the yyyymmdd date key."""
    month = (F.col("date_key") / 100).cast("int") % 100
    return df.withColumns(
        {
            "year": (F.col("date_key") / 10000).cast("int"),
            "month_num": month,
            "quarter": ((month + 2) / 3).cast("int"),
        }
    )


def fact_periods(wh: Warehouse) -> DataFrame:
    return _periods(facts(wh))


def _dim(wh: Warehouse, name: str) -> DataFrame:
    return wh.read(name)


def monthly_revenue(wh: Warehouse) -> DataFrame:
    return fact_periods(wh).groupBy("year", "month_num").agg(F.sum("revenue").alias("revenue"))


def sales_by_year(wh: Warehouse) -> DataFrame:
    """Lines, units, revenue, profit and average line revenue per year."""
    out = olap.summarize(
        fact_periods(wh),
        ["year"],
        {
            "transactions": F.count(F.lit(1)),
            "units": F.sum("quantity"),
            "revenue": F.sum("revenue"),
            "profit": F.sum("profit"),
        },
    )
    return out.select(
        "year", "transactions", "units", "revenue", "profit",
        olap.exact_average(F.col("revenue"), F.col("transactions")).cast(REVENUE).alias("avg_line_revenue"),
    ).orderBy("year")


def rollup_time(wh: Warehouse) -> DataFrame:
    """Revenue and profit by year > quarter > month with subtotals and a grand total."""
    out = olap.subtotals(
        fact_periods(wh), ["year", "quarter", "month_num"],
        {"revenue": F.sum("revenue"), "profit": F.sum("profit")}, pre_sums=["revenue", "profit"],
    )
    return out.select(
        "year", "quarter", "month_num", F.col("revenue").cast(REVENUE).alias("revenue"), F.col("profit").cast(REVENUE).alias("profit")
    ).orderBy(F.col("year").asc_nulls_last(), F.col("quarter").asc_nulls_last(), F.col("month_num").asc_nulls_last())


def _by_product(wh: Warehouse, keys: list[str], measures: dict) -> DataFrame:
    """Facts summed per product key (and ``keys``), with the product's current attributes."""
    sums = fact_periods(wh).groupBy("product_key", *keys).agg(*[m.alias(n) for n, m in measures.items()])
    return sums.join(_dim(wh, "dim_product"), on="product_key", how="inner")


def rollup_product(wh: Warehouse) -> DataFrame:
    """Revenue and units by category > product name, with subtotals and a grand total."""
    per_product = _by_product(wh, [], {"revenue": F.sum("revenue"), "units": F.sum("quantity")}).select(
        "category_name", F.col("name").alias("product"), "revenue", "units"
    )
    out = olap.subtotals(per_product, ["category_name", "product"], {"revenue": F.sum("revenue"), "units": F.sum("units")},
                         pre_sums=["revenue", "units"])
    return out.select(
        "category_name", "product", F.col("revenue").cast(REVENUE).alias("revenue"), F.col("units").cast(UNITS).alias("units")
    ).orderBy(F.col("category_name").asc_nulls_last(), F.col("revenue").desc_nulls_last())


def _year_category_location(wh: Warehouse) -> DataFrame:
    sums = fact_periods(wh).groupBy("year", "product_key", "store_key").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("transactions")
    )
    stores = _dim(wh, "dim_store").select("store_key", "dimension")
    products = _dim(wh, "dim_product").select("product_key", "category_name")
    joined = sums.join(products, on="product_key", how="inner").join(stores, on="store_key", how="inner")
    return joined.groupBy("year", "category_name", "dimension").agg(
        F.sum("revenue").alias("revenue"), F.sum("transactions").alias("transactions")
    )


def cube_sales(wh: Warehouse) -> DataFrame:
    """Revenue and lines for every combination of year, category and store location."""
    out = olap.cube(
        _year_category_location(wh), ["year", "category_name", "dimension"],
        {"revenue": F.sum("revenue"), "transactions": F.sum("transactions")},
        flags={"year": "g_year", "category_name": "g_category", "dimension": "g_dimension"},
    )
    return out.select(
        "year", "category_name", "dimension", F.col("revenue").cast(REVENUE).alias("revenue"),
        F.col("transactions").cast("bigint").alias("transactions"), "g_year", "g_category", "g_dimension",
    ).orderBy(F.col("year").asc_nulls_last(), F.col("category_name").asc_nulls_last())


def cube_revenue(wh: Warehouse) -> DataFrame:
    """Revenue for every combination of year, category and store location."""
    out = olap.cube(_year_category_location(wh), ["year", "category_name", "dimension"], {"revenue": F.sum("revenue")})
    return out.select("year", "category_name", "dimension", F.col("revenue").cast(REVENUE).alias("revenue"))


def grouping_sets_sales(wh: Warehouse) -> DataFrame:
    """Revenue by (year, quarter), by category, by loyalty tier at the time of sale, and in total."""
    sums = fact_periods(wh).groupBy("year", "quarter", "product_key", "customer_key").agg(F.sum("revenue").alias("revenue"))
    products = _dim(wh, "dim_product").select("product_key", "category_name")
    customers = _dim(wh, "dim_customer").select("customer_key", "loyalty_tier")
    fine = (
        sums.join(products, on="product_key", how="inner")
        .join(customers, on="customer_key", how="inner")
        .groupBy("year", "quarter", "category_name", "loyalty_tier")
        .agg(F.sum("revenue").alias("revenue"))
    )
    out = olap.slices(
        fine, [["year", "quarter"], ["category_name"], ["loyalty_tier"], []],
        ["year", "quarter", "category_name", "loyalty_tier"], {"revenue": F.sum("revenue")},
    )
    return out.select("year", "quarter", "category_name", "loyalty_tier", F.col("revenue").cast(REVENUE).alias("revenue")).orderBy(
        F.col("year").asc_nulls_last(), F.col("quarter").asc_nulls_last()
    )


def product_ranking(wh: Warehouse) -> DataFrame:
    """Products ranked by revenue within each year (rank, dense rank, row number)."""
    per = _by_product(wh, ["year"], {"revenue": F.sum("revenue")}).groupBy("year", F.col("name").alias("product")).agg(
        F.sum("revenue").cast(REVENUE).alias("revenue")
    )
    ranked = olap.rank_within(per, ["year"], "revenue", "product")
    return ranked.select("year", "product", "revenue", "rnk", "dense_rnk", "row_num").orderBy("year", "rnk", "row_num")


def ytd_revenue(wh: Warehouse) -> DataFrame:
    """Monthly revenue with a running total that restarts each year."""
    out = olap.running_total(monthly_revenue(wh), ["year"], ["month_num"], "revenue", "ytd")
    return out.select("year", "month_num", "revenue", F.col("ytd").cast("decimal(34,2)").alias("ytd")).orderBy("year", "month_num")


def period_growth(wh: Warehouse) -> DataFrame:
    """Month-over-month growth against the previous month that had sales."""
    # One row per month, so a single ordered window is small whatever the data size.
    out = olap.growth(monthly_revenue(wh), ["year", "month_num"], "revenue")
    return out.select(
        "year", "month_num", "revenue", F.col("previous").cast(REVENUE).alias("previous"),
        F.col("pct").cast("decimal(20,2)").alias("mom_pct"),
    ).orderBy("year", "month_num")


def revenue_share(wh: Warehouse) -> DataFrame:
    """Each product's percent of all revenue and of its category's revenue."""
    per = _by_product(wh, [], {"revenue": F.sum("revenue")}).groupBy("category_name", F.col("name").alias("product")).agg(
        F.sum("revenue").cast(REVENUE).alias("revenue")
    )
    out = olap.shares(per, ["category_name"], "revenue")
    return out.select(
        "category_name", "product", "revenue", F.col("global_pct").cast("decimal(10,2)").alias("global_pct"),
        F.col("group_pct").cast("decimal(10,2)").alias("category_pct"),
    ).orderBy(F.col("category_name").asc_nulls_last(), F.col("revenue").desc_nulls_last())


def revenue_anomalies(wh: Warehouse) -> DataFrame:
    """Months whose revenue is more than two sample deviations from the monthly mean."""
    # Monthly totals are one row per month, so the unpartitioned window stays small.
    out = olap.zscores(monthly_revenue(wh), "revenue", threshold=2.0)
    return out.select("year", "month_num", "revenue", "mean", "std", "z_score", "status").orderBy(
        F.col("z_score").desc_nulls_last(), "year", "month_num"
    )


# -- further views of the same facts ----------------------------------------------

def sales_by_age_group(wh: Warehouse) -> DataFrame:
    """Revenue, profit, lines and distinct buyers by the age band held at the time of sale."""
    sums = facts(wh).groupBy("customer_key").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"), F.count(F.lit(1)).alias("transactions")
    )
    joined = sums.join(_dim(wh, "dim_customer").select("customer_key", "customer_id", "age_group"), on="customer_key", how="inner")
    return joined.groupBy("age_group").agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("profit").cast(REVENUE).alias("profit"),
        F.sum("transactions").cast("bigint").alias("transactions"), F.count_distinct("customer_id").alias("buyers"),
    ).orderBy("age_group")


def sales_by_calendar_flags(wh: Warehouse) -> DataFrame:
    """Sales on weekends, full-moon days and Fridays the 13th against other days."""
    flags = ["is_weekend", "is_full_moon", "is_cursed_day"]
    # The calendar is bounded by its fixed date range (2,922 days), so it is broadcast.
    cal = F.broadcast(_dim(wh, "dim_date").select("date_key", *flags))
    per_day = facts(wh).groupBy("date_key").agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("transactions"))
    sold = per_day.join(cal, on="date_key", how="inner").groupBy(*flags).agg(
        F.sum("revenue").alias("revenue"), F.sum("transactions").alias("transactions"), F.count(F.lit(1)).alias("sale_days")
    )
    days = _dim(wh, "dim_date").groupBy(*flags).agg(F.count(F.lit(1)).alias("calendar_days"))
    out = sold.join(days, on=flags, how="inner")
    return out.select(
        *flags, F.col("revenue").cast(REVENUE).alias("revenue"), F.col("transactions").cast("bigint").alias("transactions"),
        F.col("sale_days").cast("bigint").alias("sale_days"), "calendar_days",
        olap.exact_average(F.col("revenue"), F.col("calendar_days")).cast(REVENUE).alias("revenue_per_day"),
    ).orderBy(*flags)


def category_move_revenue(wh: Warehouse) -> DataFrame:
    """For products whose category changed: revenue before and after the latest change."""
    moved = _dim(wh, "dim_product").where(F.col("prev_category_name").isNotNull()).select(
        "product_id", "category_name", "prev_category_name", "category_changed_at"
    )
    # Sums per product and day would be nearly as many as the facts, so each fact is dated against the change
    # first and a product has one row of sums.
    changes = moved.select("product_id", F.to_date("category_changed_at").alias("_changed_on"))
    before = key_to_date(F.col("date_key")) < F.col("_changed_on")
    sums = facts(wh).select("product_id", "date_key", "revenue").join(changes, on="product_id", how="inner").groupBy("product_id").agg(
        F.sum(F.when(before, F.col("revenue"))).alias("_before"), F.sum(F.when(~before, F.col("revenue"))).alias("_after")
    )
    zero = F.lit(0).cast(REVENUE)
    out = moved.join(sums, on="product_id", how="left").select(
        *moved.columns,
        F.coalesce("_before", zero).cast(REVENUE).alias("revenue_before"),
        F.coalesce("_after", zero).cast(REVENUE).alias("revenue_after"),
    )
    return out.orderBy("product_id")


def store_ranking(wh: Warehouse) -> DataFrame:
    """Stores ranked by revenue within each year, with their share of the year."""
    per = fact_periods(wh).groupBy("year", "store_id").agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
    per = per.join(_dim(wh, "dim_store").select("store_id", "name"), on="store_id", how="left")
    ranked = olap.rank_within(per, ["year"], "revenue", "store_id")
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return ranked.select(
        "year", "store_id", "name", "revenue", "rnk",
        olap.percent(F.col("revenue"), year_total).cast("decimal(10,2)").alias("share_pct"),
    ).orderBy("year", "rnk", "store_id")


def revenue_by_currency(wh: Warehouse) -> DataFrame:
    """Revenue and lines per year and product currency, unconverted."""
    per = _by_product(wh, ["year"], {"revenue": F.sum("revenue"), "transactions": F.count(F.lit(1))})
    return per.groupBy("year", "currency").agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("transactions").cast("bigint").alias("transactions")
    ).orderBy("year", F.col("currency").asc_nulls_last())


def customer_lifetime_revenue(wh: Warehouse) -> DataFrame:
    """Per customer over all versions: first and last order date, orders, revenue, profit, versions."""
    f = facts(wh)
    out = f.groupBy("customer_id").agg(
        F.min("date_key").alias("_first"), F.max("date_key").alias("_last"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("profit").cast(REVENUE).alias("profit"),
        F.count_distinct("customer_valid_from").alias("versions"),
    )
    return out.select(
        "customer_id", key_to_date(F.col("_first")).alias("first_order_date"), key_to_date(F.col("_last")).alias("last_order_date"),
        "orders", "revenue", "profit", "versions",
    ).orderBy("customer_id")


def store_month_anomalies(wh: Warehouse) -> DataFrame:
    """Per store, months more than two deviations from that store's monthly mean."""
    per = fact_periods(wh).groupBy("store_id", "year", "month_num").agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
    out = olap.zscores(per, "revenue", threshold=2.0, partition=["store_id"])
    return out.select("store_id", "year", "month_num", "revenue", "mean", "std", "z_score", "status").orderBy(
        "store_id", "year", "month_num"
    )


def sales_by_payment_method(wh: Warehouse) -> DataFrame:
    """Revenue, soul equivalent, lines and orders per payment method and its risk level."""
    per = facts(wh).groupBy("method_code").agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("soul_equivalent_usd").cast(REVENUE).alias("soul_equivalent_usd"),
        F.count(F.lit(1)).alias("transactions"), F.count_distinct("order_id").alias("orders"),
    )
    # The payment-method dictionary is a fixed list of seven codes.
    methods = F.broadcast(_dim(wh, "dim_payment_method").select("method_code", "risk_level", "is_soul_based"))
    return per.join(methods, on="method_code", how="inner").select(
        "method_code", "risk_level", "is_soul_based", "revenue", "soul_equivalent_usd", "transactions", "orders"
    ).orderBy("method_code")


def product_margin_ranking(wh: Warehouse) -> DataFrame:
    """Products ranked by profit margin (profit / revenue, in percent) within each category and year,
    so products that sell a lot but earn little stand out."""
    per = _by_product(wh, ["year"], {"revenue": F.sum("revenue"), "profit": F.sum("profit")}).groupBy(
        "year", "category_name", F.col("name").alias("product")
    ).agg(F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("profit").cast(REVENUE).alias("profit"))
    per = per.withColumn("margin_pct", olap.percent(F.col("profit"), F.col("revenue")).cast("decimal(10,2)"))
    ranked = olap.rank_within(per, ["year", "category_name"], "margin_pct", "product")
    return ranked.select(
        "year", "category_name", "product", "revenue", "profit", "margin_pct", "rnk", "dense_rnk", "row_num"
    ).orderBy("year", F.col("category_name").asc_nulls_last(), "row_num")


def store_type_mix(wh: Warehouse) -> DataFrame:
    """Revenue, lines and selling stores per store type and year, with the type's share of the year.

    Facts are summed per store and year first, so the join with the type-1
    store dimension sees one row per store and year.
    """
    per_store = fact_periods(wh).groupBy("year", "store_key").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    typed = per_store.join(_dim(wh, "dim_store").select("store_key", "store_type"), on="store_key", how="inner")
    per_type = typed.groupBy("year", "store_type").agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("stores"),
    )
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return per_type.select(
        "year", "store_type", "revenue", "lines", "stores",
        olap.percent(F.col("revenue"), year_total).cast("decimal(10,2)").alias("share_pct"),
    ).orderBy("year", F.col("store_type").asc_nulls_last())


def customer_version_revenue(wh: Warehouse) -> DataFrame:
    """Orders, lines, revenue and profit per customer version (the soul status and loyalty tier a
    customer held at the time of sale), to compare a customer before and after a change."""
    per_version = facts(wh).groupBy("customer_key").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("profit").cast(REVENUE).alias("profit"),
    )
    versions = _dim(wh, "dim_customer").select(
        "customer_key", "customer_id", "valid_from", "valid_to", "is_current", "soul_status", "loyalty_tier"
    )
    return per_version.join(versions, on="customer_key", how="inner").select(
        "customer_id", "valid_from", "valid_to", "is_current", "soul_status", "loyalty_tier",
        "orders", "lines", "revenue", "profit",
    ).orderBy("customer_id", "valid_from")


REPORTS = {
    "sales_by_year": sales_by_year,
    "rollup_time": rollup_time,
    "rollup_product": rollup_product,
    "cube_sales": cube_sales,
    "grouping_sets_sales": grouping_sets_sales,
    "product_ranking": product_ranking,
    "ytd_revenue": ytd_revenue,
    "period_growth": period_growth,
    "revenue_share": revenue_share,
    "revenue_anomalies": revenue_anomalies,
    "cube_revenue": cube_revenue,
}


def report_suite(wh: Warehouse, out_dir: str) -> DataFrame:
    """Run the eleven reports and write each as its own Parquet table under ``out_dir``."""
    spark = wh.spark
    rows = []
    for name, fn in REPORTS.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        fn(wh).write.mode("errorifexists").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "report string, path string, rows bigint")
