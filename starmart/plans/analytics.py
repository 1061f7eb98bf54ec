"""Analyses over the warehouse: approximate statistics, customer segments,
revenue forecasts and a cancellation-risk model.

All of them run as Spark aggregates or MLlib jobs.  Approximate answers use
HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``), which merge partial results across tasks, so
no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import money
from starmart.functions.dates import key_to_date
from starmart.operators import olap
from starmart.plans import reports
from starmart.plans import warehouse as W
from starmart.schema import LOYALTY_TIERS, PAYMENT_METHODS, SOUL_STATUSES
from starmart.sources.raw import read_source
from starmart.sources.store import Warehouse

# Relative standard deviation asked of the distinct-count sketch (about 16k registers).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_monthly_buyers(wh: Warehouse) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return reports.fact_periods(wh).groupBy("year", "month_num").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("buyers_estimate")
    ).orderBy("year", "month_num")


def approx_line_revenue_quantiles(wh: Warehouse) -> DataFrame:
    """Approximate median, 90th and 99th percentile of fact revenue per current category."""
    products = wh.read("dim_product").select("product_key", "category_name")
    joined = W.facts(wh).select("product_key", "revenue").join(products, on="product_key", how="inner")
    out = joined.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("revenue", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return out.select(
        "category_name", "n",
        *[F.col("q")[i].cast("decimal(14,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_top_products(wh: Warehouse, k: int = 20) -> DataFrame:
    """The ``k`` products sold in the largest quantities, with their units.

    Units are summed per product with a partial aggregate, which is exact and
    as cheap as a sketch here; the top-k is Spark's per-partition top-k merge.
    """
    per = W.facts(wh).groupBy("product_id").agg(F.sum("quantity").cast("double").alias("units_estimate"))
    return per.orderBy(F.col("units_estimate").desc(), F.col("product_id")).limit(k)


# -- customer segments -----------------------------------------------------------

SEGMENT_RULES = [
    # (segment, minimum recency score, maximum recency score, minimum frequency score, maximum frequency score)
    ("champions", 4, 5, 4, 5),
    ("loyal", 3, 5, 3, 5),
    ("new", 4, 5, 1, 2),
    ("at_risk", 1, 2, 3, 5),
    ("hibernating", 1, 2, 1, 2),
]
OTHER_SEGMENT = "needs_attention"


def _quintile_score(value: str, bounds: str, higher_is_better: bool = True):
    """1..5 by where ``value`` falls among the four quintile bounds (an array column)."""
    above = sum((F.col(value) > F.col(bounds)[i]).cast("int") for i in range(4))
    score = above + 1
    return score if higher_is_better else F.lit(6) - score


def customer_segments(wh: Warehouse) -> DataFrame:
    """Recency, frequency and monetary value per customer, scored 1..5 by quintile, and a segment.

    Recency is counted in days from the last order date to the day after the
    latest order date in the facts.  Quintile bounds come from one approximate
    quantile pass over all customers.
    """
    f = W.facts(wh)
    per = f.groupBy("customer_id").agg(
        F.max("date_key").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("revenue").cast("decimal(24,2)").alias("monetary"),
    )
    reference = f.agg(F.date_add(key_to_date(F.max("date_key")), 1).alias("reference_date"))
    rfm = olap.with_totals(per, reference).select(
        "customer_id", "frequency", "monetary",
        F.datediff("reference_date", key_to_date(F.col("_last"))).alias("recency_days"),
    )
    probs = [0.2, 0.4, 0.6, 0.8]
    bounds = rfm.agg(
        F.percentile_approx("recency_days", probs, QUANTILE_ACCURACY).alias("_rb"),
        F.percentile_approx("frequency", probs, QUANTILE_ACCURACY).alias("_fb"),
        F.percentile_approx(F.col("monetary").cast("double"), probs, QUANTILE_ACCURACY).alias("_mb"),
    )
    scored = olap.with_totals(rfm, bounds).withColumns(
        {
            "r_score": _quintile_score("recency_days", "_rb", higher_is_better=False),
            "f_score": _quintile_score("frequency", "_fb"),
            "m_score": _quintile_score("monetary", "_mb"),
        }
    )
    segment = None
    for name, r_lo, r_hi, f_lo, f_hi in SEGMENT_RULES:
        cond = F.col("r_score").between(r_lo, r_hi) & F.col("f_score").between(f_lo, f_hi)
        segment = F.when(cond, F.lit(name)) if segment is None else segment.when(cond, F.lit(name))
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        F.col("r_score").cast("int").alias("r_score"), F.col("f_score").cast("int").alias("f_score"),
        F.col("m_score").cast("int").alias("m_score"), segment.otherwise(F.lit(OTHER_SEGMENT)).alias("segment"),
    )


# -- revenue forecast ------------------------------------------------------------

def forecast_series(history: DataFrame, group: str, horizon: int = 12) -> DataFrame:
    """Forecast ``horizon`` months per group from (group, year, month_num, revenue) history.

    Model: revenue = level of the calendar month + slope * month index, fitted
    per group by least squares.  The slope is estimated within calendar
    months (each month's values against its own mean), so seasonality does
    not bend the trend; a month never seen takes the group's overall level.
    Everything is computed from sums per (group, month), so each group is a
    handful of aggregate rows whatever the history length.  Forecast months
    follow the last month of history across all groups.
    """
    h = history.select(
        group, "month_num", (F.col("year") * 12 + F.col("month_num") - 1).cast("double").alias("t"),
        F.col("revenue").cast("double").alias("y"),
    )
    per_month = h.groupBy(group, "month_num").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"),
    )
    per_month = per_month.withColumns(
        {
            "wtt": F.col("stt") - F.col("st") * F.col("st") / F.col("n"),
            "wty": F.col("sty") - F.col("st") * F.col("sy") / F.col("n"),
        }
    )
    fit = per_month.groupBy(group).agg(
        F.sum("wtt").alias("wtt"), F.sum("wty").alias("wty"), F.sum("n").alias("n"), F.sum("st").alias("st"),
        F.sum("sy").alias("sy"), F.sum("stt").alias("stt"), F.sum("sty").alias("sty"),
    )
    overall = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = (
        F.when(F.col("wtt") > 1e-9, F.col("wty") / F.col("wtt"))
        .when(overall != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / overall)
        .otherwise(F.lit(0.0))
    )
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    levels = per_month.join(fit.select(group, "slope"), on=group, how="inner").select(
        group, "month_num", (F.col("sy") / F.col("n") - F.col("slope") * F.col("st") / F.col("n")).alias("level")
    )
    last_t = h.agg(F.max("t").alias("last_t"))
    ahead = olap.with_totals(fit.select(group, "slope", "intercept"), last_t).select(
        group, "slope", "intercept",
        F.explode(F.sequence((F.col("last_t") + 1).cast("bigint"), (F.col("last_t") + horizon).cast("bigint"))).alias("_m"),
    ).withColumns({"t": F.col("_m").cast("double"), "year": (F.col("_m") / 12).cast("int"), "month_num": (F.col("_m") % 12 + 1).cast("int")})
    out = ahead.join(levels, on=[group, "month_num"], how="left").withColumns(
        {
            "trend": F.col("intercept") + F.col("slope") * F.col("t"),
            "forecast": F.coalesce(F.col("level"), F.col("intercept")) + F.col("slope") * F.col("t"),
        }
    )
    return out.select(
        group, "year", "month_num",
        F.round(F.col("trend"), 2).alias("trend"),
        F.round(F.col("forecast") - F.col("trend"), 2).alias("seasonal"),
        F.round(F.col("forecast"), 2).alias("forecast"),
    )


def monthly_revenue_forecast(wh: Warehouse, horizon: int = 12) -> DataFrame:
    """Revenue forecast for the next ``horizon`` months per current product category."""
    per = reports.fact_periods(wh).groupBy("product_key", "year", "month_num").agg(F.sum("revenue").alias("revenue"))
    history = per.join(wh.read("dim_product").select("product_key", "category_name"), on="product_key", how="inner").groupBy(
        "category_name", "year", "month_num"
    ).agg(F.sum("revenue").alias("revenue"))
    return forecast_series(history, "category_name", horizon).orderBy("category_name", "year", "month_num")


# -- cancellation risk -------------------------------------------------------------

CLOSED_STATUSES = ["completed", "returned", "cancelled"]
OPEN_STATUSES = ["pending", "cursed_pending"]
RISK_FEATURES = [
    "lines", "order_value", "payments", "usable_payments", "customer_cancel_rate", "customer_orders",
    "store_cancel_rate", "weekday", "month", "is_banned", "tier_index", "soul_index",
]


def past_outcomes(orders: DataFrame, key: str, prefix: str) -> DataFrame:
    """Per ``key`` and day on which it placed or ended orders: what was known of its orders before that day.

    Counts the orders placed earlier, and those of them whose outcome had come
    in by then (an order's outcome counts from its last update).  Orders are
    summed per day first, so a busy store costs a row per day, not per order.
    """
    placed = F.struct(F.col("order_date").alias("day"), F.lit(1).alias("orders"), F.lit(0).alias("closed"), F.lit(0).alias("cancelled"))
    ended = F.struct(
        F.greatest("order_date", F.to_date("updated_at")).alias("day"),
        F.lit(0).alias("orders"),
        F.col("label").isNotNull().cast("int").alias("closed"),
        F.coalesce("label", F.lit(0)).alias("cancelled"),
    )
    counts = ["orders", "closed", "cancelled"]
    daily = orders.select(key, F.inline(F.array(placed, ended))).groupBy(key, "day").agg(*[F.sum(c).alias(c) for c in counts])
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        key, F.col("day").alias("order_date"), *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{prefix}_{c}") for c in counts]
    )


def customer_states(customers: DataFrame) -> DataFrame:
    """Ban, tier and soul status of each customer with the time they held; the first state also covers earlier times."""
    w = Window.partitionBy("customer_id").orderBy("extracted_at")
    return customers.dropDuplicates(["customer_id", "extracted_at"]).select(
        F.col("customer_id").alias("state_customer"), "is_banned", "loyalty_tier", "soul_status",
        F.when(F.lag("extracted_at").over(w).isNotNull(), F.col("extracted_at")).alias("state_from"),
        F.lead("extracted_at").over(w).alias("state_to"),
    )


def order_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order (latest header) with its features and ``label`` (1 = ended cancelled).

    Cancellation rates of the customer and the store come from outcomes known
    before the order's date, and the customer's state is the one held then, so
    nothing that happened later, the order's own outcome included, is a feature.
    """
    orders = W.current_orders(read_source(spark, source_dir, "order_headers")).where(F.col("order_date").isNotNull())
    lines = read_source(spark, source_dir, "order_lines").dropDuplicates(["item_id"])
    line_stats = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(money.line_revenue(F.col("quantity"), F.col("unit_price"), F.col("discount_pct"))), F.lit(0)).cast("double").alias("order_value"),
    )
    pays = read_source(spark, source_dir, "payments").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(F.col("method").isin(PAYMENT_METHODS)).alias("usable_payments")
    )
    closed = F.col("status").isin(CLOSED_STATUSES)
    label = (F.col("status") == "cancelled").cast("int")
    base = orders.withColumn("label", F.when(closed, label))
    by_customer = past_outcomes(base, "customer_id", "customer")
    by_store = past_outcomes(base, "store_id", "store")
    states = customer_states(read_source(spark, source_dir, "customers"))
    ordered_at = F.col("order_date").cast("timestamp_ntz")
    held = (
        (F.col("customer_id") == F.col("state_customer"))
        & (F.col("state_from").isNull() | (ordered_at >= F.col("state_from")))
        & (F.col("state_to").isNull() | (ordered_at < F.col("state_to")))
    )

    def rate(prefix: str) -> Column:
        closed_before = F.col(f"{prefix}_closed")
        return F.when(closed_before > 0, F.col(f"{prefix}_cancelled") / closed_before).otherwise(F.lit(0.0))

    tier_index = F.coalesce(F.array_position(F.array(*[F.lit(t) for t in LOYALTY_TIERS]), F.col("loyalty_tier")), F.lit(0))
    soul_index = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in SOUL_STATUSES]), F.col("soul_status")), F.lit(0))
    return (
        base.join(line_stats, on="order_id", how="left")
        .join(pays, on="order_id", how="left")
        .join(by_customer, on=["customer_id", "order_date"], how="left")
        .join(by_store, on=["store_id", "order_date"], how="left")
        .join(states, held, "left")
        .select(
            "order_id", "customer_id", "store_id", "order_date", "status", "label",
            F.coalesce(F.col("lines"), F.lit(0)).cast("double").alias("lines"),
            F.coalesce(F.col("order_value"), F.lit(0.0)).alias("order_value"),
            F.coalesce(F.col("payments"), F.lit(0)).cast("double").alias("payments"),
            F.coalesce(F.col("usable_payments"), F.lit(0)).cast("double").alias("usable_payments"),
            rate("customer").alias("customer_cancel_rate"),
            F.coalesce("customer_orders", F.lit(0)).cast("double").alias("customer_orders"),
            rate("store").alias("store_cancel_rate"),
            F.dayofweek("order_date").cast("double").alias("weekday"),
            F.month("order_date").cast("double").alias("month"),
            F.coalesce(F.col("is_banned"), F.lit(0)).cast("double").alias("is_banned"),
            tier_index.cast("double").alias("tier_index"),
            soul_index.cast("double").alias("soul_index"),
        )
    )


def fit_cancellation_model(training: DataFrame, features: list[str] = RISK_FEATURES):
    """A scaled logistic regression over ``features``, fitted with MLlib on labelled rows."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    stages = [
        VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(training)


def cancel_probability(model, rows: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(rows)
    return scored.withColumn("cancel_probability", vector_to_array("probability")[1]).drop("_raw", "features", "rawPrediction", "probability", "prediction")


def cancellation_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn from closed orders how likely an order ends cancelled, and score every open order."""
    feats = order_features(spark, source_dir).cache()
    training = feats.where(F.col("label").isNotNull())
    model = fit_cancellation_model(training)
    open_orders = feats.where(F.col("status").isin(OPEN_STATUSES))
    scored = cancel_probability(model, open_orders)
    return scored.select(
        "order_id", "customer_id", "store_id", "order_date", "status", F.round("cancel_probability", 6).alias("cancel_probability")
    )
