"""Approximate statistics against exact ones, and the forecast and risk model on made-up data."""

import pytest
from pyspark.sql import functions as F

from starmart.plans import analytics, reports
from starmart.plans.warehouse import facts, shared_warehouse


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return shared_warehouse(spark, f"{data_dir}/sf0.01")


def test_buyers_estimate_within_five_percent(wh):
    exact = reports.fact_periods(wh).groupBy("year", "month_num").agg(F.count_distinct("customer_id").alias("exact"))
    joined = analytics.approx_monthly_buyers(wh).join(exact, ["year", "month_num"]).collect()
    assert joined and all(abs(r.buyers_estimate - r.exact) <= 0.05 * r.exact for r in joined)


def test_quantiles_respect_rank_error(wh):
    got = {r.category_name: r for r in analytics.approx_line_revenue_quantiles(wh).collect()}
    products = wh.read("dim_product").select("product_key", "category_name")
    values = {}
    for r in facts(wh).join(products, "product_key").select("category_name", "revenue").collect():
        values.setdefault(r.category_name, []).append(r.revenue)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[cat]
        assert row.n == n
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(r / n - q) <= 0.01 + 1 / n for r in ranks), (cat, q)


def test_top_products_are_the_largest(wh):
    per = {r.product_id: float(r.u) for r in facts(wh).groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    top = analytics.approx_top_products(wh).collect()
    assert len(top) == min(20, len(per))
    total = sum(per.values())
    twentieth = sorted(per.values(), reverse=True)[len(top) - 1]
    returned = {r.product_id for r in top}
    for r in top:
        assert abs(r.units_estimate - per[r.product_id]) <= 0.005 * total
        assert per[r.product_id] >= twentieth - 0.01 * total
    assert all(p in returned for p, u in per.items() if u > twentieth + 0.01 * total)


def test_segments_cover_every_buyer(wh):
    seg = analytics.customer_segments(wh)
    assert seg.count() == facts(wh).select("customer_id").distinct().count()
    scores = seg.agg(F.min("r_score"), F.max("r_score"), F.min("f_score"), F.max("m_score")).first()
    assert 1 <= scores[0] and scores[1] <= 5 and scores[2] >= 1 and scores[3] <= 5


def test_forecast_recovers_trend_and_season(spark):
    # A made-up series: revenue = 1000 + 10 * t + 50 * (month is December), per group.
    rows = []
    for g, base in [("a", 1000.0), ("b", 2000.0)]:
        for year in range(2019, 2024):
            for month in range(1, 13):
                t = year * 12 + month - 1
                rows.append((g, year, month, base + 10 * (t - 24228) + (50.0 if month == 12 else 0.0)))
    history = spark.createDataFrame(rows, "g string, year int, month_num int, revenue double")
    out = {(r.g, r.year, r.month_num): r.forecast for r in analytics.forecast_series(history, "g", 12).collect()}
    assert len(out) == 24
    t = 2024 * 12 + 12 - 1
    expected = 1000 + 10 * (t - 24228) + 50
    assert abs(out[("a", 2024, 12)] - expected) < 1.0
    t = 2024 * 12
    assert abs(out[("b", 2024, 1)] - (2000 + 10 * (t - 24228))) < 1.0


def test_risk_model_learns_held_out_signal(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    # Made-up orders: unpaid orders usually end cancelled, paid ones rarely do.
    rows = []
    for i in range(4000):
        unpaid = i % 4 == 0
        label = 1 if (unpaid and i % 10 != 0) or (not unpaid and i % 13 == 0) else 0
        rows.append((i, label, float(i % 7), 0.0 if unpaid else 1.0, float(i % 5)))
    df = spark.createDataFrame(rows, "order_id long, label int, lines double, usable_payments double, weekday double")
    train, test = df.randomSplit([0.7, 0.3], seed=7)
    model = analytics.fit_cancellation_model(train, ["lines", "usable_payments", "weekday"])
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.8


def test_past_outcomes_hold_only_what_was_known_before(spark):
    # Made-up orders of one store: day placed, last update, 1 = cancelled, 0 = sold, NULL = still open.
    rows = [
        (1, "2024-01-01", "2024-01-01 09:00:00", 1),
        (1, "2024-01-02", "2024-01-05 09:00:00", 1),
        (1, "2024-01-03", "2024-01-03 09:00:00", 0),
        (1, "2024-01-03", "2024-01-03 10:00:00", None),
        (1, "2024-01-06", "2024-01-06 09:00:00", 0),
    ]
    orders = spark.createDataFrame(rows, "store_id long, order_date string, updated_at string, label int").withColumns(
        {"order_date": F.to_date("order_date"), "updated_at": F.col("updated_at").cast("timestamp_ntz")}
    )
    got = {str(r.order_date): (r.s_orders, r.s_closed, r.s_cancelled) for r in analytics.past_outcomes(orders, "store_id", "s").collect()}
    assert got["2024-01-01"] == (0, 0, 0)
    assert got["2024-01-02"] == (1, 1, 1)
    assert got["2024-01-03"] == (2, 1, 1)  # the second order was cancelled only on the 5th
    assert got["2024-01-06"] == (4, 3, 2)


def test_risk_model_on_later_orders(spark, data_dir):
    """Fitted on older orders, the model predicts newer ones no worse than their constant past rate would."""
    folder = f"{data_dir}/sf0.01"
    features = analytics.order_features(spark, folder).cache()
    headers = spark.read.parquet(f"{folder}/order_headers.parquet").where("order_date IS NOT NULL")
    assert features.count() == headers.select("order_id").distinct().count()
    closed = features.where("label IS NOT NULL")
    older, newer = closed.where("order_date < '2024-01-01'"), closed.where("order_date >= '2024-01-01'")
    constant = older.agg(F.avg("label")).first()[0]
    scored = analytics.cancel_probability(analytics.fit_cancellation_model(older), newer)

    def loss(p):
        return F.avg(-F.when(F.col("label") == 1, F.log(p)).otherwise(F.log(1 - p)))

    model_loss, constant_loss = scored.agg(loss(F.col("cancel_probability")), loss(F.lit(constant))).first()
    print(f"log loss on later orders: model {model_loss:.4f}, constant {constant_loss:.4f}")
    assert model_loss <= constant_loss + 0.01


def test_estimated_profile_against_exact(spark, data_dir):
    from starmart.plans import checks

    folder = f"{data_dir}/odd"
    approx = {(r.table_name, r.column_name): r for r in checks.approx_table_profile(spark, folder).collect()}
    exact = {(r.table_name, r.column_name): r for r in checks.table_profile(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (a.row_count, a.null_count, a.min_value, a.max_value) == (e.row_count, e.null_count, e.min_value, e.max_value)
        if e.distinct_count <= 100:
            assert a.distinct_estimate == e.distinct_count, k
        else:
            assert abs(a.distinct_estimate - e.distinct_count) <= 0.05 * e.distinct_count, k


def test_profile_text_formats(spark, data_dir):
    from starmart.plans import checks

    rows = {(r.table_name, r.column_name): r for r in checks.table_profile(spark, f"{data_dir}/sf0.01").collect()}
    price = rows[("order_lines", "unit_price")]
    assert price.min_value.count(".") == 1 and len(price.min_value.split(".")[1]) == 2
    when = rows[("order_lines", "loaded_at")].min_value
    assert len(when) >= 19 and when[10] == " " and not when.endswith("0") or len(when) == 19
    assert len(rows[("order_headers", "order_date")].max_value) == 10
