"""Reference SQL (DuckDB dialect) for the sales facts and the reports over them.

These queries restate, in plain SQL over the seven raw tables registered as
views under their own names, what the warehouse jobs compute: the type-2
customer history as a recursive walk over each customer's extracts, the other
dimensions as latest-row picks, then the facts and the reports.  The tests
run them in DuckDB and compare with the Spark jobs.  Money stays in decimals
(widened before multiplying) and averages use integer cents, so the results
are exact.
"""

PAYMENT_CODES = "'soul_transfer', 'golden_coins', 'karma_points', 'blood_oath', 'blik', 'dark_card', 'wish_token'"

# Months between a timestamp ``at`` and a date ``born``: whole months when the days of month match
# or both are month ends, else the day and time difference over 31 days.
MONTHS_BETWEEN = """(CASE WHEN day({at}) = day({born})
           OR (day({at}) = day(last_day(CAST({at} AS DATE))) AND day({born}) = day(last_day({born})))
      THEN CAST((year({at}) - year({born})) * 12 + month({at}) - month({born}) AS DOUBLE)
      ELSE (year({at}) - year({born})) * 12 + month({at}) - month({born})
           + CAST((day({at}) - day({born})) * 86400 + (epoch(CAST({at} AS TIMESTAMP)) - epoch(date_trunc('day', CAST({at} AS TIMESTAMP))))
                  AS DOUBLE) / 2678400.0 END)"""

AGE_YEARS = "(" + MONTHS_BETWEEN + " / 12.0)"

AGE_GROUP = """(CASE WHEN {born} IS NULL THEN 'Nieznany'
      WHEN """ + AGE_YEARS + """ < 26 THEN '18-25'
      WHEN """ + AGE_YEARS + """ < 36 THEN '26-35'
      WHEN """ + AGE_YEARS + """ < 51 THEN '36-50'
      WHEN """ + AGE_YEARS + """ < 66 THEN '51-65'
      ELSE '66+' END)"""

# Common table expressions: dimensions and facts loaded from empty over every row.
SALES_FACTS_CTES = f"""
lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at) = 1
),
orders AS (
    SELECT * FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
usable_payments AS (
    SELECT payment_id, order_id, method FROM payments WHERE method IN ({PAYMENT_CODES})
),
store_dim AS (
    SELECT * FROM stores WHERE is_open = 1
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY extracted_at DESC) = 1
),
product_dim AS (
    SELECT p.product_id, p.name, p.currency, c.name AS category_name
    FROM products p JOIN categories c ON p.category_id = c.category_id
    QUALIFY row_number() OVER (PARTITION BY p.product_id ORDER BY p.extracted_at DESC) = 1
),
product_cost AS (
    SELECT product_id, unit_cost FROM products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY extracted_at DESC) = 1
),
customer_rows AS (
    SELECT customer_id, extracted_at AS t, soul_status AS ss, loyalty_tier AS lt, first_name, last_name, email, city, region,
           how_found_us, birth_date,
           row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at) AS rn
    FROM (SELECT DISTINCT * FROM customers
          WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL AND is_banned = 0)
),
customer_walk AS (
    SELECT customer_id, rn, t, COALESCE(ss, 'intact') AS cur_ss, COALESCE(lt, 'cursed_newcomer') AS cur_lt, TRUE AS opens,
           first_name, last_name, email, city, region, COALESCE(how_found_us, 'forbidden_grimoire') AS how_found_us,
           birth_date, t AS opened_at
    FROM customer_rows WHERE rn = 1
    UNION ALL
    SELECT n.customer_id, n.rn, n.t,
           CASE WHEN (n.ss IS NOT NULL AND n.ss <> w.cur_ss) OR (n.lt IS NOT NULL AND n.lt <> w.cur_lt)
                THEN COALESCE(n.ss, 'intact') ELSE w.cur_ss END,
           CASE WHEN (n.ss IS NOT NULL AND n.ss <> w.cur_ss) OR (n.lt IS NOT NULL AND n.lt <> w.cur_lt)
                THEN COALESCE(n.lt, 'cursed_newcomer') ELSE w.cur_lt END,
           (n.ss IS NOT NULL AND n.ss <> w.cur_ss) OR (n.lt IS NOT NULL AND n.lt <> w.cur_lt),
           CASE WHEN (n.ss IS NOT NULL AND n.ss <> w.cur_ss) OR (n.lt IS NOT NULL AND n.lt <> w.cur_lt)
                THEN n.first_name ELSE w.first_name END,
           CASE WHEN (n.ss IS NOT NULL AND n.ss <> w.cur_ss) OR (n.lt IS NOT NULL AND n.lt <> w.cur_lt)
                THEN n.last_name ELSE w.last_name END,
           CASE WHEN (n.ss IS NOT NULL AND n.ss <> w.cur_ss) OR (n.lt IS NOT NULL AND n.lt <> w.cur_lt)
                THEN n.email ELSE w.email END,
           CASE WHEN (n.ss IS NOT NULL AND n.ss <> w.cur_ss) OR (n.lt IS NOT NULL AND n.lt <> w.cur_lt)
                THEN n.city ELSE w.city END,
           CASE WHEN (n.ss IS NOT NULL AND n.ss <> w.cur_ss) OR (n.lt IS NOT NULL AND n.lt <> w.cur_lt)
                THEN n.region ELSE w.region END,
           CASE WHEN (n.ss IS NOT NULL AND n.ss <> w.cur_ss) OR (n.lt IS NOT NULL AND n.lt <> w.cur_lt)
                THEN COALESCE(n.how_found_us, 'forbidden_grimoire') ELSE w.how_found_us END,
           CASE WHEN (n.ss IS NOT NULL AND n.ss <> w.cur_ss) OR (n.lt IS NOT NULL AND n.lt <> w.cur_lt)
                THEN n.birth_date ELSE w.birth_date END,
           CASE WHEN (n.ss IS NOT NULL AND n.ss <> w.cur_ss) OR (n.lt IS NOT NULL AND n.lt <> w.cur_lt)
                THEN n.t ELSE w.opened_at END
    FROM customer_walk w JOIN customer_rows n ON n.customer_id = w.customer_id AND n.rn = w.rn + 1
),
customer_versions AS (
    SELECT customer_id,
           CASE WHEN rn = 1 THEN TIMESTAMP '1900-01-01 00:00:00' ELSE t END AS valid_from,
           COALESCE(lead(t) OVER (PARTITION BY customer_id ORDER BY rn) - INTERVAL 1 DAY,
                    TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
           CASE WHEN lead(t) OVER (PARTITION BY customer_id ORDER BY rn) IS NULL THEN 1 ELSE 0 END AS is_current,
           cur_ss AS soul_status, cur_lt AS loyalty_tier, first_name, last_name, email, city, region, how_found_us,
           {AGE_GROUP.format(at="t", born="birth_date")} AS age_group
    FROM customer_walk WHERE opens
),
candidates AS (
    SELECT l.item_id, p.payment_id, o.order_id,
           CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS date_key,
           o.customer_id, v.valid_from AS customer_valid_from, l.product_id, o.store_id, p.method AS method_code,
           l.quantity, l.unit_price,
           COALESCE(l.discount_pct, 0) AS discount_pct,
           COALESCE(l.soul_fraction, 0) AS soul_fraction,
           CAST(l.quantity AS DECIMAL(38, 3)) * l.unit_price * (100 - COALESCE(l.discount_pct, 0)) * 0.01 AS gross_revenue,
           CAST(l.quantity AS DECIMAL(38, 3)) * c.unit_cost AS gross_cost
    FROM lines l
    JOIN orders o ON l.order_id = o.order_id
    JOIN usable_payments p ON p.order_id = o.order_id
    JOIN product_dim pd ON pd.product_id = l.product_id
    JOIN product_cost c ON c.product_id = l.product_id
    JOIN store_dim s ON s.store_id = o.store_id
    JOIN customer_versions v ON v.customer_id = o.customer_id
         AND CAST(o.order_date AS TIMESTAMP) BETWEEN v.valid_from AND v.valid_to
    WHERE o.status IS NOT NULL AND o.status <> 'cancelled'
),
facts AS (
    SELECT item_id, payment_id, order_id, date_key, customer_id, customer_valid_from, product_id, store_id, method_code,
           quantity, unit_price, CAST(discount_pct AS DECIMAL(5, 2)) AS discount_pct,
           CAST(soul_fraction AS DECIMAL(5, 4)) AS soul_fraction,
           CAST(round(gross_revenue, 2) AS DECIMAL(14, 2)) AS revenue,
           CAST(round(gross_cost, 2) AS DECIMAL(14, 2)) AS cost,
           CAST(round(gross_revenue - gross_cost, 2) AS DECIMAL(14, 2)) AS profit,
           CAST(round(CAST(soul_fraction AS DECIMAL(38, 4)) * 666000, 2) AS DECIMAL(14, 2)) AS soul_equivalent_usd
    FROM candidates
    WHERE gross_revenue IS NOT NULL AND gross_cost IS NOT NULL
      AND quantity > 0 AND discount_pct BETWEEN 0 AND 100
      AND date_key BETWEEN 20180101 AND 20251231
),
fact_periods AS (
    SELECT *, CAST(date_key // 10000 AS INTEGER) AS year, CAST(date_key // 100 % 100 AS INTEGER) AS month_num,
           CAST((date_key // 100 % 100 + 2) // 3 AS INTEGER) AS quarter
    FROM facts
)"""


def _with(body: str) -> str:
    return f"WITH RECURSIVE {SALES_FACTS_CTES}\n{body}"


# Every fact without its surrogate key (keys are arbitrary by design).
SALES_FACTS = _with(
    "SELECT item_id, payment_id, order_id, date_key, customer_id, customer_valid_from, product_id, store_id, "
    "method_code, quantity, unit_price, discount_pct, soul_fraction, revenue, cost, profit, soul_equivalent_usd FROM facts"
)

# Half-away-from-zero division of a cents total, back to money.
_AVG_CENTS = """CAST(
        sign(CAST(revenue * 100 AS HUGEINT)) * ((abs(CAST(revenue * 100 AS HUGEINT)) * 2 + transactions) // (2 * transactions))
    AS DECIMAL(36, 0)) * CAST(0.01 AS DECIMAL(2, 2))"""

SALES_BY_YEAR = _with(f"""
SELECT year, transactions, units, revenue, profit, CAST({_AVG_CENTS} AS DECIMAL(24, 2)) AS avg_line_revenue
FROM (
    SELECT year, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(quantity) AS DECIMAL(22, 3)) AS units,
           CAST(sum(revenue) AS DECIMAL(24, 2)) AS revenue, CAST(sum(profit) AS DECIMAL(24, 2)) AS profit
    FROM fact_periods GROUP BY year
)
ORDER BY year""")

ROLLUP_TIME = _with("""
SELECT year, quarter, month_num, CAST(sum(revenue) AS DECIMAL(24, 2)) AS revenue, CAST(sum(profit) AS DECIMAL(24, 2)) AS profit
FROM fact_periods
GROUP BY ROLLUP (year, quarter, month_num)
ORDER BY year NULLS LAST, quarter NULLS LAST, month_num NULLS LAST""")


def _round_div(num: str, den: str) -> str:
    """SQL for num / den rounded half away from zero to an integer (HUGEINT arguments)."""
    return f"(sign({num}) * sign({den}) * ((abs({num}) * 2 + abs({den})) // (2 * abs({den}))))"


def _percent(part: str, whole: str) -> str:
    """SQL for part / whole * 100 rounded to 2 places, NULL when whole is 0, exact via cents."""
    num = f"(CAST({part} * 100 AS HUGEINT) * 10000)"
    den = f"CAST({whole} * 100 AS HUGEINT)"
    return f"CASE WHEN {den} = 0 THEN NULL ELSE CAST({_round_div(num, den)} AS DECIMAL(36, 0)) * CAST(0.01 AS DECIMAL(2, 2)) END"


def _with_monthly(body: str) -> str:
    """A query over ``monthly``: revenue per (year, month_num) with facts."""
    monthly = (
        ",\nmonthly AS (\n    SELECT year, month_num, CAST(sum(revenue) AS DECIMAL(24, 2)) AS revenue\n"
        "    FROM fact_periods GROUP BY year, month_num\n)"
    )
    return f"WITH RECURSIVE {SALES_FACTS_CTES}{monthly}\n{body}"


YTD_REVENUE = _with_monthly("""
SELECT year, month_num, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year ORDER BY month_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(34, 2)) AS ytd
FROM monthly ORDER BY year, month_num""")

_GROWTH_NUM = "(CAST((revenue - previous) * 100 AS HUGEINT) * 10000)"
_GROWTH_DEN = "CAST(previous * 100 AS HUGEINT)"

PERIOD_GROWTH = _with_monthly(f"""
SELECT year, month_num, revenue, previous,
       CAST(CASE WHEN previous IS NULL OR previous = 0 THEN NULL
                 ELSE CAST({_round_div(_GROWTH_NUM, _GROWTH_DEN)} AS DECIMAL(36, 0)) * CAST(0.01 AS DECIMAL(2, 2)) END
            AS DECIMAL(20, 2)) AS mom_pct
FROM (SELECT year, month_num, revenue, lag(revenue) OVER (ORDER BY year, month_num) AS previous FROM monthly)
ORDER BY year, month_num""")

_YEAR_CATEGORY_LOCATION = """
FROM fact_periods f
JOIN product_dim p ON p.product_id = f.product_id
JOIN store_dim s ON s.store_id = f.store_id"""

CUBE_REVENUE = _with(f"""
SELECT f.year, p.category_name, s.dimension, CAST(sum(f.revenue) AS DECIMAL(24, 2)) AS revenue
{_YEAR_CATEGORY_LOCATION}
GROUP BY CUBE (f.year, p.category_name, s.dimension)""")

CUBE_SALES = _with(f"""
SELECT f.year, p.category_name, s.dimension, CAST(sum(f.revenue) AS DECIMAL(24, 2)) AS revenue,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(grouping(f.year) AS INTEGER) AS g_year, CAST(grouping(p.category_name) AS INTEGER) AS g_category,
       CAST(grouping(s.dimension) AS INTEGER) AS g_dimension
{_YEAR_CATEGORY_LOCATION}
GROUP BY CUBE (f.year, p.category_name, s.dimension)
ORDER BY f.year NULLS LAST, p.category_name NULLS LAST""")

GROUPING_SETS_SALES = _with("""
SELECT f.year, f.quarter, p.category_name, v.loyalty_tier, CAST(sum(f.revenue) AS DECIMAL(24, 2)) AS revenue
FROM fact_periods f
JOIN product_dim p ON p.product_id = f.product_id
JOIN customer_versions v ON v.customer_id = f.customer_id AND v.valid_from = f.customer_valid_from
GROUP BY GROUPING SETS ((f.year, f.quarter), (p.category_name), (v.loyalty_tier), ())
ORDER BY f.year NULLS LAST, f.quarter NULLS LAST""")

PRODUCT_RANKING = _with("""
SELECT year, product, revenue,
       CAST(rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS INTEGER) AS rnk,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS INTEGER) AS dense_rnk,
       CAST(row_number() OVER (PARTITION BY year ORDER BY revenue DESC, product) AS INTEGER) AS row_num
FROM (
    SELECT f.year, p.name AS product, CAST(sum(f.revenue) AS DECIMAL(24, 2)) AS revenue
    FROM fact_periods f JOIN product_dim p ON p.product_id = f.product_id
    GROUP BY f.year, p.name
)
ORDER BY year, rnk, row_num""")

REVENUE_SHARE = _with(f"""
SELECT category_name, product, revenue,
       CAST({_percent("revenue", "grand")} AS DECIMAL(10, 2)) AS global_pct,
       CAST({_percent("revenue", "category_total")} AS DECIMAL(10, 2)) AS category_pct
FROM (
    SELECT category_name, product, revenue,
           sum(revenue) OVER () AS grand, sum(revenue) OVER (PARTITION BY category_name) AS category_total
    FROM (
        SELECT p.category_name, p.name AS product, CAST(sum(f.revenue) AS DECIMAL(24, 2)) AS revenue
        FROM facts f JOIN product_dim p ON p.product_id = f.product_id
        GROUP BY p.category_name, p.name
    )
)
ORDER BY category_name NULLS LAST, revenue DESC""")

ROLLUP_PRODUCT = _with("""
SELECT p.category_name, p.name AS product, CAST(sum(f.revenue) AS DECIMAL(24, 2)) AS revenue,
       CAST(sum(f.quantity) AS DECIMAL(22, 3)) AS units
FROM facts f JOIN product_dim p ON p.product_id = f.product_id
GROUP BY ROLLUP (p.category_name, p.name)
ORDER BY p.category_name NULLS LAST, revenue DESC""")

REVENUE_ANOMALIES = _with_monthly("""
SELECT year, month_num, revenue, round(mean, 2) AS mean, round(std, 2) AS std,
       round(CASE WHEN std = 0 THEN NULL ELSE abs(revenue - mean) / std END, 2) AS z_score,
       CASE WHEN abs(revenue - mean) > 2 * std THEN 'ANOMALIA!' ELSE 'OK' END AS status
FROM (
    SELECT year, month_num, revenue,
           avg(CAST(revenue AS DOUBLE)) OVER () AS mean,
           coalesce(stddev_samp(CAST(revenue AS DOUBLE)) OVER (), 0) AS std
    FROM monthly
)
ORDER BY z_score DESC NULLS LAST, year, month_num""")

# The payment method dictionary as (code, risk level, soul-based flag).
_METHODS = """methods(method_code, risk_level, is_soul_based) AS (VALUES
    ('soul_transfer', 'eternal', 1), ('golden_coins', 'medium', 0), ('karma_points', 'high', 0),
    ('blood_oath', 'eternal', 1), ('blik', 'low', 0), ('dark_card', 'high', 0), ('wish_token', 'eternal', 0)
)"""

SALES_BY_PAYMENT_METHOD = f"WITH RECURSIVE {SALES_FACTS_CTES},\n{_METHODS}\n" + """
SELECT f.method_code, m.risk_level, CAST(m.is_soul_based AS INTEGER) AS is_soul_based,
       CAST(sum(f.revenue) AS DECIMAL(24, 2)) AS revenue, CAST(sum(f.soul_equivalent_usd) AS DECIMAL(24, 2)) AS soul_equivalent_usd,
       CAST(count(*) AS BIGINT) AS transactions, CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders
FROM facts f JOIN methods m ON m.method_code = f.method_code
GROUP BY f.method_code, m.risk_level, m.is_soul_based
ORDER BY f.method_code"""

REVENUE_BY_CURRENCY = _with("""
SELECT f.year, p.currency, CAST(sum(f.revenue) AS DECIMAL(24, 2)) AS revenue, CAST(count(*) AS BIGINT) AS transactions
FROM fact_periods f JOIN product_dim p ON p.product_id = f.product_id
GROUP BY f.year, p.currency
ORDER BY f.year, p.currency NULLS LAST""")

STORE_RANKING = _with(f"""
SELECT year, store_id, name, revenue,
       CAST(rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS INTEGER) AS rnk,
       CAST({_percent("revenue", "year_total")} AS DECIMAL(10, 2)) AS share_pct
FROM (
    SELECT f.year, f.store_id, s.name, CAST(sum(f.revenue) AS DECIMAL(24, 2)) AS revenue,
           sum(sum(f.revenue)) OVER (PARTITION BY f.year) AS year_total
    FROM fact_periods f LEFT JOIN store_dim s ON s.store_id = f.store_id
    GROUP BY f.year, f.store_id, s.name
)
ORDER BY year, rnk, store_id""")

PRODUCT_MARGIN_RANKING = _with(f"""
SELECT year, category_name, product, revenue, profit, margin_pct,
       CAST(rank() OVER (PARTITION BY year, category_name ORDER BY margin_pct DESC NULLS LAST) AS INTEGER) AS rnk,
       CAST(dense_rank() OVER (PARTITION BY year, category_name ORDER BY margin_pct DESC NULLS LAST) AS INTEGER) AS dense_rnk,
       CAST(row_number() OVER (PARTITION BY year, category_name ORDER BY margin_pct DESC NULLS LAST, product NULLS LAST)
            AS INTEGER) AS row_num
FROM (
    SELECT year, category_name, product, revenue, profit, CAST({_percent("profit", "revenue")} AS DECIMAL(10, 2)) AS margin_pct
    FROM (
        SELECT f.year, p.category_name, p.name AS product,
               CAST(sum(f.revenue) AS DECIMAL(24, 2)) AS revenue, CAST(sum(f.profit) AS DECIMAL(24, 2)) AS profit
        FROM fact_periods f JOIN product_dim p ON p.product_id = f.product_id
        GROUP BY f.year, p.category_name, p.name
    )
)
ORDER BY year, category_name NULLS LAST, row_num""")

STORE_TYPE_MIX = _with(f"""
SELECT year, store_type, revenue, lines, stores, CAST({_percent("revenue", "year_total")} AS DECIMAL(10, 2)) AS share_pct
FROM (
    SELECT f.year, s.store_type, CAST(sum(f.revenue) AS DECIMAL(24, 2)) AS revenue, CAST(count(*) AS BIGINT) AS lines,
           CAST(count(DISTINCT f.store_id) AS BIGINT) AS stores,
           sum(sum(f.revenue)) OVER (PARTITION BY f.year) AS year_total
    FROM fact_periods f JOIN store_dim s ON s.store_id = f.store_id
    GROUP BY f.year, s.store_type
)
ORDER BY year, store_type NULLS LAST""")

CUSTOMER_VERSION_REVENUE = _with("""
SELECT v.customer_id, v.valid_from, v.valid_to, v.is_current, v.soul_status, v.loyalty_tier,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(f.revenue) AS DECIMAL(24, 2)) AS revenue, CAST(sum(f.profit) AS DECIMAL(24, 2)) AS profit
FROM facts f JOIN customer_versions v ON v.customer_id = f.customer_id AND v.valid_from = f.customer_valid_from
GROUP BY v.customer_id, v.valid_from, v.valid_to, v.is_current, v.soul_status, v.loyalty_tier
ORDER BY v.customer_id, v.valid_from""")

CUSTOMER_LIFETIME_REVENUE = _with("""
SELECT customer_id,
       CAST(strptime(CAST(min(date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS first_order_date,
       CAST(strptime(CAST(max(date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS last_order_date,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(revenue) AS DECIMAL(24, 2)) AS revenue, CAST(sum(profit) AS DECIMAL(24, 2)) AS profit,
       CAST(count(DISTINCT customer_valid_from) AS BIGINT) AS versions
FROM facts GROUP BY customer_id ORDER BY customer_id""")

_CALENDAR = """calendar AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
           CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
           CASE WHEN (CAST(d AS DATE) - DATE '2018-01-02') % 29 < 1 THEN 1 ELSE 0 END AS is_full_moon,
           CASE WHEN dayofweek(d) = 5 AND day(d) = 13 THEN 1 ELSE 0 END AS is_cursed_day
    FROM generate_series(DATE '2018-01-01', DATE '2025-12-31', INTERVAL 1 DAY) g(d)
)"""

_PER_DAY_CENTS = _round_div("CAST(revenue * 100 AS HUGEINT)", "CAST(calendar_days AS HUGEINT)")

SALES_BY_CALENDAR_FLAGS = f"WITH RECURSIVE {SALES_FACTS_CTES},\n{_CALENDAR}\n" + f"""
SELECT s.is_weekend, s.is_full_moon, s.is_cursed_day, s.revenue, s.transactions, s.sale_days, c.calendar_days,
       CAST(CAST({_PER_DAY_CENTS} AS DECIMAL(36, 0)) * CAST(0.01 AS DECIMAL(2, 2)) AS DECIMAL(24, 2)) AS revenue_per_day
FROM (
    SELECT c.is_weekend, c.is_full_moon, c.is_cursed_day, CAST(sum(f.revenue) AS DECIMAL(24, 2)) AS revenue,
           CAST(count(*) AS BIGINT) AS transactions, CAST(count(DISTINCT f.date_key) AS BIGINT) AS sale_days
    FROM facts f JOIN calendar c ON c.date_key = f.date_key
    GROUP BY c.is_weekend, c.is_full_moon, c.is_cursed_day
) s
JOIN (
    SELECT is_weekend, is_full_moon, is_cursed_day, CAST(count(*) AS BIGINT) AS calendar_days
    FROM calendar GROUP BY is_weekend, is_full_moon, is_cursed_day
) c USING (is_weekend, is_full_moon, is_cursed_day)
ORDER BY 1, 2, 3"""

STORE_MONTH_ANOMALIES = _with("""
SELECT store_id, year, month_num, revenue, round(mean, 2) AS mean, round(std, 2) AS std,
       round(CASE WHEN std = 0 THEN NULL ELSE abs(revenue - mean) / std END, 2) AS z_score,
       CASE WHEN abs(revenue - mean) > 2 * std THEN 'ANOMALIA!' ELSE 'OK' END AS status
FROM (
    SELECT store_id, year, month_num, revenue,
           avg(CAST(revenue AS DOUBLE)) OVER (PARTITION BY store_id) AS mean,
           coalesce(stddev_samp(CAST(revenue AS DOUBLE)) OVER (PARTITION BY store_id), 0) AS std
    FROM (SELECT store_id, year, month_num, CAST(sum(revenue) AS DECIMAL(24, 2)) AS revenue
          FROM fact_periods GROUP BY store_id, year, month_num)
)
ORDER BY store_id, year, month_num""")

TIER_TRANSITIONS = _with("""
SELECT from_tier, to_tier, CAST(count(*) AS BIGINT) AS transitions, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM (
    SELECT customer_id, lag(loyalty_tier) OVER (PARTITION BY customer_id ORDER BY valid_from) AS from_tier,
           loyalty_tier AS to_tier, lag(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS prev
    FROM customer_versions
)
WHERE prev IS NOT NULL
GROUP BY from_tier, to_tier""")

CUSTOMER_DIMENSION = _with("""
SELECT customer_id, first_name, last_name, email, city, region, age_group, soul_status, loyalty_tier, how_found_us,
       valid_from, valid_to, is_current
FROM customer_versions""")

STORE_DIMENSION = _with("""
SELECT store_id, name, dimension, access_method, store_type, danger_rating, manager_name, manager_species FROM store_dim""")

_PRODUCT_DIMENSION_BODY = """
SELECT p.product_id, p.name, p.category_name, c.prev_category_name, c.category_changed_at, p.origin_realm, p.currency,
       p.is_cursed, p.danger_level, p.is_active
FROM (
    SELECT pr.*, c.name AS category_name, c.danger_level
    FROM products pr JOIN categories c ON pr.category_id = c.category_id
    QUALIFY row_number() OVER (PARTITION BY pr.product_id ORDER BY pr.extracted_at DESC) = 1
) p
LEFT JOIN (
    SELECT product_id, prev AS prev_category_name, extracted_at AS category_changed_at
    FROM (
        SELECT product_id, extracted_at, category_name, lag(category_name) OVER (PARTITION BY product_id ORDER BY extracted_at) AS prev
        FROM (SELECT DISTINCT pr.product_id, pr.extracted_at, c.name AS category_name
              FROM products pr JOIN categories c ON pr.category_id = c.category_id)
    )
    WHERE prev IS NOT NULL AND prev <> category_name
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY extracted_at DESC) = 1
) c ON c.product_id = p.product_id"""

PRODUCT_DIMENSION = _with(_PRODUCT_DIMENSION_BODY)

POINT_IN_TIME_JOIN = _with("""
SELECT o.order_id, o.customer_id, o.order_date, v.valid_from, v.soul_status, v.loyalty_tier, v.age_group
FROM orders o JOIN customer_versions v ON v.customer_id = o.customer_id
     AND CAST(o.order_date AS TIMESTAMP) BETWEEN v.valid_from AND v.valid_to""")

DIM_CUSTOMER_AS_OF = _with("""
SELECT customer_id, valid_from, valid_to, soul_status, loyalty_tier, age_group, is_current AS is_current_now
FROM customer_versions WHERE TIMESTAMP '2023-06-30 00:00:00' BETWEEN valid_from AND valid_to""")

AGE_BANDS = """
SELECT customer_id, birth_date, """ + AGE_YEARS.format(at="TIMESTAMP '2026-01-01 00:00:00'", born="birth_date") + """ AS age_years,
       """ + AGE_GROUP.format(at="TIMESTAMP '2026-01-01 00:00:00'", born="birth_date") + """ AS age_group
FROM customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) = 1"""

SALES_BY_AGE_GROUP = _with("""
SELECT v.age_group, CAST(sum(f.revenue) AS DECIMAL(24, 2)) AS revenue, CAST(sum(f.profit) AS DECIMAL(24, 2)) AS profit,
       CAST(count(*) AS BIGINT) AS transactions, CAST(count(DISTINCT f.customer_id) AS BIGINT) AS buyers
FROM facts f JOIN customer_versions v ON v.customer_id = f.customer_id AND v.valid_from = f.customer_valid_from
GROUP BY v.age_group ORDER BY v.age_group""")

SCD2_EXPIRE = _with("""
SELECT customer_id, valid_from, valid_to, soul_status, loyalty_tier, 0 AS is_current
FROM customer_versions WHERE valid_to < TIMESTAMP '9999-12-31 00:00:00'""")

# The category walk: from every category follow parent_id until a root, a missing parent or a
# category already visited; ``walk`` rows with ``done`` are the finished walks.
CATEGORY_WALK_CTES = """cats AS (SELECT category_id, name, parent_id FROM categories),
walk AS (
    SELECT category_id AS node_id, category_id AS cur, parent_id AS nxt, 0 AS depth, [name] AS labels,
           [category_id] AS visited, 0 AS broken, parent_id IS NULL AS done
    FROM cats
    UNION ALL
    SELECT w.node_id,
           CASE WHEN p.category_id IS NULL OR list_contains(w.visited, w.nxt) THEN w.cur ELSE p.category_id END,
           CASE WHEN p.category_id IS NULL OR list_contains(w.visited, w.nxt) THEN w.nxt ELSE p.parent_id END,
           CASE WHEN p.category_id IS NULL OR list_contains(w.visited, w.nxt) THEN w.depth ELSE w.depth + 1 END,
           CASE WHEN p.category_id IS NULL OR list_contains(w.visited, w.nxt) THEN w.labels ELSE list_prepend(p.name, w.labels) END,
           CASE WHEN p.category_id IS NULL OR list_contains(w.visited, w.nxt) THEN w.visited
                ELSE list_append(w.visited, p.category_id) END,
           CASE WHEN p.category_id IS NULL OR list_contains(w.visited, w.nxt) THEN 1 ELSE 0 END,
           p.category_id IS NULL OR list_contains(w.visited, w.nxt) OR p.parent_id IS NULL
    FROM walk w LEFT JOIN cats p ON p.category_id = w.nxt
    WHERE NOT w.done
)"""


DROPPED_ORDER_LINES = f"WITH RECURSIVE {SALES_FACTS_CTES}\n" + f"""
SELECT l.item_id, l.order_id,
       CASE WHEN o.order_id IS NULL THEN 'unknown_order'
            WHEN o.status IS NULL OR o.status = 'cancelled' THEN 'bad_status'
            WHEN NOT EXISTS (SELECT 1 FROM usable_payments p WHERE p.order_id = l.order_id) THEN 'no_payment'
            WHEN NOT EXISTS (SELECT 1 FROM product_cost c WHERE c.product_id = l.product_id)
              OR NOT EXISTS (SELECT 1 FROM product_dim d WHERE d.product_id = l.product_id) THEN 'unknown_product'
            WHEN NOT EXISTS (SELECT 1 FROM store_dim s WHERE s.store_id = o.store_id) THEN 'unknown_store'
            WHEN NOT EXISTS (SELECT 1 FROM customer_versions v WHERE v.customer_id = o.customer_id
                             AND CAST(o.order_date AS TIMESTAMP) BETWEEN v.valid_from AND v.valid_to) THEN 'no_customer_version'
            ELSE 'quarantined' END AS reason
FROM lines l LEFT JOIN orders o ON o.order_id = l.order_id
WHERE l.item_id NOT IN (SELECT item_id FROM facts)"""

CATEGORY_MOVE_REVENUE = f"WITH RECURSIVE {SALES_FACTS_CTES},\nmoved AS ({_PRODUCT_DIMENSION_BODY})\n" + """
SELECT m.product_id, m.category_name, m.prev_category_name, m.category_changed_at,
       CAST(COALESCE(sum(f.revenue) FILTER (WHERE f.date_key < CAST(strftime(m.category_changed_at, '%Y%m%d') AS INTEGER)), 0)
            AS DECIMAL(24, 2)) AS revenue_before,
       CAST(COALESCE(sum(f.revenue) FILTER (WHERE f.date_key >= CAST(strftime(m.category_changed_at, '%Y%m%d') AS INTEGER)), 0)
            AS DECIMAL(24, 2)) AS revenue_after
FROM moved m LEFT JOIN facts f ON f.product_id = m.product_id
WHERE m.prev_category_name IS NOT NULL
GROUP BY m.product_id, m.category_name, m.prev_category_name, m.category_changed_at
ORDER BY m.product_id"""

CATEGORY_ROOT_ROLLUP = f"WITH RECURSIVE {SALES_FACTS_CTES},\n" + f"""
product_category AS (
    SELECT p.product_id, p.category_id FROM products p JOIN categories c ON p.category_id = c.category_id
    QUALIFY row_number() OVER (PARTITION BY p.product_id ORDER BY p.extracted_at DESC) = 1
),
own AS (
    SELECT pc.category_id, sum(f.revenue) AS own_revenue
    FROM facts f JOIN product_category pc ON pc.product_id = f.product_id GROUP BY pc.category_id
),
{CATEGORY_WALK_CTES},
walks AS (SELECT node_id, visited FROM walk WHERE done),
subtree AS (
    SELECT a.ancestor AS category_id, sum(o.own_revenue) AS subtree_revenue
    FROM (SELECT node_id, unnest(visited) AS ancestor FROM walks) a JOIN own o ON o.category_id = a.node_id
    GROUP BY a.ancestor
)
SELECT c.category_id, CAST(COALESCE(o.own_revenue, 0) AS DECIMAL(24, 2)) AS own_revenue,
       CAST(COALESCE(s.subtree_revenue, 0) AS DECIMAL(24, 2)) AS subtree_revenue
FROM (SELECT DISTINCT category_id FROM categories) c
LEFT JOIN own o ON o.category_id = c.category_id LEFT JOIN subtree s ON s.category_id = c.category_id"""


CUSTOMER_RETENTION = _with(""",
purchases AS (
    SELECT customer_id, order_id, revenue,
           CAST(date_trunc('month', strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month
    FROM facts
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM purchases GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS buyers, count(DISTINCT order_id) AS orders,
       CAST(sum(revenue) AS DECIMAL(24, 2)) AS revenue, count(DISTINCT customer_id) / cohort_size AS retention
FROM purchases JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size""")

PRODUCT_AFFINITY = _with(""",
baskets AS (SELECT DISTINCT order_id, product_id FROM facts),
sold AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id
)
SELECT product_a, product_b, orders_both, a.orders AS orders_a, b.orders AS orders_b,
       orders_both * (SELECT count(DISTINCT order_id) FROM facts) / (a.orders * b.orders) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b""")

PRICE_TO_PROFIT = _with(""",
sale_days AS (
    SELECT DISTINCT product_id, date_key, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM facts
),
day_prices AS (
    SELECT s.product_id, s.date_key, p.unit_price AS list_price, p.unit_cost AS day_cost
    FROM sale_days s JOIN products p ON p.product_id = s.product_id AND p.unit_cost IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY s.product_id, s.date_key
        ORDER BY CAST(p.extracted_at AS DATE) > s.day,
                 CASE WHEN CAST(p.extracted_at AS DATE) > s.day THEN epoch_us(p.extracted_at) ELSE -epoch_us(p.extracted_at) END) = 1
),
amounts AS (
    SELECT f.product_id, CAST(f.date_key // 10000 AS INTEGER) AS year, f.revenue,
           round(CAST(f.quantity AS DECIMAL(38, 3)) * d.list_price, 2) AS list_value,
           round(CAST(f.quantity AS DECIMAL(38, 3)) * f.unit_price, 2) AS line_value,
           round(CAST(f.quantity AS DECIMAL(38, 3)) * d.day_cost, 2) AS sale_day_cost
    FROM facts f JOIN day_prices d ON d.product_id = f.product_id AND d.date_key = f.date_key
)
SELECT product_id, year, CAST(sum(list_value) AS DECIMAL(24, 2)) AS list_value,
       CAST(sum(line_value - list_value) AS DECIMAL(24, 2)) AS price_effect,
       CAST(sum(revenue - line_value) AS DECIMAL(24, 2)) AS discount_effect,
       CAST(sum(revenue) AS DECIMAL(24, 2)) AS revenue, CAST(sum(sale_day_cost) AS DECIMAL(24, 2)) AS sale_day_cost,
       CAST(sum(revenue - sale_day_cost) AS DECIMAL(24, 2)) AS sale_day_profit
FROM amounts GROUP BY product_id, year""")

_SHARE_OF = """
    SELECT item_id, payment_id, {amount}_cents * weight // total - CAST({amount}_cents * weight % total < 0 AS INTEGER) AS share,
           (({amount}_cents * weight % total) + total) % total AS lost, {amount}_cents AS cents
    FROM weighted"""

_WHOLE_CENTS = """
    SELECT item_id, payment_id,
           share + CAST(row_number() OVER (PARTITION BY item_id ORDER BY lost DESC, payment_id)
                        <= cents - sum(share) OVER (PARTITION BY item_id) AS INTEGER) AS cents
    FROM {shares}"""

PAYMENT_ALLOCATION = _with(f""",
paid AS (
    SELECT f.*, CAST(p.amount * 100 AS HUGEINT) AS paid_cents,
           min(CAST(COALESCE(p.amount > 0, FALSE) AS INTEGER)) OVER (PARTITION BY f.item_id) AS all_positive
    FROM facts f JOIN (SELECT payment_id, max(amount) AS amount FROM payments GROUP BY payment_id) p USING (payment_id)
),
weighted AS (
    SELECT item_id, payment_id, CAST(revenue * 100 AS HUGEINT) AS revenue_cents, CAST(profit * 100 AS HUGEINT) AS profit_cents,
           CASE WHEN all_positive = 1 THEN paid_cents ELSE 1 END AS weight,
           CAST(sum(CASE WHEN all_positive = 1 THEN paid_cents ELSE 1 END) OVER (PARTITION BY item_id) AS HUGEINT) AS total
    FROM paid
),
revenue_shares AS ({_SHARE_OF.format(amount="revenue")}),
profit_shares AS ({_SHARE_OF.format(amount="profit")}),
revenue_parts AS ({_WHOLE_CENTS.format(shares="revenue_shares")}),
profit_parts AS ({_WHOLE_CENTS.format(shares="profit_shares")})
SELECT f.item_id, f.payment_id, f.order_id, f.method_code,
       CAST(CAST(r.cents AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(14, 2)) AS allocated_revenue,
       CAST(CAST(p.cents AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(14, 2)) AS allocated_profit
FROM facts f JOIN revenue_parts r USING (item_id, payment_id) JOIN profit_parts p USING (item_id, payment_id)""")

PRICE_CHANGE_EFFECT = _with(""",
price_rows AS (
    SELECT product_id, unit_price, CAST(extracted_at AS DATE) AS day, extracted_at,
           row_number() OVER w AS rn, lag(unit_price) OVER w AS before
    FROM (SELECT DISTINCT product_id, extracted_at, unit_price FROM products)
    WINDOW w AS (PARTITION BY product_id ORDER BY extracted_at)
),
price_starts AS (
    SELECT product_id, unit_price, rn, day, lead(day) OVER (PARTITION BY product_id ORDER BY extracted_at) AS next_day
    FROM price_rows WHERE rn = 1 OR unit_price IS DISTINCT FROM before
),
periods AS (
    SELECT * FROM (
        SELECT product_id, unit_price,
               CASE WHEN rn = 1 THEN DATE '2018-01-01' ELSE greatest(day, DATE '2018-01-01') END AS valid_from,
               least(COALESCE(next_day - 1, DATE '2025-12-31'), DATE '2025-12-31') AS valid_to
        FROM price_starts)
    WHERE valid_from <= valid_to
),
sold AS (
    SELECT DISTINCT item_id, product_id, quantity, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM facts
),
daily AS (SELECT product_id, day, sum(quantity) AS units FROM sold GROUP BY ALL),
all_daily AS (SELECT day, sum(quantity) AS units FROM sold GROUP BY day),
spans AS (SELECT DISTINCT valid_from, valid_to FROM periods),
span_totals AS (
    SELECT valid_from, valid_to, sum(units) AS total FROM spans JOIN all_daily ON day BETWEEN valid_from AND valid_to GROUP BY ALL
),
own AS (
    SELECT p.product_id, p.valid_from, sum(units) AS units
    FROM periods p JOIN daily d ON d.product_id = p.product_id AND day BETWEEN valid_from AND valid_to GROUP BY ALL
),
shares AS (
    SELECT p.*, CAST(COALESCE(o.units, 0) AS DECIMAL(22, 3)) AS units,
           CAST(COALESCE(o.units, 0) AS DOUBLE) / CAST(t.total AS DOUBLE) AS units_share
    FROM periods p LEFT JOIN own o USING (product_id, valid_from) LEFT JOIN span_totals t USING (valid_from, valid_to)
)
SELECT product_id, valid_from, valid_to, unit_price, units, units_share,
       lag(unit_price) OVER w AS previous_price, lag(units_share) OVER w AS previous_share
FROM shares WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)""")
