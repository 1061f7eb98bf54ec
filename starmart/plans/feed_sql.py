"""Reference SQL (DuckDB dialect) for the jobs over the raw feeds: current-state
views, audits and constraint checks.  The seven raw tables are registered as
views under their own names; tests compare each query with its Spark job."""

from starmart.functions.dates import DAY_NAMES, MONTH_NAMES
from starmart.plans.sales_sql import CATEGORY_WALK_CTES, PAYMENT_CODES

TYPED_CUSTOMERS = """
SELECT customer_id, NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name, NULLIF(email, '') AS email,
       birth_date, NULLIF(city, '') AS city, NULLIF(region, '') AS region, NULLIF(country, '') AS country,
       NULLIF(soul_status, '') AS soul_status, NULLIF(loyalty_tier, '') AS loyalty_tier,
       NULLIF(how_found_us, '') AS how_found_us, is_banned, extracted_at
FROM customers"""

LATEST_CUSTOMERS = """
SELECT * FROM customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) = 1"""

LATEST_ORDERS = """
SELECT order_id, customer_id, store_id, order_date, status, updated_at, updates
FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS updates,
           row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM order_headers)
)
WHERE rn = 1"""

ORDER_LINES_DEDUP = """
SELECT item_id, order_id, product_id, quantity, unit_price, discount_pct, soul_fraction,
       loaded_at AS first_loaded_at, deliveries
FROM (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS deliveries,
           row_number() OVER (PARTITION BY item_id ORDER BY loaded_at) AS rn
    FROM order_lines
)
WHERE rn = 1"""

LATE_ORDER_LINES = f"""
WITH lines AS ({ORDER_LINES_DEDUP}),
orders AS (
    SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT l.item_id, l.order_id, o.order_date, l.first_loaded_at,
       CAST(date_diff('day', o.order_date, CAST(l.first_loaded_at AS DATE)) AS INTEGER) AS days_late
FROM lines l JOIN orders o ON o.order_id = l.order_id
WHERE o.order_date IS NOT NULL AND date_diff('day', o.order_date, CAST(l.first_loaded_at AS DATE)) >= 30"""

UNPAID_ORDERS = f"""
WITH orders AS (
    SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT o.order_id, o.customer_id, o.order_date, o.status,
       CAST((SELECT count(*) FROM payments p WHERE p.order_id = o.order_id) AS BIGINT) AS payment_rows,
       CAST((SELECT count(DISTINCT item_id) FROM order_lines l WHERE l.order_id = o.order_id) AS BIGINT) AS line_count
FROM orders o
WHERE o.status IS NOT NULL AND o.status <> 'cancelled'
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id AND p.method IN ({PAYMENT_CODES}))"""

_LINE_REVENUE = (
    "CAST(round(CAST(quantity AS DECIMAL(38, 3)) * unit_price * (100 - COALESCE(discount_pct, 0)) * 0.01, 2) AS DECIMAL(14, 2))"
)

PAYMENT_FANOUT_LINES = f"""
WITH lines AS ({ORDER_LINES_DEDUP}),
usable AS (
    SELECT order_id, count(*) AS usable_payments FROM payments WHERE method IN ({PAYMENT_CODES})
    GROUP BY order_id HAVING count(*) >= 2
)
SELECT l.item_id, l.order_id, CAST(u.usable_payments AS BIGINT) AS usable_payments,
       {_LINE_REVENUE} AS line_revenue,
       CAST({_LINE_REVENUE} * u.usable_payments AS DECIMAL(24, 2)) AS loaded_revenue
FROM lines l JOIN usable u ON u.order_id = l.order_id"""

PAYMENT_RECONCILIATION = f"""
WITH lines AS ({ORDER_LINES_DEDUP}),
worth AS (
    SELECT order_id, CAST(COALESCE(sum({_LINE_REVENUE}), 0) AS DECIMAL(24, 2)) AS line_total FROM lines GROUP BY order_id
),
paid AS (SELECT order_id, sum(amount) AS paid FROM payments GROUP BY order_id)
SELECT w.order_id, w.line_total, CAST(COALESCE(p.paid, 0) AS DECIMAL(24, 2)) AS paid,
       CAST(COALESCE(p.paid, 0) - w.line_total AS DECIMAL(25, 2)) AS difference,
       CASE WHEN COALESCE(p.paid, 0) - w.line_total = 0 THEN 'match'
            WHEN COALESCE(p.paid, 0) - w.line_total < 0 THEN 'under' ELSE 'over' END AS outcome
FROM worth w LEFT JOIN paid p ON p.order_id = w.order_id"""

EMAIL_CONFLICTS = f"""
WITH latest AS ({LATEST_CUSTOMERS}),
norm AS (
    SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_norm, customer_id
    FROM latest WHERE email IS NOT NULL
)
SELECT email_norm, CAST(count(*) AS BIGINT) AS customer_count, list(customer_id ORDER BY customer_id) AS customer_ids
FROM norm GROUP BY email_norm HAVING count(*) >= 2"""

CHECK_FOREIGN_KEYS = """
SELECT 'products' AS table_name, 'category_id' AS column_name, category_id AS missing_id, count(*) AS referencing_rows
FROM products WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
GROUP BY category_id
UNION ALL
SELECT 'categories', 'parent_id', parent_id, count(*)
FROM categories WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
GROUP BY parent_id
UNION ALL
SELECT 'order_headers', 'customer_id', customer_id, count(*)
FROM order_headers WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'order_headers', 'store_id', store_id, count(*)
FROM order_headers WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
GROUP BY store_id
UNION ALL
SELECT 'order_lines', 'order_id', order_id, count(*)
FROM order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
GROUP BY order_id
UNION ALL
SELECT 'payments', 'order_id', order_id, count(*)
FROM payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
GROUP BY order_id
UNION ALL
SELECT 'order_lines', 'product_id', product_id, count(*)
FROM order_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id"""

# (table, id column, time column or NULL, rule name, condition that breaks the rule)
_RULES = [
    ("categories", "category_id", None, "chk_danger", "NOT (danger_level BETWEEN 1 AND 5)"),
    ("products", "product_id", "extracted_at", "chk_price", "unit_price < 0"),
    ("products", "product_id", "extracted_at", "chk_cost", "unit_cost < 0"),
    ("products", "product_id", "extracted_at", "chk_curr", "currency NOT IN ('SMOCZE', 'GOLD', 'KARMA', 'USD', 'TALARY')"),
    ("products", "product_id", "extracted_at", "chk_curs", "is_cursed NOT IN (0, 1)"),
    ("products", "product_id", "extracted_at", "chk_activ", "is_active NOT IN (0, 1)"),
    ("products", "product_id", "extracted_at", "chk_ritu", "requires_ritual NOT IN (0, 1)"),
    ("customers", "customer_id", "extracted_at", "chk_soul",
     "soul_status NOT IN ('intact', 'partially_sold', 'sold', 'disputed', 'on_layaway')"),
    ("customers", "customer_id", "extracted_at", "chk_loy",
     "loyalty_tier NOT IN ('cursed_newcomer', 'regular_damned', 'silver_sinner', 'gold_apostate', 'platinum_heretic')"),
    ("customers", "customer_id", "extracted_at", "chk_ban", "is_banned NOT IN (0, 1)"),
    ("stores", "store_id", "extracted_at", "chk_stype",
     "store_type NOT IN ('interdimensional', 'dreamscape', 'void_kiosk', 'pocket_universe', 'cursed_popup')"),
    ("stores", "store_id", "extracted_at", "chk_sdang", "NOT (danger_rating BETWEEN 1 AND 5)"),
    ("stores", "store_id", "extracted_at", "chk_open", "is_open NOT IN (0, 1)"),
    ("order_headers", "order_id", "updated_at", "chk_ost",
     "status NOT IN ('pending', 'completed', 'cancelled', 'returned', 'cursed_pending')"),
    ("order_lines", "item_id", "loaded_at", "chk_qty", "quantity <= 0"),
    ("order_lines", "item_id", "loaded_at", "chk_up", "unit_price < 0"),
    ("order_lines", "item_id", "loaded_at", "chk_dsc", "NOT (discount_pct BETWEEN 0 AND 100)"),
    ("payments", "payment_id", None, "chk_pcurr", "currency NOT IN ('SMOCZE', 'GOLD', 'KARMA', 'USD', 'TALARY')"),
    ("payments", "payment_id", None, "chk_meth", f"method NOT IN ({PAYMENT_CODES})"),
]


def _time(col):
    return col if col else "CAST(NULL AS TIMESTAMP)"


CHECK_RULES = "\nUNION\n".join(
    f"SELECT '{t}' AS table_name, {i} AS row_id, {_time(c)} AS row_time, '{r}' AS rule FROM {t} WHERE {cond}"
    for t, i, c, r, cond in _RULES
)

# (table, id column, time column or NULL, required columns, {column: size})
_REQUIRED = [
    ("categories", "category_id", None, ["category_id", "name"], {"name": 100}),
    ("products", "product_id", "extracted_at", ["product_id", "name", "category_id", "unit_price", "unit_cost"],
     {"name": 150, "currency": 10, "origin_realm": 50}),
    ("customers", "customer_id", "extracted_at", ["customer_id", "first_name", "last_name", "email"],
     {"first_name": 50, "last_name": 50, "email": 100, "city": 50, "region": 50, "country": 50, "soul_status": 20,
      "loyalty_tier": 30, "how_found_us": 50}),
    ("stores", "store_id", "extracted_at", ["store_id", "name", "dimension"],
     {"name": 100, "dimension": 80, "access_method": 80, "store_type": 30, "manager_name": 100, "manager_species": 50}),
    ("order_headers", "order_id", "updated_at", ["order_id", "customer_id", "store_id", "order_date"], {"status": 20}),
    ("order_lines", "item_id", "loaded_at", ["item_id", "order_id", "product_id", "quantity", "unit_price"], {}),
    ("payments", "payment_id", None, ["payment_id", "order_id", "payment_date", "amount"], {"currency": 10, "method": 30}),
]

CHECK_REQUIRED = "\nUNION\n".join(
    [
        f"SELECT '{t}' AS table_name, {i} AS row_id, {_time(c)} AS row_time, '{col}' AS column_name, 'not_null' AS rule "
        f"FROM {t} WHERE {col} IS NULL"
        for t, i, c, req, _ in _REQUIRED
        for col in req
    ]
    + [
        f"SELECT '{t}', {i}, {_time(c)}, '{col}', 'too_long' FROM {t} WHERE length({col}) > {n}"
        for t, i, c, _, sizes in _REQUIRED
        for col, n in sizes.items()
    ]
)

STORE_CHANGES = """
WITH rows AS (
    SELECT *, lag(extracted_at) OVER w AS prev_t, lag(name) OVER w AS p_name, lag(manager_name) OVER w AS p_manager,
           lag(store_type) OVER w AS p_type, lag(dimension) OVER w AS p_dim, lag(is_open) OVER w AS p_open
    FROM (SELECT DISTINCT * FROM stores)
    WINDOW w AS (PARTITION BY store_id ORDER BY extracted_at)
)
SELECT store_id, CAST(count(*) AS BIGINT) AS extracts,
       CAST(count(*) FILTER (WHERE prev_t IS NOT NULL AND name IS DISTINCT FROM p_name) AS BIGINT) AS renames,
       CAST(count(*) FILTER (WHERE prev_t IS NOT NULL AND manager_name IS DISTINCT FROM p_manager) AS BIGINT) AS manager_changes,
       CAST(count(*) FILTER (WHERE prev_t IS NOT NULL AND store_type IS DISTINCT FROM p_type) AS BIGINT) AS type_changes,
       CAST(count(*) FILTER (WHERE prev_t IS NOT NULL AND dimension IS DISTINCT FROM p_dim) AS BIGINT) AS location_changes,
       CAST(count(*) FILTER (WHERE p_open = 1 AND is_open = 0) AS BIGINT) AS closings,
       CAST(max(CASE WHEN is_open = 1 THEN 1 ELSE 0 END) AS INTEGER) AS ever_open
FROM rows GROUP BY store_id"""

# (table, key columns) of every source table's primary key.
_KEYS = [
    ("categories", ["category_id"]), ("payments", ["payment_id"]), ("stores", ["store_id", "extracted_at"]),
    ("products", ["product_id", "extracted_at"]), ("customers", ["customer_id", "extracted_at"]),
    ("order_headers", ["order_id", "updated_at"]), ("order_lines", ["item_id", "loaded_at"]),
]

CHECK_UNIQUE = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'primary_key' AS key_name, {k[0]} AS key_id, "
    f"{('CAST(' + k[1] + ' AS TIMESTAMP)') if len(k) > 1 else 'CAST(NULL AS TIMESTAMP)'} AS key_time, "
    f"CAST(NULL AS VARCHAR) AS key_text, count(*) AS distinct_rows "
    f"FROM (SELECT DISTINCT * FROM {t}) GROUP BY {', '.join(k)} HAVING count(*) > 1"
    for t, k in _KEYS
) + f"""
UNION ALL
SELECT 'customers', 'email', NULL, NULL, email, count(DISTINCT customer_id)
FROM ({LATEST_CUSTOMERS}) WHERE email IS NOT NULL
GROUP BY email HAVING count(DISTINCT customer_id) > 1"""

CATEGORY_WALK = f"""
WITH RECURSIVE {CATEGORY_WALK_CTES}
SELECT node_id, cur AS root_id, depth, labels, visited, broken FROM walk WHERE done"""

CATEGORY_PATHS = f"""
SELECT node_id AS category_id, root_id, CAST(depth AS INTEGER) AS depth, array_to_string(labels, ' > ') AS path,
       CAST(broken AS INTEGER) AS broken
FROM ({CATEGORY_WALK})"""


def _names(values: list[str]) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


# Calendar attributes of a DATE column full_date (DuckDB's dayofweek counts Sunday as 0).
_DAY_COLUMNS = f"""CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(day(full_date) AS INTEGER) AS day_of_month,
       {_names(DAY_NAMES["pl"])}[dayofweek(full_date) + 1] AS day_name,
       CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week, CAST(weekofyear(full_date) AS INTEGER) AS week_of_year,
       CAST(month(full_date) AS INTEGER) AS month_num, {_names(MONTH_NAMES["pl"])}[month(full_date)] AS month_name,
       CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(year(full_date) AS INTEGER) AS year"""

_MOON_OFFSET = "(full_date - DATE '2018-01-02')"


def _day_flags(backwards: bool) -> str:
    """Weekend, full-moon (every 29th day from 2018-01-02) and Friday-the-13th flags of full_date.
    Without ``backwards`` the remainder keeps its sign, so days before the anchor are flagged."""
    phase = f"(({_MOON_OFFSET} % 29) + 29) % 29" if backwards else f"{_MOON_OFFSET} % 29"
    return f"""CASE WHEN dayofweek(full_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN {phase} < 1 THEN 1 ELSE 0 END AS is_full_moon,
       CASE WHEN dayofweek(full_date) = 5 AND day(full_date) = 13 THEN 1 ELSE 0 END AS is_cursed_day"""


def _days(first: str, last: str, source: str = "") -> str:
    return (
        f"SELECT CAST(d AS DATE) AS full_date FROM (SELECT unnest(generate_series("
        f"CAST({first} AS TIMESTAMP), CAST({last} AS TIMESTAMP), INTERVAL 1 DAY)) AS d {source})"
    )


DIM_DATE = f"""
WITH days AS (
    {_days("make_date(year(lo), 1, 1)", "make_date(year(hi), 12, 31)",
           "FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM order_headers)")}
)
SELECT {_DAY_COLUMNS} FROM days"""

CALENDAR_FLAGS = f"""
WITH current_orders AS ({LATEST_ORDERS}),
per_day AS (
    SELECT order_date AS full_date, CAST(count(*) AS BIGINT) AS orders
    FROM current_orders WHERE order_date IS NOT NULL GROUP BY order_date
)
SELECT full_date AS order_date, CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, {_day_flags(True)}, orders
FROM per_day"""

CALENDAR_WITH_ORDER_DAYS = f"""
WITH cal AS ({_days("DATE '2018-01-01'", "DATE '2025-12-31'")}),
order_days AS (SELECT DISTINCT order_date AS full_date FROM order_headers WHERE order_date IS NOT NULL)
SELECT {_DAY_COLUMNS}, {_day_flags(False)} FROM cal
UNION ALL
SELECT {_DAY_COLUMNS}, {_day_flags(True)} FROM order_days WHERE full_date NOT IN (SELECT full_date FROM cal)"""


ORDER_LIFECYCLE = """
WITH orders AS (
    SELECT order_id, arg_max(struct_pack(d := order_date, s := status), updated_at) AS latest,
           min(updated_at) FILTER (WHERE status = 'completed') AS completed_at,
           min(updated_at) FILTER (WHERE status = 'cancelled') AS cancelled_at,
           min(updated_at) FILTER (WHERE status = 'returned') AS returned_at
    FROM order_headers GROUP BY order_id
),
paid AS (SELECT order_id, min(payment_date) AS first_payment_date FROM payments GROUP BY order_id),
arrived AS (
    SELECT order_id, max(arrived_at) AS lines_arrived_at
    FROM (SELECT order_id, item_id, min(loaded_at) AS arrived_at FROM order_lines GROUP BY order_id, item_id)
    GROUP BY order_id
)
SELECT order_id, latest.d AS order_date, latest.s AS status, completed_at, cancelled_at, returned_at,
       first_payment_date, lines_arrived_at, CAST(first_payment_date - latest.d AS INTEGER) AS days_to_payment
FROM orders LEFT JOIN paid USING (order_id) LEFT JOIN arrived USING (order_id)"""

CUSTOMERS_WITHOUT_INACTIVE = """
WITH active AS (SELECT DISTINCT customer_id FROM order_headers WHERE order_date >= DATE '2023-01-01'),
marked AS (
    SELECT *, CAST(customer_id NOT IN (SELECT customer_id FROM active) AS INTEGER) AS erased
    FROM (SELECT DISTINCT * FROM customers)
)
SELECT customer_id, CASE WHEN erased = 1 AND first_name <> '' THEN 'erased' ELSE first_name END AS first_name,
       CASE WHEN erased = 1 AND last_name <> '' THEN 'erased' ELSE last_name END AS last_name,
       CASE WHEN erased = 1 AND email <> '' THEN 'erased-' || customer_id ELSE email END AS email,
       CASE WHEN erased = 0 THEN birth_date END AS birth_date,
       CASE WHEN erased = 1 AND city <> '' THEN 'erased' ELSE city END AS city,
       region, country, soul_status, loyalty_tier, how_found_us, is_banned, extracted_at, erased
FROM marked"""

ORDER_DOCUMENTS = """
WITH orders AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
buyers AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) = 1),
shops AS (SELECT * FROM stores QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY extracted_at DESC) = 1),
goods AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY extracted_at DESC) = 1),
current_lines AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) = 1),
line_lists AS (
    SELECT l.order_id, list({'item_id': l.item_id, 'product_id': l.product_id, 'product_name': g.name, 'quantity': l.quantity,
                             'unit_price': l.unit_price, 'discount_pct': l.discount_pct} ORDER BY l.item_id) AS lines
    FROM current_lines l LEFT JOIN goods g USING (product_id) GROUP BY l.order_id
),
payment_lists AS (
    SELECT order_id, list({'payment_id': payment_id, 'payment_date': payment_date, 'amount': amount, 'currency': currency,
                           'method': method} ORDER BY payment_id) AS payments
    FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id
)
SELECT o.order_id, o.order_date, o.status, o.updated_at,
       {'customer_id': o.customer_id, 'first_name': b.first_name, 'last_name': b.last_name, 'email': b.email, 'city': b.city,
        'country': b.country} AS customer,
       {'store_id': o.store_id, 'name': s.name, 'dimension': s.dimension} AS store,
       COALESCE(l.lines, []) AS lines, COALESCE(p.payments, []) AS payments
FROM orders o LEFT JOIN buyers b USING (customer_id) LEFT JOIN shops s USING (store_id)
LEFT JOIN line_lists l USING (order_id) LEFT JOIN payment_lists p USING (order_id)"""
