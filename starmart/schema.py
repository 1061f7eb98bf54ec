"""Declared schemas of the source feeds and the warehouse tables.

Every source table has a spec: its columns with Spark types, which columns are
required, the declared text sizes, the defaults a feed may omit and the value
rules.  The checks in :mod:`starmart.operators.quality`, the typed reader in
:mod:`starmart.sources.raw` and the loads all work from these specs, so a rule
is stated once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
QUANTITY = T.DecimalType(12, 3)
DISCOUNT = T.DecimalType(5, 2)
FRACTION = T.DecimalType(5, 4)

# Allowed values of the enumerated source columns, in declared order; the first
# value of each list is also its default where the column has one.
CURRENCIES = ["SMOCZE", "GOLD", "KARMA", "USD", "TALARY"]
SOUL_STATUSES = ["intact", "partially_sold", "sold", "disputed", "on_layaway"]
LOYALTY_TIERS = [
    "cursed_newcomer",
    "regular_damned",
    "silver_sinner",
    "gold_apostate",
    "platinum_heretic",
]
STORE_TYPES = [
    "interdimensional",
    "dreamscape",
    "void_kiosk",
    "pocket_universe",
    "cursed_popup",
]
ORDER_STATUSES = ["pending", "completed", "cancelled", "returned", "cursed_pending"]
PAYMENT_METHODS = [
    "soul_transfer",
    "golden_coins",
    "karma_points",
    "blood_oath",
    "blik",
    "dark_card",
    "wish_token",
]


@dataclass(frozen=True)
class Rule:
    """A named value rule; a row breaks it when its condition is false (NULL passes).

    The condition is built on demand, so specs can be declared without a session.
    """

    name: str
    column: str
    build: Callable[[], Column]

    @property
    def check(self) -> Column:
        return self.build()


@dataclass(frozen=True)
class TableSpec:
    """Declared shape of one source table."""

    name: str
    columns: list[tuple[str, T.DataType]]
    required: list[str]
    sizes: dict[str, int]
    defaults: dict[str, object] = field(default_factory=dict)
    rules: list[Rule] = field(default_factory=list)
    # Columns that identify one row version: the id plus, for feeds that resend
    # a row per change, its extract or arrival time.
    key: list[str] = field(default_factory=list)
    time_column: str | None = None

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def id_column(self) -> str:
        return self.columns[0][0]


def _in(column: str, values: list) -> Column:
    return F.col(column).isin(values)


def _between(column: str, low, high) -> Column:
    return F.col(column).between(low, high)


def _flag(column: str) -> Column:
    return F.col(column).isin(0, 1)


CATEGORIES = TableSpec(
    name="categories",
    columns=[
        ("category_id", T.LongType()),
        ("name", T.StringType()),
        ("parent_id", T.LongType()),
        ("danger_level", T.IntegerType()),
    ],
    required=["category_id", "name"],
    sizes={"name": 100},
    defaults={"danger_level": 1},
    rules=[Rule("chk_danger", "danger_level", lambda: _between("danger_level", 1, 5))],
    key=["category_id"],
)

PRODUCTS = TableSpec(
    name="products",
    columns=[
        ("product_id", T.LongType()),
        ("name", T.StringType()),
        ("category_id", T.LongType()),
        ("unit_price", MONEY),
        ("unit_cost", MONEY),
        ("currency", T.StringType()),
        ("is_cursed", T.IntegerType()),
        ("is_active", T.IntegerType()),
        ("origin_realm", T.StringType()),
        ("requires_ritual", T.IntegerType()),
        ("extracted_at", T.TimestampNTZType()),
    ],
    required=["product_id", "name", "category_id", "unit_price", "unit_cost"],
    sizes={"name": 150, "currency": 10, "origin_realm": 50},
    defaults={"currency": "SMOCZE", "is_cursed": 0, "is_active": 1, "requires_ritual": 0},
    rules=[
        Rule("chk_price", "unit_price", lambda: F.col("unit_price") >= 0),
        Rule("chk_cost", "unit_cost", lambda: F.col("unit_cost") >= 0),
        Rule("chk_curr", "currency", lambda: _in("currency", CURRENCIES)),
        Rule("chk_curs", "is_cursed", lambda: _flag("is_cursed")),
        Rule("chk_activ", "is_active", lambda: _flag("is_active")),
        Rule("chk_ritu", "requires_ritual", lambda: _flag("requires_ritual")),
    ],
    key=["product_id", "extracted_at"],
    time_column="extracted_at",
)

CUSTOMERS = TableSpec(
    name="customers",
    columns=[
        ("customer_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("birth_date", T.DateType()),
        ("city", T.StringType()),
        ("region", T.StringType()),
        ("country", T.StringType()),
        ("soul_status", T.StringType()),
        ("loyalty_tier", T.StringType()),
        ("how_found_us", T.StringType()),
        ("is_banned", T.IntegerType()),
        ("extracted_at", T.TimestampNTZType()),
    ],
    required=["customer_id", "first_name", "last_name", "email"],
    sizes={
        "first_name": 50,
        "last_name": 50,
        "email": 100,
        "city": 50,
        "region": 50,
        "country": 50,
        "soul_status": 20,
        "loyalty_tier": 30,
        "how_found_us": 50,
    },
    defaults={"country": "Polska", "how_found_us": "forbidden_grimoire", "is_banned": 0},
    rules=[
        Rule("chk_soul", "soul_status", lambda: _in("soul_status", SOUL_STATUSES)),
        Rule("chk_loy", "loyalty_tier", lambda: _in("loyalty_tier", LOYALTY_TIERS)),
        Rule("chk_ban", "is_banned", lambda: _flag("is_banned")),
    ],
    key=["customer_id", "extracted_at"],
    time_column="extracted_at",
)

STORES = TableSpec(
    name="stores",
    columns=[
        ("store_id", T.LongType()),
        ("name", T.StringType()),
        ("dimension", T.StringType()),
        ("access_method", T.StringType()),
        ("store_type", T.StringType()),
        ("danger_rating", T.IntegerType()),
        ("manager_name", T.StringType()),
        ("manager_species", T.StringType()),
        ("is_open", T.IntegerType()),
        ("extracted_at", T.TimestampNTZType()),
    ],
    required=["store_id", "name", "dimension"],
    sizes={
        "name": 100,
        "dimension": 80,
        "access_method": 80,
        "store_type": 30,
        "manager_name": 100,
        "manager_species": 50,
    },
    defaults={"danger_rating": 2, "manager_species": "Unknown Entity", "is_open": 1},
    rules=[
        Rule("chk_stype", "store_type", lambda: _in("store_type", STORE_TYPES)),
        Rule("chk_sdang", "danger_rating", lambda: _between("danger_rating", 1, 5)),
        Rule("chk_open", "is_open", lambda: _flag("is_open")),
    ],
    key=["store_id", "extracted_at"],
    time_column="extracted_at",
)

ORDER_HEADERS = TableSpec(
    name="order_headers",
    columns=[
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("store_id", T.LongType()),
        ("order_date", T.DateType()),
        ("status", T.StringType()),
        ("updated_at", T.TimestampNTZType()),
    ],
    required=["order_id", "customer_id", "store_id", "order_date"],
    sizes={"status": 20},
    defaults={"status": "completed"},
    rules=[Rule("chk_ost", "status", lambda: _in("status", ORDER_STATUSES))],
    key=["order_id", "updated_at"],
    time_column="updated_at",
)

ORDER_LINES = TableSpec(
    name="order_lines",
    columns=[
        ("item_id", T.LongType()),
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", QUANTITY),
        ("unit_price", MONEY),
        ("discount_pct", DISCOUNT),
        ("soul_fraction", FRACTION),
        ("loaded_at", T.TimestampNTZType()),
    ],
    required=["item_id", "order_id", "product_id", "quantity", "unit_price"],
    sizes={},
    defaults={"discount_pct": 0, "soul_fraction": 0},
    rules=[
        Rule("chk_qty", "quantity", lambda: F.col("quantity") > 0),
        Rule("chk_up", "unit_price", lambda: F.col("unit_price") >= 0),
        Rule("chk_dsc", "discount_pct", lambda: _between("discount_pct", 0, 100)),
    ],
    key=["item_id", "loaded_at"],
    time_column="loaded_at",
)

PAYMENTS = TableSpec(
    name="payments",
    columns=[
        ("payment_id", T.LongType()),
        ("order_id", T.LongType()),
        ("payment_date", T.DateType()),
        ("amount", MONEY),
        ("currency", T.StringType()),
        ("method", T.StringType()),
    ],
    required=["payment_id", "order_id", "payment_date", "amount"],
    sizes={"currency": 10, "method": 30},
    defaults={"currency": "SMOCZE", "method": "soul_transfer"},
    rules=[
        Rule("chk_pcurr", "currency", lambda: _in("currency", CURRENCIES)),
        Rule("chk_meth", "method", lambda: _in("method", PAYMENT_METHODS)),
    ],
    key=["payment_id"],
)

SOURCES: dict[str, TableSpec] = {
    s.name: s
    for s in (CATEGORIES, STORES, PRODUCTS, CUSTOMERS, ORDER_HEADERS, ORDER_LINES, PAYMENTS)
}

# References between source tables: (child table, column, parent table, column).
# categories.parent_id refers to its own table.
FOREIGN_KEYS = [
    ("products", "category_id", "categories", "category_id"),
    ("categories", "parent_id", "categories", "category_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_headers", "store_id", "stores", "store_id"),
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("payments", "order_id", "order_headers", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
]

# The payment method dictionary loaded into dim_payment_method: code, currency,
# soul-based flag and risk level.
PAYMENT_METHOD_DICTIONARY = [
    ("soul_transfer", "SMOCZE", 1, "eternal"),
    ("golden_coins", "GOLD", 0, "medium"),
    ("karma_points", "KARMA", 0, "high"),
    ("blood_oath", "SMOCZE", 1, "eternal"),
    ("blik", "USD", 0, "low"),
    ("dark_card", "USD", 0, "high"),
    ("wish_token", "TALARY", 0, "eternal"),
]

# Defaults the type-2 customer load puts in place of NULL attributes.
CUSTOMER_VERSION_DEFAULTS = {
    "soul_status": "intact",
    "loyalty_tier": "cursed_newcomer",
    "how_found_us": "forbidden_grimoire",
}

# Price of one whole soul in USD, used for the soul equivalent of a sale.
SOUL_PRICE_USD = 666000
