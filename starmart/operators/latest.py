"""Current-state views of feeds that resend rows: latest, first, one per key.

All of them are a single ``groupBy`` with ``max``/``min`` over a struct whose
first field is the ordering time, so Spark aggregates partially before the
shuffle and a key with very many rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: list[str], order_by: str, agg, extra: dict | None = None) -> DataFrame:
    extra = extra or {}
    rest = [c for c in df.columns if c not in key and c != order_by]
    aggs = [agg(F.struct(F.col(order_by), *[F.col(c) for c in rest])).alias("_row")]
    aggs += [expr.alias(name) for name, expr in extra.items()]
    out = df.groupBy(*key).agg(*aggs)
    cols = [F.col(c) if c in key else F.col(f"_row.{c}").alias(c) for c in df.columns]
    return out.select(*cols, *extra.keys())


def latest_rows(df: DataFrame, key: list[str] | str, order_by: str, extra: dict | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` (ties by the other columns)."""
    return _pick(df, [key] if isinstance(key, str) else key, order_by, F.max, extra)


def first_rows(df: DataFrame, key: list[str] | str, order_by: str, extra: dict | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order_by``."""
    return _pick(df, [key] if isinstance(key, str) else key, order_by, F.min, extra)


def latest_customers(customers: DataFrame) -> DataFrame:
    """One current row per customer: its latest extract, unchanged."""
    return latest_rows(customers, "customer_id", "extracted_at")


def order_lines_once(order_lines: DataFrame) -> DataFrame:
    """One row per item_id: its values as first delivered, with first_loaded_at and deliveries."""
    out = first_rows(order_lines, "item_id", "loaded_at", extra={"deliveries": F.count(F.lit(1))})
    return out.withColumnRenamed("loaded_at", "first_loaded_at")


def conflicting_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by two or more different rows (identical copies are one row)."""
    return df.distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("distinct_rows")).where("distinct_rows > 1")


def require_no_conflicts(df: DataFrame, key: list[str], what: str) -> None:
    """Raise if one key holds two different rows, as a merge could not apply both."""
    sample = conflicting_rows(df, key).limit(5).collect()
    if sample:
        raise ValueError(f"{what}: different rows share the key {key}: {[r.asDict() for r in sample]}")
