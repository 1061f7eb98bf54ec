"""Data-quality checks: declared constraints run as jobs that list violations.

Parquet enforces nothing, so every constraint of the source schema is a check
that returns the rows breaking it, labelled by rule:

* required columns and text sizes (``not_null_<column>``, ``too_long_<column>``);
* value rules (``chk_*``), where a rule that evaluates to NULL passes;
* primary keys and the unique customer email;
* references between tables (``fk_<column>``), where a NULL reference passes.

:func:`flag_rows` puts every broken rule of a row into one array column in a
single pass, which the gate, the refresh and the streaming quarantine share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.schema import FOREIGN_KEYS, SOURCES, TableSpec

VIOLATION_COLUMNS = ["table_name", "row_id", "row_time", "column_name", "rule"]


def row_checks(spec: TableSpec) -> list[tuple[str, str, str, Column]]:
    """(rule name, rule kind, column, violated condition) for every row-level rule of a table."""
    checks = []
    for c in spec.required:
        checks.append((f"not_null_{c}", "not_null", c, F.col(c).isNull()))
    for c, n in spec.sizes.items():
        checks.append((f"too_long_{c}", "too_long", c, F.coalesce(F.length(c) > n, F.lit(False))))
    for r in spec.rules:
        checks.append((r.name, r.name, r.column, F.coalesce(~r.check, F.lit(False))))
    return checks


def _row_time(spec: TableSpec) -> Column:
    return F.col(spec.time_column) if spec.time_column else F.lit(None).cast("timestamp_ntz")


def _violations(df: DataFrame, spec: TableSpec, kinds: set[str] | None, rule_as_kind: bool) -> DataFrame:
    checks = [c for c in row_checks(spec) if kinds is None or c[1] in kinds]
    if not checks:
        return df.sparkSession.createDataFrame([], "table_name string, row_id bigint, row_time timestamp_ntz, column_name string, rule string")
    broken = F.filter(
        F.array(*[F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(kind if rule_as_kind else name).alias("rule")))
                  for name, kind, col, cond in checks]),
        lambda x: x.isNotNull(),
    )
    any_broken = F.lit(False)
    for _, _, _, cond in checks:
        any_broken = any_broken | cond
    return (
        df.where(any_broken)
        .select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.id_column).cast("bigint").alias("row_id"),
            _row_time(spec).alias("row_time"),
            F.explode(broken).alias("_v"),
        )
        .select("table_name", "row_id", "row_time", "_v.column_name", "_v.rule")
    )


def required_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """NULLs in required columns and text longer than declared, one row per broken rule."""
    return _violations(df, spec, {"not_null", "too_long"}, rule_as_kind=True)


def rule_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows breaking a declared value rule, one row per broken rule."""
    names = {r.name for r in spec.rules}
    return _violations(df, spec, names, rule_as_kind=True)


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        v = required_violations(df, SOURCES[name])
        out = v if out is None else out.unionByName(v)
    return out.distinct()


def check_rules(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        v = rule_violations(df, SOURCES[name])
        out = v if out is None else out.unionByName(v)
    return out.select("table_name", "row_id", "row_time", "rule").distinct()


def duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by two or more distinct rows; identical copies count once."""
    return df.distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("distinct_rows")).where(F.col("distinct_rows") > 1)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated primary keys of every source table, and emails shared by customers."""
    out = None
    for name, df in tables.items():
        spec = SOURCES[name]
        dups = duplicate_keys(df, spec.key).select(
            F.lit(name).alias("table_name"),
            F.lit("primary_key").alias("key_name"),
            F.col(spec.key[0]).cast("bigint").alias("key_id"),
            (F.col(spec.key[1]) if len(spec.key) > 1 else F.lit(None)).cast("timestamp_ntz").alias("key_time"),
            F.lit(None).cast("string").alias("key_text"),
            "distinct_rows",
        )
        out = dups if out is None else out.unionByName(dups)
    if "customers" in tables:
        from starmart.operators.latest import latest_customers

        latest = latest_customers(tables["customers"]).where(F.col("email").isNotNull())
        shared = latest.groupBy("email").agg(F.count_distinct("customer_id").alias("distinct_rows")).where(F.col("distinct_rows") > 1)
        out = out.unionByName(
            shared.select(
                F.lit("customers").alias("table_name"),
                F.lit("email").alias("key_name"),
                F.lit(None).cast("bigint").alias("key_id"),
                F.lit(None).cast("timestamp_ntz").alias("key_time"),
                F.col("email").alias("key_text"),
                "distinct_rows",
            )
        )
    return out


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent_column`` value."""
    ids = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(ids, on=column, how="left_anti")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing referenced ids, per reference, with the number of child rows holding each."""
    out = None
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        # Counting per id first leaves a row per id to shuffle and join, not one per child row.
        references = tables[child].groupBy(column).agg(F.count(F.lit(1)).alias("referencing_rows"))
        missing = (
            orphans(references, column, tables[parent], parent_column)
            .select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("bigint").alias("missing_id"),
                "referencing_rows",
            )
        )
        out = missing if out is None else out.unionByName(missing)
    return out


def broken_names(conditions: dict[str, Column]) -> Column:
    """The names whose condition is true, in their order.

    A list is worked out only for rows that break a rule: building and
    filtering one costs more than all the conditions, and most rows break none.
    """
    names = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in conditions.items()]), lambda x: x.isNotNull())
    return F.when(reduce(Column.__or__, conditions.values()), names).otherwise(F.array().cast("array<string>"))


def flag_rows(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Add ``broken_rules``: the sorted names of every row-level rule the row breaks.

    ``parents`` maps a referencing column to a DataFrame of the ids it may
    hold (column ``id``); a non-NULL value not among them breaks ``fk_<column>``.
    """
    flagged = df
    fk_conditions = []
    for column, ids in (parents or {}).items():
        marker = f"_has_{column}"
        known = ids.select(F.col("id").alias(f"_id_{column}")).distinct().withColumn(marker, F.lit(True))
        flagged = flagged.join(known, flagged[column] == known[f"_id_{column}"], "left").drop(f"_id_{column}")
        fk_conditions.append((f"fk_{column}", F.col(column).isNotNull() & F.col(marker).isNull(), marker))
    conditions = {name: cond for name, _, _, cond in row_checks(spec)} | {name: cond for name, cond, _ in fk_conditions}
    out = flagged.withColumn("broken_rules", F.array_sort(broken_names(conditions)))
    return out.drop(*[m for _, _, m in fk_conditions])


def parent_ids(tables: dict[str, DataFrame], child: str) -> dict[str, DataFrame]:
    """For each reference of ``child``, the ids its target table holds (column ``id``)."""
    out = {}
    for c, column, parent, parent_column in FOREIGN_KEYS:
        if c == child and parent in tables:
            out[column] = tables[parent].select(F.col(parent_column).alias("id"))
    return out


def source_violations(rows: dict[str, DataFrame], seen: dict[str, DataFrame]) -> DataFrame:
    """Every broken row-level rule of ``rows``, references checked against ``seen``."""
    out = None
    for name, df in rows.items():
        spec = SOURCES[name]
        flagged = flag_rows(df, spec, parent_ids(seen, name)).where(F.size("broken_rules") > 0)
        v = flagged.select(
            F.lit(name).alias("table_name"),
            F.col(spec.id_column).cast("bigint").alias("row_id"),
            _row_time(spec).alias("row_time"),
            F.explode("broken_rules").alias("rule"),
        )
        out = v if out is None else out.unionByName(v)
    return out


def bad_key_count(df: DataFrame, key: list[str]) -> DataFrame:
    """One row with ``n``: the number of key values that repeat or hold a NULL."""
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.count_if((F.col("_n") > 1) | null_key).alias("n"))


def require_no_conflicts(tables: dict[str, tuple[DataFrame, list[str]]]) -> None:
    """Raise if one key holds two different rows in any table, as a merge could not apply both."""
    probes = None
    for name, (df, key) in tables.items():
        bad = duplicate_keys(df, key).select(F.lit(name).alias("table_name"), F.to_json(F.struct(*key)).alias("key"))
        probes = bad if probes is None else probes.unionByName(bad)
    found = probes.limit(5).collect() if probes is not None else []
    if found:
        raise ValueError(f"different rows share one key in one extract: {[r.asDict() for r in found]}")


FACT_DIMENSION_KEYS = [
    ("date_key", "dim_date"),
    ("customer_key", "dim_customer"),
    ("product_key", "dim_product"),
    ("store_key", "dim_store"),
    ("payment_method_key", "dim_payment_method"),
]
