"""Data-quality jobs over the seven raw feeds: typed loading, constraint checks,
profiling, the quality gate and the conformed source snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import profile, quality
from starmart.operators.latest import latest_rows
from starmart.schema import SOURCES
from starmart.session import new_work_dir
from starmart.sources.raw import read_source, typed_load

TABLE_ORDER = ["order_lines", "order_headers", "payments", "products", "customers", "stores", "categories"]


def sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {n: read_source(spark, source_dir, n) for n in TABLE_ORDER}


def typed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows in their declared types, empty strings as NULL, nothing else changed."""
    return typed_load(spark, source_dir, "customers")


def check_required(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_required(sources(spark, source_dir))


def check_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_rules(sources(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique(sources(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_foreign_keys(sources(spark, source_dir))


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values, minimum and maximum of every raw column."""
    return profile.profile_tables(sources(spark, source_dir), exact=True)


def approx_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """As :func:`table_profile`, with distinct counts estimated by HyperLogLog sketches."""
    return profile.profile_tables(sources(spark, source_dir), exact=False)


def flagged_sources(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each raw table with ``broken_rules``: required, size, value and reference rules."""
    return {name: quality.flag_rows(df, SOURCES[name], quality.parent_ids(tables, name)) for name, df in tables.items()}


def gate_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Split every table into published and quarantined rows, written under ``root/staged``.

    A row is quarantined when it breaks a row rule or refers to an id that no row
    of the target table holds, quarantined rows of the target included: one bad
    parent doesn't condemn its children.  Returns the staged folder of each
    table, partitioned by ``outcome``.
    """
    paths: dict[str, str] = {}
    for name, flagged in flagged_sources(tables).items():
        outcome = F.when(F.size("broken_rules") > 0, F.lit("quarantined")).otherwise(F.lit("published"))
        paths[name] = f"{root}/staged/{name}"
        flagged.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(paths[name])
    return paths


def quality_gate(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine every row that breaks a rule, publish the rest, and count both per table.

    Every table is checked and written to a staging folder (see
    :func:`gate_tables`); the report of counts and the list of staged folders
    are written last, after all checks ran.  Uniqueness violations are
    reported alongside but quarantine nothing.
    """
    root = out_dir or new_work_dir(spark, "quality-gate")
    tables = sources(spark, source_dir)
    paths = gate_tables(spark, tables, root)
    quality.check_unique(tables).write.mode("errorifexists").parquet(f"{root}/unique_violations")
    report = None
    for name, path in paths.items():
        c = spark.read.parquet(path).groupBy().agg(
            F.count(F.lit(1)).alias("rows_in"), F.count_if(F.col("outcome") == "quarantined").alias("rows_quarantined")
        ).select(F.lit(name).alias("table_name"), "rows_in", "rows_quarantined")
        report = c if report is None else report.unionByName(c)
    report = report.withColumn("rows_published", F.col("rows_in") - F.col("rows_quarantined"))
    report.write.mode("errorifexists").parquet(f"{root}/report")
    spark.createDataFrame(list(paths.items()), "table_name string, path string").write.mode("errorifexists").parquet(f"{root}/staged_paths")
    return spark.read.parquet(f"{root}/report")


def gate_outputs(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Published rows (unchanged) and quarantined rows (with rule names) of one gated table."""
    path = spark.read.parquet(f"{root}/staged_paths").where(F.col("table_name") == name).first().path
    staged = spark.read.parquet(path)
    published = staged.where(F.col("outcome") == "published").drop("outcome", "broken_rules")
    quarantined = staged.where(F.col("outcome") == "quarantined").drop("outcome")
    return published, quarantined


def current_state(name: str, df: DataFrame) -> DataFrame:
    """One row per id: the latest version for versioned feeds, any copy otherwise."""
    spec = SOURCES[name]
    if spec.time_column:
        return latest_rows(df.distinct(), spec.id_column, spec.time_column)
    return df.dropDuplicates([spec.id_column])


def source_snapshot_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conform, validate and publish the current state of every raw feed.

    Rows are read with their declared types (empty text as NULL), rows the
    quality gate quarantines are left out, and each table is reduced to one
    row per id.
    """
    root = out_dir or new_work_dir(spark, "source-snapshot")
    tables = {n: typed_load(spark, source_dir, n) for n in TABLE_ORDER}
    staged = gate_tables(spark, tables, f"{root}/gate")
    rows = []
    for name in TABLE_ORDER:
        valid = spark.read.parquet(staged[name]).where(F.col("outcome") == "published").drop("outcome", "broken_rules")
        path = f"{root}/{name}"
        current_state(name, valid).write.mode("errorifexists").parquet(path)
        rows.append(
            spark.read.parquet(path).groupBy().agg(F.count(F.lit(1)).alias("current_rows")).select(
                F.lit(name).alias("table_name"), F.lit(path).alias("path"), "current_rows"
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    ins = None
    for name in TABLE_ORDER:
        df = spark.read.parquet(staged[name])
        c = df.groupBy().agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(F.col("outcome") == "quarantined").alias("rows_rejected"))
        c = c.select(F.lit(name).alias("table_name"), "rows_in", "rows_rejected")
        ins = c if ins is None else ins.unionByName(c)
    return ins.join(out, on="table_name", how="inner")

