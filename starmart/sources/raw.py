"""Typed reads of the raw feeds.

A feed is read as Parquet and brought to its declared schema.  Reading never
drops or repairs a row; finding bad rows is the checks' job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schema import SOURCES, TableSpec


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _typed(column: str, dtype: T.DataType, empty_as_null: bool) -> Column:
    c = F.col(column)
    if isinstance(dtype, T.StringType) and empty_as_null:
        c = F.when(F.length(c) == 0, F.lit(None).cast("string")).otherwise(c)
    return c.cast(dtype).alias(column)


def conform(df: DataFrame, spec: TableSpec, empty_as_null: bool = True) -> DataFrame:
    """Cast every declared column to its type; optionally turn '' into NULL.

    Columns missing from ``df`` come out as typed NULLs, so a feed that omits
    an optional column still has the declared shape (see :func:`apply_defaults`
    to fill omitted columns instead).  Text is otherwise kept exactly.
    """
    present = set(df.columns)
    cols = []
    for name, dtype in spec.columns:
        if name in present:
            cols.append(_typed(name, dtype, empty_as_null))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add each declared column the feed omits, filled with its default.

    Only absent columns are filled; an explicit NULL in a column that was sent
    stays NULL.  Absent columns without a default become typed NULLs.
    """
    present = set(df.columns)
    additions = {}
    for name, dtype in spec.columns:
        if name not in present:
            default = spec.defaults.get(name)
            additions[name] = F.lit(default).cast(dtype)
    return df.withColumns(additions) if additions else df


def read_source(spark: SparkSession, source_dir: str, name: str, empty_as_null: bool = False) -> DataFrame:
    """Read one raw feed with its declared column types."""
    spec = SOURCES[name]
    return conform(spark.read.parquet(table_path(source_dir, name)), spec, empty_as_null=empty_as_null)


def typed_load(spark: SparkSession, source_dir: str, name: str = "customers") -> DataFrame:
    """A raw feed conformed to its declared schema, empty strings as NULL."""
    return read_source(spark, source_dir, name, empty_as_null=True)


def seen_before(df: DataFrame, name: str, as_of) -> DataFrame:
    """The rows of a feed that had arrived before ``as_of``.

    Versioned feeds are cut on their extract or arrival time, payments on their
    date; categories carry no time and are always visible.  ``None`` sees all.
    """
    if as_of is None:
        return df
    spec = SOURCES[name]
    if spec.time_column:
        return df.where(F.col(spec.time_column) < F.lit(as_of).cast("timestamp_ntz"))
    if name == "payments":
        return df.where(F.col("payment_date").cast("timestamp_ntz") < F.lit(as_of).cast("timestamp_ntz"))
    return df
