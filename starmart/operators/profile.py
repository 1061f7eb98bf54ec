"""Column profiles: rows, NULLs, distinct values, minimum and maximum per column.

One pass per table counts rows and NULLs and takes each column's minimum and
maximum in its own type (numbers numerically, dates and times chronologically,
text by code point), written as text afterwards.

Exact distinct counts come from one scan per column that reads that column
alone, so the shuffle holds its distinct values and no row is copied per
column.  The estimated profile instead adds a HyperLogLog sketch per column to
the one pass.  A sketch holds the hashes of its first values one by one, so
small counts are exact unless two hashes collide (for 100 values, less than
once in 10,000 columns).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# log2 of the HyperLogLog sketch size: 2**14 buckets, about 0.8% standard error.
HLL_LG_K = 14


def distinct_sketch(c: Column, dtype: T.DataType) -> Column:
    """A DataSketches HLL sketch of the non-NULL values (types it cannot take are hashed as text)."""
    if not isinstance(dtype, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        c = c.cast("string")
    return F.hll_sketch_agg(c, HLL_LG_K)


def _column_stats(name: str, df: DataFrame, estimate: bool) -> DataFrame:
    """Rows, NULLs, minimum and maximum of every column in one pass, with the estimated distinct count if asked for."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [F.count(c).alias(f"_n{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
        if estimate:
            aggs.append(F.hll_sketch_estimate(distinct_sketch(c, f.dataType)).alias(f"_d{i}"))
    per_column = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                (F.col("_rows") - F.col(f"_n{i}")).alias("null_count"),
                F.col(f"_lo{i}").cast("string").alias("min_value"),
                F.col(f"_hi{i}").cast("string").alias("max_value"),
                *([F.col(f"_d{i}").cast("double").alias("distinct_estimate")] if estimate else []),
            )
            for i, f in enumerate(fields)
        ]
    )
    return df.agg(*aggs).select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"), F.inline(per_column))


def _distinct_counts(name: str, df: DataFrame) -> list[DataFrame]:
    return [
        df.agg(F.count_distinct(c).alias("distinct_count")).select(
            F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "distinct_count"
        )
        for c in df.columns
    ]


def profile_tables(tables: dict[str, DataFrame], exact: bool = True) -> DataFrame:
    """One row per table and column with its statistics.

    With ``exact=False`` the distinct count is an estimate named
    ``distinct_estimate`` (a double).
    """
    stats = reduce(DataFrame.unionByName, [_column_stats(n, df, not exact) for n, df in tables.items()])
    distinct = "distinct_estimate"
    if exact:
        distinct = "distinct_count"
        counts = reduce(DataFrame.unionByName, [c for n, df in tables.items() for c in _distinct_counts(n, df)])
        stats = stats.join(counts, on=["table_name", "column_name"])
    return stats.select("table_name", "column_name", "row_count", "null_count", distinct, "min_value", "max_value")
