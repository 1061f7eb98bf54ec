"""Generic OLAP operators: summaries, rollups, cubes, grouping sets, rankings,
running totals, period growth, shares and z-score anomalies.

Each takes column names as arguments.  Additive measures are aggregated at the
finest grain before a rollup or cube expands the rows, windows are partitioned
wherever the report allows, and whole-table windows are only used over
aggregates whose size does not grow with the data (one row per month).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_average(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded half away from zero from the decimal quotient."""
    return F.round(total / count.cast("decimal(20,0)"), scale)


def percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """``part / whole * 100`` rounded; NULL when ``whole`` is 0 or NULL."""
    return F.round(F.try_divide(part * F.lit(100), F.nullif(whole, F.lit(0))), scale)


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    The one row is broadcast and joined on a constant key, so the plan is a
    broadcast hash join, never a cartesian product.
    """
    key = "_one"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(totals.withColumn(key, F.lit(1))), on=key, how="inner").drop(key)


def summarize(df: DataFrame, by: list[str], measures: dict[str, Column]) -> DataFrame:
    return df.groupBy(*by).agg(*[m.alias(n) for n, m in measures.items()])


def subtotals(df: DataFrame, levels: list[str], measures: dict[str, Column], pre_sums: list[str] | None = None) -> DataFrame:
    """Rollup over ``levels``: detail rows plus a subtotal per level prefix and a grand total.

    ``pre_sums`` names additive columns to sum at the finest grain first, so
    the rollup expands the aggregated rows instead of the input rows.
    """
    base = df
    if pre_sums:
        base = df.groupBy(*levels).agg(*[F.sum(c).alias(c) for c in pre_sums])
    return base.rollup(*levels).agg(*[m.alias(n) for n, m in measures.items()])


def cube(df: DataFrame, dims: list[str], measures: dict[str, Column], flags: dict[str, str] | None = None) -> DataFrame:
    """All 2^n groupings of ``dims``; ``flags`` names a 0/1 column per rolled-up dimension."""
    aggs = [m.alias(n) for n, m in measures.items()]
    for d, flag in (flags or {}).items():
        aggs.append(F.grouping(d).cast("int").alias(flag))
    return df.cube(*dims).agg(*aggs)


def slices(df: DataFrame, sets: list[list[str]], columns: list[str], measures: dict[str, Column]) -> DataFrame:
    """Aggregates for each grouping set; columns outside a set are NULL."""
    return df.groupingSets(sets, *columns).agg(*[m.alias(n) for n, m in measures.items()])


def rank_within(df: DataFrame, partition: list[str], measure: str, tie_breaker: str) -> DataFrame:
    """rank, dense rank and row number by ``measure`` descending within ``partition``;
    row numbers break ties by ``tie_breaker`` ascending."""
    w = Window.partitionBy(*partition).orderBy(F.col(measure).desc_nulls_last())
    wr = Window.partitionBy(*partition).orderBy(F.col(measure).desc_nulls_last(), F.col(tie_breaker).asc_nulls_last())
    return df.withColumns(
        {"rnk": F.rank().over(w).cast("int"), "dense_rnk": F.dense_rank().over(w).cast("int"), "row_num": F.row_number().over(wr).cast("int")}
    )


def running_total(df: DataFrame, partition: list[str], order: list[str], measure: str, out: str) -> DataFrame:
    """Cumulative sum of ``measure`` in ``order`` within ``partition``."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(measure).over(w))


def growth(df: DataFrame, order: list[str], measure: str, partition: list[str] | None = None) -> DataFrame:
    """``previous`` (the preceding row's measure) and ``pct`` change against it."""
    w = Window.partitionBy(*(partition or [])).orderBy(*order)
    prev = F.lag(measure, 1).over(w)
    return df.withColumn("previous", prev).withColumn(
        "pct", F.round(F.try_divide((F.col(measure) - F.col("previous")) * F.lit(100), F.nullif(F.col("previous"), F.lit(0))), 2)
    )


def shares(df: DataFrame, group: list[str], measure: str) -> DataFrame:
    """Percent of the grand total (``global_pct``) and of the group total (``group_pct``).

    The grand total is a one-row aggregate joined back by broadcast.  Group totals
    are summed before they are joined back, so no task holds a whole group.
    """
    total = df.agg(F.sum(measure).alias("_grand"))
    names = [f"_group{i}" for i in range(len(group))]
    sums = df.groupBy(*group).agg(F.sum(measure).alias("_in_group")).toDF(*names, "_in_group")
    same = reduce(and_, [F.col(g).eqNullSafe(F.col(n)) for g, n in zip(group, names)])
    return (
        with_totals(df.join(sums, same).drop(*names), total)
        .withColumn("global_pct", percent(F.col(measure), F.col("_grand")))
        .withColumn("group_pct", percent(F.col(measure), F.col("_in_group")))
        .drop("_grand", "_in_group")
    )


def zscores(df: DataFrame, measure: str, threshold: float = 2.0, partition: list[str] | None = None) -> DataFrame:
    """Mean, sample deviation (0 for one row), |z| and an ANOMALIA!/OK status per row.

    The status compares unrounded values; mean, std and z are rounded to 2 places.
    """
    w = Window.partitionBy(*(partition or []))
    x = F.col(measure).cast("double")
    mean = F.avg(x).over(w)
    std = F.coalesce(F.stddev_samp(x).over(w), F.lit(0.0))
    out = df.withColumn("_mean", mean).withColumn("_std", std)
    dev = F.abs(x - F.col("_mean"))
    return out.select(
        *df.columns,
        F.round(F.col("_mean"), 2).alias("mean"),
        F.round(F.col("_std"), 2).alias("std"),
        F.round(F.try_divide(dev, F.nullif(F.col("_std"), F.lit(0.0))), 2).alias("z_score"),
        F.when(dev > F.lit(threshold) * F.col("_std"), F.lit("ANOMALIA!")).otherwise(F.lit("OK")).alias("status"),
    )
