"""Surrogate keys that are unique, never reused and ordered by load.

A global ``row_number`` would pull every new row into one task.  Instead the
new rows are range-partitioned on the ordering columns and numbered with
``monotonically_increasing_id``: partition ``p`` holds only rows ordered after
those of partition ``p - 1``, and its ids start at ``p << 33``, so ids grow with
the ordering across the whole table without any single-task step.  Ids have
gaps, which surrogate keys allow.  Each load starts above ``base``, the largest
key given so far, so neither the number of tasks nor the number of loads can
make a key repeat, and a key, once written, is never recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION_BITS = 33  # of monotonically_increasing_id; the partition's number stands above them


def largest_key(df: DataFrame, key_column: str) -> int:
    """The largest key of a table, the base of its next load; 0 for an empty one."""
    return df.agg(F.max(key_column)).first()[0] or 0


def assign_keys(df: DataFrame, key_column: str, order_by: list, base: int) -> DataFrame:
    """Add ``key_column`` = ``base`` + a positive id increasing with ``order_by``."""
    cols: list[Column] = [F.col(c) if isinstance(c, str) else c for c in order_by]
    # Without a partition count adaptive execution merges neighbouring small ranges, which keeps their order.
    ordered = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    return ordered.withColumn(key_column, F.lit(base).cast("bigint") + F.monotonically_increasing_id() + F.lit(1))


def unique_keys(df: DataFrame, key_column: str, base: int) -> DataFrame:
    """Add ``key_column`` = ``base`` + a positive id unique within ``df``, without any shuffle.

    ``monotonically_increasing_id`` puts the partition number in the high bits,
    so ids never collide across tasks, and a retried task rewrites its whole
    partition with ids of its own.  Use it where keys need no order.
    """
    return df.withColumn(key_column, F.lit(base).cast("bigint") + F.monotonically_increasing_id() + F.lit(1))


def dense_ids(df: DataFrame, column: str, id_column: str, path: str) -> DataFrame:
    """The distinct values of ``column`` numbered from 0 without gaps, for libraries that need small integers.

    Every task numbers its own values; the counts of the tasks before give its offset.
    The values are written to the new folder ``path``, so that a retried task can't number them differently.
    """
    df.select(column).distinct().withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    placed = df.sparkSession.read.parquet(path).select(
        column, F.shiftright("_place", POSITION_BITS).alias("_task"), F.col("_place").bitwiseAND((1 << POSITION_BITS) - 1).alias("_place")
    )
    offsets, total = [], 0
    for task, count in sorted(map(tuple, placed.groupBy("_task").count().collect())):
        offsets.append((task, total))
        total += count
    # One row per task.
    starts = F.broadcast(df.sparkSession.createDataFrame(offsets, "_task long, _start long"))
    return placed.join(starts, "_task").select(column, (F.col("_start") + F.col("_place")).alias(id_column))
