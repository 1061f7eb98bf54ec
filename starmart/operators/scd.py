"""Slowly changing dimensions as functions from old state to new state.

Parquet has no MERGE or UPDATE, so every load here takes the current dimension
(or ``None`` for a first load) plus the extract rows not applied yet, and
returns the whole new dimension, which the caller writes as a new snapshot.

* :func:`insert_missing` appends rows whose key is absent (a dictionary load).
* :func:`scd1` overwrites attributes in place (type 1).
* :func:`scd3` overwrites but remembers the previous value of one column (type 3).
* :func:`scd2` keeps a version per change of the tracked columns (type 2).
* :func:`lookup_version` attaches the version valid at a point in time.

Extracts are applied in time order.  The type-1 and type-3 results only need
the latest row and the last change, which are plain aggregates.  A type-2
history is a fold over one key's extracts in time order; it runs JVM-side as
one ``aggregate`` over the key's extracts, which are few per key because a row
is only sent when something changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import assign_keys

FAR_FUTURE = "9999-12-31 00:00:00"


def _ts(value) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def insert_missing(target: DataFrame | None, source: DataFrame, key: list[str], key_column: str | None = None, base: int = 0) -> DataFrame:
    """Append the source rows whose key is not in the target; never update."""
    new = source if target is None else source.join(target.select(*key), on=key, how="left_anti")
    if key_column:
        new = assign_keys(new, key_column, key, base).select(key_column, *[c for c in source.columns])
    return new if target is None else target.unionByName(new)


def scd1(
    target: DataFrame | None,
    source: DataFrame,
    key: list[str],
    attributes: list[str],
    order_by: str,
    key_column: str,
    base: int,
    applies: Column | None = None,
) -> DataFrame:
    """Type-1 upsert of extract rows applied in ``order_by`` order.

    Rows where ``applies`` is false change nothing.  A key gets the attributes
    of its latest applying row, NULLs included, and keeps its surrogate key;
    target rows without applying source rows stay as they were.
    """
    rows = source if applies is None else source.where(applies)
    latest = rows.groupBy(*key).agg(
        F.max(F.struct(F.col(order_by), *[F.col(a) for a in attributes])).alias("_r"),
        F.min(order_by).alias("_first"),
    )
    latest = latest.select(*key, "_first", *[F.col(f"_r.{a}").alias(a) for a in attributes], F.lit(True).alias("_in_src"))
    if target is None:
        merged = latest.withColumn(key_column, F.lit(None).cast("bigint"))
    else:
        t = target.alias("t")
        s = latest.alias("s")
        merged = t.join(s, on=key, how="full_outer").select(
            *key,
            F.col(f"t.{key_column}").alias(key_column),
            F.col("s._first").alias("_first"),
            *[F.when(F.col("s._in_src"), F.col(f"s.{a}")).otherwise(F.col(f"t.{a}")).alias(a) for a in attributes],
        )
    return _key_new_rows(merged, key_column, ["_first", *key], base, [key_column, *key, *attributes])


def _key_new_rows(df: DataFrame, key_column: str, order_by: list[str], base: int, columns: list[str]) -> DataFrame:
    """Give rows with a NULL key a new one, ordered by ``order_by``; keep the others."""
    old = df.where(F.col(key_column).isNotNull()).select(*columns)
    new = assign_keys(df.where(F.col(key_column).isNull()).drop(key_column), key_column, order_by, base)
    return old.unionByName(new.select(*columns))


def scd3(
    target: DataFrame | None,
    source: DataFrame,
    key: list[str],
    tracked: str,
    previous: str,
    changed_at: str,
    order_by: str,
    attributes: list[str],
    key_column: str,
    base: int,
) -> DataFrame:
    """Type-3 load: overwrite, remembering the value ``tracked`` had before its last change.

    Source rows are applied in ``order_by`` order, identical rows once.  A row
    whose ``tracked`` differs from the stored value moves the stored value to
    ``previous`` and sets ``changed_at`` to the row's time.  New keys start with
    both NULL.  Each row's ``attributes`` (and ``tracked``) are overwritten.
    """
    values = [tracked, *attributes]
    src = source.select(*key, order_by, *values).distinct().select(
        *key,
        F.lit(1).alias("_rank"),
        F.col(order_by).alias("_t"),
        *values,
        F.lit(None).cast("bigint").alias(key_column),
        F.lit(None).cast("string").alias(previous),
        F.lit(None).cast("timestamp_ntz").alias(changed_at),
    )
    rows = src
    if target is not None:
        state = target.select(
            *key,
            F.lit(0).alias("_rank"),
            F.lit(None).cast("timestamp_ntz").alias("_t"),
            *values,
            key_column,
            previous,
            changed_at,
        )
        rows = state.unionByName(src)
    # Extracts per key are few (one per change), so ordering them per key is cheap.
    w = Window.partitionBy(*key).orderBy("_rank", "_t")
    before = F.lag(tracked).over(w)
    flagged = rows.withColumn("_before", before).withColumn(
        "_changed", (F.col("_rank") == 1) & F.col("_before").isNotNull() & (F.col(tracked) != F.col("_before"))
    )
    agg = flagged.groupBy(*key).agg(
        F.max(F.struct("_rank", "_t", *values)).alias("_latest"),
        F.max(F.when(F.col("_changed"), F.struct(F.col("_t").alias("at"), F.col("_before").alias("prev")))).alias("_change"),
        F.max(F.when(F.col("_rank") == 0, F.struct(key_column, previous, changed_at))).alias("_state"),
        F.min(F.when(F.col("_rank") == 1, F.col("_t"))).alias("_first"),
    )
    merged = agg.select(
        *key,
        F.col(f"_state.{key_column}").alias(key_column),
        "_first",
        *[F.col(f"_latest.{v}").alias(v) for v in values],
        F.coalesce(F.col("_change.prev"), F.col(f"_state.{previous}")).alias(previous),
        F.when(F.col("_change").isNotNull(), F.col("_change.at")).otherwise(F.col(f"_state.{changed_at}")).alias(changed_at),
    )
    return _key_new_rows(merged, key_column, ["_first", *key], base, [key_column, *key, tracked, previous, changed_at, *attributes])


def scd2(
    target: DataFrame | None,
    source: DataFrame,
    key: str,
    tracked: list[str],
    carried: list[str],
    order_by: str,
    key_column: str,
    base: int,
    defaults: dict[str, str],
    initial_valid_from=None,
) -> DataFrame:
    """Type-2 load: one version per change of the ``tracked`` columns.

    ``source`` holds the extract rows that apply (callers drop banned or
    incomplete rows), identical rows once.  Per key, in ``order_by`` order:
    a row whose non-NULL tracked value differs from the open version closes it
    (``valid_to`` = row time minus one day, ``is_current`` 0), and a key without
    an open version gets a new one from the row, valid from the row time (or
    ``initial_valid_from`` for the key's first version) to 9999-12-31.
    NULL tracked or carried values take ``defaults`` in a new version.
    ``created_at`` records the row time that created each version.
    """
    values = [*tracked, *carried]
    vtypes = dict(source.dtypes)

    def version(vkey: Column, valid_from: Column, valid_to: Column, current: int, created: Column, vals: dict) -> Column:
        return F.struct(
            vkey.cast("bigint").alias(key_column),
            valid_from.cast("timestamp_ntz").alias("valid_from"),
            valid_to.cast("timestamp_ntz").alias("valid_to"),
            F.lit(current).cast("int").alias("is_current"),
            created.cast("timestamp_ntz").alias("created_at"),
            *[vals[v].cast(vtypes[v]).alias(v) for v in values],
        )

    def opened(r: Column, valid_from: Column) -> Column:
        vals = {v: (F.coalesce(r[v], F.lit(defaults[v])) if v in defaults else r[v]) for v in values}
        return version(F.lit(None), valid_from, _ts(FAR_FUTURE), 1, r["_t"], vals)

    def closed(cur: Column, r: Column) -> Column:
        return version(
            cur[key_column], cur["valid_from"], r["_t"] - F.make_dt_interval(F.lit(1)), 0, cur["created_at"], {v: cur[v] for v in values}
        )

    def step(acc: Column, r: Column) -> Column:
        n = F.size(acc)
        cur = F.try_element_at(acc, F.lit(-1))
        changed = F.lit(False)
        for t in tracked:
            changed = changed | (r[t].isNotNull() & (r[t] != cur[t]))
        first_from = r["_t"] if initial_valid_from is None else _ts(initial_valid_from)
        return (
            F.when(n == 0, F.array(opened(r, first_from)))
            .when(changed, F.concat(F.slice(acc, F.lit(1), n - 1), F.array(closed(cur, r)), F.array(opened(r, r["_t"]))))
            .otherwise(acc)
        )

    rows = source.select(key, F.col(order_by).alias("_t"), *values).distinct()
    histories = _change_rows(rows, key, tracked).groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("_t", *values))).alias("_rows")
    )

    empty = F.array().cast(
        "array<struct<{}:bigint,valid_from:timestamp_ntz,valid_to:timestamp_ntz,is_current:int,created_at:timestamp_ntz,{}>>".format(
            key_column, ",".join(f"{v}:{vtypes[v]}" for v in values)
        )
    )
    if target is not None:
        open_now = target.where(F.col("is_current") == 1).select(
            key,
            version(F.col(key_column), F.col("valid_from"), F.col("valid_to"), 1, F.col("created_at"), {v: F.col(v) for v in values}).alias("_open"),
        )
        histories = histories.join(open_now, on=key, how="left")
        init = F.when(F.col("_open").isNotNull(), F.array("_open")).otherwise(empty)
    else:
        init = empty
    folded = histories.select(key, F.explode(F.aggregate("_rows", init, step)).alias("_v"))
    changed_versions = folded.select(key, "_v.*")

    columns = [key_column, key, *values, "valid_from", "valid_to", "is_current", "created_at"]
    if target is not None:
        touched = rows.select(key).distinct()
        untouched = target.where(F.col("is_current") == 0).unionByName(
            target.where(F.col("is_current") == 1).join(touched, on=key, how="left_anti")
        )
        merged = untouched.select(*columns).unionByName(changed_versions.select(*columns))
    else:
        merged = changed_versions.select(*columns)
    return _key_new_rows(merged, key_column, ["created_at", key], base, columns)


def _change_rows(rows: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """The rows of a type-2 source that can open a version.

    A row whose tracked values equal (NULLs included) those of the key's
    previous row cannot open one: every non-NULL value it holds already
    matches the open version.  Dropping such rows before the per-key fold
    keeps each key's gathered rows to its first row and its changes, so a key
    resent in every extract does not pile its unchanged rows into one task.
    Rows that share a time with a neighbour are kept, since the fold orders
    them by their values and the previous row would then be ambiguous.
    """
    w = Window.partitionBy(key).orderBy("_t")
    same = F.lit(True)
    for t in tracked:
        same = same & F.col(t).eqNullSafe(F.lag(t).over(w))
    prev_t = F.lag("_t").over(w)
    tie = (prev_t == F.col("_t")) | (prev_t == F.lag("_t", 2).over(w)) | (F.lead("_t").over(w) == F.col("_t"))
    keep = prev_t.isNull() | F.coalesce(tie, F.lit(False)) | ~same
    return rows.withColumn("_keep", keep).where("_keep").drop("_keep")


def closed_versions(dim: DataFrame) -> DataFrame:
    """Versions a type-2 load has closed."""
    return dim.where(F.col("is_current") == 0)


def lookup_version(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    at: Column,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    half_open: bool = False,
) -> DataFrame:
    """Inner join each row to the version of its key valid at ``at``.

    Both ends are inclusive unless ``half_open`` (then ``valid_to`` is
    exclusive).  Rows without such a version are dropped.  It plans as an
    equi-join on the key with the interval as a residual condition.
    """
    r = rows.alias("_row")
    v = versions.alias("_ver")
    cond = F.col(f"_row.{key}") == F.col(f"_ver.{key}")
    cond = cond & (at >= F.col(f"_ver.{valid_from}"))
    cond = cond & ((at < F.col(f"_ver.{valid_to}")) if half_open else (at <= F.col(f"_ver.{valid_to}")))
    return r.join(v, cond, "inner")
