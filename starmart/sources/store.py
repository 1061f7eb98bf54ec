"""Warehouse storage: snapshots, appends and a commit log.

Parquet has no transactions, so a warehouse is a folder of immutable pieces:

* a dimension is rewritten as a whole snapshot in a new folder per load;
* the fact table and quarantine grow by one new folder per load;
* a load becomes visible only when its commit record is written, listing the
  folders that make up each table after it.

Readers follow the latest commit, so a load that stops half way leaves nothing
visible and a restart writes fresh folders; nothing is ever overwritten while
it may be read.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("as_of", T.StringType()),
        T.StructField("tables", T.StringType()),
        T.StructField("schemas", T.StringType()),
        T.StructField("seen", T.StringType()),
        T.StructField("last_key", T.LongType()),
    ]
)


@dataclass
class Commit:
    run_id: int
    as_of: str | None
    tables: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    seen: dict = field(default_factory=dict)  # per feed, rows seen and their newest stamp; the digest of all files
    last_key: int = 0  # largest surrogate key given so far


def _commit_of(row) -> Commit:
    return Commit(row.run_id, row.as_of, json.loads(row.tables), json.loads(row.schemas or "{}"), json.loads(row.seen or "{}"), row.last_key or 0)


class Warehouse:
    """A warehouse rooted at one folder, with its tables as committed pieces."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._last: Commit | None = None
        self._loaded = False

    # -- commit log -------------------------------------------------------
    def _commit_dir(self) -> str:
        return f"{self.root}/_commits"

    def last_commit(self) -> Commit | None:
        if not self._loaded:
            try:
                log = self.spark.read.schema(_COMMIT_SCHEMA).option("recursiveFileLookup", "true").json(self._commit_dir())
                rows = log.orderBy(F.desc("run_id")).limit(1).collect()
            except AnalysisException:
                rows = []
            if rows:
                self._last = _commit_of(rows[0])
            self._loaded = True
        return self._last

    def commits(self) -> list[Commit]:
        """All published loads, oldest first."""
        if self.last_commit() is None:
            return []
        log = self.spark.read.schema(_COMMIT_SCHEMA).option("recursiveFileLookup", "true").json(self._commit_dir())
        return [_commit_of(r) for r in log.orderBy("run_id").collect()]

    def commit(
        self,
        run_id: int,
        as_of: str | None,
        tables: dict[str, list[str]],
        schemas: dict[str, T.StructType] | None = None,
        seen: dict[str, list] | None = None,
        last_key: int = 0,
    ) -> Commit:
        """Publish a load: after this, readers see ``tables`` (with their schemas, if given)."""
        last_key = max(last_key, self.last_key())
        known = dict(self._last.schemas) if self._last else {}
        known.update({k: v.json() for k, v in (schemas or {}).items()})
        known = {k: v for k, v in known.items() if k in tables}
        return self.commit_all([Commit(run_id, as_of, dict(tables), known, seen or {}, last_key)])

    def commit_all(self, records: list[Commit]) -> Commit:
        """Publish several loads in order, by one file; readers see all of them or none."""
        rows = [
            (c.run_id, c.as_of, json.dumps(c.tables, sort_keys=True), json.dumps(c.schemas, sort_keys=True), json.dumps(c.seen), c.last_key)
            for c in records
        ]
        values = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, _COMMIT_SCHEMA)]) for row in rows]
        log = self.spark.range(1).select(F.inline(F.array(*values)))
        log.coalesce(1).write.json(f"{self._commit_dir()}/run-{records[-1].run_id:06d}-{uuid.uuid4().hex[:8]}")
        self._last, self._loaded = records[-1], True
        return self._last

    def last_key(self) -> int:
        """The largest surrogate key given so far; the next load's keys start above it."""
        last = self.last_commit()
        return last.last_key if last else 0

    # -- tables -----------------------------------------------------------
    def paths(self, table: str) -> list[str]:
        c = self.last_commit()
        return list(c.tables.get(table, [])) if c else []

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The committed content of ``table``; ``None`` if it was never written."""
        paths = self.paths(table)
        if not paths:
            if schema is None:
                return None
            # Unlike an empty Python list, this starts no Python workers.
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        reader = self.spark.read
        stored = self.last_commit().schemas.get(table)
        if schema is None and stored:
            schema = T.StructType.fromJson(json.loads(stored))
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def new_piece(self, table: str, run_id: int) -> str:
        return f"{self.root}/{table}/run-{run_id:06d}-{uuid.uuid4().hex[:8]}"

    def write_piece(self, table: str, run_id: int, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a fresh folder of ``table``; not visible until committed."""
        path = self.new_piece(table, run_id)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path
