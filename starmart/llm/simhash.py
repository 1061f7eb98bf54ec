"""SimHash near-duplicates: exact fingerprint links found tile by tile.

Each document gets a 64-bit SimHash over its word shingles.  Distinct
fingerprints are laid out in tiles by the population counts of their four
16-bit quarters.  Two fingerprints that differ in at most r bits have counts
that differ by at most r in total, so only such tile pairs are compared, each
exactly, with a numpy exclusive-or and bit counts.  Large tiles are split into
parts, so no task holds more than two parts at a time.

A tile pair reports a spanning forest of its links, not every pair, so a group
of thousands of near copies yields a few links per member and its connected
component stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components, keep_on_disk
from starmart.llm.workers import share_package, text_function

HASH_SEED = 42
TILE_PART = 2048  # fingerprints compared at once on either side
UPPER_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    A-Z are lower-cased and words are split at ASCII white space.  Repeated
    shingles count each time.  A text of fewer words has one shingle.
    """
    words = text.encode().translate(UPPER_TO_LOWER).split()
    if not words:
        return 0
    windows = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, windows), repeat(HASH_SEED)), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        chunk = hashes[start : start + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(chunk, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """SimHash of each text; a NULL text counts as empty."""
    return text_function(lambda value: fingerprint(value or "", shingle_words), "long")(text)


def _quarters(value: Column) -> list[Column]:
    return [F.bit_count(F.shiftrightunsigned(value, 16 * i).bitwiseAND(0xFFFF)) for i in range(4)]


def _near_tiles(distance: int) -> list[tuple[int, ...]]:
    """Steps between the quarter counts of tiles that can hold links; of a pair, only the later tile."""
    steps = product(range(-distance, distance + 1), repeat=4)
    return [s for s in steps if sum(map(abs, s)) <= distance and s >= (0, 0, 0, 0)]


def link_parts(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """Component label of every element of a, then b, when elements at most ``distance`` bits apart are linked."""
    labels = np.arange(len(a) + len(b))
    for start in range(0, len(a), 256):
        near = np.bitwise_count(a[start : start + 256, None] ^ b[None, :]) <= distance
        for row in np.flatnonzero(near.any(axis=1)):
            joined = np.append(np.flatnonzero(near[row]) + len(a), start + row)
            old = np.unique(labels[joined])
            if len(old) > 1:
                labels[np.isin(labels, old)] = old[0]
    return labels


def _compare(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            columns = [batch.column(name) for name in ("prints", "nodes", "other_prints", "other_nodes")]
            for i in range(batch.num_rows):
                a, a_nodes, b, b_nodes = (c[i].values.to_numpy(zero_copy_only=False) for c in columns)
                labels = link_parts(a.view(np.uint64), b.view(np.uint64), distance)
                nodes = np.concatenate([a_nodes, b_nodes])
                links.append(np.stack([nodes, nodes[labels]]))
            found = np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.int64)
            found = np.unique(found[:, found[0] != found[1]], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])

    return run


def fingerprint_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``distance`` bits apart.

    ``nodes`` has distinct ``fingerprint`` values, each with a long ``node``.
    """
    share_package(nodes.sparkSession)
    counts = _quarters(F.col("fingerprint"))
    tiles = nodes.withColumns({f"q{i}": c for i, c in enumerate(counts)})
    keys = [f"q{i}" for i in range(4)]
    sizes = tiles.groupBy(*keys).agg(F.ceil(F.count("*") / F.lit(TILE_PART)).cast("int").alias("parts"))
    dealt = tiles.join(sizes, keys).withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
    rows = F.collect_list(F.struct("fingerprint", "node"))
    parts = dealt.groupBy(*keys, "part").agg(rows.alias("rows"))
    parts = keep_on_disk(
        parts.select(*keys, "part", F.col("rows.fingerprint").alias("prints"), F.col("rows.node").alias("nodes"))
    )

    steps = F.array(*[F.struct(*[F.lit(d).alias(f"d{i}") for i, d in enumerate(s)]) for s in _near_tiles(distance)])
    near = parts.select(*[F.col(k).alias(f"own_{k}") for k in keys], F.col("part").alias("own_part"))
    near = near.withColumn("step", F.explode(steps))
    near = near.select("*", *[(F.col(f"own_q{i}") + F.col(f"step.d{i}")).alias(f"q{i}") for i in range(4)])
    near = near.join(parts.select(*keys, "part"), keys)
    own = F.struct(*[f"own_{k}" for k in keys]) == F.struct(*keys)
    near = near.where(~own | (F.col("part") >= F.col("own_part")))

    left = parts.toDF(*[f"own_{k}" for k in keys], "own_part", "prints", "nodes")
    right = parts.toDF(*keys, "part", "other_prints", "other_nodes")
    pairs = near.join(left, [f"own_{k}" for k in keys] + ["own_part"]).join(right, [*keys, "part"])
    return pairs.select("prints", "nodes", "other_prints", "other_nodes").mapInArrow(
        _compare(distance), "a long, b long"
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    the component id is the smallest document id reachable over links.  Texts
    without words share fingerprint 0.  Rows that repeat an id are all returned, and
    the id links their texts if it is the smallest of both; a row without an id links nothing and gets a NULL component.
    """
    prints = keep_on_disk(
        docs.select(F.col(doc_id).alias("doc_id"), fingerprint_column(F.col(text), shingle_words).alias("fingerprint"))
    )
    nodes = prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    roots = connected_components(fingerprint_links(nodes, distance))
    of_print = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    found = prints.join(of_print, "fingerprint", "left")
    return found.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def one_per_group(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """The documents that stay when each group of near-duplicates keeps its smallest id.

    Rows without an id can't be matched and stay.  Where an id stands on several texts,
    only those that repeat a smaller id's text go, and one of the others stays.
    """
    groups = near_duplicates(docs, shingle_words, distance)
    extra = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id", F.col("fingerprint").alias("_print"))
    alone = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    marked = docs.withColumns({"_alone": alone, "_print": fingerprint_column(F.col("text"), shingle_words)})
    kept = marked.join(extra.distinct(), ["doc_id", "_print"], "left_anti")
    return kept.dropDuplicates(["doc_id", "_alone"]).select(*docs.columns)
