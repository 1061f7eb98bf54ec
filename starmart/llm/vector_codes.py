"""Vector code compression: product codes whose codebooks are learned by Lloyd rounds over cover trees.

Vectors become integers and are cut into equal parts.  Each part position has a
codebook of a few entries, and a vector's code lists the nearest entry of every
part.

Each block of vectors is laid out once, as a cover tree per part position: the
points of a node lie within its radius around its first point and stand side by
side, so that cumulative sums give the sum of any node's points.  In a round, a
whole subtree goes to an entry if the triangle inequality shows that no other
entry can be as near to any of its points.  Only nodes in doubt are opened, down
to points that are compared exactly.  Tasks return one sum and count per entry,
so that a round moves little data however many vectors there are.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import keep_on_disk
from starmart.llm.workers import share_package

BLOCK = 4096  # vectors whose parts share a tree
LEAF = 8  # nodes of so few points are not split
LARGEST = 65536.0  # components beyond this would not leave room for exact 64-bit distances
ROUNDING = 1e-6  # more than the rounding error of any distance


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=-1).astype(np.float64))


def _places(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end."""
    lengths = ends - starts
    return np.repeat(ends - lengths.cumsum(), lengths) + np.arange(lengths.sum())


@dataclass
class CoverTree:
    """Nodes stand level by level, siblings side by side; node 0 is the root."""

    order: np.ndarray  # the point at each place
    points: np.ndarray  # the points in this order
    sums: np.ndarray  # cumulative sums of the points, from zero
    starts: np.ndarray  # first place of each node
    ends: np.ndarray  # place after its last
    radii: np.ndarray
    children: np.ndarray  # first child and the node after the last; equal for a leaf

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        """Children halve the radius: each takes the points that near to the first point left."""
        order = np.arange(len(points))
        spans, radii, children = [(0, len(points))], [], []
        for start, end in spans:
            distances = _distances(points[order[start:end]], points[order[start]])
            radii.append(distances.max())
            first, split = len(spans), radii[-1] > 0 and end - start > LEAF
            while split and start < end:
                rest = order[start:end]
                near = _distances(points[rest], points[rest[0]]) <= radii[-1] / 2
                order[start:end] = np.concatenate([rest[near], rest[~near]])
                spans.append((start, start + int(near.sum())))
                start = spans[-1][1]
            children.append((first, len(spans)))
        ordered = points[order]
        sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), ordered.cumsum(axis=0)])
        starts, ends = np.array(spans).T
        return cls(order, ordered, sums, starts, ends, np.array(radii), np.array(children))

    def nearest(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Spans of places (start, end) with the entry nearest to all their points, lower entries first on ties."""
        found = []
        nodes = np.zeros(1, np.int64)
        while len(nodes):
            squares = ((self.points[self.starts[nodes], None] - codebook) ** 2).sum(axis=2)
            entry, radius = squares.argmin(axis=1), self.radii[nodes]
            distances = np.sqrt(squares.astype(np.float64))
            rivals = distances <= (distances.min(axis=1) + 2 * radius + ROUNDING)[:, None]
            sure = (radius == 0) | (rivals.sum(axis=1) == 1)
            found.append((self.starts[nodes[sure]], self.ends[nodes[sure]], entry[sure]))
            first, last = self.children[nodes[~sure]].T
            leaves = nodes[~sure][first == last]
            places = _places(self.starts[leaves], self.ends[leaves])
            exact = ((self.points[places, None] - codebook) ** 2).sum(axis=2).argmin(axis=1)
            found.append((places, places + 1, exact))
            nodes = _places(first, last)
        return tuple(np.concatenate(column) for column in zip(*found))

    def totals(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the points nearest to each entry."""
        starts, ends, entries = self.nearest(codebook)
        counts, sums = np.zeros(len(codebook), np.int64), np.zeros(codebook.shape, np.int64)
        np.add.at(counts, entries, ends - starts)
        np.add.at(sums, entries, self.sums[ends] - self.sums[starts])
        return counts, sums

    def codes(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of every point, in the order of the block."""
        starts, ends, entries = self.nearest(codebook)
        of_place, codes = np.empty(len(self.order), np.int64), np.empty(len(self.order), np.int64)
        of_place[_places(starts, ends)] = np.repeat(entries, ends - starts)
        codes[self.order] = of_place
        errors = np.empty_like(codes)
        errors[self.order] = ((self.points - codebook[of_place]) ** 2).sum(axis=1)
        return codes, errors


def _plant(parts: int):
    """Turns batches of vectors into rows of one block each: its keys and a tree per part position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                vectors = block.column("vector").flatten().to_numpy().reshape(block.num_rows, parts, -1)
                trees = pickle.dumps([CoverTree.build(vectors[:, i]) for i in range(parts)])
                keys = pa.ListArray.from_arrays([0, block.num_rows], block.column("key"))
                yield pa.RecordBatch.from_arrays([keys, pa.array([trees], pa.binary())], ["keys", "trees"])

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[CoverTree]]]:
    for batch in batches:
        for keys, trees in zip(batch.column("keys"), batch.column("trees")):
            yield keys.values, pickle.loads(trees.as_py())


def _add_up(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        for _, trees in _blocks(batches):
            for i, tree in enumerate(trees):
                count, total = tree.totals(codebooks[i])
                counts[i] += count
                sums[i] += total
        part, entry = np.indices(counts.shape)
        rows = {"part": part.ravel(), "entry": entry.ravel(), "n": counts.ravel(), "sums": sums.reshape(-1, sums.shape[2]).tolist()}
        yield pa.RecordBatch.from_pydict(rows)

    return run


def _encode(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, trees in _blocks(batches):
            codes, errors = zip(*(tree.codes(book) for tree, book in zip(trees, codebooks)))
            code = [row.tobytes() for row in np.stack(codes, axis=1).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([keys, pa.array(code), pa.array(np.sum(errors, axis=0))], ["key", "code", "error"])

    return run


def _one_round(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every entry moved to the mean, rounded down, of the parts nearest to it."""
    width = codebooks.shape[2]
    per_task = blocks.mapInArrow(_add_up(codebooks), "part long, entry long, n long, sums array<long>")
    sums = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(width)]
    moved = codebooks.copy()
    for row in per_task.groupBy("part", "entry").agg(F.sum("n").alias("n"), *sums).where("n > 0").collect():
        moved[row.part, row.entry] = [int(row[f"s{i}"]) // row.n for i in range(width)]
    return moved


def compress_vectors(
    vectors: DataFrame, order_by: str, vector: str, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """The coded vectors and the codebooks (part, entry, component).

    Returned rows have ``key`` (all columns but the vector), ``code`` (one byte per
    part) and ``error`` (squared distance to the coded vector, in units of 1 / scale
    squared).  Components are multiplied by ``scale`` and rounded down.  The
    codebooks start from the vectors first by ``order_by``.

    Vectors that are NULL or empty, hold a NULL or a component that isn't finite or
    is beyond 65536 take no part, nor do those of another length than the first whose length can
    be cut into ``parts``.  Repeated rows count each time.  Without vectors the codebooks are empty.
    """
    share_package(vectors.sparkSession)
    value = F.col(vector)
    usable = F.forall(value, lambda x: x.isNotNull() & F.coalesce(F.abs(x.cast("double")) <= LARGEST, F.lit(False)))
    whole = F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    key = F.struct(*[c for c in vectors.columns if c != vector])
    kept = vectors.where(value.isNotNull() & (F.size(value) > 0) & (F.size(value) % parts == 0) & usable)
    kept = kept.select(key.alias("key"), whole.alias("vector"))
    in_order = kept.where(F.col(f"key.{order_by}").isNotNull()).orderBy(f"key.{order_by}", "vector")
    first = in_order.first()
    width = len(first.vector) if first else parts
    start = [row.vector for row in in_order.where(F.size("vector") == width).limit(entries).collect()]
    codebooks = np.array(start, np.int64).reshape(len(start), parts, -1 if start else 1).transpose(1, 0, 2)
    planted = kept.where((F.size("vector") == width) & F.lit(bool(start))).mapInArrow(
        _plant(parts), f"keys array<{kept.schema['key'].dataType.simpleString()}>, trees binary"
    )
    blocks = keep_on_disk(planted)
    for _ in range(rounds if start else 0):
        codebooks = _one_round(blocks, codebooks)
    key_type = kept.schema["key"].dataType.simpleString()
    return blocks.mapInArrow(_encode(codebooks), f"key {key_type}, code binary, error long"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
