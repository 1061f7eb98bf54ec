"""Exact top-k search by inner product with an impact-ordered index.

Vectors are dealt into blocks.  In each block every dimension has posting lists
by quantised component value, the impact.  A query reads these segments one
score at a time, from the largest product of query component and impact down,
and adds the product to the accumulators of the vectors in the segment.  At any
moment the unread segments and the quantisation error bound how far each
accumulator can be from the true score, so vectors that can't reach the best k
are ruled out by proof, never by a guess.  When few possible members are left,
or nothing is left to read, those are scored exactly.

Queries form blocks too.  Each task joins one block of vectors with one block of
queries and returns k rows per query at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.workers import share_package

BLOCK_VECTORS = 65536
BLOCK_QUERIES = 256
IMPACT_LEVELS = 24
SEGMENTS_PER_CHECK = 96
FEW = 4  # reading stops when at most FEW * k + 100 members are possible


def integer_components(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) for each component; NULL for a vector that is NULL or holds NULL, NaN or infinity."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class ImpactIndex:
    """Posting segments of a block of integer vectors, one row each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        low, high = (int(vectors.min()), int(vectors.max())) if vectors.size else (0, 0)
        width = (high - low) // IMPACT_LEVELS + 1
        levels = (vectors - low) // width
        impacts = low + levels * width + width // 2
        self.error = np.sqrt(((vectors - impacts).astype(float) ** 2).sum(axis=1))
        self.postings, dims, values = [], [], []
        for d in range(vectors.shape[1]):
            order = np.argsort(levels[:, d], kind="stable").astype(np.int32)
            found, starts = np.unique(levels[order, d], return_index=True)
            self.postings += np.split(order, starts[1:])
            dims += [d] * len(found)
            values += (low + found * width + width // 2).tolist()
        self.dims, self.values = np.array(dims, np.int64), np.array(values, np.int64)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than the query's own, ties to the smaller id."""
        gains = query[self.dims] * self.values
        order = np.argsort(-np.abs(gains), kind="stable")
        unread = self.unread_bound(np.abs(gains[order]).astype(float), self.dims[order])
        slack = self.error * float(np.sqrt((query.astype(float) ** 2).sum())) + 1.0
        scores = np.zeros(len(self.ids))
        other = self.ids != query_id
        possible = np.flatnonzero(other)
        for start in range(0, len(order), SEGMENTS_PER_CHECK):
            for segment in order[start : start + SEGMENTS_PER_CHECK].tolist():
                scores[self.postings[segment]] += gains[segment]
            rest = unread[min(start + SEGMENTS_PER_CHECK, len(order))]
            if len(possible) > k:
                reach = slack[possible] + rest
                sure = np.partition(scores[possible] - reach, len(possible) - k)[len(possible) - k]
                # Bounds only tighten, so a vector once ruled out stays out.
                possible = possible[scores[possible] + reach >= sure]
            if len(possible) <= FEW * k + 100:
                break
        exact = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -exact))[:k]
        return self.ids[possible][best], exact[best]

    @staticmethod
    def unread_bound(sizes: np.ndarray, dims: np.ndarray) -> np.ndarray:
        """How much the segments from each place on can add to any one vector: the largest of each dimension."""
        by_dim = np.lexsort((np.arange(len(dims)), dims))
        following = np.append(sizes[by_dim][1:], 0.0)
        following[np.append(dims[by_dim][1:] != dims[by_dim][:-1], True)[: len(following)]] = 0.0
        drop = np.empty(len(sizes))
        drop[by_dim] = sizes[by_dim] - following
        return np.append(np.cumsum(drop[::-1])[::-1], 0.0)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.combine_chunks()
    ids = table.column("vec_id").to_numpy()
    parts = [c.values.to_numpy() if c.offset == 0 else c.flatten().to_numpy() for c in table.column("parts").chunks]
    return ids, np.concatenate(parts).reshape(len(ids), -1) if len(ids) else np.zeros((0, 0), np.int64)


def top_k(
    vectors: DataFrame, queries: Column, k: int = 10, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = 1024
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k best vectors for each row where ``queries`` holds.

    Components are scaled and floored to integers, so scores are exact longs; they
    must fit one.  A query never finds rows of its own id.  Rows without an id
    and vectors that are NULL, empty or hold NULL or non-finite components take no part.
    Vectors of different lengths aren't compared.
    """
    share_package(vectors.sparkSession)
    usable = vectors.select(F.col(vec_id).alias("vec_id"), integer_components(F.col(embedding), scale).alias("parts"), queries.alias("asks"))
    usable = usable.where("vec_id IS NOT NULL AND size(parts) > 0").withColumn("length", F.size("parts"))
    counts = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-counts[0] // BLOCK_VECTORS) or 1, -(-counts[1] // BLOCK_QUERIES) or 1

    def dealt(part: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return part.select("length", "vec_id", "parts", block.alias(own)).withColumn(other, every)

    keys = ["length", "block", "query_block"]
    left = dealt(usable, "block", blocks, "query_block", query_blocks)
    right = dealt(usable.where("asks"), "query_block", query_blocks, "block", blocks)

    def search(members: pa.Table, asked: pa.Table) -> pa.Table:
        ids, table = _matrix(members)
        found = []
        if len(ids) and asked.num_rows:
            index = ImpactIndex(ids, table)
            for query_id, query in zip(*_matrix(asked)):
                best, scores = index.search(query_id, query, k)
                found.append(np.stack([np.full(len(best), query_id), best, scores]))
        result = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, result.astype(np.int64)))))

    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
