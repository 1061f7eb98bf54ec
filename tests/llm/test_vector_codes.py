"""Vector codes against plain Lloyd rounds over all vectors."""

import math

import numpy as np

from starmart.llm import vector_codes


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of integer vectors, by comparing every part with every entry."""
    cut = vectors.reshape(len(vectors), parts, -1)
    codebooks = cut[:entries].transpose(1, 0, 2).copy()

    def nearest():
        return np.stack([((cut[:, i, None] - codebooks[i]) ** 2).sum(axis=2).argmin(axis=1) for i in range(parts)], axis=1)

    for _ in range(rounds):
        codes = nearest()
        for i in range(parts):
            for entry in range(codebooks.shape[1]):
                members = cut[codes[:, i] == entry, i]
                if len(members):
                    codebooks[i, entry] = members.sum(axis=0) // len(members)
    codes = nearest()
    errors = sum(((cut[:, i] - codebooks[i][codes[:, i]]) ** 2).sum(axis=1) for i in range(parts))
    return codes, errors, codebooks


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(9, 16))
    vectors = centres[rng.integers(9, size=700)] + 0.05 * rng.normal(size=(700, 16))
    vectors[200:400] = vectors[200]
    vectors[400:500] = np.round(vectors[400:500])
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    odd = [None, [], [math.nan] * 16, [math.inf] + [0.0] * 15, [None] + [0.0] * 15, [1.0] * 8, [1e30] * 16]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, key int").repartition(3)
    found, codebooks = vector_codes.compress_vectors(table, "vec_id", "vector", parts=4, entries=8, rounds=5)
    codes, errors, expected = plain_codes(np.floor(vectors * 4096).astype(np.int64), 4, 8, 5)
    assert (codebooks == expected).all()
    assert sorted((r.key.vec_id, bytes(r.code), r.error) for r in found.collect()) == [
        (i, bytes(code.tolist()), error) for i, (code, error) in enumerate(zip(codes, errors))
    ]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 8), (2, [0.25] * 8), (2, [0.25] * 8)], "vec_id long, vector array<float>")
    found, codebooks = vector_codes.compress_vectors(table, "vec_id", "vector")
    assert codebooks.shape == (8, 3, 1)
    assert sorted((r.key.vec_id, bytes(r.code), r.error) for r in found.collect()) == [(1, b"\0" * 8, 0)] + [(2, b"\1" * 8, 0)] * 2
    found, codebooks = vector_codes.compress_vectors(table.limit(0), "vec_id", "vector")
    assert found.count() == 0 and codebooks.size == 0


def test_subtrees_cover_every_point_once():
    points = np.random.default_rng(1).integers(-50, 50, size=(500, 3))
    tree = vector_codes.CoverTree.build(points)
    starts, ends, _ = tree.nearest(points[:5])
    assert sorted(vector_codes._places(starts, ends).tolist()) == list(range(500))
    assert (np.sort(tree.order) == np.arange(500)).all()
    far = np.array([[0, 0, 0], [10_000, 0, 0]])
    assert len(tree.nearest(far)[0]) == 1  # the whole tree goes to one entry
