"""The similarity join against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa

from starmart.llm import parity_join


def plain_components(sets, percent):
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def word_sets(rows, n):
    words = {i: (text or "").split() for i, text in rows}
    return {i: set(zip(*(w[k:] for k in range(min(n, len(w)))))) if w else set() for i, w in words.items()}


def test_similar_documents_equal_all_pairs(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = []
    for group in range(30):
        text = rng.choices(vocabulary, k=rng.choice([1, 2, 9, 12, 40, 120, 400]))
        for _ in range(rng.choice([1, 2, 30])):
            copy = list(text)
            for _ in range(rng.randrange(1 + len(text) // 30)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows) * 3, " ".join(copy[: len(copy) - rng.randrange(2)])))
    rows += [(5000, None), (5001, ""), (5002, " \n"), (5003, rows[0][1])]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, size string")
    for words, percent in ((3, 90), (5, 80)):
        sets = word_sets(rows, words)
        expected = plain_components(sets, percent)
        found = parity_join.similar_documents(docs, words, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), expected[i]) for i in sets}
        assert len(found) == len(rows)


def test_near_copies_without_a_common_neighbour(spark):
    """Copies linked in a chain: only neighbours are similar, and most texts meet in the same places."""
    texts = [" ".join(f"w{k}" if k >= 6 * i else f"v{i}-{k}" for k in range(150)) for i in range(20)]
    texts += [" ".join(f"w{k}" for k in range(150) if k != 7 * i) for i in range(12)]
    rows = list(enumerate(texts))
    sets = word_sets(rows, 3)
    found = parity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r.doc_id: r.component_id for r in found} == plain_components(sets, 90)


def test_blocks_give_close_pairs_of_different_components():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, size=160).astype(np.uint64) * np.uint64(2)
    members = [
        {"node": i, "label": i % 7, "size": 160 - i, "words": parity_join.parity_words(base[i:], 18).tolist()} for i in range(30)
    ]
    batch = pa.RecordBatch.from_pylist([{"members": members, "others": members}])
    (found,) = parity_join._close_sketches(90)([batch])
    close = set(zip(*(column.to_pylist() for column in found.columns)))
    similar = {(a, b) for a in range(30) for b in range(a + 1, 30) if a % 7 != b % 7 and 100 * (160 - b) >= 90 * (160 - a)}
    assert similar <= close
    assert all(b - a <= (160 - a) // 9 + 2 for a, b in close)


def test_rows_without_or_with_repeated_ids(spark):
    rows = [(1, "a b c d"), (2, "e f g h"), (5, "a b c d"), (5, "e f g h"), (None, "a b c d"), (3, "x"), (3, "x"), (3, "")]
    found = parity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, 2, 1), (2, 2, 1), (5, 2, 1), (5, 2, 1), (None, 2, None), (3, 1, 3), (3, 1, 3), (3, 0, 3)], key=str
    )
    assert parity_join.similar_documents(found.selectExpr("doc_id", "'' AS text").limit(0)).count() == 0


def test_similar_sets_share_a_band_and_a_sketch_word():
    rng = np.random.default_rng(9)
    for percent in (80, 90):
        for size in (10, 13, 60, 500, 3000):
            differ = size * (100 - percent) // percent
            pool = rng.integers(0, 2**63, size=size + differ).astype(np.uint64)
            small, large = pool[:size], pool
            flipped = parity_join.parity_words(small, 5) ^ parity_join.parity_words(large, 5)
            assert np.bitwise_count(flipped.view(np.uint64)).sum() <= differ
            shared = set(parity_join.bands_of(size, percent)) & set(parity_join.bands_of(size + differ, percent))
            assert shared or not differ
            for _, words in shared:
                assert (parity_join.parity_words(small, words) == parity_join.parity_words(large, words)).any()
