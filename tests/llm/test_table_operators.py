"""Operators on whole tables: brute-force comparisons and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import components, impact_search, language_parse, quality_votes, simhash, source_mix, url_cascade


def test_components_equal_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(1000 + i, 1001 + i) for i in range(40)]
    root = {n: n for pair in links for n in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == {n: r for n, r in root.items() if n != r}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows, text = [], []
    for i in range(200):
        if i % 4 == 0:
            text = [rng.choice(words) for _ in range(150)]
        rows.append((i, " ".join(text[:-1] + [rng.choice(words)]), "x"))
    rows += [(900, None, "x"), (901, "", None), (902, " \n", "x"), (None, rows[0][1], "x"), (5, rows[5][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    prints = np.array([simhash.fingerprint(t or "", 3) for _, t, _ in rows]).view(np.uint64)
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if rows[a][0] is not None and rows[b][0] is not None and int(prints[a] ^ prints[b]).bit_count() <= 2:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    lowest = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g, r in zip(group, rows) if r[0] is not None}
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found} == {
        (r[0], lowest[g] if r[0] is not None else None) for r, g in zip(rows, group)
    }
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(set(lowest.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_dense_parts_report_a_forest():
    prints = np.array([0, 1, 3, 7, 15, 0xFF << 40], np.uint64)
    labels = simhash.link_parts(prints, prints, 1)
    assert labels[:6].tolist() == labels[6:].tolist()
    assert len(set(labels[:5])) == 1 and labels[5] != labels[0]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    table = rng.normal(size=(600, 12)) / 4
    table[300:500] = table[300]  # many ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(table)]
    rows += [(700, None), (800, [None] * 12), (900, [float("nan")] * 12), (None, rows[0][1]), (1000, [0.5, 0.5])]
    found = impact_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0)
    whole = np.floor(table * 1024).astype(np.int64)
    expected = []
    for q in range(0, 600, 100):
        scores = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:10]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_url_rules_equal_plain_matching(spark):
    rules = (("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow"), ("org", "/y", "block"))
    hosts = ["a.com", "b.a.com", "c.b.a.com", "ba.com", "COM", "x.org", "org.x", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/x/1?q=/x/", "/yes", "#x", "/x")] + [None, "a.com/x/", "://a.com/x/"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_cascade.judge_urls(pages, rules).collect()}
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = rest.split("#")[0].split("?")[0].split("/")[0]
        path = rest[len(host) :].split("#")[0].split("?")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in rules if f".{host.lower()}".endswith(f".{h}") and path.startswith(p)]
        assert got[i] == (max(fits)[1:] if fits else (None, "allow")), url
    assert url_cascade.judge_urls(pages.limit(0), rules).count() == 0


def test_cascade_is_exact_when_many_keys_slip_through(spark):
    universe = spark.range(5000).select(F.col("id").cast("string").alias("key"))
    listed = [str(i) for i in range(0, 5000, 50)]
    cascade = url_cascade.Cascade(listed, universe, 200)  # sized for far fewer keys than there are
    assert len(cascade.filters) > 2
    assert sorted(r.key for r in universe.where(cascade.holds(F.col("key"))).collect()) == sorted(listed)


def test_label_model_learns_from_votes(spark):
    good = " ".join(f"the word{i} of" for i in range(60))
    junk = " ".join(f"W{i}##" for i in range(150))
    rows = [(i, good if i % 5 else junk, "s") for i in range(100)] + [(200, None, "s"), (201, "short text", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, signals string")
    kept = quality_votes.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(100) if i % 5]
    assert quality_votes.keep_good(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("weights", "expected"), [((1, 1), (100, 100)), ((9, 1), (120, 80)), ((0, 1), (0, 200))])
def test_sources_reach_their_budgets(spark, weights, expected):
    # Two sources of 60 and 140 documents of one token each; at most two epochs each.
    rows = [(i, "a" if i < 60 else "b", None) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, epoch string")
    mix = {"source": dict(zip("ab", weights))}
    got = source_mix.mix_sources(docs, F.lit(1), mix, levels=("source",))
    counts = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    assert (counts.get("a", 0), counts["b"]) == expected
    assert got.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    again = source_mix.mix_sources(docs.repartition(7), F.lit(1), mix, levels=("source",))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, again.collect()))


def test_shortage_goes_to_siblings_first(spark):
    # Branch x holds 10 + 200 tokens, branch y 200; x's small source can't fill its part, its sibling does.
    rows = [(i, "x", "small" if i < 10 else "large") for i in range(210)] + [(1000 + i, "y", None) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string")
    got = source_mix.mix_sources(docs, F.lit(1), {}, total_share=0.5, max_epochs=1, levels=("lang", "source"))
    counts = {(r.lang, r.source): r["count"] for r in got.groupBy("lang", "source").count().collect()}
    assert counts[("x", "small")] == 10
    assert counts[("x", "large")] in (92, 93) and counts[("y", None)] in (102, 103)
    assert source_mix.mix_sources(docs.limit(0), F.lit(1), {}, levels=("lang", "source")).count() == 0


def test_languages_made_of_copies_keep_their_references(spark):
    # Invented texts: each language has one text, a thousand times.
    rows = [(f"l{i}", f"only text {chr(97 + i) * 5}") for i in range(8)]
    docs = spark.createDataFrame(rows, "lang string, text string").crossJoin(spark.range(1000)).drop("id")
    docs = docs.unionByName(spark.createDataFrame([("none", "12 34"), (None, "abc")], docs.schema))
    assert language_parse.reference_texts(docs) == tuple((lang, f" {text} ") for lang, text in rows)


def test_references_come_from_whole_texts(spark):
    # Invented text whose letters all stand behind a long run of digits.
    docs = spark.createDataFrame([("xx", "1 " * 2000 + "letters at the end")], "lang string, text string")
    assert language_parse.reference_texts(docs) == (("xx", " letters at the end "),)


def test_listed_shares_hold_beside_unlisted_values(spark):
    # A third of the documents has no language; the listed ones can fill the budget in two epochs.
    rows = [(i, ("en", "de", None)[i % 3]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string")
    for weights, expected in (
        ({"en": 0.55, "de": 0.45}, {"en": 165, "de": 135}),
        ({"en": 0.5, "de": 0.4, source_mix.MISSING: 0.1}, {"en": 150, "de": 120, None: 30}),
    ):
        got = source_mix.mix_sources(docs, F.lit(1), {"lang": weights}, levels=("lang",)).groupBy("lang").count()
        counts = {r.lang: r["count"] for r in got.collect()}
        assert counts.keys() == expected.keys() and all(abs(counts[k] - n) <= 1 for k, n in expected.items())


def test_a_clashing_id_loses_only_its_copied_text(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("copied", "unique")]
    docs = spark.createDataFrame([(3, texts[0]), (5, texts[0]), (5, texts[1]), (7, texts[1])], "doc_id long, text string")
    assert sorted(map(tuple, simhash.one_per_group(docs).collect())) == [(3, texts[0]), (5, texts[1])]
