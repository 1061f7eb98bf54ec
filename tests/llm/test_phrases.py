"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter

import numpy as np

from starmart.llm import phrases

TO_LOWER = {c: c + 32 for c in range(65, 91)}


def plain_collocations(rows, min_count, per_lang):
    counts, totals = {}, Counter()
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(TO_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in (1, 2, 3):
                found.update(zip(*(words[i:] for i in range(n))))
    report = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        scored = []
        for phrase, a in frequent.items():
            around = [b for p, b in frequent.items() if len(p) > len(phrase) and phrase in (p[:2], p[1:])]
            if any(100 * b >= 50 * a for b in around):
                continue
            cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((1_000_000 * a * a // (left * right), i) for i, (left, right) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:per_lang], 1):
            report.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(report)


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(11)
    words = ["The", "the", "red", "é", "İ", "fox", "\x0bx", "ran", "a\x00b", "\xa0"]
    rows = [(" ".join(rng.choices(words, k=60)) + rng.choice([".", "\n", " "]) + "red fox ran", rng.choice(["en", "de", None])) for _ in range(60)]
    rows += [(None, "en"), ("", "de"), (" ,.;", "fr"), ("once", "fr"), ("red\tfox " * 3000, "en")] + rows[:5]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "text string, lang string, phrase string")
    found = sorted(map(tuple, phrases.collocations(docs, min_count=5, per_lang=40).collect()))
    assert found == plain_collocations(rows, 5, 40)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_counts_survive_spills(spark):
    rng = random.Random(2)
    rows = [(" ".join(str(rng.randrange(40)) for _ in range(300)), "en") for _ in range(30)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(2)
    plenty, little = (set(map(tuple, phrases.phrase_counts(docs, 3, 2, held).collect())) for held in (10**6, 50))
    assert plenty == little
    assert ("en", "", 9000) in plenty


def test_trie_bursts_and_spills_whole_subtrees():
    trie = phrases.PhraseTrie(words=3, burst=3)
    entries = np.array([(a, b, c) for a in (1, 2) for b in range(4) for c in range(a * a)])
    for part in (entries[:5], entries[5:], entries):
        trie.add(part, np.ones(len(part), np.int64))
    assert trie.held == len(entries) == 20
    assert isinstance(trie.root, phrases.Branch) and isinstance(trie.root[2], phrases.Branch)
    large = np.concatenate([part for part, _ in trie.spill(keep=4)])
    assert sorted(map(tuple, large.tolist())) == [(2, b, c) for b in range(4) for c in range(4)]
    small = [(tuple(phrase), n) for part, counts in trie.spill(keep=0) for phrase, n in zip(part.tolist(), counts.tolist())]
    assert sorted(small) == [((1, b, 0), 2) for b in range(4)] and trie.held == 0


def test_a_run_takes_one_row_per_bucket(spark):
    rows = [(" ".join(f"{i}x{j}" for j in range(300)), "en") for i in range(30)]
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    run = docs.mapInArrow(phrases._count(1, None, phrases.HELD), phrases.RUN_SCHEMA).collect()
    assert len({row.bucket for row in run}) == len(run) <= 1 << phrases.BUCKET_BITS
    found = [(phrase, n) for row in run for phrase, n in zip(row.phrases.split("\n"), row.counts, strict=True)]
    assert sorted(found) == sorted((word, 1) for text, _ in rows for word in text.split())
