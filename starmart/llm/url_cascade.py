"""URL filters as Bloom filter cascades: exact membership of rule keys without a join.

A rule names a host and a path prefix.  Every page URL yields the few keys that
could be such a rule: the tails of its host and heads of its path in the lengths
that occur in the rules.  All keys of the corpus together are the universe.

A cascade encodes the listed keys exactly over that universe.  Its first filter
holds the listed keys; the second holds the universe's other keys that slip
through the first; the third holds the listed keys that slip through the second,
and so on until nothing slips through.  The first filter is sized by the
universe, so about half as many keys slip through as are listed and all filters
stay proportional to the rule list.  Looking a key up is arithmetic on constants.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import keep_on_disk

Rule = tuple[str, str, str]  # host, path prefix, verdict


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is NULL or has no ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit("")))


def rule_keys(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Keys of one URL that have the shape of a rule, longest first; of equal length, the longer host first."""
    shapes = {(len(h), len(p)) for h, p, _ in rules}
    found = []
    for h, p in sorted(shapes, key=lambda s: (-s[0] - s[1], -s[0])):
        at_label = (F.length(host) == h) | (F.substring(host, F.length(host) - h, F.lit(1)) == ".")
        fits = (F.length(host) >= h) & at_label & (F.length(path) >= p)
        found.append(F.when(fits, F.concat(F.right(host, F.lit(h)), F.left(path, F.lit(p)))))
    return F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")


class BloomFilter:
    """A filter of ``bits`` bits over the ``key`` column of a table, held as an array of longs."""

    def __init__(self, keys: DataFrame, count: int, hashes: int, salt: int):
        self.bits = max(64, math.ceil(count * hashes / math.log(2)))
        self.salts = [salt * 64 + i for i in range(hashes)]
        places = keys.select(F.explode(F.array(*map(self._place(F.col("key")), self.salts))).alias("bit"))
        word = F.floor(F.col("bit") / 64).cast("int").alias("word")
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))
        rows = places.groupBy(word).agg(F.bit_or(mask).alias("mask")).collect()
        words = [0] * (self.bits // 64 + 1)
        for row in rows:
            words[row["word"]] = row["mask"]
        self.words = F.array(*[F.lit(w).cast("long") for w in words])

    def _place(self, key: Column):
        return lambda salt: F.pmod(F.xxhash64(F.lit(salt), key), F.lit(self.bits))

    def might_hold(self, key: Column) -> Column:
        tests = []
        for place in map(self._place(key), self.salts):
            word = F.element_at(self.words, (F.floor(place / 64) + 1).cast("int"))
            tests.append(F.getbit(word, (place % 64).cast("int")) == 1)
        return reduce(and_, tests)


class Cascade:
    """Exact membership of ``listed`` keys among the ``universe`` (a table with a ``key`` column, repeats allowed)."""

    def __init__(self, listed: Sequence[str], universe: DataFrame, universe_size: int):
        self.filters: list[BloomFilter] = []
        if not listed:
            return
        spark = universe.sparkSession
        inside = spark.createDataFrame([(k,) for k in sorted(set(listed))], "key string")
        count = len(set(listed))
        hashes = 1 + max(0, math.ceil(math.log2(max(1, universe_size) / count)))
        self.filters.append(BloomFilter(inside, count, hashes, 0))
        slipped = universe.where(self.filters[0].might_hold(F.col("key"))).distinct()
        outside = keep_on_disk(slipped.join(inside, "key", "left_anti"))
        while (count := outside.count()) > 0:
            self.filters.append(BloomFilter(outside, count, 1, len(self.filters)))
            # What slips through the new filter is what the next one has to hold.
            inside, outside = outside, keep_on_disk(inside.where(self.filters[-1].might_hold(F.col("key"))))

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for depth in range(len(self.filters) - 1, -1, -1):
            answer = F.when(self.filters[depth].might_hold(key), answer).otherwise(F.lit(depth % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits decides; ``rule`` is its host and path.  A rule
    fits its host and subdomains if the path starts with the rule's.  A URL that no
    rule fits, a NULL one included, has a NULL rule and the verdict ``otherwise``.
    """
    host, path = url_parts(F.col(url))
    parted = pages.withColumns({"host": host, "path": path})
    keyed = parted.withColumn("_keys", rule_keys(F.col("host"), F.col("path"), rules))
    universe = keyed.select(F.explode("_keys").alias("key"))
    size = universe.agg(F.approx_count_distinct("key")).first()[0]
    verdicts = sorted({v for _, _, v in rules})
    cascades = {v: Cascade([h + p for h, p, verdict in rules if verdict == v], universe, size) for v in verdicts}
    judged = keyed
    for i, cascade in enumerate(cascades.values()):
        judged = judged.withColumn(f"_rule{i}", F.get(F.filter("_keys", cascade.holds), F.lit(0)))
    # Keys are ordered longest first, so the earliest position among the verdicts wins.
    rank = [F.coalesce(F.nullif(F.array_position("_keys", F.col(f"_rule{i}")), F.lit(0)), F.lit(1 << 30)) for i in range(len(verdicts))]
    best = F.least(*rank, F.lit(1 << 30), F.lit(1 << 30))
    rule, verdict = F.lit(None).cast("string"), F.lit(otherwise)
    for i, name in enumerate(verdicts):
        won = F.col(f"_rule{i}").isNotNull() & (rank[i] == best)
        rule, verdict = F.when(won, F.col(f"_rule{i}")).otherwise(rule), F.when(won, name).otherwise(verdict)
    columns = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.withColumns({"rule": rule, "verdict": verdict}).select(*columns, "host", "path", "rule", "verdict")
