"""Phrase collocations: words that stand together far more often than their parts do.

Phrases are counted level by level, first single words, then pairs, then triples.
Each task counts in a trie over word ids: a few shallow levels of prefixes with
hash containers below, where a container that grows too large bursts into one
per next word.  When the tries of a task are full, their subtrees are spilled
whole, as runs sorted by phrase, and Spark merges the runs of all tasks.  A run is
dealt to buckets by the phrases' hashes and travels as one block of text per bucket,
which takes far less room than a row per phrase.

A phrase can only be frequent if its parts one word shorter are.  After each
level a bit set of the frequent phrases goes to all tasks, which skip longer
phrases that can't make it.  The bit set may let a rare phrase pass, which costs
a row and changes no result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.components import keep_on_disk
from starmart.llm.workers import share_package

BREAK = b"\xff"  # ends a piece of text; UTF-8 has no such byte
FOLD = bytes(b + 32 if 65 <= b <= 90 else 0xFF if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
BURST = 400_000  # entries of a container before it bursts
HELD = 400_000  # entries, and words, that a task holds before it spills
TEXT_AT_ONCE = 2_000_000  # bytes of text counted between looks at what is held
BITS_PER_PHRASE = 16
MOST_BITS = 1 << 28  # 32 MB; beyond that more rare phrases pass
HASH_SEED = 42
BUCKET_BITS = 12  # many more buckets than tasks, so that all tasks get about as much


def _words() -> Column:
    return F.split("phrase", " ")


class PhraseTrie:
    """Counts of phrases, given as rows of word ids, by prefix.

    A container is a hash table from the packed rest of a phrase to its count.  A
    branch maps a word to the container or branch of what follows it.
    """

    def __init__(self, words: int, burst: int = BURST):
        self.words, self.burst = words, burst
        self.root: Container | Branch = Container()
        self.held = 0

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Adds distinct phrases."""
        order = np.lexsort(phrases.T[::-1])
        self.root = self._add(self.root, phrases[order], counts[order])

    def _add(self, node: Container | Branch, phrases: np.ndarray, counts: np.ndarray) -> Container | Branch:
        if isinstance(node, Branch):
            starts = np.flatnonzero(np.diff(phrases[:, 0], prepend=-1))
            for word, start, end in zip(phrases[starts, 0].tolist(), starts.tolist(), [*starts[1:].tolist(), len(phrases)]):
                node[word] = self._add(node.get(word) or Container(), phrases[start:end, 1:], counts[start:end])
            return node
        before, keys = len(node), _pack(phrases)
        if node:
            counts = [n + node.get(key, 0) for key, n in zip(keys, counts.tolist())]
        else:
            counts = counts.tolist()
        node.update(zip(keys, counts))
        self.held += len(node) - before
        if len(node) <= self.burst or phrases.shape[1] == 1:
            return node
        self.held -= len(node)
        phrases, counts = _unpack(node, phrases.shape[1])
        order = np.lexsort(phrases.T[::-1])
        return self._add(Branch(), phrases[order], counts[order])

    def spill(self, keep: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Takes out the largest subtrees until at most ``keep`` entries are left; yields phrases and counts."""
        if isinstance(self.root, Container):
            if self.held > keep:
                yield from self._entries(self.root, [])
                self.root, self.held = Container(), 0
            return
        sizes = {word: _size(below) for word, below in self.root.items()}
        for word in sorted(sizes, key=sizes.get, reverse=True):
            if self.held <= keep:
                return
            self.held -= sizes[word]
            yield from self._entries(self.root.pop(word), [word])
        self.root = Container()

    def _entries(self, node: Container | Branch, prefix: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if isinstance(node, Branch):
            for word, below in node.items():
                yield from self._entries(below, [*prefix, word])
        elif node:
            rest, counts = _unpack(node, self.words - len(prefix))
            yield np.concatenate([np.tile(np.array(prefix, np.int64), (len(rest), 1)), rest], axis=1), counts


class Container(dict):
    pass


class Branch(dict):
    pass


def _size(node: Container | Branch) -> int:
    return len(node) if isinstance(node, Container) else sum(map(_size, node.values()))


def _pack(phrases: np.ndarray) -> list[bytes]:
    return np.ascontiguousarray(phrases, "<u4").view(f"V{4 * phrases.shape[1]}").ravel().tolist()


def _unpack(container: Container, words: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(b"".join(container), "<u4").reshape(-1, words).astype(np.int64)
    return ids, np.fromiter(container.values(), np.int64, len(container))


class Vocabulary(dict):
    """Gives every new word the next id and keeps its hash."""

    def __init__(self):
        self.words: list[bytes] = []
        self.hashes: list[int] = []
        self[BREAK]

    def __missing__(self, word: bytes) -> int:
        self.words.append(word)
        self.hashes.append(xxhash.xxh64_intdigest(word, HASH_SEED))
        self[word] = len(self.words) - 1
        return self[word]


def _next_code(code: np.ndarray, word_hash: np.ndarray) -> np.ndarray:
    return (code << np.uint64(21) | code >> np.uint64(43)) ^ word_hash


def _buckets(phrases: np.ndarray, hashes: np.ndarray, lang: str) -> np.ndarray:
    """The bucket of each phrase, the same in all tasks."""
    code = np.full(len(phrases), xxhash.xxh64_intdigest(lang.encode(), HASH_SEED), np.uint64)
    for ids in phrases.T:
        code = _next_code(code, hashes[ids])
    return (code >> np.uint64(64 - BUCKET_BITS)).astype(np.uint16)


def _blocks(lang: str, phrases: pa.Array, counts: np.ndarray, buckets: np.ndarray) -> pa.Table:
    """A run as one row per bucket: its phrases in order, a line each, and their counts."""
    order = pc.sort_indices(phrases).to_numpy()
    order = order[np.argsort(buckets[order], kind="stable")]
    buckets = buckets[order]
    starts = np.flatnonzero(np.diff(buckets.astype(np.int32), prepend=-1))
    ends = pa.array(np.append(starts, len(order)), pa.int32())
    return pa.table({
        "lang": pa.repeat(lang, len(starts)),
        "bucket": pa.array(buckets[starts], pa.int32()),
        "phrases": pc.binary_join(pa.ListArray.from_arrays(ends, phrases.take(pa.array(order))), "\n"),
        "counts": pa.ListArray.from_arrays(ends, pa.array(counts[order])),
    })


def phrase_code() -> Column:
    """The code of ``phrase`` in its ``lang``, as tasks compute it from word hashes."""

    def step(code: Column, word: Column) -> Column:
        return F.shiftleft(code, 21).bitwiseOR(F.shiftrightunsigned(code, 43)).bitwiseXOR(F.xxhash64(word))

    return F.aggregate(_words(), F.xxhash64("lang"), step)


def frequent_bits(counts: DataFrame) -> Broadcast:
    """A bit per code of the phrases in ``counts``, sent to all tasks; its size has a fixed limit."""
    bits = 1 << 15
    while bits < min(MOST_BITS, BITS_PER_PHRASE * counts.count()):
        bits *= 2
    place = phrase_code().bitwiseAND(bits - 1) + 1
    pages = counts.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    found = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for row in pages.collect():
        found[row.page - 1] = np.frombuffer(row.bits, np.uint8)
    return counts.sparkSession.sparkContext.broadcast(found.ravel())


def _windows(ids: np.ndarray, hashes: np.ndarray, lang: str, words: int, frequent: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """First places and codes of the phrases that lie within a piece and whose shorter parts may be frequent."""
    code = np.full(len(ids), xxhash.xxh64_intdigest(lang.encode(), HASH_SEED), np.uint64)
    usable = ids > 0
    for length in range(1, words + 1):
        if length == words and frequent is not None:
            place = code & np.uint64(8 * len(frequent) - 1)
            usable &= (frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        if length > 1:
            usable = usable[:-1] & usable[1:]
        code = _next_code(code[: len(usable)], hashes[ids[length - 1 :]])
    starts = np.flatnonzero(usable)
    return starts, code[starts]


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds few bytes of text, or one long text."""
    for batch in batches:
        portion = pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).cumsum() // TEXT_AT_ONCE
        starts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(start, end - start) for start, end in zip(starts, starts[1:]) if start < end)


def _count(words: int, frequent: Broadcast | None, held: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, tries = Vocabulary(), defaultdict(lambda: PhraseTrie(words))

        def spilled() -> Iterator[pa.RecordBatch]:
            spelled, hashes = pa.array(vocabulary.words, pa.binary()), np.array(vocabulary.hashes, np.uint64)
            for lang, trie in tries.items():
                runs = list(trie.spill())
                if runs:
                    phrases, counts = map(np.concatenate, zip(*runs))
                    joined = pc.binary_join_element_wise(*[spelled.take(pa.array(ids)) for ids in phrases.T], b" ")
                    yield from _blocks(lang, joined.cast(pa.string()), counts, _buckets(phrases, hashes, lang)).to_batches()

        for batch in _portions(batches):
            tokens: dict[str, list[int]] = defaultdict(list)
            for text, lang in zip(batch.column("text"), batch.column("lang")):
                pieces = text.as_py().encode().translate(FOLD).replace(BREAK, b" \xff ")
                tokens[lang.as_py()] += [*map(vocabulary.__getitem__, pieces.split()), 0]
            hashes = np.array(vocabulary.hashes, np.uint64)
            for lang, ids in tokens.items():
                ids = np.array(ids)
                starts, codes = _windows(ids, hashes, lang, words, frequent.value if frequent else None)
                _, first, counts = np.unique(codes, return_index=True, return_counts=True)
                phrases = np.stack([ids[starts[first] + i] for i in range(words)], axis=1)
                tries[lang].add(phrases, counts)
            if max(len(vocabulary), sum(trie.held for trie in tries.values())) > held:
                yield from spilled()
                vocabulary = Vocabulary()
        yield from spilled()

    return run


RUN_SCHEMA = "lang string, bucket int, phrases string, counts array<long>"


def phrase_counts(docs: DataFrame, max_words: int, min_count: int, held: int = HELD) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every phrase of up to ``max_words`` words found ``min_count`` times or more.

    An empty phrase counts all words of its language.  ``docs`` has ``text`` and ``lang`` without NULLs.
    """
    share_package(docs.sparkSession)
    levels, frequent = [], None
    for words in range(1, max_words + 1):
        runs = docs.select("text", "lang").mapInArrow(_count(words, frequent, held), RUN_SCHEMA)
        # Phrases hold no line end.  A phrase is always in the same bucket, so grouping needs no second shuffle.
        entries = F.arrays_zip(F.split("phrases", "\n").alias("phrase"), F.col("counts").alias("n"))
        merged = runs.repartition("lang", "bucket").select("lang", "bucket", F.inline(entries).alias("phrase", "n"))
        merged = merged.groupBy("lang", "bucket", "phrase").agg(F.sum("n").alias("n")).drop("bucket")
        if words == 1:
            merged = keep_on_disk(merged)
            levels.append(merged.groupBy("lang").agg(F.lit("").alias("phrase"), F.sum("n").alias("n")))
        levels.append(keep_on_disk(merged.where(F.col("n") >= min_count)))
        frequent = frequent_bits(levels[-1])
    return reduce(DataFrame.unionByName, levels)


def _part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(_words(), start, length), " ")


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = 3, min_count: int = 10,
    covered_percent: int = 50, per_lang: int = 2000,
) -> DataFrame:
    """The highest-scoring phrases of each language.

    Columns: ``lang``, ``rank`` from 1, ``phrase``, ``a`` (its count), ``l`` and ``r``
    (counts of its two parts), ``n`` (all words of the language) and ``score``, a
    million times a * a / (l * r), rounded down.  A phrase is cut where that is lowest.
    Phrases lie within pieces of text between punctuation or line ends.  One that
    stands in a longer frequent phrase in ``covered_percent`` of its places or more is left out.

    A NULL text is empty; a NULL language is ``und``.  Repeated rows count each time.
    """
    texts = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.coalesce(lang, F.lit("und")).alias("lang"))
    counts = keep_on_disk(phrase_counts(texts, max_words, min_count))
    size = F.size(_words())
    found = counts.where(size > 1).withColumnRenamed("n", "a")

    shorter = F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda start: _part(start, n))
    ))
    covered = found.where(size > 2).select("lang", F.explode(shorter).alias("phrase"), "a")
    covered = covered.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = found.join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    )

    cut = F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(k.alias("k"), _part(1, k).alias("left"), _part(k + 1, size).alias("right")))
    cuts = kept.select("lang", "phrase", "a", F.inline(cut))
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    ratio = cuts.withColumns({"above": wide["a"] * wide["a"] * F.lit(1_000_000).cast("decimal(7,0)"), "below": wide["l"] * wide["r"]})
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")
    scored = ratio.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.*")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_lang)
    totals = counts.where("phrase = ''").select("lang", "n")
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
