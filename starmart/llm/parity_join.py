"""N-gram Jaccard join: parity sketches find the pairs of texts that share nearly all shingles.

A text's set holds its distinct word shingles as 64-bit hashes.  Every shingle
flips one bit of the text's sketch.  Shared shingles flip the same bit in both
sketches, so two sketches differ in at most as many bits as their sets differ
in shingles.  Similar sets differ in few: with a similarity of at least p
percent, in at most (100 - p) / p of the smaller set.

The sketch is cut into one word more than that number, shingles being dealt to
words by hash, so that similar texts have at least one word in common.  Texts
meet where a word is equal; the number of words is fixed per size band, and a
text also takes part in the band below if a smaller partner may stand there.

Texts that meet are compared by their whole sketches, and those still close by
their sets.  This takes two steps, so that large groups of near copies don't give
all their pairs.  First each text is compared only with the most connected text it
meets.  Then, where texts of different components are left, all sketches are
compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components, keep_on_disk
from starmart.llm.workers import share_package, text_function

UPPER_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BLOCK = 256  # sketches compared at once on either side
PARTNERS_PER_COPY = 1000  # a set with more partners is copied, so that several tasks compare it
SENT_IDS = 1_000_000  # ids sent to all tasks at most, 8 MB

SKETCH = "size long, same binary, bands array<struct<band: int, words: array<long>>>"


def shingle_hashes(text: str | None, shingle_words: int) -> np.ndarray:
    """The text's distinct shingles as sorted hashes; a text of fewer words is one shingle.

    A-Z are lower-cased and words are split at ASCII white space.  Texts that are
    NULL or have no word have no shingle.
    """
    words = (text or "").encode().translate(UPPER_TO_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    windows = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, windows), repeat(0)), np.uint64))


@lru_cache(maxsize=8)
def band_starts(percent: int) -> list[int]:
    """Smallest set size of each band; smaller sets than the first are only similar if equal."""
    starts = [-(-percent // (100 - percent))]
    while starts[-1] < 2**40:
        starts.append(max(starts[-1] + 1, starts[-1] * 5 // 4, (starts[-1] - 1) * 100 // percent + 1))
    return starts


def bands_of(size: int, percent: int) -> list[tuple[int, int]]:
    """The bands that a set of this size takes part in, each with its number of sketch words."""
    starts = band_starts(percent)
    own = int(np.searchsorted(starts, size, side="right")) - 1
    bands = [own] if own >= 0 else []
    if own > 0 and size * percent <= 100 * (starts[own] - 1):
        bands.append(own - 1)
    return [(band, (starts[band + 1] - 1) * (100 - percent) // percent + 1) for band in bands]


def parity_words(hashes: np.ndarray, words: int) -> np.ndarray:
    """The sketch of a set: ``words`` 64-bit words in which every shingle flips one bit."""
    flips = (hashes >> np.uint64(6)) % np.uint64(words) * np.uint64(64) + (hashes & np.uint64(63))
    odd = np.bincount(flips.astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def sketch_column(text: Column, shingle_words: int, percent: int) -> Column:
    """Size of a text's set, a digest that equal sets share, and its sketch per band."""

    def sketch(value: str | None) -> tuple:
        hashes = shingle_hashes(value, shingle_words)
        bands = [(band, parity_words(hashes, words).tolist()) for band, words in bands_of(len(hashes), percent)]
        return len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), bands

    return text_function(sketch, SKETCH)(text)


def _rows_of(table: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``doc_id`` is in ``nodes``, named ``node``.

    A list of at most a few MB is sent to all tasks, so that only the rows found are shuffled later.
    """
    wanted = keep_on_disk(nodes.select(F.col("node").alias("doc_id")).distinct())
    if wanted.count() <= SENT_IDS:
        wanted = F.broadcast(wanted)
    return table.join(wanted, "doc_id", "left_semi").withColumnRenamed("doc_id", "node")


def _with_both(pairs: DataFrame, table: DataFrame, also: list[str]) -> DataFrame:
    """Pairs (a, b) with ``of_a`` and ``of_b``, the ``value`` of either node; ``also`` must be equal too.

    A node with many partners is copied, so that several tasks take its pairs.
    """
    copies = pairs.groupBy("a").agg(F.ceil(F.count("*") / F.lit(PARTNERS_PER_COPY)).cast("int").alias("copies"))
    dealt = pairs.join(copies, "a").withColumn("copy", F.pmod(F.xxhash64("b"), F.col("copies")).cast("int"))
    copy = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    left = table.withColumnRenamed("node", "a").join(copies, "a").select("a", *also, copy, F.col("value").alias("of_a"))
    right = table.select(F.col("node").alias("b"), *also, F.col("value").alias("of_b"))
    return dealt.join(right, ["b", *also]).join(left, ["a", "copy", *also])


def _close_pairs(pairs: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b, band, smaller) whose sketches differ in no more bits than similar sets may."""
    pairs = keep_on_disk(pairs)
    table = _rows_of(found.select("doc_id", "bands"), pairs.select(F.explode(F.array("a", "b")).alias("node")))
    both = _with_both(pairs, table.select("node", F.inline("bands")).withColumnRenamed("words", "value"), ["band"])
    flipped = F.zip_with("of_a", "of_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(flipped, F.lit(0), lambda total, bits: total + bits)
    return both.where(apart * percent <= F.col("smaller") * (100 - percent)).select("a", "b").distinct()


def _verified(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of the distinct pairs (a, b) of documents whose sets are similar, by counting their common shingles."""
    pairs = keep_on_disk(pairs)
    hashes = text_function(lambda value: shingle_hashes(value, shingle_words).tobytes(), "binary")
    texts = _rows_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")))
    sets = keep_on_disk(texts.select("node", hashes("text").alias("value")).distinct())

    def similar(a: bytes, b: bytes) -> bool:
        a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        both = len(a) + len(b) - len(np.union1d(a, b))
        return 100 * both >= percent * (len(a) + len(b) - both)

    return _with_both(pairs, sets, []).where(text_function(similar, "boolean")("of_a", "of_b")).select("a", "b")


def _close_sketches(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            for row in batch.to_pylist():
                left, right = row["members"], row["others"]
                words = np.array([m["words"] for m in right], np.int64)
                nodes, labels, sizes = (np.array([m[c] for m in right]) for c in ("node", "label", "size"))
                for one in left:
                    flipped = (words ^ np.array(one["words"], np.int64)).view(np.uint64)
                    apart = np.bitwise_count(flipped).sum(axis=1, dtype=np.int64)
                    near = (labels != one["label"]) & (apart <= np.minimum(sizes, one["size"]) * (100 - percent) // percent)
                    found.append(np.stack([np.full(near.sum(), one["node"]), nodes[near]], axis=1))
            pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return run


def _similar_links(docs: DataFrame, found: DataFrame, nodes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all nodes with similar sets.

    ``found`` has the sketches of all ``docs``, ``nodes`` the ``node`` and ``size`` of each ``doc_id``.
    """
    share_package(docs.sparkSession)
    words = found.select("doc_id", F.inline("bands")).select("doc_id", "band", F.posexplode("words"))
    placed = words.select("doc_id", "band", F.xxhash64("band", "pos", "col").alias("place"))
    visited = placed.groupBy("place").agg(F.count("*").alias("visits")).where("visits > 1").select("place")
    met = placed.join(visited, "place").join(nodes, "doc_id").select("place", "band", "node", "size").distinct()
    met = keep_on_disk(met)
    crowd = met.groupBy("place").agg(F.count("*").alias("crowd")).where("crowd > 1")
    met = keep_on_disk(met.join(crowd, "place"))

    known = met.groupBy("node").agg(F.sum("crowd").alias("known"))
    hub = F.max(F.struct("known", "node", "size")).alias("hub")
    hubs = keep_on_disk(met.join(known, "node").groupBy("place").agg(hub).select("place", "hub.node", "hub.size"))
    smaller = F.least("size", "hub_size")
    alike = smaller * 100 >= F.greatest("size", "hub_size") * percent
    around = met.join(hubs.toDF("place", "hub", "hub_size"), "place").where(alike & (F.col("node") != F.col("hub")))
    pairs = around.select(F.col("hub").alias("a"), F.col("node").alias("b"), "band", smaller.alias("smaller")).distinct()
    links = keep_on_disk(_verified(_close_pairs(pairs, found, percent), docs, shingle_words, percent))

    # Left to compare: members other than the hub whose place still holds several components.
    rest = met.where("crowd > 2").join(hubs.select("place", "node"), ["place", "node"], "left_anti")
    rest = rest.join(connected_components(links), "node", "left").withColumn("label", F.coalesce("root", "node"))
    rest = keep_on_disk(rest.select("place", "band", "node", "size", "label"))
    mixed = rest.groupBy("place").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("members"))
    mixed = mixed.where("low < high").select("place", F.ceil(F.col("members") / F.lit(BLOCK)).cast("int").alias("blocks"))
    rest = keep_on_disk(rest.join(mixed, "place"))
    sketches = _rows_of(found.select("doc_id", "bands"), rest).select("node", F.inline("bands"))
    dealt = rest.join(sketches, ["node", "band"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    members = F.collect_list(F.struct("node", "label", "size", "words")).alias("members")
    blocks = keep_on_disk(dealt.groupBy("place", "block").agg(members))
    others = blocks.select("place", F.col("block").alias("other"), F.col("members").alias("others"))
    both = blocks.join(others, "place").where("block <= other").select("members", "others")
    close = both.mapInArrow(_close_sketches(percent), "a long, b long").distinct()
    return links.unionByName(_verified(close, docs, shingle_words, percent))


def similar_documents(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two documents are linked when their sets of word shingles have at least
    ``percent`` percent of their union in common; the component id is the smallest
    document id reachable over links.  Texts that are NULL or have no word are
    linked with nothing.  Rows that repeat an id are all returned, and an id that
    stands on several texts links them.  A row without an id links nothing and gets
    a NULL component.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = docs.select("doc_id", sketch_column(F.col("text"), shingle_words, percent).alias("s"))
    found = keep_on_disk(found.select("doc_id", "s.*"))
    sets = found.where("size > 0 AND doc_id IS NOT NULL").select("doc_id", "same", "size")
    smallest = sets.groupBy("same").agg(F.min("doc_id").alias("node"))
    nodes = keep_on_disk(sets.join(smallest, "same").select("doc_id", "node", "size").distinct())
    several = nodes.groupBy("doc_id").agg(F.count("*").alias("texts")).where("texts > 1")
    own = nodes.join(several, "doc_id").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    links = _similar_links(docs, found.where("size > 0"), nodes, shingle_words, percent).unionByName(own)
    roots = connected_components(links)
    of_document = nodes.join(roots, "node", "left").groupBy("doc_id").agg(F.min(F.coalesce("root", "node")).alias("component"))
    return found.join(of_document, "doc_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
