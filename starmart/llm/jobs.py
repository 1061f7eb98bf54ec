"""Corpus jobs over the tables of a source folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    byte_bpe,
    html_text,
    impact_search,
    language_parse,
    license_scan,
    parity_join,
    personal_data,
    phrases,
    quality_votes,
    simhash,
    source_mix,
    url_cascade,
    vector_codes,
)
from starmart.llm.components import keep_on_disk

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Host, path prefix and verdict of the production URL rules.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Share of the training mix that each domain and language should get.
MIX_WEIGHTS = {
    "domain": {"web": 0.4, "partner": 0.35, "archive": 0.25},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}
PARTNERS = tuple(f"src{i}" for i in range(1, 10))


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def rank_file() -> str:
    """Path of the tokenizer's rank file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def source_domain(source: Column) -> Column:
    """Domain of a source: the general crawl, partner feeds, or the archive."""
    return F.when(source == "src0", "web").when(source.isin(*PARTNERS), "partner").otherwise("archive")


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode_and_check(docs, rank_file()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    docs = read(spark, source_dir, "documents")
    return docs.select("doc_id", license_scan.license_column(F.col("text")).alias("found")).select("doc_id", "found.*")


def training_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of the training mix, once per epoch that takes them."""
    docs = read(spark, source_dir, "documents").withColumn("domain", source_domain(F.col("source")))
    return source_mix.mix_sources(docs, source_mix.word_count(F.col("text")), MIX_WEIGHTS)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches for every hundredth vector."""
    return impact_search.top_k(read(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def personal_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, digest and places of personal data in every document."""
    docs = read(spark, source_dir, "documents")
    found = personal_data.spans_column(F.col("text"), personal_data.train_scorer(spark))
    spans = docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
    counts = [
        F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS
    ]
    return spans.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visible text of every page."""
    pages = read(spark, source_dir, "pages")
    return pages.select("page_id", "url", html_text.html_text_column(F.col("html")).alias("text"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the URL rules allow each page."""
    pages = read(spark, source_dir, "pages").select("page_id", "url")
    return url_cascade.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality signals, posterior and verdict of every document."""
    docs = read(spark, source_dir, "documents")
    signals = keep_on_disk(docs.select("doc_id", quality_votes.signals_column(F.col("text")).alias("signals")))
    score, kept = quality_votes.quality_verdict(quality_votes.fit_label_model(signals))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return signals.select(
        "doc_id", *[f"signals.{c}" for c in counts], quality_votes.base_failed().alias("base_failed"), kept.alias("kept"), score.alias("score")
    )


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read(spark, source_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    references = language_parse.reference_texts(docs.where(~F.col("held_out")))
    found = language_parse.language_column(F.col("text"), references)
    return docs.select("doc_id", "held_out", found.alias("found")).select("doc_id", "held_out", "found.*")


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def phrase_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of each language."""
    return phrases.collocations(read(spark, source_dir, "documents"))


def coded_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight-byte code of every vector, with its error and that of all vectors with its label."""
    vectors = read(spark, source_dir, "embeddings").select("vec_id", "label", "embedding")
    coded, codebooks = vector_codes.compress_vectors(vectors, "vec_id", "embedding")
    coded = keep_on_disk(coded.select("key.*", F.lower(F.hex("code")).alias("code"), "error"))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256")
    )


def similar_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return parity_join.similar_documents(read(spark, source_dir, "documents"), shingle_words=3, percent=90)
