"""From raw documents to token ids: filter, deduplicate, redact, mix and encode a training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import byte_bpe, jobs, personal_data, quality_votes, simhash, source_mix
from starmart.session import new_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents whose posterior quality is low."""
    return quality_votes.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return simhash.one_per_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces personal data by markers; ``n_chars`` follows the new text."""
    redacted = personal_data.redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Samples domains and languages to the weights; a scarce source's documents can come twice."""
    placed = docs.withColumn("domain", jobs.source_domain(F.col("source")))
    mixed = source_mix.mix_sources(placed, source_mix.word_count(F.col("text")), jobs.MIX_WEIGHTS)
    return mixed.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    coded = byte_bpe.encode_and_check(docs, jobs.rank_file())
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", "n_tokens", "token_ids", same.alias("round_trip"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents, each written to the shared work folder and read by the next."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
