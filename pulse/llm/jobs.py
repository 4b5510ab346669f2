"""The operators as jobs over a folder of tables.

Every job reads whole Parquet tables from a folder and returns one row for each of their
rows, with short digests of what its operator makes: checksums and counts in place of
texts and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulse.functions.storage import fresh_path
from pulse.llm import (
    decontamination,
    line_alignment,
    mixture,
    rendezvous,
    repeated_passages,
    simhash,
    target_sampling,
    token_files,
    toxicity,
    url_templates,
)
from pulse.llm.words import BLANKS, word_count

VOCABULARY = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by a rule or by its path template."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_templates.judge_urls(pages).drop("url")


def token_index(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Place, length and checksum of each document in token files written from all texts.

    ``vocabulary`` is the tokenizer's file, by default one in ``$TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    written = fresh_path(spark, "token-files")
    documents = table(spark, folder, "documents")
    token_files.write_token_files(documents, written, vocabulary, words_apart=True)
    return token_files.read_token_files(spark, written)


def shared_line_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without blocks it shares with earlier ones, and the lines removed."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return line_alignment.remove_shared_blocks(documents)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture of weighted sources takes from each document."""
    plan = mixture.plan_mixture(table(spark, folder, "documents"))
    return plan.withColumn("taken", F.col("size") * F.size("draws"))


def shard_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    documents = table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    more = [1.0] * (rendezvous.SHARDS + 1)
    return rendezvous.assign_shards(documents).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous.rendezvous_shard(F.col("doc_id"), more).alias("grown_shard"),
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies inside benchmark passages, and of which items."""
    found = decontamination.find_benchmark_passages(
        table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark")
    )
    hits = F.col("hits")
    return found.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        decontamination.hit_words(hits).alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        (F.size(hits["spans"]) > 0).alias("contaminated"),
    )


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all documents whose labels no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability to be toxic, learned from the documents not held out."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(documents, table(spark, folder, "labels").where(~held_out()))
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document shares with earlier ones, and a checksum of the others."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    documents = documents.withColumn("n_words", word_count(F.col("text")))
    rest = repeated_passages.remove_repeated_passages(documents)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), f"[{BLANKS}]+", " "))
    return rest.select(
        "doc_id",
        "n_words",
        F.coalesce(removed, F.lit(0).cast("long")).alias("n_removed"),
        F.sha2(kept, 256).alias("kept_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of each document for looking like the benchmark, and the rank of those drawn by it."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return target_sampling.resample(documents, table(spark, folder, "benchmark"))
