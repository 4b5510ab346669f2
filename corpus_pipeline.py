"""Turn raw documents into the token files of a training mixture.

Each stage takes the documents that the one before it kept: toxic documents go, one
document of each near-duplicate group stays, benchmark passages are cut out, sources are
mixed to their target weights, and the mixture is written as token files.  All stages but
the last return the columns of the documents they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulse.functions.storage import fresh_path
from pulse.llm import decontamination, jobs, mixture, simhash, token_files, toxicity
from pulse.llm.row_keys import free_name, row_key


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose probability to be toxic is below one half.

    Null and empty texts have a score like any other; equal texts stay or go together.
    """
    labels = jobs.table(spark, folder, "labels").where(~jobs.held_out())
    model = toxicity.train(docs, labels)
    return docs.where(toxicity.toxicity(model, F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group: the one with the smallest id, or any if none has an id.

    Null, empty and blank texts are near duplicates of each other.
    """
    row = free_name(docs, "row")
    keyed = docs.withColumn(row, row_key(docs))
    groups = simhash.near_duplicates(keyed.select(F.col(row).alias("key"), "text"), "key")
    kept = groups.where(F.col("key") == F.col("component_id")).select(F.col("key").alias(row)).distinct()
    return keyed.join(kept, row, "left_semi").dropDuplicates([row]).drop(row)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the texts; documents with nothing left go.

    Documents without words, null texts included, hold no passage and stay as they are.
    """
    column = free_name(docs, "hits")
    benchmark = jobs.table(spark, folder, "benchmark")
    found = decontamination.find_benchmark_passages(docs, benchmark, hits_column=column)
    hits = F.col(column)
    rest = found.where(
        (F.size(hits["spans"]) == 0) | (decontamination.hit_words(hits) < hits["n_words"])
    )
    text = decontamination.remove_passages(F.col("text"), hits)
    cut = rest.withColumn("text", text)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that each source reaches its share, some of them twice.

    Documents without words are never drawn.
    """
    return mixture.mix(docs, shard_column=free_name(docs, "shard")).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mixture as token files and return their index."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)
    written = fresh_path(spark, "corpus")
    token_files.write_token_files(docs, written, vocabulary, words_apart=True, keep_words=False)
    return token_files.read_token_files(spark, written)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("source mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each writes a table the next one reads."""
    docs = jobs.table(spark, folder, "documents")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus-stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
