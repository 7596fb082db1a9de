"""Documents to training sequences, in five stages.

Each stage takes the documents that the one before kept and writes its result to
the shared folder, so a lost executor costs at most the stage that runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagemerge.llm import decontamination, lines, packing, simhash, toxicity
from stagemerge.llm.queries import TOXIC_FROM
from stagemerge.llm.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity threshold; texts that are null or empty stay."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.toxic_score(model) < TOXIC_FROM)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that their source repeats; ``n_chars`` follows."""
    cleaned = lines.drop_boilerplate_lines(docs).select(*docs.columns)
    if "n_chars" not in docs.columns:
        return cleaned
    size = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", F.when(F.col("text").isNotNull(), size)
                              .otherwise(F.col("n_chars")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows with one ``doc_id`` are one document and share its fate; rows without an
    id can't be told apart and stay."""
    found = simhash.near_duplicates(docs, shingle_words=3, max_bits=3)
    repeats = (found.where("id IS NOT NULL").groupBy(F.col("id").alias("doc_id"))
               .agg(F.bool_or(F.col("id") == F.col("component")).alias("first"))
               .where("NOT first").select("doc_id"))
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item; rows without an id, and null or empty texts, stay."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = materialize(decontamination.find_items(docs, items).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences with their token ids; a null text is packed as an empty one."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, tokenizer).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
