"""Each operator applied to its whole table in a folder of Parquet tables.

Functions take ``(spark, folder)`` and return one result table.  They hold the
production parameters and turn an operator's output into compact columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagemerge.llm import (collocations, decontamination, licenses, lines, neighbours, packing,
                            pages, passages, quality, setsketch, simhash, toxicity)
from stagemerge.llm.learning import held_out

TOXIC_FROM = 0.7


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its near-duplicate group."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = simhash.near_duplicates(docs, shingle_words=3, max_bits=3)
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 2048 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(docs, tokenizer, end_id=1, length=2048)
    return pieces.select(F.col("id").alias("doc_id"), "start",
                         (F.octet_length("token_bytes") / 4).cast("long").alias("length"),
                         F.crc32("token_bytes").alias("ids_crc32"),
                         F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its own source repeats on many pages."""
    return lines.drop_boilerplate_lines(spark.read.parquet(f"{folder}/documents.parquet"))


def scored_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, its verdict and its offending sentences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score_documents(docs, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "offending")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds, with the places."""
    return decontamination.find_items(spark.read.parquet(f"{folder}/documents.parquet"),
                                      spark.read.parquet(f"{folder}/benchmark.parquet"))


def graded_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected grade, and whether it is selected.

    Labels give three grades: 0 for poor text, 1 for good but toxic text and 2 for
    good clean text.  Selected are documents that more likely than not are good text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    grade = F.col("quality") * (2 - F.col("toxic"))
    graded = quality.grade_documents(docs, quality.train(docs, labels, grade, grades=3))
    return graded.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"),
                         "expected_grade", F.col("at_least")[0].alias("p_good"),
                         F.col("at_least")[1].alias("p_good_and_clean"),
                         (F.col("at_least")[0] >= 0.5).alias("selected"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its place and likeness."""
    found = licenses.find_notices(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumnRenamed("id", "doc_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    found = passages.remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"), min_bytes=50)
    return found.select(F.col("id").alias("doc_id"), "n_bytes",
                        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = pages.extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.select(F.col("id").alias("page_id"), "url", "text",
                        F.length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    found = neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def collocations_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words of each language."""
    return collocations.top_collocations(spark.read.parquet(f"{folder}/documents.parquet"))


def documents_with_like_ones(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates by shared word pairs; the first is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = setsketch.near_duplicates(docs, shingle_words=2, min_percent=80)
    return found.select(F.col("id").alias("doc_id"), "n_shingles",
                        F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
