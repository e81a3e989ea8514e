"""From raw documents to token ids: clean, deduplicate, decontaminate and encode a corpus.

Each stage takes what the one before it kept. Between stages the documents are
stored as Parquet in the shared folder, so a lost executor repeats a part of
one stage and a stage can be looked into on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import bpe, decontamination, line_dedup, simhash, toxicity
from cadence.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that don't score as toxic; learned from the labels of the corpus."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~toxicity.held_out())
    return toxicity.reject(docs, toxicity.learn(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without lines that resemble an earlier line."""
    return line_dedup.remove_similar_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document of smallest id of each group of near copies; those without an id stay."""
    copies = simhash.near_duplicates(docs).where("doc_id <> component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of what they decode to."""
    return bpe.round_trip(docs, bpe.tokenizer_file(), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one stored."""
    docs, folder = spark.read.parquet(f"{base_dir}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
