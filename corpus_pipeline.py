"""Prepare a text corpus for training: filter, de-duplicate, decontaminate and pack.

Every stage is a function of (spark, docs, sf_dir) and works on all documents
the stage before it kept.  `run` writes each stage's result to the shared
folder and reads it again for the next, so a lost executor never repeats
earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.config import new_run_dir
from logwatch.llm.arrow import read_table
from logwatch.llm.decontamination import benchmark_leaks
from logwatch.llm.line_dedup import remove_repeated_lines
from logwatch.llm.packing import pack_documents
from logwatch.llm.quality import quality_verdicts
from logwatch.llm.simhash import near_duplicates


def _only(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """`docs` with (left_semi) or without (left_anti) the ids; a null id matches a null id."""
    ids = ids.select(F.col("doc_id").alias("_wanted_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_wanted_id"]), how)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return _only(docs, quality_verdicts(docs, model).where("not kept"), "left_anti")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occurred before; those left without text go."""
    return remove_repeated_lines(docs).where(F.trim("text") != "")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the least id.

    Documents that share an id, or have none, are told apart by their text, so
    none goes but for a near-duplicate; at worst such a group keeps several.
    """
    first = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = _only(docs, first, "left_semi")
    named = kept.withColumn("_text_hash", F.xxhash64("text"))
    return named.dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _only(docs, benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of the documents with its token ids and its place in a training sequence."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`; returns the packed pieces with their token ids."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
