"""Helpers for exactly-once micro-batch output.

Every micro-batch writes its results to `<table>/batch_id=<id>`, replacing
that folder.  A batch replayed after a failure (Structured Streaming
re-runs the last uncommitted batch on restart) rewrites the same folder, so
the table never holds a batch twice.  State that must survive a restart is
kept the same way, and a batch reads only the state of earlier batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(table: str, batch_id: int) -> str:
    return os.path.join(table, f"batch_id={batch_id}")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace this batch's folder of `table` with `df`."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_table(spark: SparkSession, table: str, schema: str | None = None,
               before: int | None = None) -> DataFrame | None:
    """All batches of `table` (only those before `before`), with `batch_id`; None if empty."""
    if not _exists(spark, table):
        return None
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", batch_id BIGINT")
    df = reader.parquet(table)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For an update log, each key's row from its latest batch."""
    cols = [c for c in df.columns if c != "batch_id"]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
    return picked.select(*[F.col("_r")[c].alias(c) for c in cols])


def batch_ids(spark: SparkSession, table: str, prefix: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(
                st.getPath().toString() + "/_SUCCESS")):
            out.append(int(name[len(prefix):]))
    return sorted(out)


def read_compacted(spark: SparkSession, table: str, schema: str, before: int) -> DataFrame | None:
    """Rows of all batches before `before`: the newest compaction plus later batches.

    A compaction `<table>_upto/upto=N` holds every row of batches up to N, so
    a batch reads one compacted folder and at most `every` small ones,
    however long the stream has run.
    """
    upto = [n for n in batch_ids(spark, table + "_upto", "upto=") if n < before]
    base = upto[-1] if upto else -1
    later = [b for b in batch_ids(spark, table, "batch_id=") if base < b < before]
    paths = ([os.path.join(table + "_upto", f"upto={base}")] if upto else []) + [
        batch_path(table, b) for b in later]
    if not paths:
        return None
    return spark.read.schema(schema).parquet(*paths)


def compact(spark: SparkSession, table: str, schema: str, batch_id: int, every: int) -> None:
    """Every `every` batches, write all rows up to `batch_id` as one compaction."""
    if (batch_id + 1) % every:
        return
    rows = read_compacted(spark, table, schema, batch_id + 1)
    if rows is not None:
        rows.distinct().write.mode("overwrite").parquet(
            os.path.join(table + "_upto", f"upto={batch_id}"))


def read_latest_before(spark: SparkSession, table: str, schema: str,
                       before: int) -> DataFrame | None:
    """The rows of the newest batch of `table` before `before` (state carried forward)."""
    ids = [b for b in batch_ids(spark, table, "batch_id=") if b < before]
    if not ids:
        return None
    return spark.read.schema(schema).parquet(batch_path(table, ids[-1]))
