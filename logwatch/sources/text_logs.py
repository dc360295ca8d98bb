"""Log files read and written as text, batch or stream, named by their object URI.

Files under `root` are read with LF as the only line separator, so a CRLF
file keeps its CR at the end of each value, as the stored lines do.  The
file's path below `root` becomes `source_file = uri_prefix + relative path`,
and its modification time `file_modified_at`.  Partition folders such as
`dt=...` are read as plain folders (recursive lookup), because the date is
taken from the path by the line jobs themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logwatch.config import new_run_dir
from logwatch.operators.lines import sized_side


def _percent_decode(c: Column) -> Column:
    """Undo the path's URI escaping (`%20` for a space); `+` stays a plus sign."""
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def _with_source(df: DataFrame, root: str, uri_prefix: str) -> DataFrame:
    path = _percent_decode(F.col("_metadata.file_path"))
    root_uri = root.rstrip("/") + "/"
    rel = F.substring_index(path, root_uri.split("://", 1)[-1].lstrip("/"), -1)
    return df.select(
        F.concat(F.lit(uri_prefix), F.regexp_replace(rel, "^/+", "")).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        "value")


def _numbered(rows: DataFrame) -> DataFrame:
    """`rows` in the order of their files' parts and blocks, with `line_no` from 1 in each `source_file`.

    Spark may read a file in blocks, and how it cuts them depends on the number
    of cores at hand.  So the rows are written once, with their place in the
    scan, and both the counts per block and the lines come from that copy.  The
    lines of earlier blocks are added as a prefix sum over the small table of
    blocks; no file is ever read in one task.
    """
    spark = rows.sparkSession
    copy = new_run_dir(spark, "log-text")
    rows.withColumn("_rid", F.monotonically_increasing_id()).write.parquet(copy)
    rows = spark.read.parquet(copy)
    place = ["source_file", "_part", "_block"]
    blocks = rows.groupBy(*place).agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("source_file").orderBy("_part", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # One row per file block: broadcast after measuring, so lines stay where read.
    return rows.join(sized_side(blocks, "source_file"), place).select(
        "source_file", (F.col("_before") + F.col("_rid") - F.col("_first") + 1).alias("line_no"),
        "value", "file_modified_at")


def read_log_text(spark: SparkSession, root: str, uri_prefix: str) -> DataFrame:
    """Every line of every file under `root`: source_file, line_no, value, file_modified_at."""
    raw = (spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
           .load(root))
    return _numbered(_with_source(raw, root, uri_prefix).withColumn("_part", F.lit("")))


def write_log_parts(lines: DataFrame, root: str) -> None:
    """Write `lines(source_file, line_no, value)` as text, each object as a folder of parts in order.

    Large objects are spread over several tasks, each of which writes one part.
    """
    # A column that can't be null keeps Spark from sorting anew by name alone before it writes.
    name = F.coalesce("source_file", F.lit("")).alias("source_file")
    (lines.select(name, "line_no", "value").repartitionByRange("source_file", "line_no")
     .sortWithinPartitions("source_file", "line_no").drop("line_no")
     .write.partitionBy("source_file").option("lineSep", "\n").text(root))


def read_log_parts(spark: SparkSession, root: str) -> DataFrame:
    """The lines of objects stored as folders `source_file=<URI>` of text parts, numbered across the parts.

    This is how Spark writes text by object; the parts of an object follow each
    other in order of their names.  `file_modified_at` is that of a line's part.
    """
    raw = spark.read.format("text").option("lineSep", "\n").schema("value STRING, source_file STRING").load(root)
    return _numbered(raw.select(
        "source_file", F.col("_metadata.file_modification_time").alias("file_modified_at"),
        F.col("_metadata.file_block_start").alias("_block"), "value", F.col("_metadata.file_name").alias("_part")))


def stream_log_text(spark: SparkSession, root: str, uri_prefix: str,
                    max_files_per_trigger: int = 1000, glob: str = "*.log") -> DataFrame:
    """New log files under `root` as a stream of `source_file, file_modified_at, value`.

    Each path is picked up once (the file source remembers the paths it has
    read in its checkpoint), oldest modification time first.  Only names
    matching `glob` are read, which skips markers and partial uploads.
    """
    reader = (spark.readStream.format("text").option("lineSep", "\n")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    return _with_source(reader.load(root), root, uri_prefix).drop("_block")
