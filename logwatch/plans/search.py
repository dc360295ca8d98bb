"""Find the log lines that hold a phrase, from a word index instead of the lines.

The index lists, for each word, the lines and the places in them where it stands.
It grows by segments: new files add one of their own, and nothing stored before is
read or written again.  A segment consists of files sorted by word, each over a
share of the new lines that one task can sort in memory, so that only the lines
are shuffled and never the many times larger list of their words.  A list of
files says which version of each file counts, so a later version hides the
entries of the one before it.  A search reads the entries of its words only,
and then the text of the lines it found from the archive.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.config import new_run_dir, work_root
from logwatch.functions import paths as P
from logwatch.operators import lines as OL
from logwatch.plans import archive
from logwatch.sinks.tables import merge_snapshot, read_snapshot
from logwatch.sources import tables

# A word is a run of letters and decimal digits of any script.
WORD = r"[\p{L}\p{Nd}]+"
# Characters of text whose words make one file of a segment.
CHARS_PER_FILE = 16 << 20
# Entries name a file by its number in the segment.
FILES = "source_file STRING, file_modified_at TIMESTAMP, file_no BIGINT, segment STRING"
ENTRIES = "word STRING, file_no BIGINT, line_no BIGINT, place INT, segment STRING"
PHRASES = ("connection pool exhausted", "read timed out", "délai dépassé", "upstream timeout after")


def words_of(text: Column) -> Column:
    """The words of `text` in order, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), F.lower)


def _files(spark: SparkSession, root: str) -> DataFrame:
    files = read_snapshot(spark, f"{root}/files")
    return spark.createDataFrame([], FILES) if files is None else files


def index_lines(raw: DataFrame, root: str) -> int:
    """Add the files of `raw` that the index at `root` lacks, and later versions; returns how many.

    The list of files changes last, so an update that stops leaves the index as
    it was, and the next one adds the files again.
    """
    spark = raw.sparkSession
    work_root(spark)
    known = _files(spark, root)
    held = known.select("source_file", F.col("file_modified_at").alias("held_at"))
    new = (OL.file_versions(raw).join(held, "source_file", "left").where("held_at IS NULL OR file_modified_at > held_at")
           .select("source_file", "file_modified_at", F.monotonically_increasing_id().alias("file_no")).checkpoint())
    added = new.count()
    if not added:
        return 0
    segment = uuid.uuid4().hex
    lines = raw.join(OL.sized_side(new, "source_file"), ["source_file", "file_modified_at"]).select("file_no", "line_no", "value")
    chars = lines.agg(F.sum(F.length("value").cast("long"))).first()[0] or 0
    # Copies of a line meet in one partition, which then drops them and sorts its words without another shuffle.
    shares = lines.repartition(1 + chars // CHARS_PER_FILE, "file_no", "line_no").distinct()
    entries = shares.select("file_no", "line_no", F.posexplode(words_of(F.col("value"))).alias("place", "word")).select(
        "word", "file_no", "line_no", "place")
    (entries.sortWithinPartitions("word", "file_no", "line_no", "place")
     .write.option("compression", "zstd").parquet(f"{root}/entries/segment={segment}"))
    files = new.withColumn("segment", F.lit(segment)).unionByName(known.join(new, "source_file", "left_anti"))
    merge_snapshot(spark, f"{root}/files", files, ["source_file"])
    return added


def find_phrases(spark: SparkSession, root: str, phrases: Sequence[str]) -> DataFrame:
    """`phrase, source_file, line_no` of each line in which a phrase's words follow each other.

    Letter case and what stands between words don't count.  A phrase without
    words is in no line.
    """
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase STRING").withColumn(
        "words", words_of(F.col("phrase")))
    # The caller's own few words; given as literals, they select files and row groups.
    words = [w for w, in asked.select(F.explode("words")).distinct().collect()]
    files = _files(spark, root)
    if not words or files.isEmpty():
        return spark.createDataFrame([], "phrase STRING, source_file STRING, line_no BIGINT")
    entries = spark.read.schema(ENTRIES).parquet(f"{root}/entries").where(F.col("word").isin(words))
    current = entries.join(OL.sized_side(files, "source_file"), ["segment", "file_no"])
    needed = asked.select("phrase", F.size("words").alias("n"), F.posexplode("words").alias("nth", "word"))
    # Each word says where the phrase would begin; a place that all words name is a match.
    starts = current.join(F.broadcast(needed), "word").select(
        "phrase", "n", "source_file", "line_no", (F.col("place") - F.col("nth")).alias("start"))
    return (starts.groupBy("phrase", "n", "source_file", "line_no", "start").agg(F.count(F.lit(1)).alias("named"))
            .where("named = n").select("phrase", "source_file", "line_no").distinct())


def search(spark: SparkSession, index_root: str, archive_root: str, phrases: Sequence[str]) -> DataFrame:
    """The lines that hold each phrase, with their text from the archive.

    Only the dates and apps of files with a match are read.
    """
    found = find_phrases(spark, index_root, phrases).alias("f")
    lines = archive.read_archive(spark, archive_root).alias("l")
    path = F.col("f.source_file")
    same = ((F.col("l.source_file") == path) & (F.col("l.line_no") == F.col("f.line_no"))
            & F.col("l.log_date").eqNullSafe(P.log_date_of(path)) & F.col("l.app").eqNullSafe(P.app_of(path)))
    return lines.join(found, same).select("phrase", "l.source_file", "l.line_no", "value")


def search_log_messages(spark: SparkSession, base_dir: str, phrases: Sequence[str] = PHRASES) -> DataFrame:
    """Index and archive all stored lines, then look up `phrases`."""
    raw, root = tables.log_lines(spark, base_dir), new_run_dir(spark, "search")
    archive.archive_objects(raw, f"{root}/archive")
    index_lines(raw, f"{root}/index")
    return search(spark, f"{root}/index", f"{root}/archive", phrases)


SEARCH_LOG_MESSAGES_SQL = r"""
WITH v AS (SELECT source_file, max(file_modified_at) AS file_modified_at FROM log_lines GROUP BY 1),
l AS (SELECT DISTINCT source_file, line_no, value FROM log_lines JOIN v USING (source_file, file_modified_at)),
w AS (SELECT *, ' ' || regexp_replace(lower(value), '[^\p{L}\p{Nd}]+', ' ', 'g') || ' ' AS words FROM l),
p AS (SELECT unnest(['connection pool exhausted', 'read timed out', 'délai dépassé', 'upstream timeout after']) AS phrase)
SELECT phrase, source_file, line_no, value FROM w JOIN p ON contains(words, ' ' || phrase || ' ')
"""
