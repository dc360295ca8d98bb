"""A compact archive of log objects: few large files per date and app.

The archive keeps every line of each object's latest version with its line
number and unchanged text, so any object can be restored line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.config import new_run_dir, work_root
from logwatch.functions import paths as P
from logwatch.operators import lines as OL
from logwatch.plans.duckdb_sql import with_lines
from logwatch.sinks.tables import read_places, replace_places
from logwatch.sources import tables

PARTITION = ["log_date", "app"]
COLUMNS = ["source_file", "file_modified_at", "line_no", "value", *PARTITION]
SCHEMA = ("source_file STRING, file_modified_at TIMESTAMP, line_no BIGINT, value STRING, "
          "log_date DATE, app STRING")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """All archived lines; empty if nothing was archived yet."""
    return read_places(spark, root, SCHEMA, PARTITION)


def archive_objects(raw: DataFrame, root: str) -> int:
    """Bring the archive at `root` up to date with `raw`; returns how many objects were written.

    Only dates and apps with a new object or a later version are written
    again, with what they already held.  An update that stops half-way leaves
    the archive as it was, and a rerun writes what is missing.  Nothing is
    written when all versions are archived.
    """
    spark = raw.sparkSession
    work_root(spark)
    archive = read_archive(spark, root)
    held = archive.groupBy("source_file").agg(F.max("file_modified_at").alias("held_at"))
    new = (OL.file_versions(raw).join(held, "source_file", "left")
           .where(F.col("held_at").isNull() | (F.col("file_modified_at") > F.col("held_at")))
           .select("source_file", "file_modified_at", *PARTITION).checkpoint())
    written = new.count()
    if not written:
        return 0
    places = new.select(*PARTITION).distinct().alias("p")
    same_place = F.col("a.log_date").eqNullSafe(F.col("p.log_date")) & F.col("a.app").eqNullSafe(F.col("p.app"))
    kept = (archive.alias("a").join(places, same_place, "left_semi")
            .join(new.select("source_file"), "source_file", "left_anti"))
    lines = raw.join(OL.sized_side(new, "source_file"), ["source_file", "file_modified_at"])
    # Stored copies of a line are equal, so they are dropped by their whole row.
    wanted = kept.select(*COLUMNS).unionByName(lines.select(*COLUMNS).distinct())
    replace_places(wanted, places, root, PARTITION, sort_by=["source_file", "line_no"])
    return written


def restore_object(spark: SparkSession, root: str, source_file: str) -> DataFrame:
    """The archived lines of one object in their order."""
    return (read_archive(spark, root).where(F.col("source_file") == source_file)
            .select("line_no", "value").orderBy("line_no"))


def archive_report(archive: DataFrame, listing: DataFrame) -> DataFrame:
    """Each archived object's lines and bytes against its size in the bucket's listing."""
    objects = archive.groupBy("source_file", "file_modified_at", *PARTITION).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.octet_length("value") + 1).cast("long").alias("n_bytes"))
    sizes = listing.groupBy(P.object_uri(F.col("bucket"), F.col("key")).alias("source_file"),
                            F.col("last_modified").alias("file_modified_at")).agg(
        F.max("size").cast("long").alias("listed_size"))
    return objects.join(sizes, ["source_file", "file_modified_at"], "left").select(
        "source_file", "file_modified_at", *PARTITION, "n_lines", "n_bytes", "listed_size",
        (F.col("n_bytes") == F.col("listed_size")).alias("complete"))


def archive_log_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all log objects into a fresh archive and prove from it that each is complete."""
    root = new_run_dir(spark, "archive")
    archive_objects(tables.log_lines(spark, base_dir), root)
    return archive_report(read_archive(spark, root), tables.object_listing(spark, base_dir))


ARCHIVE_LOG_OBJECTS_SQL = with_lines("""
, o AS (SELECT source_file, any_value(log_date) AS log_date, any_value(app) AS app, count(*) AS n_lines,
               CAST(sum(strlen(value) + 1) AS BIGINT) AS n_bytes FROM classified GROUP BY 1),
s AS (SELECT 's3://' || bucket || '/' || key AS source_file, last_modified AS file_modified_at, max(size) AS listed_size
      FROM object_listing GROUP BY 1, 2)
SELECT source_file, file_modified_at, log_date, app, n_lines, n_bytes, CAST(listed_size AS BIGINT) AS listed_size,
       n_bytes = listed_size AS complete
FROM o JOIN latest_versions USING (source_file) LEFT JOIN s USING (source_file, file_modified_at)
""")
