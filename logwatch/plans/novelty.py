"""How much of an app's messages is new, from small stored summaries.

A summary is a theta sketch of the different messages that an app logged in an
hour: a sample of their hashes of bounded size.  Sketches can be united and
intersected, so any span of hours is answered without reading lines again, and
so is how much two spans have in common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.config import new_run_dir, work_root
from logwatch.operators import lines as OL
from logwatch.sinks.tables import merge_snapshot, read_places, read_snapshot, replace_places
from logwatch.sources import tables

# Hashes a sketch keeps, as a power of two: counts are off by less than 1 % in two cases of three.
PRECISION = 14
SUMMARY = "app STRING, hour INT, messages BINARY, log_date DATE"
FILES = ["source_file", "file_modified_at", "app", "log_date", "hours"]


def _hour(clock: str = "clock") -> F.Column:
    return F.substring(clock, 1, 2).cast("int")


def update_summaries(raw: DataFrame, root: str) -> int:
    """Bring the hourly summaries at `root` up to date with `raw`; returns how many were made anew.

    A new file version changes the hours that it or the version before it has
    lines in.  Only these are summarized again, from the lines of the files
    that share them; the other summaries of their dates are copied.  The list
    of files changes last, so a stopped update is done again by the next.
    """
    spark = raw.sparkSession
    work_root(spark)
    versions = OL.file_versions(raw).select("source_file", "file_modified_at", "app", "log_date")
    known = read_snapshot(spark, f"{root}/files")
    if known is None:
        known = spark.createDataFrame([], "source_file STRING, file_modified_at TIMESTAMP, app STRING, log_date DATE, hours ARRAY<INT>")
    held = known.select("source_file", F.col("file_modified_at").alias("held_at"), F.col("hours").alias("held_hours"))
    new = (versions.join(held, "source_file", "left")
           .where("held_at IS NULL OR file_modified_at > held_at").checkpoint())
    if new.isEmpty():
        return 0
    well_formed = OL.well_formed_rows(raw)
    hours = (well_formed.join(new.select("source_file"), "source_file", "left_semi")
             .groupBy("source_file").agg(F.collect_set(_hour()).alias("hours")))  # 24 at most
    changed = new.join(hours, "source_file", "left").withColumn(
        "hours", F.coalesce("hours", F.array().cast("array<int>"))).checkpoint()
    touched = changed.select("app", "log_date", F.explode(F.array_union(
        "hours", F.coalesce("held_hours", F.array().cast("array<int>")))).alias("hour")).distinct().checkpoint()
    keys = ["app", "log_date", "hour"]
    made = (well_formed.withColumn("hour", _hour()).join(OL.sized_side(touched, "app"), keys, "left_semi")
            .groupBy(*keys).agg(F.theta_sketch_agg(F.xxhash64("message"), PRECISION).alias("messages")))
    dates = touched.select("log_date").distinct()
    kept = read_places(spark, f"{root}/hours", SUMMARY, ["log_date"]).join(dates, "log_date", "left_semi").join(touched, keys, "left_anti")
    columns = ["app", "hour", "messages", "log_date"]
    replace_places(made.select(*columns).unionByName(kept.select(*columns)), dates, f"{root}/hours", ["log_date"], ["app", "hour"])
    merge_snapshot(spark, f"{root}/files", changed.select(*FILES).unionByName(
        known.join(changed.select("source_file"), "source_file", "left_anti").select(*FILES)), ["source_file"])
    return touched.count()


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    """`app, log_date, hour, messages` for every hour of an app with well-formed lines."""
    return read_places(spark, f"{root}/hours", SUMMARY, ["log_date"])


def novelty(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Different messages of each app in the `days` up to each of its dates, and how many of them the `days` before had too."""
    daily = summaries.groupBy("app", "log_date").agg(F.theta_union_agg("messages", PRECISION).alias("messages"))
    # A day counts for the spans that end on it or up to twice `days` later.
    spans = daily.select("app", "messages", F.posexplode(F.sequence("log_date", F.date_add("log_date", 2 * days - 1))).alias("age", "log_date"))
    both = spans.join(daily.select("app", "log_date"), ["app", "log_date"], "left_semi").groupBy("app", "log_date").agg(
        F.theta_union_agg(F.when(F.col("age") < days, F.col("messages")), PRECISION).alias("now"),
        F.theta_union_agg(F.when(F.col("age") >= days, F.col("messages")), PRECISION).alias("before"))
    return both.select("app", "log_date", F.theta_sketch_estimate("now").alias("distinct_messages"),
                       F.theta_sketch_estimate(F.theta_intersection("now", "before")).alias("repeated_messages"))


def weekly_message_novelty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summarize all stored lines and compare each app's last seven days with the seven before."""
    root = new_run_dir(spark, "message-summaries")
    update_summaries(tables.log_lines(spark, base_dir), root)
    return novelty(read_summaries(spark, root))
