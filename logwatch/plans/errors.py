"""Looking into errors: what came before them, and which warnings foretell them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logwatch.functions import lines as LF
from logwatch.operators import lines as OL
from logwatch.plans.duckdb_sql import with_lines
from logwatch.sources import tables

CHUNK_LINES = 1 << 16


def thread_context(raw: DataFrame, before: int = 5, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Every ERROR line with the `before` nearest earlier lines of its file and thread.

    A file is cut into chunks of line numbers, so a thread that wrote most of
    a huge file is still spread over many tasks.  Line text moves once: the
    same shuffle serves the removal of stored copies and the windows.  The
    last lines of each thread's earlier chunks fill up what a chunk's first
    errors lack.
    """
    chunk = F.floor(F.col("line_no") / chunk_lines)
    lines = (OL.well_formed_rows(raw)
             .select("source_file", "line_no", "thread", "level", "message",
                     LF.strip_cr(F.col("value")).alias("line"), chunk.alias("_chunk"))
             .repartition("source_file", "_chunk").distinct())
    thread = ["source_file", "thread"]
    within = Window.partitionBy(*thread, "_chunk").orderBy("line_no").rowsBetween(-before, 0)
    recent = lines.withColumn("_recent", F.collect_list(F.struct("line_no", "line")).over(within))
    tails = recent.groupBy(*thread, "_chunk").agg(F.max_by("_recent", "line_no").alias("_tail"))
    # Every chunk in the table has a line of the thread, so `before` chunks always suffice.
    chunks_before = Window.partitionBy(*thread).orderBy("_chunk").rowsBetween(-before, -1)
    tail = F.slice("_tail", F.greatest(F.size("_tail") - before + 1, F.lit(1)), before)
    carried = tails.select(*thread, "_chunk",
                           F.flatten(F.collect_list(tail).over(chunks_before)).alias("_carried"))
    known = F.concat("_carried", F.slice("_recent", F.lit(1), F.size("_recent") - 1))
    context = F.slice(known, F.greatest(F.size(known) - before + 1, F.lit(1)), before)
    return (recent.where(F.col("level") == "ERROR").join(carried, [*thread, "_chunk"])
            .withColumn("_context", context)
            .select("source_file", "line_no", "thread", "message",
                    F.col("_context.line_no").alias("context_line_nos"),
                    F.col("_context.line").alias("context")))


def error_thread_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a thread did before it failed: the five lines before each ERROR line."""
    return thread_context(tables.log_lines(spark, base_dir))


ERROR_THREAD_CONTEXT_SQL = with_lines("""
, l AS (SELECT *, CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line FROM wf),
c AS (SELECT *, list(line_no) OVER w AS nos, list(line) OVER w AS near FROM l
      WINDOW w AS (PARTITION BY source_file, thread ORDER BY line_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT source_file, line_no, thread, message, coalesce(nos, []) AS context_line_nos, coalesce(near, []) AS context
FROM c WHERE level = 'ERROR'
""")


def followed_warnings(raw: DataFrame, within_s: int = 10) -> DataFrame:
    """Per app and WARN template, how often an ERROR follows on the same host.

    Time is cut into buckets as long as the window.  An ERROR follows a line
    exactly if the last one of the line's own bucket is later than the line,
    or the first one of the next bucket is near enough.  Two times per host
    and bucket therefore answer every line, without pairing lines and errors.
    """
    window_ms = within_s * 1000
    warning = F.when(F.col("level") == "WARN", F.regexp_replace("message", "[0-9]+", "#"))
    lines = OL.well_formed_lines(raw, [
        "app", "host", F.unix_millis(OL.event_time_col()).alias("ms"), warning.alias("template"),
        (F.col("level") == "ERROR").alias("error")])
    moments = (lines.groupBy("app", "host", "ms", "template", "error").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("bucket", F.floor(F.col("ms") / window_ms)))
    errors = moments.where("error")
    place = ["app", "host", "bucket"]
    marks = (errors.groupBy(*place).agg(F.max("ms").alias("last_here"), F.min("ms").alias("first_here")))
    marks = (marks.select(*place, "last_here", F.lit(None).cast("long").alias("first_next"))
             .unionByName(marks.select("app", "host", (F.col("bucket") - 1).alias("bucket"),
                                       F.lit(None).cast("long").alias("last_here"),
                                       F.col("first_here").alias("first_next")))
             .groupBy(*place).agg(F.max("last_here").alias("last_here"), F.max("first_next").alias("first_next")))
    followed = F.coalesce(F.col("last_here") > F.col("ms"), F.lit(False)) | F.coalesce(
        F.col("first_next") <= F.col("ms") + window_ms, F.lit(False))
    counts = (moments.join(marks, place, "left").groupBy("app", "template")
              .agg(F.sum("n").alias("n_warn"), F.sum(F.when(followed, F.col("n")).otherwise(0)).alias("n_followed")))
    # One row per app and template from here on; other levels share the null template.
    app = Window.partitionBy("app")
    base = F.sum("n_followed").over(app) / F.sum("n_warn").over(app)
    rate = F.col("n_followed") / F.col("n_warn")
    return (counts.withColumn("base_rate", base).where("template is not null")
            .select("app", "template", "n_warn", "n_followed", rate.alias("follow_rate"), "base_rate",
                    F.when(F.col("base_rate") > 0, rate / F.col("base_rate")).alias("lift")))


def warnings_before_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The warnings that foretell errors on the same host within ten seconds."""
    return followed_warnings(tables.log_lines(spark, base_dir))


WARNINGS_BEFORE_ERRORS_SQL = with_lines("""
, t AS (SELECT app, host, level, log_date + CAST(clock AS TIME) AS moment,
               regexp_replace(message, '[0-9]+', '#', 'g') AS template FROM wf),
e AS (SELECT DISTINCT app, host, moment FROM t WHERE level = 'ERROR'),
f AS (SELECT t.*, coalesce(e.moment <= t.moment + INTERVAL 10 SECOND, false) AS followed
      FROM t ASOF LEFT JOIN e ON t.app = e.app AND t.host = e.host AND t.moment < e.moment),
b AS (SELECT app, count(*) FILTER (WHERE followed) / count(*) AS base_rate FROM f GROUP BY 1),
w AS (SELECT app, template, count(*) AS n_warn, count(*) FILTER (WHERE followed) AS n_followed
      FROM f WHERE level = 'WARN' GROUP BY 1, 2)
SELECT app, template, n_warn, n_followed, n_followed / n_warn AS follow_rate, base_rate,
       CASE WHEN base_rate > 0 THEN n_followed / n_warn / base_rate END AS lift
FROM w JOIN b USING (app)
""")
