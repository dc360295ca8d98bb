"""Counting WARN and ERROR lines: the core alerting queries.

How many warnings and errors were logged in each second?  The count is a
partial aggregate on every partition, one shuffle of the partial counts,
and a final aggregate, so even the incident second that holds a tenth of
all lines is combined map-side before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logwatch.functions import lines as LF
from logwatch.operators import lines as OL
from logwatch.plans.duckdb_sql import with_lines
from logwatch.sources import tables


def count_per_second(raw: DataFrame) -> DataFrame:
    """One row per (log_date, clock_second, level) with its number of lines."""
    lines = OL.well_formed_lines(raw, ["log_date", OL.clock_second_col(), "level"],
                                 levels=LF.ALERT_LEVELS)
    return lines.groupBy("log_date", "clock_second", "level").agg(F.count(F.lit(1)).alias("n"))


def alert_counts_per_second(spark: SparkSession, base_dir: str) -> DataFrame:
    """WARN and ERROR line counts per date, second and level."""
    return count_per_second(tables.log_lines(spark, base_dir))


ALERT_COUNTS_PER_SECOND_SQL = with_lines("""
SELECT log_date, substr(clock, 1, 8) AS clock_second, level, count(*) AS n
FROM wf WHERE level IN ('WARN', 'ERROR') GROUP BY 1, 2, 3
""")


def count_per_file_second(raw: DataFrame) -> DataFrame:
    """WARN and ERROR lines per file, second and level, as the first topic carries them."""
    lines = OL.well_formed_lines(raw, ["source_file", OL.clock_second_col(), "level"],
                                 levels=LF.ALERT_LEVELS)
    return lines.groupBy("source_file", "clock_second", "level").agg(F.count(F.lit(1)).alias("n"))


def file_alert_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_per_file_second(tables.log_lines(spark, base_dir))


FILE_ALERT_COUNTS_SQL = with_lines("""
SELECT source_file, substr(clock, 1, 8) AS clock_second, level, count(*) AS n
FROM wf WHERE level IN ('WARN', 'ERROR') GROUP BY 1, 2, 3
""")


def positional_warn_tokens(raw: DataFrame) -> DataFrame:
    """Lines read positionally: token = first eight characters of word 0 + word 2.

    Returns one row per stored line with `token`, `keep` (third word starts
    with WARN) and `skip_reason` for lines too short to read.
    """
    t = LF.positional_tokens(F.col("value"))
    skip = (F.when(t["n_tokens"] < 3, F.lit("fewer_than_3_tokens"))
            .when(F.length(t["tok0"]) < 8, F.lit("short_time"))
            .when(F.length(t["tok2"]) < 4, F.lit("short_level")))
    # Tokens are cut where lines are read; only they travel through the
    # de-duplicating shuffle, not the line text.
    return OL.distinct_lines(OL.latest_lines(raw).select(
        "source_file", "line_no",
        skip.alias("skip_reason"),
        F.concat(t["tok0"].substr(1, 8), t["tok2"]).alias("token"),
        t["tok2"].startswith("WARN").alias("keep")))


def positional_warn_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The positional alert count: `token:count` per WARN token, seconds of all days merged."""
    tokens = positional_warn_tokens(tables.log_lines(spark, base_dir))
    counts = (tokens.where(F.col("skip_reason").isNull() & F.col("keep"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    return counts.select("token", "n", F.concat_ws(":", "token", F.col("n").cast("string"))
                         .alias("record"))


def skipped_positional_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines the positional reading skips, reported with the reason."""
    tokens = positional_warn_tokens(tables.log_lines(spark, base_dir))
    return tokens.where(F.col("skip_reason").isNotNull()).select(
        "source_file", "line_no", "skip_reason")


POSITIONAL_WARN_TOKEN_COUNTS_SQL = r"""
WITH v AS (SELECT source_file, max(file_modified_at) AS file_modified_at FROM log_lines GROUP BY 1),
r AS (SELECT DISTINCT l.source_file, l.line_no, l.value FROM log_lines l JOIN v USING (source_file, file_modified_at)),
t AS (SELECT string_split(rtrim(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, ' '), ' ') AS tok FROM r),
k AS (SELECT left(tok[1], 8) || tok[3] AS token FROM t
      WHERE len(tok) >= 3 AND length(tok[1]) >= 8 AND length(tok[3]) >= 4 AND starts_with(tok[3], 'WARN'))
SELECT token, count(*) AS n, token || ':' || CAST(count(*) AS VARCHAR) AS record FROM k GROUP BY token
"""


def alert_counts_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """WARN and ERROR counts rolled up over date, app and host, per level.

    Counts are first aggregated at the finest grain (date, app, host,
    level); the roll-up then runs over that small table, so the grouping-set
    expansion never touches individual lines.
    """
    lines = OL.well_formed_lines(tables.log_lines(spark, base_dir),
                                 ["log_date", "app", "host", "level"], levels=LF.ALERT_LEVELS)
    fine = lines.groupBy("log_date", "app", "host", "level").agg(F.count(F.lit(1)).alias("n"))
    cube = (fine.rollup("level", "log_date", "app", "host")
            .agg(F.sum("n").alias("n"),
                 F.grouping("level").alias("_gl"),
                 (F.grouping("log_date") + F.grouping("app") + F.grouping("host"))
                 .cast("int").alias("rolled_up")))
    return cube.where(F.col("_gl") == 0).select(
        "log_date", "app", "host", "level", "rolled_up", F.col("n").cast("long").alias("n"))


ALERT_COUNTS_CUBE_SQL = with_lines("""
SELECT log_date, app, host, level,
       CAST(grouping(log_date) + grouping(app) + grouping(host) AS INTEGER) AS rolled_up,
       count(*) AS n
FROM wf WHERE level IN ('WARN', 'ERROR')
GROUP BY GROUPING SETS ((log_date, app, host, level), (log_date, app, level), (log_date, level), (level))
""")


def top_loggers_by_errors(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """For each date, the loggers with the most ERROR lines (a top-k report)."""
    lines = OL.well_formed_lines(tables.log_lines(spark, base_dir), ["log_date", "logger"],
                                 levels=["ERROR"])
    per_logger = lines.groupBy("log_date", "logger").agg(F.count(F.lit(1)).alias("n"))
    # One row per (date, logger) after the aggregate, so a date's window is
    # bounded by its number of loggers, not by its number of lines.
    w = Window.partitionBy("log_date").orderBy(F.col("n").desc(), F.col("logger").asc())
    ranked = per_logger.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("log_date", "rank", "logger", "n")


TOP_LOGGERS_BY_ERRORS_SQL = with_lines("""
SELECT log_date, CAST(rank AS INTEGER) AS rank, logger, n FROM (
  SELECT log_date, logger, n, row_number() OVER (PARTITION BY log_date ORDER BY n DESC, logger ASC) AS rank
  FROM (SELECT log_date, logger, count(*) AS n FROM wf WHERE level = 'ERROR' GROUP BY 1, 2))
WHERE rank <= 5
""")


def error_rate_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of ERROR lines among well-formed lines per app and minute."""
    lines = OL.well_formed_lines(tables.log_lines(spark, base_dir),
                                 ["log_date", "app", LF.clock_minute(F.col("clock")).alias("minute"),
                                  "level"])
    agg = lines.groupBy("log_date", "app", "minute").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum((F.col("level") == "ERROR").cast("long")).alias("n_error"))
    return agg.select("log_date", "app", "minute", "n_lines", "n_error",
                      (F.col("n_error") / F.col("n_lines")).alias("error_rate"))


ERROR_RATE_PER_MINUTE_SQL = with_lines("""
SELECT log_date, app, substr(clock, 1, 5) AS minute, count(*) AS n_lines,
       count(*) FILTER (WHERE level = 'ERROR') AS n_error,
       count(*) FILTER (WHERE level = 'ERROR') / count(*) AS error_rate
FROM wf GROUP BY 1, 2, 3
""")


def alert_spike_seconds(spark: SparkSession, base_dir: str, min_count: int = 10,
                        factor: float = 5.0) -> DataFrame:
    """Seconds where an app's WARN+ERROR count jumps far above its previous minute.

    The count per (app, date, second) is aggregated first; the trailing
    60-second range window then runs over at most 86,400 rows per app-day.
    """
    lines = OL.well_formed_lines(tables.log_lines(spark, base_dir),
                                 ["log_date", "app", OL.clock_second_col()], levels=LF.ALERT_LEVELS)
    per_second = (lines.groupBy("log_date", "app", "clock_second")
                  .agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("_sod", (LF.clock_millis(F.concat("clock_second", F.lit(".000")))
                                       / 1000).cast("long")))
    w = Window.partitionBy("app", "log_date").orderBy("_sod").rangeBetween(-60, -1)
    scored = per_second.withColumn(
        "baseline", F.coalesce(F.sum("n").over(w), F.lit(0)).cast("double") / 60.0)
    return scored.where((F.col("n") >= min_count) & (F.col("n") > factor * F.col("baseline"))) \
        .select("log_date", "app", "clock_second", "n", "baseline")


ALERT_SPIKE_SECONDS_SQL = with_lines("""
SELECT log_date, app, clock_second, n, baseline FROM (
  SELECT log_date, app, clock_second, n,
         coalesce(sum(n) OVER (PARTITION BY app, log_date ORDER BY sod RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING), 0) / 60.0 AS baseline
  FROM (SELECT log_date, app, substr(clock, 1, 8) AS clock_second,
               CAST(substr(clock, 1, 2) AS INT) * 3600 + CAST(substr(clock, 4, 2) AS INT) * 60 + CAST(substr(clock, 7, 2) AS INT) AS sod,
               count(*) AS n
        FROM wf WHERE level IN ('WARN', 'ERROR') GROUP BY 1, 2, 3, 4))
WHERE n >= 10 AND n > 5 * baseline
""")


def sliding_window_alert_counts(spark: SparkSession, base_dir: str, size_s: int = 60,
                                slide_s: int = 10) -> DataFrame:
    """WARN and ERROR counts per app in windows of `size_s` sliding every `slide_s`.

    Lines are counted per slide-sized bucket first; each bucket then adds its
    count to the `size_s / slide_s` windows that contain it.  The expansion
    runs over buckets, never over lines.
    """
    lines = OL.well_formed_lines(tables.log_lines(spark, base_dir),
                                 ["app", "level", OL.event_time_col()], levels=LF.ALERT_LEVELS)
    slide_ms = slide_s * 1000
    per_bucket = (lines.groupBy(
        "app", "level",
        (F.floor(F.unix_millis("event_time") / slide_ms) * slide_ms).alias("_bucket"))
        .agg(F.count(F.lit(1)).alias("n")))
    steps = F.sequence(F.lit(0), F.lit(size_s // slide_s - 1))
    expanded = (per_bucket.select("app", "level", "n", "_bucket", F.explode(steps).alias("_k"))
                .select("app", "level", "n",
                        (F.col("_bucket") - F.col("_k") * slide_ms).alias("_start")))
    return (expanded.groupBy("_start", "app", "level").agg(F.sum("n").alias("n"))
            .select(F.timestamp_millis("_start").alias("window_start"), "app", "level",
                    F.col("n").cast("long").alias("n")))


SLIDING_WINDOW_ALERT_COUNTS_SQL = with_lines("""
SELECT window_start, app, level, count(*) AS n FROM (
  SELECT app, level, make_timestamp(
           (floor(epoch_ms(log_date + clock::TIME) / 10000) * 10000 - k * 10000)::BIGINT * 1000) AS window_start
  FROM wf, range(0, 6) AS r(k) WHERE level IN ('WARN', 'ERROR'))
GROUP BY 1, 2, 3
""")


def thread_level_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per app and thread, line counts pivoted by level."""
    lines = OL.well_formed_lines(tables.log_lines(spark, base_dir), ["app", "thread", "level"])
    counts = [F.sum((F.col("level") == lvl).cast("long")).alias(lvl.lower()) for lvl in LF.LEVELS]
    agg = lines.groupBy("app", "thread").agg(*counts)
    return agg.select("app", "thread", *[lvl.lower() for lvl in LF.LEVELS],
                      sum(F.col(lvl.lower()) for lvl in LF.LEVELS).alias("total"))


THREAD_LEVEL_PIVOT_SQL = with_lines("""
SELECT app, thread,
  count(*) FILTER (WHERE level = 'TRACE') AS trace, count(*) FILTER (WHERE level = 'DEBUG') AS debug,
  count(*) FILTER (WHERE level = 'INFO') AS info, count(*) FILTER (WHERE level = 'WARN') AS warn,
  count(*) FILTER (WHERE level = 'ERROR') AS error, count(*) AS total
FROM wf GROUP BY 1, 2
""")


def level_counts_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: all lines, rejected lines and well-formed lines of each level."""
    lines = OL.all_latest_lines(tables.log_lines(spark, base_dir),
                                ["source_file", "log_date", "app", "host", "level", "well_formed"])
    counts = [F.count_if(F.col("level") == lvl).alias("n_" + lvl.lower())
              for lvl in LF.LEVELS]
    return lines.groupBy("source_file", "log_date", "app", "host").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum((~F.col("well_formed")).cast("long")).alias("n_rejected"), *counts)


LEVEL_COUNTS_PER_FILE_SQL = with_lines("""
SELECT source_file, log_date, app, host, count(*) AS n_lines,
  count(*) FILTER (WHERE NOT well_formed) AS n_rejected,
  count(*) FILTER (WHERE well_formed AND level = 'TRACE') AS n_trace,
  count(*) FILTER (WHERE well_formed AND level = 'DEBUG') AS n_debug,
  count(*) FILTER (WHERE well_formed AND level = 'INFO') AS n_info,
  count(*) FILTER (WHERE well_formed AND level = 'WARN') AS n_warn,
  count(*) FILTER (WHERE well_formed AND level = 'ERROR') AS n_error
FROM classified GROUP BY 1, 2, 3, 4
""")


def message_template_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages grouped into templates by masking each run of digits as `#`."""
    lines = OL.well_formed_lines(
        tables.log_lines(spark, base_dir),
        ["app", "level", "log_date",
         F.regexp_replace(F.col("message"), "[0-9]+", "#").alias("template")])
    return lines.groupBy("app", "level", "template").agg(
        F.count(F.lit(1)).alias("n"), F.min("log_date").alias("first_date"),
        F.max("log_date").alias("last_date"))


MESSAGE_TEMPLATE_COUNTS_SQL = with_lines("""
SELECT app, level, regexp_replace(message, '[0-9]+', '#', 'g') AS template, count(*) AS n,
       min(log_date) AS first_date, max(log_date) AS last_date
FROM wf GROUP BY 1, 2, 3
""")


def backfill_alert_counts_job(spark: SparkSession, base_dir: str, table: str,
                              from_date: str, to_date: str) -> None:
    """Recompute the per-second counts of `from_date`..`to_date` (inclusive) into `table`.

    The table is partitioned by log_date and only the partitions of the
    range are replaced; other dates stay as they are, and a rerun writes the
    same files.  The date filter applies to the per-file table, so only the
    range's files take part in the join.  Every date of the range also gets a
    row with `n` = 0 and no second, which replaces the counts of a date that
    lost its last alert; `backfilled_counts` leaves those rows out.
    """
    from logwatch.sinks.tables import overwrite_partitions

    raw = tables.log_lines(spark, base_dir)
    versions = OL.file_versions(raw).where(
        F.col("log_date").between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date")))
    lines = raw.join(versions, ["source_file", "file_modified_at"], "inner")
    parsed = OL.with_parsed(lines).where(F.col("well_formed")
                                         & F.col("level").isin(*LF.ALERT_LEVELS))
    counts = (OL.distinct_lines(parsed.select("source_file", "line_no", "log_date",
                                              OL.clock_second_col(), "level"))
              .groupBy("log_date", "clock_second", "level").agg(F.count(F.lit(1)).alias("n")))
    dates = spark.range(1).select(F.explode(F.sequence(
        F.lit(from_date).cast("date"), F.lit(to_date).cast("date"))).alias("log_date"))
    no_alerts = dates.select("log_date", F.lit(None).cast("string").alias("clock_second"),
                             F.lit(None).cast("string").alias("level"), F.lit(0).cast("long").alias("n"))
    overwrite_partitions(counts.unionByName(no_alerts), table, ["log_date"])


def backfilled_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts stored in a table that backfills maintain."""
    return spark.read.parquet(table).where("n > 0").select("log_date", "clock_second", "level", "n")


def backfill_alert_counts(spark: SparkSession, base_dir: str, from_date: str = "2026-03-10",
                          to_date: str = "2026-03-16") -> DataFrame:
    """Backfill a date range into a fresh partitioned table and return its rows."""
    from logwatch.config import new_run_dir

    table = new_run_dir(spark, "backfill")
    backfill_alert_counts_job(spark, base_dir, table, from_date, to_date)
    return backfilled_counts(spark, table)


BACKFILL_ALERT_COUNTS_SQL = with_lines("""
SELECT log_date, substr(clock, 1, 8) AS clock_second, level, count(*) AS n
FROM wf WHERE level IN ('WARN', 'ERROR') AND log_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-16'
GROUP BY 1, 2, 3
""")


def alert_counts_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """The flagship as a job: ingest with quarantine, then count from the parsed table.

    Lines are read with their declared schema and parsed once; malformed
    lines land in the quarantine, and the counts read only the parsed table,
    which is partitioned by date.
    """
    import os

    from logwatch.plans.line_quality import ingest_log_files_job, staged_lines

    ingest = ingest_log_files_job(spark, base_dir, os.path.join(out_dir, "ingest"))
    if not ingest["balanced"]:
        raise RuntimeError(f"ingest lost lines: {ingest}")
    parsed = staged_lines(spark, ingest["staged"], "parsed")
    counts = (parsed.where(F.col("level").isin(*LF.ALERT_LEVELS))
              .groupBy("log_date", LF.clock_second(F.col("clock")).alias("clock_second"), "level")
              .agg(F.count(F.lit(1)).alias("n")))
    path = os.path.join(out_dir, "alert_counts")
    counts.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def new_error_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each app's ERROR message templates with the day they first appeared.

    A template masks every run of digits as `#`.  Rows: app, template,
    first_date, n_first_day (its ERROR lines that day) and n_total, so a
    report can list the kinds of error that are new on a given day.
    """
    lines = OL.well_formed_lines(
        tables.log_lines(spark, base_dir),
        ["app", "log_date", F.regexp_replace(F.col("message"), "[0-9]+", "#").alias("template")],
        levels=["ERROR"])
    per_day = lines.groupBy("app", "template", "log_date").agg(F.count(F.lit(1)).alias("n"))
    first = per_day.groupBy("app", "template").agg(
        F.min_by(F.struct("log_date", "n"), "log_date").alias("_first"),
        F.sum("n").alias("n_total"))
    return first.select("app", "template", F.col("_first.log_date").alias("first_date"),
                        F.col("_first.n").alias("n_first_day"), "n_total")


NEW_ERROR_TEMPLATES_SQL = with_lines("""
, d AS (SELECT app, regexp_replace(message, '[0-9]+', '#', 'g') AS template, log_date, count(*) AS n
        FROM wf WHERE level = 'ERROR' GROUP BY 1, 2, 3)
SELECT app, template, min(log_date) AS first_date, arg_min(n, log_date) AS n_first_day,
       CAST(sum(n) AS BIGINT) AS n_total
FROM d GROUP BY 1, 2
""")
