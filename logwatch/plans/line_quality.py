"""Ingest, quarantine and per-file line reports.

`ingest_log_files` is the ingest job: it parses the latest version of every
file once and writes accepted lines partitioned by date next to a quarantine
of rejected lines, in one pass over the input.  The other jobs here report
on line quality, versions and order within files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logwatch.config import new_run_dir, work_root
from logwatch.functions import lines as LF
from logwatch.operators import lines as OL
from logwatch.operators import sequences as SQ
from logwatch.plans.duckdb_sql import with_lines
from logwatch.sources import tables

PARSED_COLUMNS = ["source_file", "line_no", "log_date", "clock", "thread", "level", "logger",
                  "message"]


def classified_lines(raw: DataFrame) -> DataFrame:
    """Every latest-version line once, with its parsed fields and reject reason."""
    return OL.all_latest_lines(raw, ["source_file", "line_no", "value", "log_date", "app",
                                     "host", "clock", "thread", "level", "logger", "message",
                                     "well_formed", "reject_reason"])


STAGED_SCHEMA = ("source_file STRING, line_no BIGINT, clock STRING, thread STRING, level STRING, "
                 "logger STRING, message STRING, value STRING, reject_reason STRING, "
                 "outcome STRING, log_date DATE")


def staged_lines(spark: SparkSession, staged: str, outcome: str) -> DataFrame:
    """Lines of a staged write with this outcome (`parsed` or `quarantine`), which may be none."""
    return (spark.read.schema(STAGED_SCHEMA).parquet(staged)
            .where(F.col("outcome") == outcome).drop("outcome"))


def ingest_log_files_job(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write `out_dir/staged/outcome=parsed` (by log_date) and `.../outcome=quarantine`.

    Both tables come from a single write partitioned by outcome and date, so
    the input is read and parsed once.  The lines entering the write are
    counted during that same pass (an observation on the write's input) and
    compared with the rows the two tables hold afterwards.
    """
    raw = tables.log_lines(spark, base_dir)
    lines = classified_lines(raw).withColumn(
        "outcome", F.when(F.col("well_formed"), F.lit("parsed")).otherwise(F.lit("quarantine")))
    seen = Observation("ingest_input")
    observed = lines.observe(seen, F.count(F.lit(1)).alias("lines"))
    staged = os.path.join(out_dir, "staged")
    # Rebalancing by the partition columns lets adaptive execution size the
    # files of each date (splitting a large date, merging small ones) instead
    # of every task writing a small file into every date.
    (observed.select(*PARSED_COLUMNS, "value", "reject_reason", "outcome")
     .hint("rebalance", "outcome", "log_date")
     .write.mode("errorifexists").partitionBy("outcome", "log_date").parquet(staged))
    n_in = seen.get["lines"]
    n_ok, n_bad = (staged_lines(spark, staged, o).count() for o in ("parsed", "quarantine"))
    return {"staged": staged,
            "input_lines": n_in, "parsed_lines": n_ok, "quarantined_lines": n_bad,
            "balanced": n_in == n_ok + n_bad}


def ingest_log_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the ingest job and return the accepted lines it wrote."""
    result = ingest_log_files_job(spark, base_dir, new_run_dir(spark, "ingest"))
    if not result["balanced"]:
        raise RuntimeError(f"ingest lost lines: {result}")
    return staged_lines(spark, result["staged"], "parsed").select(*PARSED_COLUMNS)


INGEST_LOG_FILES_SQL = with_lines("""
SELECT source_file, line_no, log_date, clock, thread, level, logger, message FROM wf
""")


def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected lines per file and reason, with the first rejected line number."""
    lines = OL.all_latest_lines(tables.log_lines(spark, base_dir),
                                ["source_file", "line_no", "reject_reason"])
    return (lines.where(F.col("reject_reason").isNotNull())
            .groupBy("source_file", "reject_reason")
            .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line_no")))


QUARANTINE_REPORT_SQL = with_lines("""
SELECT source_file, reject_reason, count(*) AS n, min(line_no) AS first_line_no
FROM classified WHERE reject_reason IS NOT NULL GROUP BY 1, 2
""")


def encoding_anomalies(spark: SparkSession, base_dir: str, long_line: int = 4096) -> DataFrame:
    """Per file, lines with CR endings, trailing spaces, tabs, non-ASCII or excess length."""
    raw = tables.log_lines(spark, base_dir)
    body = LF.strip_cr(F.col("value"))
    # Per-line flags are computed where lines are read; only they, not the
    # text, travel through the de-duplicating shuffle.
    flags = OL.distinct_lines(OL.latest_lines(raw).select(
        "source_file", "line_no",
        F.col("value").endswith("\r").cast("long").alias("crlf"),
        body.endswith(" ").cast("long").alias("trailing"),
        body.contains("\t").cast("long").alias("tab"),
        body.rlike("[^\\x00-\\x7F]").cast("long").alias("non_ascii"),
        F.length(body).alias("chars")))
    return flags.groupBy("source_file").agg(
        F.sum("crlf").alias("n_crlf"), F.sum("trailing").alias("n_trailing_space"),
        F.sum("tab").alias("n_tab"), F.sum("non_ascii").alias("n_non_ascii"),
        F.sum((F.col("chars") > long_line).cast("long")).alias("n_long"),
        F.max("chars").cast("int").alias("max_chars"))


ENCODING_ANOMALIES_SQL = with_lines("""
SELECT source_file,
  count(*) FILTER (WHERE suffix(value, chr(13))) AS n_crlf,
  count(*) FILTER (WHERE suffix(body, ' ')) AS n_trailing_space,
  count(*) FILTER (WHERE contains(body, chr(9))) AS n_tab,
  count(*) FILTER (WHERE regexp_matches(body, '[^\\x00-\\x7F]')) AS n_non_ascii,
  count(*) FILTER (WHERE length(body) > 4096) AS n_long,
  CAST(max(length(body)) AS INTEGER) AS max_chars
FROM bodies GROUP BY 1
""")


def duplicate_lines_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """File versions whose lines were stored more than once.

    Two aggregates replace a count-distinct: rows per line first, then per
    version, both combined map-side.
    """
    raw = tables.log_lines(spark, base_dir)
    per_line = raw.groupBy("source_file", "file_modified_at", "line_no").agg(
        F.count(F.lit(1)).alias("_rows"))
    per_version = per_line.groupBy("source_file", "file_modified_at").agg(
        F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_lines"))
    return (per_version.where(F.col("n_rows") > F.col("n_lines"))
            .select("source_file", "file_modified_at", "n_rows", "n_lines",
                    (F.col("n_rows") - F.col("n_lines")).alias("n_repeated")))


DUPLICATE_LINES_REPORT_SQL = """
SELECT source_file, file_modified_at, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines,
       count(*) - count(DISTINCT line_no) AS n_repeated
FROM log_lines GROUP BY 1, 2 HAVING count(*) > count(DISTINCT line_no)
"""


def file_version_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """For files written more than once, compare the earliest and latest versions.

    Version sizes come from line identities alone; line text is read only
    for the files that have two or more versions.
    """
    raw = tables.log_lines(spark, base_dir)
    ids = raw.select("source_file", "file_modified_at", "line_no").distinct()
    versions = ids.groupBy("source_file", "file_modified_at").agg(
        F.count(F.lit(1)).alias("_lines"))
    files = versions.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        F.min("file_modified_at").alias("first_modified"),
        F.max("file_modified_at").alias("last_modified"),
        F.min_by("_lines", "file_modified_at").alias("first_lines"),
        F.max_by("_lines", "file_modified_at").alias("last_lines"),
    ).where(F.col("n_versions") >= 2)
    ends = files.select("source_file", "first_modified", "last_modified")
    rows = (raw.join(ends, "source_file")
            .where((F.col("file_modified_at") == F.col("first_modified"))
                   | (F.col("file_modified_at") == F.col("last_modified")))
            .select("source_file", "line_no", "value",
                    (F.col("file_modified_at") == F.col("first_modified")).alias("_old_side"))
            .distinct())
    first = rows.where("_old_side").select("source_file", "line_no", F.col("value").alias("_old"))
    last = rows.where("NOT _old_side").select("source_file", "line_no", F.col("value").alias("_new"))
    compared = (first.join(last, ["source_file", "line_no"], "left")
                .groupBy("source_file")
                .agg(F.bool_and(F.coalesce(F.col("_old") == F.col("_new"), F.lit(False)))
                     .alias("prefix_kept")))
    return files.join(compared, "source_file", "left").select(
        "source_file", "n_versions", "first_modified", "last_modified", "first_lines",
        "last_lines", F.coalesce("prefix_kept", F.lit(True)).alias("prefix_kept"))


FILE_VERSION_CHANGES_SQL = """
WITH rows AS (SELECT DISTINCT source_file, file_modified_at, line_no, value FROM log_lines),
versions AS (SELECT source_file, file_modified_at, count(DISTINCT line_no) AS lines FROM rows GROUP BY 1, 2),
files AS (SELECT source_file, CAST(count(*) AS INTEGER) AS n_versions, min(file_modified_at) AS first_modified,
                 max(file_modified_at) AS last_modified,
                 arg_min(lines, file_modified_at) AS first_lines, arg_max(lines, file_modified_at) AS last_lines
          FROM versions GROUP BY 1 HAVING count(*) >= 2)
SELECT f.source_file, n_versions, first_modified, last_modified, first_lines, last_lines,
  NOT EXISTS (SELECT 1 FROM rows o WHERE o.source_file = f.source_file AND o.file_modified_at = f.first_modified
              AND NOT EXISTS (SELECT 1 FROM rows n WHERE n.source_file = o.source_file
                              AND n.file_modified_at = f.last_modified AND n.line_no = o.line_no AND n.value = o.value)) AS prefix_kept
FROM files f
"""


def _wf_with_millis(raw: DataFrame) -> DataFrame:
    return OL.well_formed_lines(raw, ["source_file", "line_no", "log_date", "clock",
                                      LF.clock_millis(F.col("clock")).alias("t")])


def late_lines_report(spark: SparkSession, base_dir: str, max_lag_ms: int = 3_600_000,
                      chunk_size: int = SQ.DEFAULT_CHUNK) -> DataFrame:
    """Per file, lines written out of clock order and the largest lag.

    The running greatest clock of earlier lines is a chunked prefix scan, so
    a huge file is spread over many tasks.
    """
    lines = _wf_with_millis(tables.log_lines(spark, base_dir))
    scanned = SQ.running_max_before(lines, ["source_file"], "line_no", "t", "_prev_max", chunk_size)
    lag = F.col("_prev_max") - F.col("t")
    late = scanned.where((lag > 0) & (lag <= max_lag_ms)).withColumn("_lag", lag)
    return late.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_late"),
                                           F.max("_lag").alias("max_lag_ms"))


_MILLIS_SQL = ("(CAST(substr(clock, 1, 2) AS BIGINT) * 3600000 + CAST(substr(clock, 4, 2) AS BIGINT) * 60000"
               " + CAST(substr(clock, 7, 2) AS BIGINT) * 1000 + CAST(substr(clock, 10, 3) AS BIGINT))")

LATE_LINES_REPORT_SQL = with_lines(f"""
SELECT source_file, count(*) AS n_late, max(lag) AS max_lag_ms FROM (
  SELECT source_file, max(t) OVER (PARTITION BY source_file ORDER BY line_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t AS lag
  FROM (SELECT source_file, line_no, {_MILLIS_SQL} AS t FROM wf))
WHERE lag > 0 AND lag <= 3600000 GROUP BY 1
""")


def midnight_crossing_dates(spark: SparkSession, base_dir: str,
                            chunk_size: int = SQ.DEFAULT_CHUNK) -> DataFrame:
    """Full timestamps, advancing the date each time a file's clock wraps past midnight.

    A wrap is a line more than 12 hours earlier than the previous well-formed
    line; the running count of wraps is one chunked prefix scan.
    """
    lines = _wf_with_millis(tables.log_lines(spark, base_dir))

    def wraps(prev, cur):
        return prev - cur > 43_200_000

    counted = SQ.running_break_count(lines, ["source_file"], "line_no", "t", wraps, "_wraps",
                                     chunk_size)
    return counted.select(
        "source_file", "line_no",
        LF.event_time(F.col("log_date"), F.col("clock"), F.col("_wraps")).alias("event_time"),
        F.col("_wraps").cast("int").alias("wraps"))


MIDNIGHT_CROSSING_DATES_SQL = with_lines(f"""
SELECT source_file, line_no,
       CAST(log_date + CAST(wraps AS INTEGER) AS TIMESTAMP) + to_milliseconds(t) AS event_time,
       CAST(wraps AS INTEGER) AS wraps FROM (
  SELECT *, sum(CASE WHEN prev_t - t > 43200000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY source_file ORDER BY line_no) AS wraps FROM (
    SELECT source_file, line_no, log_date, t, lag(t) OVER (PARTITION BY source_file ORDER BY line_no) AS prev_t
    FROM (SELECT source_file, line_no, log_date, {_MILLIS_SQL} AS t FROM wf)))
""")


def stack_trace_events(spark: SparkSession, base_dir: str,
                       chunk_size: int = SQ.DEFAULT_CHUNK) -> DataFrame:
    """Attach stack-trace continuation lines to the ERROR line they follow."""
    return stack_traces(tables.log_lines(spark, base_dir), chunk_size)


def stack_traces(raw: DataFrame, chunk_size: int = SQ.DEFAULT_CHUNK) -> DataFrame:
    """One event per ERROR line with continuation lines right after it.

    Only ERROR lines and continuation lines are read on, and only the latter
    with their text.  They are cut into runs: a run starts at every ERROR
    line and after every missing line number, which any other line leaves
    behind.  Runs are numbered by one chunked prefix scan; a run whose first
    line is an ERROR line is an event, its other lines the frames.
    """
    frame = LF.is_continuation(F.col("value"))
    error = F.col("well_formed") & (F.col("level") == "ERROR")
    lines = OL.all_latest_lines(
        raw, ["source_file", "line_no", frame.alias("_cont"), F.when(frame, F.col("value")).alias("value")],
        where=frame | error)

    def starts(prev, cur):
        return (prev.isNull() | ~cur["cont"] | (cur["pos"] - prev["pos"] != 1))

    runs = SQ.running_break_count(
        lines, ["source_file"], "line_no",
        F.struct(F.col("line_no").alias("pos"), F.col("_cont").alias("cont")), starts, "_run",
        chunk_size)
    head = F.struct("line_no", "_cont")
    events = runs.groupBy("source_file", "_run").agg(
        F.min_by(head, F.col("line_no")).alias("_head"),
        F.sum(F.col("_cont").cast("int")).alias("n_frames"),
        F.min_by("value", F.when(F.col("_cont"), F.col("line_no"))).alias("_first"))
    first_frame = F.regexp_replace(LF.strip_cr(F.col("_first")), "^\t", "")
    return (events.where(~F.col("_head._cont") & (F.col("n_frames") > 0))
            .select("source_file", F.col("_head.line_no").alias("line_no"),
                    F.col("n_frames").cast("int").alias("n_frames"),
                    first_frame.alias("first_frame")))


STACK_TRACE_EVENTS_SQL = with_lines("""
, cls AS (SELECT c.source_file, c.line_no, b.body, c.well_formed, c.level,
                 (starts_with(b.body, chr(9)) OR starts_with(b.body, 'Caused by: ')) AS cont
          FROM classified c JOIN bodies b USING (source_file, line_no)),
marked AS (SELECT *, CASE WHEN NOT cont OR lag(line_no) OVER w IS NULL OR line_no - lag(line_no) OVER w <> 1
                          THEN 1 ELSE 0 END AS st
           FROM cls WINDOW w AS (PARTITION BY source_file ORDER BY line_no)),
runs AS (SELECT *, sum(st) OVER (PARTITION BY source_file ORDER BY line_no
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM marked),
ev AS (SELECT source_file, run, arg_min(line_no, line_no) AS line_no,
              arg_min(well_formed, line_no) AS wf, arg_min(level, line_no) AS lvl,
              count(*) FILTER (WHERE cont) AS n_frames,
              arg_min(body, line_no) FILTER (WHERE cont) AS first_body
       FROM runs GROUP BY 1, 2)
SELECT source_file, line_no, CAST(n_frames AS INTEGER) AS n_frames,
       CASE WHEN starts_with(first_body, chr(9)) THEN substr(first_body, 2) ELSE first_body END AS first_frame
FROM ev WHERE wf AND lvl = 'ERROR' AND n_frames > 0
""")


def distinct_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct seconds of each file, over all levels."""
    lines = OL.well_formed_lines(tables.log_lines(spark, base_dir),
                                 ["source_file", OL.clock_second_col()])
    return lines.distinct()


DISTINCT_SECONDS_SQL = with_lines("""
SELECT DISTINCT source_file, substr(clock, 1, 8) AS clock_second FROM wf
""")


def join_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each well-formed line joined with its own file's distinct seconds.

    Every line matches exactly one second of its file.  The join is an
    equi-join on (file, second); a second holding a large share of one
    file's lines is split by skew handling.
    """
    lines = OL.well_formed_lines(tables.log_lines(spark, base_dir),
                                 ["source_file", "line_no", OL.clock_second_col(), "level"])
    # Both sides come from the same narrow lines: computed once into the shared folder.
    work_root(spark)
    lines = lines.checkpoint()
    seconds = lines.select("source_file", "clock_second").distinct()
    return lines.join(seconds, ["source_file", "clock_second"], "inner").select(
        "source_file", "line_no", "clock_second", "level")


JOIN_BUCKETS_SQL = with_lines("""
SELECT l.source_file, l.line_no, l.clock_second, l.level
FROM (SELECT source_file, line_no, substr(clock, 1, 8) AS clock_second, level FROM wf) l
JOIN (SELECT DISTINCT source_file, substr(clock, 1, 8) AS clock_second FROM wf) s
  USING (source_file, clock_second)
""")
