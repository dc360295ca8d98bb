"""Activity over time: sessions, error bursts, silent hosts and incident groups.

Gap-based grouping ("a new run starts after a gap of more than X") is a
gaps-and-islands problem.  Lines are first collapsed to one row per key and
time bucket with the first and last time and a count.  No bucket is wider
than X, so no gap that matters lies inside one, and even an incident second
of millions of lines is one row.  The previous bucket and the running run
number then come from the chunked prefix scans in
`logwatch.operators.sequences`, so no single key is processed by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.config import work_root
from logwatch.operators import lines as OL
from logwatch.operators import sequences as SQ
from logwatch.operators.graph import connected_components
from logwatch.plans.duckdb_sql import with_lines
from logwatch.sources import tables

# Time buckets of one key that a window task handles at once.
BUCKET_CHUNK = 1 << 16

_EVENT_TIME_SQL = "(log_date + CAST(clock AS TIME))"


def _buckets(lines: DataFrame, keys: list[str], width_ms: int) -> DataFrame:
    """One row per key and bucket of `width_ms` with lines: `_bucket`, `_start`, `_end` and `_n`."""
    return lines.groupBy(*keys, F.expr(f"_ms div {width_ms}").alias("_bucket")).agg(
        F.min("_ms").alias("_start"), F.max("_ms").alias("_end"), F.count(F.lit(1)).alias("_n"))


def _runs(buckets: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    """Number runs of buckets per key: a new run starts after a gap over `gap_ms`.

    `buckets` are no wider than `gap_ms`.  Adds `_run` (1, 2, ... per key).
    """
    def starts(prev, cur):
        return prev.isNull() | (cur["_start"] - prev["_end"] > gap_ms)

    return SQ.running_break_count(buckets, keys, "_bucket", F.struct("_start", "_end"), starts, "_run",
                                  BUCKET_CHUNK)


def _millis() -> F.Column:
    return F.unix_millis(OL.event_time_col()).alias("_ms")


def thread_activity_sessions(spark: SparkSession, base_dir: str, gap_s: int = 30) -> DataFrame:
    """Sessions of each thread per app and host, closed by a gap over `gap_s` seconds."""
    keys = ["app", "host", "thread"]
    lines = OL.well_formed_lines(tables.log_lines(spark, base_dir), [*keys, _millis()])
    runs = _runs(_buckets(lines, keys, gap_s * 1000), keys, gap_s * 1000)
    sessions = runs.groupBy(*keys, "_run").agg(
        F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("_n").alias("n_lines"))
    return sessions.select(*keys, F.timestamp_millis("_start").alias("session_start"),
                           F.timestamp_millis("_end").alias("session_end"), "n_lines")


THREAD_ACTIVITY_SESSIONS_SQL = with_lines(f"""
, pts AS (SELECT app, host, thread, {_EVENT_TIME_SQL} AS et FROM wf),
marked AS (SELECT *, CASE WHEN lag(et) OVER w IS NULL OR et - lag(et) OVER w > INTERVAL 30 SECOND
                          THEN 1 ELSE 0 END AS st
           FROM pts WINDOW w AS (PARTITION BY app, host, thread ORDER BY et)),
numbered AS (SELECT *, sum(st) OVER (PARTITION BY app, host, thread ORDER BY et
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM marked)
SELECT app, host, thread, min(et) AS session_start, max(et) AS session_end, count(*) AS n_lines
FROM numbered GROUP BY app, host, thread, run
""")


def error_bursts(spark: SparkSession, base_dir: str, gap_s: int = 5,
                 min_lines: int = 20) -> DataFrame:
    """Bursts of ERROR lines per app, split by quiet gaps over `gap_s` (1 or more) seconds.

    Reports bursts of at least `min_lines` lines with their distinct hosts
    and the second holding most of their lines (ties to the earliest).
    """
    lines = OL.well_formed_lines(tables.log_lines(spark, base_dir), ["app", "host", _millis()],
                                 levels=["ERROR"])
    # Used by two branches: computed once into the shared folder (it is small,
    # one row per app, host and second with ERROR lines).
    work_root(spark)
    per_host = _buckets(lines, ["app", "host"], 1000).checkpoint()
    seconds = per_host.groupBy("app", "_bucket").agg(
        F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("_n").alias("_sn"))
    runs = _runs(seconds, ["app"], gap_s * 1000)
    bursts = per_host.select("app", "host", "_bucket", "_n").join(runs, ["app", "_bucket"]).groupBy("app", "_run").agg(
        F.min("_start").alias("_start"), F.max("_end").alias("_end"),
        F.sum("_n").alias("n"), F.count_distinct("host").cast("int").alias("hosts"),
        F.max(F.struct(F.col("_sn"), (-F.col("_bucket")).alias("_neg"))).alias("_peak"))
    return (bursts.where(F.col("n") >= min_lines)
            .select("app", F.timestamp_millis("_start").alias("burst_start"),
                    F.timestamp_millis("_end").alias("burst_end"), "n", "hosts",
                    F.timestamp_seconds(-F.col("_peak._neg")).alias("peak_second")))


ERROR_BURSTS_SQL = with_lines(f"""
, pts AS (SELECT app, host, {_EVENT_TIME_SQL} AS et FROM wf WHERE level = 'ERROR'),
marked AS (SELECT *, CASE WHEN lag(et) OVER w IS NULL OR et - lag(et) OVER w > INTERVAL 5 SECOND
                          THEN 1 ELSE 0 END AS st
           FROM pts WINDOW w AS (PARTITION BY app ORDER BY et)),
numbered AS (SELECT *, sum(st) OVER (PARTITION BY app ORDER BY et
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM marked),
secs AS (SELECT app, run, date_trunc('second', et) AS sec, count(*) AS c FROM numbered GROUP BY 1, 2, 3),
peak AS (SELECT app, run, arg_max(sec, c * 1e12 - epoch(sec)) AS peak_second FROM secs GROUP BY 1, 2)
SELECT app, min(et) AS burst_start, max(et) AS burst_end, count(*) AS n,
       CAST(count(DISTINCT host) AS INTEGER) AS hosts, any_value(peak_second) AS peak_second
FROM numbered JOIN peak USING (app, run) GROUP BY app, run HAVING count(*) >= 20
""")


def host_silence_gaps(spark: SparkSession, base_dir: str, gap_min: int = 15) -> DataFrame:
    """Periods over `gap_min` minutes when a host of an app logged nothing."""
    keys = ["app", "host"]
    lines = OL.well_formed_lines(tables.log_lines(spark, base_dir), [*keys, _millis()])
    buckets = _buckets(lines, keys, gap_min * 60_000)
    prev = SQ.previous_value(buckets, keys, "_bucket", "_end", "_prev", BUCKET_CHUNK)
    gap_ms = F.col("_start") - F.col("_prev")
    return prev.where(gap_ms > gap_min * 60_000).select(
        *keys, F.timestamp_millis("_prev").alias("gap_start"), F.timestamp_millis("_start").alias("gap_end"),
        gap_ms.alias("gap_ms"))


HOST_SILENCE_GAPS_SQL = with_lines(f"""
, pts AS (SELECT DISTINCT app, host, {_EVENT_TIME_SQL} AS et FROM wf),
prv AS (SELECT app, host, lag(et) OVER (PARTITION BY app, host ORDER BY et) AS gap_start, et AS gap_end FROM pts)
SELECT app, host, gap_start, gap_end, epoch_ms(gap_end) - epoch_ms(gap_start) AS gap_ms
FROM prv WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 15 MINUTE
""")


def incident_components(spark: SparkSession, base_dir: str, min_errors: int = 5) -> DataFrame:
    """Group app hosts into incidents: linked when both are hot in one second.

    A node (app/host) is hot in a second with at least `min_errors` ERROR
    lines.  Links are never enumerated as pairs: nodes and seconds form a
    bipartite graph whose connected components are found by label
    propagation, and only seconds shared by two or more nodes take part.
    """
    lines = OL.well_formed_lines(tables.log_lines(spark, base_dir),
                                 ["app", "host", "log_date", OL.clock_second_col()],
                                 levels=["ERROR"])
    hot = (lines.groupBy("app", "host", "log_date", "clock_second")
           .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_errors)
           .select(F.concat_ws("/", "app", "host").alias("node"),
                   F.concat_ws(" ", F.col("log_date").cast("string"), "clock_second").alias("group")))
    work_root(spark)
    hot = hot.checkpoint()
    shared = (hot.groupBy("group").agg(F.count(F.lit(1)).alias("_k"))
              .where(F.col("_k") >= 2).select("group"))
    edges = hot.join(shared, "group", "left_semi")
    comps = connected_components(edges, "node", "group")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("int").alias("size"))
    nodes = comps.join(sizes, "component")
    return nodes.select(F.substring_index("node", "/", 1).alias("app"),
                        F.expr("substr(node, length(substring_index(node, '/', 1)) + 2)").alias("host"),
                        "component", "size")


# A test statement only: it lists node pairs, which is fine for small tables.
INCIDENT_COMPONENTS_SQL = with_lines("""
, hot AS (SELECT app || '/' || host AS node, CAST(log_date AS VARCHAR) || ' ' || substr(clock, 1, 8) AS grp
          FROM wf WHERE level = 'ERROR' GROUP BY 1, 2 HAVING count(*) >= 5),
links AS (SELECT DISTINCT a.node AS a, b.node AS b FROM hot a JOIN hot b USING (grp) WHERE a.node <> b.node),
reach AS (SELECT * FROM (
  WITH RECURSIVE r(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM r JOIN links l ON r.b = l.a)
  SELECT a, b FROM r)),
comp AS (SELECT a AS node, least(a, min(b)) AS component FROM reach GROUP BY a)
SELECT split_part(node, '/', 1) AS app, substr(node, length(split_part(node, '/', 1)) + 2) AS host,
       component, CAST(count(*) OVER (PARTITION BY component) AS INTEGER) AS size
FROM comp
""")
