"""How alert rates move over time, and how long alerts stay unseen."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwatch.functions import lines as LF
from logwatch.functions import paths as P
from logwatch.operators import lines as OL
from logwatch.plans.duckdb_sql import with_lines
from logwatch.sources import notifications as N
from logwatch.sources import tables

HALF_DAY_MS = 43_200_000


def announced_versions(versions: DataFrame, events: DataFrame) -> DataFrame:
    """`versions(source_file, file_modified_at)` with `seen_at`: the next notification for the file, or null.

    Versions and notifications of a file are put in one order of time, latest
    first, where the notification a version waits for is the last one seen.
    """
    notes = N.created_objects(events).select(
        P.object_uri(F.col("bucket"), F.col("key")).alias("source_file"), F.col("received_at").alias("at"), F.lit(1).alias("note"))
    both = notes.unionAll(versions.select("source_file", "file_modified_at", F.lit(0)))
    # A notification counts for a version of the very same time, so it comes first.
    later = Window.partitionBy("source_file").orderBy(F.desc("at"), F.desc("note")).rowsBetween(Window.unboundedPreceding, 0)
    seen = F.last(F.when(F.col("note") == 1, F.col("at")), ignorenulls=True).over(later)
    return both.select("source_file", F.col("at").alias("file_modified_at"), "note", seen.alias("seen_at")).where(
        "note = 0").drop("note")


def first_stored_alerts(raw: DataFrame) -> DataFrame:
    """`source_file, line_no, file_modified_at, clock, level` of each line whose first stored version is an alert.

    Only files with several versions can store a line twice with different
    contents, so only their other lines have to be compared.
    """
    versions = raw.groupBy("source_file").agg(
        (F.min("file_modified_at") != F.max("file_modified_at")).alias("again"))
    fields = LF.parse_columns(F.col("value"))
    alert = fields["well_formed"] & fields["level"].isin(*LF.ALERT_LEVELS)
    rows = raw.select("source_file", "line_no", "file_modified_at", F.when(alert, fields["clock"]).alias("clock"),
                      F.when(alert, fields["level"]).alias("level"))
    rows = rows.join(OL.sized_side(versions, "source_file"), "source_file").where("again OR level IS NOT NULL")
    first = rows.groupBy("source_file", "line_no").agg(F.min(F.struct("file_modified_at", "clock", "level")).alias("r"))
    return first.select("source_file", "line_no", "r.*").where("level IS NOT NULL")


def detection_delays(raw: DataFrame, events: DataFrame) -> DataFrame:
    """When each alert was logged, when a notification first announced it, and the time between in milliseconds.

    What a notification announces is a file version, so notifications are
    matched to versions, and lines only look up their version.
    """
    alerts = first_stored_alerts(raw).checkpoint()
    seen = announced_versions(alerts.select("source_file", "file_modified_at").distinct(), events)
    starts = alerts.groupBy("source_file").agg(F.min_by("clock", "line_no").alias("first_clock"))
    files = OL.sized_side(seen.join(starts, "source_file").withColumn("log_date", P.log_date_of(F.col("source_file"))),
                          "source_file")
    behind = LF.clock_millis(F.col("first_clock")) - LF.clock_millis(F.col("clock"))
    logged = LF.event_time(F.col("log_date"), F.col("clock"), (behind > HALF_DAY_MS).cast("long"))
    delay = F.floor((F.unix_micros("seen_at") - F.unix_micros("logged_at")) / 1000).cast("long")
    return (alerts.join(files, ["source_file", "file_modified_at"])
            .select("source_file", "line_no", "level", logged.alias("logged_at"), "seen_at")
            .withColumn("delay_ms", delay))


def alert_detection_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The detection delay of every stored WARN and ERROR line."""
    OL.work_root(spark)
    return detection_delays(tables.log_lines(spark, base_dir), tables.object_events(spark, base_dir))


ALERT_DETECTION_DELAY_SQL = r"""
WITH v AS (SELECT source_file, line_no, file_modified_at,
                  any_value(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END) AS body
           FROM log_lines GROUP BY 1, 2, 3),
f AS (SELECT source_file, line_no, min(file_modified_at) AS file_modified_at, arg_min(body, file_modified_at) AS body
      FROM v GROUP BY 1, 2),
p AS (SELECT *, regexp_extract(body, '(?s)^(\d{2}:\d{2}:\d{2}\.\d{3}) \[([^\]]*)\] (WARN|ERROR) +(\S+) - (.*)$',
                               ['clock', 'thread', 'level', 'logger', 'message']) AS g FROM f),
a AS (SELECT source_file, line_no, file_modified_at, g.level AS level, CAST(g.clock AS TIME) AS clock FROM p
      WHERE g.clock <> '' AND g.clock < '24' AND substr(g.clock, 4, 2) < '60' AND substr(g.clock, 7, 2) < '60'),
s AS (SELECT source_file, arg_min(clock, line_no) AS first_clock FROM a GROUP BY 1),
l AS (SELECT a.*, CAST(regexp_extract(source_file, '/dt=(\d{4}-\d{2}-\d{2})/', 1) AS DATE) + clock
                + CASE WHEN epoch_ms(first_clock) - epoch_ms(clock) > 43200000 THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS logged_at
      FROM a JOIN s USING (source_file)),
e AS (SELECT received_at, unnest(CAST(json_extract(body, '$.Records[*]') AS JSON[])) AS r FROM object_events WHERE json_valid(body)),
n AS (SELECT received_at, 's3://' || regexp_extract(r->>'$.s3.bucket.arn', '[^:]*$') || '/'
             || url_decode(replace(r->>'$.s3.object.key', '+', ' ')) AS source_file
      FROM e WHERE (r->>'$.eventName') LIKE 'ObjectCreated:%' AND NOT regexp_matches(r->>'$.s3.object.key', '%([^0-9a-fA-F]|.[^0-9a-fA-F]|.?$)')),
j AS (SELECT source_file, line_no, min(received_at) AS seen_at FROM l JOIN n USING (source_file)
      WHERE received_at >= file_modified_at GROUP BY 1, 2)
SELECT source_file, line_no, level, logged_at, seen_at,
       CAST(floor((epoch_us(seen_at) - epoch_us(logged_at)) / 1000) AS BIGINT) AS delay_ms
FROM l LEFT JOIN j USING (source_file, line_no)
"""


def cheapest_cuts(sums: np.ndarray, squares: np.ndarray, minutes: int, penalty: float) -> list[int]:
    """Where to cut a series of hours so that squared deviations from the runs' means plus `penalty` a cut cost least.

    `sums` and `squares` are those of each hour's `minutes` values.  Of equally
    cheap cuttings, the one with the fewest and then the earliest cuts is
    taken.  An hour that can't begin the last run now never can later and is
    left out, so a long series with many shifts takes little more than one pass.
    """
    s, q = np.concatenate([[0.0], np.cumsum(sums)]), np.concatenate([[0.0], np.cumsum(squares)])
    n, slack = len(sums), 1e-9 * max(1.0, q_total := float(np.sum(squares)))
    best, cuts = np.zeros(n + 1), [()] * (n + 1)
    best[0] = -penalty
    starts = np.array([0])
    for end in range(1, n + 1):
        runs = q[end] - q[starts] - (s[end] - s[starts]) ** 2 / (minutes * (end - starts))
        costs = best[starts] + runs
        best[end] = costs.min() + penalty
        equal = starts[costs <= costs.min() + slack]
        cuts[end] = min((cuts[a] + ((int(a),) if a else ()) for a in equal), key=lambda c: (len(c), c))
        starts = np.append(starts[costs <= best[end] + slack], end)
    return list(cuts[n]) if q_total else []


def rate_shifts(counts: DataFrame, first: dt.date, last: dt.date, weight: float = 4.0) -> DataFrame:
    """`app, shifted_at, rate_before, rate_after`: where each app's alert rate moved to a new level and stayed.

    `counts(app, log_date, clock_minute, n)` has the minutes with alerts; all
    others from `first` to `last` count as 0.  Rates are compared as ln(1 + n),
    so that one spike weighs little.  Only three sums per app and hour leave
    the aggregation; an app's hours are then cut in one task.
    """
    hours = ((last - first).days + 1) * 24
    hour = F.datediff("log_date", F.lit(first)) * 24 + F.substring("clock_minute", 1, 2).cast("int")
    x = F.log1p("n")
    sums = counts.groupBy("app", hour.alias("hour")).agg(F.sum("n").alias("n"), F.sum(x).alias("x"), F.sum(x * x).alias("xx"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        n, x, xx = (np.bincount(rows["hour"], rows[c], hours) for c in ("n", "x", "xx"))
        minutes = hours * 60
        variance = xx.sum() / minutes - (x.sum() / minutes) ** 2
        cuts = cheapest_cuts(x, xx, 60, weight * variance * np.log(minutes))
        runs = [n[a:b].sum() / (60 * (b - a)) for a, b in zip([0, *cuts], [*cuts, hours], strict=True)]
        start = pd.Timestamp(first)
        return pd.DataFrame({"app": pd.Series([rows["app"].iloc[0]] * len(cuts), dtype=object), "rate_before": runs[:-1], "rate_after": runs[1:],
                             "shifted_at": pd.to_datetime([start + pd.Timedelta(hours=c) for c in cuts])})

    return sums.groupBy("app").applyInPandas(cut, "app string, shifted_at timestamp, rate_before double, rate_after double")


def alert_rate_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lasting shifts of each app's rate of WARN and ERROR lines."""
    raw = tables.log_lines(spark, base_dir)
    rows = OL.well_formed_rows(raw)
    minute = LF.clock_minute(F.col("clock")).alias("clock_minute")
    alert = F.col("level").isin(*LF.ALERT_LEVELS)
    # Dates count with lines of any level; alerts are counted once each.
    days = rows.agg(F.min("log_date"), F.max("log_date")).first()
    if days[0] is None:
        return spark.createDataFrame([], "app string, shifted_at timestamp, rate_before double, rate_after double")
    counts = (rows.where(alert).select("source_file", "line_no", "app", "log_date", minute).distinct()
              .groupBy("app", "log_date", "clock_minute").agg(F.count(F.lit(1)).alias("n")))
    return rate_shifts(counts, *days)
