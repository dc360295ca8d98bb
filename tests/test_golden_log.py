"""A made-up log with a known second-by-level distribution, counted both ways."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logwatch.operators import lines as OL
from logwatch.plans import alert_counts as AC
from logwatch.schemas import LOG_LINES

# Lines per second and level in the made-up file (DEBUG, INFO, WARN, ERROR).
DISTRIBUTION = {
    "19:00:14": (1, 5, 3, 0),
    "19:03:21": (1, 11, 7, 1),
    "19:03:22": (4, 22, 11, 1),
    "19:03:23": (1, 30, 10, 0),
    "19:03:24": (1, 3, 0, 0),
}
PATH = "s3://demo-logs/web/dt=2026-03-01/node-001/web-1.log"
WRITTEN = dt.datetime(2026, 3, 1, 20, 0)


def _log(spark):
    rows, n = [], 0
    for second, counts in DISTRIBUTION.items():
        for level, k in zip(("DEBUG", "INFO", "WARN", "ERROR"), counts):
            for i in range(k):
                n += 1
                # Made-up messages with the markup characters real logs carry.
                msg = f'<req id={n}> & "q" \\ [{i}]'
                rows.append((PATH, n, f"{second}.{i:03d} [main-{i % 3}] {level:<5} app.Web - {msg}",
                             WRITTEN))
    return spark.createDataFrame(rows, LOG_LINES)


def test_positional_warn_tokens(spark):
    tokens = AC.positional_warn_tokens(_log(spark)).where("skip_reason IS NULL AND keep")
    got = {r["token"]: r["n"] for r in tokens.groupBy("token").count()
           .withColumnRenamed("count", "n").collect()}
    assert got == {"19:00:14WARN": 3, "19:03:21WARN": 7, "19:03:22WARN": 11, "19:03:23WARN": 10}


def test_alert_counts_per_second(spark):
    got = {(r["clock_second"], r["level"]): r["n"] for r in AC.count_per_second(_log(spark)).collect()}
    want = {}
    for second, (_, _, warn, error) in DISTRIBUTION.items():
        if warn:
            want[(second, "WARN")] = warn
        if error:
            want[(second, "ERROR")] = error
    assert got == want


def test_every_line_is_well_formed_and_seconds_join_back(spark):
    lines = OL.well_formed_lines(_log(spark), ["source_file", "line_no", OL.clock_second_col()])
    assert lines.count() == sum(sum(c) for c in DISTRIBUTION.values())
    assert lines.select("clock_second").distinct().count() == len(DISTRIBUTION)


def test_repeated_rows_and_older_versions_do_not_count(spark):
    log = _log(spark)
    older = log.where("line_no <= 10").withColumn("file_modified_at",
                                                   F.lit(WRITTEN - dt.timedelta(hours=1)))
    doubled = log.unionByName(log.where("line_no % 7 = 0")).unionByName(older)
    assert sorted(AC.count_per_second(doubled).collect()) == sorted(
        AC.count_per_second(log).collect())


def test_stack_frames_stop_at_a_missing_line(spark):
    from logwatch.plans.line_quality import stack_traces
    path = "s3://demo-logs/web/dt=2026-03-01/node-001/web-2.log"
    # Made-up file: line 5 is missing, so the second run of frames is orphaned.
    rows = [(1, "08:00:00.000 [main] ERROR app.Web - boom"), (2, "\tat a.B.c(B.java:1)\r"),
            (3, "Caused by: java.io.IOException"), (4, "\tat d.E.f(E.java:2)"),
            (6, "\tat g.H.i(H.java:3)"), (7, "08:00:01.000 [main] ERROR app.Web - again"),
            (8, "08:00:02.000 [main] WARN  app.Web - no frames"), (9, "\tat x.Y.z(Y.java:4)"),
            (10, "08:00:03.000 [main] ERROR app.Web - last"), (11, "\t... 3 more")]
    raw = spark.createDataFrame([(path, n, v, WRITTEN) for n, v in rows], LOG_LINES)
    got = sorted(tuple(r) for r in stack_traces(raw, chunk_size=3).collect())
    assert got == [(path, 1, 3, "at a.B.c(B.java:1)"), (path, 10, 1, "... 3 more")]
