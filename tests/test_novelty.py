"""Message summaries against exact counts, and their update by new file versions."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir, duck_rows

from logwatch.plans import novelty
from logwatch.plans.duckdb_sql import with_lines

LINES = "source_file string, line_no long, value string, file_modified_at timestamp"
EARLY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
LATE = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)

EXACT = with_lines("""
, d AS (SELECT DISTINCT app, log_date FROM wf),
m AS (SELECT DISTINCT d.app, d.log_date, message, w.log_date > d.log_date - 7 AS now FROM d JOIN wf w
      ON w.app = d.app AND w.log_date BETWEEN d.log_date - 13 AND d.log_date),
g AS (SELECT app, log_date, message, bool_or(now) AS now, bool_or(NOT now) AS before FROM m GROUP BY 1, 2, 3)
SELECT app, log_date, count(*) FILTER (WHERE now) AS n, count(*) FILTER (WHERE now AND before) AS again, count(*) AS u
FROM g GROUP BY 1, 2
""")


def test_estimates_are_close_to_exact_counts(spark):
    for folder in ("odd", "sf0.01"):
        exact = {(r.app, r.log_date.date()): r for r in duck_rows(data_dir(folder), EXACT).itertuples()}
        found = novelty.weekly_message_novelty(spark, data_dir(folder)).collect()
        assert {(r["app"], r["log_date"]) for r in found} == set(exact)
        for r in found:
            want = exact[r["app"], r["log_date"]]
            assert abs(r["distinct_messages"] - want.n) <= 0.05 * want.n + 5
            assert abs(r["repeated_messages"] - want.again) <= 0.05 * want.u + 5


def line(app: str, day: int, hour: int, n: int, message: str, at: dt.datetime, host: int = 1) -> tuple:
    return (f"s3://logs/{app}/dt=2026-03-{day:02}/node-{host:03}/a.log", n, f"{hour:02}:00:00.000 [main] INFO  app.A - {message}", at)


def test_only_changed_hours_are_summarized_again(spark, tmp_path):
    root = str(tmp_path / "summaries")
    first = [line("web", 1, 5, 1, "a", EARLY), line("web", 1, 6, 2, "b", EARLY), line("web", 1, 6, 1, "c", EARLY, 2),
             line("web", 9, 6, 1, "a", EARLY), line("pay", 1, 6, 1, "", EARLY)]
    assert novelty.update_summaries(spark.createDataFrame(first, LINES), root) == 4
    assert novelty.update_summaries(spark.createDataFrame(first, LINES), root) == 0
    later = [*first, line("web", 1, 7, 1, "d", LATE)]  # the file had lines at 5 and 6 before
    assert novelty.update_summaries(spark.createDataFrame(later, LINES), root) == 3
    hours = {(r["app"], r["log_date"].day, r["hour"]) for r in novelty.read_summaries(spark, root).collect()}
    assert hours == {("web", 1, 6), ("web", 1, 7), ("web", 9, 6), ("pay", 1, 6)}
    found = {(r["app"], r["log_date"].day): tuple(r)[2:] for r in novelty.novelty(novelty.read_summaries(spark, root)).collect()}
    assert found == {("web", 1): (2, 0), ("web", 9): (1, 0), ("pay", 1): (1, 0)}
