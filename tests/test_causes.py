"""Causes of alert spikes against a search over all lines, and episodes before errors against their SQL."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import pytest
from conftest import assert_same, data_dir, duck_rows, rows_of, spark_rows

from logwatch.plans import causes
from logwatch.plans.duckdb_sql import with_lines

ALERTS_SQL = with_lines("SELECT log_date, substr(clock, 1, 5), app, host, logger, thread FROM wf WHERE level IN ('WARN', 'ERROR')")


def searched(lines: list[tuple]) -> list[tuple]:
    """The causes of all spikes, found by trying every combination of every line's values."""
    minutes = defaultdict(list)
    for date, minute, *values in lines:
        minutes[date, minute].append(tuple(values))
    usual = median(map(len, minutes.values())) if minutes else 0
    found = []
    for key, left in minutes.items():
        total, rank = len(left), 0
        if total <= 5 * usual:
            continue
        while 5 * len(left) > total:
            counts = Counter(tuple(v if i in named else None for i, v in enumerate(line))
                             for line in left for k in range(1, 5) for named in combinations(range(4), k)
                             if all(line[i] is not None for i in named))
            best = min(counts, key=lambda c: (-counts[c] * (4 - c.count(None)), -counts[c], [(v is not None, v or "") for v in c]))
            rank += 1
            found.append((*key, rank, *best, counts[best]))
            left = [line for line in left if any(b is not None and b != v for b, v in zip(best, line, strict=True))]
    return found


def in_order(rows) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_spikes_of_stored_lines(spark, folder):
    alerts = duck_rows(data_dir(folder), ALERTS_SQL)
    expected = searched(rows_of(alerts, alerts.columns))
    assert spark_rows(causes.explain_alert_spikes(spark, data_dir(folder))) == in_order(expected)


def test_spikes_with_rare_values_nulls_and_ties(spark):
    rng = random.Random(5)
    lines = [(None, "00:01", "pay", "node-1", "db", "main")]
    lines += [(None, f"01:{m:02}", "pay", None, "db", "main") for m in range(30)]
    for minute, spread in (("02:00", 2), ("02:01", 4), ("02:02", 60)):
        for _ in range(120):
            host = rng.choice([None, *(f"node-{i}" for i in range(spread))])
            lines.append((None, minute, rng.choice(["pay", "web"]), host, rng.choice(["db", "http", "io"]),
                          f"worker-{rng.randrange(spread)}" if rng.random() < 0.9 else ""))
    df = spark.createDataFrame([(*line, 1) for line in lines],
                               "log_date date, clock_minute string, app string, host string, logger string, thread string, n long")
    assert spark_rows(causes.spike_causes(df)) == in_order(searched(lines))
    assert causes.spike_causes(df.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_episodes_of_stored_lines(spark, folder):
    assert_same(causes.failure_episodes(spark, data_dir(folder)), data_dir(folder), causes.FAILURE_EPISODES_SQL)


def test_episodes_keep_order_time_and_share(spark):
    # Lines made up for the test: in each of six files "b" comes twice, "a" between, and "c" at the error's own clock.
    said = [("10:00:50.000", "INFO", "old"), ("10:00:59.000", "INFO", "b 1"), ("10:01:30.000", "WARN", "a"),
            ("10:01:40.000", "INFO", "b 2"), ("10:01:55.000", "INFO", "c"), ("10:01:55.000", "ERROR", "lost 7")]
    rows = [(f"s3://logs/pay/dt=2026-03-01/node-001/{f}.log", i, f"{clock} [main] {level} x - {text}")
            for f in range(6) for i, (clock, level, text) in enumerate(said)]
    raw = spark.createDataFrame(rows, "source_file string, line_no long, value string").selectExpr(
        "*", "timestamp'2026-03-02' AS file_modified_at")
    found = causes.error_episodes(raw.unionAll(raw)).collect()
    expected = {("pay", "lost #", ("b #", "a"), 6, 1.0), ("pay", "lost #", ("a", "b #"), 6, 1.0)}
    assert {(r[0], r[1], tuple(r[2]), r[3], r[4]) for r in found} == expected
    assert causes.error_episodes(raw.where("line_no < 5")).count() == 0
