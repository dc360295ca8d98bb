"""Jobs run twice in one session see what arrived in between; odd tables don't stop them."""

from __future__ import annotations

import datetime as dt

import pytest

from logwatch import schemas
from logwatch.plans import alert_counts, line_quality
from logwatch.sinks.tables import merge_snapshot, read_snapshot

DAY = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
FILE = "s3://logs/pay/dt=2026-03-01/node-001/{}.log"


def rows(name: str, hour: int, *values: str) -> list[tuple]:
    return [(FILE.format(name), i + 1, v, DAY + dt.timedelta(hours=hour)) for i, v in enumerate(values)]


def store(spark, folder, lines: list[tuple], mode: str = "append") -> str:
    frame = spark.createDataFrame(lines, "source_file string, line_no long, value string, file_modified_at timestamp")
    frame.select(*schemas.TABLES["log_lines"].fieldNames()).coalesce(1).write.mode(mode).parquet(
        f"{folder}/log_lines.parquet")
    return str(folder)


# Made-up log lines.
WARN = "10:00:01.000 [main] WARN  app.A - slow"
ERROR = "10:00:02.000 [main] ERROR app.A - failed"


def test_new_files_and_versions_are_seen_in_the_same_session(spark, tmp_path):
    base = store(spark, tmp_path, rows("a", 0, WARN))
    assert [r["n"] for r in alert_counts.alert_counts_per_second(spark, base).collect()] == [1]
    store(spark, tmp_path, rows("b", 1, WARN) + rows("a", 1, WARN, ERROR))
    found = {(r["level"], r["n"]) for r in alert_counts.alert_counts_per_second(spark, base).collect()}
    assert found == {("WARN", 2), ("ERROR", 1)}


@pytest.mark.parametrize(("values", "accepted"), [((WARN, ERROR), 2), (("junk", ""), 0)])
def test_ingest_without_rejects_and_with_rejects_only(spark, tmp_path, values, accepted):
    base = store(spark, tmp_path, rows("a", 0, *values))
    assert line_quality.ingest_log_files(spark, base).count() == accepted


def test_backfill_clears_a_date_that_lost_its_last_alert(spark, tmp_path):
    base, table = store(spark, tmp_path / "in", rows("a", 0, WARN)), str(tmp_path / "table")
    alert_counts.backfill_alert_counts_job(spark, base, table, "2026-03-01", "2026-03-02")
    assert [r["n"] for r in alert_counts.backfilled_counts(spark, table).collect()] == [1]
    store(spark, tmp_path / "in", rows("a", 1, "junk"))
    alert_counts.backfill_alert_counts_job(spark, base, table, "2026-03-01", "2026-03-02")
    assert alert_counts.backfilled_counts(spark, table).count() == 0


def test_counts_of_a_file_without_well_formed_lines_are_zero(spark, tmp_path):
    base = store(spark, tmp_path, rows("a", 0, "junk"))
    row = alert_counts.level_counts_per_file(spark, base).first()
    assert (row["n_lines"], row["n_rejected"], row["n_warn"], row["n_error"]) == (1, 1, 0, 0)


def test_merge_after_a_stopped_write(spark, tmp_path):
    root = str(tmp_path / "state")
    first = spark.createDataFrame([(1, "a")], "id long, v string")
    merge_snapshot(spark, root, first, ["id"])
    first.write.parquet(f"{root}/v=1")
    (tmp_path / "state" / "v=1" / "_SUCCESS").unlink()  # as a stopped write leaves it
    merge_snapshot(spark, root, spark.createDataFrame([(1, "b")], "id long, v string"), ["id"])
    assert [tuple(r) for r in read_snapshot(spark, root).collect()] == [(1, "b")]
