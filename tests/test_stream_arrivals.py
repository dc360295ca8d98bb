"""Event-time window counts over made-up arrivals, one object version per file."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from logwatch.streaming import file_streams as FS

DAY = "2026-03-01"


def _land(landing, name, path, clocks, written):
    """Write one object version as an extract file whose mtime is its write time."""
    n = len(clocks)
    table = pa.table({
        "source_file": [path] * n,
        "line_no": list(range(1, n + 1)),
        "value": [f"{c} [main] WARN  app.A - x" for c in clocks],
        "file_modified_at": pa.array([written] * n, pa.timestamp("us", tz="UTC")),
    })
    target = os.path.join(landing, name)
    pq.write_table(table, target)
    ts = written.timestamp()
    os.utime(target, (ts, ts))


def test_late_lines_are_dropped_per_version(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    base = f"s3://demo-logs/web/dt={DAY}/node-001/"
    t0 = dt.datetime(2026, 3, 1, 9, 0, tzinfo=dt.timezone.utc)
    # Made-up arrivals: the third file's 08:00:00 line is 20 seconds behind.
    _land(landing, "v1.parquet", base + "a.log", ["08:00:00.100", "08:00:00.200", "08:00:01.000"], t0)
    _land(landing, "v2.parquet", base + "b.log", ["08:00:01.500", "08:00:20.000"],
          t0 + dt.timedelta(minutes=1))
    _land(landing, "v3.parquet", base + "c.log", ["08:00:00.300", "08:00:21.000"],
          t0 + dt.timedelta(minutes=2))
    # A rewrite of an already processed path is ignored.
    _land(landing, "v4.parquet", base + "a.log", ["09:00:00.000"], t0 + dt.timedelta(minutes=3))
    q = FS.start_window_counts(FS.stream_line_extracts(spark, landing, 2), out, ckpt,
                               trigger={"processingTime": "100 milliseconds"})
    q.processAllAvailable()
    q.stop()
    FS.finish_window_counts(spark, out)
    got = {(r["window_start"].strftime("%H:%M:%S"), r["n"])
           for r in FS.window_counts_result(spark, out).collect()}
    assert got == {("08:00:00", 2), ("08:00:01", 2), ("08:00:20", 1), ("08:00:21", 1)}
    late = spark.read.parquet(os.path.join(out, "late")).collect()
    assert [(r["source_file"], r["n_late"]) for r in late] == [(base + "c.log", 1)]
