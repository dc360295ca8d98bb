"""Alarms from made-up alert records, live and late, against a plain recomputation."""

from __future__ import annotations

import datetime as dt
import random

from logwatch import schemas
from logwatch.sources.topics import FIRST_TOPIC, read_topic_stream
from logwatch.streaming import alarms

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
FAST = {"processingTime": "100 milliseconds"}


def record(app: str | None, seconds: float, value: bytes | None = b"12:00:00WARN") -> tuple:
    key = None if app is None else f"{app}/x.log".encode()
    record.offset += 1
    return key, value, FIRST_TOPIC, 0, record.offset, NOON + dt.timedelta(seconds=seconds), 0


record.offset = 0


def run(spark, folder, *batches: list[tuple]) -> str:
    out = f"{folder}/out"
    for records in batches:
        spark.createDataFrame(records, schemas.TOPIC_RECORDS).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        query = alarms.start_alarms(read_topic_stream(spark, FIRST_TOPIC, f"{folder}/landing"), out, f"{folder}/ckpt", FAST)
        query.processAllAvailable()
        query.stop()
    return out


def news(spark, out: str) -> list[list[tuple]]:
    """Per batch: app, minute the alarm opened, alerts and changes."""
    rows = spark.read.parquet(f"{out}/reports").orderBy("batch", "app", "opened_at").collect()
    return [[(r["app"], round((r["opened_at"].replace(tzinfo=dt.timezone.utc) - NOON).total_seconds() / 60), r["n"], r["changes"])
             for r in rows if r["batch"] == batch] for batch in range(max(r["batch"] for r in rows) + 1)]


def test_alarms_are_reported_as_they_change(spark, tmp_path):
    out = run(spark, tmp_path, [record("pay", 0), record("pay", 10)], [record("web", 90)], [record("web", 700)],
              [record("pay", 800)], [record("pay", 400)], [record(None, 2000), record("pay", 2000, b"\xff")])
    assert news(spark, out) == [
        [("pay", 0, 2, ["opened"])],
        [("pay", 0, 2, ["quiet"]), ("web", 2, 1, ["opened"])],
        [("pay", 0, 2, ["closed"]), ("web", 2, 1, ["quiet", "closed"]), ("web", 12, 1, ["opened"])],
        [("pay", 13, 1, ["opened"]), ("web", 12, 1, ["quiet"])],
        [("pay", 0, 4, ["corrected"]), ("pay", 13, 1, ["withdrawn"])],
        [("pay", 0, 4, ["quiet", "closed"]), ("web", 12, 1, ["closed"])]]
    assert spark.read.parquet(f"{out}/set_aside").count() == 2
    assert sorted(map(str, alarms.reported_alarms(spark, out).collect())) == sorted(
        map(str, alarms.alarm_history(spark, out).collect()))


def test_any_order_gives_the_same_alarms(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alarms, "COMPACT_EVERY", 2)
    rng = random.Random(2)
    records = [record(rng.choice(["a", "b"]), round(rng.uniform(0, 40_000)) if i % 3 else 60 * i,
                      rng.choice([b"12:00:00WARN"] * 9 + [b"12:00:00ERROR", b"12:00:00INFO", None])) for i in range(240)]
    out = run(spark, tmp_path, *(records[i::5] for i in range(5)))
    now, want = max(r[5] for r in records), []
    for app in "ab":
        alerts = sorted((r[5], r[1]) for r in records if r[0].startswith(app.encode()) and r[1] and b"INFO" not in r[1])
        last = None
        for at, value in alerts:
            if last is None or at - last >= dt.timedelta(minutes=10):
                want.append([app, at, at, "WARN", 0, 0])
            elif at - last >= dt.timedelta(minutes=1):
                want[-1][5] += 1
            want[-1][2], want[-1][4], last = at, want[-1][4] + 1, at
            want[-1][3] = "ERROR" if value.endswith(b"ERROR") else want[-1][3]
    want = [(*w, *(at if at <= now else None for at in (w[2] + alarms.QUIET, w[2] + alarms.CLOSED))) for w in want]
    utc = [tuple(v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r)
           for r in alarms.reported_alarms(spark, out).collect()]
    assert sorted(utc, key=str) == sorted(want, key=str)
    assert sorted(map(str, alarms.reported_alarms(spark, out).collect())) == sorted(
        map(str, alarms.alarm_history(spark, out).collect()))
