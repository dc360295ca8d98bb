"""Alerts lost between the topics, on made-up records, against pairing them one by one."""

from __future__ import annotations

import datetime as dt
import random

from logwatch import schemas
from logwatch.sources.topics import FIRST_TOPIC, SECOND_TOPIC
from logwatch.streaming import lost_alerts as L

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
FAST = {"processingTime": "100 milliseconds"}


def record(topic: str, offset: int, seconds: float, value: bytes | None = b"12:00:00WARN", partition: int = 0,
           key: bytes | None = None) -> tuple:
    return key, value, topic, partition, offset, NOON + dt.timedelta(seconds=seconds), 0


def one_by_one(records: list[tuple]) -> set[tuple[int, int]]:
    """Places of the first topic's lost records."""
    first = sorted((r for r in records if r[2] == FIRST_TOPIC), key=lambda r: (r[3], r[4]))
    retries = {b[3:5] for a, b in zip(first, first[1:], strict=False) if (a[3], a[0], a[1], a[5]) == (b[3], b[0], b[1], b[5])}
    free = sorted((r[5], r[1]) for r in records if r[2] == SECOND_TOPIC and r[1])
    lost = set()
    for r in sorted((r for r in first if r[3:5] not in retries and r[1] and r[1][8:] in (b"WARN", b"ERROR")),
                    key=lambda r: (r[5], r[3], r[4])):
        partner = next((s for s in free if s[1] == r[1] and r[5] <= s[0] <= r[5] + L.WITHIN), None)
        if partner:
            free.remove(partner)
        else:
            lost.add(r[3:5])
    return lost


def made_up(n: int) -> list[tuple]:
    rng = random.Random(n)
    values = [b"12:00:00WARN"] * 5 + [b"12:00:01ERROR", b"12:00:01INFO", None, b"\xff"]
    out = [record(FIRST_TOPIC, i, rng.randrange(200) / 2, rng.choice(values), i % 2, rng.choice([None, b"a"])) for i in range(n)]
    out += [(*r[:4], r[4] + n, *r[5:]) for r in out[-2:]]  # the last record of each partition again
    return out + [record(SECOND_TOPIC, i, rng.randrange(240) / 2, rng.choice(values)) for i in range(n)]


def places(df) -> set[tuple[int, int]]:
    rows = [(r["partition"], r["offset"]) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_losses_equal_pairing_one_by_one(spark):
    records = made_up(300)
    assert places(L.lost_alerts(spark.createDataFrame(records, schemas.TOPIC_RECORDS))) == one_by_one(records)
    assert L.lost_alerts(spark.createDataFrame([], schemas.TOPIC_RECORDS)).count() == 0


def run(spark, folder, *batches: list[tuple]) -> str:
    for records in batches:
        spark.createDataFrame(records, schemas.TOPIC_RECORDS).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        stream = spark.readStream.schema(schemas.TOPIC_RECORDS).parquet(f"{folder}/landing")
        query = L.start_lost_alerts(stream, f"{folder}/out", f"{folder}/ckpt", trigger=FAST)
        query.processAllAvailable()
        query.stop()
    return f"{folder}/out"


def test_losses_are_reported_in_time_and_withdrawn(spark, tmp_path):
    out = run(spark, tmp_path, [record(FIRST_TOPIC, 1, 0), record(FIRST_TOPIC, 2, 0, b"12:00:09WARN"), record(FIRST_TOPIC, 3, 0),
                                record(SECOND_TOPIC, 1, 2), record(SECOND_TOPIC, 4, 2, b"12:00:09WARN")],
              [record(SECOND_TOPIC, 2, 11.5, b"12:00:11WARN")],  # another value's record brings the time forward
              [record(SECOND_TOPIC, 3, 5)])
    news = spark.read.parquet(f"{out}/reports").orderBy("batch").collect()
    assert [(r["batch"], r["offset"], r["lost"]) for r in news] == [(1, 3, True), (2, 3, False)]
    assert places(L.reported_losses(spark, out)) == places(L.lost_alert_history(spark, out)) == set()


def test_any_order_gives_the_same_losses(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(L, "COMPACT_EVERY", 2)
    records = made_up(120)
    end = record(SECOND_TOPIC, 9999, 500, b"23:00:00WARN")
    out = run(spark, tmp_path, records[::3], records[1::3], [*records[2::3], end])
    assert places(L.lost_alert_history(spark, out)) == one_by_one(records)
    assert places(L.reported_losses(spark, out)) == one_by_one(records)
