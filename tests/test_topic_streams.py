"""Topic streams over made-up records: retries, starts, restarts and refused mails."""

from __future__ import annotations

import datetime as dt

import pytest

from logwatch import schemas
from logwatch.sources.topics import SECOND_TOPIC, kafka_start, read_topic_stream, starting_offsets
from logwatch.streaming import topic_streams as TS

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
FAST = {"processingTime": "100 milliseconds"}


def record(offset: int, minute: int, value: str = "12:00:00WARN") -> tuple:
    return (None, value.encode(), SECOND_TOPIC, 0, offset, NOON + dt.timedelta(minutes=minute), 0)


def frame(spark, records: list[tuple]):
    return spark.createDataFrame(records, schemas.TOPIC_RECORDS)


def run_all(spark, folder, start, *batches: list[tuple]) -> None:
    """Land each batch and run the stream over it, resuming from the one before."""
    for records in batches:
        frame(spark, records).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        query = start(read_topic_stream(spark, SECOND_TOPIC, f"{folder}/landing"))
        query.processAllAvailable()
        query.stop()


def test_copies_in_two_batches_are_appended_once(spark, tmp_path):
    out = str(tmp_path / "out")
    run_all(spark, tmp_path, lambda r: TS.start_dedupe_topic(r, out, f"{out}-ckpt", trigger=FAST),
            [record(1, 0), record(2, 1)], [record(3, 1), record(4, 30)], [record(5, 60)])
    assert {(r["offset"], r["copies"]) for r in TS.dedupe_topic_result(spark, out).collect()} == {(1, 1), (2, 2), (4, 1)}
    TS.finish_dedupe_topic(spark, out)
    assert sorted(r["offset"] for r in TS.dedupe_topic_result(spark, out).collect()) == [1, 2, 4, 5]


@pytest.mark.parametrize(("start", "offsets"), [
    ("latest", [3, 4]), ("earliest", [1, 2, 3, 4]), ({0: 2}, [2, 3, 4]), (NOON + dt.timedelta(minutes=1), [2, 3, 4])])
def test_following_begins_at_the_callers_start(spark, tmp_path, start, offsets):
    out, old = str(tmp_path / "out"), [record(1, 0), record(2, 1)]

    def follow(records):
        held = spark.read.parquet(f"{tmp_path}/landing")  # a restart must not move the start
        return TS.start_following(records, out, f"{out}-ckpt", starting_offsets(held, start), FAST)

    run_all(spark, tmp_path, follow, old, [record(3, 0)], [record(4, 5)])
    assert sorted(r["offset"] for r in TS.followed_records(spark, out).collect()) == offsets


def test_kafka_options_for_a_start():
    assert kafka_start("t", "latest") == {"startingOffsets": "latest"}
    assert kafka_start("t", {0: 5}) == {"startingOffsets": '{"t": {"0": 5}}'}
    assert kafka_start("t", NOON)["startingTimestamp"] == "1772366400000"


def test_refused_mails_are_tried_again_with_later_batches(spark, tmp_path):
    out = str(tmp_path / "out")

    def server(mail: dict):  # a made-up mail server that accepts a mail's third attempt
        return ("sent", 250, None) if mail["attempts"] >= 2 else ("failed", 451, "busy")

    run_all(spark, tmp_path, lambda r: TS.start_mail_alerts(r, out, f"{out}-ckpt", "a@example.com", ["b@example.com"],
                                                            server, tries=2, trigger=FAST),
            [record(1, 0), record(2, 0)], [record(3, 1, "no alert")])
    mails = TS.mailed_alerts(spark, out).collect()
    assert [(m["items"], m["attempts"], m["status"]) for m in mails] == [(["12:00:00WARN:2"], 3, "sent")]
