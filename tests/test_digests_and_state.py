"""Digest items round trip, delivery with a stand-in transport, and merged state tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from logwatch.plans import digests as D
from logwatch.schemas import DELIVERY_LOG, DIGEST_OUTBOX
from logwatch.sinks import tables as sinks


def test_items_run_together_are_recovered(spark):
    # Made-up digest bodies with counts that run into the next clock.
    rows = [("d1", D.PREAMBLE + "07:46:09WARN:1307:46:08WARN:307:46:08ERROR:12"),
            ("d2", "<p>none</p>"), ("d3", "23:59:59ERROR:123:00:00WARN:5")]
    df = spark.createDataFrame(rows, "digest_id string, html string")
    got = sorted(tuple(r) for r in D.extract_items(df).collect())
    assert got == [("d1", 0, "07:46:09", "WARN", 13), ("d1", 1, "07:46:08", "WARN", 3),
                   ("d1", 2, "07:46:08", "ERROR", 12), ("d3", 0, "23:59:59", "ERROR", 1),
                   ("d3", 1, "23:00:00", "WARN", 5)]


def test_render_escapes_and_sorts(spark):
    counts = spark.createDataFrame(
        [(dt.date(2026, 3, 1), "10:00:01", "WARN", 2), (dt.date(2026, 3, 1), "10:00:00", "WARN<", 1),
         (dt.date(2026, 3, 1), "10:00:01", "ERROR", 5), (dt.date(2026, 3, 1), "11:00:00", "WARN", 1)],
        "log_date date, clock_second string, level string, n long")
    out = {r["hour"]: r for r in D.render_counts(counts).collect()}
    assert out["10"]["items"] == ["10:00:00WARN<:1", "10:00:01ERROR:5", "10:00:01WARN:2"]
    assert out["10"]["n_total"] == 8 and out["10"]["n_items"] == 3
    assert "<li>10:00:00WARN&lt;:1</li><li>10:00:01ERROR:5</li>" in out["10"]["html"]


def _outbox(spark, ids):
    t = dt.datetime(2026, 3, 1, 8, 0)
    return spark.createDataFrame(
        [(i, 0, "alerts@example.com", "oncall@example.com", "s", {"Message-ID": f"<{i}@x>"},
          "<p>x</p>", t) for i in ids], DIGEST_OUTBOX)


def test_send_pending_retries_failures_and_never_resends(spark, tmp_path):
    outbox = _outbox(spark, ["a", "b", "c"])
    log_path = str(tmp_path / "delivery_log")
    spark.createDataFrame([(1, "a", dt.datetime(2026, 3, 1, 9), "sent", 250, None)],
                          DELIVERY_LOG).write.parquet(log_path)

    def flaky(rec):
        # Stand-in transport: "b" fails, everything else is accepted.
        return ("failed", 451, "try later") if rec["digest_id"] == "b" else ("sent", 250, None)

    log = D.send_pending(spark, outbox, spark.read.parquet(log_path), flaky, log_path)
    sent = {r["digest_id"]: r["n"] for r in
            log.where("status = 'sent'").groupBy("digest_id").agg(F.count("*").alias("n")).collect()}
    assert sent == {"a": 1, "c": 1}
    assert D.undelivered(outbox, log).select("digest_id").collect()[0][0] == "b"
    log = D.send_pending(spark, outbox, log, lambda rec: ("sent", 250, None), log_path)
    assert D.undelivered(outbox, log).count() == 0
    assert log.where("digest_id = 'a'").count() == 1
    assert log.select("attempt_id").distinct().count() == log.count()


def test_merge_snapshot_inserts_updates_deletes_and_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "state")
    first = spark.createDataFrame([("k1", 1), ("k2", 2)], "k string, v long")
    assert sinks.merge_snapshot(spark, root, first, ["k"])["inserted"] == 2
    second = spark.createDataFrame([("k1", 1), ("k2", 3), ("k3", 4)], "k string, v long")
    r = sinks.merge_snapshot(spark, root, second, ["k"])
    assert (r["inserted"], r["updated"], r["deleted"]) == (1, 1, 0)
    third = spark.createDataFrame([("k2", 3), ("k3", 4)], "k string, v long")
    r = sinks.merge_snapshot(spark, root, third, ["k"])
    assert (r["inserted"], r["updated"], r["deleted"]) == (0, 0, 1)
    again = sinks.merge_snapshot(spark, root, third, ["k"])
    assert again["snapshot"] == r["snapshot"]
    assert sorted(tuple(x) for x in sinks.read_snapshot(spark, root).collect()) == [("k2", 3), ("k3", 4)]


def test_outbox_upsert_keeps_first_write(spark, tmp_path):
    root = str(tmp_path / "outbox")
    D.upsert_outbox(spark, root, _outbox(spark, ["a"]))
    later = _outbox(spark, ["a", "b"]).withColumn("created_at", F.lit(dt.datetime(2026, 3, 2)))
    D.upsert_outbox(spark, root, later)
    rows = {r["digest_id"]: r["created_at"] for r in sinks.read_snapshot(spark, root).collect()}
    assert rows == {"a": dt.datetime(2026, 3, 1, 8, 0), "b": dt.datetime(2026, 3, 2)}


def test_backfill_replaces_only_its_dates(spark, tmp_path):
    from conftest import data_dir
    from logwatch.plans import alert_counts as AC
    table = str(tmp_path / "counts")
    base = data_dir("sf0.01")
    AC.backfill_alert_counts_job(spark, base, table, "2026-03-01", "2026-03-28")
    before = {r[0]: r[1] for r in spark.read.parquet(table).groupBy("log_date").count().collect()}
    AC.backfill_alert_counts_job(spark, base, table, "2026-03-10", "2026-03-12")
    after = {r[0]: r[1] for r in spark.read.parquet(table).groupBy("log_date").count().collect()}
    assert before == after
    assert len(os.listdir(table)) >= len(after)
