"""Jobs that write their stages: flagship, notifications to digests, digests to the outbox."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import assert_same, data_dir
from logwatch.plans import alert_counts as AC
from logwatch.plans import digests as D
from logwatch.sinks import tables as sinks


def test_flagship_job_counts_equal_the_query(spark, tmp_path):
    base = data_dir("odd")
    counts = AC.alert_counts_job(spark, base, str(tmp_path / "run"))
    assert_same(counts.select("log_date", "clock_second", "level", "n"), base,
                AC.ALERT_COUNTS_PER_SECOND_SQL)
    quarantine = spark.read.parquet(str(tmp_path / "run" / "ingest" / "staged" / "outcome=quarantine"))
    assert quarantine.where("reject_reason IS NULL").count() == 0
    assert quarantine.count() > 0


def test_replayed_digest_batch_overwrites(spark, tmp_path):
    base = data_dir("sf0.001")
    root = str(tmp_path / "outbox")
    first = D.render_alert_digests_job(spark, base, root, 7, "a@example.com", "b@example.com")
    again = D.render_alert_digests_job(spark, base, root, 7, "a@example.com", "b@example.com")
    assert first["inserted"] > 0 and again["inserted"] == 0
    box = sinks.read_snapshot(spark, root)
    assert box.select("digest_id").distinct().count() == box.count() == first["inserted"]
    ids = box.select(F.col("headers")["Message-ID"]).distinct().count()
    assert ids == box.count()
