"""The maintained count table: order of arrival, reruns and a stop before commit."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import assert_same, data_dir
from logwatch.plans.alert_counts import ALERT_COUNTS_PER_SECOND_SQL
from logwatch.sources import tables
from logwatch.streaming import incremental as INC


def test_rounds_equal_one_pass_and_reruns_change_nothing(spark, tmp_path):
    base = data_dir("odd")
    raw = tables.log_lines(spark, base)
    root = str(tmp_path / "counts")
    cut = raw.agg(F.percentile_approx(F.unix_micros("file_modified_at"), 0.5)).first()[0]
    INC.apply_versions(spark, root, raw.where(F.unix_micros("file_modified_at") <= cut))
    INC.apply_versions(spark, root, raw)
    assert_same(INC.current_counts(spark, root), base, ALERT_COUNTS_PER_SECOND_SQL)
    again = INC.apply_versions(spark, root, raw)
    assert again["applied_versions"] == 0
    assert_same(INC.current_counts(spark, root), base, ALERT_COUNTS_PER_SECOND_SQL)


def test_stop_before_commit_is_redone_without_double_counting(spark, tmp_path):
    base = data_dir("odd")
    raw = tables.log_lines(spark, base)
    root = str(tmp_path / "counts")
    cut = raw.agg(F.percentile_approx(F.unix_micros("file_modified_at"), 0.5)).first()[0]
    INC.apply_versions(spark, root, raw.where(F.unix_micros("file_modified_at") <= cut))
    state = INC._current_version(spark, root)
    # A run that stopped after writing its counts but before its marker.
    partial = os.path.join(root, f"v={state + 1}", "counts")
    INC.current_counts(spark, root).withColumn("n", F.col("n") * 2).write.parquet(partial)
    assert INC._current_version(spark, root) == state
    INC.apply_versions(spark, root, raw)
    assert_same(INC.current_counts(spark, root), base, ALERT_COUNTS_PER_SECOND_SQL)
