"""Each job against its DuckDB statement of the same result on the small tables.

`odd` holds nulls, repeated rows and repeated keys; `sf0.001` is the
smallest regular scale.
"""

from __future__ import annotations

import importlib

import pytest

from conftest import assert_same, data_dir

QUERIES = {
    "alert_counts": ["alert_counts_per_second", "file_alert_counts", "positional_warn_token_counts",
                     "alert_counts_cube", "top_loggers_by_errors", "error_rate_per_minute",
                     "alert_spike_seconds", "sliding_window_alert_counts", "thread_level_pivot",
                     "level_counts_per_file", "message_template_counts", "backfill_alert_counts",
                     "new_error_templates"],
    "line_quality": ["ingest_log_files", "quarantine_report", "encoding_anomalies",
                     "duplicate_lines_report", "file_version_changes", "late_lines_report",
                     "midnight_crossing_dates", "stack_trace_events", "distinct_seconds",
                     "join_buckets"],
    "activity": ["thread_activity_sessions", "error_bursts", "host_silence_gaps",
                 "incident_components"],
    "topics": ["publish_file_tokens", "republish_by_severity", "topic_record_quarantine",
               "topic_alert_counts", "hop_consistency", "severity_label_audit",
               "topic_partition_offsets", "topic_producer_retries", "topic_late_records"],
    "steps": ["extract_time_level", "filter_warnings", "filter_alerts", "bucket_by_second",
              "encode_tokens", "count_tokens", "format_counts", "read_topic", "decode_records",
              "classify_severity", "group_by_severity"],
    "digests": ["render_alert_digests", "write_digest_outbox", "deliver_digests",
                "delivery_status_report", "digest_recipient_summary", "digest_items_extract",
                "delivery_latency"],
    "detection": ["alert_detection_delay"],
    "search": ["search_log_messages"],
}

CASES = [(m, q) for m, names in QUERIES.items() for q in names]


@pytest.mark.parametrize("module,name", CASES, ids=[q for _, q in CASES])
@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_matches_duckdb_statement(spark, module, name, tables):
    mod = importlib.import_module(f"logwatch.plans.{module}")
    base = data_dir(tables)
    assert_same(getattr(mod, name)(spark, base), base, getattr(mod, name.upper() + "_SQL"))
