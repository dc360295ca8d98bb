"""Alert tokens on the two message topics.

The first topic carries one record per WARN or ERROR line, keyed by object
key, valued `HH:mm:ssLEVEL`; the second republishes each value keyed by
severity.  Per-partition order questions (retries, late records) use the
chunked prefix scans over offsets, since one partition can hold most of a
topic.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.functions import lines as LF
from logwatch.operators import lines as OL
from logwatch.operators import sequences as SQ
from logwatch.plans.duckdb_sql import with_lines
from logwatch.sinks import topics as topic_sink
from logwatch.sources import tables
from logwatch.sources.topics import FIRST_TOPIC, SECOND_TOPIC, decoded_value, readable

OFFSET_CHUNK = 1 << 20

# A readable alert token: a valid clock second followed by WARN or ERROR, and
# nothing else (`\z` is the very end; `$` would also allow a final newline).
TOKEN_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](WARN|ERROR)\z"


def _topic(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    return tables.topic_records(spark, base_dir).where(F.col("topic") == topic)


def file_tokens(raw: DataFrame) -> DataFrame:
    """First-topic records: key = object key, value = second + level, one per alert line."""
    lines = OL.well_formed_lines(raw, ["source_file", "line_no", "object_key",
                                       OL.clock_second_col(), "level"], levels=LF.ALERT_LEVELS)
    return lines.select(F.col("object_key").alias("key"),
                        F.concat("clock_second", "level").alias("value"))


def publish_file_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records the first topic receives for the stored lines (a multiset)."""
    return file_tokens(tables.log_lines(spark, base_dir))


def publish_file_tokens_job(spark: SparkSession, base_dir: str, path: str | None = None,
                            fmt: str = "parquet", options: dict | None = None) -> None:
    """Send the first-topic records; Kafka sends need every replica's acknowledgement."""
    topic_sink.write_topic(publish_file_tokens(spark, base_dir), FIRST_TOPIC, path, fmt, options)


PUBLISH_FILE_TOKENS_SQL = with_lines("""
SELECT regexp_replace(source_file, '^s3://[^/]*/', '') AS key, substr(clock, 1, 8) || level AS value
FROM wf WHERE level IN ('WARN', 'ERROR')
""")


def severity_of(text: F.Column) -> F.Column:
    """WARN when the value contains WARN anywhere, otherwise ERROR."""
    return F.when(text.contains("WARN"), F.lit("WARN")).otherwise(F.lit("ERROR"))


def republish(first: DataFrame) -> DataFrame:
    """Second-topic records from first-topic records: key = severity, value unchanged."""
    return readable(first).select(severity_of(F.col("text")).alias("key"),
                                  F.col("text").alias("value"))


def republish_by_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    return republish(_topic(spark, base_dir, FIRST_TOPIC))


REPUBLISH_BY_SEVERITY_SQL = """
SELECT CASE WHEN contains(v, 'WARN') THEN 'WARN' ELSE 'ERROR' END AS key, v AS value
FROM (SELECT try(decode(value)) AS v FROM topic_records WHERE topic = 'logMessages') WHERE v IS NOT NULL
"""


def quarantine_reason() -> F.Column:
    text = decoded_value()
    return (F.when(F.col("value").isNull(), F.lit("null_value"))
            .when(text.isNull(), F.lit("invalid_utf8"))
            .when(~text.rlike(TOKEN_PATTERN), F.lit("bad_token")))


def topic_record_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of either topic that cannot be read as alert tokens, with the reason."""
    records = tables.topic_records(spark, base_dir).withColumn("reason", quarantine_reason())
    return records.where(F.col("reason").isNotNull()).select("topic", "partition", "offset",
                                                             "reason")


def topic_record_quarantine_job(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write quarantined records aside and pass the others on unchanged."""
    records = tables.topic_records(spark, base_dir).withColumn("reason", quarantine_reason())
    paths = {"quarantine": os.path.join(out_dir, "quarantine"),
             "passed": os.path.join(out_dir, "passed")}
    records.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(paths["quarantine"])
    records.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(
        paths["passed"])
    return paths


TOPIC_RECORD_QUARANTINE_SQL = r"""
SELECT topic, "partition", "offset", reason FROM (
  SELECT topic, "partition", "offset",
    CASE WHEN value IS NULL THEN 'null_value' WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
         WHEN NOT regexp_full_match(decode(value), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](WARN|ERROR)') THEN 'bad_token'
    END AS reason FROM topic_records) WHERE reason IS NOT NULL
"""


def topic_alert_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal tokens on the second topic counted and rendered as `token:count`."""
    counts = (readable(_topic(spark, base_dir, SECOND_TOPIC)).groupBy(F.col("text").alias("token"))
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.select("token", "n",
                         F.concat("token", F.lit(":"), F.col("n").cast("string")).alias("record"))


TOPIC_ALERT_COUNTS_SQL = """
SELECT v AS token, count(*) AS n, v || ':' || CAST(count(*) AS VARCHAR) AS record
FROM (SELECT try(decode(value)) AS v FROM topic_records WHERE topic = 'extractedMessages')
WHERE v IS NOT NULL GROUP BY v
"""


def hop_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per token, records on the first topic against records on the second."""
    recs = readable(tables.topic_records(spark, base_dir))
    agg = recs.groupBy(F.col("text").alias("token")).agg(
        F.sum((F.col("topic") == FIRST_TOPIC).cast("long")).alias("n_first"),
        F.sum((F.col("topic") == SECOND_TOPIC).cast("long")).alias("n_second"))
    return (agg.where((F.col("n_first") > 0) | (F.col("n_second") > 0))
            .select("token", "n_first", "n_second",
                    (F.col("n_first") - F.col("n_second")).alias("lost")))


HOP_CONSISTENCY_SQL = """
SELECT v AS token, count(*) FILTER (WHERE topic = 'logMessages') AS n_first,
       count(*) FILTER (WHERE topic = 'extractedMessages') AS n_second,
       count(*) FILTER (WHERE topic = 'logMessages') - count(*) FILTER (WHERE topic = 'extractedMessages') AS lost
FROM (SELECT topic, try(decode(value)) AS v FROM topic_records)
WHERE v IS NOT NULL AND topic IN ('logMessages', 'extractedMessages') GROUP BY v
"""


def severity_label_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second-topic severity keys against the level written in each token."""
    recs = readable(_topic(spark, base_dir, SECOND_TOPIC))
    key_label = decoded_value("key")
    token_level = F.when((F.length("text") >= 9) & F.col("text").rlike(r"^\d\d:\d\d:\d\d"),
                         F.expr("substr(text, 9)"))
    agg = recs.groupBy(key_label.alias("key_label"), token_level.alias("token_level")).agg(
        F.count(F.lit(1)).alias("n"))
    return agg.select("key_label", "token_level", "n",
                      F.coalesce(F.col("key_label") == F.col("token_level"), F.lit(False))
                      .alias("consistent"))


SEVERITY_LABEL_AUDIT_SQL = r"""
SELECT key_label, token_level, count(*) AS n, coalesce(key_label = token_level, false) AS consistent FROM (
  SELECT try(decode(key)) AS key_label,
         CASE WHEN length(v) >= 9 AND regexp_matches(v, '^\d\d:\d\d:\d\d') THEN substr(v, 9) END AS token_level
  FROM (SELECT key, try(decode(value)) AS v FROM topic_records WHERE topic = 'extractedMessages')
  WHERE v IS NOT NULL) GROUP BY 1, 2
"""


def topic_partition_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets and time range."""
    recs = tables.topic_records(spark, base_dir)
    agg = recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"))
    return agg.select("topic", "partition", "n_records", "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records"))
                      .alias("missing"), "min_timestamp", "max_timestamp")


TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", count(*) AS n_records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing, min("timestamp") AS min_timestamp,
       max("timestamp") AS max_timestamp
FROM topic_records GROUP BY 1, 2
"""


def topic_producer_retries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records equal in key, value and timestamp to the previous record of their partition."""
    # A record's 256-bit digest stands for its contents; nulls differ from empty values.
    content = F.unhex(F.sha2(F.concat_ws(
        ",", F.coalesce(F.hex("key"), F.lit("null")), F.coalesce(F.hex("value"), F.lit("null")),
        F.coalesce(F.unix_micros("timestamp").cast("string"), F.lit("null"))), 256))
    recs = tables.topic_records(spark, base_dir).select("topic", "partition", "offset", content.alias("_content"))
    prev = SQ.previous_value(recs, ["topic", "partition"], "offset",
                             F.struct(F.col("offset").alias("o"), F.col("_content").alias("c")), "_prev",
                             OFFSET_CHUNK)
    return prev.where(F.col("_prev.c") == F.col("_content")).select(
        "topic", "partition", "offset", F.col("_prev.o").alias("previous_offset"))


TOPIC_PRODUCER_RETRIES_SQL = """
SELECT topic, "partition", "offset", previous_offset FROM (
  SELECT *, lag("offset") OVER w AS previous_offset, lag(key) OVER w AS pk, lag(value) OVER w AS pv,
         lag("timestamp") OVER w AS pt
  FROM topic_records WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
WHERE previous_offset IS NOT NULL AND pk IS NOT DISTINCT FROM key AND pv IS NOT DISTINCT FROM value
  AND pt IS NOT DISTINCT FROM "timestamp"
"""


def topic_late_records(spark: SparkSession, base_dir: str, max_lag_ms: int = 5000) -> DataFrame:
    """Records whose producer time lags behind earlier offsets of their partition."""
    recs = tables.topic_records(spark, base_dir).select(
        "topic", "partition", "offset", F.unix_micros("timestamp").alias("_us"))
    scanned = SQ.running_max_before(recs, ["topic", "partition"], "offset", "_us", "_max_us",
                                    OFFSET_CHUNK)
    lag = F.floor((F.col("_max_us") - F.col("_us")) / 1000).cast("long")
    return (scanned.withColumn("lag_ms", lag).where(F.col("lag_ms") > max_lag_ms)
            .select("topic", "partition", "offset", "lag_ms"))


TOPIC_LATE_RECORDS_SQL = """
SELECT topic, "partition", "offset", lag_ms FROM (
  SELECT topic, "partition", "offset",
         CAST(floor((max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lag_ms
  FROM topic_records) WHERE lag_ms > 5000
"""
