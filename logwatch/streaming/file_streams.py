"""Streaming jobs over arriving object versions.

Stored lines arrive as extract files (one per object version, the stored
lines' schema) in a landing folder; the file source picks up new files in
modification-time order and remembers the files it has read in its
checkpoint.  A path is processed once, at its earliest version: each batch
keeps the earliest version of each new path and drops paths that earlier
batches processed, using a batch-keyed table of processed paths.

Event-time counting follows the arrival order exactly: every object version
is treated as its own arrival, even when one micro-batch carries many of
them.  The watermark in front of a version is the greatest event time of
all earlier versions minus the delay; it is a running max over the small
per-version table of a batch, carried from batch to batch in state, so a
batch may hold any number of versions without changing the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from logwatch import schemas
from logwatch.functions import lines as LF
from logwatch.functions import paths as P
from logwatch.operators import lines as OL
from logwatch.sinks.topics import as_records, write_topic
from logwatch.sources.topics import FIRST_TOPIC
from logwatch.streaming import batches as B

DEFAULT_TRIGGER = {"processingTime": "1 second"}

# Batches between compactions of the processed-path table.
COMPACT_EVERY = 100


# Versions per micro-batch.  The per-version arrival order inside a batch is a
# window over one row per version, so this also bounds that window.
MAX_FILES_PER_TRIGGER = 1000


def stream_line_extracts(spark: SparkSession, landing: str,
                         max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Arriving extract files of stored lines, as a stream with the declared schema.

    Without a limit of files, a micro-batch takes all that arrived since the last.
    """
    reader = spark.readStream.schema(schemas.LOG_LINES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _fresh_versions(df: DataFrame, processed_table: str, batch_id: int) -> tuple[DataFrame,
                                                                                DataFrame]:
    """(lines of new paths at their earliest version, each once; those versions)."""
    spark = df.sparkSession
    earliest = df.groupBy("source_file").agg(F.min("file_modified_at").alias("file_modified_at"))
    seen = B.read_compacted(spark, processed_table, "source_file STRING", batch_id)
    if seen is not None:
        earliest = earliest.join(seen.select("source_file"), "source_file", "left_anti")
    lines = df.join(earliest, ["source_file", "file_modified_at"], "left_semi")
    if "line_no" in df.columns:
        # Stored extracts may hold a line twice; text files hold each line once.
        lines = lines.select("source_file", "line_no", "value", "file_modified_at").distinct()
    return lines, earliest


def start_new_files(lines: DataFrame, out_dir: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Process each newly arrived file once: parsed lines, quarantine and per-file totals.

    `lines` is a stream of stored-line extracts (`stream_line_extracts`) or of
    text files (`logwatch.sources.text_logs.stream_log_text`); text lines
    have no stored line number, so parsed and quarantined text lines carry
    none either.
    """
    processed = os.path.join(out_dir, "processed")

    def per_batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        fresh, versions = _fresh_versions(df, processed, batch_id)
        parsed = OL.with_parsed(fresh.withColumn("log_date", P.log_date_of(F.col("source_file"))))
        parsed.persist()
        ids = ["source_file", "line_no"] if "line_no" in parsed.columns else ["source_file"]
        B.write_batch(parsed.where("well_formed").select(
            *ids, "log_date", "clock", "thread", "level", "logger", "message"),
            os.path.join(out_dir, "parsed"), batch_id)
        B.write_batch(parsed.where("NOT well_formed").select(*ids, "value", "reject_reason"),
                      os.path.join(out_dir, "quarantine"), batch_id)
        totals = parsed.groupBy("source_file", "file_modified_at").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum((~F.col("well_formed")).cast("long")).alias("n_rejected"),
            F.count_if(F.col("level") == "WARN").alias("n_warn"),
            F.count_if(F.col("level") == "ERROR").alias("n_error"))
        B.write_batch(totals, os.path.join(out_dir, "file_totals"), batch_id)
        B.write_batch(versions.select("source_file"), processed, batch_id)
        B.compact(df.sparkSession, processed, "source_file STRING", batch_id, COMPACT_EVERY)
        parsed.unpersist()
        df.unpersist()

    return (lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def new_files_result(spark: SparkSession, out_dir: str) -> DataFrame:
    df = B.read_table(spark, os.path.join(out_dir, "file_totals"),
                      "source_file STRING, file_modified_at TIMESTAMP, n_lines BIGINT, "
                      "n_rejected BIGINT, n_warn BIGINT, n_error BIGINT")
    return df.drop("batch_id")


def start_publish_tokens(lines: DataFrame, out_dir: str, checkpoint: str, fmt: str = "parquet",
                         options: dict | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Publish the alert tokens of every arriving file version to the first topic.

    One record per WARN or ERROR line: the object key and `HH:mm:ssLEVEL`.
    Lines that are not well-formed go to a quarantine table.  Kafka gets the
    records with `acks=all` and a failed send fails the batch; a batch that a
    restart repeats is not sent again once its sending was noted.  File formats
    write the batch-keyed table `published`.
    """
    published, noted = os.path.join(out_dir, "published"), os.path.join(out_dir, "sent_batches")

    def per_batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        parsed = OL.with_parsed(df)
        line = [c for c in ("source_file", "file_modified_at", "line_no") if c in df.columns]
        rejected = parsed.where("NOT well_formed").select(*line, "value", "reject_reason")
        tokens = parsed.where(F.col("well_formed") & F.col("level").isin(*LF.ALERT_LEVELS)).select(
            *line, F.concat(LF.clock_second(F.col("clock")), "level").alias("token"))
        if "line_no" in line:  # stored extracts may hold a line twice
            rejected, tokens = rejected.distinct(), tokens.distinct()
        B.write_batch(rejected, os.path.join(out_dir, "quarantine"), batch_id)
        records = tokens.select(P.key_of(F.col("source_file")).alias("key"), F.col("token").alias("value"))
        if fmt != "kafka":
            B.write_batch(as_records(records, FIRST_TOPIC), published, batch_id)
        elif batch_id not in B.batch_ids(df.sparkSession, noted, "batch_id="):
            write_topic(records, FIRST_TOPIC, fmt=fmt, options=options)
            B.write_batch(df.sparkSession.range(1), noted, batch_id)
        df.unpersist()

    return (lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def published_tokens(spark: SparkSession, out_dir: str) -> DataFrame:
    """All records published to files so far, decoded."""
    records = B.read_table(spark, os.path.join(out_dir, "published"), "key BINARY, value BINARY, topic STRING")
    return records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


_STATE_SCHEMA = "kind STRING, window_ms BIGINT, level STRING, n BIGINT"


def start_window_counts(lines: DataFrame, out_dir: str, checkpoint: str,
                        delay_ms: int = 5000, window_ms: int = 1000,
                        trigger: dict | None = None) -> StreamingQuery:
    """Event-time WARN/ERROR counts per window with a watermark `delay_ms` behind.

    Lines earlier than the watermark in front of their version are dropped
    and counted per file; windows whose end has passed the watermark are
    final and appended to the result; the few windows still open are kept
    as state for the next batch, and `finish_window_counts` closes them when
    the stream ends.
    """
    processed = os.path.join(out_dir, "processed")
    state = os.path.join(out_dir, "state")

    def per_batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        df.persist()
        fresh, versions = _fresh_versions(df, processed, batch_id)
        parsed = OL.with_parsed(fresh.withColumn("log_date", P.log_date_of(F.col("source_file"))))
        alerts = parsed.where(F.col("well_formed") & F.col("level").isin(*LF.ALERT_LEVELS)).select(
            "source_file", "file_modified_at", "level",
            F.unix_millis(LF.event_time(F.col("log_date"), F.col("clock"))).alias("t"))
        alerts.persist()
        prev = B.read_latest_before(spark, state, _STATE_SCHEMA, batch_id)
        # The greatest event time of all earlier batches: one number.
        carry = (prev.where("kind = 'max'").agg(F.max("n")).first()[0]
                 if prev is not None else None)
        carry_col = F.lit(carry).cast("long")
        per_file = alerts.groupBy("source_file", "file_modified_at").agg(F.max("t").alias("_fmax"))
        # Versions in arrival order: first within each minute of arrival, then over one row per minute.
        earlier = (Window.unboundedPreceding, -1)
        per_file = per_file.withColumn("_minute", F.date_trunc("minute", "file_modified_at"))
        within = Window.partitionBy("_minute").orderBy("file_modified_at", "source_file").rowsBetween(*earlier)
        minutes = per_file.groupBy("_minute").agg(F.max("_fmax").alias("_most")).select(
            "_minute", F.max("_most").over(Window.orderBy("_minute").rowsBetween(*earlier)).alias("_carry"))
        marks = (per_file.withColumn("_within", F.max("_fmax").over(within)).join(minutes, "_minute")
                 .select("source_file", (F.greatest("_within", "_carry", carry_col) - delay_ms).alias("_wm"), "_fmax"))
        tagged = alerts.join(marks.select("source_file", "_wm"), "source_file", "left")
        late = F.col("_wm").isNotNull() & (F.col("t") < F.col("_wm"))
        B.write_batch(tagged.where(late).groupBy("source_file").agg(
            F.count(F.lit(1)).alias("n_late")), os.path.join(out_dir, "late"), batch_id)
        partial = (tagged.where(~late).groupBy(
            (F.floor(F.col("t") / window_ms) * window_ms).alias("window_ms"), "level")
            .agg(F.count(F.lit(1)).alias("n")))
        opened = (prev.where("kind = 'open'").select("window_ms", "level", "n")
                  if prev is not None else None)
        combined = partial if opened is None else partial.unionByName(opened)
        combined = combined.groupBy("window_ms", "level").agg(F.sum("n").alias("n"))
        batch_max = marks.agg(F.max("_fmax")).first()[0]
        known = [m for m in (batch_max, carry) if m is not None]
        mx = max(known) if known else None
        flagged = combined.withColumn(
            "_closed", F.lit(mx is not None) & (F.col("window_ms") + window_ms
                                                 <= F.lit(mx if mx is not None else 0) - delay_ms))
        flagged.persist()
        B.write_batch(flagged.where("_closed").select("window_ms", "level", "n"),
                      os.path.join(out_dir, "closed"), batch_id)
        new_state = (flagged.where("NOT _closed").select(F.lit("open").alias("kind"), "window_ms",
                                                         "level", "n")
                     .unionByName(spark.range(1).select(F.lit("max").alias("kind"),
                                                        F.lit(None).cast("long").alias("window_ms"),
                                                        F.lit(None).cast("string").alias("level"),
                                                        F.lit(mx).cast("long").alias("n"))))
        B.write_batch(new_state, state, batch_id)
        B.write_batch(versions.select("source_file"), processed, batch_id)
        B.compact(spark, processed, "source_file STRING", batch_id, COMPACT_EVERY)
        flagged.unpersist()
        alerts.unpersist()
        df.unpersist()

    return (lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def finish_window_counts(spark: SparkSession, out_dir: str) -> None:
    """Close every window still open once the stream has ended."""
    state = os.path.join(out_dir, "state")
    ids = B.batch_ids(spark, state, "batch_id=")
    if not ids:
        return
    still_open = (B.read_latest_before(spark, state, _STATE_SCHEMA, ids[-1] + 1)
                  .where(F.col("kind") == "open").select("window_ms", "level", "n"))
    B.write_batch(still_open, os.path.join(out_dir, "closed"), ids[-1] + 1)


def window_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    df = B.read_table(spark, os.path.join(out_dir, "closed"),
                      "window_ms BIGINT, level STRING, n BIGINT")
    return (df.groupBy("window_ms", "level").agg(F.sum("n").alias("n"))
            .select(F.timestamp_millis("window_ms").alias("window_start"), "level",
                    F.col("n").cast("long").alias("n")))
