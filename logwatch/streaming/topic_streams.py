"""Streaming jobs over the alert-token topics.

Each job reads a topic as a stream with a checkpoint, so a restart resumes
from the committed offsets, and writes through the batch-keyed tables of
`logwatch.streaming.batches`, so no batch is counted twice.
"""

from __future__ import annotations

import os
from functools import reduce
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwatch.plans import digests as D
from logwatch.plans.topics import TOKEN_PATTERN
from logwatch.sinks.tables import exists
from logwatch.sources.topics import readable
from logwatch.streaming import batches as B

DEFAULT_TRIGGER = {"processingTime": "1 second"}


def start_batch_counts(records: DataFrame, out_dir: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Count each micro-batch's tokens on their own (not cumulatively).

    `records` is a streaming DataFrame with the topic reader's schema.  The
    aggregation runs inside `foreachBatch`, so every batch is reported
    alone, a token split over two batches appears once in each, and the
    result table holds `batch_id, token, n`.
    """
    table = os.path.join(out_dir, "batch_counts")

    def per_batch(df: DataFrame, batch_id: int) -> None:
        counts = readable(df).groupBy(F.col("text").alias("token")).agg(
            F.count(F.lit(1)).alias("n"))
        B.write_batch(counts, table, batch_id)

    return (records.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def batch_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    df = B.read_table(spark, os.path.join(out_dir, "batch_counts"), "token STRING, n BIGINT")
    return df.select("batch_id", "token", "n")


def start_running_token_counts(records: DataFrame, out_dir: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Running totals per token, updated after every micro-batch.

    A streaming aggregation keeps one counter per token in the state store;
    update mode hands each batch only the tokens it changed, which are
    appended to an update log keyed by batch.  The current table is each
    token's row from its latest batch.
    """
    table = os.path.join(out_dir, "token_totals")
    totals = readable(records).groupBy(F.col("text").alias("token")).agg(
        F.count(F.lit(1)).alias("n"))

    def per_batch(df: DataFrame, batch_id: int) -> None:
        B.write_batch(df, table, batch_id)

    return (totals.writeStream.outputMode("update").foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
            .start())


def running_token_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    df = B.read_table(spark, os.path.join(out_dir, "token_totals"), "token STRING, n BIGINT")
    return B.latest_per_key(df, ["token"]).select("token", "n")


_SET = ["key", "value", "timestamp"]
_SET_SCHEMA = ("key BINARY, value BINARY, timestamp TIMESTAMP, partition INT, offset BIGINT, copies BIGINT")


def start_dedupe_topic(records: DataFrame, out_dir: str, checkpoint: str,
                       watermark_minutes: int = 10,
                       trigger: dict | None = None) -> StreamingQuery:
    """Collapse producer-retry copies (equal key, value and timestamp), appending each set once.

    Each set keeps the place of the copy with the least offset (ties: least
    partition) and counts its copies.  A set stays open until the watermark,
    the greatest timestamp so far minus the delay, has passed it; then it is
    appended to the result and never again.  Records that come later than that
    are set aside in the table `late`.  `finish_dedupe_topic` appends the sets
    still open when the stream has ended.
    """
    opened, marks = os.path.join(out_dir, "open"), os.path.join(out_dir, "watermark")
    delay = F.expr(f"INTERVAL {int(watermark_minutes)} MINUTES")

    def per_batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        df.persist()
        before = B.read_latest_before(spark, marks, "until TIMESTAMP", batch_id)
        passed = before.first()["until"] if before is not None else None
        late = F.coalesce(F.col("timestamp") < F.lit(passed), F.lit(False))
        B.write_batch(df.where(late), os.path.join(out_dir, "late"), batch_id)
        sets = df.where(~late).select(*_SET, "partition", "offset", F.lit(1).cast("long").alias("copies"))
        held = B.read_latest_before(spark, opened, _SET_SCHEMA, batch_id)
        if held is not None:
            sets = sets.unionByName(held)
        sets = (sets.groupBy(*_SET).agg(F.min(F.struct("offset", "partition")).alias("first"),
                                        F.sum("copies").alias("copies"))
                .select(*_SET, "first.partition", "first.offset", "copies"))
        # One number per batch: how far the stream has come.
        until = df.agg(F.greatest(F.max("timestamp") - delay, F.lit(passed)).alias("until")).first()["until"]
        closed = F.coalesce(F.col("timestamp") < F.lit(until), F.lit(False))
        B.write_batch(sets.where(closed), os.path.join(out_dir, "deduped"), batch_id)
        B.write_batch(sets.where(~closed), opened, batch_id)
        B.write_batch(spark.range(1).select(F.lit(until).cast("timestamp").alias("until")), marks, batch_id)
        df.unpersist()

    return (records.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def finish_dedupe_topic(spark: SparkSession, out_dir: str) -> None:
    """Append the sets still open once the stream has ended."""
    ids = B.batch_ids(spark, os.path.join(out_dir, "open"), "batch_id=")
    if ids:
        held = B.read_latest_before(spark, os.path.join(out_dir, "open"), _SET_SCHEMA, ids[-1] + 1)
        B.write_batch(held, os.path.join(out_dir, "deduped"), ids[-1] + 1)


def dedupe_topic_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return B.read_table(spark, os.path.join(out_dir, "deduped"), _SET_SCHEMA).drop("batch_id")


def start_following(records: DataFrame, out_dir: str, checkpoint: str, positions: DataFrame | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append a topic's records unchanged to the table `records`, each once.

    For stored extracts `positions` (`logwatch.sources.topics.starting_offsets`)
    says where each partition begins.  They are fixed at the first start: a
    restart keeps them and goes on from the checkpoint.  Partitions that did
    not exist then are read from their beginning.  A Kafka stream begins where
    its reader was told to.
    """
    spark = records.sparkSession
    kept = os.path.join(out_dir, "start")
    if positions is not None and not B.batch_ids(spark, kept, "batch_id="):
        B.write_batch(positions, kept, 0)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        first = B.read_latest_before(df.sparkSession, kept, "partition INT, first BIGINT", 1)
        if first is not None:  # one row per partition of the topic
            df = df.join(F.broadcast(first), "partition", "left").where(
                F.col("offset") >= F.coalesce("first", F.lit(0)))
        B.write_batch(df.select("partition", "offset", "key", "value", "timestamp"),
                      os.path.join(out_dir, "records"), batch_id)

    return (records.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def followed_records(spark: SparkSession, out_dir: str) -> DataFrame:
    return B.read_table(spark, os.path.join(out_dir, "records"),
                        "partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP").drop("batch_id")


def token_digests(records: DataFrame) -> DataFrame:
    """One rendered digest per hour of the clock over the alert tokens of `records`."""
    tokens = readable(records).where(F.col("text").rlike(TOKEN_PATTERN))
    counts = (tokens.groupBy(F.substring("text", 1, 8).alias("clock_second"),
                             F.expr("substr(text, 9)").alias("level"))
              .agg(F.count(F.lit(1)).alias("n"))
              .withColumn("log_date", F.lit(None).cast("date")))
    return D.render_counts(counts)


def start_alert_digests(records: DataFrame, out_dir: str, checkpoint: str,
                        sender: str, recipient: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Render each micro-batch's alert tokens into digests and queue them for mail.

    Tokens carry a second and a level but no date, so each batch gets one
    digest per hour of the clock, keyed by batch and hour: a replayed batch
    rewrites the same digests with the same Message-IDs.
    """
    table = os.path.join(out_dir, "outbox")

    def per_batch(df: DataFrame, batch_id: int) -> None:
        rendered = token_digests(df)
        outbox = D.outbox_rows(rendered, batch_id, sender, recipient,
                               created_at_col=F.current_timestamp())
        B.write_batch(outbox, table, batch_id)

    return (records.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def alert_digests_result(spark: SparkSession, out_dir: str) -> DataFrame:
    df = B.read_table(spark, os.path.join(out_dir, "outbox"))
    return D.first_writes(df.drop("batch_id"))


_MAIL_SCHEMA = ("digest_id STRING, sender STRING, recipient STRING, subject STRING, headers MAP<STRING, STRING>, "
                "html STRING, hour STRING, items ARRAY<STRING>")


def _not_accepted(mails: DataFrame, log_path: str) -> DataFrame:
    """`mails` without those logged as sent; `attempts` counts all tries so far."""
    spark = mails.sparkSession
    if not exists(spark, log_path):
        return mails
    tried = spark.read.schema(D.ATTEMPT_SCHEMA).parquet(log_path).groupBy("digest_id").agg(
        F.count(F.lit(1)).alias("tries"), F.max(F.col("status") == "sent").alias("sent"))
    return (mails.join(tried, "digest_id", "left").where("sent IS NULL OR NOT sent")
            .withColumn("attempts", F.col("attempts") + F.coalesce("tries", F.lit(0))).drop("tries", "sent"))


def start_mail_alerts(records: DataFrame, out_dir: str, checkpoint: str, sender: str,
                      recipients: list[str], transport: D.Transport, tries: int = 3,
                      trigger: dict | None = None) -> StreamingQuery:
    """Mail each micro-batch's alert counts to all recipients while the stream runs.

    A batch stores its digests (one per hour of the clock and recipient) in
    the outbox, then hands them to `transport` and logs every attempt.  A
    refused mail is tried up to `tries` times at once and again with every
    later batch until it is accepted, so one bad address holds nobody up.  A
    restart skips what is logged as sent.  `transport` also gets `attempts`,
    the number of tries before this one.
    """
    outbox, refused = os.path.join(out_dir, "outbox"), os.path.join(out_dir, "refused")

    def per_batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        df.persist()
        digests = token_digests(df)
        rows = [D.outbox_rows(digests, batch_id, sender, to, prefix=f"alerts-{crc32(to.encode()):08x}",
                              keep=("hour", "items")).drop("batch_id") for to in dict.fromkeys(recipients)]
        B.write_batch(reduce(DataFrame.unionByName, rows), outbox, batch_id)
        df.unpersist()
        mails = (spark.read.schema(_MAIL_SCHEMA).parquet(B.batch_path(outbox, batch_id))
                 .withColumn("attempts", F.lit(0).cast("long")))
        waiting = B.read_latest_before(spark, refused, _MAIL_SCHEMA + ", attempts BIGINT", batch_id)
        if waiting is not None:
            mails = mails.unionByName(waiting)
        log_path = B.batch_path(os.path.join(out_dir, "attempts"), batch_id)
        for _ in range(tries):
            pending = _not_accepted(mails, log_path)
            if pending.isEmpty():
                break
            D.attempt_mails(pending, transport).write.mode("append").parquet(log_path)
        B.write_batch(_not_accepted(mails, log_path), refused, batch_id)

    return (records.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def mailed_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every digest and recipient with its attempts and last status (null: not tried yet)."""
    mails = B.read_table(spark, os.path.join(out_dir, "outbox"), _MAIL_SCHEMA)
    log = B.read_table(spark, os.path.join(out_dir, "attempts"),
                       "digest_id STRING, attempted_at TIMESTAMP, status STRING")
    columns = ["batch_id", "hour", "recipient", "items"]
    if log is None:
        return mails.select(*columns, F.lit(0).alias("attempts"), F.lit(None).cast("string").alias("status"))
    tried = log.groupBy("digest_id").agg(F.count(F.lit(1)).cast("int").alias("attempts"),
                                         F.max_by("status", "attempted_at").alias("status"))
    return mails.join(tried, "digest_id", "left").select(
        F.col("batch_id").cast("long").alias("batch_id"), *columns[1:],
        F.coalesce("attempts", F.lit(0)).alias("attempts"), "status")


def start_republish(records: DataFrame, out_dir: str, checkpoint: str,
                    fmt: str = "parquet", options: dict | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Consume first-topic records and republish them keyed by severity.

    Records whose value is null or not valid UTF-8 go to a quarantine table;
    the rest are written to the second topic (Kafka with `acks=all`, or the
    batch-keyed `republished` table for file transports).  The checkpoint
    holds the consumed offsets, so a restart resumes where it stopped.
    """
    from logwatch.plans.topics import republish
    from logwatch.sinks.topics import write_topic
    from logwatch.sources.topics import SECOND_TOPIC, decoded_value

    quarantine = os.path.join(out_dir, "quarantine")
    republished = os.path.join(out_dir, "republished")

    def per_batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        bad = df.where(decoded_value().isNull()).select(
            "topic", "partition", "offset",
            F.when(F.col("value").isNull(), F.lit("null_value"))
            .otherwise(F.lit("invalid_utf8")).alias("reason"))
        B.write_batch(bad, quarantine, batch_id)
        out = republish(df)
        if fmt == "kafka":
            write_topic(out, SECOND_TOPIC, fmt="kafka", options=options)
        else:
            B.write_batch(out, republished, batch_id)
        df.unpersist()

    return (records.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def republished_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return B.read_table(spark, os.path.join(out_dir, "republished"),
                        "key STRING, value STRING").drop("batch_id")
