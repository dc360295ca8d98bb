"""Message topics as DataFrames with the topic reader's schema.

`format="kafka"` reads a live cluster (bootstrap servers and other
`kafka.*` settings come from the caller); any file format reads a folder of
records with the same columns, which is how stored topic extracts are read.
Both give `key BINARY, value BINARY, topic, partition, offset, timestamp,
timestampType`.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch import schemas

FIRST_TOPIC = "logMessages"
SECOND_TOPIC = "extractedMessages"


def read_topic(spark: SparkSession, topic: str, path: str | None = None,
               fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """All records of `topic` as one batch."""
    if fmt == "kafka":
        return (spark.read.format("kafka").option("startingOffsets", "earliest")
                .options(**(options or {})).option("subscribe", topic).load())
    df = spark.read.schema(schemas.TOPIC_RECORDS).format(fmt).options(**(options or {})).load(path)
    return df.where(F.col("topic") == topic)


# Where a reader begins: "latest", "earliest", an offset per partition, or a time.
Start = str | dict[int, int] | dt.datetime


def kafka_start(topic: str, start: Start) -> dict[str, str]:
    """The Kafka reader's options for `start`; a time without a zone is UTC."""
    if isinstance(start, dt.datetime):
        start = start if start.tzinfo else start.replace(tzinfo=dt.timezone.utc)
        return {"startingTimestamp": str(int(start.timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": "latest"}
    if isinstance(start, dict):
        return {"startingOffsets": json.dumps({topic: {str(p): o for p, o in start.items()}})}
    return {"startingOffsets": start}


def starting_offsets(records: DataFrame, start: Start) -> DataFrame:
    """`partition, first`: where `start` lies in each partition of stored `records`.

    A partition without a record at or after a start time begins after its
    last record, as does every partition for "latest".
    """
    after_last = F.max("offset") + 1
    if isinstance(start, dt.datetime):
        start = start if start.tzinfo else start.replace(tzinfo=dt.timezone.utc)
        first = F.coalesce(F.min(F.when(F.col("timestamp") >= F.lit(start), F.col("offset"))), after_last)
    elif isinstance(start, dict):
        first = F.first(F.coalesce(*[F.when(F.col("partition") == p, o) for p, o in start.items()], F.lit(0)))
    else:
        first = {"latest": after_last, "earliest": F.min("offset")}[start]
    return records.groupBy("partition").agg(first.cast("long").alias("first"))


def read_topic_stream(spark: SparkSession, topic: str, path: str | None = None,
                      fmt: str = "parquet", options: dict | None = None,
                      max_files_per_trigger: int | None = None, start: Start = "latest") -> DataFrame:
    """`topic` as a stream; new records are picked up as they arrive.

    A Kafka stream begins at `start` unless `options` names its own
    (`startingOffsets`, `startingTimestamp`).  Stored extracts are read whole;
    `logwatch.streaming.topic_streams.start_following` cuts them at a start.
    """
    if fmt == "kafka":
        own = any(name.lower().startswith("starting") for name in options or {})
        return (spark.readStream.format("kafka").options(**({} if own else kafka_start(topic, start)))
                .options(**(options or {})).option("subscribe", topic).load())
    reader = spark.readStream.schema(schemas.TOPIC_RECORDS).format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).where(F.col("topic") == topic)


def decoded_value(c: str = "value") -> Column:
    """The bytes as a UTF-8 string; null when null or not valid UTF-8."""
    s = F.col(c).cast("string")
    return F.when(F.is_valid_utf8(s), s)


def readable(df: DataFrame) -> DataFrame:
    """Records whose value is present and valid UTF-8, with `text` = the decoded value."""
    return df.withColumn("text", decoded_value()).where(F.col("text").isNotNull())
