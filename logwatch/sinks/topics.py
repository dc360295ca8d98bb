"""Writing records to a message topic.

Kafka writes require acknowledgement from all in-sync replicas
(`kafka.acks=all`); a failed send raises and fails the batch, so nothing is
silently dropped.  A file format writes the same columns to a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_records(df: DataFrame, topic: str) -> DataFrame:
    """`key`, `value` as UTF-8 bytes plus the topic name."""
    return df.select(F.col("key").cast("binary").alias("key"),
                     F.col("value").cast("binary").alias("value"),
                     F.lit(topic).alias("topic"))


def write_topic(df: DataFrame, topic: str, path: str | None = None, fmt: str = "parquet",
                options: dict | None = None) -> None:
    """Write `df` (string or binary `key`, `value`) to `topic`."""
    records = as_records(df, topic)
    if fmt == "kafka":
        (records.write.format("kafka").options(**(options or {}))
         .option("kafka.acks", "all").option("topic", topic).save())
        return
    records.write.mode("append").format(fmt).options(**(options or {})).save(path)
