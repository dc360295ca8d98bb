"""Alerts that were published on the first topic and never republished on the second.

Each first-topic record takes the earliest free second-topic record of the same
value that is at most ten seconds younger; what finds none is lost.  All
records of one value and time are alike for this, so they are counted first and
the counts are paired in order of time.  A value that makes up much of a topic
is a row per instant by then.  Only where some are lost are the records
themselves looked up: those with the greatest offsets go without.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwatch.config import work_root
from logwatch.operators import sequences as SQ
from logwatch.plans.topics import OFFSET_CHUNK, TOKEN_PATTERN
from logwatch.sources.topics import FIRST_TOPIC, SECOND_TOPIC, decoded_value
from logwatch.streaming import batches as B

WITHIN = dt.timedelta(seconds=10)
# How far before a batch's records their values' earlier records are paired again for live reports.
LOOK_BACK = dt.timedelta(hours=1)
COMPACT_EVERY = 100

RECORD = "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP, batch BIGINT"
LOST = "partition INT, offset BIGINT, key BINARY, value STRING, timestamp TIMESTAMP"
REPORT = LOST + ", lost BOOLEAN, batch BIGINT"
COLUMNS = [c.split()[0] for c in LOST.split(", ")]


def without_retries(first: DataFrame) -> DataFrame:
    """`first` without records that repeat key, value and time of the record before them in their partition."""
    content = F.struct("key", "value", "timestamp")
    rows = SQ.previous_value(first, ["partition"], "offset", F.struct(content.alias("content")), "_before", OFFSET_CHUNK)
    return rows.where(F.col("_before").isNull() | ~F.col("_before.content").eqNullSafe(content)).drop("_before")


def unpaired(counts: DataFrame, within: dt.timedelta = WITHIN) -> DataFrame:
    """`value, micros, lost`: how many first-topic records of each value and time find no partner.

    `counts(value, micros, firsts, seconds)` has one row per value and time.
    The rows of a value pass through one task in order of time; it holds only
    those of the last `within`.
    """
    wait = within // dt.timedelta(microseconds=1)
    types = [pa.string(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting = None, deque()
        for batch in batches:
            lost = []
            for value, at, firsts, seconds in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if value != current:
                    lost += [(current, *w) for w in waiting]
                    current, waiting = value, deque()
                while waiting and waiting[0][0] < at - wait:
                    lost.append((current, *waiting.popleft()))
                if firsts:
                    waiting.append([at, firsts])
                while seconds and waiting:
                    paired = min(seconds, waiting[0][1])
                    seconds -= paired
                    waiting[0][1] -= paired
                    if not waiting[0][1]:
                        waiting.popleft()
            yield table(lost)
        yield table([(current, *w) for w in waiting])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          ["value", "micros", "lost"])

    ordered = counts.repartition("value").sortWithinPartitions("value", "micros")
    return ordered.select("value", "micros", "firsts", "seconds").mapInArrow(run, "value string, micros long, lost long")


def lost_alerts(records: DataFrame, within: dt.timedelta = WITHIN, values: DataFrame | None = None) -> DataFrame:
    """First-topic alerts in `records` (both topics) that no second-topic record answers within the time.

    Producer retries on the first topic are left out, as are values that are
    no alert tokens.  With `values(value)`, only those are paired.
    """
    work_root(records.sparkSession)
    token = F.when(decoded_value().rlike(TOKEN_PATTERN), F.col("value").cast("string"))
    first = without_retries(records.where(F.col("topic") == FIRST_TOPIC).select("partition", "offset", "key", "value", "timestamp"))
    first = first.withColumn("value", token).where("value is not null").withColumn("micros", F.unix_micros("timestamp"))
    second = records.where(F.col("topic") == SECOND_TOPIC).select(token.alias("value"), F.unix_micros("timestamp").alias("micros"))
    if values is not None:
        first, second = (side.join(values, "value", "left_semi") for side in (first, second))
    counts = (first.select("value", "micros", F.lit(1).alias("firsts"), F.lit(0).alias("seconds"))
              .unionAll(second.where("value is not null").select("value", "micros", F.lit(0), F.lit(1)))
              .groupBy("value", "micros").agg(F.sum("firsts").alias("firsts"), F.sum("seconds").alias("seconds")))
    lost = unpaired(counts, within)
    # The first in order took what there was.
    last = Window.partitionBy("value", "micros").orderBy(F.desc("partition"), F.desc("offset"))
    return (first.join(lost, ["value", "micros"]).withColumn("rank", F.row_number().over(last))
            .where("rank <= lost").select(*COLUMNS))


def start_lost_alerts(records: DataFrame, out_dir: str, checkpoint: str, within: dt.timedelta = WITHIN,
                      look_back: dt.timedelta = LOOK_BACK, trigger: dict | None = None) -> StreamingQuery:
    """Report alerts that got lost between the topics while both are read.

    `records` is a stream of both topics.  An alert is reported in the first
    batch that brings the topics' time past its ten seconds, and the report is
    withdrawn when its partner arrives after all.  For that, a batch pairs anew
    the values it brings and those whose time has just run out, over
    `look_back` before its earliest record.  The table `reports` has the news
    of each batch.  `lost_alert_history` counts every record whatever its age.
    """
    stored, reports, clock = (os.path.join(out_dir, n) for n in ("records", "reports", "clock"))

    def per_batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        B.write_batch(df.select(*(c.split()[0] for c in RECORD.split(", ")[:-1]), F.lit(batch_id).cast("long").alias("batch")),
                      stored, batch_id)
        new = spark.read.schema(RECORD).parquet(B.batch_path(stored, batch_id))
        earlier = B.read_latest_before(spark, clock, "now TIMESTAMP", batch_id)
        before = earlier.first()["now"] if earlier is not None else None
        ends = new.agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).first()
        now = max(filter(None, (before, ends["last"])), default=None)
        B.write_batch(spark.range(1).select(F.lit(now).cast("timestamp").alias("now")), clock, batch_id)
        news = spark.createDataFrame([], LOST + ", lost BOOLEAN")
        if now is not None:
            since = min(filter(None, (before, ends["first"]))) - within
            region = B.read_compacted(spark, stored, RECORD, batch_id + 1).where(F.col("timestamp") >= F.lit(since - look_back))
            ran_out = region.where(F.col("timestamp") >= F.lit(since))
            values = ran_out.where(decoded_value().isNotNull()).select(F.col("value").cast("string")).distinct().checkpoint()
            found = (lost_alerts(region, within, values)
                     .where(F.col("timestamp") < F.lit(now - within)).withColumn("lost", F.lit(True)))
            told = B.read_compacted(spark, reports, REPORT, batch_id)
            old = _still_lost(None if told is None else told.where(F.col("timestamp") >= F.lit(since - look_back)), spark)
            old = old.join(values, "value", "left_semi").select(*COLUMNS)
            keys, found = ["partition", "offset"], found.checkpoint()
            news = found.join(old, keys, "left_anti").select(*COLUMNS, "lost").unionByName(
                old.join(found, keys, "left_anti").withColumn("lost", F.lit(False)))
        B.write_batch(news.withColumn("batch", F.lit(batch_id).cast("long")), reports, batch_id)
        B.compact(spark, stored, RECORD, batch_id, COMPACT_EVERY)
        B.compact(spark, reports, REPORT, batch_id, COMPACT_EVERY)

    work_root(records.sparkSession)
    return (records.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def _still_lost(reports: DataFrame | None, spark: SparkSession) -> DataFrame:
    if reports is None:
        return spark.createDataFrame([], LOST)
    last = reports.groupBy("partition", "offset").agg(F.max_by(F.struct(*COLUMNS[2:], "lost"), "batch").alias("r"))
    return last.where("r.lost").select("partition", "offset", *(f"r.{c}" for c in COLUMNS[2:]))


def reported_losses(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts reported as lost and not withdrawn since."""
    return _still_lost(B.read_table(spark, os.path.join(out_dir, "reports"), REPORT), spark)


def lost_alert_history(spark: SparkSession, out_dir: str, within: dt.timedelta = WITHIN) -> DataFrame:
    """All lost alerts among everything that was read, those included whose time has not run out yet."""
    return lost_alerts(B.read_table(spark, os.path.join(out_dir, "records"), RECORD), within)
