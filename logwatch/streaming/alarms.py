"""Alarms per app from the stream of alert tokens.

An app's alerts form one alarm as long as less than ten minutes lie between
one and the next.  An alarm goes quiet after a minute without alerts, may
flare up again (a relapse), and closes after ten.

Alerts are kept as one row per app and minute of the clock: the first and last
alert in it and how many there were.  Such rows add up, so a batch stores only
its own, a hot app is counted where its records are read, and late records
just add to an old minute.  Alarms are derived from these rows alone.

Every batch derives again the alarms it may have changed: those still open and
those near its alerts.  What differs from the last report is reported.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwatch.config import work_root
from logwatch.plans.topics import TOKEN_PATTERN
from logwatch.sources.topics import decoded_value
from logwatch.streaming import batches as B

QUIET = dt.timedelta(minutes=1)
CLOSED = dt.timedelta(minutes=10)
COMPACT_EVERY = 100

MINUTES = "app STRING, minute BIGINT, first_at TIMESTAMP, last_at TIMESTAMP, n BIGINT, errors BIGINT, batch BIGINT"
ALARM = ("app STRING, opened_at TIMESTAMP, last_alert_at TIMESTAMP, severity STRING, n BIGINT, relapses BIGINT, "
         "quiet_at TIMESTAMP, closed_at TIMESTAMP")
REPORT = ALARM + ", changes ARRAY<STRING>, batch BIGINT"
COLUMNS = [c.split()[0] for c in ALARM.split(", ")]


def split_alerts(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`app, timestamp, error` of the records that are alerts of an app, and the other records as they are."""
    key = F.col("key").cast("string")
    alert = F.coalesce(decoded_value().rlike(TOKEN_PATTERN) & key.contains("/"), F.lit(False))
    alerts = records.where(alert).select(F.substring_index(key, "/", 1).alias("app"), "timestamp",
                                         F.col("value").cast("string").endswith("ERROR").alias("error"))
    return alerts, records.where(~alert)


def alert_minutes(alerts: DataFrame) -> DataFrame:
    """Alerts counted per app and minute of the clock."""
    minute = F.floor(F.unix_micros("timestamp") / 60_000_000).alias("minute")
    return alerts.groupBy("app", minute).agg(
        F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"), F.count(F.lit(1)).alias("n"),
        F.count_if("error").alias("errors"))


def alarms_of(minutes: DataFrame, now: dt.datetime | None) -> DataFrame:
    """The alarms that `minutes` make up; those that end after `now` are not quiet or closed yet.

    An app has at most 1,440 minutes a day, however many alerts it has.
    """
    whole = minutes.groupBy("app", "minute").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n").alias("n"),
        F.sum("errors").alias("errors"))
    order = Window.partitionBy("app").orderBy("minute")
    gap = F.col("first_at") - F.lag("last_at").over(order)
    opens = F.coalesce(gap >= F.lit(CLOSED), F.lit(True))
    marked = whole.withColumn("opens", opens.cast("int")).withColumn("relapse", (~opens & (gap >= F.lit(QUIET))).cast("int"))
    numbered = marked.withColumn("alarm", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    found = numbered.groupBy("app", "alarm").agg(
        F.min("first_at").alias("opened_at"), F.max("last_at").alias("last_alert_at"),
        F.when(F.sum("errors") > 0, F.lit("ERROR")).otherwise(F.lit("WARN")).alias("severity"),
        F.sum("n").alias("n"), F.sum("relapse").alias("relapses"))
    for name, after in (("quiet_at", QUIET), ("closed_at", CLOSED)):
        at = F.col("last_alert_at") + F.lit(after)
        found = found.withColumn(name, F.when(at <= F.lit(now), at))
    return found.select(*COLUMNS)


def _changes(old: str, new: str) -> F.Column:
    """What happened to an alarm between two reports of it."""
    was, now = F.col(f"{old}.n").isNotNull(), F.col(f"{new}.n").isNotNull()
    happened = {
        "opened": ~was,
        "corrected": was & now & F.col(f"{old}.closed_at").isNotNull() & ~F.col(f"{old}.n").eqNullSafe(F.col(f"{new}.n")),
        "quiet": F.col(f"{new}.quiet_at").isNotNull() & ~F.col(f"{new}.quiet_at").eqNullSafe(F.col(f"{old}.quiet_at")),
        "closed": F.col(f"{new}.closed_at").isNotNull() & ~F.col(f"{new}.closed_at").eqNullSafe(F.col(f"{old}.closed_at")),
        "withdrawn": ~now,
    }
    return F.array_compact(F.array(*(F.when(when, F.lit(what)) for what, when in happened.items())))


def _reported(reports: DataFrame | None, spark: SparkSession) -> DataFrame:
    """The last report of each alarm, but for withdrawn ones."""
    if reports is None:
        return spark.createDataFrame([], ALARM)
    last = reports.groupBy("app", "opened_at").agg(F.max_by(F.struct(*COLUMNS[2:], "changes"), "batch").alias("r"))
    return last.where(~F.array_contains("r.changes", "withdrawn")).select("app", "opened_at", *(f"r.{c}" for c in COLUMNS[2:]))


def start_alarms(records: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Report alarms as they open, go quiet, flare up and close.

    `records` is the stream of the first topic.  The time that counts is the
    greatest timestamp of the topic so far, so an alarm also closes when only
    other apps go on.  Each batch appends its news to the table `reports`, with
    `changes` among opened, quiet, closed, corrected (a late record changed a
    closed alarm) and withdrawn (a late record joined it to an earlier one).
    A batch that runs again after a stop replaces its own news.  Records that
    are no alerts of an app go to the table `set_aside`.
    """
    minutes, reports, clock = (os.path.join(out_dir, n) for n in ("minutes", "reports", "clock"))

    def per_batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        df.persist()
        alerts, others = split_alerts(df)
        B.write_batch(others, os.path.join(out_dir, "set_aside"), batch_id)
        B.write_batch(alert_minutes(alerts).withColumn("batch", F.lit(batch_id).cast("long")), minutes, batch_id)
        earlier = B.read_latest_before(spark, clock, "now TIMESTAMP", batch_id)
        before = earlier.first()["now"] if earlier is not None else None
        ends = df.agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).first()
        df.unpersist()
        now = max(filter(None, (before, ends["last"])), default=None)
        B.write_batch(spark.range(1).select(F.lit(now).cast("timestamp").alias("now")), clock, batch_id)
        if now is None:
            return
        # An alarm is touched if it was still open or reaches within ten minutes of the batch's first record.
        since = min(filter(None, (before, ends["first"]))) - CLOSED
        told = B.read_compacted(spark, reports, REPORT, batch_id)
        old = _reported(None if told is None else told.where(F.col("last_alert_at") >= F.lit(since)), spark).checkpoint()
        new = spark.read.schema(MINUTES).parquet(B.batch_path(minutes, batch_id))
        starts = (old.select("app", F.col("opened_at").alias("at")).unionAll(new.select("app", "first_at"))
                  .groupBy("app").agg(F.min("at").alias("start")).checkpoint())
        first = starts.agg(F.min("start")).first()[0]
        if first is not None:
            held = (B.read_compacted(spark, minutes, MINUTES, batch_id + 1).where(F.col("last_at") >= F.lit(first))
                    .join(starts, "app").where("last_at >= start"))
            both = alarms_of(held, now).alias("new").join(old.alias("old"), ["app", "opened_at"], "full")
            values = [F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in COLUMNS[2:6]]
            values += [F.when(F.col("new.n").isNotNull(), F.col(f"new.{c}")).alias(c) for c in COLUMNS[6:]]
            differs = ~F.struct(*(f"new.{c}" for c in COLUMNS[2:])).eqNullSafe(F.struct(*(f"old.{c}" for c in COLUMNS[2:])))
            news = both.where(differs).select("app", "opened_at", *values, _changes("old", "new").alias("changes"))
        else:
            news = spark.createDataFrame([], ALARM + ", changes ARRAY<STRING>")
        B.write_batch(news.withColumn("batch", F.lit(batch_id).cast("long")), reports, batch_id)
        B.compact(spark, minutes, MINUTES, batch_id, COMPACT_EVERY)
        B.compact(spark, reports, REPORT, batch_id, COMPACT_EVERY)

    work_root(records.sparkSession)
    return (records.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def reported_alarms(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alarms as last reported."""
    return _reported(B.read_table(spark, os.path.join(out_dir, "reports"), REPORT), spark)


def alarm_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alarms, derived anew from everything that was counted."""
    now = B.read_table(spark, os.path.join(out_dir, "clock"), "now TIMESTAMP").agg(F.max("now")).first()[0]
    return alarms_of(B.read_table(spark, os.path.join(out_dir, "minutes"), MINUTES), now)
