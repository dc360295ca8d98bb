"""Chunked prefix scans equal plain per-key windows, with chunks small enough to carry."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logwatch.operators import sequences as SQ


def _data(spark):
    rng = random.Random(7)
    rows = []
    for key in ("a", "b", "c"):
        n = {"a": 200, "b": 7, "c": 1}[key]
        for i in range(1, n + 1):
            v = None if rng.random() < 0.1 else rng.randint(-50, 50)
            rows.append((key, i * 2 + (1 if key == "b" else 0), v))
    return spark.createDataFrame(rows, "k string, pos long, v long")


def test_running_max_before(spark):
    df = _data(spark)
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    got = SQ.running_max_before(df, ["k"], "pos", "v", "m", chunk_size=5)
    assert sorted(got.collect()) == sorted(want.collect())


def test_previous_value(spark):
    df = _data(spark)
    want = df.withColumn("p", F.lag("v").over(Window.partitionBy("k").orderBy("pos")))
    got = SQ.previous_value(df, ["k"], "pos", "v", "p", chunk_size=4)
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_break_count(spark):
    df = _data(spark).withColumn("v", F.coalesce("v", F.lit(0)))

    def breaks(prev, cur):
        return prev.isNull() | (F.abs(cur - prev) > 30)

    w = Window.partitionBy("k").orderBy("pos")
    want = (df.withColumn("_p", F.lag("v").over(w))
            .withColumn("b", F.sum(breaks(F.col("_p"), F.col("v")).cast("long"))
                        .over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_p"))
    got = SQ.running_break_count(df, ["k"], "pos", "v", breaks, "b", chunk_size=4)
    assert sorted(got.collect()) == sorted(want.collect())
