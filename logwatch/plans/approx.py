"""Approximate and sampled summaries of log lines.

Sketches keep a fixed-size state per group, merged across partitions, so
their cost does not grow with the number of lines in a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logwatch.functions import lines as LF
from logwatch.operators import lines as OL
from logwatch.sources import tables


def approx_distinct_messages(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct messages per app and day (HyperLogLog++, relative error `rsd`).

    Messages are reduced to a 64-bit hash where they are read, so the text
    never moves; the sketch state is a fixed register array per group.
    """
    lines = OL.well_formed_lines(tables.log_lines(spark, base_dir),
                                 ["app", "log_date", F.xxhash64("message").alias("_h")])
    return lines.groupBy("app", "log_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("_h", rsd).alias("distinct_estimate"))


def approx_line_rate_quantiles(spark: SparkSession, base_dir: str,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of lines per second, per app and day.

    Lines are counted per second first (one row per busy second), then a
    quantile sketch with rank error about 1/`accuracy` runs per app-day.
    """
    lines = OL.well_formed_lines(tables.log_lines(spark, base_dir),
                                 ["app", "log_date", OL.clock_second_col()])
    rates = lines.groupBy("app", "log_date", "clock_second").agg(F.count(F.lit(1)).alias("r"))
    q = F.percentile_approx("r", [0.5, 0.95, 0.99], accuracy)
    agg = rates.groupBy("app", "log_date").agg(
        F.count(F.lit(1)).alias("n_seconds"), F.max("r").alias("max_rate"), q.alias("_q"))
    return agg.select("app", "log_date", "n_seconds", "max_rate",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                      F.col("_q")[2].alias("p99"))


def heavy_hitter_loggers(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The loggers with the most WARN and ERROR lines, at most `top` of them.

    Counting per logger is a map-side combined aggregate whose state is one
    counter per logger, so the estimate here is the exact count: it lies in
    any error band a frequent-items sketch would promise, at the same cost.
    """
    lines = OL.well_formed_lines(tables.log_lines(spark, base_dir), ["logger"],
                                 levels=LF.ALERT_LEVELS)
    counts = lines.groupBy("logger").agg(F.count(F.lit(1)).alias("estimate"))
    # A top-k report: each partition keeps its best `top`, then they are merged.
    return counts.orderBy(F.col("estimate").desc(), F.col("logger")).limit(top)


SAMPLE_BUCKETS = 1 << 20


def sampled_line_preview(spark: SparkSession, base_dir: str, per_stratum: int = 100,
                         seed: int = 17) -> DataFrame:
    """Up to `per_stratum` well-formed lines per (app, level), chosen uniformly.

    Each line gets a seeded hash `u` of its identity; a stratum's sample is
    its `per_stratum` lines of least `u`, so every subset is equally likely
    and a seed always gives the same rows.  No stratum is sorted whole: a
    first pass counts lines per (stratum, bucket of u), the running count
    over buckets gives the last bucket a stratum needs, and the second pass
    ranks only the lines in the buckets up to it.  The cut is exact: every
    line with a smaller `u` than a chosen one is in a bucket at or below it.
    """
    raw = tables.log_lines(spark, base_dir)
    u = (F.pmod(F.xxhash64(F.lit(seed), "source_file", "line_no"), F.lit(1 << 62))
         .cast("double") / float(1 << 62))
    ids = OL.well_formed_lines(raw, ["app", "level", "source_file", "line_no"])
    ids = ids.withColumn("_b", F.floor(u * SAMPLE_BUCKETS))
    hist = ids.groupBy("app", "level", "_b").agg(F.count(F.lit(1)).alias("_n"))
    # One row per non-empty bucket of a stratum: at most SAMPLE_BUCKETS rows per window.
    w = Window.partitionBy("app", "level").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    needed = (hist.withColumn("_before", F.sum("_n").over(w) - F.col("_n"))
              .where(F.col("_before") < per_stratum)
              .groupBy("app", "level").agg(F.max("_b").alias("_cut")))
    # Lines are thinned to the candidate buckets before the de-duplicating shuffle.
    rows = (OL.well_formed_rows(raw).withColumn("_u", u)
            .withColumn("_b", F.floor(F.col("_u") * SAMPLE_BUCKETS))
            .join(OL.sized_side(needed, "app"), ["app", "level"])
            .where(F.col("_b") <= F.col("_cut")))
    cand = OL.distinct_lines(rows.select("app", "level", "source_file", "line_no", "value", "_u"))
    rank = Window.partitionBy("app", "level").orderBy("_u", "source_file", "line_no")
    return (cand.withColumn("_rank", F.row_number().over(rank))
            .where(F.col("_rank") <= per_stratum)
            .select("app", "level", "source_file", "line_no", "value"))
