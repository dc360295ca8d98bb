"""What lies behind alerts: the few values that explain a spike, and the usual course of a failure."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwatch.functions import lines as LF
from logwatch.operators import lines as OL
from logwatch.plans.duckdb_sql import with_lines
from logwatch.sources import tables

DIMENSIONS = ["app", "host", "logger", "thread"]
MINUTE = ["log_date", "clock_minute"]
WINDOW_MS = 60_000


def joined(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """`left` joined with `right` on `keys`, where a null equals a null."""
    right = right.select(*(F.col(c).alias(f"_{c}") if c in keys else c for c in right.columns))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    return left.join(right, same, how).drop(*(f"_{k}" for k in keys))


def cover(cells: pd.DataFrame, uncovered_share: float) -> list[tuple]:
    """`(*values, n)` of each cause, best first, for one spike's `cells` (values and their `n` lines).

    A null in a cell can't be named.  Each step takes the cause whose newly
    covered lines times named values are most.
    """
    total, causes = cells["n"].sum(), []
    choices = [list(c) for k in range(1, len(DIMENSIONS) + 1) for c in combinations(DIMENSIONS, k)]
    while cells["n"].sum() > uncovered_share * total:
        best = None
        for named in choices:
            sums = cells.groupby(named, sort=False)["n"].sum()  # leaves out cells with a null among `named`
            if sums.empty:
                continue
            most = int(sums.max())
            for key in sums.index[sums == most]:
                values = dict(zip(named, key if isinstance(key, tuple) else (key,), strict=True))
                least = tuple((d in values, values.get(d, "")) for d in DIMENSIONS)  # unnamed ones first
                rank = (-most * len(named), -most, least)
                if best is None or rank < best[0]:
                    best = rank, values, most
        _, values, n = best
        causes.append((*map(values.get, DIMENSIONS), n))
        cells = cells[~(cells[list(values)] == pd.Series(values)).all(axis=1)]
    return causes


def spike_causes(alerts: DataFrame, factor: float = 5.0, uncovered_share: float = 0.2) -> DataFrame:
    """The causes of each minute with over `factor` times the median number of alerts.

    `alerts` has the minute, `DIMENSIONS` and `n` lines, in any number of rows.
    While over `uncovered_share` of a spike is unexplained, one of its L loggers
    holds at least an L-th of the rest.  A value with too few lines to beat that
    even if all dimensions are named can never be part of a cause.  Such rare
    values are merged before a spike is searched, so what one task gets is
    bounded by the number of loggers, not by that of lines, hosts or threads.
    """
    OL.work_root(alerts.sparkSession)
    cells = alerts.groupBy(*MINUTE, *DIMENSIONS).agg(F.sum("n").alias("n")).checkpoint()
    minutes = cells.groupBy(*MINUTE).agg(F.sum("n").alias("total"), F.count_distinct("logger").alias("loggers"))
    usual = minutes.agg(F.median("total").alias("usual"))  # one row
    spikes = minutes.join(F.broadcast(usual), F.col("total") > factor * F.col("usual")).drop("usual")
    least = uncovered_share * F.col("total") / (len(DIMENSIONS) * F.col("loggers"))
    cells = joined(cells, spikes.select(*MINUTE, least.alias("least")), MINUTE).checkpoint()
    values = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS)))
    common = (cells.select(*MINUTE, "n", "least", values.alias("v")).where("v.value IS NOT NULL")
              .groupBy(*MINUTE, "v").agg(F.sum("n").alias("n"), F.first("least").alias("least"))
              .where("n >= least").groupBy(*MINUTE)
              .agg(*(F.collect_set(F.when(F.col("v.dimension") == d, F.col("v.value"))).alias(f"common_{d}")
                     for d in DIMENSIONS)))
    merged = (joined(cells, common, MINUTE)
              .select(*MINUTE, *(F.when(F.array_contains(f"common_{d}", F.col(d)), F.col(d)).alias(d) for d in DIMENSIONS), "n")
              .groupBy(*MINUTE, *DIMENSIONS).agg(F.sum("n").alias("n")))

    def explain(rows: pd.DataFrame) -> pd.DataFrame:
        date, minute = rows["log_date"].iloc[0], rows["clock_minute"].iloc[0]
        return pd.DataFrame([(date, minute, rank, *cause) for rank, cause in enumerate(cover(rows, uncovered_share), 1)],
                            columns=[*MINUTE, "rank", *DIMENSIONS, "n"])

    return merged.groupBy(*MINUTE).applyInPandas(
        explain, "log_date date, clock_minute string, rank int, app string, host string, logger string, thread string, n long")


def explain_alert_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The apps, hosts, loggers and threads that account for each minute with unusually many alerts."""
    lines = OL.well_formed_lines(
        tables.log_lines(spark, base_dir),
        ["log_date", LF.clock_minute(F.col("clock")).alias("clock_minute"), *DIMENSIONS], levels=LF.ALERT_LEVELS)
    return spike_causes(lines.withColumn("n", F.lit(1)))


def error_episodes(raw: DataFrame, least: int = 5, least_share: float = 0.05) -> DataFrame:
    """Ordered pairs and triples of message templates that often precede an app's errors of one template.

    Time is cut into buckets as long as the look-back, so an error needs its
    own bucket and the one before.  Only lines near an error are moved, and
    they are joined as one row per template, not line by line.  A template
    that rarely precedes an error can't be part of a frequent episode, so
    episodes are put together from the frequent ones only.
    """
    place = ["source_file", "thread"]
    ms = LF.clock_millis(F.col("clock"))
    rows = OL.well_formed_rows(raw).select(
        "app", *place, "line_no", ms.alias("ms"), F.floor(ms / WINDOW_MS).alias("bucket"),
        F.regexp_replace("message", "[0-9]+", "#").alias("template"), (F.col("level") == "ERROR").alias("error"))
    errors = (rows.where("error").drop("error").distinct().groupBy("app", *place, "bucket", "ms", "template")
              .agg(F.count(F.lit(1)).alias("n")).withColumnRenamed("template", "error_template").checkpoint())
    totals = errors.groupBy("app", "error_template").agg(F.sum("n").alias("total")).where(F.col("total") >= least)
    wanted = errors.withColumn("bucket", F.explode(F.array("bucket", F.col("bucket") - 1)))
    near = rows.join(wanted.select(*place, "bucket").distinct(), [*place, "bucket"], "left_semi")
    times = near.groupBy(*place, "bucket", "template").agg(F.collect_set("ms").alias("times"))

    error = ["app", *place, "ms", "error_template", "n"]
    before = F.filter("times", lambda t: (t < F.col("ms")) & (t >= F.col("ms") - WINDOW_MS))
    seen = (wanted.join(times, [*place, "bucket"]).select(*error, "template", before.alias("times"))
            .where(F.size("times") > 0).groupBy(*error, "template")
            .agg(F.flatten(F.collect_list("times")).alias("times")).checkpoint())
    kind = ["app", "error_template"]
    often = (F.col("found") >= least) & (F.col("found") >= least_share * F.col("total"))

    def frequent(found: DataFrame, what: str) -> DataFrame:
        counts = found.groupBy(*kind, what).agg(F.sum("n").alias("found"))
        return joined(counts, totals, kind).where(often)

    course = (joined(seen, frequent(seen, "template").select(*kind, "template"), [*kind, "template"], "left_semi")
              .groupBy(*error).agg(F.collect_list(F.struct(
                  "template", "times", F.array_min("times").alias("first"), F.array_max("times").alias("last"))).alias("s")))

    def follows(a: Column, b: Column) -> Column:
        return (a["first"] < b["last"]) & (a["template"] != b["template"])

    def between(a: Column, c: Column):
        return lambda b: ((b["template"] != a["template"]) & (b["template"] != c["template"])
                          & F.exists(b["times"], lambda t: (a["first"] < t) & (t < c["last"])))

    def from_to(a: Column, c: Column) -> Column:
        """The episodes that begin with `a` and end with `c`."""
        middle = F.transform(F.filter("s", between(a, c)), lambda b: F.array(a["template"], b["template"], c["template"]))
        return F.concat(F.array(F.array(a["template"], c["template"])), middle)

    episodes = F.flatten(F.transform("s", lambda a: F.flatten(
        F.transform(F.filter("s", lambda c: follows(a, c)), lambda c: from_to(a, c)))))
    found = frequent(course.select(*kind, "n", F.explode(episodes).alias("episode")), "episode")
    return found.select(*kind, "episode", F.col("found").alias("n"), (F.col("found") / F.col("total")).alias("share"))


def failure_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a thread typically logs, in order, in the minute before each kind of error."""
    return error_episodes(tables.log_lines(spark, base_dir))


FAILURE_EPISODES_SQL = with_lines("""
, l AS (SELECT app, source_file, thread, line_no, level, epoch_ms(CAST(clock AS TIME)) AS ms,
               regexp_replace(message, '[0-9]+', '#', 'g') AS template FROM wf),
e AS (SELECT app, source_file, line_no, thread, ms, template AS error_template FROM l WHERE level = 'ERROR'),
p AS (SELECT DISTINCT e.app, e.source_file, e.line_no, error_template, l.ms, l.template
      FROM e JOIN l ON l.source_file = e.source_file AND l.thread = e.thread AND l.ms < e.ms AND l.ms >= e.ms - 60000),
ab AS (SELECT DISTINCT a.app, a.source_file, a.line_no, a.error_template, a.template AS a, b.template AS b, b.ms
       FROM p a JOIN p b ON a.source_file = b.source_file AND a.line_no = b.line_no AND a.ms < b.ms AND a.template <> b.template),
found AS (
  SELECT DISTINCT app, source_file, line_no, error_template, [a, b] AS episode FROM ab
  UNION ALL
  SELECT DISTINCT ab.app, ab.source_file, ab.line_no, ab.error_template, [a, b, c.template]
  FROM ab JOIN p c ON ab.source_file = c.source_file AND ab.line_no = c.line_no AND ab.ms < c.ms AND c.template NOT IN (a, b)),
t AS (SELECT app, error_template, count(*) AS total FROM e GROUP BY 1, 2)
SELECT found.app, found.error_template, episode, count(*) AS n, count(*) / total AS share
FROM found JOIN t ON found.app IS NOT DISTINCT FROM t.app AND found.error_template = t.error_template
GROUP BY 1, 2, 3, total HAVING count(*) >= 5 AND 20 * count(*) >= total
""")
