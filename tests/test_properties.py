"""Properties: totals add up, partitioning changes nothing, scans match plain windows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from conftest import data_dir
from logwatch.operators import lines as OL
from logwatch.operators import sequences as SQ
from logwatch.plans import alert_counts as AC
from logwatch.sources import tables


def test_counts_sum_to_alert_lines_and_ignore_partitioning(spark):
    raw = tables.log_lines(spark, data_dir("odd"))
    counts = AC.count_per_second(raw)
    total = counts.agg(F.sum("n")).first()[0]
    lines = OL.well_formed_lines(raw, ["source_file", "line_no"], levels=["WARN", "ERROR"]).count()
    assert total == lines
    reshuffled = AC.count_per_second(raw.repartition(5, "value"))
    assert sorted(reshuffled.collect()) == sorted(counts.collect())


rows = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 60),
                          st.one_of(st.none(), st.integers(-9, 9))), min_size=1, max_size=60)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=rows, chunk=st.integers(1, 7))
def test_prefix_scans_match_plain_windows(spark, data, chunk):
    # Made-up keyed sequences; positions are made unique per key.
    seen, uniq = set(), []
    for k, pos, v in data:
        if (k, pos) not in seen:
            seen.add((k, pos))
            uniq.append((k, pos, v))
    df = spark.createDataFrame(uniq, "k string, pos long, v long")
    w = Window.partitionBy("k").orderBy("pos")
    want_max = df.withColumn("m", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    got_max = SQ.running_max_before(df, ["k"], "pos", "v", "m", chunk_size=chunk)
    assert sorted(got_max.collect()) == sorted(want_max.collect())

    def breaks(prev, cur):
        return prev.isNull() | (cur > prev)

    filled = df.withColumn("v", F.coalesce("v", F.lit(0)))
    want_b = (filled.withColumn("_p", F.lag("v").over(w))
              .withColumn("b", F.sum(breaks(F.col("_p"), F.col("v")).cast("long"))
                          .over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_p"))
    got_b = SQ.running_break_count(filled, ["k"], "pos", "v", breaks, "b", chunk_size=chunk)
    assert sorted(got_b.collect()) == sorted(want_b.collect())


def test_results_do_not_depend_on_broadcasting(spark):
    raw = tables.log_lines(spark, data_dir("odd"))
    broadcast = sorted(AC.count_per_second(raw).collect())
    spark.conf.set(OL.BROADCAST_LIMIT_CONF, "0")
    try:
        shuffled = sorted(AC.count_per_second(raw).collect())
    finally:
        spark.conf.unset(OL.BROADCAST_LIMIT_CONF)
    assert shuffled == broadcast
