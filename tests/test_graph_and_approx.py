"""Connected components against union-find, and the approximate jobs against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from logwatch.operators import lines as OL
from logwatch.operators.graph import connected_components
from logwatch.plans import approx
from logwatch.sources import tables


def test_components_match_union_find(spark):
    edges = [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("d", 3), ("e", 3), ("f", 4), ("g", 5),
             ("h", 5), ("h", 6), ("i", 6), ("i", 7), ("j", 7)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_group = {}
    for item, grp in edges:
        by_group.setdefault(grp, []).append(item)
    for items in by_group.values():
        for other in items[1:]:
            ra, rb = find(items[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    want = {item: min(i for i, _ in edges if find(i) == find(item)) for item, _ in edges}
    df = spark.createDataFrame(edges, "item string, grp long")
    got = {r["item"]: r["component"] for r in connected_components(df, "item", "grp").collect()}
    assert got == want


def _wf(spark, cols):
    return OL.well_formed_lines(tables.log_lines(spark, data_dir("sf0.01")), cols)


def test_distinct_estimate_within_bound(spark):
    est = approx.approx_distinct_messages(spark, data_dir("sf0.01"))
    exact = _wf(spark, ["app", "log_date", "message"]).groupBy("app", "log_date").agg(
        F.count_distinct("message").alias("exact"), F.count(F.lit(1)).alias("n"))
    j = est.join(exact, ["app", "log_date"], "full").collect()
    assert j
    for r in j:
        assert r["n"] == r["n_lines"]
        assert abs(r["distinct_estimate"] - r["exact"]) <= 0.05 * r["exact"] + 5


def test_rate_quantiles_within_rank_bound(spark):
    q = {(r["app"], r["log_date"]): r for r in
         approx.approx_line_rate_quantiles(spark, data_dir("sf0.01")).collect()}
    rates = (_wf(spark, ["app", "log_date", OL.clock_second_col()])
             .groupBy("app", "log_date", "clock_second").count()
             .groupBy("app", "log_date").agg(F.sort_array(F.collect_list("count")).alias("r"))
             .collect())
    assert rates
    for row in rates:
        r = row["r"]
        got = q[(row["app"], row["log_date"])]
        n = len(r)
        assert got["n_seconds"] == n and got["max_rate"] == r[-1]
        for name, frac in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            ranks = [i + 1 for i, x in enumerate(r) if x == got[name]]
            assert ranks, name
            lo, hi = frac * n - (0.01 * n + 1), frac * n + (0.01 * n + 1)
            assert any(lo <= k <= hi for k in range(min(ranks), max(ranks) + 1)), name


def test_heavy_hitters(spark):
    got = {r["logger"]: r["estimate"] for r in
           approx.heavy_hitter_loggers(spark, data_dir("sf0.01")).collect()}
    exact = {r["logger"]: r["c"] for r in
             _wf(spark, ["logger", "level"]).where("level IN ('WARN', 'ERROR')")
             .groupBy("logger").agg(F.count(F.lit(1)).alias("c")).collect()}
    total = sum(exact.values())
    assert len(got) <= 20
    for logger, c in exact.items():
        if c > total / 20:
            assert logger in got
    for logger, e in got.items():
        assert exact[logger] <= e <= exact[logger] + total / 1000


def test_sampled_preview(spark):
    base = data_dir("sf0.01")
    a = approx.sampled_line_preview(spark, base, per_stratum=20, seed=3)
    b = approx.sampled_line_preview(spark, base, per_stratum=20, seed=3)
    rows = a.collect()
    assert sorted(rows) == sorted(b.collect())
    sizes = {(r["app"], r["level"]): r["count"] for r in
             _wf(spark, ["app", "level"]).groupBy("app", "level").count().collect()}
    per = {}
    for r in rows:
        per[(r["app"], r["level"])] = per.get((r["app"], r["level"]), 0) + 1
    assert per == {k: min(20, v) for k, v in sizes.items()}
    real = _wf(spark, ["app", "level", "source_file", "line_no", "value"])
    assert a.join(real, ["app", "level", "source_file", "line_no", "value"], "left_anti").count() == 0


def test_components_settle_on_a_long_chain(spark):
    # A made-up chain of 400 items, each linked to the next by its own group.
    edges = [(f"n{i:04d}", i) for i in range(400)] + [(f"n{i + 1:04d}", i) for i in range(399)]
    df = spark.createDataFrame(edges, "item string, grp long")
    got = connected_components(df, "item", "grp")
    assert got.select("component").distinct().collect()[0][0] == "n0000"
    assert got.count() == 400
