"""Mixing sources to target weights, against plain recomputations on small made-up rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from logwatch.llm import source_mix

DOCS = "doc_id long, source string, text string, target string, range int, copies string"


def shared(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Share `total` by weight; sources above their limit are cut down and the rest is shared again."""
    targets, free = {}, set(sizes)
    while free:
        left = total - sum(targets.values())
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > most * sizes[s]}
        if not over:
            return targets | {s: level * weights[s] for s in free}
        targets |= {s: most * sizes[s] for s in over}
        free -= over
    return targets


@pytest.fixture(scope="module")
def corpus(spark):
    # Made up: a hot source, a source of one long text, one without words, and documents without a source.
    rows = [(i, "hot", "word " * (i % 97 + 1), "clash", 1, None) for i in range(600)]
    rows += [(1000 + i, s, f"a\tb\n{'c ' * (i % 13)}", None, None, "x") for i, s in enumerate(["ä", "Z", None, "a"] * 40)]
    rows += [(2000, "long", "very " * 5000, None, 0, None), (2001, "empty", None, None, 0, None),
             (2002, "empty", " \n", None, 0, None), (None, "a", "no id", None, 0, None)]
    rows += [rows[5], rows[5]]
    return spark.createDataFrame(rows, DOCS).withColumn("size", source_mix.word_count(F.col("text")))


def test_sources_come_near_their_targets(corpus):
    weights = source_mix.cyclic_weights(corpus, (3, 1, 2))
    got = {r.source: r.weight for r in weights.collect()}
    assert got == dict(zip(["Z", "a", "empty", "hot", "long", "ä", None], [3, 1, 2, 3, 1, 2, 3], strict=True))
    mixed = source_mix.mix_sources(corpus, weights, share=1.5).toPandas()
    mixed = mixed.astype({"source": object}).where(mixed.notna(), None)
    assert len(mixed) == corpus.count()
    counted = mixed.text.map(lambda t: len(re.findall("[^\x20\x09-\x0D]+", t or "")))
    assert (mixed["size"] == counted).all()
    sizes = {s: int(counted[[x == s for x in mixed.source]].sum()) for s in got}
    want = shared(sizes, got, 1.5 * sum(sizes.values()), 2)
    for source, size in sizes.items():
        rows = mixed[[x == source for x in mixed.source]]
        assert (rows.source_size == size).all()
        assert rows.target.astype(float).tolist() == pytest.approx([want[source]] * len(rows))
        rate = want[source] / size if size else 0
        assert set(rows.copies) <= {int(rate), -int(-rate // 1)}
        assert abs(rows.copies.sum() - rate * len(rows)) < 1 + 1e-3
        assert abs((rows.copies * rows["size"]).sum() - want[source]) <= rows["size"].max() * 1.13


def test_emitted_rows_keep_their_text(corpus):
    weights = source_mix.cyclic_weights(corpus, (1,))
    mixed = source_mix.mix_sources(corpus, weights, share=1.2, seed=7)
    again = source_mix.mix_sources(corpus.repartition(7), weights, share=1.2, seed=7)
    assert sorted(mixed.select("doc_id", "copies").collect(), key=str) == sorted(
        again.select("doc_id", "copies").collect(), key=str)
    out = source_mix.emitted(mixed)
    assert set(out.columns) == {"doc_id", "source", "text", "range", "size"}
    want = {r.doc_id: r.text for r in corpus.collect()}
    got = out.collect()
    assert len(got) == mixed.agg(F.sum("copies")).first()[0]
    assert all(want[r.doc_id] == r.text for r in got)


def test_unweighed_sources_and_empty_tables(spark, corpus):
    only = spark.createDataFrame([("hot", 2.0), ("a", 0.0), ("absent", 1.0)], "source string, weight double")
    taken = source_mix.mix_sources(corpus, only, share=0.5).groupBy("source").agg(F.sum("copies").alias("n"))
    assert {r.source for r in taken.where("n > 0").collect()} == {"hot"}
    none = corpus.limit(0)
    assert source_mix.mix_sources(none, source_mix.cyclic_weights(none, (3, 1))).count() == 0
