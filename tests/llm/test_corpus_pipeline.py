"""Each stage of the corpus pipeline on small made-up documents, with nulls, repeated ids and empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline as P

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
GOOD = ("The committee met on {0} to hear what the engineers had found under the old bridge, and after a long debate its "
        "members agreed that the {1} pillar should be rebuilt before winter. Nobody objected, so work began at once. "
        "{2} kept bees behind the house; each summer we sold honey at the {0} market and walked home while swallows dived.")
ITEM = "Which river flows past the seven mills of Aldermoor before it meets the northern canal at the old stone lock?"


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def docs(spark, *rows):
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in rows], DOCS)


def kept(frame) -> list[tuple]:
    return sorted(((r["doc_id"], r["text"]) for r in frame.collect()), key=str)


A, B = GOOD.format("Tuesday", "northern", "My grandmother"), GOOD.format("Friday", "crooked", "An old friend") + " So they say."


def test_quality_rules_reject_junk_only(spark, base):
    rows = [(1, A), (2, "&&& $$$ ### " * 40), (3, None), (4, "too short"), (None, B), (1, A)]
    got = kept(P.quality_rules(spark, docs(spark, *rows), base))
    assert got == sorted([(1, A), (1, A), (None, B)], key=str)


def test_line_dedup_leaves_no_empty_documents(spark, base):
    passage = "first line\nsecond line\nthird line"
    got = kept(P.line_dedup(spark, docs(spark, (1, passage), (2, passage), (3, f"own\n{passage}\nend"), (4, None), (5, "")), base))
    assert got == [(1, passage), (3, "own\nend")]


def test_near_dedup_drops_copies_and_no_other_document(spark, base):
    rows = [(1, A), (2, A), (3, B), (None, A + " x y z w"), (7, "one of two"), (7, "quite another text with id seven"),
            (None, "no id here"), (None, "nor any id there, but other words")]
    got = kept(P.near_dedup(spark, docs(spark, *rows), base))
    assert {t for _, t in got} >= {t for i, t in rows if t not in (A, A + " x y z w")} | {A}
    assert (2, A) not in got and len(got) == len(set(got))


def test_decontamination_drops_documents_with_items(spark, base):
    rows = [(1, A), (2, f"{A} {ITEM} {B}"), (3, None), (None, B)]
    assert kept(P.decontaminate(spark, docs(spark, *rows), base)) == sorted([(1, A), (3, None), (None, B)], key=str)


def test_packing_places_every_document(spark, base):
    rows = [(1, A), (2, None), (None, B), (1, A)]
    packed = P.pack(spark, docs(spark, *rows), base).collect()
    assert sorted(map(str, (r["doc_id"] for r in packed))) == ["1", "1", "2", "None"]
    assert all(len(r["ids"]) == 4 * r["length"] for r in packed)


@pytest.mark.parametrize("stage", [f for _, f in P.STAGES], ids=[n for n, _ in P.STAGES])
def test_empty_tables(spark, base, stage):
    assert stage(spark, docs(spark).limit(0), base).count() == 0
