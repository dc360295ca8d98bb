"""Phrase search from the word index, on made-up lines."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from logwatch.plans import archive, search

LINES = "source_file string, line_no long, value string, file_modified_at timestamp"
EARLY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
LATE = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
A, B = (f"s3://logs/{app}/dt=2026-03-01/node-001/a.log" for app in ("pay", "web"))


def test_updates_add_and_hide_entries(spark, tmp_path):
    index, store = str(tmp_path / "index"), str(tmp_path / "archive")
    phrases = ["Read timed out", "délai", "a a b", "...", "数据 42"]

    def found(lines: list[tuple]) -> tuple[int, list[tuple]]:
        raw = spark.createDataFrame(lines, LINES)
        archive.archive_objects(raw, store)
        return search.index_lines(raw, index), sorted(map(tuple, search.search(spark, index, store, phrases).collect()))

    first = [(A, 1, "READ-timed, out!\r", EARLY), (A, 1, "READ-timed, out!\r", EARLY), (A, 2, "read timed outside", EARLY),
             (A, 3, "thread timed out; read", EARLY), (A, 4, "DÉLAI dépassé délai", EARLY), (A, 5, "delai", EARLY), (A, 6, "", EARLY),
             (A, 7, "a a a b", EARLY), (A, 8, "a b a", EARLY), (A, 9, "<数据>42", EARLY)]
    hits = [("Read timed out", A, 1, "READ-timed, out!\r"), ("a a b", A, 7, "a a a b"), ("délai", A, 4, "DÉLAI dépassé délai"),
            ("数据 42", A, 9, "<数据>42")]
    assert found(first) == (1, hits)
    assert found(first) == (0, hits)
    assert found([*first, (B, 1, "x read timed out y", LATE), (A, 1, "all is well", LATE), (A, 2, "a a b", LATE)]) == (
        2, [("Read timed out", B, 1, "x read timed out y"), ("a a b", A, 2, "a a b")])
    assert search.find_phrases(spark, str(tmp_path / "none"), phrases).count() == 0


def test_each_task_sorts_the_words_of_a_bounded_share_of_the_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "CHARS_PER_FILE", 200)
    # Made-up lines, each stored twice.
    lines = [(A, i, f"worker {i} read timed out after {i} ms", EARLY) for i in range(60)] * 2
    root = str(tmp_path / "index")
    assert search.index_lines(spark.createDataFrame(lines, LINES), root) == 1
    files = [pq.read_table(f, partitioning=None).to_pylist() for f in (tmp_path / "index" / "entries").rglob("*.parquet")]
    assert sum(map(len, files)) == 60 * 8
    assert max(map(len, files)) < 60 * 8 / 4
    for rows in files:
        order = [(r["word"].encode(), r["line_no"], r["place"]) for r in rows]
        assert order == sorted(order)
    assert search.find_phrases(spark, root, ["timed out after"]).count() == 60
