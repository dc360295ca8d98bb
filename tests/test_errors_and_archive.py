"""Context of errors, warnings before them, and the archive of log objects."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same, data_dir

from logwatch.plans import archive, errors
from logwatch.sinks import tables as store
from logwatch.sources import tables

LINES = "source_file string, line_no long, value string, file_modified_at timestamp"
FILE = "s3://logs/pay/dt=2026-03-01/node-001/a.log"
EARLY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
LATE = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize(("module", "name"), [(errors, "error_thread_context"), (errors, "warnings_before_errors"),
                                              (archive, "archive_log_objects")])
def test_matches_duckdb_statement(spark, module, name, folder):
    base = data_dir(folder)
    assert_same(getattr(module, name)(spark, base), base, getattr(module, name.upper() + "_SQL"))


def test_context_reaches_over_chunks(spark):
    raw = tables.log_lines(spark, data_dir("sf0.001"))
    tiny = errors.thread_context(raw, chunk_lines=3)
    assert_same(tiny, data_dir("sf0.001"), errors.ERROR_THREAD_CONTEXT_SQL)


def test_archive_is_updated_once_and_restores_objects(spark, tmp_path):
    root = str(tmp_path / "archive")
    other = FILE.replace("a.log", "b.log")
    first = [(FILE, 1, "one\r", EARLY), (FILE, 1, "one\r", EARLY), (FILE, 2, "", EARLY), (other, 1, "é ", EARLY)]
    assert archive.archive_objects(spark.createDataFrame(first, LINES), root) == 2
    assert archive.archive_objects(spark.createDataFrame(first, LINES), root) == 0
    newer = spark.createDataFrame([*first, (FILE, 1, "new", LATE)], LINES)
    assert archive.archive_objects(newer, root) == 1
    assert [tuple(r) for r in archive.restore_object(spark, root, FILE).collect()] == [(1, "new")]
    assert [tuple(r) for r in archive.restore_object(spark, root, other).collect()] == [(1, "é ")]


def test_a_stopped_update_loses_nothing(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "archive")
    other = FILE.replace("a.log", "b.log")
    odd = "no-uri.log"  # has neither date nor app
    archive.archive_objects(spark.createDataFrame([(FILE, 1, "one", EARLY), (odd, 1, "odd", EARLY)], LINES), root)
    later = spark.createDataFrame([(FILE, 1, "two", LATE), (other, 1, "other", LATE), (odd, 1, "odder", LATE)], LINES)
    with monkeypatch.context() as m:
        m.setattr(store, "merge_snapshot", lambda *_: 1 / 0)  # the update stops after its lines are written
        with pytest.raises(ZeroDivisionError):
            archive.archive_objects(later, root)

    def restored():  # the source rows are gone by now
        return {n: [r["value"] for r in archive.restore_object(spark, root, n).collect()] for n in (FILE, other, odd)}

    assert restored() == {FILE: ["one"], other: [], odd: ["odd"]}
    assert archive.archive_objects(later, root) == 3
    assert restored() == {FILE: ["two"], other: ["other"], odd: ["odder"]}
    assert archive.archive_objects(later, root) == 0
