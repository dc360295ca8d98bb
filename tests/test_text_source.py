"""Reading log objects as text: names, line numbers across blocks, CR endings."""

from __future__ import annotations

import os

import pytest

from logwatch.sources.text_logs import read_log_parts, read_log_text, write_log_parts


def _write(root, rel, lines, newline=b"\n"):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        for line in lines:
            f.write(line.encode("utf-8") + newline)
    return path


def test_lines_names_and_numbers(spark, tmp_path):
    root = str(tmp_path / "bucket-root")
    # Made-up objects: a CRLF file, a name with a space and a plus, an empty line.
    a = [f"08:00:{i % 60:02d}.000 [main] INFO  app.A - line {i}" for i in range(3000)]
    b = ["first", "", "third with é and 中"]
    _write(root, "logs/web/dt=2026-03-01/node-001/a.log", a, b"\r\n")
    _write(root, "logs/web/dt=2026-03-01/node-002/b c+d (1).log", b)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = read_log_text(spark, root, "s3://")
        rows = {(r["source_file"], r["line_no"]): r["value"] for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    a_uri = "s3://logs/web/dt=2026-03-01/node-001/a.log"
    b_uri = "s3://logs/web/dt=2026-03-01/node-002/b c+d (1).log"
    assert len(rows) == 3003
    assert all(rows[(a_uri, i + 1)] == a[i] + "\r" for i in range(3000))
    assert [rows[(b_uri, i)] for i in (1, 2, 3)] == b


@pytest.fixture
def many_lines(tmp_path):
    lines = [f"line {i} " + "x" * (i % 50) for i in range(60_000)]
    _write(str(tmp_path / "bucket"), "logs/a.log", lines)
    return lines


def test_lines_stay_right_when_files_split_differently(spark, tmp_path, many_lines):
    """More cores cut a file into more blocks; that may happen between two scans of one job."""
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", "2")
        df = read_log_text(spark, str(tmp_path / "bucket"), "s3://")
        spark.conf.set("spark.sql.files.minPartitionNum", "9")
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(rows) == len(many_lines)
    assert {r["line_no"]: r["value"] for r in rows} == dict(enumerate(many_lines, 1))


def test_objects_written_in_parts_read_back_in_order(spark, tmp_path, many_lines):
    names = ["s3://logs/web/dt=2026-03-01/b c+d (1)%.log", "s3://logs/é.log"]
    rows = [(names[i % 7 == 0], i + 1, line) for i, line in enumerate(many_lines)] + [(names[0], 10**6, "end\r"), (names[0], 10**6 + 1, "")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that small objects are split too
    write_log_parts(spark.createDataFrame(rows, "source_file string, line_no long, value string"), str(tmp_path / "parts"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    got = {}
    for r in read_log_parts(spark, str(tmp_path / "parts")).collect():
        got[r["source_file"], r["line_no"]] = r["value"]
    want = {(name, n): row[2] for name in names for n, row in enumerate(sorted(r for r in rows if r[0] == name), 1)}
    assert got == want
    assert len(list((tmp_path / "parts").glob("*/part-*"))) > 2
