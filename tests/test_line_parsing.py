"""Line parsing on hand-made edge cases and against the full pattern on real lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from logwatch.functions import lines as LF
from logwatch.operators import lines as OL
from logwatch.sources import tables

# Made-up log lines covering each way a line can be malformed.
EDGE_LINES = [
    ("08:00:00.100 [main] WARN  app.Db$ - a - b <i>&", "WARN", None),
    ("08:00:00.200 [main] ERROR app.Db$ - WARN ignored", "ERROR", None),
    ("08:00:00.300 [main] WARNING app.Db$ - long level", None, "malformed"),
    ("08:00:00.400 [pool 1] WARN  app.Db$ - spaced thread", "WARN", None),
    ("08:00:00.500 [main] warn  app.Db$ - lower case", None, "malformed"),
    ("08:00:00.600  [main] WARN  app.Db$ - two spaces", None, "malformed"),
    ("25:00:00.000 [main] WARN  app.Db$ - bad hour", None, "bad_time"),
    ("08:61:00.000 [main] INFO  app.Db$ - bad minute", None, "bad_time"),
    ("08:00:00.700 [main] OK app.Db$ - short level", None, "malformed"),
    ("8:00 [main] WARN  app.Db$ - short time", None, "malformed"),
    ("", None, "empty"),
    ("\r", None, "empty"),
    ("\tat app.Db.run(Db)", None, "malformed"),
    ("Caused by: java.io.IOException", None, "malformed"),
    ("08:00:01.000 [main] INFO  app.Db$ - crlf line\r", "INFO", None),
    ("08:00:01.000 [w] DEBUG a.b -  keeps  spaces  ", "DEBUG", None),
    ("08:00:02.000 [] TRACE x - ", "TRACE", None),
    ("08:00:03.000 [t] INFO  x -y", None, "malformed"),
    ("08:00:04.000 [t] INFO  x - é中\U0001F600", "INFO", None),
]


def test_edge_lines(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in EDGE_LINES], "value string")
    cols = LF.parse_columns(F.col("value"))
    got = df.select("value", cols["level"].alias("level"),
                    cols["reject_reason"].alias("reason")).collect()
    assert [(r["value"], r["level"], r["reason"]) for r in got] == EDGE_LINES


def test_fields_of_edge_lines(spark):
    df = spark.createDataFrame([("08:00:00.400 [pool 1] WARN  app.Db$ - a - b <i>&\r",),
                                ("08:00:01.000 [w] DEBUG a.b -  keeps  spaces  ",)],
                               "value string")
    cols = LF.parse_columns(F.col("value"))
    rows = df.select(*[cols[c].alias(c) for c in ("clock", "thread", "level", "logger",
                                                  "message")]).collect()
    assert tuple(rows[0]) == ("08:00:00.400", "pool 1", "WARN", "app.Db$", "a - b <i>&")
    assert tuple(rows[1]) == ("08:00:01.000", "w", "DEBUG", "a.b", " keeps  spaces  ")


def test_positional_cut_equals_pattern_groups(spark):
    """The position-based field cut equals the pattern's capture groups on real lines."""
    raw = tables.log_lines(spark, data_dir("odd"))
    parsed = OL.with_parsed(raw).where("well_formed")
    body = LF.strip_cr(F.col("value"))
    diffs = parsed.where(
        (F.col("clock") != F.regexp_extract(body, LF.JAVA_LINE_PATTERN, 1))
        | (F.col("thread") != F.regexp_extract(body, LF.JAVA_LINE_PATTERN, 2))
        | (F.col("level") != F.regexp_extract(body, LF.JAVA_LINE_PATTERN, 3))
        | (F.col("logger") != F.regexp_extract(body, LF.JAVA_LINE_PATTERN, 4))
        | (F.col("message") != F.regexp_extract(body, LF.JAVA_LINE_PATTERN, 5)))
    assert parsed.count() > 0
    assert diffs.count() == 0


def test_positional_tokens(spark):
    # Made-up lines read the whitespace-split way.
    df = spark.createDataFrame([("19:03:22.100 [main] WARN  x - y",), ("a b",),
                                ("19:03:22.100  [main] WARN",), ("19:03:22.1 [m] WARNING z   \r",)],
                               "value string")
    t = LF.positional_tokens(F.col("value"))
    rows = df.select(t["n_tokens"], t["tok0"], t["tok2"]).collect()
    assert [tuple(r) for r in rows] == [(7, "19:03:22.100", "WARN"), (2, "a", None),
                                        (4, "19:03:22.100", "[main]"),
                                        (4, "19:03:22.1", "WARNING")]


def test_accepted_plus_quarantined_equals_input(spark):
    from logwatch.plans import line_quality as LQ
    raw = tables.log_lines(spark, data_dir("odd"))
    classified = LQ.classified_lines(raw)
    total = OL.distinct_lines(OL.latest_lines(raw).select("source_file", "line_no")).count()
    ok = classified.where("well_formed").count()
    bad = classified.where("reject_reason IS NOT NULL").count()
    assert ok + bad == total


def _full_pattern_flags(df):
    body = LF.strip_cr(F.col("value"))
    cols = LF.parse_columns(F.col("value"))
    in_range = ((body.substr(1, 2).cast("int") <= 23) & (body.substr(4, 2).cast("int") <= 59)
                & (body.substr(7, 2).cast("int") <= 59))
    return df.select("value", cols["well_formed"].alias("fast"),
                     (body.rlike(LF.JAVA_LINE_PATTERN) & in_range).alias("full"))


def test_position_checks_decide_like_the_full_pattern_on_stored_lines(spark):
    for name in ("odd", "sf0.01"):
        flags = _full_pattern_flags(tables.log_lines(spark, data_dir(name)))
        assert flags.where(~F.col("fast").eqNullSafe(F.col("full"))).count() == 0


def test_position_checks_decide_like_the_full_pattern_on_mutations(spark):
    import random
    rng = random.Random(11)
    # Made-up valid lines, then random edits that land near the pattern's edges.
    seeds = ["08:00:00.100 [main] WARN  app.Db$ - a - b",
             "23:59:59.999 [pool 1] ERROR x.y - ",
             "00:00:00.000 [] TRACE z -  two  spaces ",
             "12:34:56.789 [w-1] INFO  a.b.C - msg]with] brackets"]
    pieces = ["\t", " ", "]", "[", "-", " - ", "\r", " ", "\u0085", "WARN", "x", "9", ":",
              ".", "", "INFO ", "  "]
    lines = []
    for _ in range(4000):
        s = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            i = rng.randrange(len(s) + 1)
            j = min(len(s), i + rng.randint(0, 2))
            s = s[:i] + rng.choice(pieces) + s[j:]
        lines.append((s,))
    flags = _full_pattern_flags(spark.createDataFrame(lines, "value string"))
    wrong = flags.where(~F.col("fast").eqNullSafe(F.col("full"))).collect()
    assert wrong == []
    assert 0 < flags.where("full").count() < len(lines)
