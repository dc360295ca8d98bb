"""The alerting pipeline's individual steps as jobs over the stored tables.

The step-by-step alert pipeline reads a log file, splits each line on spaces, keeps
the clock and level tokens, filters warnings, buckets the clock to the
second, encodes `HH:mm:ssLEVEL` tokens, publishes them keyed by file,
republishes them keyed by severity, counts equal tokens and renders
`token:count` records.  Each step here is that transformation applied to
every stored line or topic record, so the steps can be run, inspected and
checked one at a time; the composed jobs live in `alert_counts` and
`topics`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.functions import lines as LF
from logwatch.operators import lines as OL
from logwatch.plans import topics as TP
from logwatch.sources import tables
from logwatch.sources.topics import FIRST_TOPIC, decoded_value, readable


def _positional(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = tables.log_lines(spark, base_dir)
    t = LF.positional_tokens(F.col("value"))
    return OL.distinct_lines(OL.latest_lines(raw).select(
        "source_file", "line_no", t["n_tokens"].alias("n_tokens"),
        t["tok0"].alias("time"), t["tok2"].alias("level")))


def extract_time_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens 0 and 2 of every line split on single spaces (null when missing)."""
    return _positional(spark, base_dir).select("source_file", "line_no", "time", "level")


def _readable_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines long enough to read: 3+ tokens, an 8-character time and a 4-character level."""
    return _positional(spark, base_dir).where(
        (F.col("n_tokens") >= 3) & (F.length("time") >= 8) & (F.length("level") >= 4))


def _level_filter(levels: Sequence[str]):
    cond = None
    for lvl in levels:
        c = F.col("level").startswith(lvl)
        cond = c if cond is None else (cond | c)
    return cond


def filter_warnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose level token starts with WARN (so WARNING passes, warn does not)."""
    return _readable_tokens(spark, base_dir).where(_level_filter(["WARN"])).select(
        "source_file", "line_no", "time", "level")


def filter_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose level token starts with WARN or ERROR."""
    return _readable_tokens(spark, base_dir).where(_level_filter(LF.ALERT_LEVELS)).select(
        "source_file", "line_no", "time", "level")


def bucket_by_second(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each WARN or ERROR line's clock cut to its second (first eight characters)."""
    return filter_alerts(spark, base_dir).select(
        "source_file", "line_no", F.substring("time", 1, 8).alias("clock_second"), "level")


def encode_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert tokens `HH:mm:ssLEVEL` per line, second and level run together."""
    return bucket_by_second(spark, base_dir).select(
        "source_file", "line_no", F.concat("clock_second", "level").alias("token"))


def count_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal alert tokens counted over all files (seconds of different days merge)."""
    return encode_tokens(spark, base_dir).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def format_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted tokens rendered as `token:count`."""
    return count_tokens(spark, base_dir).select(
        F.concat("token", F.lit(":"), F.col("n").cast("string")).alias("record"))


_POSITIONAL_SQL = r"""
WITH v AS (SELECT source_file, max(file_modified_at) AS file_modified_at FROM log_lines GROUP BY 1),
r AS (SELECT DISTINCT l.source_file, l.line_no, l.value FROM log_lines l JOIN v USING (source_file, file_modified_at)),
t AS (SELECT source_file, line_no,
             string_split(rtrim(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, ' '), ' ') AS tok FROM r),
p AS (SELECT source_file, line_no, len(tok) AS n_tokens, tok[1] AS time, tok[3] AS level FROM t),
ok AS (SELECT * FROM p WHERE n_tokens >= 3 AND length(time) >= 8 AND length(level) >= 4),
al AS (SELECT * FROM ok WHERE starts_with(level, 'WARN') OR starts_with(level, 'ERROR'))"""

EXTRACT_TIME_LEVEL_SQL = _POSITIONAL_SQL + "\nSELECT source_file, line_no, time, level FROM p"
FILTER_WARNINGS_SQL = _POSITIONAL_SQL + (
    "\nSELECT source_file, line_no, time, level FROM ok WHERE starts_with(level, 'WARN')")
FILTER_ALERTS_SQL = _POSITIONAL_SQL + "\nSELECT source_file, line_no, time, level FROM al"
BUCKET_BY_SECOND_SQL = _POSITIONAL_SQL + (
    "\nSELECT source_file, line_no, left(time, 8) AS clock_second, level FROM al")
ENCODE_TOKENS_SQL = _POSITIONAL_SQL + (
    "\nSELECT source_file, line_no, left(time, 8) || level AS token FROM al")
COUNT_TOKENS_SQL = _POSITIONAL_SQL + (
    "\nSELECT left(time, 8) || level AS token, count(*) AS n FROM al GROUP BY 1")
FORMAT_COUNTS_SQL = _POSITIONAL_SQL + (
    "\nSELECT left(time, 8) || level || ':' || CAST(count(*) AS VARCHAR) AS record FROM al GROUP BY left(time, 8) || level")


def read_topic(spark: SparkSession, base_dir: str, topic: str = FIRST_TOPIC) -> DataFrame:
    """All records of one topic with the topic reader's schema."""
    from logwatch.config import table_path
    from logwatch.sources.topics import read_topic as reader
    return reader(spark, topic, table_path(base_dir, "topic_records"))


READ_TOPIC_SQL = "SELECT * FROM topic_records WHERE topic = 'logMessages'"


def decode_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic keys and values decoded from UTF-8 (null when null or not valid UTF-8)."""
    recs = tables.topic_records(spark, base_dir)
    return recs.select("topic", "partition", "offset", decoded_value("key").alias("key"),
                       decoded_value("value").alias("value"))


DECODE_RECORDS_SQL = """
SELECT topic, "partition", "offset", try(decode(key)) AS key, try(decode(value)) AS value FROM topic_records
"""


def classify_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each readable first-topic value labelled WARN if it contains WARN, else ERROR."""
    recs = readable(tables.topic_records(spark, base_dir).where(F.col("topic") == FIRST_TOPIC))
    return recs.select("partition", "offset", F.col("text").alias("value"),
                       TP.severity_of(F.col("text")).alias("severity"))


CLASSIFY_SEVERITY_SQL = """
SELECT "partition", "offset", v AS value, CASE WHEN contains(v, 'WARN') THEN 'WARN' ELSE 'ERROR' END AS severity
FROM (SELECT "partition", "offset", try(decode(value)) AS v FROM topic_records WHERE topic = 'logMessages')
WHERE v IS NOT NULL
"""


def group_by_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-topic values grouped by severity label, duplicates counted, not collected."""
    return classify_severity(spark, base_dir).groupBy("severity", "value").agg(
        F.count(F.lit(1)).alias("n"))


GROUP_BY_SEVERITY_SQL = """
SELECT CASE WHEN contains(v, 'WARN') THEN 'WARN' ELSE 'ERROR' END AS severity, v AS value, count(*) AS n
FROM (SELECT try(decode(value)) AS v FROM topic_records WHERE topic = 'logMessages')
WHERE v IS NOT NULL GROUP BY 1, 2
"""
