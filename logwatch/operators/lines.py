"""The shared front of every line job: latest file version, parse, de-duplicate.

Stored lines hold every version of an object, and a few rows are stored
twice.  Jobs read only each file's latest version and count a repeated row
once.  The plan for that is:

1. aggregate `(source_file, file_modified_at)` to one row per file (a map-side
   partial aggregate makes this shuffle tiny) and derive the file's bucket,
   app, host and date there, once per file instead of once per line;
2. inner-join the lines to that per-file table on both columns.  The
   per-file table is written out and measured first (rows and key bytes); it is broadcast only when that size is below the
   broadcast limit, so the lines are joined where they are read and never
   shuffled.  Above the limit the join is a sort-merge join whose hot-file
   partitions are split by adaptive skew handling;
3. parse, filter and project first, and de-duplicate on `(source_file,
   line_no)` last, so the de-duplicating shuffle carries only the rows and
   columns a job needs.  The key includes the line number, so a huge file is
   spread over all partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwatch.config import work_root
from logwatch.functions import lines as LF
from logwatch.functions import paths as P

FILE_COLUMNS = ("bucket", "object_key", "app", "host", "log_date")


def file_versions(raw: DataFrame) -> DataFrame:
    """One row per stored file: its latest `file_modified_at` and attributes."""
    latest = raw.groupBy("source_file").agg(F.max("file_modified_at").alias("file_modified_at"))
    attrs = P.file_attributes(F.col("source_file"))
    return latest.select("source_file", "file_modified_at",
                         *[c.alias(n) for n, c in attrs.items()])


# Bytes a measured side may hold to be broadcast, unless the session sets
# `logwatch.broadcastLimitBytes` or a larger `spark.sql.autoBroadcastJoinThreshold`.
BROADCAST_LIMIT = 64 << 20
BROADCAST_LIMIT_CONF = "logwatch.broadcastLimitBytes"
# Bytes per per-file row besides the path: timestamp, date, app, host, bucket.
FILE_ROW_OVERHEAD = 96


def broadcast_limit(spark) -> int:
    own = spark.conf.get(BROADCAST_LIMIT_CONF, None)
    if own:
        return int(own)
    conf = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    try:
        configured = int(conf.rstrip("bB"))
    except ValueError:
        configured = 0
    if configured < 0:  # the session broadcasts nothing
        return -1
    return max(configured, BROADCAST_LIMIT)


def sized_side(df: DataFrame, key_col: str | Column, limit: int | None = None) -> DataFrame:
    """A written copy of `df`, with a broadcast hint when its measured size is below `limit`.

    The size is counted, not estimated: rows times a fixed overhead plus the
    bytes of `key_col`.  The copy is made anew for each job, so files that
    arrived since the last one are seen; the count and the join share it.
    Above the limit it has no hint and joins by shuffle.
    """
    limit = broadcast_limit(df.sparkSession) if limit is None else limit
    work_root(df.sparkSession)
    df = df.checkpoint()
    size = df.agg(F.count(F.lit(1)).alias("rows"),
                  F.coalesce(F.sum(F.length(key_col)), F.lit(0)).alias("chars")).first()
    if size["rows"] * FILE_ROW_OVERHEAD + 4 * size["chars"] > limit:
        return df
    return F.broadcast(df)


def latest_lines(raw: DataFrame) -> DataFrame:
    """Rows of each file's latest version, with the file's attributes.

    Repeated rows are still present; see `distinct_lines`.
    """
    versions = sized_side(file_versions(raw), "source_file")
    return raw.join(versions, ["source_file", "file_modified_at"], "inner")


def with_parsed(df: DataFrame, value: str = "value") -> DataFrame:
    """Add clock, thread, level, logger, message, well_formed and reject_reason."""
    cols = LF.parse_columns(F.col(value))
    return df.select("*", *[c.alias(n) for n, c in cols.items()])


def _each_once(df: DataFrame, columns: Iterable[str | Column]) -> DataFrame:
    """`columns` of `df`, each line once; its identity travels along unless it is among them."""
    columns = list(columns)
    extra = [n for n in ("source_file", "line_no") if n not in [c for c in columns if isinstance(c, str)]]
    picked = df.select(*[F.col(n).alias(f"_id_{n}") for n in extra],
                       *[F.col(c) if isinstance(c, str) else c for c in columns])
    return distinct_lines(picked).drop(*[f"_id_{n}" for n in extra])


def distinct_lines(df: DataFrame) -> DataFrame:
    """Count each stored line once.

    `df` must carry the line's identity (file and line number).  Copies of a
    line are equal in every column, so a plain `distinct` over the projected
    columns is exact; it plans as a hash aggregate with a map-side partial
    step, which drops most copies before the shuffle.
    """
    return df.distinct()


def parsed_latest(raw: DataFrame) -> DataFrame:
    """Latest-version rows, parsed; not yet de-duplicated."""
    return with_parsed(latest_lines(raw))


def well_formed_rows(raw: DataFrame) -> DataFrame:
    """Well-formed rows of the latest versions with their fields, not yet de-duplicated.

    For callers that filter further before `distinct_lines`.
    """
    fields = LF.parse_columns(F.col("value"), guard=False)
    return latest_lines(raw).where(fields["well_formed"]).select(
        "*", *[fields[n].alias(n) for n in ("clock", "thread", "level", "logger", "message")])


def well_formed_lines(raw: DataFrame, columns: Iterable[str | Column],
                      levels: Sequence[str] | None = None,
                      where: Column | None = None) -> DataFrame:
    """Well-formed lines of the latest versions, each once, with `columns`.

    `levels` keeps only those exact levels; `where` is any further filter.
    The filter and projection run before the de-duplicating shuffle.
    """
    df = well_formed_rows(raw)
    if levels is not None:
        df = df.where(F.col("level").isin(list(levels)))
    if where is not None:
        df = df.where(where)
    return _each_once(df, columns)


def all_latest_lines(raw: DataFrame, columns: Iterable[str | Column],
                     where: Column | None = None) -> DataFrame:
    """Lines (well-formed or not) of the latest versions, each once; `where` filters them first."""
    df = parsed_latest(raw)
    return _each_once(df if where is None else df.where(where), columns)


def clock_second_col() -> Column:
    return LF.clock_second(F.col("clock")).alias("clock_second")


def event_time_col() -> Column:
    return LF.event_time(F.col("log_date"), F.col("clock")).alias("event_time")
