"""Running values along a file's lines, without one task per file.

A window partitioned by file alone puts a whole file into one task, and one
file may hold a large share of all lines.  These helpers run a parallel
prefix scan instead:

1. cut each file's line numbers into chunks of `chunk_size` lines;
2. run the window inside each (file, chunk), so no window partition exceeds
   one chunk;
3. summarise each chunk to one row (its max, sum or last value), carry those
   summaries forward over the much smaller chunk table, and join the carry
   back on (file, chunk).

The input is checkpointed to the shared work folder first: both branches
read that one computed copy (the input is usually a narrow projection, no
line text), and the lineage of long jobs stays short.

The chunk table has one row per chunk, so even a file of billions of lines
gives a window of only thousands of rows in step 3.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logwatch.config import work_root

DEFAULT_CHUNK = 1 << 20


def _chunked(df: DataFrame, order: str, chunk_size: int) -> DataFrame:
    work_root(df.sparkSession)
    df = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_size))).checkpoint()
    return df


def running_max_before(df: DataFrame, keys: Sequence[str], order: str, value: Column | str,
                       out: str, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add `out`: the greatest `value` among earlier rows of the same key (null if none)."""
    keys = list(keys)
    v = F.col(value) if isinstance(value, str) else value
    df = _chunked(df.withColumn("_v", v), order, chunk_size)
    inner = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    df = df.withColumn("_within", F.max("_v").over(inner))
    chunks = df.groupBy(*keys, "_chunk").agg(F.max(F.greatest("_within", "_v")).alias("_cmax"))
    outer = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select(*keys, "_chunk", F.max("_cmax").over(outer).alias("_carry"))
    joined = df.join(carry, [*keys, "_chunk"], "left")
    return joined.withColumn(out, F.greatest("_within", "_carry")).drop(
        "_v", "_chunk", "_within", "_carry")


def previous_value(df: DataFrame, keys: Sequence[str], order: str, value: Column | str,
                   out: str, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add `out`: `value` of the previous row of the same key in `order` (null if first)."""
    keys = list(keys)
    v = F.col(value) if isinstance(value, str) else value
    df = _chunked(df.withColumn("_v", v), order, chunk_size)
    inner = Window.partitionBy(*keys, "_chunk").orderBy(order)
    df = df.withColumn("_within", F.lag("_v").over(inner)).withColumn(
        "_first", F.row_number().over(inner) == 1)
    last = F.max_by(F.struct("_v", "_within"), F.col(order))
    chunks = df.groupBy(*keys, "_chunk").agg(last["_v"].alias("_clast"))
    outer = Window.partitionBy(*keys).orderBy("_chunk")
    carry = chunks.select(*keys, "_chunk", F.lag("_clast").over(outer).alias("_carry"))
    joined = df.join(carry, [*keys, "_chunk"], "left")
    return joined.withColumn(out, F.when(F.col("_first"), F.col("_carry"))
                             .otherwise(F.col("_within"))).drop(
        "_v", "_chunk", "_within", "_carry", "_first")


def running_break_count(df: DataFrame, keys: Sequence[str], order: str, value: Column | str,
                        breaks, out: str, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add `out`: how many breaks occur at or before each row of its key.

    `breaks(previous, current)` says whether a row breaks from the row before
    it (`previous` is null for a key's first row).  One chunked pass does
    what a previous-value scan followed by a running sum would: inside a
    chunk the previous value is a lag; per chunk, its first and last value
    and its inner break count are carried forward over the chunk table, so
    the first row of each chunk knows the row before it.
    """
    keys = list(keys)
    v = F.col(value) if isinstance(value, str) else value
    df = _chunked(df.withColumn("_v", v), order, chunk_size)
    inner = Window.partitionBy(*keys, "_chunk").orderBy(order)
    df = (df.withColumn("_prev", F.lag("_v").over(inner))
          .withColumn("_first", F.row_number().over(inner) == 1))
    inner_break = F.when(~F.col("_first"), breaks(F.col("_prev"), F.col("_v")).cast("long"))
    chunks = df.groupBy(*keys, "_chunk").agg(
        F.min_by("_v", F.col(order)).alias("_cfirst"), F.max_by("_v", F.col(order)).alias("_clast"),
        F.coalesce(F.sum(inner_break), F.lit(0)).alias("_cinner"))
    over_chunks = Window.partitionBy(*keys).orderBy("_chunk")
    first_break = F.coalesce(breaks(F.lag("_clast").over(over_chunks), F.col("_cfirst"))
                             .cast("long"), F.lit(0))
    chunks = chunks.withColumn("_cbreak", first_break).withColumn(
        "_ctotal", F.col("_cinner") + F.col("_cbreak"))
    before = F.coalesce(F.sum("_ctotal").over(
        over_chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    carry = chunks.select(*keys, "_chunk", "_cbreak", before.alias("_before"))
    joined = df.join(carry, [*keys, "_chunk"], "left").withColumn(
        "_b", F.when(F.col("_first"), F.col("_cbreak"))
        .otherwise(F.coalesce(breaks(F.col("_prev"), F.col("_v")).cast("long"), F.lit(0))))
    running = F.sum("_b").over(inner.rowsBetween(Window.unboundedPreceding, 0))
    return joined.withColumn(out, F.col("_before") + running).drop(
        "_v", "_chunk", "_prev", "_first", "_cbreak", "_before", "_b")
