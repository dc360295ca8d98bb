"""Remove passages of lines that already occurred elsewhere in the corpus.

Every three consecutive lines of a document form a window.  A window's hash
is looked up over the whole corpus; its first place is kept and every later
place is removed, with the covered lines of overlapping windows merged.  The
earliest place of any line text always survives.

The plan uses built-in functions only.  Hashes are counted with a map-side
combined aggregate, and only windows that really repeat are joined back, so a
passage in a third of all documents is one row on one side of that join and
adaptive execution can split the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.llm.arrow import read_table

WINDOW_LINES = 3


def _hash_pair(lines: Column) -> Column:
    """128 bits for a window, so that a large corpus has no chance matches."""
    return F.struct(F.xxhash64(lines).alias("h1"), F.xxhash64(F.lit("second"), lines).alias("h2"))


def _windows(docs: DataFrame, size: int) -> DataFrame:
    """`key, at, numbers, h`: each window of `size` lines that hold any text."""
    lines = F.filter(F.transform(F.split("text", "\n", -1), lambda x, i: F.struct(
        i.alias("number"), F.trim(F.translate(x, "\t\r", "  ")).alias("line"))),
        lambda x: x["line"] != "")
    listed = docs.select("key", lines.alias("lines"))
    starts = F.when(F.size("lines") >= size, F.sequence(F.lit(1), F.size("lines") - (size - 1)))
    cut = F.transform(starts, lambda i: F.struct(
        F.slice("lines", i, size)["number"].alias("numbers"),
        _hash_pair(F.slice("lines", i, size)["line"]).alias("h")))
    return (listed.select("key", F.explode(cut).alias("w"))
            .select("key", F.col("w.numbers")[0].alias("at"), "w.numbers", "w.h.h1", "w.h.h2"))


def _between(lines: Column, gone: Column) -> Column:
    """`lines` without the 0-based positions in the sorted array `gone`, in one pass."""
    def gap(i: Column) -> Column:
        before = F.coalesce(F.get(gone, i - 1), F.lit(-1))
        after = F.coalesce(F.get(gone, i), F.size(lines))
        return F.slice(lines, before + 2, after - before - 1)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), gap))


def remove_repeated_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """`docs` with the same columns and rows, its `text` without repeated passages.

    Places are ordered by `doc_id`, then text hash, then line.  Lines are
    compared without outer white space; lines of white space only belong to
    no window and stay.  Documents with
    fewer than `window_lines` lines of text, null and empty texts are
    unchanged.  A document whose lines all repeat keeps an empty text.
    Repeated rows (same `doc_id` and text) count as one document and get the
    same text.  A column `n_chars`, if there is one, is brought up to date.
    """
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("hash"))
    windows = _windows(docs.select(key.alias("key"), "text"), window_lines)
    repeated = (windows.groupBy("h1", "h2")
                .agg(F.min(F.struct("key", "at")).alias("first"),
                     F.max(F.struct("key", "at")).alias("last"))
                .where(F.col("first") != F.col("last")).select("h1", "h2", "first"))
    covered = (windows.join(repeated, ["h1", "h2"])
               .where(F.struct("key", "at") > F.col("first"))
               .select("key", F.explode("numbers").alias("number"))
               .groupBy("key").agg(F.array_sort(F.collect_set("number")).alias("gone")))
    covered = covered.select(F.col("key.doc_id").alias("id"), F.col("key.hash").alias("hash"), "gone")
    row = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    joined = row.join(covered, row["row.doc_id"].eqNullSafe(covered["id"])
                      & (row["text_hash"] == covered["hash"]), "left")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(
        F.array_join(_between(F.split("row.text", "\n", -1), F.col("gone")), "\n"))
    joined = joined.select("row", text.alias("new_text"))
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return joined.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its text after line de-duplication."""
    return remove_repeated_lines(read_table(spark, base_dir, "documents"))
