"""Mix the sources of a corpus to target weights by systematic sampling.

1. The sources share the wanted total by weight.  No source is repeated more
   than `most` times; what it can't give is shared out again among the others.
2. Every document of a source is expected in target / source size copies.
3. These expected copies are summed up along the documents of the source, from
   one random offset on, and a document is emitted once for each integer that
   its step crosses.

Documents are summed up in order of size, so that short and long ones are taken
evenly and a source misses its target by little more than one document.

The running sum needs only a document's rank, since all steps of a source are
equal.  Ranks come from counts: each source is cut into ranges of size and
these into slots, the slots' counts are summed up, and a document is ranked
within its own slot.  So no task ever sees a whole source.  Sums are integers
(parts of 2**24 of a copy) and don't depend on the order of additions.

Everything is a plan of built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwatch.config import work_root
from logwatch.llm.arrow import read_table

# Slots per range of size; a hot source of 10**11 documents still has under 10**6 in each.
SLOTS = 1024
# Parts of a copy, as a power of two.
PARTS = 24
WORD = "[^\x20\x09-\x0D]+"
ADDED = ("source_size", "target", "copies")


def word_count(text: Column) -> Column:
    """How many runs of anything but ASCII white space `text` has; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """`source, weight`: the sources of `docs` by code point, null last, weigh as `cycle` says, over and over."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*(F.lit(float(w)) for w in cycle))
    return docs.select("source").distinct().select(
        "source", F.get(weights, F.pmod(place, F.lit(len(cycle)))).alias("weight"))


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """`sources(source_size, weight, ...)` with the `target` of each.

    Targets sum up to `share` times all sizes, in proportion to weight, but for
    sources that reach `most` times their size.  In order of size by weight, the
    sources at that limit come first; the level of the others is what the limits
    before them leave, by weight.  Sources without a positive weight get 0.
    """
    limit = F.col("source_size") * F.lit(float(most))
    ratio = limit / F.col("weight")
    order = Window.orderBy(ratio, "source")
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onward = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("total") * F.lit(float(share)) - before) / onward
    total = F.sum("source_size").over(Window.partitionBy())
    weighed = sources.withColumn("total", total)
    shared = weighed.where("weight > 0").withColumn("ratio", ratio).withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level")))
        .over(Window.partitionBy())["level"])
    target = F.coalesce(F.least(limit, F.col("level") * F.col("weight")), limit)
    return (shared.withColumn("target", target).drop("total", "ratio", "level")
            .unionByName(weighed.where("coalesce(weight, 0) <= 0").withColumn("target", F.lit(0.0)).drop("total")))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 2.0,
                seed: int = 0) -> DataFrame:
    """`docs` with `source_size`, `target` and the `copies` of each document that the mix takes.

    `docs` needs `doc_id`, `source` and `size` (say, in words; null counts as
    0), `weights` has one row `source, weight` per source.  Columns of `docs`
    with one of the new names are replaced, all others come back.  A document
    has as many copies as its source is repeated, rounded down or up.  Null is
    a source like any other; sources that `weights` lacks, or of size 0, are
    not taken.  Repeated rows are documents of their own.  Equal input and
    `seed` give equal copies.  An empty table gives an empty result.

    `docs` is read several times, but only its three needed columns until the
    last; write it first if `size` is costly to compute.
    """
    docs = docs.drop(*ADDED)
    names = docs.columns
    size = F.coalesce(F.col("size"), F.lit(0)).cast("long")
    # Sixteen ranges of size between a power of two and the next.
    bits = F.length(F.bin(size))
    # A null source has a key of its own, so that plain equality joins it.
    rows = docs.select(
        *(F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(names)),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"), size.alias("n"),
        (bits * 32 + F.expr("shiftright(coalesce(size, 0), greatest(length(bin(coalesce(size, 0))) - 5, 0))")
         ).cast("int").alias("range"),
        F.xxhash64("doc_id").alias("tie"), F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int").alias("slot"))
    slots = rows.groupBy("key", "range", "slot").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("n"))

    earlier = (Window.unboundedPreceding, -1)
    ranges = slots.groupBy("key", "range").agg(F.sum("docs").alias("docs")).select("key", "range", F.coalesce(
        F.sum("docs").over(Window.partitionBy("key").orderBy("range").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    within = F.coalesce(
        F.sum("docs").over(Window.partitionBy("key", "range").orderBy("slot").rowsBetween(*earlier)), F.lit(0))
    sources = slots.groupBy("key").agg(F.sum("n").alias("source_size")).join(
        weights.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"), "weight"), "key", "left")
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    steps = source_targets(sources.withColumnRenamed("key", "source"), share, most).select(
        F.col("source").alias("key"), "source_size", "target",
        F.round(rate * (1 << PARTS)).cast("long").alias("step"),
        F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << PARTS)).alias("offset"))
    places = (slots.select("key", "range", "slot", within.alias("within")).join(ranges, ["key", "range"])
              .join(steps, "key").select("key", "range", "slot", (F.col("before") + F.col("within")).alias("before"),
                                         "source_size", "target", "step", "offset"))

    rank = F.row_number().over(Window.partitionBy("key", "range", "slot").orderBy("n", "tie"))
    ranked = rows.withColumn("rank", rank).join(places, ["key", "range", "slot"])
    until = (F.col("before") + F.col("rank")) * F.col("step") + F.col("offset")
    copies = F.shiftright(until, PARTS) - F.shiftright(until - F.col("step"), PARTS)
    return ranked.select(*(F.col(f"c{i}").alias(name) for i, name in enumerate(names)),
                         "source_size", "target", copies.alias("copies"))


def emitted(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: each row of `mixed` as often as its `copies` say."""
    every = mixed.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return every.drop(*ADDED)


def mixed_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix takes that repeats half of the corpus, weighing sources 3 : 1 : 2."""
    work_root(spark)
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    docs = docs.checkpoint()  # words are counted once
    mixed = mix_sources(docs, cyclic_weights(docs, (3, 1, 2)), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
