"""Pack tokenized documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut into full pieces.  The pieces are
dealt over islands of bounded size, and each island runs a grouping genetic
algorithm: a chromosome is a set of sequences ("bins"), crossover puts whole
well-filled bins of one parent into another, removes the pieces that are then
double and places displaced pieces by best fit.

After a round, an island keeps its full sequences and gives up the loosest
ones, whose pieces meet those of other islands in the next round.  Elites
migrate with them: the lengths found in each island's best-filled bins travel
to the next round's islands, which rebuild such bins from their own pieces.
Islands shrink in number each round until one is left, so nearly all unused
space ends up in the very last sequences.  No island ever holds more than
about `island_pieces` pieces.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.config import new_run_dir
from logwatch.llm.arrow import int64, map_slices, read_table
from logwatch.llm.word_ids import word_ids

CAPACITY = 4096
END_OF_DOCUMENT = 1
ISLAND_PIECES = 3000
# Each island sends this many bins' lengths to others, and keeps bins this full.
ELITES = 4
# More sequences than an island can have; sets their numbers apart.
BINS = 1 << 24
GENERATIONS = 12
POPULATION = 4


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                 end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """`doc_id, piece, start, length, ids` for every row of `docs(doc_id, text)`.

    `ids` holds little-endian unsigned 32-bit token ids; every document ends
    with `end_id`, so null and empty texts are one piece of one token.
    Repeated rows are cut like any other; other columns are not read.
    """

    def make():
        encoder = word_ids(tokenizer_path)
        end = np.array([end_id], dtype="<u4").tobytes()

        def apply(ids, texts):
            out = {"doc_id": [], "piece": [], "start": [], "length": [], "ids": []}
            for doc_id, raw in zip(ids, encoder.encode(texts), strict=True):
                raw += end
                for piece, at in enumerate(range(0, len(raw), 4 * capacity)):
                    part = raw[at:at + 4 * capacity]
                    for name, value in zip(out, (doc_id, piece, at // 4, len(part) // 4, part), strict=True):
                        out[name].append(value)
            return {"doc_id": int64(out["doc_id"]), "piece": pa.array(out["piece"], pa.int32()),
                    "start": int64(out["start"]), "length": int64(out["length"]),
                    "ids": pa.array(out["ids"], pa.binary())}
        return apply

    return map_slices(docs.select("doc_id", "text"), make,
                      "doc_id long, piece int, start long, length long, ids binary", rows=1500)


def best_fit(pieces: list[int], lengths: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Put `pieces`, longest first, each into the bin it fills best, or a new one."""
    bins = [list(b) for b in bins]
    space = sorted((capacity - sum(lengths[p] for p in b), i) for i, b in enumerate(bins))
    for piece in sorted(pieces, key=lambda p: -lengths[p]):
        at = bisect_left(space, (lengths[piece], -1))
        if at == len(space):
            bins.append([piece])
            insort(space, (capacity - lengths[piece], len(bins) - 1))
        else:
            free, i = space.pop(at)
            bins[i].append(piece)
            insort(space, (free - lengths[piece], i))
    return bins


def inherit(parent: list[list[int]], genes: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """`parent` with the bins `genes` put in whole; bins they touch are dissolved and refilled."""
    taken = {p for gene in genes for p in gene}
    whole, displaced = list(genes), []
    for group in parent:
        if taken.isdisjoint(group):
            whole.append(group)
        else:
            displaced += [p for p in group if p not in taken]
    return best_fit(displaced, lengths, whole, capacity)


def fullness(bins: list[list[int]], lengths: list[int]) -> tuple[int, int]:
    """Fewer bins are better; among equals, space gathered in few bins is."""
    return -len(bins), sum(sum(lengths[p] for p in b) ** 2 for b in bins)


def evolve(lengths: list[int], capacity: int, elites: list[list[int]], seed: int) -> list[list[int]]:
    """Bins (lists of positions in `lengths`) found by the grouping genetic algorithm."""
    rng = np.random.default_rng(seed)
    everything = list(range(len(lengths)))
    population = [best_fit(everything, lengths, [], capacity)]
    least = -(-sum(lengths) // capacity)
    if len(population[0]) == least:
        return population[0]
    by_length = defaultdict(list)
    for p, n in enumerate(lengths):
        by_length[n].append(p)
    migrated = []
    for pattern in elites:
        need = defaultdict(int)
        for n in pattern:
            need[n] += 1
        if all(len(by_length[n]) >= k for n, k in need.items()):
            migrated.append([by_length[n].pop() for n in pattern])
    population.append(inherit(population[0], migrated, lengths, capacity))
    while len(population) < POPULATION:  # the same pieces, with some bins' worth placed first at random
        first = rng.permutation(len(lengths))[:len(lengths) // 4].tolist()
        start = []
        for piece in first:
            if not start or sum(lengths[p] for p in start[-1]) + lengths[piece] > capacity:
                start.append([])
            start[-1].append(piece)
        seen = set(first)
        population.append(best_fit([p for p in everything if p not in seen], lengths, start, capacity))
    for _ in range(GENERATIONS):
        population.sort(key=lambda bins: fullness(bins, lengths), reverse=True)
        if len(population[0]) == least:
            break
        mother = population[int(rng.integers(0, POPULATION - 1))]
        father = population[int(rng.integers(0, POPULATION - 1))]
        ranked = sorted(father, key=lambda b: -sum(lengths[p] for p in b))
        some = rng.random(len(ranked)) < 0.5
        genes = [b for b, chosen in zip(ranked[:len(ranked) // 2 + 1], some, strict=False) if chosen]
        population[-1] = inherit(mother, genes, lengths, capacity)
    return max(population, key=lambda bins: fullness(bins, lengths))


def _island(capacity: int, last: bool):
    """Pack one island's rows; `pattern` rows carry elites and no piece."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        elites = [list(map(int, p)) for p in rows["pattern"] if p is not None]
        island = int(rows["island"].iloc[0])
        rows = rows[rows["row"].notna()].sort_values("row")
        lengths = rows["length"].astype(int).tolist()
        bins = evolve(lengths, capacity, elites, island)
        bins.sort(key=lambda b: -sum(lengths[p] for p in b))
        loose = 0 if last else max(1, len(bins) // 16)
        out = {"row": [], "length": [], "bin": [], "offset": [], "kept": []}
        number = rows["row"].astype("int64").tolist()
        for i, group in enumerate(bins):
            at = 0
            for p in group:
                for name, value in zip(out, (number[p], lengths[p], i, at, i < len(bins) - loose), strict=True):
                    out[name].append(value)
                at += lengths[p]
        result = pd.DataFrame(out).assign(island=island, pattern=None)
        best = [[lengths[p] for p in b] for b in bins if len(b) > 1][:0 if last else ELITES]
        migrants = pd.DataFrame({"island": [island] * len(best), "pattern": best})
        return pd.concat([result, migrants], ignore_index=True)[
            ["island", "row", "length", "bin", "offset", "kept", "pattern"]].astype(
            {c: "Int64" for c in ("row", "length", "bin", "offset")} | {"kept": "boolean"})

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, island_pieces: int = ISLAND_PIECES) -> DataFrame:
    """`pieces` with `sequence_id` and the piece's `offset` in that sequence.

    `pieces` needs a column `length` between 1 and `capacity`; all columns
    come back, but for older ones named `sequence_id` or `offset`.  Rows are
    told apart by place, so equal rows are packed one by one.  An empty table
    gives an empty result.
    """
    spark = pieces.sparkSession
    # The row number is fixed by the written copy, so a repeated task gives the same one.  It
    # is stored by column, so that packing reads the lengths alone.
    copy = new_run_dir(spark, "pieces")
    (pieces.drop("sequence_id", "offset")
     .select(F.struct("*").alias("piece_row"), F.monotonically_increasing_id().alias("row"))
     .write.option("compression", "zstd").parquet(copy))
    pieces = spark.read.parquet(copy)
    open_rows = pieces.select("row", F.col("piece_row.length").cast("long").alias("length"),
                              F.lit(None).cast("array<long>").alias("pattern"))
    left, islands, first_island, placed = pieces.count(), 0, 0, []
    schema = ("island long, row long, length long, bin long, offset long, kept boolean, "
              "pattern array<long>")
    while left:
        # At most half as many as before: islands of very short pieces, which give up all, grow until they don't.
        islands = min(-(-left // island_pieces), max(1, islands // 2) if islands else left)
        deal = F.pmod(F.xxhash64("row", "pattern", F.lit(first_island)), F.lit(islands))
        done = (open_rows.withColumn("island", deal).repartition(int(min(islands, 4096)), "island")
                .groupBy("island").applyInPandas(_island(capacity, islands == 1), schema).checkpoint())
        placed.append(done.where("kept").select(
            "row", ((F.lit(first_island) + F.col("island")) * BINS + F.col("bin")).alias("sequence_id"),
            "offset"))
        open_rows = done.where("not kept or pattern is not null").select("row", "length", "pattern")
        left = open_rows.where("row is not null").count()
        first_island += islands
    if not placed:
        return pieces.select("piece_row.*", F.lit(0).cast("long").alias("sequence_id"),
                             F.lit(0).cast("long").alias("offset"))
    places = placed[0]
    for more in placed[1:]:
        places = places.unionAll(more)
    return pieces.join(places, "row").select("piece_row.*", "sequence_id", "offset")


def sequence_ids(packed: DataFrame) -> DataFrame:
    """`sequence_id, ids`: the token ids of each sequence, from packed pieces that carry `ids`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("part"))))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(parts["part"], "")).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every piece of every document with its token ids and its place in a sequence."""
    return pack_pieces(token_pieces(docs, tokenizer_path))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum in place of each piece's ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack_documents(read_table(spark, base_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
