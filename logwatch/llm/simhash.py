"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

1. Each document gets a 64-bit fingerprint where its text is read.
2. Documents with equal fingerprints are one node, so groups of copies of any
   size cost one row from here on.
3. The fingerprint is cut into segments, few enough to be selective and many
   enough that two fingerprints within `max_bits` differ in at most one bit
   of some segment.  Each fingerprint is stored under every segment value and
   looked up under the small Hamming ball around it.  Of two segment values
   one bit apart, one has a 0 where the other has a 1, so only upward flips
   are looked up: half the ball finds every match.
4. Matches are verified on the complete distance and joined into components.

A fingerprint has a limited number of neighbours within `max_bits`, so the
verified links stay proportional to the distinct fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwatch.config import work_root
from logwatch.llm.arrow import int64, map_slices, read_table
from logwatch.llm.components import components

SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of `text` as an unsigned 64-bit number.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A bit is set when more than half of the shingles' hashes have it.  Texts
    shorter than a shingle hash their whole word sequence; no words give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), BLOCK):
        part = hashes[start:start + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """`doc_id, fingerprint` (the 64 bits as a signed long) for every row of `docs`."""

    def make():
        def apply(ids, texts):
            prints = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            return {"doc_id": int64(ids), "fingerprint": pa.array(prints.view(np.int64))}
        return apply

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), make,
                      "doc_id long, fingerprint long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the segments; some segment of a match differs in one bit at most."""
    n = max(2, (max_bits + 2) // 2)
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs `a, b` of different fingerprints in `prints` at most `max_bits` bits apart."""

    def entry(number: int, value: Column) -> Column:
        return F.struct(F.lit(number).cast("byte").alias("segment"), value.alias("value"))

    def ball(number: int, value: Column, width: int) -> Column:
        bits = F.array(*(F.lit(1 << bit).cast("long") for bit in range(width)))
        unset = F.filter(bits, lambda bit: value.bitwiseAND(bit) == 0)
        return F.concat(F.array(entry(number, value)),
                        F.transform(unset, lambda bit: entry(number, value.bitwiseOR(bit))))

    stored, looked_up = [], []
    for number, (low, width) in enumerate(_segments(max_bits)):
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1))
        stored.append(entry(number, value))
        looked_up.append(ball(number, value, width))
    table = prints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*stored)).alias("e"))
    probes = prints.select(F.col("fingerprint").alias("b"),
                           F.explode(F.concat(*looked_up)).alias("e"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return (table.select("a", "e.*").join(probes.select("b", "e.*"), ["segment", "value"])
            .where(near & (F.col("a") != F.col("b")))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """`doc_id, fingerprint, component_id` for every row of `docs(doc_id, text)`.

    `component_id` is the least `doc_id` reachable over links of at most
    `max_bits` differing bits, the document itself included.  Null and empty
    texts have fingerprint 0 and link like any other.  Repeated rows are
    repeated in the result.  A null `doc_id` never names a component, unless
    all its documents have none.  Other columns of `docs` are not read; an
    empty table gives an empty result.
    """
    work_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = components(fingerprint_links(nodes, max_bits))
    named = (nodes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .select("fingerprint", "first_id",
                     F.coalesce("component", "fingerprint").alias("component")))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = named.join(least, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_near_duplicates(spark, base_dir: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and near-duplicate component."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")
