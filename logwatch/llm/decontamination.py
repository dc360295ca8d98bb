"""Find documents that hold passages of a benchmark, also in another order.

Documents and benchmark items are joined on shared runs of words (seeds).
For each such pair, greedy string tiling marks the longest common passages
that don't overlap, found by running Karp-Rabin hashes.  An item counts as
leaked when the marked passages cover enough of it, in whatever order they
stand.

Every document is read once.  A bitmap of the benchmark's seeds, of bounded
size, tells where it is read which of its seeds can match, so only those are
shuffled to the join.  A benchmark too large for the bitmap lets more seeds
through and changes no result.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logwatch.config import work_root
from logwatch.llm.arrow import int64, map_slices, once_per_worker, read_table
from logwatch.llm.licenses import words_of

SEED_WORDS = 5
COVERAGE = 0.6
# The bitmap of seeds has 2 ** 28 bits (32 MB) at most, and for a small benchmark 1,024 bits a seed.
FILTER_BITS = 28
BITS_PER_SEED = 1024
BLOCK_BITS = 1 << 15  # in one value of bitmap_construct_agg
REMEMBERED = 100_000
PRIME = (1 << 61) - 1
RADIX = 1_000_003


def hashed_runs(codes: list[int], free: list[bool], size: int):
    """`(place, hash)` of each run of `size` unmarked codes, by a running Karp-Rabin hash."""
    drop = pow(RADIX, size, PRIME)
    value = length = 0
    for end, code in enumerate(codes):
        if not free[end]:
            value = length = 0
            continue
        value, length = (value * RADIX + code + 1) % PRIME, length + 1
        if length > size:
            value = (value - (codes[end - size] + 1) * drop) % PRIME
        if length >= size:
            yield end - size + 1, value


def tile(item: list[int], text: list[int], least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Tiles `(place in item, place in text, length)`, the longest marked first.

    Each pass looks for common passages of at least `size` codes; `size`
    halves down to `least` once no longer ones are left.
    """
    tiles: list[tuple[int, int, int]] = []
    free_item, free_text = [True] * len(item), [True] * len(text)
    size = max(least, len(item) // 2)
    while len(item) >= least:
        places = defaultdict(list)
        for i, value in hashed_runs(item, free_item, size):
            places[value].append(i)
        matches = set()
        for j, value in hashed_runs(text, free_text, size):
            for i in places.get(value, ()):
                if i and j and free_item[i - 1] and free_text[j - 1] and item[i - 1] == text[j - 1]:
                    continue  # inside a match that began earlier
                n = 0
                while (i + n < len(item) and j + n < len(text) and free_item[i + n] and free_text[j + n]
                       and item[i + n] == text[j + n]):
                    n += 1
                if n >= size:
                    matches.add((n, i, j))
        if matches:
            longest = max(n for n, _, _ in matches)
            for _, i, j in sorted(m for m in matches if m[0] == longest):
                if all(free_item[i:i + longest]) and all(free_text[j:j + longest]):
                    free_item[i:i + longest] = free_text[j:j + longest] = [False] * longest
                    tiles.append((i, j, longest))
        elif size == least:
            break
        else:
            size = max(least, size // 2)
    return tiles


class Seeds(dict):
    """Hashes of runs of `size` words; remembers the hash of each word."""

    def __init__(self, size: int):
        super().__init__()
        self.weights = np.random.default_rng(0).integers(1, 2**63, size, dtype=np.uint64) | np.uint64(1)

    def __missing__(self, word):
        self[word] = value = xxh64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """The hash of the run that starts at each word of `text`."""
        if len(self) > REMEMBERED:
            self.clear()
        words = words_of((text or "").lower())
        codes = np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))
        n = max(0, len(codes) - len(self.weights) + 1)
        return sum((codes[i:i + n] * w for i, w in enumerate(self.weights)), np.zeros(n, dtype=np.uint64))


@once_per_worker
def seeds_of(size: int) -> Seeds:
    return Seeds(size)


def seed_bitmap(seeds: DataFrame, most_bits: int) -> np.ndarray:
    """A bitmap with a bit for the leading bits of every `seed`; its length is a power of two."""
    wanted = max(BLOCK_BITS, BITS_PER_SEED * seeds.count())
    bits = min(most_bits, (wanted - 1).bit_length())
    bit = F.shiftrightunsigned("seed", 64 - bits)
    blocks = seeds.groupBy(F.floor(bit / BLOCK_BITS).alias("block")).agg(
        F.bitmap_construct_agg(bit % BLOCK_BITS).alias("bits"))
    bitmap = np.zeros((1 << bits) // BLOCK_BITS * (BLOCK_BITS // 8), dtype=np.uint8).reshape(-1, BLOCK_BITS // 8)
    for block, values in blocks.toLocalIterator():
        bitmap[block] = np.frombuffer(values, dtype=np.uint8)
    return bitmap.ravel()


def possible_hits(docs: DataFrame, bitmap: np.ndarray, seed_words: int) -> DataFrame:
    """`doc_id, text_hash, at, seed`: each run of words whose bit is set, and the word it starts at."""
    shift = np.uint64(64 - (8 * len(bitmap) - 1).bit_length())

    def make():
        seeds = seeds_of(seed_words)

        def apply(ids, hashes, texts):
            found = []
            for text in texts:
                runs = seeds.of(text)
                bit = runs >> shift
                at = np.flatnonzero(bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                found.append((at, runs[at].view(np.int64)))
            times = [len(at) for at, _ in found]
            rows = np.repeat(np.arange(len(texts)), times)
            at, runs = (np.concatenate(c) for c in zip(*found, strict=True))
            return {"doc_id": int64(ids).take(pa.array(rows)), "text_hash": int64(hashes).take(pa.array(rows)),
                    "at": int64(at), "seed": int64(runs)}
        return apply

    return map_slices(docs.select("doc_id", F.xxhash64("text"), "text"), make,
                      "doc_id long, text_hash long, at long, seed long")


def covered_words(item: str, hits: list[tuple[int, int]], seeds: Seeds) -> tuple[int, int, int]:
    """Words of `item` found in a document, all its words, and the tiles they make up.

    `hits` are the places in the document, in order, and hashes of the seeds both share.
    """
    code: dict = {}
    words = [code.setdefault(w, len(code)) for w in words_of(item.lower())]
    size = len(seeds.weights)
    place = {seed: i for i, seed in enumerate(seeds.of(item).view(np.int64).tolist())}
    passages, end = [], 0  # the shared words only, with a gap where others stood between
    for at, seed in hits:
        if at > end:
            passages.append(-1)
        run = words[place[seed]:place[seed] + size]
        passages += run[max(end - at, 0):]
        end = at + size
    tiles = tile(words, passages, size)
    return sum(n for _, _, n in tiles), len(words), len(tiles)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, seed_words: int = SEED_WORDS,
                    coverage: float = COVERAGE, filter_bits: int = FILTER_BITS) -> DataFrame:
    """`doc_id, item_id, coverage, n_tiles`: each document and the items it leaks.

    `coverage` is the share of the item's words found in the document in runs
    of at least `seed_words`.  Letter case and punctuation don't count.  Items
    with fewer words than that, and null or empty texts, match nothing.
    Repeated items are one item; repeated documents are reported each.  Only
    `doc_id`, `text` and `item_id`, `text` are read.  Without items or
    documents the result is empty.
    """
    work_root(docs.sparkSession)
    items = benchmark.select("item_id", "text").where("text is not null").distinct().withColumn(
        "item", F.xxhash64("item_id", "text"))

    def make_seeds():
        seeds = seeds_of(seed_words)

        def apply(numbers, texts):
            found = [(n, seed) for n, t in zip(numbers, texts, strict=True) for seed in set(seeds.of(t).view(np.int64).tolist())]
            return {"item": int64([n for n, _ in found]), "seed": int64([seed for _, seed in found])}
        return apply

    seeds = map_slices(items.select("item", "text"), make_seeds, "item long, seed long").checkpoint()
    hits = possible_hits(docs, seed_bitmap(seeds, filter_bits), seed_words)
    # Copies of a row count once from here on, so many of them are no large group.
    hits = hits.groupBy("doc_id", "text_hash", "at", "seed").agg(F.count(F.lit(1)).alias("copies"))
    pairs = (hits.join(seeds, "seed").groupBy("doc_id", "text_hash", "copies", "item")
             .agg(F.sort_array(F.collect_list(F.struct("at", "seed"))).alias("hits")))

    def make():
        seeds = seeds_of(seed_words)

        def apply(ids, copies, item_ids, texts, hits):
            rows = []
            for doc_id, n, item_id, text, shared in zip(ids, copies, item_ids, texts, hits, strict=True):
                covered, words, tiles = covered_words(text, [(h["at"], h["seed"]) for h in shared], seeds)
                if covered >= coverage * words:
                    rows.append((doc_id, n, item_id, covered / words, tiles))
            doc, n, item, share, tiles = zip(*rows, strict=True) if rows else ((), (), (), (), ())
            return {"doc_id": int64(doc), "copies": int64(n), "item_id": int64(item),
                    "coverage": pa.array(share, pa.float64()), "n_tiles": int64(tiles)}
        return apply

    leaks = map_slices(pairs.join(items, "item").select("doc_id", "copies", "item_id", "text", "hits"), make,
                       "doc_id long, copies long, item_id long, coverage double, n_tiles long")
    return leaks.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies")


def leaked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return benchmark_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
