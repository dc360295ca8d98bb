"""Find what conversations share from their start on: a prefix trie over their turns.

A node stands for a sequence of turns that some conversations begin with.  A
turn is known by a digest of its role and text, so a conversation is a short
string of such digests (its path), and equal conversations are one entry.

The trie is built as a burst trie:

1. All entries start in one container under the root.
2. A container that holds too many entries bursts: the turns that all its
   entries share become a chain of nodes, and the rest is dealt by the next
   turn into containers of their own.  This goes on until none is too large.
3. Each remaining container is sorted and swept once.  Its nodes are open only
   as long as the sweep is below them, so a task holds one path and the nodes
   that wait for their parent.
4. What the containers hold is summed up for the nodes above them.

However many conversations begin alike, no container grows beyond its limit,
and however long a shared beginning is, it bursts in one go.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwatch.config import work_root
from logwatch.llm.arrow import map_slices
from logwatch.operators.lines import sized_side

# Entries of a container before it bursts.
CONTAINER = 256
# Bytes of a turn in a path: its digest and the length of its text.
TURN = 24
# Ids that are written out as one string for a digest.
LISTED = 4096

NODES = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_bytes long, n_ends long, first_end long")


class Trie(NamedTuple):
    """`nodes`, and `ends(conv_id, node)`: the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """`conv_id, path`: the turns of each conversation in order, `TURN` bytes each."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    size = F.lpad(F.hex(F.octet_length(text)), 16, "0")
    turn = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), size)
    rows = turns.select("conv_id", F.struct("turn", turn.alias("key")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    keys = F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["key"])
    return rows.groupBy("conv_id").agg(F.unhex(F.array_join(keys, "")).alias("path"))


def shared_turns(a: bytes, b: bytes, start: int = 0) -> int:
    """How many turns `a` and `b` have in common at their start, `start` of them known."""
    while (start + 1) * TURN <= min(len(a), len(b)) and a[start * TURN:(start + 1) * TURN] == b[start * TURN:(start + 1) * TURN]:
        start += 1
    return start


def text_bytes(path: bytes, start: int, end: int) -> int:
    """Bytes of the texts of the nodes at depths `start` to `end` along `path`; the root has none."""
    return sum(int.from_bytes(path[d * TURN - 8:d * TURN], "big") for d in range(max(start, 1), end + 1))


def _branches(containers: DataFrame) -> DataFrame:
    """Where each oversized container branches: the end of what its least and greatest paths share."""

    def make():
        def apply(heads, depths, lows, highs):
            ends = [shared_turns(low, high, d) for d, low, high in zip(depths, lows, highs, strict=True)]
            shared = [low[:end * TURN] for low, end in zip(lows, ends, strict=True)]
            return {"head": pa.array(heads, pa.binary()), "branch_depth": pa.array(ends, pa.int64()),
                    "shared": pa.array(shared, pa.binary()), "branch": pa.array([md5(s).digest() for s in shared], pa.binary())}
        return apply

    return map_slices(containers.select("head", "depth", "low", "high"), make,
                      "head binary, branch_depth long, shared binary, branch binary")


class _Node:
    """A node that is open while the sweep is below it."""

    __slots__ = ("children", "digest", "first", "first_end", "leaves", "n", "n_ends", "saved", "size", "waiting")

    def __init__(self, digest, size: int):
        self.digest, self.size, self.n, self.n_ends, self.leaves, self.saved = digest, size, 0, 0, 0, 0
        self.children, self.first, self.first_end, self.waiting = 0, None, None, []

    def meet(self, n: int, first: int | None) -> None:
        self.n += n
        if self.first is None or first is not None and first < self.first:
            self.first = first


class Sweep:
    """The nodes of one container, from its entries in order of their paths."""

    def __init__(self, path: bytes, depth: int, above: list[bytes]):
        self.top, self.above, self.last, self.rows = depth, above, path, []
        self.open = [_Node(md5(path[:depth * TURN]), text_bytes(path, depth, depth))]

    def close(self, depth: int) -> None:
        """Finish all open nodes deeper than `depth`."""
        while self.top + len(self.open) - 1 > depth:
            node, at = self.open.pop(), self.top + len(self.open)
            node.leaves = node.leaves or 1
            node.saved += (node.n - 1) * node.size
            name = node.digest.digest()
            self.rows += [(n, name, d, first, node.first, *rest) for n, d, first, *rest in node.waiting]
            row = (name, at, node.first, node.n, node.children, node.leaves, node.saved, node.n_ends, node.first_end)
            if not self.open:
                n, d, first, *rest = row
                self.rows.append((n, None, d, first, None, *rest, self.above))
                return
            parent = self.open[-1]
            parent.meet(node.n, node.first)
            parent.children += 1
            parent.leaves += node.leaves
            parent.saved += node.saved
            parent.waiting.append(row)

    def add(self, path: bytes, n: int, first: int | None) -> None:
        self.close(shared_turns(self.last, path, self.top))
        for depth in range(self.top + len(self.open), len(path) // TURN + 1):
            digest = self.open[-1].digest.copy()
            digest.update(path[(depth - 1) * TURN:depth * TURN])
            self.open.append(_Node(digest, text_bytes(path, depth, depth)))
        end = self.open[-1]
        end.meet(n, first)
        end.n_ends, end.first_end, self.last = n, first, path


def _rows_to_arrow(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*(r + (None,) * (len(schema) - len(r)) for r in rows), strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


NODE_TYPES = pa.schema([(n, pa.binary()) for n in ("node", "parent")] + [(n, pa.int64()) for n in (
    "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "n_ends", "first_end")])


def _swept(entries: DataFrame) -> DataFrame:
    """The nodes of all containers; the topmost of each has the branches `above` it and no parent yet."""
    types = NODE_TYPES.append(pa.field("above", pa.list_(pa.binary())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sweep, head = None, None
        for batch in batches:
            done = []
            for own, depth, path, n, first, above in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if sweep is None or own != head:
                    if sweep:
                        sweep.close(-1)
                        done += sweep.rows
                    sweep, head = Sweep(path, depth, above), own
                sweep.add(path, n, first)
                done += sweep.rows
                sweep.rows = []
            yield _rows_to_arrow(done, types)
        if sweep:
            sweep.close(-1)
            yield _rows_to_arrow(sweep.rows, types)

    ordered = entries.repartition("head").sortWithinPartitions("head", "path")
    return ordered.select("head", "depth", "path", "n", "first", "above").mapInArrow(run, f"{NODES}, above array<binary>")


def _burst(entries: DataFrame, container: int) -> tuple[list[DataFrame], list[DataFrame], list[DataFrame]]:
    """Burst containers until none has over `container` entries.

    Returns the entries of the remaining containers, those that end at a
    branch, and the burst containers themselves, each as tables to union.
    """
    rest, ended, bursts = [], [], []
    while True:
        large = (entries.groupBy("head").agg(
            F.count(F.lit(1)).alias("entries"), F.min("depth").alias("depth"), F.min("path").alias("low"),
            F.max("path").alias("high"), F.first("above").alias("above")).where(F.col("entries") > container))
        large = large.join(_branches(large), "head").select("head", "depth", "above", "branch_depth", "shared", "branch")
        large = sized_side(large, "shared")
        if large.isEmpty():
            return [*rest, entries], ended, bursts
        bursts.append(large)
        dealt = entries.join(large.select("head", "branch_depth", "branch"), "head", "left").checkpoint()
        rest.append(dealt.where("branch is null").select(*entries.columns))
        below = dealt.where("branch is not null").withColumn("above", F.concat("above", F.array("branch")))
        at_end = F.octet_length("path") == F.col("branch_depth") * TURN
        ended.append(below.where(at_end).select("branch", "above", "n", "first"))
        depth = F.col("branch_depth") + 1
        entries = below.where(~at_end).select(
            F.unhex(F.md5(F.expr(f"substring(path, 1, int((branch_depth + 1) * {TURN}))"))).alias("head"),
            depth.alias("depth"), "path", "n", "first", "above")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _upper_nodes(bursts: DataFrame, tops: DataFrame, ended: DataFrame) -> DataFrame:
    """The nodes along the burst containers' shared turns, from what lies below them."""
    direct = (F.col("at") == F.size("above") - 1).cast("long")
    from_tops = tops.select("above", "conv_id", "n_convs", "n_leaves", "saved_bytes", F.posexplode("above").alias("at", "branch"))
    from_ends = ended.select("above", F.col("first").alias("conv_id"), F.col("n").alias("n_convs"), F.lit(0).cast("long").alias("n_leaves"),
                             F.lit(0).cast("long").alias("saved_bytes"), F.posexplode("above").alias("at", "branch"))
    below = from_tops.withColumn("direct", direct).unionByName(from_ends.withColumn("direct", F.lit(0).cast("long")))
    sums = below.groupBy("branch").agg(
        F.sum("n_convs").alias("n"), F.min("conv_id").alias("first"), F.sum("n_leaves").alias("leaves"),
        F.sum("saved_bytes").alias("saved"), F.sum("direct").alias("children"))
    own = ended.groupBy("branch").agg(F.sum("n").alias("n_ends"), F.min("first").alias("first_end"))
    known = bursts.join(sums, "branch").join(own, "branch", "left").checkpoint()

    def chain_bytes():
        def apply(branches, aboves, depths, ends, paths, counts):
            saved = [(n - 1) * text_bytes(p, d, e) for d, e, p, n in zip(depths, ends, paths, counts, strict=True)]
            return {"branch": pa.array(branches, pa.binary()), "above": pa.array(aboves, pa.list_(pa.binary())),
                    "saved_bytes": pa.array(saved, pa.int64())}
        return apply

    chains = map_slices(known.select("branch", "above", "depth", "branch_depth", "shared", "n"), chain_bytes,
                        "branch binary, above array<binary>, saved_bytes long")
    inner = (chains.select("above", "saved_bytes", F.posexplode("above").alias("at", "branch"))
             .groupBy("branch").agg(F.sum("saved_bytes").alias("inner_saved"), F.sum(direct).alias("inner_children")))
    parents = known.select(F.col("branch").alias("parent"), F.col("first").alias("parent_first"))
    full = (known.withColumn("parent", F.try_element_at("above", F.lit(-1))).join(parents, "parent", "left")
            .join(inner, "branch", "left"))

    def chains_to_nodes():
        def apply(*columns):
            rows = []
            for top, end, path, parent, parent_first, n, first, leaves, saved, children, n_ends, first_end in zip(*columns, strict=True):
                for depth in range(end, top - 1, -1):
                    saved += (n - 1) * text_bytes(path, depth, depth)
                    last, inside = depth == end, depth > top
                    rows.append((md5(path[:depth * TURN]).digest(), md5(path[:(depth - 1) * TURN]).digest() if inside else parent,
                                 depth, first, first if inside else parent_first, n, children if last else 1, leaves, saved,
                                 n_ends if last else 0, first_end if last else None))
            return _rows_to_arrow(rows, NODE_TYPES).to_pydict()
        return apply

    zero = F.lit(0)
    return map_slices(full.select(
        "depth", "branch_depth", "shared", "parent", "parent_first", "n", "first", "leaves",
        F.col("saved") + F.coalesce("inner_saved", zero), F.col("children") + F.coalesce("inner_children", zero),
        F.coalesce("n_ends", zero), "first_end"), chains_to_nodes, NODES)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> Trie:
    """The prefix trie of all conversations in `turns(conv_id, turn, role, text)`.

    Every node has its own `node` id and that of its `parent`, its `depth`, the
    least `conv_id` that begins with it and that of its parent, how many
    conversations do (`n_convs`), its children and the leaves below it, and
    `saved_bytes`: the text that its subtree would store again without the
    trie.  `n_ends` conversations end at it, the least of them `first_end`.

    Turns are ordered by `turn`, null first; ties by an arbitrary but fixed
    order.  Null roles and texts count as empty, repeated rows count each, rows
    without a `conv_id` are one conversation that no node is named after if it
    has others.  `conversations(conv_id)` may list more, which have no turns
    and end at the root.  Other columns are not read.  Without any conversation
    there is no node.  A conversation is held in one row of 24 bytes a turn.
    """
    work_root(turns.sparkSession)
    paths = conversation_paths(turns, conversations).checkpoint()
    entries = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first")).select(
        F.unhex(F.md5(F.lit(b""))).alias("head"), F.lit(0).cast("long").alias("depth"), "path", "n", "first",
        F.array().cast("array<binary>").alias("above")).checkpoint()
    rest, ended, bursts = _burst(entries, container)
    ends = paths.select("conv_id", F.unhex(F.md5("path")).alias("node"))
    swept = _swept(_union(rest))
    if not bursts:
        return Trie(swept.drop("above"), ends)
    swept = swept.checkpoint()
    tops = swept.where("above is not null").drop("parent", "parent_conv_id")
    upper = _upper_nodes(_union(bursts), tops, _union(ended)).checkpoint()
    branches = sized_side(upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    tops = tops.withColumn("parent", F.element_at("above", -1)).join(branches, "parent")
    names = NODE_TYPES.names
    return Trie(_union([swept.where("above is null").select(*names), tops.select(*names), upper.select(*names)]), ends)


def ending_digests(ends: DataFrame) -> DataFrame:
    """`node, sha256` of the comma-joined ids, in ascending order, of each node at which several conversations end.

    Nodes with one such conversation may be missing.  Ids are dealt in ranges
    and joined to strings there, so that a node with very many of them is
    spread over all tasks; only its strings then meet.
    """
    chunk = pa.schema([("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids, edge = None, [], True  # a run at the edge of a task may go on in the next
        for batch in batches:
            done = []
            for own, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if ids and (own != node or len(ids) == LISTED):
                    split = own == node
                    if edge or split or len(ids) > 1:
                        done.append((node, ids[0], ",".join(map(str, ids))))
                    edge, ids = split, []
                node = own
                ids.append(conv_id)
            yield _rows_to_arrow(done, chunk)
        if ids:
            yield _rows_to_arrow([(node, ids[0], ",".join(map(str, ids)))], chunk)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, node, digest = pa.schema([("node", pa.binary()), ("sha256", pa.string())]), None, None
        for batch in batches:
            done = []
            for own, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own == node:
                    digest.update(f",{ids}".encode())
                    continue
                done += [(node, digest.hexdigest())] if digest else []
                node, digest = own, sha256(ids.encode())
            yield _rows_to_arrow(done, out)
        if digest:
            yield _rows_to_arrow([(node, digest.hexdigest())], out)

    named = ends.select("node", "conv_id").where("conv_id is not null")
    ranges = named.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    strings = ranges.mapInArrow(listed, "node binary, first long, ids string")
    return (strings.repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(digested, "node binary, sha256 string"))


def trie_summary(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """One row per node of the trie, with a digest of the conversations that end there."""
    nodes, ends = conversation_trie(turns, conversations, container)
    few = F.when(F.col("n_ends") == 0, F.lit("")).when(F.col("n_ends") == 1, F.coalesce(F.col("first_end").cast("string"), F.lit("")))
    return nodes.join(ending_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce(F.sha2(few.cast("binary"), 256), "sha256").alias("ends_sha256"))
