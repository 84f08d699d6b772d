"""Trie of conversations: which beginnings they share, and how much sharing them saves.

Every distinct beginning of a conversation, a number of whole turns, is a node. Tasks put
their conversations into a z-fast trie: nodes without a branch or an end are compacted into
edges, and each edge is found by the digest of one of its beginnings, that of the depth in
it with the most trailing zero bits. A binary search over such depths leads a conversation
to the edge where it leaves the trie. Tasks then expand their edges, and nodes with equal
digests are merged, so a beginning that many conversations share is one row per task.

Subtree sums need no pass per level. The smallest conversation of a node stays the smallest
down to its own end, so it owns a run of nodes; each run adds its totals to the nodes above
it on the way of its conversation, at most one row per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locseq.session import stored, work_dir

ROOT = bytes(16)
HELD_TURNS = 1 << 18
IDS_PER_PIECE = 1000
MANY_CHILDREN = 10_000


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Rows (conv_id, digests, sizes): digests of all beginnings, the empty one first, and bytes per turn.

    Turns are ordered by ``turn``, null first, and turns with equal numbers by a hash of
    their content; a null role or text counts as empty. ``ids`` may name conversations
    that count even if they have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", content.alias("content"), F.octet_length(text).alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    ordered = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = []
            for contents in batch.column("contents"):
                path = [ROOT]
                for content in contents:
                    path.append(hashlib.blake2b(path[-1] + content.as_py(), digest_size=16).digest())
                digests.append(path)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(digests, pa.list_(pa.binary())), batch.column("sizes")],
                                             ["conv_id", "digests", "sizes"])

    packed = ordered.select("conv_id", F.col("turns.content").alias("contents"), F.col("turns.size").alias("sizes"))
    return packed.mapInArrow(run, "conv_id long, digests array<binary>, sizes array<int>")


@dataclass
class Edge:
    """The nodes of depths ``above`` + 1 to ``depth`` on a path, between which nothing branches or ends."""

    path: list[bytes]
    sizes: list[int]
    above: int
    depth: int
    smallest: int | None = None
    ends: int = 0


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` with the most trailing zero bits."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """A compacted trie of paths with a table of edges by handle and one by first node."""

    def __init__(self) -> None:
        self.root = Edge([ROOT], [], -1, 0)
        self.handles: dict[bytes, Edge] = {}
        self.firsts: dict[bytes, Edge] = {}
        self.held = 0

    def _link(self, edge: Edge) -> None:
        self.handles[edge.path[fattest(edge.above, edge.depth)]] = edge
        self.firsts[edge.path[edge.above + 1]] = edge

    def exit_edge(self, path: list[bytes]) -> Edge:
        """The edge where the path ends or leaves the trie."""
        edge, low, high = self.root, 0, len(path) - 1
        while low < high:
            middle = fattest(low, high)
            found = self.handles.get(path[middle])
            if found is None:
                high = middle - 1
            elif found.depth < len(path) and found.path[found.depth] == path[found.depth]:
                edge, low = found, found.depth
            else:
                return found
        return self.firsts.get(path[edge.depth + 1], edge) if edge.depth + 1 < len(path) else edge

    def insert(self, path: list[bytes], sizes: list[int], smallest: int, count: int) -> None:
        """Add ``count`` conversations with one path, of which ``smallest`` is the least."""
        edge, last = self.exit_edge(path), len(path) - 1
        shared, beyond = max(edge.above, 0), min(edge.depth, last) + 1
        while beyond - shared > 1:
            middle = (shared + beyond) // 2
            shared, beyond = (middle, beyond) if edge.path[middle] == path[middle] else (shared, middle)
        if shared < edge.depth:
            upper = Edge(edge.path, edge.sizes, edge.above, shared)
            del self.handles[edge.path[fattest(edge.above, edge.depth)]]
            edge.above = shared
            self._link(edge)
            self._link(upper)
            edge = upper
        if shared < last:
            edge = Edge(path, sizes, shared, last)
            self._link(edge)
            self.held += last
        edge.smallest = smallest if edge.smallest is None else min(edge.smallest, smallest)
        edge.ends += count

    def nodes(self) -> Iterator[tuple]:
        """(digest, parent, depth, conv_id, n_convs, size) of every node, edges expanded."""
        edges = sorted({id(e): e for e in self.handles.values()}.values(), key=lambda e: -e.depth)
        below: dict[bytes, tuple[int, int]] = {}
        for edge in [*edges, self.root]:
            known = [m for m in (below.pop(edge.path[edge.depth], None), (edge.smallest, edge.ends)) if m and m[1]]
            if not known:
                continue
            smallest, count = min(m[0] for m in known), sum(m[1] for m in known)
            for depth in range(edge.above + 1, edge.depth + 1):
                yield (edge.path[depth], edge.path[depth - 1] if depth else None, depth, smallest, count,
                       edge.sizes[depth - 1] if depth else 0)
            if edge.above >= 0:
                top = edge.path[edge.above]
                other = below.get(top, (smallest, 0))
                below[top] = min(other[0], smallest), other[1] + count


def local_nodes(paths: DataFrame) -> DataFrame:
    """Nodes of the tries that tasks build, each over as many conversations as it holds at once."""
    names = ["digest", "parent", "depth", "conv_id", "n_convs", "size"]
    types = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]

    def expanded(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
        rows = []
        for node in trie.nodes():
            rows.append(node)
            if len(rows) == IDS_PER_PIECE * 10:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), types)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ZFastTrie()
        for batch in batches:
            alike: dict[bytes, list] = {}
            for conv, path, sizes in zip(*(batch.column(c) for c in ("conv_id", "digests", "sizes"))):
                group = alike.setdefault(path[-1].as_py(), [path, sizes, conv.as_py(), 0])
                group[2:] = min(group[2], conv.as_py()), group[3] + 1
            for path, sizes, smallest, count in alike.values():
                trie.insert(path.as_py(), sizes.as_py(), smallest, count)
                if trie.held >= HELD_TURNS:
                    yield from expanded(trie)
                    trie = ZFastTrie()
        yield from expanded(trie)

    return paths.mapInArrow(run, "digest binary, parent binary, depth long, conv_id long, n_convs long, size long")


def ends_digests(paths: DataFrame) -> DataFrame:
    """(end, ends_sha256) per node where conversations end: the digest of their ids, ascending and comma-joined.

    Ids are joined in pieces by tasks that each take a stretch of the sorted table, so one
    task reads only pieces of a node where very many conversations end.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, ids = None, []
        for batch in batches:
            rows = []
            for node, conv in zip(batch.column("end").to_pylist(), batch.column("conv_id").to_pylist()):
                if node != end or len(ids) == IDS_PER_PIECE:
                    if ids:
                        rows.append((end, ids[0], ",".join(map(str, ids))))
                    end, ids = node, []
                ids.append(conv)
            if rows:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], ["end", "first", "ids"])
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([end]), pa.array([ids[0]]), pa.array([",".join(map(str, ids))])],
                                             ["end", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, total = None, hashlib.sha256()
        for batch in batches:
            rows = []
            for node, ids in zip(batch.column("end").to_pylist(), batch.column("ids").to_pylist()):
                if node == end:
                    total.update(b",")
                else:
                    if end is not None:
                        rows.append((end, total.hexdigest()))
                    end, total = node, hashlib.sha256()
                total.update(ids.encode())
            if rows:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], ["end", "ends_sha256"])
        if end is not None:
            yield pa.RecordBatch.from_arrays([pa.array([end]), pa.array([total.hexdigest()])], ["end", "ends_sha256"])

    ends = paths.select(F.element_at("digests", -1).alias("end"), "conv_id")
    joined = (ends.repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id")
              .mapInArrow(pieces, "end binary, first long, ids string"))
    return (joined.repartition("end").sortWithinPartitions("end", "first")
            .mapInArrow(digests, "end binary, ends_sha256 string"))


def parent_owners(starts: DataFrame, nodes: DataFrame) -> DataFrame:
    """(digest, parent_conv_id) of nodes whose parent belongs to another conversation.

    Parents with more than a ten-thousandth of all nodes as children are fewer than ten
    thousand and go to every task; the others are joined by digest.
    """
    limit = nodes.count() / MANY_CHILDREN
    owners = nodes.select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowded = F.broadcast(owners.where(F.col("n_children") > limit).drop("n_children"))
    others = owners.where(F.col("n_children").between(1, limit)).drop("n_children")
    found = starts.join(crowded, "parent").unionByName(starts.join(crowded, "parent", "left_anti").join(others, "parent"))
    return found.select("digest", "parent_conv_id")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest conversation that starts with it, ``depth`` its turns,
    ``n_convs`` counts the conversations, ``n_children`` its continuations by one turn and
    ``n_leaves`` those that end below it without a continuation. ``saved_tokens`` sums, over
    the node and all below, the bytes of the last text times the conversations that need not
    repeat it. ``ends_sha256`` digests the ids that end here. Repeated turns of one
    conversation all count; other columns and rows without ``conv_id`` are ignored. Without conversations there are no rows.
    """
    folder = work_dir(turns.sparkSession, "prefix-trie")
    paths = stored(conversation_paths(turns, ids), folder, "paths")
    merged = stored(local_nodes(paths).groupBy("digest").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.first("size").alias("size")), folder, "merged")
    children = merged.where("parent is not null").groupBy(F.col("parent").alias("digest")).agg(F.count(F.lit(1)).alias("n_children"))
    run = Window.partitionBy("conv_id")
    upward = run.orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    saved = (F.col("n_convs") - 1) * F.col("size")
    nodes = stored(merged.join(children, "digest", "left").fillna(0, ["n_children"]).select(
        "*", F.min("depth").over(run).alias("top"), F.sum(saved).over(upward).alias("run_saved"),
        F.sum((F.col("n_children") == 0).cast("long")).over(upward).alias("run_leaves")), folder, "nodes")

    starts = nodes.where((F.col("depth") == F.col("top")) & F.col("parent").isNotNull())
    above = (starts.select("conv_id", "top", "run_saved", "run_leaves").join(paths, "conv_id")
             .select(F.explode(F.slice("digests", F.lit(1), F.col("top").cast("int"))).alias("digest"), "run_saved", "run_leaves")
             .groupBy("digest").agg(F.sum("run_saved").alias("saved_below"), F.sum("run_leaves").alias("leaves_below")))
    inner = F.when(F.col("parent").isNotNull(), F.coalesce("parent_conv_id", "conv_id"))
    return (nodes.join(above, "digest", "left").join(parent_owners(starts.select("digest", "parent"), nodes), "digest", "left")
            .join(ends_digests(paths).withColumnRenamed("end", "digest"), "digest", "left")
            .select("conv_id", "depth", inner.alias("parent_conv_id"), "n_convs", "n_children",
                    (F.col("run_leaves") + F.coalesce("leaves_below", F.lit(0))).alias("n_leaves"),
                    (F.col("run_saved") + F.coalesce("saved_below", F.lit(0))).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
