"""The tree of shared beginnings of conversations, and the tokens that sharing them saves.

A turn's id has a fixed width of 16 bytes, so a conversation is a byte string and
conversations that begin alike have a common prefix of whole ids.  Conversations
are sorted by that string and dealt out in ranges; each task keeps its range in
an adaptive radix tree, where only depths at the end of a turn are nodes of the
result.  Ranges cut by string and conv_id, so neither a first turn nor a whole
conversation that a third of all rows share fills one task.

A node whose conversations lie in several ranges is on the way to the first or
last string of a range.  There are few of those (ranges times turns): tasks
return what they know of them, and a second step adds that up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hoopcast.llm import frames
from hoopcast.llm.radix_tree import Node
from hoopcast.operators.joins import bounded_broadcast

WIDTH = 16
SUMS = ["n_children", "n_leaves", "saved_tokens"]
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", *SUMS, "ends"]
PART = pa.schema([("path", pa.binary()), ("parent", pa.binary()), *((c, pa.int64()) for c in RESULT[:-1]),
                  ("ends", pa.string()), ("length", pa.int64()), ("range", pa.int32())])
"""What a task returns: a node of the result, or with a ``path`` what it knows of a node that other ranges may share."""
SHARED = pa.schema([f for f in PART if f.name not in ("ends", "range")])


def keyed(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conv_id with its ``key``, the ids of its turns in order, and ``lengths``, their code points."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    held = F.struct("turn", role.alias("role"), F.substring(turn, 1, 2 * WIDTH).alias("id"), F.length(text).alias("length"))
    found = (turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
             .agg(F.sort_array(F.collect_list(held)).alias("turns")))
    if conversations is not None:
        every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        found = every.join(found, "conv_id", "full")
    return found.select("conv_id", F.unhex(F.coalesce(F.array_join("turns.id", ""), F.lit(""))).alias("key"),
                        F.coalesce("turns.length", F.array().cast("array<int>")).alias("lengths"))


class Sums:
    """Of the conversations below a tree node: their number, least id and the longest one's lengths.  Of the subtrees
    that are this range's own: the result's nodes next below, childless nodes and tokens saved.  ``names`` is set on the
    way to the range's first and last key: the digest of each prefix."""

    __slots__ = ("convs", "least", "lengths", "next", "leaves", "saved", "names")

    def __init__(self):
        self.convs, self.least, self.lengths, self.next, self.leaves, self.saved, self.names = 0, None, [], 0, 0, 0, None

    def take(self, convs: int, least: int, lengths: list[int]) -> None:
        self.convs += convs
        self.least = least if self.least is None else min(self.least, least)
        self.lengths = max(self.lengths, lengths, key=len)


def _mark(tree: Node, key: bytes) -> None:
    """Name the nodes on the way to ``key``."""
    digest = sha256()
    names = [digest.digest()[:WIDTH]]
    for at in range(0, len(key), WIDTH):
        digest.update(key[at:at + WIDTH])
        names.append(digest.digest()[:WIDTH])
    node, end = tree, len(tree.path)
    node.sums.names = names
    while end < len(key):
        node = node.children.get(key[end])
        end += 1 + len(node.path)
        node.sums.names = names


def _depths(node: Node, parent: Node | None, end: int) -> range:
    """The numbers of whole turns in prefixes that end between ``parent`` and ``node``."""
    before = end - len(node.path) - 1 if parent else -1
    return range(before // WIDTH + 1, end // WIDTH + 1)


def _parts(tree: Node, first: bytes, last: bytes, number: int) -> Iterator[tuple]:
    """The rows (see ``PART``) of one range's tree, whose nodes hold (conv_id, lengths)."""
    visits = [*tree.walk()]
    for node, _, _ in visits:
        node.sums = Sums()
    _mark(tree, first)
    _mark(tree, last)
    for node, parent, end in reversed(visits):  # from the leaves up
        own, depths = node.sums, _depths(node, parent, end)
        for conv_id, lengths in node.values:
            own.take(1, conv_id, lengths)
        if depths and not own.names and not own.next:
            own.leaves = 1
        if parent:
            parent.sums.take(own.convs, own.least, own.lengths)
            if not depths:
                passed = own.next, own.leaves, own.saved
            elif own.names:
                passed = 0, 0, 0
            else:
                passed = 1, own.leaves, own.saved + (own.convs - 1) * sum(own.lengths[d - 1] for d in depths)
            parent.sums.next += passed[0]
            parent.sums.leaves += passed[1]
            parent.sums.saved += passed[2]
    above: dict[int, tuple] = {}  # node -> least conv_id and name of the result's node at or above it
    for node, parent, end in visits:
        own, depths = node.sums, _depths(node, parent, end)
        over = above[id(parent)] if parent else (None, None)
        rest = (own.convs - 1) * sum(own.lengths[d - 1] for d in depths if d)
        for depth in depths:
            deepest = depth == depths[-1]
            ends = ",".join(str(conv_id) for conv_id, _ in node.values) if deepest and node.values else None
            if own.names:
                sums = (own.next, own.leaves, own.saved) if deepest else (0, 0, 0)
                yield (own.names[depth], over[1], depth, own.least, None, own.convs, *sums, ends,
                       own.lengths[depth - 1] if depth else 0, number)
                over = None, own.names[depth]
            else:
                yield (None, over[1], depth, own.least, over[0], own.convs, own.next if deepest else 1, own.leaves,
                       own.saved + rest, ends, None, number)
                rest -= (own.convs - 1) * own.lengths[depth - 1]
                over = own.least, None
        above[id(node)] = over


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tree, first, last = Node(), None, b""
    for batch in batches:
        for conv_id, last, lengths in zip(*(c.to_pylist() for c in batch.columns)):
            first = last if first is None else first
            tree.at(last).values.append((conv_id, lengths))
    if first is None:
        return
    names = ["path", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", *SUMS, "ends", "length", "range"]
    held = []
    for row in _parts(tree, first, last, TaskContext.get().partitionId()):
        held.append(dict(zip(names, row)))
        if len(held) == 10_000:
            yield pa.RecordBatch.from_pylist(held, PART)
            held = []
    yield pa.RecordBatch.from_pylist(held, PART)


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared nodes with the sums of their whole subtrees, those of shared nodes below included."""
    rows = {row["path"]: row for batch in batches for row in batch.to_pylist()}
    for row in sorted(rows.values(), key=lambda r: -r["depth"]):
        row["n_leaves"] = row["n_leaves"] if row["n_children"] else 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["length"]
        if parent := rows.get(row["parent"]):
            row["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += row["n_leaves"]
            parent["saved_tokens"] += row["saved_tokens"]
    if rows:
        yield pa.RecordBatch.from_pylist([*rows.values()], SHARED)


def nodes(turns: DataFrame, work: str, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: a sequence of turns with which at least one conversation begins, the empty one included.

    ``turns`` has conv_id, turn, role and text; a conversation's turns are in order
    of ``turn`` (null first; ties by role, then by a digest of the text), and a null
    role or text is empty.  Rows without conv_id are left out; repeated rows are
    turns of their own; other columns do not matter.  ``conversations`` may name
    more conv_ids, which have no turns.  No conversations give no rows.

    conv_id and n_convs: the least conversation that begins so, and their number;
    depth: turns; parent_conv_id: the conv_id of the node one turn shorter;
    n_children, n_leaves: nodes one turn longer, and nodes of the subtree that
    have none; saved_tokens: over the subtree, the code points of each node's
    last text times its conversations but one; ends: the conversations that are
    just these turns, ascending, joined by commas (null if there is none).
    ``work`` is a folder that executors share.
    """
    dealt = keyed(turns, conversations).repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    parts = frames.saved(dealt.select("conv_id", "key", "lengths").mapInArrow(_trees, from_arrow_schema(PART)), f"{work}/parts")
    pieces = F.sort_array(F.collect_list(F.when(F.col("ends").isNotNull(), F.struct("range", "ends"))))
    merged = parts.where("path is not null").groupBy("path").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", *SUMS)],
        F.first("length").alias("length"), pieces.alias("pieces"))
    merged = frames.saved(merged.withColumn("ends", F.expr("if(size(pieces) > 0, array_join(pieces.ends, ','), null)")).drop("pieces"),
                          f"{work}/merged")
    sums = merged.select(SHARED.names).coalesce(1).mapInArrow(_added_up, from_arrow_schema(SHARED))
    shared = frames.saved(sums.join(merged.select("path", "ends"), "path"), f"{work}/shared")
    over = bounded_broadcast(shared.select(F.col("path").alias("parent"), F.col("conv_id").alias("over")))
    own = (parts.where("path is null").join(over, "parent", "left")
           .withColumn("parent_conv_id", F.coalesce("over", "parent_conv_id")))
    return shared.select(RESULT).unionByName(own.select(RESULT))
