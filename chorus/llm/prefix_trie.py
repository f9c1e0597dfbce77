"""The prefixes that conversations share, as a tree with totals for every node.

A node stands for a sequence of first turns. Its totals cover all nodes below it, so they travel from the
leaves up: nodes are sorted by reverse level order, and each one passes its totals on to
its parent through a priority queue ordered the same way. Subtrees of few conversations are shards that
go up side by side; the nodes above them then take the totals of the shards' roots.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chorus.llm.common import save

#: A subtree of at most so many conversations is one shard, or of one in so many if that is more.
SHARD_CONVERSATIONS, SHARD_PART = 1000, 10_000
#: Turns of a conversation that one task puts in order together.
BLOCK_TURNS = 4096
#: Waiting totals a queue holds in memory, and how many it reads back at once.
QUEUE_ITEMS, CHUNK_ITEMS = 1 << 18, 1 << 12
NODE, PARENT = ["depth", "n1", "n2"], ["p1", "p2"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]


def number_turns(turns: DataFrame) -> DataFrame:
    """`turns` with `position`, from 0 within each conversation: by turn, null first, then by the other columns."""
    return _running(turns, F.lit(1).cast("long"), F.sum, lambda a, b: a + b, "position").withColumn("position", F.col("position") - 1)


def _running(turns: DataFrame, value, aggregate, join, name: str) -> DataFrame:
    """`turns` with an aggregate over each one and those before it in its conversation.

    A conversation may hold much of the table, so it is handled in blocks of turns, each of which starts from
    the aggregate of those before.
    """
    rows = turns.withColumns({"_block": F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1 << 60)), name: value})
    blocks = rows.groupBy("conv_id", "_block").agg(aggregate(name).alias("_own"))
    earlier = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("conv_id", "_block", aggregate("_own").over(earlier).alias("_before")).where("_before is not null")
    order = ["turn", *(c for c in turns.columns if c not in ("conv_id", "turn"))]
    inside = Window.partitionBy("conv_id", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn(name, aggregate(name).over(inside)).join(before, ["conv_id", "_block"], "left")
            .withColumn(name, F.coalesce(join(F.col(name), F.col("_before")), name)).drop("_block", "_before"))


def prefixes(turns: DataFrame, conversations: DataFrame | None = None, shard_conversations: int | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0) that all conversations share.

    `turns` has conv_id, turn, role and text. Turns are ordered by turn, null first, and
    equal ones by a hash of role and text; repeated rows are turns of their own, and a null role or text counts as
    empty. `conversations` names (conv_id) further ones that may have no turn. Rows with a null conv_id take no part, other columns are
    ignored, and without conversations there are no rows.

    Returns conv_id (the smallest conversation that starts so), depth, parent_conv_id (of the sequence
    without its last turn), n_convs (conversations that start so), n_children (sequences one turn longer),
    n_leaves (those below, or itself, that none continues), saved_tokens (bytes of text
    below and here that need not be handled again: those of a node's last turn for all its conversations but one), and
    ends_sha256, of the conversations that end here: their ids in ascending order, joined by commas.
    """
    own = turns.where("conv_id is not null")
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    slim = own.select("conv_id", "turn", F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), role, text).alias("h2"),
                      F.octet_length(text).cast("long").alias("bytes"))
    slim = save(number_turns(slim), "turns")
    # A node's id is the exclusive or of hashes of its turns with their positions: 128 bits that any block can go on with.
    both = F.struct(*(F.xxhash64("position", h).alias(h) for h in ("h1", "h2")))
    hashed = slim.select("conv_id", F.col("position").alias("turn"), *(both[h].alias(h) for h in ("h1", "h2")), "bytes")
    xor = lambda a, b: a.bitwiseXOR(b)
    paths = _running(_running(hashed, F.col("h1"), F.bit_xor, xor, "n1"), F.col("h2"), F.bit_xor, xor, "n2")
    paths = save(paths.select("conv_id", (F.col("turn") + 1).alias("depth"), "n1", "n2", xor(F.col("n1"), F.col("h1")).alias("p1"),
                              xor(F.col("n2"), F.col("h2")).alias("p2"), "bytes"), "paths")

    everyone = own.select("conv_id") if conversations is None else own.select("conv_id").unionAll(
        conversations.where("conv_id is not null").select("conv_id"))
    everyone = everyone.select(F.col("conv_id").cast("long")).distinct()
    ends = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end"))
    ends = save(everyone.join(ends, "conv_id", "left").select("conv_id", *(F.coalesce(f"end.{c}", F.lit(0).cast("long")).alias(c) for c in NODE)), "ends")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *(F.lit(0).cast("long").alias(c) for c in NODE + PARENT), "conv_id", "n_convs", F.lit(0).cast("long").alias("saved_tokens"))
    nodes = save(paths.groupBy(*NODE).agg(*(F.min(c).alias(c) for c in PARENT), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                          ((F.count("*") - 1) * F.min("bytes")).alias("saved_tokens")).unionByName(root), "nodes")

    totals = _total(nodes, paths, shard_conversations or max(SHARD_CONVERSATIONS, ends.count() // SHARD_PART))
    return (totals.join(_hash_ends(ends), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS,
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def _total(nodes: DataFrame, paths: DataFrame, limit: int) -> DataFrame:
    """`nodes` with TOTALS and parent_conv_id.

    Nodes that more than `limit` conversations share are few: at each depth fewer than conversations / limit. A
    conversation leaves them at its cut, and the next node on its way is the root of its shard.
    """
    big = save(nodes.where((F.col("n_convs") > limit) | (F.col("depth") == 0)), "large-nodes")
    cuts = paths.select("conv_id", *NODE).join(big.select(*NODE), NODE).groupBy("conv_id").agg(F.max("depth").alias("cut"))
    roots = (paths.join(cuts, "conv_id", "left").where(F.col("depth") == F.coalesce("cut", F.lit(0)) + 1)
             .select("conv_id", F.struct(*NODE).alias("shard")))
    none = {c: F.lit(0).cast("long") for c in ("n_children", "n_leaves")}
    small = nodes.where(F.col("n_convs") <= limit).where("depth > 0").join(roots, "conv_id").withColumns(none)
    low = save(_pass_up(small), "shard-totals")
    top = low.where("depth = top")
    sent = top.groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("n1"), F.col("p2").alias("n2")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("sent"))
    high = (big.join(sent, NODE, "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in none})
            .withColumn("saved_tokens", F.col("saved_tokens") + F.coalesce("sent", F.lit(0))).drop("sent")
            .withColumn("shard", F.struct(*(F.lit(0).cast("long").alias(c) for c in NODE))))
    high = save(_pass_up(high), "top-totals")
    parent = lambda rows: rows.select((F.col("depth") + 1).alias("depth"), F.col("n1").alias("p1"), F.col("n2").alias("p2"),
                                      F.col("conv_id").alias("parent_conv_id"))
    key = ["depth", *PARENT]
    # Large nodes may have any number of children, but they are few; the others have at most `limit`.
    return (low.where("depth > top").join(parent(low), key, "left")
            .unionByName(top.unionByName(high).join(parent(high), key, "left")))


def _pass_up(nodes: DataFrame) -> DataFrame:
    """`nodes` with the totals of all below them in their shard; `top` is the depth of the shard's root."""
    columns = [*NODE, *PARENT, "conv_id", "n_convs", *TOTALS]
    rows = nodes.select(F.col("shard.depth").alias("top"), F.col("shard.n1").alias("s1"), F.col("shard.n2").alias("s2"), *columns)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = Queue()
        for batch in batches:
            found = []
            for top, _, _, depth, n1, n2, p1, p2, conv, n, children, leaves, saved in zip(*(c.to_pylist() for c in batch.columns)):
                for more_leaves, more_saved in waiting.take((-depth, n1, n2)):
                    children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
                leaves = leaves or 1
                if depth > top:
                    waiting.put((1 - depth, p1, p2), (leaves, saved))
                found.append((top, depth, n1, n2, p1, p2, conv, n, children, leaves, saved))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["top", *columns])

    order = ["top", "s1", "s2", F.desc("depth"), "n1", "n2"]
    return rows.repartition("top", "s1", "s2").sortWithinPartitions(*order).mapInArrow(
        run, ", ".join(f"{c} long" for c in ["top", *columns]))


class Queue:
    """A priority queue that keeps at most `limit` items in memory and the others in sorted runs.

    The runs lie in unnamed files, like what Spark spills of a sort: they end with the task.
    """

    def __init__(self, limit: int | None = None):
        self.limit = limit or QUEUE_ITEMS
        self.items: list[tuple] = []
        self.runs: list[tuple] = []  # (next item, number, the others)
        self.spilled = 0

    def put(self, key: tuple, value: tuple) -> None:
        heapq.heappush(self.items, (key, value))
        if len(self.items) > self.limit:
            self.items.sort()
            file = tempfile.TemporaryFile()
            for start in range(0, len(self.items), CHUNK_ITEMS):
                pickle.dump(self.items[start:start + CHUNK_ITEMS], file)
            file.seek(0)
            self.items = []
            self.spilled += 1
            self._next(self.spilled, _read(file))

    def _next(self, number: int, run: Iterator[tuple]) -> None:
        for item in islice(run, 1):
            heapq.heappush(self.runs, (item, number, run))

    def take(self, key: tuple) -> Iterator[tuple]:
        """Values of all items with this key, which must be the smallest one."""
        while self.items and self.items[0][0] == key:
            yield heapq.heappop(self.items)[1]
        while self.runs and self.runs[0][0][0] == key:
            item, number, run = heapq.heappop(self.runs)
            self._next(number, run)
            yield item[1]


def _read(file) -> Iterator[tuple]:
    with file:
        while True:
            try:
                yield from pickle.load(file)
            except EOFError:
                return


def _hash_ends(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) of nodes where conversations end: a hash that runs over their ids as they come."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            found = []
            for *at, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if at != node:
                    if node:
                        found.append((*node, digest.hexdigest()))
                    node, digest = at, hashlib.sha256(str(conv).encode())
                else:
                    digest.update(f",{conv}".encode())
            yield _ends_batch(found)
        if node:
            yield _ends_batch([(*node, digest.hexdigest())])

    return ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(
        run, "depth long, n1 long, n2 long, ends_sha256 string")


def _ends_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 3 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], [*NODE, "ends_sha256"])
