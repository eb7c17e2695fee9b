"""A trie over the turns of conversations, built as a burst trie.

Every conversation starts in one container, under the root. A container that holds too many different
conversations bursts: its head becomes a node of its own and the conversations move on by their next
turn, each into the container under that turn. What is left are heads, which hold the frequent
beginnings, and containers of bounded size. Spark deals the containers out, sorts the conversations in
each, and one sweep over the sorted rows gives all nodes below a head. The figures of the heads are then
added up from below, level by level.

Equal conversations are one row from the start, so a text that is copied very often weighs no more than
any other."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.operators.joins import sized_broadcast
from tollgate.tables.locations import stored

# Different conversations that a container holds before it bursts.
CONTAINER_SIZE = 2000
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_SWEPT = ("head binary, top boolean, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string")


def turn_key(role: Column, text: Column) -> Column:
    """What a turn is known by in the trie: a digest of role and text, and the length of the text in code
    points. NULLs are empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    said = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.struct(F.unhex(F.left(F.sha2(said, 256), F.lit(32))).alias("key"), F.length(text).alias("chars"))


def distinct_sequences(conversations: DataFrame) -> DataFrame:
    """One row per different sequence of turns: ``turns``, ``first`` (smallest identifier), ``copies`` and
    ``ends`` (digest of all identifiers in ascending order, joined by commas).

    The identifiers of a sequence pass through one task in sorted order, one batch at a time."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_sequence, ids = None, hashlib.sha256()
        for batch in chain(batches, [None]):
            done = []
            if batch is not None and batch.num_rows:
                sequences, numbers = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                starts = [i for i, s in enumerate(sequences) if i == 0 or s != sequences[i - 1]]
                for a, b in zip(starts, [*starts[1:], len(sequences)]):
                    joined = ",".join(map(str, numbers[a:b])).encode()
                    if sequences[a] == open_sequence:
                        ids.update(b"," + joined)
                        continue
                    if open_sequence is not None:
                        done.append((open_sequence, ids.hexdigest()))
                    open_sequence, ids = sequences[a], hashlib.sha256(joined)
            elif batch is None and open_sequence is not None:
                done.append((open_sequence, ids.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in done], pa.binary()), pa.array([e for _, e in done], pa.string())],
                                             ["sequence", "ends"])

    joined_keys = F.array_join(F.transform("turns", lambda t: F.hex(t["key"])), ",")
    keyed = stored(conversations.select("conv_id", "turns", F.unhex(F.sha2(joined_keys, 256)).alias("sequence")), "trie-conversations")
    ends = keyed.select("sequence", "conv_id").repartition("sequence").sortWithinPartitions("sequence", "conv_id").mapInArrow(
        digest, "sequence binary, ends string")
    return (keyed.groupBy("sequence").agg(F.first("turns").alias("turns"), F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("copies"))
            .join(ends, "sequence").drop("sequence"))


def burst(sequences: DataFrame, container_size: int) -> tuple[DataFrame, list[DataFrame]]:
    """Deal the sequences to containers of at most ``container_size``. Returns the sequences with their
    ``head`` (a digest of the turns above the container) and ``depth``, the number of these turns, and for
    every depth the heads that burst: ``head``, ``up`` (the head above) and ``chars`` of its last turn.

    ``ended`` marks a sequence that has no turn left below the head that burst. There are as many rounds as
    turns in the longest beginning that more than ``container_size`` sequences share."""
    moving = stored(sequences.select("*", F.lit(b"").alias("head"), F.lit(None).cast("binary").alias("up"), F.lit(0).alias("depth")),
                    "trie-containers")
    settled, heads = [], []
    last_turn = F.get("turns", F.col("depth") - 1)["chars"]
    while True:
        full = stored(moving.groupBy("head").agg(F.count(F.lit(1)).alias("n"), F.first("up").alias("up"), F.first(last_turn).alias("chars"))
                      .where(F.col("n") > container_size).drop("n"), "trie-heads")
        if full.isEmpty():
            settled.append(moving.withColumn("ended", F.lit(False)))
            return _all(settled), heads
        heads.append(full)
        bursting = sized_broadcast(full.select("head"))
        ended = F.size("turns") == F.col("depth")
        settled.append(moving.join(bursting, "head", "left_anti").withColumn("ended", F.lit(False)))
        in_full = moving.join(bursting, "head", "left_semi")
        settled.append(in_full.where(ended).withColumn("ended", F.lit(True)))
        below = F.unhex(F.sha2(F.concat("head", F.get("turns", F.col("depth"))["key"]), 256))
        moving = stored(in_full.where(~ended).select(*sequences.columns, below.alias("head"), F.col("head").alias("up"),
                                                     (F.col("depth") + 1).alias("depth")), "trie-containers")


def _all(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


class _Node:
    __slots__ = ("above", "chars", "children", "convs", "depth", "ends", "first", "leaves", "saved")

    def __init__(self, depth: int, chars: int, above: _Node | None):
        self.depth, self.chars, self.above = depth, chars, above
        self.first, self.convs, self.children, self.leaves, self.saved, self.ends = None, 0, 0, 0, 0, NO_ENDS

    def add(self, first: int, convs: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.convs += convs

    def close(self) -> None:
        """Take in what is now known about everything below, and pass it on to the node above."""
        self.leaves = self.leaves or 1
        self.saved += (self.convs - 1) * self.chars
        if self.above:
            self.above.add(self.first, self.convs)
            self.above.children += 1
            self.above.leaves += self.leaves
            self.above.saved += self.saved


def sweep(sequences: Iterator[tuple[int, list[bytes], list[int], int, int, str]]) -> list[_Node]:
    """All nodes of a container from its sorted sequences: (depth of the head, keys and code points of all
    turns, smallest identifier, copies, digest of the identifiers). The first node is the head."""
    nodes: list[_Node] = []
    path: list[_Node] = []
    before: list[bytes] = []
    for depth, keys, chars, first, copies, ends in sequences:
        if not path:
            path = [_Node(depth, chars[depth - 1] if depth else 0, None)]
            nodes.append(path[0])
        shared = depth
        while shared < min(len(keys), len(before)) and keys[shared] == before[shared]:
            shared += 1
        while path[-1].depth > shared:
            path.pop().close()
        for at in range(shared, len(keys)):
            path.append(_Node(at + 1, chars[at], path[-1]))
            nodes.append(path[-1])
        path[-1].add(first, copies)
        path[-1].ends = ends
        before = keys
    while path:
        path.pop().close()
    return nodes


def _sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple[bytes, tuple]]:
        for batch in batches:
            for r in batch.to_pylist():
                yield r["head"], (r["depth"], [t["key"] for t in r["turns"]], [t["chars"] for t in r["turns"]], r["first"], r["copies"], r["ends"])

    def swept(head: bytes, container: list[tuple]) -> pa.RecordBatch:
        nodes = sweep(iter(container))
        values = [(n.first, n.depth, n.above.first if n.above else None, n.convs, n.children, n.leaves, n.saved) for n in nodes]
        numbers = [pa.array(column, pa.int64()) for column in zip(*values)]
        return pa.RecordBatch.from_arrays(
            [pa.array([head] * len(nodes), pa.binary()), pa.array(np.arange(len(nodes)) == 0), *numbers, pa.array([n.ends for n in nodes], pa.string())],
            ["head", "top", *NODE])

    head, container = None, []
    for at, row in rows():
        if at != head and container:
            yield swept(head, container)
            container = []
        head = at
        container.append(row)
    if container:
        yield swept(head, container)


def conversation_trie(conversations: DataFrame, container_size: int = CONTAINER_SIZE) -> DataFrame:
    """One row per node of the trie over all conversations: every different sequence of first turns.

    ``conversations`` has ``conv_id`` (long) and ``turns``, an array of :func:`turn_key`; a NULL array counts as
    empty. Returns ``conv_id`` (smallest member: a conversation that begins with the node's turns), ``depth``,
    ``parent_conv_id`` (NULL for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without
    children in its subtree, itself included), ``saved_tokens`` (code points that sharing saves in its subtree: for
    each node, those of its last turn for every member but one) and ``ends_sha256`` (digest of the members
    without further turns, or of nothing).

    Rows that repeat an identifier are conversations of their own. No conversations give no nodes. Other
    columns are ignored."""
    no_turns = F.array().cast(conversations.schema["turns"].dataType)
    sequences = distinct_sequences(conversations.select("conv_id", F.coalesce("turns", no_turns).alias("turns")))
    placed, heads = burst(sequences, container_size)
    placed = placed.select("head", "up", "depth", "turns", "first", "copies", "ends", "ended")
    sorted_rows = placed.where("NOT ended").drop("ended", "up").repartition("head").sortWithinPartitions("head", "turns")
    swept = stored(sorted_rows.mapInArrow(_sweep_containers, _SWEPT), "trie-nodes")
    if not heads:
        return swept.select(*NODE)
    tops = swept.where("top").join(placed.where("NOT ended").select("head", "up").distinct(), "head")
    # Heads that burst, from the lowest on: the sums of what lies directly below.
    figures = ["head", "up", *[c for c in NODE if c != "parent_conv_id"]]
    below, burst_nodes = stored(tops.select(*figures), "trie-tops"), []
    leaf_heads = below
    for depth in reversed(range(len(heads))):
        ended = placed.where(F.col("ended") & (F.col("depth") == depth)).select(
            F.col("head").alias("up"), F.col("first").alias("conv_id"), F.col("copies").alias("n_convs"), F.lit(0).alias("child"),
            F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"), F.col("ends").alias("ends_sha256"))
        children = below.where(F.col("depth") == depth + 1).select("up", "conv_id", "n_convs", F.lit(1).alias("child"), "n_leaves", "saved_tokens",
                                                                   F.lit(None).cast("string").alias("ends_sha256"))
        sums = (children.unionByName(ended).groupBy(F.col("up").alias("head"))
                .agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
                     F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below"), F.max("ends_sha256").alias("ends_sha256")))
        saved = F.col("below") + (F.col("n_convs") - 1) * F.coalesce("chars", F.lit(0))
        own = stored(sums.join(heads[depth], "head").select(
            "head", "up", "conv_id", F.lit(depth).cast("long").alias("depth"), "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")), "trie-burst-nodes")
        burst_nodes.append(own)
        below = leaf_heads.unionByName(own)
    upper = _all(burst_nodes)
    parents = sized_broadcast(upper.select(F.col("head").alias("up"), F.col("conv_id").alias("parent_conv_id")))
    return swept.where("NOT top").select(*NODE).unionByName(leaf_heads.unionByName(upper).join(parents, "up", "left").select(*NODE))
