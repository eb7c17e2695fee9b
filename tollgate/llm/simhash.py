"""SimHash near-duplicate detection by anchor points of a covering code.

Two fingerprints that differ in at most ``max_bits`` of 64 bits differ in at most one bit of one
of ``max_bits // 2 + 1`` blocks. The anchors of a block are the words of a covering code: its first
bits form a Hamming code, the others are free, so every value lies within one bit of exactly one
anchor, its home. Each distinct fingerprint is sent to all anchors within that radius plus the one
bit that a partner may differ in, and each anchor compares the fingerprints at home there with all
that were sent to it. No pair within ``max_bits`` is missed.

The number of anchors of a block is fixed, so with more fingerprints each would hold more. The
fingerprint is then cut into more blocks, and two or three of them together serve as one: they are
longer, have more anchors, and some choice of them still differs in one bit at most. Each fingerprint
is sent to more anchors, but compared with fewer others."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.operators.graph import connected_components
from tollgate.operators.joins import sized_broadcast
from tollgate.tables.locations import stored

BITS = 64
SEED = 42
# Pairs compared at once; bounds the memory of a task.
COMPARED_AT_ONCE = 2_000_000
# What it costs to send a fingerprint to an anchor, in comparisons of two fingerprints.
SENDING_COST = 50


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of a text as a signed number.

    Letters A-Z are lower-cased and words are runs without ASCII white space. Each shingle of
    ``shingle_words`` words (a shorter text is one shingle) is hashed with XXH64, and a bit is set
    when more than half of the hashes have it. A text without words has fingerprint 0."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - last].tolist(), ends[last:].tolist())),
                         np.uint64, len(words) - last)
    counts = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``id`` and ``fingerprint`` (long) of every row; a NULL text counts as empty."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_column).alias("id"), simhash(F.coalesce(F.col(text_column), F.lit(""))).alias("fingerprint"))


class Block:
    """Some bits of the fingerprint, from one or more ``ranges``, and the covering code over them."""

    def __init__(self, number: int, ranges: Sequence[tuple[int, int]]):
        self.number, self.ranges = number, ranges
        self.width = width = sum(end - start for start, end in ranges)
        check_bits = min(5, (width + 1).bit_length() - 1)
        if check_bits < 3:
            raise ValueError("blocks need at least 7 bits: choose fewer differing bits")
        column = [i + 1 if i + 1 < 2**check_bits else 0 for i in range(width)]
        near = [0] + [1 << i for i in range(width)] + [1 << i | 1 << j for i in range(width) for j in range(i)]
        syndrome = [self._syndrome_of(m, column) for m in near]
        self.column = column
        # For each syndrome: what to flip to reach every anchor within two bits, the home anchor first.
        self.flips = [np.array([m for m, s in zip(near, syndrome) if s == want], np.uint64) for want in range(2**check_bits)]

    @staticmethod
    def _syndrome_of(value: int, column: list[int]) -> int:
        found = 0
        for i, c in enumerate(column):
            found ^= c * (value >> i & 1)
        return found

    def value(self, prints: np.ndarray) -> np.ndarray:
        """The block's bits of each fingerprint as one number."""
        value, at = np.zeros(len(prints), np.uint64), 0
        for start, end in self.ranges:
            value |= (prints >> np.uint64(start) & np.uint64((1 << end - start) - 1)) << np.uint64(at)
            at += end - start
        return value

    def anchors(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """(positions in ``prints``, anchors, whether they are the homes) for all anchors near them."""
        value = self.value(prints)
        syndrome = np.zeros(len(value), np.int64)
        for i, c in enumerate(self.column):
            syndrome ^= c * (value >> np.uint64(i) & np.uint64(1)).astype(np.int64)
        for want, flips in enumerate(self.flips):
            at = np.flatnonzero(syndrome == want)
            for k, flip in enumerate(flips):
                yield at, value[at] ^ flip, k == 0


def blocks(max_bits: int, together: int = 1) -> list[Block]:
    """All choices of ``together`` blocks out of as many as it takes for one choice to differ in one bit
    at most: were the best choice to differ in two, all would add up to more than ``max_bits``."""
    n = max_bits // 2 + 1 if together == 1 else max_bits + together - 1
    edges = [BITS * i // n for i in range(n + 1)]
    cut = list(zip(edges, edges[1:]))
    return [Block(i, chosen) for i, chosen in enumerate(combinations(cut, together))]


def best_blocks(max_bits: int, points: int) -> list[Block]:
    """The blocks that make ``points`` distinct fingerprints cheapest to compare."""

    def cost(parts: list[Block]) -> float:
        sent = [sum(map(len, p.flips)) / len(p.flips) for p in parts]
        met = sum(s * points * len(p.flips) / 2.0**p.width for s, p in zip(sent, parts))
        return SENDING_COST * sum(sent) + met

    long_enough = [1] + [t for t in (2, 3) if BITS // (max_bits + t - 1) * t >= 7]
    return min((blocks(max_bits, together) for together in long_enough), key=cost)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that keep connected what the links (a, b) connect: one per value besides the smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        for end in (a, b):
            np.minimum.at(label, label[end], least)
            np.minimum.at(label, end, least)
        label = label[label]
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def links_at_anchors(anchor: np.ndarray, home: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare the fingerprints at home at each anchor with all that were sent there; rows of an
    anchor lie together."""
    prints = prints.view(np.uint64)  # of a signed number, NumPy counts the bits of its absolute value
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    size = np.diff(np.append(first, len(anchor)))
    group = np.repeat(np.arange(len(first)), size)
    homes = np.flatnonzero(home & (size[group] > 1))
    found_a, found_b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    pairs_before = np.concatenate([[0], np.cumsum(size[group[homes]])])
    at = 0
    while at < len(homes):
        to = max(at + 1, int(np.searchsorted(pairs_before, pairs_before[at] + COMPARED_AT_ONCE, "right")) - 1)
        some, count = homes[at:to], size[group[homes[at:to]]]
        left = np.repeat(some, count)
        right = np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[group[some]], count)
        close = (np.bitwise_count(prints[left] ^ prints[right]) <= max_bits) & (left != right)
        a, b = forest(prints[left[close]], prints[right[close]])
        found_a.append(a)
        found_b.append(b)
        at = to
    return forest(np.concatenate(found_a), np.concatenate(found_b))


def near_links(prints: DataFrame, max_bits: int, parts: Sequence[Block] | None = None) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fingerprint``) that connect all
    those within ``max_bits`` bits of each other, directly or through others."""
    parts = parts or best_blocks(max_bits, prints.count())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for part in parts:
                for at, anchor, home in part.anchors(values.view(np.uint64)):
                    if len(at):
                        yield pa.RecordBatch.from_pydict({
                            "anchor": anchor.astype(np.int64) * len(parts) + part.number,
                            "home": np.full(len(at), home), "fingerprint": values[at]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in chain(batches, [None]):
            table = rest if batch is None else pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            if table is None:
                return
            anchor = table["anchor"].to_numpy()
            # The last anchor of a batch may go on in the next one.
            whole = len(anchor) if batch is None else int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
            rest = table.slice(whole)
            if whole:
                a, b = links_at_anchors(anchor[:whole], table["home"].to_numpy()[:whole],
                                        table["fingerprint"].to_numpy()[:whole], max_bits)
                yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    sent = prints.select("fingerprint").mapInArrow(send, "anchor long, home boolean, fingerprint long")
    return (sent.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "a long, b long").distinct())


def simhash_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4,
                       max_bits: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked: they differ in at most ``max_bits``
    bits, directly or through other documents. Returns one row per input row: the identifier,
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest identifier of its group.

    NULL, empty and blank texts have fingerprint zero and are linked like any other. NULL
    identifiers count only where a group has no other. Equal fingerprints are one point of the
    search, so large groups of copies add nothing to it. Other columns of ``docs`` are ignored."""
    prints = stored(fingerprints(docs, id_column, text_column, shingle_words), "simhash-fingerprints")
    points = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-points")
    nodes = connected_components(near_links(points, max_bits), "a", "b")
    linked = stored(points.join(nodes, F.col("fingerprint") == F.col("node")).select("fingerprint", "component", "first_id"),
                    "simhash-linked")
    first = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    merged = stored(linked.join(first, "component").select("fingerprint", "component_id"), "simhash-components")
    of_point = (points.join(sized_broadcast(merged), "fingerprint", "left")
                .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))
    return (prints.join(sized_broadcast(of_point), "fingerprint")
            .select(F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))
