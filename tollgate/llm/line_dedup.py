"""Removing lines that many documents share.

Two Bloom filters find the lines worth looking at: one holds the hashes seen once, the other those
seen again. Every task fills a pair for what it reads; when two pairs meet, a bit set in both first
filters counts as seen again. Only lines that the second filter suspects are shuffled, where their
digests are counted exactly and the document that keeps them is chosen."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.operators.joins import sized_broadcast
from tollgate.tables.locations import stored

WHITE_SPACE = b" \t\n\v\f\r"
PROBES = 3
# Bits of a filter for each document, and the bounds of its size.
BITS_PER_DOCUMENT, LEAST_BITS, MOST_BITS = 256, 1 << 20, 1 << 28


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A line without white space at its ends and with A-Z lower-cased, or ``None`` if that leaves
    fewer than ``min_chars`` code points."""
    key = line.strip(WHITE_SPACE).lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode("utf-8", "surrogatepass")) < min_chars):
        return None
    return key


def probes(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """The bits of a filter that stand for each hash: one row per hash."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return (hashes[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) & np.uint64(n_bits - 1)


class SeenTwice:
    """The pair of filters: ``once`` and ``again``, as arrays of bits packed in bytes."""

    def __init__(self, n_bits: int, once: np.ndarray | None = None, again: np.ndarray | None = None):
        self.n_bits = n_bits
        self.once = np.zeros(n_bits // 8, np.uint8) if once is None else once
        self.again = np.zeros(n_bits // 8, np.uint8) if again is None else again

    @staticmethod
    def holds(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
        return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(1)

    @staticmethod
    def put(bits: np.ndarray, at: np.ndarray) -> None:
        np.bitwise_or.at(bits, (at >> np.uint64(3)).ravel(), np.left_shift(1, at & np.uint64(7)).astype(np.uint8).ravel())

    def add(self, hashes: np.ndarray) -> None:
        hashes, counts = np.unique(hashes, return_counts=True)
        at = probes(hashes, self.n_bits)
        self.put(self.again, at[(counts > 1) | self.holds(self.once, at)])
        self.put(self.once, at)

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        return self.holds(self.again, probes(hashes, self.n_bits))

    def packed(self) -> tuple[bytes, bytes]:
        return zlib.compress(self.once, 1), zlib.compress(self.again, 1)

    @classmethod
    def unpacked(cls, n_bits: int, pair: tuple[bytes, bytes]) -> SeenTwice:
        return cls(n_bits, *(np.frombuffer(bytearray(zlib.decompress(x)), np.uint8) for x in pair))

    def merge(self, other: SeenTwice) -> SeenTwice:
        return SeenTwice(self.n_bits, self.once | other.once, self.again | other.again | (self.once & other.once))


def seen_twice(docs: DataFrame, text_column: str, min_chars: int, n_bits: int) -> SeenTwice:
    """The filters over all lines of all documents, merged in a tree; a document counts once for a
    line that it repeats."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = SeenTwice(n_bits)
        for batch in batches:
            hashes = [xxhash.xxh64_intdigest(key) for text in batch.column(0).to_pylist()
                      for key in {line_key(x, min_chars) for x in text.encode("utf-8").split(b"\n")} - {None}]
            filters.add(np.array(hashes, np.uint64))
        once, again = filters.packed()
        yield pa.RecordBatch.from_pydict({"once": [once], "again": [again]})

    def merge(a: tuple[bytes, bytes], b: tuple[bytes, bytes]) -> tuple[bytes, bytes]:
        return SeenTwice.unpacked(n_bits, a).merge(SeenTwice.unpacked(n_bits, b)).packed()

    filled = docs.select(F.col(text_column).alias("text")).dropna().mapInArrow(fill, "once binary, again binary").rdd.map(tuple)
    empty = SeenTwice(n_bits).packed()
    return SeenTwice.unpacked(n_bits, filled.treeAggregate(empty, merge, merge, depth=2))


def drop_shared_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 40,
                      min_documents: int = 5) -> DataFrame:
    """Remove lines of at least ``min_chars`` characters that at least ``min_documents`` documents
    hold, except from the document with the largest identifier among them.

    Lines are compared without white space at their ends and without regard to the case of A-Z.
    Returns one row per input row: the identifier, ``n_lines`` before, ``n_dropped`` and
    ``kept_text``. A NULL or empty text is one empty line. Rows that share an identifier are one
    document; rows without one lose shared lines and never keep them. Other columns are ignored.

    The filters grow with the number of documents up to ``MOST_BITS``; a corpus that overfills them
    only sends more lines to the exact count."""
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    n_bits = min(MOST_BITS, max(LEAST_BITS, 1 << (docs.count() * BITS_PER_DOCUMENT).bit_length()))
    packed = docs.sparkSession.sparkContext.broadcast(seen_twice(texts, "text", min_chars, n_bits).packed())

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = SeenTwice.unpacked(n_bits, packed.value)
        for batch in batches:
            keys = [list({line_key(x, min_chars) for x in t.encode("utf-8").split(b"\n")} - {None})
                    for t in batch.column(1).to_pylist()]
            flat = [k for some in keys for k in some]
            row = np.repeat(np.arange(len(keys)), [len(some) for some in keys])
            chosen = np.flatnonzero(filters.suspects(np.array([xxhash.xxh64_intdigest(k) for k in flat], np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row[chosen])), pa.array([digest(flat[i]) for i in chosen], pa.binary())], ["id", "line"])

    id_type = texts.schema["id"].dataType.simpleString()
    lines = stored(texts.mapInArrow(suspected, f"id {id_type}, line binary"), "suspected-lines")
    shared = stored(lines.distinct().groupBy("line").agg(F.count(F.lit(1)).alias("n_documents"), F.max("id").alias("keeper"))
                    .where(F.col("n_documents") >= min_documents), "shared-lines")
    drops = stored(lines.distinct().join(sized_broadcast(shared), "line").where("NOT id <=> keeper")
                   .groupBy("id").agg(F.collect_set("line").alias("lines")), "lines-to-drop")

    @F.arrow_udf("struct<n_lines:bigint,n_dropped:bigint,kept_text:string>")
    def without(texts: pa.Array, lines: pa.Array) -> pa.Array:
        rows = []
        for text, drop in zip(texts.to_pylist(), lines.to_pylist()):
            every = text.split("\n")
            kept = every
            if drop:
                drop = set(drop)
                kept = [x for x in every if (k := line_key(x.encode("utf-8"), min_chars)) is None or digest(k) not in drop]
            rows.append((len(every), len(every) - len(kept), "\n".join(kept)))
        n_lines, n_dropped, kept_text = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept_text, pa.string())],
                                          ["n_lines", "n_dropped", "kept_text"])

    found = texts.join(sized_broadcast(drops.withColumnRenamed("id", "of")), F.col("id").eqNullSafe(F.col("of")), "left")
    return found.select(F.col("id").alias(id_column), without("text", "lines").alias("r")).select(id_column, "r.*")


def digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()
