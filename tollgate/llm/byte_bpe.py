"""Byte-level BPE encoding and decoding with a given table of merge ranks.

A text is split by a pattern and every piece is merged on its own. Nearly all pieces are words, for which a plain
list of pair ranks is quickest. For long pieces a segment tree over the byte
positions of a piece holds the rank of the pair that starts there; its root is the leftmost pair
of the lowest rank. A merge updates the merged position and its two live neighbours, each in
logarithmic time, so a piece of any length costs n log n."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How the vocabulary's texts were split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Pieces whose ids a worker remembers; it forgets all of them when there are more. Longer pieces are rare.
REMEMBERED_PIECES, LONGEST_REMEMBERED = 250_000, 64
SHORT_PIECE, LONG_PIECE, LONG_TEXT = 1 << 7, 1 << 12, 1 << 20
NO_PAIR = 1 << 62


def merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """As :func:`merge_piece`, in a time that grows with the square of the length."""
    rank_of = ranks.get
    starts = list(range(len(piece) + 1))  # of the tokens, and the end
    pairs = [rank_of(piece[i:i + 2], NO_PAIR) for i in range(len(piece) - 1)]
    while pairs and (least := min(pairs)) != NO_PAIR:
        i = pairs.index(least)
        del starts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = rank_of(piece[starts[i]:starts[i + 2]], NO_PAIR)
        if i:
            pairs[i - 1] = rank_of(piece[starts[i - 1]:starts[i + 1]], NO_PAIR)
    return [ranks[piece[a:b]] for a, b in zip(starts, starts[1:])]


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> Sequence[int]:
    """The ids of one piece: merge the leftmost pair of the lowest rank until no pair has one."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    if len(piece) <= SHORT_PIECE:
        return merge_short(piece, ranks)
    n = size = len(piece)
    after = range(1, n + 1)  # where the token that starts at a position ends
    before = range(-1, n - 1)  # where the token to its left starts
    rank_of = ranks.get
    if n < LONG_PIECE:
        after, before, tree = list(after), list(before), [NO_PAIR] * (2 * size)
    else:  # a quarter of the memory, and a little slower
        after, before, tree = array("i", after), array("i", before), array("q", [NO_PAIR]) * (2 * size)
    for i in range(n - 1):
        rank = rank_of(piece[i:i + 2])
        if rank is not None:
            tree[size + i] = rank << 32 | i
    for node in range(size - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b

    while (least := tree[1]) != NO_PAIR:
        left = least & 0xFFFFFFFF
        right = after[left]
        end = after[left] = after[right]
        changed = [(right, NO_PAIR)]
        if end < n:
            before[end] = left
            rank = rank_of(piece[left:after[end]])
            changed.append((left, NO_PAIR if rank is None else rank << 32 | left))
        else:
            changed.append((left, NO_PAIR))
        start = before[left]
        if start >= 0:
            rank = rank_of(piece[start:end])
            changed.append((start, NO_PAIR if rank is None else rank << 32 | start))
        for position, value in changed:
            node = size + position
            while tree[node] != value:
                tree[node] = value
                if node == 1:
                    break
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
    ids, at = array("i"), 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class Codec:
    """Encodes and decodes with one rank file; remembers the ids (as int32 bytes) of pieces it has seen."""

    class _Pieces(dict):
        def __init__(self, ranks: dict[bytes, int]):
            self.ranks = ranks

        def __missing__(self, piece: str) -> bytes:
            ids = array("i", merge_piece(piece.encode(), self.ranks)).tobytes()
            if len(piece) <= LONGEST_REMEMBERED:
                self[piece] = ids
            return ids

    def __init__(self, rank_lines: bytes, pattern: str):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pattern = regex.compile(pattern)
        self.pieces = self._Pieces(self.ranks)

    def encode(self, text: str) -> np.ndarray:
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces.clear()
        # A list of all pieces is quicker but takes many times the memory of the text.
        pieces = self.pattern.findall(text) if len(text) < LONG_TEXT else (m[0] for m in self.pattern.finditer(text))
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(rank_lines: bytes, pattern: str) -> Codec:
    """The codec of this worker for a rank file."""
    return Codec(rank_lines, pattern)


def read_ranks(folder: str | None = None, file: str = RANKS_FILE) -> bytes:
    """The lines of a rank file (base64 token and rank); the folder defaults to the one that the
    environment variable TOKENIZER_DIR names. It is read once, where the job is built, and
    travels to the tasks with their code."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as lines:
        return lines.read()


def encode(text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids (array of int) of a text column. A NULL or empty text has no tokens. Special
    tokens are not recognised: their strings are ordinary text."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        own = codec(ranks, pattern)
        ids = [own.encode(t) for t in texts.to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *ids]))

    return encoded(F.coalesce(text, F.lit("")))


def encode_and_check(text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """``struct<token_ids array<int>, decodes boolean>``: the ids of a text and whether decoding them
    gives it back. One worker does both, which takes less memory than :func:`encode` and
    :func:`decode` in turn."""

    @F.arrow_udf("struct<token_ids:array<int>,decodes:boolean>")
    def checked(texts: pa.Array) -> pa.Array:
        own = codec(ranks, pattern)
        ids, decodes = [], []
        for text in texts.to_pylist():
            ids.append(own.encode(text))
            decodes.append(own.decode(ids[-1].tolist()) == text.encode())
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *ids]))
        return pa.StructArray.from_arrays([lists, pa.array(decodes, pa.bool_())], ["token_ids", "decodes"])

    return checked(F.coalesce(text, F.lit("")))


def decode(ids: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes (binary) that an array of token ids stands for. NULL ids count as none; an id
    outside the table fails the job."""

    @F.arrow_udf("binary")
    def decoded(tokens: pa.Array) -> pa.Array:
        own = codec(ranks, pattern)
        values, offsets = tokens.values.to_numpy(), tokens.offsets.to_numpy().tolist()
        return pa.array([own.decode(values[a:b].tolist()) for a, b in zip(offsets, offsets[1:])], pa.binary())

    return decoded(F.coalesce(ids, F.array().cast("array<int>")))
