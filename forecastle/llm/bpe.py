"""Byte-level BPE encoding and decoding with segment trees.

A piece of text starts as single bytes. Every step merges the adjacent pair whose joined
bytes have the lowest rank, the leftmost of equals, until no pair has a rank. A segment tree
over the byte positions holds each live pair's rank, so its root is the next merge; a merge
changes three leaves and the path above each.

Pieces of similar length share one NumPy array of trees and take their steps together. Pieces
repeat often, so each task keeps those it has encoded, up to a limit.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from forecastle.llm.common import per_text, text_rows

# Splits text into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ID_BITS = 21
NO_PAIR = np.iinfo(np.int64).max
# Leaves worked on at once, text whose new pieces are encoded together, and encoded pieces
# that a task remembers.
NODES_AT_ONCE = 500_000
CHARS_AT_ONCE = 2_000_000
REMEMBERED_PIECES = 400_000


class BytePairEncoder:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file, given as its bytes."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in rank_file.splitlines() if line)}
        if max(self.ranks.values()) >= 1 << ID_BITS:
            raise ValueError(f"ranks must be below {1 << ID_BITS}")
        self.split = regex.compile(pattern).findall
        self.token_bytes = {str(rank): token for token, rank in self.ranks.items()}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << ID_BITS | right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.encoded: dict[str, str] = {}

    def leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, shift: int) -> np.ndarray:
        """Tree values of adjacent tokens: rank first, then position; ``NO_PAIR`` if unranked."""
        pair = left << ID_BITS | right
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[found] == pair) & (right >= 0), self.pair_ranks[found] << shift | at, NO_PAIR)

    def merge(self, pieces: list[bytes], width: int) -> list[list[int]]:
        """Token ids of pieces of at most ``width`` bytes, a power of two."""
        shift = width.bit_length() - 1
        n = len(pieces)
        size = np.fromiter(map(len, pieces), np.int64, n)
        filled = np.arange(width + 1) < size[:, None]
        tokens = np.full((n, width + 1), -1, np.int64)  # the last column stands for "none"
        tokens[filled] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.minimum(np.arange(1, width + 2), size[:, None])
        after[after >= size[:, None]] = width
        before = np.tile(np.arange(-1, width), (n, 1))
        before[:, 0] = width
        tree = np.full((n, 2 * width), NO_PAIR, np.int64)
        tree[:, width:] = self.leaves(tokens[:, :-1], tokens[:, 1:], np.arange(width), shift)
        tree[:, width:][~filled[:, :-1]] = NO_PAIR
        level = width
        while level > 1:
            np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2], out=tree[:, level // 2 : level])
            level //= 2

        def put(rows: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
            node = at + width
            tree[rows, node] = values
            while width > 1 and node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] != NO_PAIR) if width > 1 else np.empty(0, np.int64)
        while len(rows):
            best = tree[rows, 1]
            left = best & (width - 1)
            right = after[rows, left]
            follower = after[rows, right]
            tokens[rows, left] = best >> shift
            tokens[rows, right] = -1
            after[rows, left] = follower
            has = follower < width
            before[rows[has], follower[has]] = left[has]
            put(rows, right, np.full(len(rows), NO_PAIR))
            put(rows, left, self.leaves(tokens[rows, left], tokens[rows, follower], left, shift))
            previous = before[rows, left]
            has = previous < width
            if has.any():
                r, p = rows[has], previous[has]
                put(r, p, self.leaves(tokens[r, p], tokens[r, left[has]], p, shift))
            rows = rows[tree[rows, 1] != NO_PAIR]
        live = tokens[:, :-1] >= 0
        ids, ends = tokens[:, :-1][live].tolist(), np.cumsum(live.sum(1)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces and remember each one's ids as text."""
        by_width: dict[int, list[str]] = {}
        for piece in pieces:
            data = piece.encode()
            whole = self.ranks.get(data)
            if whole is not None:
                self.encoded[piece] = str(whole)
            else:
                by_width.setdefault(1 << (len(data) - 1).bit_length(), []).append(piece)
        for width, group in by_width.items():
            step = max(1, NODES_AT_ONCE // width)
            for i in range(0, len(group), step):
                block = group[i : i + step]
                for piece, ids in zip(block, self.merge([p.encode() for p in block], width), strict=True):
                    self.encoded[piece] = ",".join(map(str, ids))

    def encode(self, texts: list[str]) -> Iterator[str]:
        """Each text's token ids in decimal, joined by commas."""
        at = 0
        while at < len(texts):
            block, size = [], 0
            while at < len(texts) and (not block or size < CHARS_AT_ONCE):
                block.append(self.split(texts[at]))
                size += len(texts[at])
                at += 1
            if len(self.encoded) > REMEMBERED_PIECES:
                self.encoded.clear()
            self.learn(set().union(*block).difference(self.encoded))
            for pieces in block:
                yield ",".join(map(self.encoded.__getitem__, pieces))

    def decode(self, ids: str) -> bytes:
        """The bytes of token ids written as by ``encode``."""
        return b"".join([self.token_bytes[i] for i in ids.split(",")]) if ids else b""


@functools.lru_cache(maxsize=2)
def _open_encoder(rank_file: bytes, pattern: str) -> BytePairEncoder:
    return BytePairEncoder(rank_file, pattern)


def encode_texts(
    docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """One row per input row: ``id`` and ``token_ids``, an array of ints.

    ``rank_path`` is a ``.tiktoken`` rank file on the driver; its content, a few megabytes at
    most, travels to the tasks. A null or empty text has no tokens. Repeated rows are encoded
    one by one; further columns are ignored.
    """
    with open(rank_path, "rb") as file:
        rank_file = file.read()

    def encode(texts: list[str]) -> dict[str, pa.Array]:
        encoder = _open_encoder(rank_file, pattern)
        ids = [[int(i) for i in x.split(",")] if x else [] for x in encoder.encode(texts)]
        return {"token_ids": pa.array(ids, pa.list_(pa.int32()))}

    return per_text(text_rows(docs, id_col, text_col), "token_ids array<int>", encode)


def round_trip(
    docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """One row per input row: ``id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    Encodes each text and decodes the ids again. The hashes, in hexadecimal, are of the ids in
    decimal joined by commas and of the decoded bytes; they show that two encoders agree
    without moving the ids. Nulls, repeats and further columns are treated as in
    ``encode_texts``.
    """
    with open(rank_path, "rb") as file:
        rank_file = file.read()

    def digest(texts: list[str]) -> dict[str, pa.Array]:
        encoder = _open_encoder(rank_file, pattern)
        counts, ids_sha256, decoded_sha256 = [], [], []
        for ids in encoder.encode(texts):
            counts.append(ids.count(",") + 1 if ids else 0)
            ids_sha256.append(hashlib.sha256(ids.encode()).hexdigest())
            decoded_sha256.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
        return {
            "n_tokens": pa.array(counts, pa.int64()),
            "ids_sha256": pa.array(ids_sha256, pa.string()),
            "decoded_sha256": pa.array(decoded_sha256, pa.string()),
        }

    columns = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return per_text(text_rows(docs, id_col, text_col), columns, digest)
