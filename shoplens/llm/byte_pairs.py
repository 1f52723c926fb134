"""Byte-level BPE encoding and decoding with a rank file.

A piece of text starts as single bytes. Again and again the adjacent pair with the
lowest rank, leftmost among equals, becomes one token. A segment tree over the byte
positions keeps that pair at its root; a merge changes the pairs of the two live
neighbours only, so it costs a logarithmic update and long pieces stay cheap.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.encoding import PIECES, UNSETTLED, Encoder, cut_before_blanks, settled_pattern
from shoplens.llm.workers import map_documents

DIGESTS = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


class BytePairs:
    """The merges and tokens of one rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._none = max(ranks.values()) + 1

    def encode(self, piece: str) -> list[int]:
        """Ids of one match of the split pattern."""
        data = piece.encode()
        whole = self.ranks.get(data)
        return self.merge(data) if whole is None else [whole]

    def merge(self, data: bytes) -> list[int]:
        """Ids of the tokens that merging leaves of ``data``."""
        n, rank_of, none = len(data), self.ranks.get, self._none
        size = 1 << (n - 1).bit_length()
        # A leaf holds rank * size + position, so the least leaf is the leftmost lowest pair.
        worst = none * size
        tree = [worst] * (2 * size)
        for i in range(n - 1):
            tree[size + i] = rank_of(data[i : i + 2], none) * size + i
        for i in range(size - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b
        after, before = list(range(1, n + 2)), list(range(-1, n))
        while tree[1] < worst:
            left = tree[1] % size
            right = after[left]
            end = after[left] = after[right]
            before[end] = left
            changed = [(right, worst), (left, rank_of(data[left : after[end]], none) * size + left if end < n else worst)]
            first = before[left]
            if first >= 0:
                changed.append((first, rank_of(data[first:end], none) * size + first))
            for position, value in changed:
                i = size + position
                while tree[i] != value:  # above a node that stays the same, all do
                    tree[i] = value
                    if i == 1:
                        break
                    other = tree[i ^ 1]
                    if other < value:
                        value = other
                    i >>= 1
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[data[i : after[i]]])
            i = after[i]
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def load_ranks(path: str) -> tuple[BytePairs, Encoder]:
    """The merges of a rank file (base64 token and rank per line) and an encoder that remembers chunks."""
    with open(path, "rb") as lines:
        pairs = BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})
    settled, others = settled_pattern(PIECES).findall, regex.compile(PIECES).findall
    return pairs, Encoder(cut_before_blanks, lambda chunk: (settled if chunk.isascii() or not UNSETTLED.search(chunk) else others)(chunk), pairs.encode)


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode every text of ``docs`` (doc_id, text); one row per input row.

    ids_sha256 is over the ids as little-endian unsigned 32-bit integers, decoded_sha256
    over the bytes that they decode to. A NULL text counts as empty: no ids, no bytes.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, encoder = load_ranks(rank_file)
        for batch in batches:
            rows = [
                (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest())
                for ids in encoder.encode(batch["text"])
                for decoded in [pairs.decode(np.frombuffer(ids, "<u4").tolist())]
            ]
            result = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            result.insert(0, "doc_id", batch["doc_id"])
            yield result

    return map_documents(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), digest, DIGESTS)
