"""Packing documents into fixed-length training sequences along a space-filling curve.

Each document becomes a vector of hashed character runs, projected to three dimensions.
Sorted by the Hilbert key of that point, similar documents lie next to each other and
share sequences. The sort splits over tasks by key ranges, and each range is packed on
its own without gaps.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.encoding import json_encoder
from shoplens.llm.workers import map_documents

BUCKETS, AXES, BITS = 256, 3, 10
PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
    "doc_tokens bigint, sequence_id bigint, offset bigint"
)


def document_points(texts: Iterable[str]) -> np.ndarray:
    """One grid point per text, near for texts that share many runs of four bytes."""
    directions = np.random.default_rng(11).standard_normal((BUCKETS, AXES))
    vectors = []
    for text in texts:
        data = text.encode()
        runs = np.ndarray(len(data), "<u4", data + b"\0\0\0", strides=1)  # one from each byte on
        vectors.append(np.bincount((runs * np.uint32(2654435761)) >> 24, minlength=BUCKETS))
    counts = np.array(vectors, float).reshape(-1, BUCKETS)
    lengths = np.linalg.norm(counts, axis=1, keepdims=True)
    projected = counts / np.maximum(lengths, 1) @ directions
    cells = 1 << BITS
    return np.clip((np.tanh(projected) + 1) / 2 * cells, 0, cells - 1).astype(np.int64)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``points`` (coordinates below 2**bits).

    Follows Skilling, "Programming the Hilbert curve" (2004), for all rows at once.
    """
    axes = [points[:, i].copy() for i in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> level & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swap)
            if i:
                axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis ^ turn) >> level & 1
    return keys


def cut(pieces: list[tuple], sizes: Iterator[int]) -> Iterator[list[tuple]]:
    """Cut consecutive (doc_id, start, ids, doc_tokens) pieces into runs of the given sizes."""
    run, room = [], next(sizes, 0)
    for doc_id, start, ids, doc_tokens in pieces:
        while len(ids):
            run.append((doc_id, start, ids[:room], doc_tokens))
            taken = len(run[-1][2])
            start, ids, room = start + taken, ids[taken:], room - taken
            if not room:
                yield run
                run, room = [], next(sizes, 0)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``length`` tokens; one row per piece.

    Every document, ended by ``end_id``, lies in one or more pieces; a NULL or empty text
    is that id alone. All sequences are full, but for the last tokens of each key range:
    these fill sequences whose sizes are powers of two, so that nothing is padded. Equal
    texts share a key, and rows of one key can go to several ranges.
    """

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(key=hilbert_keys(document_points(batch["text"]), BITS))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = json_encoder(tokenizer), array("I", [end_id]).tobytes()
        number = TaskContext.get().partitionId() << 40
        rest: list[tuple] = []

        def rows(runs: Iterator[list[tuple]]) -> pd.DataFrame:
            nonlocal number
            found = []
            for run in runs:
                offset = 0
                for doc_id, start, ids, doc_tokens in run:
                    found.append((doc_id, start, len(ids), zlib.crc32(ids), doc_tokens, number, offset))
                    offset += len(ids)
                number += 1
            names = [column.split()[0] for column in PIECES.split(", ")]
            return pd.DataFrame(found, columns=names)

        for batch in batches:
            ids = (np.frombuffer(x + end, "<u4") for x in encoder.encode(batch["text"]))
            pieces = rest + [(doc_id, 0, x, len(x)) for doc_id, x in zip(batch["doc_id"], ids)]
            total = sum(len(x[2]) for x in pieces)
            full = total // length
            left = total - full * length
            sizes = [length] * full + [left] * (left > 0)
            runs = list(cut(pieces, iter(sizes)))
            rest = runs.pop() if left else []
            yield rows(iter(runs))
        left = sum(len(x[2]) for x in rest)
        yield rows(cut(rest, (1 << i for i in reversed(range(left.bit_length())) if left >> i & 1)))

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed = map_documents(texts, place, "doc_id bigint, text string, key bigint")
    order = ["key", "doc_id", F.xxhash64("text")]
    return map_documents(placed.repartitionByRange(*order).sortWithinPartitions(*order), pack, PIECES)
