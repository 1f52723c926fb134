"""Tokens of two tokenizers aligned over the bytes of the same text.

Both tokenizers cover the bytes of a text. Wherever a token of each ends at the same byte,
the two id lists are cut, which gives groups such as one id here for two ids there. Tokens
that end together are linked; counting the links of a whole corpus tells which ids stand
for each other most often, for instance to carry embeddings over to a new vocabulary.

Texts are aligned in pieces cut before blanks and line breaks, where both tokenizers
always start a new token, and each worker keeps the alignment of the pieces it has seen.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoplens.llm.storage import stored
from shoplens.llm.workers import worker_cache
from shoplens.session import run_token

# A word with the white space before it, and further words after white space of other kinds.
PIECES = re.compile(r"\n(?=\S)|\s*+\S++(?:[^\S \n]\s*+\S++)*+(?:[^\S \n]\s*+\Z)?|\s+")
WORD = re.compile(r" ?\S+")
REMEMBERED = 100_000  # pieces after which a worker forgets those that it has not met since the last time
TOGETHER = 100  # texts whose new pieces are aligned at once

ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, links binary"
PAIRS = "a bigint, b bigint, links bigint"
BEST = "n_best bigint, count_sum bigint"


def common_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two token lists, given the byte at which each token ends, so that both cuts lie at the same byte."""
    place = np.searchsorted(b_ends, a_ends)
    place[place == len(b_ends)] = 0
    both = np.flatnonzero(b_ends[place] == a_ends)
    return both + 1, place[both] + 1


def group_order(cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of both lists' tokens in one list that holds each group's first tokens and then its second ones."""
    sizes_a, sizes_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    before_a = np.arange(cuts_a[-1]) + np.repeat(cuts_b - sizes_b, sizes_a)
    return before_a, np.arange(cuts_b[-1]) + np.repeat(cuts_a, sizes_b)


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Aligns a byte-level tokenizer (a) with a SentencePiece model (b)."""

    def __init__(self, byte_level_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        self.a = Tokenizer.from_file(byte_level_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_file)
        alphabet = byte_level_alphabet()
        spelt = {i: bytes(alphabet[c] for c in t) if alphabet.keys() >= set(t) else t.encode() for t, i in self.a.get_vocab().items()}
        self.a_bytes = [spelt.get(i, b"") for i in range(max(spelt) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        if any(re.search("[^▁]▁|\n", p) for p in pieces):
            raise ValueError("the model has tokens that reach across a blank or a line break")
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in spelt]) for spelt in (self.a_bytes, self.b_bytes))
        # Every id as it is written inside a group and, in the second half, at the end of its side.
        self.a_shown = [f"{i}{mark}" for mark in ",|" for i in range(len(self.a_bytes))]
        self.b_shown = [f"{i}{mark}" for mark in ",;" for i in range(len(self.b_bytes))]
        self.line_break = self.a.encode("\n", add_special_tokens=False).ids
        self.known: dict[str, tuple | None] = {}
        self.earlier: dict[str, tuple | None] = {}

    def _learn(self, pieces: list[str]) -> None:
        """Align new pieces, plain words all at once."""
        words = [p for p in pieces if WORD.fullmatch(p)]
        if words:
            self._align_lines(words)
        for piece in set(pieces).difference(words):
            self._align_lines([piece])

    def _align_lines(self, pieces: list[str]) -> None:
        """Align pieces encoded as lines of one text; ``None`` marks those whose tokens don't spell them.

        A line break is always a token of its own, and keeps the second tokenizer from adding a blank.
        """
        lines = "\n" + "\n".join(pieces)
        if len(pieces) == 1:  # on its own, since it may hold white space that the line break would join
            a = self.line_break + self.a.encode(pieces[0], add_special_tokens=False).ids
        else:
            a = self.a.encode_batch_fast([lines], add_special_tokens=False)[0].ids  # leaves out offsets
        b = self.b.encode(lines)[1:]
        if not b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == lines.encode():
            if len(pieces) == 1:
                self.known[pieces[0]] = None
            else:
                for piece in pieces:
                    self._align_lines([piece])
            return
        a, b = np.array(a), np.array(b)
        cuts_a, cuts_b = common_cuts(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        # Tokens have at least one byte each, so of every group just the last two end together.
        last_a, last_b = a[cuts_a - 1], b[cuts_b - 1]
        codes = self.code(last_a, last_b).astype("<u8").tobytes()
        breaks = np.flatnonzero((last_a == a[0]) & (last_b == b[0])) if len(pieces) > 1 else np.zeros(1, int)
        shown = self._shown(a, b, cuts_a, cuts_b)
        ends = np.append(breaks[1:], len(cuts_a))
        n_a, n_b = cuts_a[ends - 1] - cuts_a[breaks], cuts_b[ends - 1] - cuts_b[breaks]
        first, last = (cuts_a + cuts_b)[breaks], (cuts_a + cuts_b)[ends - 1]
        columns = (v.tolist() for v in (n_a, n_b, breaks + 1, ends, first, last))
        for piece, in_a, in_b, g, end, x, y in zip(pieces, *columns):
            self.known[piece] = in_a, in_b, end - g, "".join(shown[x:y]), codes[8 * g : 8 * end]

    def _shown(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> list[str]:
        """The tokens of both lists group by group; joined, they read like ``5,6|7;8|9,10;``."""
        at_a, at_b = group_order(cuts_a, cuts_b)
        ends_a, ends_b = np.zeros(len(a), int), np.zeros(len(b), int)
        ends_a[cuts_a - 1], ends_b[cuts_b - 1] = len(self.a_shown) // 2, len(self.b_shown) // 2
        shown = np.empty(len(a) + len(b), object)
        shown[at_a] = list(map(self.a_shown.__getitem__, (a + ends_a).tolist()))
        shown[at_b] = list(map(self.b_shown.__getitem__, (b + ends_b).tolist()))
        return shown.tolist()

    def code(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a * len(self.b_bytes) + b

    def _recall(self, pieces: set[str]) -> None:
        """Have all ``pieces`` in ``known``, learning those not met lately."""
        new = pieces.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.earlier, self.known = self.known, {}
            new = pieces
        unknown = new.difference(self.earlier)
        self.known.update((p, self.earlier[p]) for p in new - unknown)
        if unknown:
            self._learn(list(unknown))

    def aligned(self, texts: list[str | None]) -> Iterator[tuple]:
        """The columns ``ALIGNED`` of each text, which starts with a blank for both tokenizers."""
        split = [PIECES.findall(" " + text) if text else [] for text in texts]
        self._recall(set().union(*split))
        for pieces in split:
            found = list(map(self.known.__getitem__, pieces))
            if not found or None in found:
                yield 0, 0, 0, 0, "", b""
                continue
            n_a, n_b, n_groups, shown, codes = zip(*found)
            links = b"".join(codes)
            digest = hashlib.sha256("".join(shown)[:-1].encode()).hexdigest()
            yield sum(n_a), sum(n_b), sum(n_groups), len(links) // 8, digest, links


def _with(batch: pa.RecordBatch, columns: str, values: list[tuple]) -> pa.RecordBatch:
    """``batch`` without its text or links, and with further columns."""
    kept = [c for c in batch.schema.names if c not in ("text", "links")]
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in columns.split(", ")))
    added = [pa.array(v, kinds[t]) for v, t in zip(zip(*values) if values else [[]] * len(names), types)]
    return pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *added], [*kept, *names])


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and the columns ``ALIGNED``.

    ``links`` holds a code for every pair of tokens that end together, as unsigned 64-bit
    numbers: id of the first tokenizer times the second one's vocabulary size plus its id.
    ``groups_sha256`` digests the groups, written like ``5,6|7;8|9,10``. A text that is
    null or empty, or that one tokenizer can't spell, has no tokens and an empty digest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_cache(f"{byte_level_file} {piece_file}", lambda: Aligner(byte_level_file, piece_file))
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(start, TOGETHER)
                yield _with(part, ALIGNED, list(aligner.aligned(part["text"].to_pylist())))

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id bigint, {ALIGNED}")


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """How often each pair of ids is linked: a, b, links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for part in _parts(batches, 2_000):
            new, times = np.unique(_codes(part)[0], return_counts=True)
            codes, place = np.unique(np.concatenate([codes, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, times]), len(codes)).astype(np.int64)
        ids = [codes // np.uint64(b_size), codes % np.uint64(b_size)]
        yield pa.RecordBatch.from_arrays([*(pa.array(i.astype(np.int64)) for i in ids), pa.array(counts)], ["a", "b", "links"])

    return aligned.select("links").mapInArrow(run, PAIRS).groupBy("a", "b").agg(F.sum("links").alias("links"))


def _parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """``batches`` in parts of at most ``rows`` rows, since working on links takes several times their size."""
    return (batch.slice(start, rows) for batch in batches for start in range(0, batch.num_rows, rows))


def _codes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all rows in one array, and where each row's codes start and the last one's end."""
    links = batch["links"].cast(pa.large_binary())
    _, offsets, data = links.buffers()
    ends = np.frombuffer(offsets, np.int64)[links.offset : links.offset + len(links) + 1]
    codes = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view("<u8") if data else np.empty(0, np.uint64)
    return codes, (ends - ends[0]) // 8


class LinkCounts:
    """Finds the rows of many codes in the sorted array ``codes``.

    Each code has a slot by hash. Where several share one, the most frequent holds it and
    the others are searched for, which few links need.
    """

    SLOT_BITS = 21

    def __init__(self, codes: np.ndarray, counts: np.ndarray, best: np.ndarray):
        self.codes, self.counts, self.best = codes, counts, best
        self.slots = np.zeros(1 << self.SLOT_BITS, np.int32)
        rarest_first = np.argsort(counts, kind="stable")
        self.slots[self._slot(codes[rarest_first])] = rarest_first  # the last one written stays

    def _slot(self, codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.SLOT_BITS)

    def rows(self, codes: np.ndarray) -> np.ndarray:
        found = self.slots[self._slot(codes)]
        others = np.flatnonzero(self.codes[found] != codes) if len(codes) else []
        if len(others):
            found[others] = np.searchsorted(self.codes, codes[others])
        return found


def alignment_summary(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Alignment of every document, and how it agrees with the corpus.

    Per row of ``docs``: doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best (links to the id
    that the second tokenizer's id has most often, ties included) and count_sum (how often the
    corpus has each link, summed over the document's links). An empty table gives no rows.

    Of two ids that end together one spells an ending of the other. The vocabularies therefore
    bound the number of pairs by the sum of their tokens' lengths, about half a million
    for 50,000 and 32,000 tokens, however large the corpus; that table is broadcast.
    """
    aligned = stored(align_documents(docs, byte_level_file, piece_file), "aligned")
    b_size = SentencePieceProcessor(model_file=piece_file).get_piece_size()
    pairs = pair_counts(aligned, b_size).toPandas()
    pairs["best"] = pairs["links"] == pairs.groupby("b")["links"].transform("max")
    pairs["code"] = (pairs["a"] * b_size + pairs["b"]).astype("uint64")
    pairs = pairs.sort_values("code")
    run_name = run_token()  # workers outlive a run, and its counts mustn't serve the next
    shared = docs.sparkSession.sparkContext.broadcast(tuple(pairs[c].to_numpy() for c in ("code", "links", "best")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Takes the place of the aligned pieces, which this worker no longer needs.
        known = worker_cache(f"link counts {run_name}", lambda: LinkCounts(*shared.value))
        for part in _parts(batches, 500):
            codes, ends = _codes(part)
            place = known.rows(codes)
            sums = [np.append(0, np.cumsum(v[place], dtype=np.int64)) for v in (known.best, known.counts)]
            yield _with(part, BEST, list(zip(*((s[ends[1:]] - s[ends[:-1]]).tolist() for s in sums))))

    kept = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
    return aligned.mapInArrow(run, f"{kept}, {BEST}")
