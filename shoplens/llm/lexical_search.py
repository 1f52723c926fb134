"""Ranked lexical search for many items at once, sharing what their terms have in common.

Items of a query set repeat each other's terms. Pairs of terms that several items share are
joined into one node, then pairs of such nodes, and so on, which gives a graph where every
node stands for a set of terms (:class:`SharedTerms`). A batch of documents adds up the
scores of each node once; an item's scores are the sum of its few top nodes.

Scores are whole numbers, so the order of additions can't change them.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

# Letters and digits of ASCII, in lower case, and all bytes of other characters make up terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
TOP = 20
BLOCK_CHARS = 4_000_000  # text of the items that are ranked in one pass over the documents
BATCH_CELLS = 4_000_000  # scores that a task holds at once

POSTINGS = "doc_id bigint, n bigint, terms binary, times binary"
RANKED = "item_id bigint, doc_id bigint, score bigint"


def terms(text: str | None) -> list[bytes]:
    """Maximal runs of letters, digits and other characters beyond ASCII; only A-Z is lower-cased."""
    return (text or "").encode().translate(TERM_BYTES).split()


class SharedTerms:
    """A graph of partial sums that the items of a query set share.

    Nodes up to ``n_terms`` are single terms; each later one is the sum of the two nodes in
    ``parts``. ``items`` lists the nodes that make up each item.
    """

    def __init__(self, items: list[list[int]], n_terms: int):
        self.n_terms, self.parts = n_terms, []
        # A term that an item repeats is another member each time, backed by the same node.
        members = [{(t, k) for t, n in Counter(item).items() for k in range(n)} for item in items]
        holders: dict[tuple, set[int]] = defaultdict(set)
        for i, own in enumerate(members):
            for member in own:
                holders[member].add(i)
        # Only members of several items can be shared.
        shared = {m for m, held in holders.items() if len(held) > 1}
        pairs: Counter = Counter()
        for own in members:
            ordered = sorted(own & shared)
            pairs.update((a, b) for i, a in enumerate(ordered) for b in ordered[i + 1 :])
        waiting = [(-n, pair) for pair, n in pairs.items() if n > 1]
        heapq.heapify(waiting)
        while waiting:
            count, (a, b) = heapq.heappop(waiting)
            both = holders[a] & holders[b]
            if len(both) < 2:
                continue
            if len(both) < -count:  # some items have used one of the two since
                heapq.heappush(waiting, (-len(both), (a, b)))
                continue
            node = (n_terms + len(self.parts), 0)
            self.parts.append((a[0], b[0]))
            neighbours: Counter = Counter()
            for i in both:
                members[i] -= {a, b}
                neighbours.update(m for m in members[i] if len(holders[m]) > 1)
                members[i].add(node)
            holders[a] -= both
            holders[b] -= both
            holders[node] = both
            for other, n in neighbours.items():
                if n > 1:
                    heapq.heappush(waiting, (-n, (other, node)))
        self.items = [sorted(node for node, _ in own) for own in members]

    def __len__(self) -> int:
        return self.n_terms + len(self.parts)

    def sums(self, scores: np.ndarray) -> Iterator[np.ndarray]:
        """Each item's sums, given ``scores`` (nodes, documents) with the terms' rows filled in."""
        for node, (a, b) in enumerate(self.parts, start=self.n_terms):
            np.add(scores[a], scores[b], out=scores[node])
        for nodes in self.items:
            yield scores[nodes].sum(axis=0)


def _postings(index: dict[bytes, int]):
    """Every document's length and how often it has each term of ``index``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                own = Counter(map(index.get, words))
                own.pop(None, None)
                lengths.append(len(words))
                found.append(np.fromiter(own.keys(), "<i4", len(own)).tobytes())
                times.append(np.fromiter(own.values(), "<i4", len(own)).tobytes())
            columns = [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(found, pa.binary()), pa.array(times, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    return run


def _document_frequencies(n_terms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_terms, np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(x.as_py() for x in batch["terms"]), "<i4"), minlength=n_terms)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["term", "df"])

    return run


def _top_documents(graph: SharedTerms, item_ids: list, weights: np.ndarray, total_docs: int, total_terms: int, top: int):
    """The best ``top`` documents of a task for each item."""
    last = np.iinfo(np.int64).max
    rows_at_once = max(1, BATCH_CELLS // max(1, len(graph)))

    def best(ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(scores) > top:  # the ranking itself sees only what can be among the best
            least = np.partition(scores, len(scores) - top)[len(scores) - top]
            ids, scores = ids[scores >= least], scores[scores >= least]
        order = np.lexsort((ids, -scores))[:top]
        return ids[order], scores[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(item_ids)
        for whole in batches:
            for start in range(0, whole.num_rows, rows_at_once):
                batch = whole.slice(start, rows_at_once)
                ids = batch["doc_id"].fill_null(last).to_numpy()
                found = [np.frombuffer(x.as_py(), "<i4") for x in batch["terms"]]
                term = np.concatenate(found).astype(np.int64)
                tf = np.frombuffer(b"".join(x.as_py() for x in batch["times"]), "<i4").astype(np.int64)
                m = 75 + 25 * batch["n"].to_numpy() * total_docs // max(1, total_terms)
                row = np.repeat(np.arange(len(ids)), [len(f) for f in found])
                scores = np.zeros((len(graph), len(ids)), np.int64)
                scores[term, row] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[row]))
                for i, sums in enumerate(graph.sums(scores)):
                    hit = sums > (kept[i][1][-1] - 1 if len(kept[i][1]) == top else 0)
                    if hit.any():
                        kept[i] = best(np.append(kept[i][0], ids[hit]), np.append(kept[i][1], sums[hit]))
        for item, (ids, scores) in zip(item_ids, kept):
            columns = [pa.array([item] * len(ids), pa.int64()), pa.array(ids, mask=ids == last), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return run


def _rank_block(docs: DataFrame, items: list[tuple], top: int) -> DataFrame:
    """Candidates for one block of items (item_id, text): each task's best documents."""
    found = [terms(text) for _, text in items]
    index = {t: i for i, t in enumerate(sorted({t for own in found for t in own}))}
    postings = stored(docs.select("doc_id", "text").mapInArrow(_postings(index), POSTINGS), "postings")
    total_docs, total_terms = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequencies = postings.select("terms").mapInArrow(_document_frequencies(len(index)), "term bigint, df bigint")
    held = dict(frequencies.groupBy("term").agg(F.sum("df")).collect())  # at most one row per term of the items
    weights = [math.floor(1000 * math.log((2 * total_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(index))]
    graph = SharedTerms([[index[t] for t in own] for own in found], len(index))
    rank = _top_documents(graph, [i for i, _ in items], np.array(weights, np.int64), total_docs, total_terms, top)
    return postings.mapInArrow(rank, RANKED)


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents of each item: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text. A term's weight falls with the
    documents that hold it, and its occurrences count for less in long documents. Only scores
    above 0 are ranked, equal ones by doc_id (rows without one last). An item without terms
    and an empty table have no ranks. Items are taken in blocks of about ``BLOCK_CHARS``
    characters, each with its own pass over the documents.
    """
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    texts = items.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"))
    ranked = None
    for block in range(blocks):
        rows = [(r.item_id, r.text) for r in texts.where(F.col("block") == block).collect()]
        found = _rank_block(docs, sorted(rows, key=str), top)
        ranked = found if ranked is None else ranked.unionByName(found)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranks = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranks.select("item_id", "rank", "doc_id", "score")
