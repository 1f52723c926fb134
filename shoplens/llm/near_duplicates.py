"""Exact similarity join of documents on five-word shingles, with signature trees.

Two documents link when their shingle sets have a Jaccard similarity of 75 % or more.

1. Shingles of all documents are dealt to buckets by hash, which finds those that occur
   in several documents. A document with fewer than 75 % of such shingles has no partner.
2. The others are ordered by rarity. Linked documents share one of their rarest 25 %
   (prefix filter), which gathers possible partners in clusters; common passages don't
   connect anything, being last in the order.
3. In a cluster, a signature tree finds the links: its nodes hold the combined token
   bitmap and the size range of their documents, and pairs of nodes are left out when
   even their largest possible overlap is too small, or when they are connected already.

Documents with equal sets count once until the end. Nothing is capped or sampled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.storage import stored
from shoplens.llm.workers import worker_cache

WORDS = 5
REMEMBERED = 250_000
BATCH_SHINGLES = 1_000_000  # shingles that a task holds at once
BUCKET_CHARS = 8_000_000  # text per bucket of the shingle count
CLUSTER_PART = 4_000  # documents of a cluster that one task compares
NO_ID = np.iinfo(np.int64).min
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)

CHUNKS = "bucket int, batch bigint, owners binary, hashes binary, counts binary, ids binary, sizes binary, digests binary"
DOCUMENTS = "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>, shared binary"
EDGES = "a bigint, b bigint"


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of ``text``.

    A-Z is lower-cased and words end at blanks, tabs and line breaks. Shorter texts have
    one shingle, the whole; texts without words none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    known = worker_cache("word hashes", _WordHashes)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    if len(hashes) < WORDS:
        hashes = np.append(hashes, np.zeros(WORDS - len(hashes), np.uint64))
    n = len(hashes) - WORDS + 1
    mixed = hashes[:n] * MULTIPLIERS[0]
    for i in range(1, WORDS):
        mixed ^= mixed >> np.uint64(29)
        mixed = (mixed + hashes[i : n + i]) * MULTIPLIERS[i]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _shingle_chunks(buckets: int):
    """Deals the shingles of each task's documents to buckets, packed in arrays."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = TaskContext.get().partitionId() << 24
        ids, sizes, digests, sets, owners, held, known = [], [], [], [], [], 0, set()

        def flush() -> pd.DataFrame:
            columns = [c.split()[0] for c in CHUNKS.split(", ")]
            rows = [(-1 - batch % buckets, batch, None, None, None, np.array(ids, "<i8").tobytes(), np.array(sizes, "<i8").tobytes(), b"".join(digests))]
            if sets:
                hashes = np.concatenate(sets)
                owner = np.repeat(np.array(owners, "<u2"), [len(s) for s in sets])
                bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.uint32)
                order = np.argsort(bucket, kind="stable")
                low, owner = hashes[order].astype("<u4"), owner[order]
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
                rows += [
                    (b, batch, owner[x:y].tobytes(), low[x:y].tobytes(), None, None, None, None)
                    for b, (x, y) in enumerate(zip(ends[:-1], ends[1:]))
                    if y > x
                ]
            return pd.DataFrame(rows, columns=columns)

        for frame in frames:
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                found = shingle_hashes(text)
                digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                if len(found) and digest not in known:
                    known.add(digest)
                    sets.append(found)
                    owners.append(len(ids))
                    held += len(found)
                ids.append(NO_ID if pd.isna(doc_id) else int(doc_id))
                sizes.append(len(found))
                digests.append(digest)
                if held >= BATCH_SHINGLES or len(ids) == 1 << 16:
                    yield flush()
                    batch, held = batch + 1, 0
                    ids, sizes, digests, sets, owners, known = [], [], [], [], [], set()
        if ids:
            yield flush()

    return run


def _keep_shared(key: tuple, chunks: pd.DataFrame) -> pd.DataFrame:
    """Of one bucket's shingles those that several documents have, with how many (as a power of two)."""
    if key[0] < 0:
        return chunks
    hashes = [np.frombuffer(x, "<u4") for x in chunks["hashes"]]
    ends = np.cumsum([0, *map(len, hashes)])
    _, group, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    times = times[group]
    weight = np.ceil(np.log2(times)).astype(np.uint8)
    shared = times > 1
    parts = [slice(a, b) for a, b in zip(ends[:-1], ends[1:])]
    chunks = chunks.assign(
        owners=[np.frombuffer(o, "<u2")[shared[p]].tobytes() for o, p in zip(chunks["owners"], parts)],
        hashes=[h[shared[p]].tobytes() for h, p in zip(hashes, parts)],
        counts=[weight[p][shared[p]].tobytes() for p in parts],
    )
    return chunks[chunks["counts"].map(len) > 0]


def _with_keys(_: tuple, chunks: pd.DataFrame) -> pd.DataFrame:
    """The documents of one batch; those that can have a partner with their rarest shared shingles."""
    meta = chunks[chunks["bucket"] < 0].iloc[0]
    ids, sizes = np.frombuffer(meta["ids"], "<i8"), np.frombuffer(meta["sizes"], "<i8")
    digests = [meta["digests"][i : i + 16] for i in range(0, 16 * len(ids), 16)]
    keys, shared = [None] * len(ids), [None] * len(ids)
    parts = chunks[chunks["bucket"] >= 0]
    if len(parts):
        owner = np.concatenate([np.frombuffer(x, "<u2") for x in parts["owners"]])
        weight = np.concatenate([np.frombuffer(x, np.uint8) for x in parts["counts"]])
        value = np.concatenate([np.frombuffer(h, "<u4").astype(np.int64) | b << 32 for h, b in zip(parts["hashes"], parts["bucket"])])
        order = np.lexsort((value, weight, owner))
        owner, value = owner[order], value[order]
        ends = np.searchsorted(owner, np.arange(len(ids) + 1))
        for i in np.flatnonzero(100 * np.diff(ends) >= 75 * np.maximum(sizes, 1)):
            own = value[ends[i] : ends[i + 1]]
            # Shingles of this document alone come first in the order of rarity.
            prefix = sizes[i] + (-75 * sizes[i] // 100) + 1 - (sizes[i] - len(own))
            keys[i], shared[i] = own[:prefix], np.sort(own).tobytes()
    frame = pd.DataFrame({"doc_id": ids, "n_shingles": sizes, "digest": digests, "keys": keys, "shared": shared})
    return frame.astype({"doc_id": "Int64"}).assign(doc_id=lambda f: f["doc_id"].mask(f["doc_id"] == NO_ID))


class SignatureTree:
    """Links the documents of one cluster by a dual traversal of a tree over them."""

    BITS = 1024

    def __init__(self, nodes: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], labels: np.ndarray):
        order = sorted(range(len(nodes)), key=lambda i: (sizes[i], sets[i][:4].tolist()))
        self.nodes, self.sizes = nodes[order], sizes[order]
        self.sets = [sets[i] for i in order]
        n = len(order)
        first = {}
        self.parent = [first.setdefault(label, i) for i, label in enumerate(labels[order])]
        self.links: list[tuple[int, int]] = []
        # Node i has the children 2i and 2i + 1; documents are the leaves from ``width`` on.
        self.width = width = 1 << (n - 1).bit_length()
        self.bitmaps, self.extra = [0] * (2 * width), [0] * (2 * width)
        self.least, self.most = [1 << 60] * (2 * width), [0] * (2 * width)
        for i, own in enumerate(self.sets):
            bits = np.zeros(self.BITS, np.uint8)
            bits[own % self.BITS] = 1
            self.bitmaps[width + i] = int.from_bytes(np.packbits(bits).tobytes(), "big")
            self.extra[width + i] = len(own) - int(bits.sum())
            self.least[width + i] = self.most[width + i] = int(self.sizes[i])
        for i in range(width - 1, 0, -1):
            a, b = 2 * i, 2 * i + 1
            self.bitmaps[i] = self.bitmaps[a] | self.bitmaps[b]
            self.extra[i] = max(self.extra[a], self.extra[b])
            self.least[i], self.most[i] = min(self.least[a], self.least[b]), max(self.most[a], self.most[b])
        self.whole = [-1] * (2 * width)  # a document of the node if all are connected
        for i in range(n):
            self.whole[width + i] = i

    def _root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def _connected(self, a: int, b: int) -> bool:
        return self.whole[a] >= 0 and self.whole[b] >= 0 and self._root(self.whole[a]) == self._root(self.whole[b])

    def _possible(self, a: int, b: int) -> bool:
        """Whether any document below ``a`` can have a link to one below ``b``."""
        if 100 * self.most[a] < 75 * self.least[b] or 100 * self.most[b] < 75 * self.least[a]:
            return False
        overlap = (self.bitmaps[a] & self.bitmaps[b]).bit_count() + min(self.extra[a], self.extra[b])
        return 175 * overlap >= 75 * (self.least[a] + self.least[b])

    def _across(self, a: int, b: int) -> None:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            if self._connected(a, b) or not self._possible(a, b):
                continue
            if a < self.width:
                waiting += [(x, y) for x in (2 * a + 1, 2 * a) for y in (2 * b + 1, 2 * b)]
                continue
            i, j = a - self.width, b - self.width
            common = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
            if 175 * common >= 75 * int(self.sizes[i] + self.sizes[j]):
                self.parent[self._root(j)] = self._root(i)
                self.links.append((int(self.nodes[i]), int(self.nodes[j])))

    def join(self) -> list[tuple[int, int]]:
        """Links that connect whatever the documents' similarities connect."""
        for i in range(self.width - 1, 0, -1):
            a, b = 2 * i, 2 * i + 1
            if not self.most[b]:  # no documents on the right
                self.whole[i] = self.whole[a]
                continue
            self._across(a, b)
            if self._connected(a, b):
                self.whole[i] = self.whole[a]
        return self.links


def _link_cluster(members: pd.DataFrame) -> pd.DataFrame:
    sets = [np.frombuffer(x, "<i8") for x in members["shared"]]
    tree = SignatureTree(members["node"].to_numpy(), members["n_shingles"].to_numpy(), sets, members["label"].to_numpy())
    return pd.DataFrame(tree.join(), columns=["a", "b"], dtype="int64")


def _cluster_links(members: DataFrame) -> DataFrame:
    """Links inside clusters (cluster, node, n_shingles, shared), whatever their size.

    Large clusters are dealt to several tasks, each with the cluster's smallest node. That
    connects most near copies; documents still apart then meet all others, two parts of
    the cluster at a time.
    """
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / CLUSTER_PART).cast("int").alias("parts"))
    dealt = members.join(sizes, "cluster").withColumn("label", F.col("node"))
    own_part = F.array(F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    all_parts = F.sequence(F.lit(0), F.col("parts") - 1)

    def link(rows: DataFrame) -> DataFrame:
        # Rows lie together by cluster already; without a new deal all parts of one would stay in one task.
        spread = rows.repartition("cluster", "part")
        return stored(spread.groupBy("cluster", "part").applyInPandas(_link_cluster, EDGES), "links")

    everywhere = F.col("node") == F.col("cluster")
    first = link(dealt.withColumn("part", F.explode(F.when(everywhere, all_parts).otherwise(own_part))))
    large = stored(dealt.where("parts > 1"), "large-clusters")
    if large.isEmpty():
        return first
    labels = connected_components(first)
    labelled = large.drop("label").join(labels, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
    return first.unionByName(link(_pairs_of_parts(labelled)))


def _pairs_of_parts(members: DataFrame) -> DataFrame:
    """Deal large clusters (cluster, node, label, ...) so that unconnected documents meet in some ``part``.

    The main component of a cluster and the documents apart from it are split into pieces
    of about CLUSTER_PART. Each piece of the latter meets every other piece in a part of
    its own, so a part holds two pieces; those of the main component needn't meet.
    """
    counts = members.groupBy("cluster", "label").count()
    pieces = counts.groupBy("cluster").agg(
        F.max_by("label", F.struct("count", "label")).alias("main"),
        F.ceil((F.sum("count") - F.max("count")) / CLUSTER_PART).alias("apart"),
        F.ceil(F.max("count") / CLUSTER_PART).alias("joined"),
    )
    is_apart, total = F.col("label") != F.col("main"), F.col("apart") + F.col("joined")
    place = F.xxhash64("node")
    own = F.when(is_apart, F.pmod(place, F.col("apart"))).otherwise(F.col("apart") + F.pmod(place, F.col("joined")))
    others = F.sequence(F.lit(0).cast("bigint"), F.when(is_apart, total).otherwise(F.col("apart")) - 1)
    rows = members.join(pieces.where("apart > 0"), "cluster").withColumn("own", own)
    rows = rows.withColumn("other", F.explode(others)).where("own <> other")
    return rows.withColumn("part", F.least("own", "other") * total + F.greatest("own", "other"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Components of linked documents: doc_id, n_shingles, component_id.

    One row per row of ``docs`` (doc_id, text). ``component_id`` is the smallest doc_id that
    links reach. A text without words links with nothing. Rows without a doc_id are
    counted but can't name a component; rows that share one belong together.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(_shingle_chunks(1 + chars // BUCKET_CHARS), CHUNKS)
    shared = chunks.groupBy("bucket").applyInPandas(_keep_shared, CHUNKS)
    rows = stored(shared.groupBy("batch").applyInPandas(_with_keys, DOCUMENTS), "shingled")
    sets = stored(
        rows.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("keys", ignorenulls=True).alias("keys"),
            F.first("shared", ignorenulls=True).alias("shared"),
        )
        # Only now, since the keys of equal sets may stand in a row without an id.
        .where("node is not null"),
        "shingle-sets",
    )
    keyed = sets.where("keys is not null").select("node", F.explode("keys").alias("key"))
    leads = keyed.groupBy("key").agg(F.min("node").alias("lead"), F.count("*").alias("n")).where("n > 1")
    meeting = keyed.join(leads, "key").select(F.col("node").alias("a"), F.col("lead").alias("b"))
    clusters = connected_components(meeting)
    clusters = clusters.unionByName(clusters.select(F.col("component").alias("node"), "component").distinct())
    members = sets.select("node", "n_shingles", "shared").join(clusters.withColumnRenamed("component", "cluster"), "node")
    links = _cluster_links(stored(members, "clusters"))
    linked = sets.select("digest", "node").join(connected_components(links), "node", "left")
    labels = stored(linked.select("digest", F.coalesce("component", "node").alias("component")), "components")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component"))
    return rows.join(labels, "digest", "left").select("doc_id", "n_shingles", own.alias("component_id"))
