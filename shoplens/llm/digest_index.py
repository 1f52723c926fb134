"""An index of live text digests with a cuckoo filter per shard.

Texts are equal when their digests without blanks are. Digests are dealt to shards by
their first bytes. A shard holds its stored digests and a cuckoo filter over them: the
filter says at once that a digest is new, and a hit is checked against the stored
digests. Digests can be deleted again, and a filter that overflows is rebuilt at twice
the size from the stored digests.
"""

from __future__ import annotations

import random
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.rule_ledger import SPACES
from shoplens.llm.storage import stored

GROUPS = "shard int, digest binary, copies bigint, keep_id string, keep_chars bigint"  # pandas rounds large numbers beside NULL
INDEX = f"{GROUPS}, cells binary"
SLOTS, KICKS = 4, 200


class CuckooFilter:
    """Sixteen-bit fingerprints of digests, four to a bucket; zero marks an empty slot."""

    def __init__(self, buckets: int = 16, cells: bytes | None = None):
        self.cells = array("H", cells if cells is not None else bytes(2 * SLOTS * buckets))
        self._mask = len(self.cells) // SLOTS - 1
        self._chooser = random.Random(0)

    @classmethod
    def of(cls, digests: Iterable[bytes]) -> CuckooFilter:
        """A filter with room to spare that holds all ``digests``."""
        digests = list(digests)
        buckets = 1 << (max(16, len(digests) // 2) - 1).bit_length()
        while True:
            made = cls(buckets)
            if all(map(made.insert, digests)):
                return made
            buckets *= 2

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "little") or 1
        place = int.from_bytes(digest[10:16], "little") & self._mask
        return mark, place, self._other(place, mark)

    def _other(self, place: int, mark: int) -> int:
        return place ^ (mark * 0x5BD1E995 & self._mask)

    def _slot(self, place: int, mark: int) -> int:
        """Index of ``mark`` in the bucket, or -1."""
        start = place * SLOTS
        for i in range(start, start + SLOTS):
            if self.cells[i] == mark:
                return i
        return -1

    def __contains__(self, digest: bytes) -> bool:
        mark, one, two = self._places(digest)
        return self._slot(one, mark) >= 0 or self._slot(two, mark) >= 0

    def insert(self, digest: bytes) -> bool:
        """False if no room was found; the filter must then be rebuilt from the stored digests."""
        mark, one, two = self._places(digest)
        for place in (one, two):
            free = self._slot(place, 0)
            if free >= 0:
                self.cells[free] = mark
                return True
        place = two
        for _ in range(KICKS):
            i = place * SLOTS + self._chooser.randrange(SLOTS)
            self.cells[i], mark = mark, self.cells[i]
            place = self._other(place, mark)
            free = self._slot(place, 0)
            if free >= 0:
                self.cells[free] = mark
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Remove one fingerprint of a digest that was inserted."""
        mark, one, two = self._places(digest)
        found = max(self._slot(one, mark), self._slot(two, mark))
        if found >= 0:
            self.cells[found] = 0


@dataclass(frozen=True)
class DigestIndex:
    """Stored digests, each with its number of copies and the copy that stays, and their filters."""

    rows: DataFrame
    shards: int

    def groups(self) -> DataFrame:
        rows = self.rows.where("digest is not null").drop("shard", "cells")
        return rows.withColumn("keep_id", F.col("keep_id").cast("bigint"))


def text_sha256() -> Column:
    """Digest of the column ``text`` without blanks, tabs and line breaks, in lower-case hex; NULL counts as empty."""
    return F.sha2(F.translate(F.coalesce("text", F.lit("")), SPACES, ""), 256)


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, digest of the text without blanks, tabs and line breaks, and its original length.

    NULL counts as empty.
    """
    return docs.select(
        "doc_id",
        F.unhex(text_sha256()).alias("digest"),
        F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("chars"),
    )


def new_index(docs: DataFrame, digests_per_shard: int = 50_000) -> DigestIndex:
    """An empty index with shards for about as many digests as ``docs`` has rows."""
    shards = max(1, -(-docs.count() // digests_per_shard))
    return DigestIndex(docs.sparkSession.createDataFrame([], INDEX), shards)


def _dealt(digests: DataFrame, shards: int) -> DataFrame:
    """The rows' groups of equal digests with the shard of each: ``GROUPS``."""
    # The longest text comes first, then the smallest id; a row without one comes last.
    best = F.min(F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    return digests.groupBy("digest").agg(F.count("*").alias("copies"), best.alias("best")).select(
        F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard"),
        "digest",
        "copies",
        F.col("best.doc_id").cast("string").alias("keep_id"),
        (-F.col("best.shorter")).alias("keep_chars"),
    )


def _values(frame: pd.DataFrame) -> Iterator[tuple[bytes, int, int | None, int]]:
    ids = (None if pd.isna(x) else int(x) for x in frame["keep_id"])
    return zip(map(bytes, frame["digest"]), frame["copies"], ids, frame["keep_chars"])


def _opened(live: pd.DataFrame) -> tuple[dict[bytes, tuple], CuckooFilter]:
    """The stored digests of a shard and its filter."""
    content = {digest: tuple(rest) for digest, *rest in _values(live[live["cells"].isna()])}
    cells = live["cells"].dropna()
    return content, CuckooFilter(cells=bytes(cells.iloc[0])) if len(cells) else CuckooFilter()


def _closed(shard: int, content: dict[bytes, tuple], known: CuckooFilter) -> pd.DataFrame:
    rows = [(shard, digest, n, None if i is None else str(i), chars, None) for digest, (n, i, chars) in content.items()]
    rows.append((shard, None, None, None, None, known.cells.tobytes()))
    names = ["shard", "digest", "copies", "keep_id", "keep_chars", "cells"]
    return pd.DataFrame(rows, columns=names).astype({c: "Int64" for c in ("copies", "keep_chars")})


def _updated(index: DigestIndex, digests: DataFrame, change) -> DigestIndex:
    def apply(key: tuple, live: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
        content, known = _opened(live)
        for digest, *group in _values(batch):
            known = change(content, known, digest, tuple(group))
        return _closed(key[0], content, known)

    dealt = _dealt(digests, index.shards)
    rows = index.rows.groupBy("shard").cogroup(dealt.groupBy("shard")).applyInPandas(apply, INDEX)
    return DigestIndex(stored(rows, "digest-index"), index.shards)


def insert(index: DigestIndex, digests: DataFrame) -> DigestIndex:
    """The index with the rows of ``digests`` (see ``text_digests``) added.

    Of equal texts the longest original stays, then the smallest doc_id; a NULL doc_id loses ties.
    """

    def rank(group: tuple) -> tuple:
        _, doc_id, chars = group
        return -chars, doc_id is None, doc_id or 0

    def add(content: dict, known: CuckooFilter, digest: bytes, group: tuple) -> CuckooFilter:
        if digest in known and digest in content:
            old = content[digest]
            content[digest] = (old[0] + group[0], *min(old, group, key=rank)[1:])
            return known
        content[digest] = group
        return known if known.insert(digest) else CuckooFilter.of(content)

    return _updated(index, digests, add)


def remove(index: DigestIndex, digests: DataFrame) -> DigestIndex:
    """The index without the texts of ``digests``: each digest goes with all its copies."""

    def drop(content: dict, known: CuckooFilter, digest: bytes, group: tuple) -> CuckooFilter:
        if digest in known and content.pop(digest, None) is not None:
            known.delete(digest)
        return known

    return _updated(index, digests, drop)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group equal texts of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    One row per input row. Rows that repeat the kept row's doc_id are kept with it.
    """
    digests = stored(text_digests(docs), "text-digests")
    groups = insert(new_index(digests), digests).groups()
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
