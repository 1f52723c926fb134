"""The similarity join against all pairs of a small corpus."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from shoplens.llm import near_duplicates
from tests.llm.conftest import ODD_TEXTS


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in texts}


def edited_families(seed: int) -> dict[int, str | None]:
    chooser = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    passage = " ".join(chooser.choices(words, k=40))
    texts: list[str | None] = list(ODD_TEXTS)
    for _ in range(25):
        base = chooser.choices(words, k=chooser.randrange(3, 150))
        for _ in range(chooser.randrange(1, 12)):
            copy = list(base)
            for _ in range(chooser.randrange(0, 6)):
                copy[chooser.randrange(len(copy))] = chooser.choice(words).upper()
            texts.append(" ".join(copy) + (f"\n{passage}" if chooser.random() < 0.3 else ""))
    chooser.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("part", [4_000, 5])
def test_components_match_all_pairs(corpus, monkeypatch, part):
    monkeypatch.setattr(near_duplicates, "CLUSTER_PART", part)
    texts = edited_families(part)
    found = near_duplicates.near_duplicates(corpus(texts.items()).repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(texts)


def test_large_cluster_without_links_is_spread(spark, monkeypatch):
    def count_rows(members: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"a": [len(members)], "b": [TaskContext.get().partitionId()]})

    monkeypatch.setattr(near_duplicates, "CLUSTER_PART", 50)
    monkeypatch.setattr(near_duplicates, "_link_cluster", count_rows)
    members = spark.range(600).selectExpr("0L cluster", "id node", "9L n_shingles", "binary('') shared")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # joins tasks of small tables
    try:
        parts = near_duplicates._cluster_links(members).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # Parts are dealt by hash, so they differ a little in size.
    assert max(r.a for r in parts) < 3 * 50
    tasks = Counter()
    for r in parts:
        tasks[r.b] += r.a
    assert len(tasks) >= 7 and max(tasks.values()) < 0.3 * sum(tasks.values())


def test_unconnected_documents_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CLUSTER_PART", 10)
    members = spark.range(60).selectExpr("0L cluster", "id node", "if(id < 25, 0L, id) label")
    parts = near_duplicates._pairs_of_parts(members).groupBy("part").agg(F.collect_list("node").alias("nodes")).collect()
    met = {pair for r in parts for pair in combinations(sorted(r.nodes), 2)}
    assert {(a, b) for a, b in combinations(range(60), 2) if b >= 25} <= met


def test_rows_without_id_and_empty_table(corpus):
    text = "one two three four five six seven"
    found = near_duplicates.near_duplicates(corpus([(None, text), (7, text), (9, text), (3, "")])).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id) for r in found) == [(-1, 3, 7), (3, 0, 3), (7, 3, 7), (9, 3, 7)]
    assert near_duplicates.near_duplicates(corpus([])).count() == 0


def test_copy_without_id_leaves_links_to_the_others(corpus):
    text = " ".join(f"w{i}" for i in range(60))
    rows = corpus([(None, text), (7, text), (4, f"{text} more")]).coalesce(1)
    found = near_duplicates.near_duplicates(rows).collect()
    assert {r.doc_id: r.component_id for r in found} == {None: 4, 7: 4, 4: 4}
