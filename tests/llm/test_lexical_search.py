"""The ranking against a plain score of every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import lexical_search
from tests.conftest import data_root
from tests.llm.conftest import ODD_TEXTS


def plain_terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lowered)


def brute_force(texts: dict, items: dict) -> list[tuple]:
    counts = {i: Counter(plain_terms(t)) for i, t in texts.items()}
    lengths = {i: c.total() for i, c in counts.items()}
    n_docs, n_terms = sum(n > 0 for n in lengths.values()), sum(lengths.values())
    df = Counter(t for c in counts.values() for t in c)
    ranked = []
    for item, text in items.items():
        scores = Counter()
        for term in plain_terms(text):
            w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
            for doc, c in counts.items():
                if c[term]:
                    m = 100 - 25 + (25 * lengths[doc] * n_docs) // n_terms
                    scores[doc] += w * ((1000000000 * c[term]) // (1000 * c[term] + 12 * m))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:20]
        ranked += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)]
    return ranked


@pytest.mark.parametrize("block", [4_000_000, 900])
def test_ranking_matches_plain_scores(spark, corpus, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block)
    monkeypatch.setattr(lexical_search, "BATCH_CELLS", 20_000)
    folder = f"{data_root()}/sf0.001"
    stored = [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    texts = dict(enumerate([*ODD_TEXTS, *stored, *stored[:30]], start=2**60))
    items = {r.item_id: r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()[:25]}
    items |= {900: None, 901: "", 902: "the the THE é\U0001f600", 903: "unheardof", 904: "plain words words"}
    queries = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    found = lexical_search.ranked_documents(corpus(texts.items()).repartition(3), queries).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force(texts, items))


def test_rows_without_id_repeated_items_and_empty_tables(spark, corpus):
    queries = spark.createDataFrame([(1, "blue sky"), (2, "blue")], "item_id bigint, text string")
    docs = corpus([(None, "blue sea"), (2**60 + 1, "blue sea"), (5, "green"), (6, "grey"), (7, None)]).coalesce(1)
    found = lexical_search.ranked_documents(docs, queries).collect()
    assert sorted((r.item_id, r.rank, r.doc_id) for r in found if r.rank == 1) == [(1, 1, 2**60 + 1), (2, 1, 2**60 + 1)]
    assert [r.doc_id for r in found if r.rank == 2] == [None, None]
    assert lexical_search.ranked_documents(corpus([]), queries).count() == 0
    assert lexical_search.ranked_documents(docs, queries.limit(0)).count() == 0


def test_shared_terms_save_additions_and_keep_sums():
    chooser = random.Random(5)
    phrases = [chooser.choices(range(60), k=8) for _ in range(6)]
    items = [chooser.choice(phrases) + chooser.choice(phrases) + chooser.choices(range(60), k=3) for _ in range(40)]
    graph = lexical_search.SharedTerms(items, 60)
    scores = np.zeros((len(graph), 7), np.int64)
    scores[:60] = np.random.default_rng(5).integers(0, 1000, (60, 7))
    plain = [scores[item].sum(axis=0) for item in items]
    assert all((a == b).all() for a, b in zip(plain, graph.sums(scores), strict=True))
    additions = len(graph.parts) + sum(len(nodes) - 1 for nodes in graph.items)
    assert additions < 0.6 * sum(len(item) - 1 for item in items)
