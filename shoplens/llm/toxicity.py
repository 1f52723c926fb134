"""Toxicity of documents from the sentences that cause it.

Labels say which documents are toxic, not where. Each sentence gets a probability from
its words, and a document is toxic unless all its sentences are clean (noisy-or).
Training on document labels thereby teaches the sentence scores, which then point to
the offending sentences.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.workers import map_documents

SENTENCE_END = re.compile(r"[.!?\n]+")
EDGES = ".,;:!?\"'()[]{}*#|&%$<>-_"
REMEMBERED = 500_000
SCORES = (
    "doc_id bigint, score double, predicted int, n_sentences int, "
    "offending array<struct<sentence: int, score: double, text: string>>"
)


def word_features(token: str) -> list[str]:
    """A word and its beginnings, so that inflected forms share what is learnt."""
    word = token.strip(EDGES)
    return [word, *(f"{word[:n]}-" for n in (4, 5, 6, 7) if len(word) > n)] if word else []


def sentences(text: str) -> list[str]:
    return [s for s in SENTENCE_END.split(text) if s and not s.isspace()]


class SentenceModel(dict):
    """Weight of each token as the sum of its features' weights, worked out on first use."""

    def __init__(self, bias: float, weights: dict[str, float]):
        super().__init__()
        self.bias, self.weights = bias, weights

    def __missing__(self, token: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[token] = sum(self.weights.get(f, 0.0) for f in word_features(token))
        return value

    def __reduce__(self):
        return SentenceModel, (self.bias, self.weights)

    def score(self, text: str) -> tuple[float, np.ndarray, list[str]]:
        """The document's probability, its sentences' and the sentences."""
        found = sentences(text)
        logits = np.array([sum(map(self.__getitem__, s.lower().split())) for s in found]) + self.bias
        each = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
        return float(1 - np.exp(np.log1p(-each).sum())), each, found


def train(texts: list[str], toxic: list[int], steps: int = 150, rate: float = 0.15, sparsity: float = 2e-4) -> SentenceModel:
    """Fit sentence weights to document labels by gradient descent on the noisy-or likelihood.

    Features in fewer than three documents are left out. Without any toxic or any clean
    text the model says "clean" or "toxic" for all sentences alike.
    """
    spread: Counter[str] = Counter()
    for x in texts:
        spread.update({f for t in {t for s in sentences(x) for t in s.lower().split()} for f in word_features(t)})
    number = {f: i for i, f in enumerate(f for f, n in spread.items() if n >= 3)}
    del spread
    # Flat arrays: each known feature with its sentence, and each sentence with its document.
    features, owners, documents = array("q"), array("q"), array("q")
    for i, x in enumerate(texts):
        for s in sentences(x):
            known = [number[f] for t in s.lower().split() for f in word_features(t) if f in number]
            features.extend(known)
            owners.extend(repeat(len(documents), len(known)))
            documents.append(i)
    f, s, d = (np.array(x, np.int64) for x in (features, owners, documents))
    del features, owners, documents
    y = np.array(toxic, bool)
    w, bias = np.zeros(len(number)), -5.0
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        each = 1 / (1 + np.exp(-np.clip(np.bincount(s, w[f], len(d)) + bias, -30, 30)))
        clean = np.exp(np.bincount(d, np.log1p(-each), len(y)))
        pull = np.where(y, -clean / np.maximum(1 - clean, 1e-6), 1.0)
        slope = each * pull[d]
        gradient = np.append(np.bincount(f, slope[s], len(w)), slope.sum()) / max(len(y), 1)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        pace = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        moved = np.append(w, bias) - pace * mean / (1 - 0.9**step)
        # The penalty on the weights' size takes words that explain little back to zero.
        w, bias = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - pace[:-1] * sparsity, 0), moved[-1]
    return SentenceModel(float(bias), {name: float(w[i]) for name, i in number.items() if abs(w[i]) > 1e-3})


def fit(docs: DataFrame, labels: DataFrame, usable: Column, train_docs: int = 6_000) -> SentenceModel:
    """Train on labelled rows of ``docs`` for which ``usable`` holds.

    At most ``train_docs`` documents, picked by a hash of their id, reach the driver.
    """
    picked = (
        labels.where(usable & F.col("toxic").isin(0, 1))
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(train_docs)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").where("text is not null").orderBy("doc_id").collect()
    return train([r.text for r in rows], [r.toxic for r in rows])


def score_documents(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text); one row per input row.

    ``offending`` lists the sentences whose own score is at least one half. A text without
    sentences, NULL included, scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                whole, each, found = shared.value.score(text)
                bad = [{"sentence": int(i), "score": float(each[i]), "text": found[i]} for i in np.flatnonzero(each >= 0.5)]
                rows.append((whole, int(whole >= 0.5), len(found), bad))
            result = pd.DataFrame(rows, columns=["score", "predicted", "n_sentences", "offending"])
            result.insert(0, "doc_id", batch["doc_id"])
            yield result

    return map_documents(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), score, SCORES)
