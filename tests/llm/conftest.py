"""Builders of small corpora."""

from __future__ import annotations

import pytest


@pytest.fixture()
def corpus(spark):
    """A documents table of (doc_id, text) rows, with a further column that operators ignore."""

    def build(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, kept string")

    return build


# Invented texts with the cases that break text code: none, empty, blank, long, repeated, unusual signs.
ODD_TEXTS = [
    None,
    "",
    " ",
    "  two  blanks \n\n and lines\t",
    "plain words, isn't it? 12345 67",
    "plain words, isn't it? 12345 67",
    "a b  c\x1cd \x1f é 한국어 \U0001f600\U0001f600",
    "<|endoftext|> is <|startoftext|> text",
    "x" * 5000,
    "STRASSE İ ΣΣ Été",
    "ab " * 3000,
]
