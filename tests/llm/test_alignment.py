"""Aligned ids against the same texts encoded whole, and counts against plain ones."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoplens.llm import alignment
from shoplens.llm.encoding import tokenizer_file
from tests.conftest import data_root
from tests.llm.conftest import ODD_TEXTS

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def whole_texts():
    """Groups and links of a text, from both tokenizers' ids for all of it at once."""
    a, b = Tokenizer.from_file(tokenizer_file(FILES[0])), SentencePieceProcessor(model_file=tokenizer_file(FILES[1]))
    a.encode_special_tokens = True
    alphabet = alignment.byte_level_alphabet()

    def spell(i: int) -> bytes:
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    def run(text: str | None):
        if not text:
            return 0, 0, [], []
        sides = []
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        for ids, spelt in (
            (ids_a, [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]),
            (ids_b, [spell(i) for i in ids_b]),
        ):
            if b"".join(spelt) != (" " + text).encode():
                return 0, 0, [], []
            ends, at = [], 0
            for s in spelt:
                at += len(s)
                ends.append(at)
            sides.append((ids, ends))
        (ids_a, ends_a), (ids_b, ends_b) = sides
        groups, i, j = [], 0, 0
        while i < len(ids_a):
            x, y = i + 1, j + 1
            while ends_a[x - 1] != ends_b[y - 1]:
                if ends_a[x - 1] < ends_b[y - 1]:
                    x += 1
                else:
                    y += 1
            groups.append((ids_a[i:x], ids_b[j:y]))
            i, j = x, y
        return len(ids_a), len(ids_b), groups, [(g[0][-1], g[1][-1]) for g in groups]

    return run


def expected_rows(texts: dict, whole_texts) -> dict:
    found = {i: whole_texts(t) for i, t in texts.items()}
    counts = Counter(link for *_, links in found.values() for link in links)
    most = {b: max(n for (_, y), n in counts.items() if y == b) for b in {b for _, b in counts}}
    rows = {}
    for i, (n_a, n_b, groups, links) in found.items():
        shown = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        digest = hashlib.sha256(shown.encode()).hexdigest() if groups else ""
        best = sum(counts[link] == most[link[1]] for link in links)
        rows[i] = (n_a, n_b, len(groups), len(links), digest, best, sum(counts[link] for link in links))
    return rows


def test_documents_align_like_whole_texts(spark, corpus, whole_texts):
    odd = [*ODD_TEXTS, "a▁b", "x;\r\n  y  z \n\nend ", " lead", "\n", "tab\t\tin\r\rtext \n x", "it's\n's"]
    table = spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet")
    texts = dict(enumerate(odd + [r.text for r in table.collect()], start=2**60))
    found = alignment.alignment_summary(corpus(texts.items()), *map(tokenizer_file, FILES)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected_rows(texts, whole_texts)


def test_ids_beside_null_and_empty_table(corpus):
    rows = [(2**60 + 1, "one two"), (None, "one two"), (None, None)]
    found = alignment.alignment_summary(corpus(rows).coalesce(1), *map(tokenizer_file, FILES)).collect()
    assert sorted((r.doc_id or 0, r.n_links) for r in found) == [(0, 0), (0, 2), (2**60 + 1, 2)]
    assert alignment.alignment_summary(corpus([]), *map(tokenizer_file, FILES)).count() == 0


def test_codes_that_share_a_slot_are_found():
    codes = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 400_000).astype(np.uint64))
    known = alignment.LinkCounts(codes, np.arange(len(codes)) % 97, codes > 0)
    assert (known.rows(codes[::-1]) == np.arange(len(codes))[::-1]).all()
    assert len(known.rows(codes[:0])) == 0


def test_pieces_met_lately_are_not_aligned_again(monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 4)
    aligner, learned = alignment.Aligner(*map(tokenizer_file, FILES)), []
    learn = aligner._learn
    monkeypatch.setattr(aligner, "_learn", lambda pieces: (learned.extend(pieces), learn(pieces)))
    for text in ("common one two", "common three four", "common five six"):
        list(aligner.aligned([text]))
    assert sorted(learned) == sorted([" common", " one", " two", " three", " four", " five", " six"])
