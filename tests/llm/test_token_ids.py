"""Token ids: encoding by chunks, byte-pair merging, token files and packing."""

from __future__ import annotations

import base64
import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from shoplens.llm import byte_pairs, packing, token_files
from shoplens.llm.encoding import PIECES, Encoder, cut_before_blanks, json_encoder, settled_pattern, tokenizer_file
from tests.llm.conftest import ODD_TEXTS

TIKTOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def random_texts(n: int) -> list[str]:
    signs = ["a", "b", "the", "'s", "'", " ", "  ", "\n", "\t", "9", "!", " ", "\x1c", "é", "日", "\U0001f600"]
    chooser = random.Random(5)
    return ["".join(chooser.choices(signs, k=chooser.randrange(30))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_encode_like_whole_texts(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    texts = [t or "" for t in ODD_TEXTS] + random_texts(3000)
    for text, ids in zip(texts, json_encoder(tokenizer_file(name)).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_unusual_gaps_and_long_chunks_encode_like_whole_texts(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    texts = ["a   b", "a \n b ", " \n\n  c\td ", "nul\0 sign", "word," * 30, "J\u030c É\u0301 ", "日本語" * 40 + "。 end", "\ua7cb x"]
    for text, ids in zip(texts * 2, json_encoder(tokenizer_file(name)).encode(texts * 2)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_are_encoded_once_whatever_signs_stand_beside_them():
    encoded = []
    encoder = Encoder(cut_before_blanks, settled_pattern(PIECES).findall, lambda piece: encoded.append(piece) or [len(piece)])
    list(encoder.encode(["a word, a word. a word", "a word!\na (word) word", "a word; a word"]))
    assert encoded.count(" word") == 1 and len(encoded) == len(set(encoded))


def test_chunks_of_known_words_are_forgotten_too():
    encoder = Encoder(cut_before_blanks, settled_pattern(PIECES).findall, lambda piece: [len(piece)], remembered=10)
    list(encoder.encode([" ".join("a" + "-a" * n for n in range(30))] * 2))
    assert len(encoder._ids) <= 10


def test_byte_pairs_match_tiktoken(spark, corpus):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    reference = tiktoken.Encoding("own", pat_str=TIKTOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = list(enumerate(ODD_TEXTS + random_texts(2000)))
    found = {r.doc_id: r for r in byte_pairs.round_trip_digests(corpus(rows), path).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        ids = reference.encode_ordinary(text or "")
        assert found[doc_id].n_tokens == len(ids), repr(text)
        assert found[doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_token_files_hold_documents_in_order(spark, corpus, scratch):
    path = tokenizer_file("word_bpe_49k.json")
    rows = [(3 * i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id"), (6, "same id")]
    random.Random(1).shuffle(rows)
    token_files.write_token_files(corpus(rows).repartition(3), f"{scratch}/ids", path, end_id=2)
    found = sorted(token_files.token_positions(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    assert len(found) == len(rows)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda x: -1 if x is None else x)
    encoder, position = json_encoder(path), 0
    expected = {}
    for doc_id, text in rows:
        ids = next(iter(encoder.encode([text or ""]))) + np.array([2], "<u4").tobytes()
        expected.setdefault(doc_id, set()).add((len(ids) // 4, zlib.crc32(ids)))
    for row in found:
        assert row.start == position and (row.n_tokens, row.ids_crc32) in expected[row.doc_id]
        position += row.n_tokens
    one = token_files.read_token_files(spark, f"{scratch}/ids").where("doc_id = 12")
    assert "EqualTo(doc_id,12)" in one._jdf.queryExecution().toString()
    assert one.count() == 1


def test_empty_tables(spark, corpus, scratch):
    empty = corpus([])
    token_files.write_token_files(empty, f"{scratch}/ids", tokenizer_file("word_bpe_49k.json"), end_id=2)
    assert token_files.token_positions(spark, f"{scratch}/ids").count() == 0
    assert packing.pack_documents(empty, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert byte_pairs.round_trip_digests(empty, tokenizer_file("byte_bpe_multi_50k.tiktoken")).count() == 0


def test_packing_places_every_token_once(spark, corpus):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = list(enumerate(ODD_TEXTS + random_texts(400) + ["copy of a text"] * 50))
    found = packing.pack_documents(corpus(rows), path, length=64).collect()
    texts, encoder = dict(rows), json_encoder(path)
    by_document, by_sequence = {}, {}
    for r in found:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert set(by_document) == set(texts)
    for doc_id, pieces in by_document.items():
        ids = next(iter(encoder.encode([texts[doc_id] or ""]))) + np.array([0], "<u4").tobytes()
        position = 0
        for p in sorted(pieces, key=lambda p: p.start):
            assert p.start == position and p.doc_tokens == len(ids) // 4
            assert p.ids_crc32 == zlib.crc32(ids[4 * p.start : 4 * (p.start + p.length)])
            position += p.length
        assert position == len(ids) // 4
    for pieces in by_sequence.values():
        position = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == position
            position += p.length
        assert position <= 64 and position & (position - 1) == 0


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    walk = grid[np.argsort(keys)]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()
