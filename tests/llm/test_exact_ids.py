"""Large document ids stay exact next to a row without one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.llm import byte_pairs, digest_index, line_runs, near_duplicates, packing, token_files, toxicity
from shoplens.llm.encoding import tokenizer_file

IDS = [2**60 + 1, None, 2**60 + 3]


def stored_positions(docs, folder):
    token_files.write_token_files(docs, folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.token_positions(docs.sparkSession, folder)


def scored(docs, _):
    labels = docs.sparkSession.createDataFrame([(2**60 + 1, 1), (2**60 + 3, 0)], "doc_id bigint, toxic int")
    return toxicity.score_documents(docs, toxicity.fit(docs, labels, F.col("doc_id") > 0))


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs, _: byte_pairs.round_trip_digests(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")),
        lambda docs, _: line_runs.remove_repeated_runs(docs),
        lambda docs, _: near_duplicates.near_duplicates(docs),
        lambda docs, _: packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json")),
        lambda docs, _: digest_index.exact_duplicates(docs),
        stored_positions,
        scored,
    ],
    ids=["byte pairs", "line runs", "near duplicates", "packing", "digest index", "token files", "toxicity"],
)
def test_ids_beside_null(corpus, scratch, operator):
    docs = corpus([(i, f"text {n} of three.") for n, i in enumerate(IDS)]).coalesce(1)
    assert {r.doc_id for r in operator(docs, f"{scratch}/files").collect()} == set(IDS)


def test_the_digest_index_keeps_ids_over_two_insertions(corpus):
    digests = digest_index.text_digests(corpus([(2**60 + 1, "a"), (None, "b")]).coalesce(1))
    index = digest_index.insert(digest_index.insert(digest_index.new_index(digests), digests), digests)
    assert {(r.keep_id, r.copies) for r in index.groups().collect()} == {(2**60 + 1, 2), (None, 2)}
