"""The corpus pipeline on small rows and on the test tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_drop_copies(spark, corpus, sf0001):
    text = " ".join(f"word{i} and" for i in range(60))
    rows = [(1, text), (2, text + " "), (3, text.replace("word7 ", "other ")), (4, "### " * 50), (5, None), (6, "another " + text[300:])]
    docs = corpus(rows).selectExpr("doc_id", "text", "'en' lang", "'s' source", "1L n_chars", "'x' failures")
    kept = corpus_pipeline.apply_quality_rules(spark, docs, sf0001)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 6}
    kept = corpus_pipeline.drop_exact_copies(spark, kept, sf0001)
    assert {r.doc_id for r in kept.collect()} == {2, 3, 6}
    kept = corpus_pipeline.drop_near_copies(spark, kept, sf0001)
    assert {r.doc_id for r in kept.collect()} == {2, 6}


def test_classifier_rejects_junk_without_id(spark, corpus, scratch):
    good = [" ".join(f"word{i * k % 97}" for k in range(60)) for i in range(1, 41)]
    junk = [" ".join(f"x{i * k % 97}###" for k in range(60)) for i in range(1, 41)]
    rows = [*enumerate(good), *enumerate(junk, 100), (None, good[0]), (None, junk[0])]
    docs = corpus(rows).selectExpr("doc_id", "text", "'en' lang", "'s' source", "1L n_chars")
    docs.where("doc_id is not null").selectExpr("doc_id", "int(doc_id < 100) quality").write.parquet(f"{scratch}/labels.parquet")
    kept = corpus_pipeline.keep_good_documents(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted([*good, good[0]])


def test_runs_over_a_folder_with_odd_rows(spark, odd_dir):
    pieces = corpus_pipeline.run(spark, odd_dir)
    assert pieces.count() > 300
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


def test_texts_that_share_an_id_are_told_apart(spark, corpus):
    docs = corpus([(1, "a text"), (5, "a text"), (5, "another text"), (None, "a text")])
    left = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert {(r.doc_id, r.text) for r in left.collect()} == {(1, "a text"), (5, "another text"), (None, "a text")}
