"""Quality rules, site quality, toxicity, URL filters and exact duplicates on small rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from shoplens.llm import digest_index, queries, rule_ledger, site_quality, toxicity, url_filter
from tests.llm.conftest import ODD_TEXTS

WORD = "[^\x20\x09-\x0d]+"


def measured_in_python(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


def test_ledger_measures_like_python(corpus):
    chooser = random.Random(2)
    texts = [t if t is None else t[:2000] for t in ODD_TEXTS]
    texts += [" ".join(chooser.choices(["a", "b", "#c\n", "d\t"], k=chooser.randrange(40))) for _ in range(200)]
    rows = rule_ledger.rule_ledger(corpus(enumerate(texts))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert {m: row[m] for m in rule_ledger.MEASURES} == measured_in_python(texts[row.doc_id]), repr(texts[row.doc_id])
        failed = row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        assert failed == bool(row.failures & rule_ledger.policy_mask("base"))


def test_ablation_counts_what_each_rule_adds(corpus):
    good = " ".join(f"word{i}" for i in range(30))
    docs = corpus([(1, good), (2, "short"), (3, good.replace("word", "#|")), (4, "#### short")])
    found = {r.rule: (r.failed, r.failed_alone) for r in rule_ledger.ablation(rule_ledger.rule_ledger(docs), "v1").collect()}
    assert found["few_words"] == (2, 1)
    assert found["symbols"] == (2, 1)
    assert found["shouting"] == (0, 0)


def test_equal_texts_share_the_longest_copy(corpus):
    rows = [(5, "a b"), (3, "ab"), (4, "a\tb"), (9, "a b"), (1, None), (2, " \n"), (6, "\u00a0ab"), (None, "a b"), (7, "ab")]
    found = {r.doc_id: r for r in digest_index.exact_duplicates(corpus(rows)).collect() if r.doc_id is not None}
    assert {i: r.keep_id for i, r in found.items()} == {5: 4, 3: 4, 4: 4, 9: 4, 7: 4, 1: 2, 2: 2, 6: 6}
    assert found[4].group_size == 6 and found[4].kept and not found[5].kept
    assert found[9].text_sha256 == hashlib.sha256(b"ab").hexdigest()
    assert digest_index.exact_duplicates(corpus([])).count() == 0


def test_index_inserts_and_removes(corpus):
    texts = [(i, f"text {i % 700}") for i in range(1400)]
    digests = digest_index.text_digests(corpus(texts))
    index = digest_index.insert(digest_index.new_index(digests, digests_per_shard=400), digests)
    assert index.shards == 4 and index.groups().count() == 700
    gone = digest_index.text_digests(corpus([(0, "text 1"), (0, "text2"), (0, "unknown")]))
    index = digest_index.remove(index, gone)
    assert index.groups().count() == 698
    index = digest_index.insert(index, gone)
    assert index.groups().agg(F.count("*"), F.sum("copies")).first()[:] == (701, 1399)


def test_cuckoo_filter_finds_what_it_holds():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(20_000)]
    small = digest_index.CuckooFilter(16)
    assert not all(map(small.insert, digests))  # overflows
    known = digest_index.CuckooFilter.of(digests[:10_000])
    assert all(d in known for d in digests[:10_000])
    assert sum(d in known for d in digests[10_000:]) < 20
    for digest in digests[:5_000]:
        known.delete(digest)
    assert all(d in known for d in digests[5_000:10_000])
    assert sum(d in known for d in digests[:5_000]) < 20


def test_urls_follow_the_longest_rule(spark):
    expected = {
        "http://Shop.COM/a?x": ("shop.com", "/a", "com/", "allow"),
        "https://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/1#t": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "x://b.net/es/2": ("b.net", "/es/2", "net/es/", "block"),
        "http://shop.com": ("shop.com", "", None, "allow"),
        "http://shop.com?q=/en/": ("shop.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(expected)), "page_id bigint, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert found == dict(enumerate(expected.values()))
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_templates_are_rejected_by_their_labelled_pages(spark):
    rules = {"site.org/ads/x": "block", "site.org/news/x": "allow"}
    urls = [f"http://site.org/{part}/{name}{i}" for part in ("ads", "news") for name in ("x", "y") for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = url_filter.judge_urls(pages, rules).where("rule is null").groupBy("template", "verdict").count().collect()
    assert {tuple(r) for r in found} == {("/ads/*", "block", 60), ("/news/*", "allow", 60)}


def test_templates_without_labelled_pages_stay_allowed(spark):
    urls = [f"http://shop.net/{part}/{i}" for part in ("es", "fr", "en", "de") for i in range(300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = url_filter.judge_urls(pages).groupBy("template", "verdict").count().collect()
    assert {tuple(r) for r in found} == {("/es/*", "block", 300), ("/fr/*", "block", 300), ("/en/*", "allow", 300), ("/de/*", "allow", 300)}


def _verdicts(spark, rules, urls):
    """The verdict on every template's pages without a rule."""
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    return {r.template: r.verdict for r in url_filter.judge_urls(pages, rules).where("rule is null").distinct().collect()}


def test_similar_branches_are_judged_together(spark):
    rules = {"site.org/pills/x": "block", "site.org/casino/x": "block", "site.org/news/": "allow"}
    news = [f"http://site.org/news/{i}" for i in range(80)]
    pills, casino = ([f"http://site.org/{part}/{name}{i}" for name in "xy" for i in range(15)] for part in ("pills", "casino"))
    assert _verdicts(spark, rules, news + pills) == {"/pills/*": "allow"}
    assert _verdicts(spark, rules, news + casino) == {"/casino/*": "allow"}
    assert _verdicts(spark, rules, news + pills + casino) == {"/pills/*": "block", "/casino/*": "block"}


def test_bad_branch_deep_in_the_tree(spark):
    rules = {"site.org/a/b/c/spam/x": "block", "site.org/a/b/c/good/x": "allow"}
    urls = [f"http://site.org/a/b/c/{part}/{name}{i}" for part in ("spam", "good", "new") for name in "xy" for i in range(60)]
    found = _verdicts(spark, rules, [*urls, "http://site.org/a/b", "http://site.org"])
    assert found == {"/a/b/c/spam/*": "block", "/a/b/c/good/*": "allow", "/a/b/c/new/*": "allow", "/a/b": "allow", "/": "allow"}


def test_site_quality_separates_junk_and_shrinks_sites(corpus, spark):
    chooser = random.Random(4)
    names = [f"word{chooser.randrange(999)}" for _ in range(400)]

    def text(good: bool) -> str:
        return " ".join(chooser.choices(names, k=60)) if good else " ".join(x + "###" for x in chooser.choices(names, k=60))

    rows = [(i, text(i % 4 > 0)) for i in range(400)]
    docs = corpus([*rows, (1000, None), (None, "x")]).withColumn("site", F.concat(F.lit("s"), F.col("doc_id") % 7))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 200)] + [(300, None)], "doc_id bigint, quality int")
    scores = site_quality.site_scores(docs, labels, F.col("site"), F.lit(None).cast("string")).collect()
    assert len(scores) == 402
    assert all(r.kept == (r.doc_id % 4 > 0) for r in scores if r.doc_id is not None and r.doc_id < 400)
    assert site_quality.site_scores(docs.limit(0), labels, F.col("site"), F.col("site")).count() == 0


def test_toxicity_finds_the_sentence(corpus):
    # Made-up sentences; "vile" stands for an offensive word.
    chooser = random.Random(6)
    words = [f"w{i}" for i in range(80)]

    def text(toxic: bool) -> str:
        parts = [" ".join(chooser.choices(words, k=8)) for _ in range(6)]
        if toxic:
            parts[3] = f"{parts[3]} vile, {parts[2]}"
        return ". ".join(parts)

    model = toxicity.train([text(i % 3 == 0) for i in range(300)], [int(i % 3 == 0) for i in range(300)])
    found = {r.doc_id: r for r in toxicity.score_documents(corpus([(1, text(True)), (2, text(False)), (3, None), (4, "")]), model).collect()}
    assert [found[i].predicted for i in (1, 2, 3, 4)] == [1, 0, 0, 0]
    assert [s.sentence for s in found[1].offending] == [3]
    assert found[3].score == 0.0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_held_out_documents_are_told_apart(spark, folder, request):
    path = request.getfixturevalue(folder)
    scores = queries.toxicity_scores(spark, path).join(queries.labels(spark, path), "doc_id").where("held_out and toxic is not null")
    mean = {r.toxic: r.score for r in scores.groupBy("toxic").agg(F.avg("score").alias("score")).collect()}
    assert mean[1] > mean[0] + 0.2
