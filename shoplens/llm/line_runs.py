"""Removing repeated runs of lines from a corpus with a distributed suffix array.

Lines become numbers in sorted order, and every position starts a suffix of its
document's line numbers. Prefix doubling ranks the suffixes by their first 1, 2, 4, ...
lines: each step sorts the pairs of two ranks that lie side by side. Suffixes that agree
to some depth form an interval of the array whose common prefix is a repeated run; its
first occurrence stays and later ones go.

A run is worth removing from ``min_words`` words on, and then as a whole, however long.
Two kinds of short runs add up to it: the shortest with enough words from each line on,
and the shortest with enough words up to each line. Every line of a long run is in one
that lies inside it, and what lies inside a repeated run is repeated too. So the order
is refined to the depth of these short runs only.

Lines that occur once can't be part of a repeated run. They leave before the first sort
and split their documents into stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.rule_ledger import SPACES
from shoplens.llm.storage import stored
from shoplens.llm.workers import map_documents

STRETCH = ["doc_id", "text_key", "stretch"]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Positions of all lines that occur twice or more: doc_id, text_key, line, words, rank.

    Lines count without the blanks around them, and lines without a word don't count as
    neighbours. ``rank`` numbers the distinct lines in the order of their digests.
    """
    trimmed = F.transform(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)))
    numbered = F.transform(trimmed, lambda x, i: F.struct(i.alias("number"), x.alias("content")))
    filled = F.filter(numbered, lambda x: x["content"] != "")
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(filled).alias("line", "at")).select(
        "doc_id",
        "text_key",
        "line",
        F.col("at.number").alias("number"),
        F.size(F.split("at.content", r"[\x20\x09-\x0D]+")).alias("words"),
        F.unhex(F.md5("at.content")).alias("digest"),
    )
    lines = stored(lines, "lines")
    repeats = lines.groupBy("digest").count().where("count > 1").select("digest")
    return stored(lines.join(_ranked(repeats, "digest"), "digest").drop("digest").distinct(), "repeated-lines")


def _ranked(rows: DataFrame, *columns: str) -> DataFrame:
    """Distinct ``rows`` with numbers that follow their order, written so that they never change."""
    ordered = rows.repartitionByRange(*columns).sortWithinPartitions(*columns)
    return stored(ordered.withColumn("rank", F.monotonically_increasing_id()), "ranks")


def repeated_runs(positions: DataFrame, min_words: int) -> DataFrame:
    """Later occurrences of runs of at least ``min_words`` words: doc_id, text_key, line, depth.

    A row says that the ``depth`` lines from ``line`` on repeat an earlier run. Earlier
    means a smaller doc_id, or further up in the same document without overlap. Together
    the rows cover all lines of such runs.
    """
    document = Window.partitionBy("doc_id", "text_key").orderBy("line")
    positions = positions.withColumn("stretch", F.col("line") - F.row_number().over(document))
    ahead = Window.partitionBy(*STRETCH).orderBy("line")
    # A line has a word at least, so min_words lines always suffice.
    sums = F.collect_list("total").over(ahead.rowsBetween(0, min_words - 1))
    # From ``least`` lines on a run has enough words; up to ``most`` it needs its first line for that.
    least = 1 + F.size(F.filter("sums", lambda x: x - F.col("total") + F.col("words") < min_words))
    most = F.size(F.filter("sums", lambda x: x - F.col("total") < min_words))
    suffixes = (
        positions.withColumn("total", F.sum("words").over(ahead))
        .withColumn("sums", sums)
        .withColumn("least", least)
        .withColumn("least", F.when(F.col("least") <= F.size("sums"), F.col("least")))
        .withColumn("most", F.when(F.col("least").isNotNull(), F.greatest("least", most)))
        .withColumn("level", F.floor(F.log2("most")).cast("int"))
        .drop("sums", "total", "words")
    )
    suffixes = stored(suffixes, "suffixes")
    levels = suffixes.agg(F.max("level")).first()[0]
    found, level = [], 0
    while levels is not None and level <= levels:
        # Two ranks of 2**level lines, overlapping if need be, cover a prefix of ``depth`` lines.
        span = 1 << level
        depths = F.sequence(F.greatest("least", F.lit(span)), F.least("most", F.lit(2 * span - 1)))
        runs = F.transform(depths, lambda d: F.struct(d.alias("depth"), F.get("ranks", d - span).alias("last")))
        found.append(
            suffixes.withColumn("ranks", F.collect_list("rank").over(ahead.rowsBetween(0, span - 1)))
            .where((F.col("least") < 2 * span) & (F.col("most") >= span))
            .select("doc_id", "text_key", "line", F.col("rank").alias("first"), F.inline(runs))
        )
        level += 1
        if level <= levels:
            deeper = F.max("level").over(Window.partitionBy(*STRETCH)) >= level
            pairs = suffixes.withColumn("next", F.coalesce(F.lead("rank", span).over(ahead), F.lit(-1)))
            pairs = stored(pairs.withColumn("deeper", deeper).where("deeper").drop("deeper"), "suffix-pairs")
            ranks = _ranked(pairs.select(F.col("rank").alias("a"), F.col("next").alias("b")).distinct(), "a", "b")
            same = (F.col("p.rank") == F.col("r.a")) & (F.col("p.next") == F.col("r.b"))
            columns = [F.col(f"p.{c}") for c in [*STRETCH, "line", "least", "most", "level"]]
            suffixes = stored(pairs.alias("p").join(ranks.alias("r"), same).select(*columns, "r.rank"), "suffixes")
    if not found:
        return suffixes.select("doc_id", "text_key", "line", F.col("least").alias("depth")).limit(0)
    prefixes = found[0]
    for more in found[1:]:
        prefixes = prefixes.unionByName(more)
    prefixes = stored(prefixes, "suffix-prefixes")
    place = F.struct("doc_id", "text_key", "line")
    interval = ["depth", "first", "last"]
    intervals = stored(
        prefixes.groupBy(*interval).agg(F.min(place).alias("origin"), F.count("*").alias("n")).where("n > 1"), "intervals"
    )
    own = F.col("doc_id").eqNullSafe(F.col("origin.doc_id")) & (F.col("text_key") == F.col("origin.text_key"))
    return (
        prefixes.join(intervals, interval)
        .where(~own | (F.col("line") >= F.col("origin.line") + F.col("depth")))
        .select("doc_id", "text_key", "line", "depth")
    )


def remove_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete later copies of repeated line runs: doc_id, text, n_lines, removed_lines.

    One row per row of ``docs`` (doc_id, text). Rows with equal doc_id and text are one
    document and get the same result. A NULL text stays NULL with no lines.
    """
    positions = repeated_lines(docs.where("text is not null"))
    numbers = positions.select("doc_id", "text_key", "line", "number")
    runs = repeated_runs(positions, min_words)
    covered = runs.select("doc_id", "text_key", F.explode(F.sequence("line", F.col("line") + F.col("depth") - 1)).alias("line"))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("doc_id", "text_key", "line")]
    gone = (
        numbers.alias("a")
        .join(covered.distinct().alias("b"), same, "left_semi")
        .groupBy(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key"))
        .agg(F.collect_list("number").alias("gone"))
    )
    gone = stored(gone, "gone-lines")

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, removed in zip(batch["text"], batch["gone"]):
                lines = [] if text is None else text.split("\n")
                without = set() if removed is None else set(removed)
                kept = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in without)
                rows.append((kept, len(lines), len(without)))
            result = pd.DataFrame(rows, columns=["text", "n_lines", "removed_lines"])
            result.insert(0, "doc_id", batch["doc_id"])
            yield result

    matching = F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.xxhash64("text") == F.col("gone_key"))
    # The changed documents grow with the corpus, so they are never broadcast.
    joined = docs.select("doc_id", "text").join(gone.hint("merge"), matching, "left").select("doc_id", "text", "gone")
    return map_documents(joined, rewrite, "doc_id bigint, text string, n_lines int, removed_lines int")
