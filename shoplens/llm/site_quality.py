"""Document quality from the text's own evidence and the standing of its site.

A naive Bayes classifier over binned text measurements, counted from labelled rows,
gives each document its log-odds of being good. Hosts and paths get posteriors from
all their documents: a path is shrunk towards its host and a host towards the corpus,
the more so the fewer documents it has and the less sites differ in general. The
document's score adds how far its path stands above or below the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.rule_ledger import SPACES, SYMBOLS
from shoplens.llm.storage import stored

BINS = 12


def measurements() -> dict[str, Column]:
    """Binned measurements of ``text``: small integers from 0 to BINS."""
    text = F.coalesce("text", F.lit(""))
    chars = F.greatest(F.length(F.translate(text, SPACES, "")), F.lit(1))
    words = F.split(text, r"[\x20\x09-\x0D]+")

    def share(characters: str) -> Column:
        found = F.length(text) - F.length(F.translate(text, characters, ""))
        return F.log2(1 + 1000 * found / chars)

    bins = {
        "symbols": share(SYMBOLS),
        "capitals": share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "exclamations": share("!"),
        "word_length": chars / F.size(words),
        "vocabulary": BINS * F.size(F.array_distinct(words)) / F.size(words),
        "size": F.log2(F.size(words)) / 2,
    }
    return {name: F.least(F.floor(value), F.lit(BINS)).cast("int") for name, value in bins.items()}


def evidence_table(measured: DataFrame, labels: DataFrame) -> dict[tuple[str, int], float]:
    """Log-odds of good over bad for every measurement and bin, from all labelled rows.

    At most (number of measurements) * (BINS + 1) rows reach the driver. Unseen bins and
    missing classes count as one row spread over the bins.
    """
    names = list(measurements())
    labelled = measured.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    pairs = F.inline(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("bin")) for n in names]))
    counts = (
        labelled.select("quality", pairs)
        .groupBy("name", "bin")
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
        .collect()
    )
    good = sum(r.good for r in counts) / len(names)
    bad = sum(r.bad for r in counts) / len(names)
    seen = {(r.name, r.bin): (r.good, r.bad) for r in counts}
    smooth = 1 / (BINS + 1)
    table = {}
    for name in names:
        for b in range(BINS + 1):
            g, w = seen.get((name, b), (0, 0))
            table[name, b] = math.log((g + smooth) / (good + 1)) - math.log((w + smooth) / (bad + 1))
    table["prior", 0] = math.log((good + 1) / (bad + 1))
    return table


def _shrinkage(sites: DataFrame) -> tuple[float, float]:
    """Mean quality and the documents' worth of prior, fitted to how much sites differ.

    The method of moments on (n, good) rows: the spread between sites beyond chance.
    """
    n, rate = F.col("n"), F.col("good") / F.col("n")
    s = sites.agg(
        F.sum("n").alias("n"),
        F.sum("good").alias("good"),
        F.sum(n * n).alias("squares"),
        F.sum(n * rate * rate).alias("spread"),
        F.count("*").alias("sites"),
    ).first()
    if not s.n:
        return 0.5, 1.0
    mean = s.good / s.n
    chance = mean * (1 - mean)
    between = (s.spread - s.n * mean * mean - (s.sites - 1) * chance) / max(s.n - s.squares / s.n, 1)
    return mean, min(max(chance / max(between, 1e-9), 1.0), 10_000.0)


def site_scores(docs: DataFrame, labels: DataFrame, host: Column, path: Column, carried: tuple[str, ...] = ()) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text): doc_id, evidence, site_rate, score, kept.

    ``labels`` has doc_id and quality (1 good, 0 bad). ``score`` is the probability that
    the document is good, ``kept`` whether it is at least one half. NULL hosts and paths
    are sites of their own; a NULL text is an empty one. The columns of ``docs`` named in
    ``carried`` follow in the result.
    """
    bins = measurements()
    binned = [c.alias(n) for n, c in bins.items()]
    measured = stored(docs.select("doc_id", host.alias("host"), path.alias("path"), *binned, *carried), "quality")
    table = evidence_table(measured, labels)

    def looked_up(name: str) -> Column:
        return F.element_at(F.array(*[F.lit(table[name, b]) for b in range(BINS + 1)]), F.col(name) + 1)

    evidence = sum((looked_up(name) for name in bins), F.lit(table["prior", 0]))
    judged = measured.withColumn("evidence", evidence).withColumn("own", 1 / (1 + F.exp(-F.col("evidence"))))
    paths = stored(judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("own").alias("good")), "quality-paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    mean, host_weight = _shrinkage(hosts)
    _, path_weight = _shrinkage(paths)
    host_rates = hosts.select(
        F.col("host").alias("parent"), ((F.col("good") + host_weight * mean) / (F.col("n") + host_weight)).alias("host_rate")
    )
    rates = stored(
        paths.join(host_rates, F.col("host").eqNullSafe(F.col("parent"))).select(
            F.col("host").alias("site"),
            F.col("path").alias("branch"),
            ((F.col("good") + path_weight * F.col("host_rate")) / (F.col("n") + path_weight)).alias("site_rate"),
        ),
        "quality-rates",
    )

    def log_odds(p: Column) -> Column:
        p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
        return F.log(p / (1 - p))

    total = F.col("evidence") + log_odds(F.col("site_rate")) - log_odds(F.lit(mean))
    score = 1 / (1 + F.exp(-total))
    same_site = F.col("host").eqNullSafe(F.col("site")) & F.col("path").eqNullSafe(F.col("branch"))
    verdict = [score.alias("score"), (score >= 0.5).alias("kept")]
    return judged.join(rates, same_site).select("doc_id", "evidence", "site_rate", *verdict, *carried)
