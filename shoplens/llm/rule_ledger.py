"""Quality rules judged once per document and stored as bits.

Every rule is evaluated over measurements of the whole text. The ledger keeps the
measurements and one integer whose bit i says that rule i failed. A policy is a set of
rules, so a new policy version, or the effect of leaving a rule out, needs the ledger
only and never the texts again.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Rule i owns bit i: append new rules, never reorder. A condition says when a text fails.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "3 * n_dup_lines > n_lines",
    "long_words": "word_chars > 20 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "shouting": "2 * n_capitals > word_chars",
}

POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols", "repeated_lines", "long_words", "short_words", "shouting"),
}


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return reduce(or_, (1 << names.index(rule) for rule in POLICIES[policy]), 0)


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy)).cast("bigint")) == 0


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Columns of ``docs`` that a ledger needs (doc_id), measurements and ``failures``.

    Words are runs of characters other than blank, tab and line breaks. ``n_repeat_words``
    counts the words in windows of five that occur twice or more in the text;
    ``n_dup_lines`` the lines equal to an earlier one. A NULL text has no words. One
    output row per input row.
    """
    return measured(docs.select("doc_id", "text")).select("doc_id", *MEASURES, "n_lines", "n_capitals", "failures")


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the ledger's columns added; columns of these names are replaced."""
    text = F.coalesce("text", F.lit(""))
    blank = F.lit(SPACES)
    trimmed = F.btrim(text, blank)

    def count(characters: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("bigint")

    rows = docs.withColumns(
        {
            "ledger_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
                F.split(trimmed, r"[\x20\x09-\x0D]+")
            ),
            "ledger_lines": F.filter(F.split(text, "\n"), lambda line: F.btrim(line, blank) != ""),
            "word_chars": F.length(F.translate(text, SPACES, "")).cast("bigint"),
            "n_symbols": count(SYMBOLS),
            "n_capitals": count("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        }
    )
    rows = rows.withColumns(
        {
            "n_words": F.size("ledger_words").cast("bigint"),
            "n_lines": F.size("ledger_lines").cast("bigint"),
            "n_dup_lines": (F.size("ledger_lines") - F.size(F.array_distinct("ledger_lines"))).cast("bigint"),
            "ledger_windows": F.when(
                F.size("ledger_words") >= WINDOW,
                F.transform(
                    F.sequence(F.lit(1), F.size("ledger_words") - (WINDOW - 1)),
                    lambda i: F.xxhash64(F.slice("ledger_words", i, WINDOW)),
                ),
            ),
        }
    ).drop("ledger_words", "ledger_lines")
    # Only texts with a repeated window pay for sorting: equal windows then lie side by side.
    repeats = F.size(F.array_distinct("ledger_windows")) < F.size("ledger_windows")
    rows = rows.withColumn(
        "ledger_sorted",
        F.when(repeats, F.array_sort(F.transform("ledger_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))),
    ).drop("ledger_windows")
    rows = rows.withColumn(
        "ledger_starts",
        F.array_sort(
            F.transform(
                F.filter(
                    "ledger_sorted",
                    lambda x, i: x["w"].eqNullSafe(F.get("ledger_sorted", i - 1)["w"])
                    | x["w"].eqNullSafe(F.get("ledger_sorted", i + 1)["w"]),
                ),
                lambda x: x["i"],
            )
        ),
    ).drop("ledger_sorted")
    # Each repeated window adds the words up to the next one's start, its whole length at most.
    added = F.transform(
        "ledger_starts",
        lambda start, i: F.least(F.lit(WINDOW), F.coalesce(F.get("ledger_starts", i + 1) - start, F.lit(WINDOW))),
    )
    covered = F.coalesce(F.aggregate(added, F.lit(0).cast("bigint"), lambda total, x: total + x), F.lit(0).cast("bigint"))
    # The condition always holds. It keeps a filter on the result above these steps: pushed below
    # them it would work the sorted windows out anew for every window.
    rows = rows.withColumn("n_repeat_words", F.when(F.spark_partition_id() >= 0, covered)).drop("ledger_starts")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0).cast("bigint") for i, rule in enumerate(RULES.values())]
    return rows.withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits))


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of ``policy`` does: rule, failed, failed_alone.

    ``failed_alone`` counts the documents that leaving the rule out would keep. The
    ledger is first counted per distinct set of failed rules.
    """
    names = list(RULES)
    mask = F.lit(policy_mask(policy)).cast("bigint")
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("failed_rules")).count()
    bits = [F.struct(F.lit(1 << names.index(r)).cast("bigint").alias("bit"), F.lit(r).alias("rule")) for r in POLICIES[policy]]
    bit = F.col("bit")
    hit = F.col("failed_rules").bitwiseAND(bit) != 0
    return (
        patterns.select("failed_rules", "count", F.inline(F.array(*bits)))
        .groupBy("rule")
        .agg(
            F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("failed_rules") == bit, F.col("count")).otherwise(0)).alias("failed_alone"),
        )
    )
