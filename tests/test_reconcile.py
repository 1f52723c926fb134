"""Fingerprints find the same differences as comparing all rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.operators import reconcile

ROWS = [(i % 50, None if i % 7 == 0 else f"v{i % 11}") for i in range(400)] + [(None, None), (None, "")]


@pytest.mark.parametrize(
    "change",
    [
        lambda rows: rows[::-1],
        lambda rows: rows[1:],
        lambda rows: rows + rows[:3],
        lambda rows: rows[:-1] + [(None, None)],  # NULL in place of an empty string
        lambda rows: [(b, a) if a is None else (a, b) for a, b in rows[:-1]] + [(0, None)],
        lambda rows: [],
    ],
)
def test_same_counts_as_a_comparison_of_all_rows(spark, change):
    actual = change(ROWS)
    left, right = Counter(ROWS), Counter(actual)
    expected = {
        "rows_written": len(ROWS),
        "rows_back": len(actual),
        "missing_rows": (left - right).total(),
        "extra_rows": (right - left).total(),
    }
    frames = [spark.createDataFrame(rows, "a bigint, `b.c` string") for rows in (ROWS, actual)]
    assert reconcile.multiset_reconciliation_counts(*frames) == expected


def test_swapped_nulls_differ_and_only_their_buckets_are_compared(spark):
    same = spark.range(10_000).select(F.col("id").cast("string").alias("a"), F.lit("x").alias("b"))
    one, other = ([("k", None)], [(None, "k")])
    left, right = (same.unionByName(spark.createDataFrame(r, "a string, b string")) for r in (one, other))
    assert reconcile.differing_buckets(left, right).where("differs").count() in (1, 2)
    assert reconcile.multiset_reconciliation_counts(left, right) == {"rows_written": 10_001, "rows_back": 10_001, "missing_rows": 1, "extra_rows": 1}
    assert reconcile.differing_buckets(left, left).where("differs").count() == 0
