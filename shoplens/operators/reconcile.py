"""Comparing two DataFrames as multisets of rows.

Rows are dealt to buckets by hash, and each bucket's rows are summed up in a fingerprint
that doesn't depend on their order. Only buckets whose fingerprints differ are compared
row by row, so tables that agree are read but not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4_096  # also bounds what is broadcast
MARKS = ("n", "first", "second")


def _hashed(rows: DataFrame) -> DataFrame:
    """``rows`` with two hashes of the whole row; NULL counts as a value of its own place."""
    # A hash skips NULL, so (NULL, 'a') and ('a', NULL) differ by the flags only.
    values = [x for c in rows.columns for x in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    return rows.select("*", F.xxhash64(*values).alias("_first"), F.xxhash64(F.lit(1), *values).alias("_second"))


def bucket_fingerprints(rows: DataFrame) -> DataFrame:
    """Rows and the sums of their hashes per bucket: bucket, n, first, second."""
    exact = "decimal(20,0)"  # sums of these can't overflow
    return (
        _hashed(rows)
        .groupBy(F.pmod("_first", F.lit(BUCKETS)).alias("bucket"))
        .agg(F.count("*").alias("n"), F.sum(F.col("_first").cast(exact)).alias("first"), F.sum(F.col("_second").cast(exact)).alias("second"))
    )


def differing_buckets(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Both sides' row counts per bucket, and whether the bucket differs: bucket, w, b, differs."""
    sides = bucket_fingerprints(expected).withColumn("side", F.lit("w")).unionByName(
        bucket_fingerprints(actual).withColumn("side", F.lit("b"))
    )
    # A bucket is the same when both sides have it with equal marks.
    same = (F.count("*") == 2) & (F.count_distinct(*MARKS) == 1)
    return sides.groupBy("bucket").agg(
        F.sum(F.when(F.col("side") == "w", F.col("n")).otherwise(0)).alias("w"),
        F.sum(F.when(F.col("side") == "b", F.col("n")).otherwise(0)).alias("b"),
        (~same).alias("differs"),
    )


def multiset_reconciliation(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row: rows_written (expected rows), rows_back (actual rows), missing_rows
    (expected rows absent from actual, counting repeats) and extra_rows (the reverse).

    NULLs are equal to each other. Reads both sides once for the fingerprints, which are
    computed right away, and a second time only if some differ.
    """
    cols = expected.columns
    buckets = differing_buckets(expected, actual.select(*[f"`{c}`" for c in cols])).collect()  # BUCKETS rows at most
    totals = [sum(r.w for r in buckets), sum(r.b for r in buckets)]
    differing = [r.bucket for r in buckets if r.differs]
    schema = "rows_written bigint, rows_back bigint, missing_rows bigint, extra_rows bigint"
    if not differing:
        return expected.sparkSession.createDataFrame([(*totals, 0, 0)], schema)

    def suspects(rows: DataFrame, w: int, b: int) -> DataFrame:
        found = _hashed(rows.select(*[f"`{c}`" for c in cols])).where(F.pmod("_first", F.lit(BUCKETS)).isin(differing))
        return found.drop("_first", "_second").select("*", F.lit(w).alias("_w"), F.lit(b).alias("_b"))

    tagged = suspects(expected, 1, 0).unionByName(suspects(actual, 0, 1))
    per_row = tagged.groupBy(*[f"`{c}`" for c in cols]).agg((F.sum("_w") - F.sum("_b")).alias("_gap"))
    zero = F.lit(0)
    return per_row.agg(
        F.lit(totals[0]).cast("bigint").alias("rows_written"),
        F.lit(totals[1]).cast("bigint").alias("rows_back"),
        F.coalesce(F.sum(F.greatest("_gap", zero)), zero).cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(-F.col("_gap"), zero)), zero).cast("bigint").alias("extra_rows"),
    )


def multiset_reconciliation_counts(expected: DataFrame, actual: DataFrame) -> dict[str, int]:
    """The counts of :func:`multiset_reconciliation` as a dict."""
    return multiset_reconciliation(expected, actual).first().asDict()
