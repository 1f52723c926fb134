"""Delimited export reads back exactly, whatever the text holds."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

from shoplens.operators.reconcile import multiset_reconciliation_counts
from shoplens.sources.export import read_delimited, write_delimited


def test_round_trip_of_awkward_values(spark, scratch):
    # Made-up values chosen to stress quoting, padding and NULL handling.
    rows = [
        ("plain", Decimal("1.50"), dt.date(2024, 1, 31), dt.datetime(2025, 9, 1, 0, 0, 0, 123456), 1),
        ("comma, inside", Decimal("-0.01"), None, None, None),
        ('quote " inside', Decimal("0.00"), dt.date(2024, 2, 29), dt.datetime(2024, 2, 29, 23, 59, 59), 2),
        ("line\nbreak", None, dt.date(1999, 12, 31), None, 3),
        ("  padded  ", Decimal("12345678.90"), None, None, 4),
        ("", Decimal("3.00"), None, None, 5),
        (None, Decimal("4.00"), None, None, 6),
        ("Perú Türkiye 東京", Decimal("5.55"), None, None, 7),
    ]
    df = spark.createDataFrame(rows, "t string, d decimal(10,2), day date, at timestamp, n bigint")
    folder = f"{scratch}/export"
    write_delimited(df, folder)
    back = read_delimited(spark, folder, df.schema)
    assert multiset_reconciliation_counts(df, back) == {
        "rows_written": 8, "rows_back": 8, "missing_rows": 0, "extra_rows": 0
    }
    text = "".join(open(path, encoding="utf-8").read() for path in glob.glob(f"{folder}/*.csv"))
    assert "t,d,day,at,n" in text
    assert '"comma, inside"' in text and '"quote "" inside"' in text
    assert '\n"",3.00,' in text, "the empty string is quoted"
    assert "\n,4.00," in text, "NULL is an empty unquoted field"
    assert "12345678.90" in text and "2024-02-29" in text
