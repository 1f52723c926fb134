"""The command-line entry point runs a query over a landing folder and writes its result."""

from __future__ import annotations

from shoplens.__main__ import COMMANDS, main
from shoplens.plans import reports
from tests.oracle import assert_same_rows


def test_cli_writes_a_query_result(spark, sf0001, scratch):
    out = f"{scratch}/segmentation"
    main(["customer_segmentation", sf0001, "--output", out])
    written = spark.read.parquet(out)
    expected = reports.customer_segmentation(spark, sf0001)
    assert written.columns == expected.columns
    assert_same_rows(written.collect(), expected.collect())


def test_cli_knows_every_folder_query():
    assert {"load_warehouse", "report_suite", "memory_table", "orders_latest_state"} <= set(COMMANDS)
