"""The job that keeps the warehouse fed: late files, stop requests and failures inside a batch."""

from __future__ import annotations

import threading
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shoplens.plans import loading, memory_reports
from shoplens.schemas import CUSTOMERS, ORDER_ITEMS
from shoplens.sources import raw
from shoplens.sources.table_log import TableLog
from shoplens.streaming import warehouse_ingest as ingest
from tests.oracle import compare


def counts(spark, root: str) -> tuple[int, int]:
    row = ingest.stored_counts(spark, root).where("table_name = 'customers'").first()
    return row.rows_loaded, row.rows_quarantined


def expected(rows) -> tuple[int, int]:
    valid, rejected = ingest.split_by_width(rows, CUSTOMERS)
    return valid.count(), rejected.count()


def run(spark, scratch: str, stop) -> None:
    options = {"every": "0 seconds", "files_per_batch": 1, "poll_seconds": 0.2}
    ingest.ingest_until_stopped(spark, {"customers": f"{scratch}/landing"}, f"{scratch}/root", f"{scratch}/checkpoints", stop, **options)


def wait_for(spark, root: str, stored: tuple[int, int]) -> None:
    until = time.monotonic() + 120
    while counts(spark, root) != stored:
        assert time.monotonic() < until, f"{counts(spark, root)} rows are stored instead of {stored}"
        time.sleep(0.5)


def test_files_that_land_late_are_taken_in_until_a_stop_request(spark, odd_dir, scratch):
    rows, root = raw.customers(spark, odd_dir), f"{scratch}/root"
    rows.write.parquet(f"{scratch}/landing")
    ingest.request_stop(spark, root)  # an old request doesn't stop a new run
    job = threading.Thread(target=run, args=(spark, scratch, ingest.stop_requested(spark, root)))
    job.start()
    try:
        wait_for(spark, root, expected(rows))
        rows.write.mode("append").parquet(f"{scratch}/landing")
        wait_for(spark, root, expected(rows.unionAll(rows)))
        assert job.is_alive()
    finally:
        ingest.request_stop(spark, root)
        job.join(60)
    assert not job.is_alive()


@pytest.mark.parametrize("kept", ["true", "char_length(customer_segment) > 50", "char_length(customer_segment) < 9", "false"])
def test_a_batch_is_read_once(spark, scratch, kept):
    """Batches with both kinds of rows, only too-long ones, only valid ones, and none; the rows are made up for the test."""
    values = [(None, "Basic"), (1, "Premium"), (1, "Premium"), (2, "x" * 500), (None, None), (None, "x" * 500)]
    made = [tuple({"customer_id": i, "customer_segment": segment}.get(c) for c in CUSTOMERS.names) for i, segment in values]
    read, session = spark.sparkContext.accumulator(0), spark.newSession()
    rows = session.createDataFrame(made, CUSTOMERS.struct()).where(kept)
    once = session.createDataFrame(rows.rdd.map(lambda row: read.add(1) or row), CUSTOMERS.struct())
    ingest.batch_writer(spark, scratch, "customers")(once, 0)
    assert read.value == rows.count()
    log = TableLog(spark, scratch)
    for part, name in zip(ingest.split_by_width(rows, CUSTOMERS), ("customers", "customers_quarantine")):
        stored = log.read(name, CUSTOMERS.struct())
        assert stored.columns == CUSTOMERS.names and sorted(map(str, stored.collect())) == sorted(map(str, part.collect()))
        assert log.entries().where(F.col("table_name") == name).first().row_count == part.count()


def test_order_lines_have_nothing_too_long(spark, odd_dir, scratch):
    lines, session = raw.order_items(spark, odd_dir), spark.newSession()
    for batch_id, condition in enumerate(("false", "true")):
        rows = session.createDataFrame(lines.limit(5).collect(), ORDER_ITEMS.struct()).where(condition)
        ingest.batch_writer(spark, scratch, "order_items")(rows, batch_id)
    assert tuple(ingest.stored_counts(spark, scratch).where("table_name = 'order_items'").first()) == ("order_items", 5, 0)


@pytest.mark.parametrize("recorded", [False, True])
def test_a_failed_batch_is_stored_once(spark, odd_dir, scratch, monkeypatch, recorded):
    """The job fails between its writes and the record, or just after the record."""
    rows, record = raw.customers(spark, odd_dir), TableLog.record
    rows.where(F.col("is_active")).write.parquet(f"{scratch}/landing")

    def failing(log, entries):
        if recorded:
            record(log, entries)
        raise OSError("made up for the test")

    monkeypatch.setattr(TableLog, "record", failing)
    with pytest.raises(StreamingQueryException):
        run(spark, scratch, lambda: False)
    monkeypatch.setattr(TableLog, "record", record)
    stored = expected(rows.where(F.col("is_active")))
    assert counts(spark, f"{scratch}/root") == (stored if recorded else (0, 0))
    rows.where(~F.col("is_active")).write.mode("append").parquet(f"{scratch}/landing")
    until = expected(rows.where(F.col("is_active").isNotNull()))
    run(spark, scratch, lambda: counts(spark, f"{scratch}/root") == until)
    assert counts(spark, f"{scratch}/root") == until


def test_a_cached_table_shows_appended_rows(spark, odd_dir, scratch):
    compare(spark, odd_dir, memory_reports.run_memory_table, memory_reports.MEMORY_TABLE_SQL)
    rows = raw.customers(spark, odd_dir)
    with loading.catalog.scratch_namespace(spark, "held", f"{scratch}/held", ("_quarantine",)) as namespace:
        name, _ = loading.Warehouse(namespace, scratch).create(spark, "customers")
        table = memory_reports.MemoryTable(spark, name)
        for times in (1, 2):
            table.append(rows)
            assert table.rows().count() == times * rows.count()
            assert "Scan In-memory table" in table.rows()._jdf.queryExecution().executedPlan().toString()
        table.release()
