"""A job that keeps the warehouse fed with raw files for as long as it runs.

Each raw table has a landing folder. Its files are taken in batch by batch: valid rows go to
the table, rows with a too-long value whole to its quarantine, and one record in the
warehouse's log then shows both together. A batch that stops before its record is written
again after a restart; one that stops after it is recognised by its number and skipped.
So nothing is lost or stored twice, wherever the job is interrupted.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.validation import TOO_LONG, split_by_width
from shoplens.schemas import RAW_LAYOUTS, WAREHOUSE_TABLES
from shoplens.session import run_token
from shoplens.sources.table_log import Entry, TableLog
from shoplens.streaming.jobs import read_landing

COUNTS = "table_name string, rows_loaded bigint, rows_quarantined bigint"


def batch_writer(spark: SparkSession, root: str, raw_name: str) -> Callable[[DataFrame, int], None]:
    """Stores one batch of a raw table, once."""
    name, layout, log = WAREHOUSE_TABLES[raw_name], RAW_LAYOUTS[raw_name], TableLog(spark, root)
    done = log.entries().where(F.col("table_name") == name).agg(F.max("batch_id")).first()[0]

    def write(rows: DataFrame, batch_id: int) -> None:
        if done is not None and batch_id <= done:
            return
        # A setting of the stream's own session: tasks write valid and too-long rows side by side instead of sorting them.
        rows.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", 2)
        folder, written = f"{root}/batches/{name}/{batch_id:012d}-{run_token()}", Observation()
        valid, rejected = split_by_width(rows.observe(written, F.count(F.lit(1)).alias("rows")), layout, folder)
        too_long = rejected.count()  # from the files' footers
        entries = []
        for table, part, flag, stored in (
            (name, valid, "false", written.get["rows"] - too_long),
            (f"{name}_quarantine", rejected, "true", too_long),
        ):
            path = f"{folder}/{TOO_LONG}={flag}"
            if not stored:
                part.write.mode("append").parquet(path)  # a recorded folder must exist
            entries.append(Entry(table, path, batch_id=batch_id, row_count=stored))
        log.record(entries)

    return write


def ingest_until_stopped(
    spark: SparkSession,
    landings: Mapping[str, str],
    root: str,
    checkpoints: str,
    stop: Callable[[], bool],
    *,
    every: str = "10 seconds",
    files_per_batch: int | None = None,
    poll_seconds: float = 5.0,
) -> None:
    """Takes in the files of each raw table's landing folder until ``stop()`` is true.

    Keeps waiting for files once it has caught up. An error in one table stops the job and
    is raised. The next run with the same ``checkpoints`` goes on where this one ended.
    """
    root = root.rstrip("/")
    queries: list[StreamingQuery] = []
    try:
        for raw_name, landing in landings.items():
            stream = read_landing(spark, landing, RAW_LAYOUTS[raw_name], files_per_batch)
            writer = stream.writeStream.foreachBatch(batch_writer(spark, root, raw_name))
            queries.append(writer.option("checkpointLocation", f"{checkpoints}/{raw_name}").trigger(processingTime=every).start())
        while not stop():
            for query in queries:
                if not query.isActive:
                    raise query.exception() or RuntimeError(f"the stream {query.id} has ended by itself")
            time.sleep(poll_seconds)
    finally:
        for query in queries:
            query.stop()


def request_stop(spark: SparkSession, root: str) -> None:
    """Asks the job that feeds the warehouse at ``root`` to stop, from any session."""
    request = spark.createDataFrame([(run_token(),)], "request string").coalesce(1)
    request.write.mode("append").parquet(f"{root.rstrip('/')}/_stop_requests")


def stop_requested(spark: SparkSession, root: str) -> Callable[[], bool]:
    """A ``stop`` function that reacts to requests made from now on."""
    started = run_token()

    def stop() -> bool:
        try:
            requests = spark.read.schema("request string").parquet(f"{root.rstrip('/')}/_stop_requests")
            return not requests.where(F.col("request") > started).isEmpty()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    return stop


def stored_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows in each warehouse table and its quarantine, counted in what is stored."""
    log, counts = TableLog(spark, root), []
    for raw_name, name in WAREHOUSE_TABLES.items():
        schema = RAW_LAYOUTS[raw_name].struct()
        loaded, rejected = (log.read(t, schema).agg(F.count(F.lit(1)).alias(c)) for t, c in ((name, "rows_loaded"), (f"{name}_quarantine", "rows_quarantined")))
        counts.append(loaded.crossJoin(rejected).select(F.lit(name).alias("table_name"), "rows_loaded", "rows_quarantined"))
    return reduce(DataFrame.unionByName, counts)
