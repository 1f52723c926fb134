"""Merging batches of the order feed into a current-orders table, restartably.

The table is cut into ranges of order ids, each with a folder of its own. A batch reads and
rewrites only the ranges that its orders fall into; all others keep their files. One record in
the table's log then shows the new folders together with the batch's number, so a restarted
run skips what it has merged and a run that stops part-way leaves the table as it was.

Per order the winner of the feed ranking stays (the same comparison as
:func:`shoplens.operators.current.orders_latest_state`). Since the ranking is a maximum, the
final table does not depend on how the feed was cut into batches.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.current import orders_latest_state
from shoplens.schemas import ORDERS
from shoplens.session import run_token
from shoplens.sources.table_log import Entry, TableLog

# Order ids per range. Wider ranges mean fewer folders, narrower ones less to rewrite.
RANGE_IDS = 10_000_000


class CurrentOrdersTable:
    def __init__(self, spark: SparkSession, root: str, range_ids: int = RANGE_IDS):
        self.spark, self.root, self.range_ids = spark, root.rstrip("/"), range_ids
        self.log = TableLog(spark, root)

    def folders(self) -> dict[str, str]:
        """The current folder of each range of order ids."""
        return {r.table_name: r.path for r in self.log.entries().select("table_name", "path").collect()}

    def _rows(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], ORDERS.struct())
        return self.spark.read.schema(ORDERS.struct()).parquet(*paths)

    def read(self) -> DataFrame:
        return self._rows(list(self.folders().values()))

    def merge(self, batch_id: int, batch: DataFrame) -> bool:
        """Merges one batch; returns False when it was merged before."""
        last = self.log.entries().agg(F.max("batch_id")).first()[0]
        if last is not None and batch_id <= last:
            return False
        id_range = F.floor(F.col("order_id") / self.range_ids).cast("string")
        touched = [r[0] for r in batch.where("order_id is not null").select(id_range).distinct().collect()]
        current = self.folders()
        stored = self._rows([current[r] for r in touched if r in current])
        merged = orders_latest_state(stored.unionByName(batch.select(*ORDERS.names)))
        folder = f"{self.root}/batches/{batch_id:012d}-{run_token()}"
        # Sorted ranges of ids, so that a folder gets few files.
        merged.withColumn("range", id_range).repartitionByRange("order_id").write.partitionBy("range").parquet(folder)
        self.log.record(Entry(r, f"{folder}/range={r}", replaces=True, batch_id=batch_id) for r in touched)
        return True


def merge_order_updates(spark: SparkSession, batches: Iterable[tuple[int, DataFrame]], root: str) -> DataFrame:
    """Merges each (batch_id, rows) in order into the current-orders table at ``root``."""
    table = CurrentOrdersTable(spark, root)
    for batch_id, rows in batches:
        table.merge(batch_id, rows)
    return table.read()
