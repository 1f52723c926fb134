"""The log that tells which files make up each lasting table.

A session's catalog ends with the session. Jobs that fill lasting tables therefore record
each folder they have finished in ``<root>/_log``, and any later session finds a table's
current files there. One record names the folders of several tables together, so a batch
and its rejected rows become visible at once or not at all. A folder without a record, left
by a run that stopped part-way, is never read.

One job writes to a log at a time; any number may read.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import run_token

SCHEMA = "record string, table_name string, path string, replaces boolean, batch_id bigint, row_count bigint"


@dataclass(frozen=True)
class Entry:
    """A finished folder of one table; with ``replaces`` it takes the place of all earlier ones."""

    table_name: str
    path: str
    replaces: bool = False
    batch_id: int | None = None
    row_count: int | None = None


class TableLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def record(self, entries: Iterable[Entry]) -> None:
        """Makes the folders of ``entries`` part of their tables, all at once."""
        token = run_token()
        rows = [(token, e.table_name, e.path, e.replaces, e.batch_id, e.row_count) for e in entries]
        self.spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{self.root}/_log/{token}")

    def entries(self) -> DataFrame:
        """The records in force: each table's latest replacement and what came after it."""
        try:
            log = self.spark.read.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.root}/_log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], SCHEMA)
        latest = log.groupBy("table_name").agg(F.max(F.when(F.col("replaces"), F.col("record"))).alias("since"))
        return log.join(latest, "table_name").where(F.col("since").isNull() | (F.col("record") >= F.col("since")))

    def paths(self, table_name: str) -> list[str]:
        rows = self.entries().where(F.col("table_name") == table_name).select("record", "path").collect()
        return [r.path for r in sorted(rows)]

    def read(self, table_name: str, schema: T.StructType, base: str | None = None) -> DataFrame:
        """The table's current rows; ``base`` is the folder above its partition folders, if it has any."""
        paths = self.paths(table_name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        return (reader.option("basePath", base) if base else reader).parquet(*paths)
