"""A store of report results by run date.

Each write goes to a new folder ``<root>/<report>/run_date=<D>/attempt=<token>``
and becomes visible only when a commit record naming it is added to the
commit log ``<root>/_commits`` (one small file per commit, so concurrent
writers never share an output folder). Readers take, for each (report, run date), the
latest committed attempt. Rerunning a date therefore replaces that date's
rows for the report, leaves every other date as it was, never deletes a file,
and a run that stops before its commit leaves the previous result in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import run_token

COMMIT_SCHEMA = "report_name string, run_date date, attempt string, row_count bigint, path string"


class ReportStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commit_log(self) -> str:
        return f"{self.root}/_commits"

    def write(self, report_name: str, run_date: dt.date, df: DataFrame) -> int:
        """Stores one report for one run date; returns the rows stored."""
        attempt = run_token()
        path = f"{self.root}/{report_name}/run_date={run_date.isoformat()}/attempt={attempt}"
        df.write.mode("errorifexists").parquet(path)
        rows = self.spark.read.parquet(path).count()
        commit = self.spark.createDataFrame([(report_name, run_date, attempt, rows, path)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("errorifexists").parquet(f"{self.commit_log}/{report_name}-{attempt}")
        return rows

    def commits(self) -> DataFrame:
        """The latest committed attempt of each (report_name, run_date)."""
        log = self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(self.commit_log)
        latest = log.groupBy("report_name", "run_date").agg(
            F.max(F.struct("attempt", "row_count", "path")).alias("c")
        )
        return latest.select("report_name", "run_date", "c.attempt", "c.row_count", "c.path")

    def path(self, report_name: str, run_date: dt.date) -> str:
        rows = (
            self.commits()
            .where((F.col("report_name") == report_name) & (F.col("run_date") == F.lit(run_date)))
            .select("path")
            .collect()
        )
        if not rows:
            raise KeyError(f"no stored {report_name} for {run_date}")
        return rows[0].path

    def read(self, report_name: str, run_date: dt.date) -> DataFrame:
        """The stored rows of one report for one run date."""
        return self.spark.read.parquet(self.path(report_name, run_date))

    def stored_counts(self) -> DataFrame:
        """(report_name, run_date, row_count) for every stored pair, counted from the stored files."""
        commits = self.commits().select("report_name", "run_date", "attempt")
        names = [r.report_name for r in commits.select("report_name").distinct().collect()]
        stored = self.spark.createDataFrame([], "report_name string, attempt string, n bigint")
        for name in names:  # one read per report, however many dates it has
            rows = self.spark.read.parquet(f"{self.root}/{name}").groupBy("attempt").agg(F.count(F.lit(1)).alias("n"))
            stored = stored.unionByName(rows.select(F.lit(name).alias("report_name"), "attempt", "n"))
        return commits.join(stored, ["report_name", "attempt"], "left").select(
            "report_name", "run_date", F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count")
        )
