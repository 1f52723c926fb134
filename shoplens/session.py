"""Session settings and the shared working folder.

Jobs that write (warehouse tables, quarantine, report stores, stream
checkpoints) keep their files under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``. It is read from the session; only a local session
without one gets a fresh private folder, so nothing ever lands on a
machine-local path on a cluster.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from
# measured sizes (broadcast only when a side is proven small) and splits skewed
# shuffle partitions of joins and rebalanced writes.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shoplens", **conf: str) -> SparkSession:
    """A session with the recommended settings; explicit ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def session_for_few_groups(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` with a hundredth of its shuffle partitions, but at least one.

    It is meant for streaming aggregates that have few groups however many rows arrive, so that
    each input partition sends only a few rows. Adaptive execution doesn't coalesce the partitions
    of a stream's state, and each costs a task, a state file and an output file per micro-batch.
    Listeners added to ``spark.streams`` don't hear of streams in this session.
    """
    session, partitions = spark.newSession(), "spark.sql.shuffle.partitions"
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(partitions, max(1, int(spark.conf.get(partitions)) // 100))
    return session


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session has none and runs in local mode, a private folder is
    created and registered as the checkpoint folder. A cluster session without
    one is an error: a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")
    root = tempfile.mkdtemp(prefix="shoplens-")
    sc.setCheckpointDir(root)
    return root


def run_token() -> str:
    """A sortable, unique name for one run: UTC time to the microsecond plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/shoplens-runs/{label}/{run_token()}"
