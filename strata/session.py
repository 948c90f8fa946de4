"""Session construction and the shared work folder.

Jobs that cut lineage (iterations, parsed inputs used several times) or write
result tables need a folder every executor can reach.  That folder is the one
the cluster names in ``spark.checkpoint.dir``; jobs read it from the session and
never invent a machine-local one on a cluster.  Only a ``local`` master, where
driver and executors share one machine, gets a private folder when none is set.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (ids seen, keys stored) can outgrow memory; RocksDB keeps it on local disk
    # and snapshots it into the checkpoint folder.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "strata",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder set, a private folder is created and
    registered, since driver and executors share the machine.  On a cluster an
    unset folder is an error: a machine-local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder name for one run's tables, under the checkpoint root.

    ``strata.output.dir`` in the session overrides the root.
    """
    root = spark.conf.get("strata.output.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Apply session settings for the duration of a block, then restore the previous ones."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def static_plans(spark: SparkSession, partitions: int | None = None):
    """Plan without adaptive execution, so checkpointed tables keep their hash partitioning.

    Adaptive execution plans each stage at run time, and a checkpoint of its
    result reports no partitioning; iterative jobs that lay out their tables
    once for shuffle-free joins need the static planner to see that layout.
    ``partitions`` is the number that shuffles deal rows to, the session's if not given;
    tables laid out for it are joined in place, and only broadcast where a job says so.
    """
    dealt = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.autoBroadcastJoinThreshold": "-1"} if partitions else {}
    return settings(spark, {"spark.sql.adaptive.enabled": "false"} | dealt)
