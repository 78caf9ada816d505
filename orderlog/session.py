"""Session settings and the shared scratch folder.

Jobs that cut lineage or replay streams need a folder every executor can
reach.  That folder is the cluster's ``spark.checkpoint.dir``; only a local
session without one gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every orderlog job relies on: UTC rendering of times, adaptive
# execution (partition coalescing and skew-join splitting), and the RocksDB
# state store required by the stateful streaming operators.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def stateful_queries(spark: SparkSession) -> Iterator[None]:
    """Queries started, or state read, inside this block use the state store that the stateful operators need.

    A query keeps the settings of its start, so the session's own setting is put back at once.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def build_session(master: str | None = None, app_name: str = "orderlog",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, which is
    then set as the context's checkpoint folder (the setting itself is fixed
    once the session starts).  A cluster session
    without it is an error: a machine-local folder would not survive the loss
    of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            # DataFrame.checkpoint() writes under the context's folder.
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running orderlog jobs")
    folder = tempfile.mkdtemp(prefix="orderlog-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path

