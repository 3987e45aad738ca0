"""Session helpers: a tuned local/cluster session, UTC pinning and job folders."""

from __future__ import annotations

import os
import time
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

# Settings every job relies on; all are runtime SQL confs, so they can be applied to
# a session that someone else built.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "skylark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ``shuffle_partitions`` should be sized so one shuffle partition holds roughly
    128-256 MB at the target scale; AQE coalesces small ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RUNTIME_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the runtime settings; the jobs read and write UTC instants."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only when neither is set, a folder under the SQL warehouse is chosen and
    registered, so ``DataFrame.checkpoint()`` works too. On a cluster, executors
    cannot be expected to share a local folder, so there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and urlparse(warehouse).scheme in ("", "file"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = warehouse.rstrip("/") + "/_skylark_checkpoints"
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root.

    Every run gets its own folder, so a job only ever replaces data it wrote itself.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet") if "://" not in base_dir else f"{base_dir.rstrip('/')}/{name}.parquet"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from the saved copy.

    Used where one intermediate result feeds several branches of a plan, so it is
    computed once (and survives the loss of an executor) instead of once per branch.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
