"""Spark session settings the jobs are tuned for, and the shared work folder.

The jobs rely on adaptive query execution: it coalesces small shuffle partitions, turns a join
into a broadcast only when the measured side is small (the planner's size check), and splits
skewed join partitions. `spark.sql.autoBroadcastJoinThreshold` bounds every broadcast; nothing
in the library forces one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

from opskpi.sources.files import qualified

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    # Stream state on local disk instead of executor memory (box-level revenue state grows with
    # the number of boxes), checkpointed as per-batch changelogs. A query resumed from older
    # progress keeps the provider recorded in its checkpoint.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "opskpi",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; on a cluster, pass the master and partitions."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for stream progress, written tables and lineage cuts.

    Taken from `spark.checkpoint.dir`, which a cluster points at shared storage. Only a local
    session without that setting gets a fresh folder of its own, which is then recorded as the
    session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.removeprefix("file:")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running writing jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="opskpi-work-"))
    return spark.sparkContext.getCheckpointDir().removeprefix("file:")


def job_folder(spark: SparkSession, job: str, data_dir: str, version: int = 1) -> str:
    """Stable folder for one job over one input: a rerun resumes from its saved progress.

    `version` names the layout of the job's saved state; a change to a streaming job's plan
    bumps it, because Spark cannot resume a changed query from old progress.
    """
    digest = uuid.uuid5(uuid.NAMESPACE_URL, qualified(spark, data_dir)).hex[:12]
    return os.path.join(work_root(spark), "opskpi", f"{job}-v{version}", digest)
