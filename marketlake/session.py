"""Session construction and the shared work folder.

Jobs that store tables write under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a cluster). Each run takes a fresh sub-folder, so reruns never read
what they are overwriting.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def scale_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 * 1024 ** 2,
               max_partitions: int = 100_000) -> dict:
    """Settings sized for an input volume and a core count.

    Shuffles start with enough partitions that each holds about ``target_partition_bytes`` of the
    input (at least two per core, at most ``max_partitions``, since shuffle bookkeeping grows with
    mappers times reducers); adaptive execution merges small partitions per stage and splits skewed
    ones; scans read splits of the same size. At 100 TB the cap applies: about 1 GiB per partition
    for a stage that shuffles the whole input (the raw-line de-duplication), less for the rest,
    whose shuffles carry projected, partially aggregated rows.
    """
    partitions = min(max_partitions, max(2 * cores, -(-input_bytes // target_partition_bytes)))
    size = str(target_partition_bytes)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.rebalancePartitionsSmallPartitionFactor": "0.2",
    }


def get_session(app_name: str = "marketlake", master: str | None = None,
                shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored job output.

    Read from the session. Only a local-mode session without one gets a private folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="marketlake-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{checkpoint_root(spark)}/marketlake/{name}/{uuid.uuid4().hex}"
