"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All feed times are UTC instants; dates and hours are taken in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.
    Only a local-mode session without the setting gets a folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="fleetcycles-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/fleetcycles/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once and cut its lineage, in the shared checkpoint folder.

    Used where one result feeds several branches of a plan: without it, Spark
    recomputes the whole upstream (scans, parsing, deduplication) per branch.
    The files live in reliable shared storage, so a lost executor costs no
    recomputation of what was already written.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df):
    """Compute ``df`` once and store it as compressed columnar files in the shared folder.

    Like ``materialize``, for wide rows: the files take a fraction of the space,
    and each later step reads only the columns that it uses.
    """
    path = run_folder(df.sparkSession, "staged")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Settings suggested for large clusters.  Adaptive execution sizes shuffles at
# run time, splits skewed join partitions and turns joins with a side measured
# small into broadcast joins; the checkpoint folder must be shared storage.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
