"""Session helpers: shared working folders and recommended settings."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


#: Removes a query's shuffle files when the query ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Names the folder of ``passing_tables`` to the thread that is in such a block.
PASSING = "ledgerlens.passing"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the SQL settings the operators are tuned for (runtime settings only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write their intermediate tables, outputs and stream checkpoints below
    it. It must be storage every executor can reach; it is never replaced by a
    machine-local folder here.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(or call sparkContext.setCheckpointDir) before running jobs that write"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/ledgerlens/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Tables that ``materialize`` writes within the block are removed when it ends.

    For work in rounds, whose disk use is then that of one round. What must outlast
    the block is checkpointed by the caller.
    """
    sc, folder = spark.sparkContext, work_dir(spark, "passing")
    outer, cleanup = sc.getLocalProperty(PASSING), spark.conf.get(SHUFFLE_CLEANUP)
    sc.setLocalProperty(PASSING, folder)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, cleanup)
        sc.setLocalProperty(PASSING, outer)
        path = sc._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df, spark: SparkSession | None = None):
    """Cut lineage with a reliable checkpoint (survives executor loss)."""
    spark = spark or df.sparkSession
    checkpoint_root(spark)
    if folder := spark.sparkContext.getLocalProperty(PASSING):
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    return df.checkpoint(eager=True)
