"""Where jobs keep intermediate data.

Jobs that must cut lineage (positions over a sorted table, iterative graph
rounds, incremental state, staged stream input) write to the shared folder
the cluster names in ``spark.checkpoint.dir``. The setting is read from the
session. A machine-local folder would break on a cluster, where an executor
that is lost takes its local disk with it.
"""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` or given to the
    SparkContext; without either, a folder in the warehouse, which all
    executors share too."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints").rstrip("/")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    This cuts lineage like ``checkpoint()`` but computes the plan a single
    time (an eager checkpoint runs it once to count and again to write),
    stores it columnar and compressed, and lets later reads prune columns.
    The folder is new for every call.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    written.scratch_folder = path
    return written


def discard(*written: DataFrame) -> None:
    """Delete tables that ``materialize`` wrote, once nothing reads them any more, and the shuffles of finished steps."""
    for df in written:
        jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(df.scratch_folder)
        folder.getFileSystem(conf).delete(folder, True)
    free_shuffles(written[0].sparkSession)


def free_shuffles(spark: SparkSession) -> None:
    """Have the shuffle files of finished steps deleted.

    They go when the JVM collects the plans that made them, so it is asked to;
    otherwise a long job keeps the shuffles of all its steps on disk. Spark
    holds on to the latest query until another one has run, so a tiny one does.
    """
    gc.collect()
    spark.range(1).count()
    spark._jvm.System.gc()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/linetally/{purpose}-{uuid.uuid4().hex}"
