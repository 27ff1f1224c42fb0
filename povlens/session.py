"""Session defaults and the shared folders a job may write to."""

from __future__ import annotations

import hashlib
import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins from
# measured sizes (broadcasting a side only when it is measured below the
# threshold), coalesces small shuffle partitions and splits skewed ones.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "128MB",
    # Size estimates start from compressed Parquet bytes; scaling them keeps
    # the static broadcast check an upper bound on the in-memory size.
    "spark.sql.sources.fileCompressionFactor": "4.0",
    # Spark removes checkpoint files of checkpointed data no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Folders of the tables that `stored` wrote.
written: list[str] = []


def get_session(app: str = "povlens", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (never a local temp dir).

    Raises when the session names none: streaming state and lineage cuts
    must live where every executor, and a restarted driver, can read them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """The catalog's warehouse folder, where stored tables and exports go."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def scoped_folder(base: str, job: str, source: str) -> str:
    """A stable per-job, per-input folder, so reruns over the same input reuse it."""
    tag = hashlib.sha1((source if "://" in source else os.path.abspath(source)).encode()).hexdigest()[:12]
    return f"{base}/povlens/{job}/{tag}"


def materialize(df):
    """Cuts a DataFrame's lineage by writing it to the shared checkpoint folder.

    Used before iterative work (model fitting) that would otherwise recompute
    the whole plan on every pass; a lost executor re-reads the written files
    instead of recomputing from the raw exports.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once as a table in the checkpoint folder and read from there.

    Unlike a checkpoint, a table has its true size and nothing of how it was made, so
    rounds of joins stay quick to plan. It goes when the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/povlens-{uuid4().hex}"
    df.write.parquet(path)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(place)
    written.append(path)
    return spark.read.schema(df.schema).parquet(path)
