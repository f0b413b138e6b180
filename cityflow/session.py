"""Session settings the models rely on, and the shared folder for persistent state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every entry point applies before planning:
# - UTC: zone-less timestamps in the feeds are UTC, and hours/dates are UTC hours/dates.
# - ANSI: strict casts fail the job on bad text instead of silently producing NULL.
# - duplicate JSON keys: a repeated key must not make a payload unreadable (last one wins).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Raw rows hold whole API responses (up to tens of MB each); smaller vectorized reader batches
    # bound the memory one batch of payload text takes.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the models depend on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder for persistent state, checkpoints and published tables.

    Uses the cluster's checkpoint folder (``spark.checkpoint.dir`` or the context's checkpoint
    directory). Only a local-mode session without one gets a fresh temporary folder, because
    there the machine's disk is the whole cluster's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="cityflow-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stage_once(df, purpose: str = "staged"):
    """Materialize a frame that several models read, so its input is parsed only once.

    Written as a Parquet table in a fresh folder under the shared root (never a machine-local
    one) and read back: this cuts the lineage, survives the loss of the executors that computed
    it, and lets each reader prune to the columns it needs.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def stage_slim(df, purpose: str = "staged"):
    """``stage_once`` for a table of few short columns: one file per core, not per shuffle partition.

    With many partitions, opening a file for each takes longer than the rows in it.
    """
    return stage_once(df.repartition(df.sparkSession.sparkContext.defaultParallelism), purpose)
