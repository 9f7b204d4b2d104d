"""Session helpers: shared scratch folders and a local session for development."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """Return a fresh folder under the cluster's shared checkpoint directory.

    The folder is taken from ``spark.checkpoint.dir`` (or the checkpoint
    directory already set on the context). On a local master with neither set, a
    folder under the system temp directory is created and registered as the
    checkpoint directory; on a real cluster an unset directory is an error,
    because executor-local folders do not survive executor loss.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for this job"
            )
        import tempfile

        base = tempfile.mkdtemp(prefix="proxima-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/proxima-{purpose}-{uuid.uuid4().hex[:12]}"


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists, on whatever file system it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        raise FileExistsError(f"{path} exists already")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back from there.

    Used where several consumers read one intermediate result: it is computed
    once, and a lost executor costs a re-read of the written files, not a
    recomputation of the lineage."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        shared_dir(df.sparkSession, "lineage")
    return df.checkpoint()


def local_session(cores: int | str = "*", app: str = "proxima") -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    cores = str(cores)
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.shuffle.partitions", os.environ.get("PROXIMA_SHUFFLE_PARTITIONS", "8"))
    )
    return builder.getOrCreate()
