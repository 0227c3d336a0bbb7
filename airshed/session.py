"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job here assumes: UTC calendar days and adaptive execution,
#: which coalesces small shuffles, splits skewed join partitions and turns a
#: shuffle join into a broadcast join only once the build side has been
#: measured at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "airshed", shared_folder: str | None = None) -> SparkSession:
    """A local-mode session with the settings above (for tests and trials).

    ``shared_folder`` becomes ``spark.checkpoint.dir``, where jobs store their
    tables; Spark only takes that setting when a session starts.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions",
                             str(shuffle_partitions or cores))
    if shared_folder:
        builder = builder.config("spark.checkpoint.dir", shared_folder)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor can reach, so a cluster
    session without the setting is an error.  A local session without it gets
    one scratch folder, kept for the life of the session.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not current:
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # setCheckpointDir adds a unique sub-folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder all executors share")
    root = tempfile.mkdtemp(prefix="airshed-")
    context.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of the named job."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex[:12]}"
