"""Session settings and shared output folders.

Jobs that write tables or stream checkpoints take their folders as
arguments.  When a caller has none, `scratch_dir` derives one under the
session's `spark.checkpoint.dir`, the folder every executor of a cluster can
reach.  Only a local-mode session without that setting falls back to a new
folder under the system temp directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app: str = "lendkpi", cores: int | str = "*", conf: dict | None = None) -> SparkSession:
    """A local session with settings suited to small machines and tests."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in {**LOCAL_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, if one is set."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a temporary one only for local sessions."""
    d = checkpoint_dir(spark)
    if d is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        d = tempfile.mkdtemp(prefix="lendkpi-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir() or d


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run's output, under the checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/lendkpi-runs/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """Eagerly checkpoint df to the session's checkpoint folder (see ensure_checkpoint_dir)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
