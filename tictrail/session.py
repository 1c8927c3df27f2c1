"""Session helpers: shared work folders and the default session for scripts."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime

from pyspark.sql import SparkSession

# Load time stamped on derived rows when a caller gives none; a fixed value
# keeps reruns on the same input identical.
DEFAULT_LOAD_TS = datetime(2024, 2, 1, 0, 0, 0)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Jobs write their tables and stream checkpoints below it, so that any
    executor can read them after another one is lost.  Only when the session
    names no folder (a local test run) is one made for this process.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = configured or tempfile.mkdtemp(prefix="tictrail-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    stamp = datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/tictrail/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def local_session(cores: int = 8, app: str = "tictrail") -> SparkSession:
    """A local session tuned for small runs; clusters bring their own settings."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
