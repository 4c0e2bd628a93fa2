"""Session settings the warehouse relies on.

All event times are UTC; day boundaries and text timestamps are read in the
session time zone, so jobs pin it to UTC.  Checkpoints and materialised
intermediate tables go under ``spark.checkpoint.dir``, the shared folder a
cluster names for that purpose.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (day and text-time semantics)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Jobs that cut lineage or keep streaming state write below it.  It must
    be set by the deployment (``spark.checkpoint.dir``); nothing here falls
    back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and intermediate tables"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root for one run's table."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The context's checkpoint folder, where the context is reachable."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def has_checkpoint_root(spark: SparkSession) -> bool:
    return bool(spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark))


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for an iterative job's intermediate tables, below the
    checkpoint folder; an error says so where none is configured."""
    return scratch_path(spark, name)


def local_session(app: str = "shoptide", cores: int = 8, checkpoint_dir: str | None = None,
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs.

    Sets ``spark.checkpoint.dir`` only when the caller supplies one and the
    session has none yet.  Python workers get this package on their path, so
    pandas-based stream state runs without installing it.
    """
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if here not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([here, *paths])
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
