"""Session settings and storage locations shared by every job."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

STORAGE_ROOT_CONF = "shopwright.storage.root"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on.

    Times are read and written in UTC, so a zone-less timestamp means the same
    instant on every executor; adaptive execution re-plans joins and coalesces
    small shuffle partitions at run time; skewed join partitions are split.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh private folder; a cluster session without it is an
    error, because a machine-local folder is not visible to other executors.
    """
    root = _conf(spark, CHECKPOINT_DIR_CONF)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="shopwright-checkpoints-")
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def storage_root(spark: SparkSession) -> str:
    """Root of the lake (landing, silver, marts) used when no root is passed.

    ``shopwright.storage.root`` when set, else a ``lake`` folder under the
    checkpoint root.
    """
    root = _conf(spark, STORAGE_ROOT_CONF)
    if root:
        return root
    return join_path(checkpoint_root(spark), "lake")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of one job, under the checkpoint root."""
    return join_path(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def join_path(root: str, *parts: str) -> str:
    root = root.rstrip("/")
    return "/".join([root, *[p.strip("/") for p in parts]])


def run_instant() -> str:
    """One load instant per run, as UTC text accepted by a timestamp_ntz cast."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
