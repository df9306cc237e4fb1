"""Session helpers: time zone, scratch folders under the checkpoint directory."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """All event times are epoch based; render timestamps in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming progress or stage sink output write
    below this folder, so every executor (and a restarted driver) sees it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/eventlens/{purpose}/{uuid.uuid4().hex}"
