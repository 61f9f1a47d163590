"""Shared work folders for jobs that write intermediate or final tables.

On a cluster every executor must see what a job writes, so jobs write under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session (tests, a laptop) without that
setting gets a fresh folder of its own, which then also becomes its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a local one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundflow-"))
    return sc.getCheckpointDir()


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', which works for local paths and storage URIs alike."""
    out = base.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A folder no earlier call has used, under the shared checkpoint folder."""
    return join_path(checkpoint_root(spark), "fundflow", purpose, uuid.uuid4().hex)
