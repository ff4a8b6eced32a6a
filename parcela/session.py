"""Where jobs keep their tables: under the session's shared checkpoint folder.

Jobs that write zones, models, run records or streaming checkpoints place
them below ``spark.checkpoint.dir``, the folder a cluster shares between its
machines. When a session has none (a local session, as in tests), a fresh
folder is made and set; on a cluster a missing setting is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new local folder if unset in local mode."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a session without a local SparkContext: only the setting can name the folder
    if sc is None:
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        return configured.rstrip("/")
    root = configured or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="parcela-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, *parts: str) -> str:
    """A stable folder below the shared root for the named tables."""
    return "/".join([shared_root(spark), "parcela", *parts])


def fresh_workspace(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder below the shared root (for runs that must start empty)."""
    return workspace(spark, *parts, uuid.uuid4().hex)
