"""Session settings and the shared folder used for intermediate tables.

Jobs never create their own session; callers pass one in. ``build_session``
gives the settings the jobs are tuned for when a caller wants them.

Intermediate and published tables live under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``). Only a local-mode session without that
setting gets a private scratch folder, which is what tests and laptops use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "questline", **conf) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for local sessions that lack one.

    On a cluster the folder must be configured (``spark.checkpoint.dir``) so
    that every executor can reach what a job writes; a node-local folder would
    vanish with the node.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for this job's "
                "intermediate tables"
            )
        configured = tempfile.mkdtemp(prefix="questline-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. for a warehouse table."""
    root = checkpoint_root(spark)
    return "/".join([root, "questline", *parts])


def new_run_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return shared_path(spark, "runs", f"{label}-{uuid.uuid4().hex[:12]}")

