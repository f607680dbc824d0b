"""Spark session settings and the shared folder jobs write their run outputs to."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the package relies on: adaptive execution (runtime broadcast
# decisions from measured sizes, skew-join splitting, partition coalescing) and
# UTC session time so dates and timestamps do not move between machines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app: str = "tillroll", master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Only a local-mode session without one gets a fresh folder of its own; on a
    cluster the setting must name shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-checkpoints-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_dir(spark).rstrip('/')}/runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_time() -> dt.datetime:
    """The load time of a run, to the second, in UTC."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
