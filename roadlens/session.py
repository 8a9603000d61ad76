"""Session settings every roadlens job relies on, and shared scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs need for correct results; applied at runtime so they also
# hold on a session that a cluster launcher created.
REQUIRED_CONF = {
    # Crash times are wall-clock text with no zone. A UTC session keeps
    # daylight-saving gap times (02:30 on a spring-forward night) intact.
    "spark.sql.session.timeZone": "UTC",
    # Strict casts; every lenient read goes through try_* functions instead.
    "spark.sql.ansi.enabled": "true",
    # A feed record that repeats a key keeps the later value; its response stays readable.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings for throughput at scale; a caller may override them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Long texts go to Python workers a few at a time, so a task's memory does not depend on their length.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "roadlens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the roadlens settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**REQUIRED_CONF, **DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``); every executor can reach it, so it
    survives the loss of any one machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach")
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/roadlens/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to the session's shared folder and return that folder.

    A ``spark.checkpoint.dir`` set after the context started is not picked up
    by the context by itself; this points the context at it.
    """
    base = shared_dir(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(base)
    except Exception:
        pass
    return base


def stream_session(spark: SparkSession) -> SparkSession:
    """A session for a bounded streaming run: same context and catalog, its own SQL settings.

    A stream fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` when its checkpoint is created; for runs
    the jobs start themselves that number is the cluster's core count, so
    each core holds one state partition, whatever the caller's session uses
    for batch shuffles.
    """
    session = configure(spark.newSession())
    try:
        cores = spark.sparkContext.defaultParallelism
        session.conf.set("spark.sql.shuffle.partitions", str(cores))
    except Exception:
        pass
    return session
