"""Session helpers: a tuned local session for tests and the shared output folder of jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.sheetwise.outputDir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "sheetwise",
                  driver_memory: str = "16g", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with AQE and skew-join handling on and the web UI off.

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir`` (the shared folder jobs write to);
    clusters name it themselves, so only local runs pass it.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder jobs write to.

    ``spark.sheetwise.outputDir`` wins; otherwise the folder named by
    ``spark.checkpoint.dir`` (or the context's checkpoint folder) is used.
    """
    conf = spark.conf.get(OUTPUT_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if not conf:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or spark.sheetwise.outputDir on the session"
        )
    return conf.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder; never reused."""
    return f"{shared_dir(spark)}/sheetwise/{job}/run-{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder of a job that goes on where its last call on the same source ended."""
    return f"{shared_dir(spark)}/sheetwise/{job}/{uuid.uuid5(uuid.NAMESPACE_URL, source).hex}"
