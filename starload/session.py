"""Session helpers: building a session for the command line and finding shared work folders.

Jobs that must cut lineage or keep intermediate tables use the shared folder the
cluster names in ``spark.checkpoint.dir``.  A machine-local folder is only ever
chosen when the session runs in local mode and no folder is configured.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORK_CONF = "starload.work.dir"


def build_session(app_name: str = "starload", master: str | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Plans made and run inside take these session settings; the former ones hold again afterwards."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def tables_sized_as_rows(spark: SparkSession) -> AbstractContextManager[None]:
    """Plans made and run inside take Parquet files for ten times their size, which is nearer to what their rows take in memory.

    By default Spark compares the compressed size with its limit for broadcasts, and may so collect hundreds of megabytes of rows.
    """
    return settings(spark, {"spark.sql.sources.fileCompressionFactor": "10"})


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local-mode session
    without that setting gets a fresh temporary folder, which is then also set
    as the checkpoint folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starload-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run of a job that writes tables."""
    base = spark.conf.get(WORK_CONF, None) or f"{shared_dir(spark)}/starload"
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
