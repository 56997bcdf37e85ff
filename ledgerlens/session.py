"""Session set-up and the shared working folder.

Jobs never invent a machine-local folder. Anything they store (published
tables, fitted models, stream checkpoints) goes under the shared folder the
cluster names in ``spark.checkpoint.dir``, or under ``ledgerlens.store.dir``
when that is set.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Runtime settings the jobs rely on for skew and join planning.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or return) a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.sql.session.timeZone", "UTC")
    for key, value in ADAPTIVE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, or an error if none is set."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "No shared checkpoint folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach.")


def store_dir(spark: SparkSession) -> str:
    """Root folder for stored tables, models and stream state.

    ``ledgerlens.store.dir`` if set, else a folder inside the shared
    checkpoint folder. A session on one machine may do without either and use
    its table warehouse.
    """
    configured = spark.conf.get("ledgerlens.store.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        return checkpoint_dir(spark) + "/ledgerlens_store"
    except RuntimeError:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        return warehouse.rstrip("/") + "/ledgerlens_store"


def dataset_tag(data_dir: str) -> str:
    """A short stable name for an input folder, to keep its stored state apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
