"""Session helpers: the shared scratch location and sensible session settings."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Spark ships Avro support as a module whose short name "avro" is only registered when the
# spark-avro package is on the classpath; the file format class itself is always present.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

DAY_MS = 86_400_000
HOUR_MS = 3_600_000

# Default as-of instant of the event statistics: 2025-04-01T00:00:00Z.
DEFAULT_AS_OF_MS = 1_743_465_600_000


def build_session(app_name: str = "tallyweave", master: str | None = None) -> SparkSession:
    """Return a session configured for these jobs (UTC, adaptive execution, no web UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Every job that cuts lineage or needs scratch space writes below this folder, so the data
    survives the loss of any executor. The setting must be present; set it when building the
    session (tests point it at a fresh folder of their own).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for scratch data")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/tallyweave/{purpose}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))
