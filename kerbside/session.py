"""Spark session settings and lineage checkpoints."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions; UTC keeps
# capture timestamps stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "kerbside", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session, setting one if needed.

    The cluster names its shared folder in ``spark.checkpoint.dir``; that is
    always used when set. Only a local session without a setting gets a fresh
    private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job on a cluster")
    path = tempfile.mkdtemp(prefix="kerbside-checkpoint-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the reliable checkpoint folder, cutting its
    lineage so a lost executor does not replay the whole plan."""
    ensure_checkpoint_dir(spark_of(df))
    return df.checkpoint(eager=True)


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def default_parallelism(spark: SparkSession) -> int:
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    except Exception:
        return os.cpu_count() or 8


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per
    application): operators that run Python inside tasks pickle functions
    that refer to it. The package is zipped and added with ``addPyFile``,
    which Spark distributes to every executor."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="kerbside-pyfiles-")
    archive = shutil.make_archive(os.path.join(out_dir, "kerbside"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir="kerbside")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
