"""Spark session settings the library relies on.

All times in the tables are UTC, so the session time zone must be UTC for
``hour``, ``date_trunc`` and friends to mean UTC hours.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Keep-newest deduplication ranks rows per key; re-fetched copies of a key
    # come from different fetch batches (different files), so a map-side
    # partial top-1 sorts every row without shrinking the shuffle much.
    "spark.sql.optimizer.windowGroupLimitThreshold": "-1",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "gridcast", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; every timestamp in the tables is UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment (a shared file system).
    Only when it is unset, as in local tests, a fresh scratch folder is taken.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="gridcast-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new sub-folder of the checkpoint folder for one run's written tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used on small intermediate results (hourly series) that several branches
    of one job read: the expensive upstream reductions then run once, and the
    lineage is cut so a lost executor recomputes from the written copy.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Worker processes do not inherit the driver's import path, so jobs that
    run package code in pandas UDFs add a zip of the package with
    ``addPyFile``; Spark copies it to every executor. The zip is built in the
    checkpoint folder when that is a local path, else in a driver-side folder
    (the file only has to exist on the driver for ``addPyFile``).
    """
    import zipfile

    key = id(spark.sparkContext)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    base = checkpoint_dir(spark)
    base = base[len("file:"):] if base.startswith("file:") else base
    if "://" in base:
        base = tempfile.mkdtemp(prefix="gridcast-pkg-")
    local = os.path.join(base, f"gridcast-{os.getpid()}-{key}.zip")
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(local)
    _SHIPPED.add(key)


def cluster_settings(total_cores: int, advisory_partition_mb: int = 128,
                     input_split_mb: int = 256) -> dict[str, str]:
    """Session settings for a large cluster.

    About three shuffle partitions per core as the starting count (adaptive
    execution coalesces small ones and splits skewed ones), shuffle partitions
    sized near ``advisory_partition_mb`` so they fit executor memory without
    spilling, and input splits of ``input_split_mb``.
    """
    if total_cores < 1:
        raise ValueError("total_cores must be positive")
    mb = 1024 * 1024
    return {
        "spark.sql.shuffle.partitions": str(3 * total_cores),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory_partition_mb * mb),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * advisory_partition_mb * mb),
        "spark.sql.files.maxPartitionBytes": str(input_split_mb * mb),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
