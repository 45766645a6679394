"""Session helpers: a ready-made session for scripts and tests, and the
shared folder that long jobs use for checkpoints and warehouse output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job expects.  Timestamps in the inputs are UTC without zone.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "rinkspark") -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    On a cluster this is the folder named by ``spark.checkpoint.dir``.  Only
    when the session names none (a local test session) is a fresh local
    folder created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage that all executors share")
        configured = tempfile.mkdtemp(prefix="rinkspark-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for this application's intermediate output.

    It is the parent of the session's checkpoint folder when one is set,
    so every executor and a restarted driver can reach it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    return ensure_checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared folder for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    For tables that several later steps read: they read the file instead of
    replaying what led to it, and a lost executor costs a re-read."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of the session.

    Pandas UDFs and ``mapInPandas`` functions are pickled by reference, so
    workers must import ``rinkspark``.  Where it is not installed on the
    executors, a zip of the package is written to the session's shared
    folder (when that folder is on a local or mounted file system) and
    added with ``addPyFile``.  Called once per application.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import zipfile
    import rinkspark
    root = shared_dir(spark)
    if "://" in root and not root.startswith("file:"):
        _SHIPPED.add(app)
        return
    local = root[len("file:"):] if root.startswith("file:") else root
    folder = os.path.join(local, f"pyfiles-{uuid.uuid4().hex[:12]}")
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, "rinkspark.zip")
    pkg_dir = os.path.dirname(os.path.abspath(rinkspark.__file__))
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
