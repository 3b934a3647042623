"""Session helpers: a configured SparkSession and a shared work folder.

Jobs that must write (snapshots, rewritten tables, streaming outputs) put
their files under the folder the cluster names in ``spark.checkpoint.dir``,
which on a cluster is shared storage every executor can reach.  Only when the
setting is absent (a bare local session, as in tests) do we choose one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

_FALLBACK_SUBDIR = "shopfloor-checkpoints"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "shopfloor") -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, AQE with skew
    handling, and no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/" + _FALLBACK_SUBDIR
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the checkpoint folder, for ``transform``."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read
    back: later steps neither repeat the work nor depend on its executors."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by Python code."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``shopfloor`` importable in the Python workers of a local session:
    zip the package once per SparkContext and add it with ``addPyFile``.

    On a cluster the package is deployed with the application (``--py-files``
    or an installed wheel), so nothing is built on the driver's local disk and
    this does nothing."""
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app_key = sc.applicationId
    if app_key in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="shopfloor-pyfiles-"), "shopfloor.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app_key)
