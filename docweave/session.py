"""Shared storage for the tables a job writes, and small file-system helpers.

Jobs write their stage tables under a location that every executor can reach.
Unless the caller names one, that location is a fresh folder below the
cluster's `spark.checkpoint.dir`, which is meant to be shared storage. Only on
a local master, where no such setting exists, is a temporary folder made.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up first on a local master if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for job output"
            )
        configured = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one run of a job, below the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/docweave/{purpose}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def qualify(spark: SparkSession, location: str) -> str:
    """The fully qualified form of a location, as file listings report it."""
    fs, path = _fs_and_path(spark, location)
    return str(fs.makeQualified(path).toString())


def path_exists(spark: SparkSession, location: str) -> bool:
    fs, path = _fs_and_path(spark, location)
    return bool(fs.exists(path))


def any_file(spark: SparkSession, pattern: str) -> bool:
    """Whether a file matches a path pattern."""
    fs, path = _fs_and_path(spark, pattern)
    return bool(fs.globStatus(path))


def list_dirs(spark: SparkSession, location: str) -> list[str]:
    """Names of the folders directly below `location` (empty when it is missing)."""
    fs, path = _fs_and_path(spark, location)
    if not fs.exists(path):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(path) if s.isDirectory()]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in the Python workers of the session.

    An installed package is already on every worker; a source checkout is
    zipped once per Spark context and shipped like `--py-files`.
    """
    import os
    import sys
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    _SHIPPED.add(sc.applicationId)
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" in pkg_dir or "dist-packages" in pkg_dir:
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="docweave-pkg-"), "docweave.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    if archive not in sys.path:
        sys.path.append(archive)
