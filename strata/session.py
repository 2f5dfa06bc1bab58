"""Session helpers: where a job may write its own files, and the run time."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). When a local
    session names none, a fresh local folder is made and set as the checkpoint dir. On a
    cluster that would scatter tables over the workers, so there it is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="strata-checkpoints-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of `job`."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    return "%s/strata/%s/%s-%s" % (checkpoint_root(spark), job, stamp, uuid.uuid4().hex[:8])


def run_time() -> dt.datetime:
    """The run time of a job: now, to whole seconds, with its zone so that no clock setting shifts it."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def stamp(ts: dt.datetime) -> str:
    """Artifact name of a run time: yyyyMMdd_HHmmss."""
    return ts.strftime("%Y%m%d_%H%M%S")


def try_read(spark: SparkSession, path: str, fmt: str = "parquet"):
    """The table stored at `path`, or None when nothing has been written there yet.

    Spark's own file system decides, so any path that Spark can write works. Every other
    error is raised: taking it for a missing table would append everything again.
    """
    from pyspark.errors import AnalysisException

    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


_SHIPPED = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Arrow and pandas UDFs defined here are resolved by module name on the workers. When
    the package is not installed there, it is zipped once per application and added
    with ``addPyFile``, the programmatic form of ``--py-files``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="strata-pyfiles-")
    zpath = os.path.join(out_dir, "strata.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(key)
