"""Where the library keeps the tables, models and stream checkpoints it writes.

Everything goes under the folder named by ``spark.checkpoint.dir``, which on a
cluster must be shared storage that every executor can reach.  Only in local mode,
where no such folder was configured, a fresh temporary folder is created for the
session and registered as its checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"
# Temporary roots made for local sessions that name no checkpoint folder, by application.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating one only in local mode."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_CONF, None) or spark.conf.get(_CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    return _local_root(sc)


def _local_root(sc) -> str:
    """A fresh temporary root for a local session, made once per application."""
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; the library stores its tables there"
            )
        root = tempfile.mkdtemp(prefix="churnkit-")
        sc.setCheckpointDir(root)
        _LOCAL_ROOTS[app] = root
    return _LOCAL_ROOTS[app]


def dataset_key(tables_dir: str) -> str:
    """A short stable name for a folder of input tables."""
    norm = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
    return hashlib.md5(norm.encode("utf-8")).hexdigest()[:12]


def work_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A folder for what jobs over ``tables_dir`` write, under the checkpoint root.

    The folder is keyed by the library version and the tables folder, so stream
    checkpoints and incremental tables keep their state across runs over the same
    inputs.
    """
    from churnkit import __version__

    return os.path.join(checkpoint_root(spark), "churnkit", __version__, dataset_key(tables_dir), *parts)


def table_fingerprint(spark: SparkSession, path: str) -> str:
    """A short key that changes when the file or folder at ``path`` is rewritten.

    Built from its total length and latest modification time, both read from the
    file system's metadata without reading the data.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return "absent"
    status = fs.getFileStatus(hpath)
    length = fs.getContentSummary(hpath).getLength()
    latest = status.getModificationTime()
    if status.isDirectory():
        for child in fs.listStatus(hpath):
            latest = max(latest, child.getModificationTime())
    return hashlib.md5(f"{length}:{latest}".encode("utf-8")).hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
