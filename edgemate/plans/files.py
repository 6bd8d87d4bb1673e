"""File and directory operations for any Hadoop-compatible file system (local, HDFS, object store)."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from edgemate.errors import EdgemateError


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    fs_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way in every process."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.makeQualified(fs_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise if any output path already exists, so that a long job can fail fast."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists; nothing is ever overwritten")


def list_children(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names in ``folder`` starting with ``prefix``, or ``[]`` if it is missing."""
    fs, fs_path = hadoop_path(spark, folder)
    if not fs.exists(fs_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(fs_path))
    return sorted(name for name in names if name.startswith(prefix))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, fs_path = hadoop_path(spark, folder)
    fs.mkdirs(fs_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, fs_path = hadoop_path(spark, path)
    fs.createNewFile(fs_path)


@contextmanager
def staging(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging path under ``parent`` for in-progress output, hidden from readers.

    Any unpublished output at that path is deleted on exit.
    """
    path = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, fs_path = hadoop_path(spark, path)
        fs.delete(fs_path, True)


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Commit staged output with a single rename, so that readers never see partial output."""
    fs, target_path = hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists; nothing is ever overwritten")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(hadoop_path(spark, staged)[1], target_path):
        raise OSError(f"could not rename {staged} to {target}")


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted when the application exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise EdgemateError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        if not checkpoint_dir:
            checkpoint_dir = Path(tempfile.mkdtemp(prefix="edgemate-")).as_uri()
            fs, fs_path = hadoop_path(spark, checkpoint_dir)
            fs.deleteOnExit(fs_path)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
