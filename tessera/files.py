"""Files and folders through the file systems that Spark itself uses.

A path means the same here as in ``spark.read`` and ``df.write``: without a
scheme it lies in the cluster's default file system, and every scheme that
Spark can open works.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(path: str):
    spark = SparkSession.active()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(path: str) -> bool:
    fs, p = _resolve(path)
    return fs.exists(p)


def local_path(path: str) -> str | None:
    """The plain path of a file or folder on local or mounted disks; None for other file systems."""
    fs, p = _resolve(path)
    return fs.makeQualified(p).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def make_folder(path: str) -> None:
    """Create a folder and those above it; one that exists stays as it is."""
    fs, p = _resolve(path)
    fs.mkdirs(p)


def subfolders(path: str) -> list[str]:
    """Names of the folders in a folder; none if it doesn't exist."""
    fs, p = _resolve(path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def make_empty_file(path: str) -> None:
    fs, p = _resolve(path)
    fs.create(p, False).close()


def move(source: str, target: str) -> None:
    """Rename a file or folder to a name that nothing has yet."""
    fs, old = _resolve(source)
    _, new = _resolve(target)
    if fs.exists(new) or not fs.rename(old, new):
        raise FileExistsError(f"can't move {source} to {target}")
