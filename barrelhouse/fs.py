"""Small file-system queries through the session's Hadoop file system.

Paths may be local, HDFS or an object store; the Hadoop client the session already
uses resolves them, so no extra connector is needed here.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty if it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, jpath = _fs_and_path(spark, source)
    if not fs.rename(jpath, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not rename {source} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, and the folders above it."""
    fs, jpath = _fs_and_path(spark, path)
    fs.create(jpath, False).close()


def set_modified(spark: SparkSession, path: str, seconds: float) -> None:
    """Set a file's modification time and fail if the file system does not keep it."""
    fs, jpath = _fs_and_path(spark, path)
    fs.setTimes(jpath, int(seconds * 1000), -1)
    if fs.getFileStatus(jpath).getModificationTime() // 1000 != int(seconds):
        raise OSError(f"the file system of {path} does not keep modification times")


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the plain files directly under ``path``."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(jpath) if s.isFile())


def walk_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Full path and size of every file below a folder.

    Folders are listed one by one: a recursive listing also asks for each file's owner and rights, which is slow.
    """
    fs, jpath = _fs_and_path(spark, path)
    found, folders = [], [jpath]
    while folders:
        for status in fs.listStatus(folders.pop()):
            if status.isDirectory():
                folders.append(status.getPath())
            else:
                found.append((status.getPath().toString(), status.getLen()))
    return sorted(found)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that readers see with all of its content or not at all."""
    draft = f"{path}.draft"
    fs, jpath = _fs_and_path(spark, draft)
    stream = fs.create(jpath, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, draft, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def folder_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number of files below a folder and the sum of their bytes, from the file system's own records."""
    fs, jpath = _fs_and_path(spark, path)
    summary = fs.getContentSummary(jpath)
    return summary.getFileCount(), summary.getLength()
