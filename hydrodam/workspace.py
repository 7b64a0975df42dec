"""Shared-storage helpers.

Jobs that write intermediate or output data put it under the folder named by
the session's ``spark.checkpoint.dir`` setting, which on a cluster is a shared
file system every executor can reach.  File-system calls go through the Hadoop
FileSystem API so the same code works on local disk, HDFS or object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Read from the ``spark.checkpoint.dir`` setting, falling back to the
    directory set with ``SparkContext.setCheckpointDir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir "
            "(or call SparkContext.setCheckpointDir) before running this job."
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workdir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    path = f"{checkpoint_root(spark)}/hydrodam/{purpose}-{uuid.uuid4().hex[:12]}"
    mkdirs(spark, path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def qualified(spark: SparkSession, path: str) -> str:
    """A path as a URI that names its file system, for tools other than Hadoop."""
    fs, p = _fs(spark, path)
    uri = fs.makeQualified(p).toUri().toString()
    return "file://" + uri.removeprefix("file:") if uri.startswith("file:/") and not uri.startswith("file://") else uri


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) for each entry of a folder, sorted by name."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p)]
    return sorted(out)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created earlier in the same run (intermediate
    round results).  Never call it on a path from an argument or a setting."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Give a folder another name on the same file system."""
    fs, p = _fs(spark, path)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(to)):
        raise OSError(f"could not rename {path} to {to}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, manifests) atomically: temp + rename."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex[:8]}")
    stream = fs.create(tmp, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, without reading the rest."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()
