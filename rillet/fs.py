"""Small file-system calls on any Hadoop-compatible path (local, HDFS, object stores).

Table metadata and job progress markers are tiny JSON files next to the data; they
are read and written through the session's Hadoop file system so that the same code
works on a laptop and on a cluster.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a file rather than a folder."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``, sorted; empty when it is absent."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_json(spark: SparkSession, path: str, value: dict) -> None:
    """Write ``value`` as JSON to ``path``, replacing it in one rename.

    The text goes to a hidden sibling first, so a reader never sees half a file.
    """
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(json.dumps(value, sort_keys=True).encode("utf-8")))
    finally:
        out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(fs.makeQualified(tmp), fs.makeQualified(p), options)


def read_json(spark: SparkSession, path: str) -> dict | None:
    """The JSON value stored at ``path``, or None when there is none."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created itself (never a caller's path)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def move_own(spark: SparkSession, path: str, target: str) -> None:
    """Move a folder this process created itself to the new path ``target``."""
    fs, p = _fs_and_path(spark, path)
    _, to = _fs_and_path(spark, target)
    fs.mkdirs(to.getParent())
    if fs.exists(to) or not fs.rename(p, to):
        raise OSError(f"cannot move {path} to {target}")
