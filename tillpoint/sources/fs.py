"""Small file-system operations through Hadoop's FileSystem API.

Paths may live on any file system the cluster is configured for (HDFS, an
object store, a local disk in tests).  Markers are written to a temporary
name and renamed, so a reader sees a whole marker or none.  Nothing here
deletes or overwrites a file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``: written under a temporary name, then renamed.

    Fails when ``path`` already exists; a marker is never replaced.
    """
    p, fs = _path(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    tmp, _ = _path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        raise FileExistsError(path)
    if not fs.rename(tmp, p):
        raise OSError(f"could not commit {path}")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of the files at or below ``path``; differs once one of them is written anew."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return ""
    files, seen = fs.listFiles(p, True), []
    while files.hasNext():
        status = files.next()
        seen.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return "\n".join(sorted(seen))


def list_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

