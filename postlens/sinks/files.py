"""Small file operations for pointer files and existence checks.

They go through Hadoop's FileSystem API of the Spark session, so they work
on any storage Spark can write to.  Where the session has no JVM handle
(a Spark Connect client), local paths fall back to the local file system.
"""

from __future__ import annotations

import os
import shutil
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _jvm(spark: SparkSession):
    try:
        return spark.sparkContext._jvm, spark.sparkContext
    except Exception:
        return None, None


def _local(path: str) -> str:
    if path.startswith("file:"):
        return path[len("file:") :]
    if "://" in path:
        raise OSError(f"{path} needs a Spark session with a JVM to be reached")
    return path


def exists(spark: SparkSession, path: str) -> bool:
    jvm, sc = _jvm(spark)
    if jvm is None:
        return os.path.exists(_local(path))
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm, sc = _jvm(spark)
    if jvm is None:
        return os.path.isdir(_local(path))
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def file_versions(spark: SparkSession, path: str) -> tuple:
    """What changes when any file at or below `path` changes, is added or removed, on any storage; empty if there is none.

    Spark itself lists a folder and reduces path, length and modification time
    of its files to one hash, so many files cost no calls from Python.
    """
    jvm, sc = _jvm(spark)
    if jvm is None:
        local = _local(path)
        files = [os.path.join(d, f) for d, _, names in os.walk(local) for f in names] if os.path.isdir(local) else [local]
        return tuple(sorted((f, os.stat(f).st_size, os.stat(f).st_mtime_ns) for f in files if os.path.exists(f)))
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return ()
    status = fs.getFileStatus(hpath)
    if not status.isDirectory():
        return status.getPath().toString(), status.getLen(), status.getModificationTime()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    version = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")
    return tuple(files.agg(F.count("*"), F.sum(version)).first())


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this run."""
    jvm, sc = _jvm(spark)
    if jvm is None:
        shutil.rmtree(_local(path), ignore_errors=True)
        return
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(sc._jsc.hadoopConfiguration()).delete(hpath, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it does not exist."""
    jvm, sc = _jvm(spark)
    if jvm is None:
        local = _local(path)
        if not os.path.exists(local):
            return None
        with open(local, encoding="utf-8") as f:
            return f.read()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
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


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a temporary file next to `path`, then rename it over `path`.

    The rename swaps the file in one step, so readers see the old or the new
    content, never a partial one.
    """
    folder, name = path.rsplit("/", 1)
    tmp = f"{folder}/.{name}.{uuid.uuid4().hex}"
    jvm, sc = _jvm(spark)
    if jvm is None:
        os.makedirs(_local(folder), exist_ok=True)
        with open(_local(tmp), "w", encoding="utf-8") as f:
            f.write(text)
        os.replace(_local(tmp), _local(path))
        return
    conf = sc._jsc.hadoopConfiguration()
    htmp = jvm.org.apache.hadoop.fs.Path(tmp)
    out = htmp.getFileSystem(conf).create(htmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    target = jvm.org.apache.hadoop.fs.Path(path)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    options = sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(htmp, target, options)
