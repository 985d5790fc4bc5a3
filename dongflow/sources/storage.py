"""Where jobs keep their tables, and small file-system helpers.

Jobs write under a shared work folder: the ``spark.checkpoint.dir`` of the
session (the cluster's shared checkpoint location) unless the caller names
one. File-system calls go through Hadoop's ``FileSystem`` so they work on any
path Spark can write (local, HDFS, object stores).
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def session_work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no work folder: pass one explicitly or set spark.checkpoint.dir to a shared folder"
        )
    return d.rstrip("/")


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Data files directly or recursively under ``folder`` (hidden files skipped)."""
    fs, p, _ = _fs_and_path(spark, folder)
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith((".", "_")):
            continue
        if suffix and not name.endswith(suffix):
            continue
        out.append(st.getPath().toString())
    return sorted(out)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder, into a new folder if need be."""
    fs, s, jvm = _fs_and_path(spark, src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise IOError(f"could not rename {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging output)."""
    fs, p, _ = _fs_and_path(spark, path)
    fs.delete(p, True)


def _read_chunk(jvm, stream, size: int) -> bytes:
    """Up to ``size`` further bytes of an open stream, fetched in one JVM call."""
    bounded = jvm.org.apache.commons.io.input.BoundedInputStream.builder().setInputStream(
        stream
    ).setMaxCount(size).setPropagateClose(False).get()
    return bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(bounded))


def read_first_line(spark: SparkSession, path: str, max_bytes: int = 1 << 20, chunk: int = 1 << 16) -> bytes:
    """The first line of a file, read through Hadoop (for header sniffing).

    A first line of more than ``max_bytes`` is an error: part of a header would name
    the wrong columns.
    """
    fs, p, jvm = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        buf = b""
        while True:
            part = _read_chunk(jvm, stream, chunk)
            if not part:
                break
            cut = part.find(b"\n")
            if cut >= 0:
                buf += part[:cut]
                break
            buf += part
            if len(buf) > max_bytes:
                break
        if len(buf) > max_bytes:
            raise ValueError(f"the first line of {path} is longer than {max_bytes} bytes")
        return buf.rstrip(b"\r")
    finally:
        stream.close()


def read_first_lines(spark: SparkSession, paths: list[str]) -> list[bytes]:
    """:func:`read_first_line` of many files, 32 at a time."""
    with ThreadPoolExecutor(32) as pool:
        return list(pool.map(lambda path: read_first_line(spark, path), paths))


def file_names(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """``path`` of every file under ``folder`` that fits ``glob``, found without reading any."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
    return files.select("path")


def open_on_executor(path: str):
    """Open a file for reading from within a task, as a seekable stream.

    Works on the file systems that Arrow knows: local or mounted folders, HDFS, S3 and GCS.
    """
    from pyarrow import fs

    system, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    return system.open_input_file(name)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, p, _ = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """A small text file (a marker) as UTF-8, read in one JVM call."""
    fs, p, jvm = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode("utf-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (empty if it does not exist)."""
    if not path_exists(spark, folder):
        return []
    fs, p, _ = _fs_and_path(spark, folder)
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint when the session has a checkpoint folder.

    Meant for small derived tables that several branches of one plan reuse
    (the quarterly mart, the service mix): they are computed once, survive the
    loss of executors, and keep the downstream plans short. Without a
    checkpoint folder the frame is returned unchanged (lazy).
    """
    if has_checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df
