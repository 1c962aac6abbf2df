"""Folder listing and markers through the Hadoop file system of the session.

These work on any file system Spark can write to (local, HDFS, object
stores), and only ever create files; nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small marker file holding ``text``; fails if it exists."""
    fs, hpath, _ = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small marker file."""
    fs, hpath, jvm = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def committed_children(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of sub-folders of ``root`` starting with ``prefix`` that hold a ``_SUCCESS`` marker."""
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)


def epoch_of(name: str, prefix: str) -> int:
    """The batch number in a folder name ``<prefix><number>-<attempt>``."""
    return int(name[len(prefix):].split("-", 1)[0])


def one_per_epoch(names: list[str], prefix: str) -> list[str]:
    """The first committed attempt of each batch number, in batch order."""
    chosen: dict[int, str] = {}
    for name in sorted(names):
        chosen.setdefault(epoch_of(name, prefix), name)
    return [chosen[e] for e in sorted(chosen)]
