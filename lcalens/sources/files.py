"""Finished output under its final name, through the file system that holds it.

Spark names its part files itself; a rename touches no content. Paths may be
URIs of any Hadoop file system.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _at(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    where, system = _at(spark, path)
    return system.exists(where)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a finished file or folder another name, replacing a file of that name; missing parent folders are made."""
    jvm, (start, _), (end, system) = spark._jvm, _at(spark, source), _at(spark, target)
    system.mkdirs(end.getParent())
    replace = spark._sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    replace[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(system.makeQualified(end).toUri(), spark._jsc.hadoopConfiguration())
    files.rename(system.makeQualified(start), system.makeQualified(end), replace)


def file_listing(spark: SparkSession, *tables: str) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of every file of some tables; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(tables))
    return files.select("path", "length", "modificationTime")


def state_of(spark: SparkSession, *tables: str) -> str:
    """A short name for the present state of some tables, which changes with any of their files."""
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    count, total = file_listing(spark, *tables).agg(F.count("*"), F.sum(file)).first()
    return hashlib.sha256(f"{count} {total}".encode()).hexdigest()[:16]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """A small UTF-8 file, replacing one of that name."""
    where, system = _at(spark, path)
    out = system.create(where, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def drop_staging(spark: SparkSession, path: str) -> None:
    """Remove a staging folder. Only for folders that the caller made itself in the same run."""
    where, system = _at(spark, path)
    system.delete(where, True)
