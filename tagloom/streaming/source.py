"""Streaming reads of the raw sources, in arrival order.

A source table may be a folder that files land in (the usual case) or a
single file; a single file is streamed by watching its folder with a
file-name filter.  Files are picked up oldest first, ``max_files`` at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.sources.catalog import source_format, table_path
from tagloom.sources.schemas import SCHEMAS


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream source table ``name`` of ``data_dir`` with its declared schema."""
    fmt = source_format(spark)
    path = table_path(data_dir, name, fmt)
    reader = spark.readStream.schema(SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.load(path)
    folder, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).load(folder)
