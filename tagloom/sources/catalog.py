"""Reading the source tables of a data folder.

A data folder holds one table per source, named ``<table>.<format>`` (a
single file or a directory of part files).  The format is Parquet unless the
session setting ``tagloom.source.format`` names another file source Spark
reads (``orc``, ``json``, ``csv``, ...).  Reads apply the declared schema, so
nothing is inferred and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.sources.schemas import SCHEMAS


FORMAT_SETTING = "tagloom.source.format"


def source_format(spark: SparkSession | None = None) -> str:
    if spark is None:
        return "parquet"
    return spark.conf.get(FORMAT_SETTING, None) or "parquet"


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read source ``name`` from ``data_dir`` with its declared schema."""
    fmt = source_format(spark)
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(table_path(data_dir, name, fmt))


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_users")


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def order_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_goods")


def web_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_logs")


def profile_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_tags")


def segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_members")
