"""Run settings shared by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

AS_OF_SETTING = "tagloom.as_of"
# Snapshot date of the shop extract the jobs are run against unless the session names another.
EXTRACT_AS_OF = "2024-07-01"


def as_of(spark: SparkSession, value=None) -> str:
    """The as-of date of a run: the argument, else the session setting, else the extract date."""
    if value is not None:
        return str(value)
    return spark.conf.get(AS_OF_SETTING, None) or EXTRACT_AS_OF
