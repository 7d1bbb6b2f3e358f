"""Head counts per tag label.

Tag results are turned into long (tag, label) rows and counted in one
aggregation whose partial counts are combined map-side, so each task ships
at most one row per label it saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def long_labels(tagged: DataFrame, tags: dict[str, str]) -> DataFrame:
    """(tag, label) rows from a wide tagged table; ``tags`` maps tag name to column name."""
    cols = [F.col(c).cast("string").alias(t) for t, c in tags.items()]
    wide = tagged.select(*cols)
    return wide.unpivot([], list(tags), "tag", "label")


def label_counts(labelled: DataFrame) -> DataFrame:
    """(tag, label, n, n_formatted) with null labels counted as their own row."""
    counts = labelled.groupBy("tag", "label").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("tag", "label", "n", F.format_number(F.col("n"), 0).alias("n_formatted"))


def distribution(parts: list[DataFrame]) -> DataFrame:
    """Label counts over several (tag, label) sources, unioned before one aggregation."""
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return label_counts(union)
