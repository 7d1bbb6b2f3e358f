"""Tag distribution reports and audience segments, computed and stored.

Stored reports and segments are versioned tables (``tagloom.sources.store``):
each run commits a complete new version, so a tag's report or a segment is
always replaced whole, including when it becomes empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import attributes, distribution, orders, segments, weblogs
from tagloom.plans.settings import as_of as run_as_of
from tagloom.sources import catalog as src
from tagloom.sources.store import Store, path_key

# Reported tags and the columns that carry them in the one-pass tag tables.
ACCOUNT_TAGS = {
    "gender": "gender",
    "job": "job",
    "marriage": "marriage",
    "nationality": "nationality",
    "political_status": "political_status",
    "age_group": "age_group",
    "zodiac": "zodiac",
    "login_daypart": "login_daypart",
}
BUYER_TAGS = {
    "avg_order_amount": "avg_order_amount",
    "max_order_amount": "max_order_amount",
    "payment_method": "payment_code",
    "consumption_cycle": "consumption_cycle",
}


def tag_distribution(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Accounts per label for the fourteen reported tags (visitor-days for browse duration).

    Account tags come from one projection, buyer tags from one scan of the orders,
    and visitor tags from one de-duplicated pass over the hits.
    """
    day = run_as_of(spark, as_of)
    users = attributes.user_attribute_tags(src.users(spark, data_dir), day)
    buyers = orders.order_tags(src.orders(spark, data_dir), day)
    hits = weblogs.visitor_hits(src.web_logs(spark, data_dir), "log_time")
    days = weblogs.visitor_days(hits)
    duration = days.select(
        weblogs.browse_duration_band(F.col("first_second"), F.col("last_second"), F.col("hits")).alias("d")
    )
    per_visitor = days.groupBy("user_id").agg(
        F.sum("hits").alias("hits"), F.min("log_date").alias("first_day"), F.max("log_date").alias("last_day")
    )
    frequency = per_visitor.select(
        weblogs.browse_frequency_band(F.col("hits"), F.datediff("last_day", "first_day")).alias("f")
    )
    parts = [
        distribution.long_labels(users, ACCOUNT_TAGS),
        distribution.long_labels(buyers, BUYER_TAGS),
        distribution.long_labels(frequency, {"browse_frequency": "f"}),
        distribution.long_labels(duration, {"browse_duration": "d"}),
    ]
    return distribution.distribution(parts)


def tag_distribution_report(spark: SparkSession, data_dir: str, as_of=None, tags: list[str] | None = None) -> DataFrame:
    """Compute the distributions and store each tag in its own partition of a new report version.

    With ``tags`` given only those tags are recomputed; the others are carried
    over from the current report.  Either way every stored tag is replaced whole.
    """
    store = Store(spark)
    name = ("reports", "tag_distribution", path_key(data_dir))
    fresh = tag_distribution(spark, data_dir, as_of)
    if tags is not None:
        fresh = fresh.where(F.col("tag").isin(list(tags)))
        previous = store.read_latest(*name)
        if previous is not None:
            kept = previous.where(~F.col("tag").isin(list(tags))).select("tag", "label", "n", "n_formatted")
            fresh = fresh.unionByName(kept)
    path = store.write(fresh, *name, partition_by=["tag"])
    return store.read(path).select("tag", "label", "n", "n_formatted")


def segment_high_spend_men(spark: SparkSession, data_dir: str) -> DataFrame:
    """Men born in the 1980s whose largest order is 5,000-9,999."""
    bands = orders.tag_max_order_amount(src.orders(spark, data_dir)).select(
        "user_id", F.col("band").alias("max_order_amount")
    )
    return segments.high_spend_men(src.users(spark, data_dir), bands)


def segment_frequent_leo_women(spark: SparkSession, data_dir: str) -> DataFrame:
    """Women born under Leo who browse often."""
    freq = weblogs.tag_browse_frequency(src.web_logs(spark, data_dir)).select(
        "user_id", F.col("frequency").alias("browse_frequency")
    )
    return segments.frequent_leo_women(src.users(spark, data_dir), freq)


def store_segments(store: Store, key: str, members: dict[str, DataFrame]) -> DataFrame:
    """Store each segment whole as a new version with its member attributes; return (segment, user_id)."""
    out = None
    for name, rows in members.items():
        path = store.write(rows, "segments", name, key)
        ids = store.read(path).select(F.lit(name).alias("segment"), "user_id")
        out = ids if out is None else out.unionByName(ids)
    return out


def segment_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute both preset segments from the current tags and store each one whole."""
    store = Store(spark)
    members = {
        "high_spend_men": segment_high_spend_men(spark, data_dir),
        "frequent_leo_women": segment_frequent_leo_women(spark, data_dir),
    }
    return store_segments(store, path_key(data_dir), members)
