"""Scores of what accounts are likely to do, learned from what others did.

Both scores come from a logistic regression, which Spark fits over all rows in
a few passes.  Rare outcomes are weighted up so that either side counts the
same; a score of a half is thus as much like one side as like the other.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.times import epoch_seconds, utc_midnight
from tagloom.operators.ids import reliable_checkpoint

_DAY = 86_400
#: Slots for labels.  Two labels rarely share one, as tags have few.
LABEL_SLOTS = 1 << 14


def scored(known: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with a ``score`` from 0 to 1 that their outcome is true, learned from ``known`` rows.

    Both have ``features``, and ``known`` rows a boolean ``outcome``.  Where all known outcomes
    are the same there is nothing to learn, and every score is a half.
    """
    sizes = {r["outcome"]: r["count"] for r in known.groupBy("outcome").count().collect()}
    if len(sizes) < 2:
        return rows.withColumn("score", F.lit(0.5))
    weight = F.when(F.col("outcome"), 0.5 / sizes[True]).otherwise(0.5 / sizes[False]) * sum(sizes.values())
    examples = known.select("features", F.col("outcome").cast("double").alias("label"), weight.alias("weight"))
    model = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=50).fit(examples)
    return model.transform(rows).withColumn("score", vector_to_array("probability")[1])


def lookalikes(tagged: DataFrame, members: DataFrame, tags: list[str]) -> DataFrame | None:
    """How much each account resembles the members of a segment, judged by the labels of ``tags``.

    ``tagged`` has one row per account and ``members`` the segment's ``user_id``.  Members whose id is
    divisible by 5 are ``held_out``: they are learned as if they were none, to test the scores with.
    Returns None if that leaves no member to learn from.
    """
    joined = tagged.join(members.select("user_id", F.lit(True).alias("member")), "user_id", "left")
    member = F.coalesce("member", F.lit(False))
    held_out = member & (F.pmod("user_id", F.lit(5)) == 0)
    hasher = FeatureHasher(inputCols=tags, outputCol="features", numFeatures=LABEL_SLOTS)
    rows = hasher.transform(joined.select("user_id", member.alias("member"), held_out.alias("held_out"), *tags))
    rows = reliable_checkpoint(rows.select("user_id", "member", "held_out", "features"))
    known = rows.withColumn("outcome", F.col("member") & ~F.col("held_out"))
    if known.where("outcome").isEmpty():
        return None
    return scored(known, rows).select("user_id", "member", "held_out", "score")


def _habits(orders: DataFrame, logs: DataFrame, cutoffs: dict[str, int], window: int) -> DataFrame:
    """Per buyer and cutoff, what the orders and visits before it tell, and whether an order follows within ``window`` seconds."""
    at = F.col("finish_time")
    measures = []
    for name, cutoff in cutoffs.items():
        past = lambda value: F.when(at < cutoff, value)
        measures += [
            F.count(past(at)).alias(f"{name}_orders"),
            F.count_if((at < cutoff) & (at >= cutoff - 90 * _DAY)).alias(f"{name}_recent"),
            ((cutoff - F.max(past(at))) / _DAY).alias(f"{name}_since"),
            ((cutoff - F.min(past(at))) / _DAY).alias(f"{name}_known"),
            F.coalesce(F.sum(past(F.col("order_amount"))).cast("double"), F.lit(0.0)).alias(f"{name}_amount"),
            (F.count_if((at >= cutoff) & (at < cutoff + window)) > 0).alias(f"{name}_ordered"),
        ]
    buyers = orders.where("member_id IS NOT NULL AND finish_time IS NOT NULL").groupBy(F.col("member_id").alias("user_id")).agg(*measures)
    # Visitors come down to a row per day first, which copies of a hit do not change.
    day = F.floor(epoch_seconds(F.col("log_time")) / _DAY).alias("day")
    days = logs.where("global_user_id IS NOT NULL").select(F.col("global_user_id").alias("user_id"), day).distinct()
    seen = []
    for name, cutoff in cutoffs.items():
        before = F.col("day") * _DAY < cutoff
        seen.append(F.count_if(before & (F.col("day") * _DAY >= cutoff - 30 * _DAY)).alias(f"{name}_visits"))
        seen.append((cutoff / _DAY - F.max(F.when(before, F.col("day")))).alias(f"{name}_away"))
    return buyers.join(days.groupBy("user_id").agg(*seen), "user_id", "left")


def churn_risk(orders: DataFrame, logs: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Each buyer's ``risk`` of not ordering within ``days`` from ``as_of``, and whether they ``ordered``.

    The risk is learned at an earlier cutoff, ``days`` before, whose outcome was known by ``as_of``; nothing
    that happened later has any part in it.  ``as_of`` is a UTC midnight.
    """
    now = orders.sparkSession.range(1).select(epoch_seconds(utc_midnight(as_of))).first()[0]
    window = days * _DAY
    habits = reliable_checkpoint(_habits(orders, logs, {"then": now - window, "now": now}, window))
    names = ["orders", "recent", "since", "known", "amount", "visits", "away"]
    missing = {"visits": 0, "away": 365}

    def at(cutoff: str) -> DataFrame:
        # Counts, days and amounts matter by their order of magnitude.
        size = lambda n: F.log1p(F.greatest(F.coalesce(F.col(f"{cutoff}_{n}").cast("double"), F.lit(float(missing.get(n, 0)))), F.lit(0.0)))
        rows = habits.where(F.col(f"{cutoff}_orders") > 0).select("user_id", F.col(f"{cutoff}_ordered").alias("ordered"), *[size(n).alias(n) for n in names])
        return VectorAssembler(inputCols=names, outputCol="features").transform(rows)

    found = scored(at("then").withColumn("outcome", ~F.col("ordered")), at("now"))
    return found.select("user_id", F.col("score").alias("risk"), "ordered")
