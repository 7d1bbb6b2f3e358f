"""RFM metrics, 1-5 scores and k-means spending-power tiers.

Scores take at most 5 x 5 x 5 values, so the clustering is fitted on the
distinct (r, f, m) points weighted by how many buyers share them.  Lloyd's
updates on weighted points equal those on every buyer, while the fit reads
at most 125 rows however many buyers there are.  Tiers then reach buyers
through a join with that bounded point-to-tier table, which is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tagloom.functions import labels as L
from tagloom.functions.rules import lower_ladder, upper_ladder
from tagloom.operators.ids import reliable_checkpoint
from tagloom.operators.orders import buyer_measures, days_since_last_finish

# The score grid bounds the point table: 5 values per score.
MAX_SCORE_POINTS = 125


def rfm_from_summary(summary: DataFrame, as_of) -> DataFrame:
    return summary.select(
        "user_id",
        days_since_last_finish(F.col("last_finish_time"), as_of).alias("recency"),
        "frequency",
        "monetary",
    )


def rfm_metrics(orders: DataFrame, as_of) -> DataFrame:
    """Recency in days, records with an order number, exact money sum, per buyer."""
    return rfm_from_summary(buyer_measures(orders), as_of)


def rfm_scores(metrics: DataFrame) -> DataFrame:
    r = upper_ladder(F.col("recency"), L.RECENCY_SCORES, L.RECENCY_SCORE_OTHER, if_null=None)
    f = lower_ladder(F.col("frequency"), L.FREQUENCY_SCORES, None)
    m = lower_ladder(F.col("monetary"), L.MONETARY_SCORES, L.MONETARY_SCORE_OTHER, if_null=None)
    return metrics.select(
        "user_id", r.cast("int").alias("r"), f.cast("int").alias("f"), m.cast("int").alias("m")
    )


@dataclass
class SpendingPowerModel:
    """A fitted clustering: centres, their tiers and the point-to-tier table."""

    centers: list[tuple[float, float, float]]
    tiers: list[str]
    point_tiers: DataFrame


def rank_tiers(centers: list[tuple[float, float, float]], labels=L.SPENDING_TIERS) -> list[str]:
    """Tier label per cluster index.

    Clusters are ranked by the sum of their centre's (r, f, m), richest first,
    ties by m, then f, then r.  With fewer clusters than labels the labels are
    spread evenly over the ranking; a lone cluster gets the middle label.
    """
    order = sorted(range(len(centers)), key=lambda i: (-sum(centers[i]), -centers[i][2], -centers[i][1], -centers[i][0]))
    n, top = len(order), len(labels) - 1
    tiers = [""] * n
    for position, cluster in enumerate(order):
        slot = top // 2 if n == 1 else round(position * top / (n - 1))
        tiers[cluster] = labels[slot]
    return tiers


def fit_spending_power(scores: DataFrame, k: int = 7, seed: int = 1000, max_iter: int = 2) -> SpendingPowerModel:
    spark = scores.sparkSession
    points = (
        scores.where(F.col("r").isNotNull() & F.col("f").isNotNull() & F.col("m").isNotNull())
        .groupBy("r", "f", "m")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .cache()
    )
    schema = StructType(
        [StructField("r", IntegerType()), StructField("f", IntegerType()), StructField("m", IntegerType()), StructField("tier", StringType())]
    )
    if points.isEmpty():
        points.unpersist()
        return SpendingPowerModel([], [], spark.createDataFrame([], schema))
    features = VectorAssembler(inputCols=["r", "f", "m"], outputCol="features").transform(
        # At most 125 rows, put in order so that the fit does not depend on how the input was split.
        points.repartition(1).sortWithinPartitions("r", "f", "m")
    )
    model = KMeans(k=k, seed=seed, maxIter=max_iter, weightCol="weight", featuresCol="features").fit(features)
    centers = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    tiers = rank_tiers(centers)
    # At most MAX_SCORE_POINTS rows: the score grid bounds it, whatever the number of buyers.
    assigned = model.transform(features).select("r", "f", "m", "prediction").collect()
    points.unpersist()
    point_tiers = spark.createDataFrame(
        [(row.r, row.f, row.m, tiers[row.prediction]) for row in assigned], schema
    )
    return SpendingPowerModel(centers, tiers, point_tiers)


def assign_tiers(scores: DataFrame, model: SpendingPowerModel) -> DataFrame:
    """Every scored buyer with its tier; buyers with a null score get a null tier."""
    mapping = F.broadcast(model.point_tiers)
    return scores.join(mapping, ["r", "f", "m"], "left").select("user_id", "r", "f", "m", "tier")


def tag_spending_power(orders: DataFrame, as_of, k: int = 7, seed: int = 1000, max_iter: int = 2) -> DataFrame:
    """Scores and tier of every buyer.

    The per-buyer scores are checkpointed once: both the fit and the tier
    assignment read them, so the order table is aggregated a single time.
    """
    scores = reliable_checkpoint(rfm_scores(rfm_metrics(orders, as_of)))
    model = fit_spending_power(scores, k=k, seed=seed, max_iter=max_iter)
    return assign_tiers(scores, model)
