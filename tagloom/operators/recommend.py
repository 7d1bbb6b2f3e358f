"""Implicit-feedback ALS recommenders for categories and products.

Ratings are counts (purchased lines or product-page views).  ALS takes 32-bit
ids, so accounts are mapped to a dense int index built on the cluster
(``ids.dense_index``).  Items (category and product ids) fit.  Each user's best
items come from ``best_items``: the model's own ``recommendForAllUsers`` scores every
user against every item, whose number grows with the square of the shop.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.best_items import best_items
from tagloom.operators.ids import dense_index, reliable_checkpoint

USER_INDEX = "user_ix"
#: Session setting with the number of blocks that ALS splits users and items into.  By default
#: there are four, and more where a block would get over two million ratings, so that large shops'
#: blocks fit a task's memory and keep more cores busy.  Starting factors are drawn per block, so
#: results are repeatable for the same ratings, whatever the cluster's size.
BLOCKS_SETTING = "tagloom.als.blocks"
BLOCKS = 4
RATINGS_PER_BLOCK = 2_000_000


@dataclass
class Recommender:
    """A fitted ALS model with the index that maps account ids to its user ids."""

    model: ALSModel
    user_index: DataFrame  # (user_id, user_ix)
    item_col: str
    ratings: DataFrame | None = None  # what the model was fitted on, with user_ix; None for a loaded model

    def account_ids(self, scored: DataFrame) -> DataFrame:
        """``scored`` (keyed by the model's user ids) with the account ``user_id`` added."""
        return scored.join(self.user_index, USER_INDEX, "inner")


def index_ratings(ratings: DataFrame, user_col: str = "user_id") -> tuple[DataFrame, DataFrame]:
    """Ratings with a 32-bit user id column, and the index that it comes from.

    The ratings are checkpointed, so splits and refits see the same rows and they are computed once.
    """
    fixed = reliable_checkpoint(ratings)
    index = dense_index(fixed, user_col, USER_INDEX)
    return reliable_checkpoint(fixed.join(index, user_col, "inner")), index


def blocks_for(ratings: DataFrame) -> int:
    """How many blocks to fit ``ratings`` with: the session setting, or else what their number asks for."""
    chosen = SparkSession.active().conf.get(BLOCKS_SETTING, None)
    return int(chosen) if chosen else max(BLOCKS, ceil(ratings.count() / RATINGS_PER_BLOCK))


def als(
    item_col: str,
    rank: int,
    max_iter: int,
    reg_param: float,
    alpha: float,
    seed: int = 42,
    blocks: int = BLOCKS,
) -> ALS:
    return ALS(
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        userCol=USER_INDEX,
        itemCol=item_col,
        ratingCol="rating",
        implicitPrefs=True,
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        alpha=alpha,
        coldStartStrategy="drop",
        seed=seed,
    )


def fit_recommender(
    ratings: DataFrame,
    item_col: str,
    rank: int,
    max_iter: int,
    reg_param: float,
    alpha: float,
    seed: int = 42,
) -> Recommender:
    indexed, index = index_ratings(ratings)
    model = als(item_col, rank, max_iter, reg_param, alpha, seed, blocks_for(indexed)).fit(indexed)
    return Recommender(model, index, item_col, indexed)


def _best(rec: Recommender, k: int) -> DataFrame:
    return best_items(rec.model.userFactors, rec.model.itemFactors, k).withColumnRenamed("id", USER_INDEX)


def top_items(rec: Recommender, k: int = 10) -> DataFrame:
    """(user_id, rank, item) for the k best items of every indexed user, rank 1 best."""
    exploded = _best(rec, k).select(USER_INDEX, F.posexplode("best").alias("pos", "r"))
    return rec.account_ids(exploded).select(
        "user_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("r.item").alias(rec.item_col)
    )


def top_item_lists(rec: Recommender, k: int = 10) -> DataFrame:
    """(user_id, items) with the k best item ids as text joined by ',', best first."""
    listed = _best(rec, k).select(
        USER_INDEX, F.array_join(F.transform("best", lambda r: r["item"].cast("string")), ",").alias("items")
    )
    return rec.account_ids(listed).select("user_id", "items")


def unseen_items(recommended: DataFrame, ratings: DataFrame, item_col: str = "category_id") -> DataFrame:
    """The recommended (user, item) rows whose user has not rated the item."""
    return recommended.join(ratings.select("user_id", item_col), ["user_id", item_col], "left_anti")


def unseen_recommendations(ranked: DataFrame, ratings: DataFrame, item_col: str = "category_id") -> DataFrame:
    """Drop already-rated items from ranked candidates; keep the rest as ranked text.

    Removal comes after the top-k cut, so a user keeps between 0 and k items.
    """
    ordered = F.array_sort(F.collect_list(F.struct("rank", item_col)))
    best = ranked.groupBy("user_id").agg(ordered.alias("_items"))
    # One row per user on either side, so the join moves lists instead of single items.
    rated = ratings.groupBy("user_id").agg(F.collect_set(item_col).alias("_rated"))
    in_order = F.transform("_items", lambda s: s[item_col])
    left = F.filter(in_order, lambda item: ~F.coalesce(F.array_contains("_rated", item), F.lit(False)))
    return (
        best.join(rated, "user_id", "left")
        .select("user_id", left.alias("_left"))
        .where(F.size("_left") > 0)
        .select("user_id", F.array_join(F.transform("_left", lambda i: i.cast("string")), ",").alias("categories"))
    )


def predict(model: ALSModel, indexed: DataFrame, keep_unscored: bool = False) -> DataFrame:
    """Predicted preference for indexed rating rows; rows the model cannot score are dropped."""
    if keep_unscored:
        model = model.copy()
        model.setColdStartStrategy("nan")
    return model.transform(indexed)


def rmse_of(predicted: DataFrame) -> DataFrame:
    """(n, rmse) of predicted preference against the raw rating."""
    err = F.col("prediction").cast("double") - F.col("rating").cast("double")
    return predicted.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))
