"""Invariants of the fitted models, which no SQL statement can pin down."""

import pytest
from pyspark.sql import functions as F

from tagloom.functions import labels as L
from tagloom.operators import ids, recommend, rfm, tuning
from tagloom.plans import mining, tags


def test_rank_tiers_order_and_spread():
    centres = [(1.0, 1.0, 1.0), (5.0, 5.0, 5.0), (3.0, 3.0, 3.0), (2.0, 2.0, 2.0), (4.0, 4.0, 4.0), (4.0, 4.0, 5.0), (1.0, 1.0, 2.0)]
    tiers = rfm.rank_tiers(centres)
    assert tiers == ["很低", "超高", "中", "中下", "中上", "高", "低"]
    assert rfm.rank_tiers([(1.0, 2.0, 3.0)]) == ["中"]
    assert rfm.rank_tiers([(1.0, 1.0, 1.0), (5.0, 5.0, 5.0)]) == ["很低", "超高"]
    assert rfm.rank_tiers([(1.0, 1.0, 1.0), (5.0, 5.0, 5.0), (3.0, 3.0, 3.0)]) == ["很低", "超高", "中"]
    assert rfm.rank_tiers([(1.0, 2.0, 3.0), (3.0, 2.0, 1.0)]) == ["超高", "很低"]


def test_spending_power_laws(spark, sf001):
    scores = mining.rfm_scores(spark, sf001)
    tiers = mining.tag_spending_power(spark, sf001).cache()
    assert tiers.count() == scores.count()
    assert tiers.select("user_id").distinct().count() == tiers.count()
    labels = {r.tier for r in tiers.select("tier").distinct().collect()}
    assert labels <= set(L.SPENDING_TIERS) | {None}
    null_scores = tiers.where(F.col("r").isNull() | F.col("f").isNull() | F.col("m").isNull())
    assert null_scores.where(F.col("tier").isNotNull()).count() == 0
    per_point = tiers.where(F.col("tier").isNotNull()).groupBy("r", "f", "m").agg(F.countDistinct("tier").alias("k"))
    assert per_point.where("k > 1").count() == 0


def test_dense_index_is_distinct_and_dense(spark):
    keys = spark.createDataFrame([(2**40 + i,) for i in range(500)] + [(None,), (2**40,)], "k bigint")
    for parts in (1, 7):
        index = ids.dense_index(keys.repartition(parts), "k", "ix").collect()
        assert sorted((r.ix, r.k) for r in index) == [(i, 2**40 + i) for i in range(500)]


@pytest.fixture(scope="module")
def category(spark, sf001):
    ratings = tags.category_ratings(spark, sf001).cache()
    return ratings, mining.category_recommendations(spark, sf001).cache()


def test_category_recommendation_laws(category):
    ratings, recs = category
    buyers = ratings.select("user_id").distinct()
    assert recs.select("user_id").distinct().count() == buyers.count()
    per_user = recs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("category_id").alias("d"), F.max("rank").alias("top"), F.min("rank").alias("low")
    )
    assert per_user.where("n != d OR top != n OR low != 1 OR n > 10").count() == 0
    unknown = recs.join(ratings.select("category_id").distinct(), "category_id", "left_anti")
    assert unknown.count() == 0


def test_unseen_filter_is_exact_on_fixed_candidates(spark):
    ranked = spark.createDataFrame(
        [(1, 1, 3), (1, 2, 1), (1, 3, 2), (2, 1, 7), (2, 2, 8)], "user_id bigint, rank int, category_id int"
    )
    bought = spark.createDataFrame([(1, 1, 4), (2, 7, 1), (2, 8, 2)], "user_id bigint, category_id int, rating bigint")
    got = {r.user_id: r.categories for r in recommend.unseen_recommendations(ranked, bought).collect()}
    assert got == {1: "3,2"}


def test_unseen_recommendations_drop_bought(spark, sf001, category):
    ratings, _ = category
    unseen = mining.unseen_recommendations(spark, sf001)
    exploded = unseen.select("user_id", F.explode(F.split("categories", ",")).alias("c")).select(
        "user_id", F.col("c").cast("int").alias("category_id")
    )
    assert exploded.join(ratings, ["user_id", "category_id"]).count() == 0
    assert unseen.where(F.size(F.split("categories", ",")) > 10).count() == 0


def test_product_recommendation_laws(spark, sf001):
    ratings = tags.product_view_ratings(spark, sf001)
    recs = mining.product_recommendations(spark, sf001).cache()
    assert recs.count() == ratings.select("user_id").distinct().count()
    items = recs.select("user_id", F.split("products", ",").alias("p"))
    assert items.where((F.size("p") > 10) | (F.size("p") != F.size(F.array_distinct("p")))).count() == 0
    viewed = ratings.select(F.col("product_id").cast("string").alias("pid")).distinct()
    listed = items.select(F.explode("p").alias("pid")).distinct()
    assert listed.join(viewed, "pid", "left_anti").count() == 0


def test_model_roundtrip_scores_the_same(spark, sf001):
    rows = mining.model_roundtrip(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.fitted is not None and r.loaded is not None
        assert abs(r.fitted - r.loaded) <= 1e-6 * max(1.0, abs(r.fitted))


def test_als_evaluate_reports_both_splits(spark, sf001):
    rows = {r.split: r for r in mining.als_evaluate(spark, sf001).collect()}
    assert set(rows) == {"train", "test"}
    total = tags.category_ratings(spark, sf001).count()
    assert rows["train"].n + rows["test"].n <= total
    assert rows["train"].n > rows["test"].n > 0
    assert rows["train"].rmse >= 0


def test_als_tune_marks_one_best(spark, sf0001):
    grid = {"rank": [2, 3], "max_iter": [2], "reg_param": [0.1, 0.5]}
    rows = mining.als_tune(spark, sf0001, grid=grid).collect()
    assert len(rows) == 4
    best = [r for r in rows if r.is_best]
    assert len(best) == 1
    assert best[0].rmse == min(r.rmse for r in rows)


def test_als_tune_passes_follow_the_longest_setting(spark, sf0001):
    """A grid with more settings takes no more jobs."""

    def jobs(name, grid):
        spark.sparkContext.setJobGroup(name, "tuning")
        try:
            mining.als_tune(spark, sf0001, grid=grid).collect()
            return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    few = jobs("few settings", {"rank": [2], "max_iter": [3], "reg_param": [0.5]})
    many = jobs("many settings", {"rank": [2, 3, 4], "max_iter": [1, 2, 3], "reg_param": [0.1, 0.5]})
    assert many <= few + 2


def test_tuning_errors_are_those_of_als(spark, sf0001):
    ratings = tags.category_ratings(spark, sf0001)
    errors = tuning.grid_errors(ratings, "category_id", [3], [2, 8], [0.1], alpha=20.0, folds=2, seed=7)
    indexed, _ = recommend.index_ratings(ratings)
    fold = F.pmod(F.xxhash64("user_id", "category_id", F.lit(7)), F.lit(2))
    for max_iter in (2, 8):
        estimator = recommend.als("category_id", rank=3, max_iter=max_iter, reg_param=0.1, alpha=20.0, blocks=1)
        fits = [
            recommend.rmse_of(recommend.predict(estimator.fit(indexed.where(fold != held_out)), indexed.where(fold == held_out))).first()
            for held_out in (0, 1)
        ]
        # Only the random starting factors differ.
        assert errors[3, max_iter, 0.1] == pytest.approx(sum(fit["rmse"] for fit in fits) / 2, rel=0.02)


def test_planted_preferences_are_recovered(spark):
    # Made-up ratings: users 0-19 buy from categories 1-5, users 20-39 from 6-10.
    rows = []
    for u in range(40):
        group = range(1, 6) if u < 20 else range(6, 11)
        for c in group:
            if (u + c) % 5:
                rows.append((10_000_000_000 + u, c, 3 + (u * c) % 4))
    ratings = spark.createDataFrame(rows, "user_id bigint, category_id int, rating bigint")
    rec = recommend.fit_recommender(ratings, "category_id", rank=4, max_iter=10, reg_param=0.1, alpha=10.0)
    top = recommend.top_items(rec, 3).collect()
    hits = sum(1 for r in top if (r.user_id - 10_000_000_000 < 20) == (r.category_id <= 5))
    assert hits / len(top) > 0.95


def test_many_ratings_are_split_into_more_blocks(spark, monkeypatch):
    ratings = spark.range(1000)
    assert recommend.blocks_for(ratings) == recommend.BLOCKS
    monkeypatch.setattr(recommend, "RATINGS_PER_BLOCK", 150)
    assert recommend.blocks_for(ratings) == 7
