"""Mining jobs: RFM scoring, spending-power tiers and ALS recommendations.

Model settings follow the shop's tag definitions: k-means with k = 7, seed
1000 and 2 iterations; category ALS with rank 5, 5 iterations,
regularisation 0.8 and alpha 10 (alpha 20 for evaluation and tuning);
product ALS with rank 10, 10 iterations, regularisation 1.0 and alpha 10.
"""

from __future__ import annotations

from math import isnan

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import orders as order_ops
from tagloom.operators import recommend, rfm, tuning, weblogs
from tagloom.plans.settings import as_of as run_as_of
from tagloom.sources import catalog as src
from tagloom.sources.store import Store, path_key

CATEGORY_ALS = dict(rank=5, max_iter=5, reg_param=0.8, alpha=10.0)
PRODUCT_ALS = dict(rank=10, max_iter=10, reg_param=1.0, alpha=10.0)
EVALUATION_ALPHA = 20.0
SPLIT_SEED = 20240701
TUNE_GRID = {
    "rank": [5, 8, 10, 14, 17],
    "max_iter": [5, 7, 10, 13],
    "reg_param": [0.01, 0.05, 0.1, 0.3, 0.5, 0.8],
}
TUNE_FOLDS = 2
TOP_K = 10


# -- RFM and spending power -------------------------------------------------------------------
def rfm_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Recency, frequency and monetary value per buyer."""
    return rfm.rfm_metrics(src.orders(spark, data_dir), run_as_of(spark, as_of))


def rfm_scores(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """RFM scores 1-5 per buyer."""
    return rfm.rfm_scores(rfm_metrics(spark, data_dir, as_of))


def tag_spending_power(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Spending-power tier per buyer from k-means on RFM scores."""
    return rfm.tag_spending_power(src.orders(spark, data_dir), run_as_of(spark, as_of))


# -- category recommendations -----------------------------------------------------------------
def _category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.category_ratings(src.orders(spark, data_dir), src.order_goods(spark, data_dir))


def fit_category_model(ratings: DataFrame, alpha: float | None = None) -> recommend.Recommender:
    params = dict(CATEGORY_ALS)
    if alpha is not None:
        params["alpha"] = alpha
    return recommend.fit_recommender(ratings, "category_id", **params)


def category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten categories per buyer by predicted preference, rank 1 best."""
    rec = fit_category_model(_category_ratings(spark, data_dir))
    return recommend.top_items(rec, TOP_K).select("user_id", "rank", "category_id")


def unseen_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's top ten minus categories already bought, as ranked text."""
    rec = fit_category_model(_category_ratings(spark, data_dir))
    return recommend.unseen_recommendations(recommend.top_items(rec, TOP_K), rec.ratings)


# -- product recommendations ------------------------------------------------------------------
def fit_product_model(ratings: DataFrame) -> recommend.Recommender:
    return recommend.fit_recommender(ratings, "product_id", **PRODUCT_ALS)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products per visitor from page views, ids joined by ',' best first."""
    rec = fit_product_model(weblogs.product_view_ratings(src.web_logs(spark, data_dir)))
    return recommend.top_item_lists(rec, TOP_K).select("user_id", F.col("items").alias("products"))


# -- evaluation and tuning --------------------------------------------------------------------
def evaluate_ratings(ratings: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """(split, n, rmse) of category ALS with alpha 20 fitted on a seeded 80/20 split of ``ratings``."""
    spark = ratings.sparkSession
    indexed, _ = recommend.index_ratings(ratings)
    # A seeded hash of the pair decides, so the split does not depend on partitioning.
    in_train = F.pmod(F.xxhash64("user_id", "category_id", F.lit(seed)), F.lit(100)) < 80
    train, test = indexed.where(in_train), indexed.where(~in_train)
    params = dict(CATEGORY_ALS, alpha=EVALUATION_ALPHA)
    model = recommend.als("category_id", **params, blocks=recommend.blocks_for(indexed)).fit(train)
    rows = []
    for name, part in (("train", train), ("test", test)):
        # One row of metrics per split.
        m = recommend.rmse_of(recommend.predict(model, part)).first()
        rows.append((name, int(m["n"]), None if m["rmse"] is None else float(m["rmse"])))
    return spark.createDataFrame(rows, "split string, n bigint, rmse double")


def als_evaluate(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Train and test RMSE of category ALS (alpha 20) on a seeded 80/20 split.

    RMSE compares implicit preference scores with raw counts, so it tracks
    fit, not ranking quality.  Rows the model cannot score are skipped.
    """
    return evaluate_ratings(_category_ratings(spark, data_dir), seed)


def als_tune(
    spark: SparkSession, data_dir: str, grid: dict | None = None, folds: int = TUNE_FOLDS, seed: int = SPLIT_SEED
) -> DataFrame:
    """Cross-validated RMSE of every category-ALS setting in the grid; the best is marked.

    Ties go to the smallest rank, then iterations, then regularisation.  All
    settings advance together, so the passes over the ratings follow the
    longest setting's iterations, not the size of the grid.
    """
    grid = grid or TUNE_GRID
    errors = tuning.grid_errors(
        _category_ratings(spark, data_dir),
        "category_id",
        grid["rank"],
        grid["max_iter"],
        grid["reg_param"],
        alpha=EVALUATION_ALPHA,
        folds=folds,
        seed=seed,
    )
    best = min(errors, key=lambda setting: (isnan(errors[setting]), errors[setting], setting))
    rows = [(*setting, rmse, setting == best) for setting, rmse in errors.items()]
    return spark.createDataFrame(rows, "rank int, max_iter int, reg_param double, rmse double, is_best boolean")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the category model, save it with its user index, load both back and score every rating twice.

    Each save is a new committed version of the model; loading takes the
    newest, so a second save supersedes the first.
    """
    store = Store(spark)
    rec = fit_category_model(_category_ratings(spark, data_dir))
    path = save_recommender(store, rec, "category_als", data_dir)
    loaded = load_recommender(store, "category_als", data_dir, path)
    fitted = recommend.predict(rec.model, rec.ratings, keep_unscored=True).withColumnRenamed("prediction", "fitted")
    reloaded_rows = fitted.drop(recommend.USER_INDEX).join(loaded.user_index, "user_id")
    both = recommend.predict(loaded.model, reloaded_rows, keep_unscored=True)
    nan_to_null = lambda c: F.when(~F.isnan(c), c)
    return both.select(
        "user_id",
        "category_id",
        nan_to_null(F.col("fitted")).cast("float").alias("fitted"),
        nan_to_null(F.col("prediction")).cast("float").alias("loaded"),
    )


def save_recommender(store: Store, rec: recommend.Recommender, name: str, data_dir: str) -> str:
    """Save the model and its user index as a new committed version."""
    path = store.new_version_path("models", name, path_key(data_dir))
    rec.model.write().save(f"{path}/model")
    rec.user_index.write.parquet(f"{path}/user_index")
    store.mark_committed(path)
    return path


def load_recommender(store: Store, name: str, data_dir: str, path: str | None = None) -> recommend.Recommender:
    path = path or store.latest("models", name, path_key(data_dir))
    if path is None:
        raise FileNotFoundError(f"no saved model {name!r}")
    model = ALSModel.load(f"{path}/model")
    return recommend.Recommender(model, store.read(f"{path}/user_index"), model.getItemCol())


# -- jobs that store their result -------------------------------------------------------------
def featured_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend categories, save the model, and store unseen ones as ``cate_featured``.

    The table is replaced whole, so buyers left with no category are not in it.
    """
    store = Store(spark)
    rec = fit_category_model(_category_ratings(spark, data_dir))
    save_recommender(store, rec, "category_als", data_dir)
    featured = recommend.unseen_recommendations(recommend.top_items(rec, TOP_K), rec.ratings).select(
        "user_id", F.col("categories").alias("cate_featured")
    )
    path = store.write(featured, "profile_fields", "cate_featured", path_key(data_dir))
    return store.read(path)


def preferred_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend products from page views, save the model, and store ``goods_preference``."""
    store = Store(spark)
    ratings = weblogs.product_view_ratings(src.web_logs(spark, data_dir))
    rec = fit_product_model(ratings)
    save_recommender(store, rec, "product_als", data_dir)
    prefs = recommend.top_item_lists(rec, TOP_K).select("user_id", F.col("items").alias("goods_preference"))
    path = store.write(prefs, "profile_fields", "goods_preference", path_key(data_dir))
    return store.read(path)
