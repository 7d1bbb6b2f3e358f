"""Sketch-based reports: distinct visitors, amount quantiles and most-viewed products.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): compact
binary buffers that merge map-side, so a page type or day seen by a hot
account costs one small sketch per task, that count small sets exactly, and
that can be stored and unioned later (days into weeks) with ``hll_union_agg``.
``lg_k`` sets the accuracy: relative standard error is about 1.04 / 2^(lg_k/2).  Quantiles use Spark's mergeable quantile summary
(``percentile_approx``).  Top products are counted exactly, which the
per-product pre-aggregation makes cheap, and ranked with a bounded top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.times import utc_date
from tagloom.operators.weblogs import page_type, product_id_of_url

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def page_reach(logs: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct visitors per page type (copies cannot change a distinct count)."""
    typed = logs.where(F.col("global_user_id").isNotNull()).select(
        page_type(F.col("loc_url")).alias("page_type"), "global_user_id"
    )
    return (
        typed.where(F.col("page_type").isNotNull())
        .groupBy("page_type")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("global_user_id", lg_k)).cast("double").alias("visitors_est"))
    )


def daily_visitors(logs: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct logged-in visitors per UTC day."""
    return (
        logs.where(F.col("global_user_id").isNotNull())
        .groupBy(utc_date(F.col("log_time")).alias("log_date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("global_user_id", lg_k)).cast("double").alias("visitors_est"))
    )


def weekly_visitors(logs: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct logged-in visitors per ISO week (starting Monday), from daily sketches.

    Each day is sketched once and the week unions its days' sketches, which
    is how stored daily sketches roll up without rescanning the hits.
    """
    day = utc_date(F.col("log_time"))
    daily = (
        logs.where(F.col("global_user_id").isNotNull())
        .groupBy(day.alias("log_date"))
        .agg(F.hll_sketch_agg("global_user_id", lg_k).alias("sketch"))
    )
    return daily.groupBy(F.date_trunc("week", F.col("log_date")).cast("date").alias("week_start")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("visitors_est")
    )


def amount_quantiles(orders: DataFrame, quantiles=DECILES, accuracy: int = 10000) -> DataFrame:
    """Order-amount quantiles; each value's rank lies within N/accuracy of q*N."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = F.percentile_approx("order_amount", qs, accuracy)
    row = orders.where(F.col("order_amount").isNotNull()).agg(est.alias("amounts"))
    return row.select(F.posexplode("amounts").alias("i", "amount")).select(
        qs[F.col("i")].alias("q"), F.col("amount").cast("decimal(18,2)").alias("amount")
    )


def top_products(logs: DataFrame, k: int = 100) -> DataFrame:
    """The k most-viewed products (anonymous hits included, each log_id once)."""
    views = (
        logs.where(F.col("loc_url").contains(".html"))
        .select("log_id", product_id_of_url(F.col("loc_url")).alias("product_id"))
        .where(F.col("product_id").isNotNull())
        .distinct()
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).cast("double").alias("views_est"))
    )
    return views.orderBy(F.col("views_est").desc(), F.col("product_id")).limit(k)
