"""Product views that no purchase followed: reported while hits and orders arrive, and taken back when they must be."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.times import utc_midnight
from tagloom.operators.weblogs import product_id_of_url
from tagloom.plans.settings import as_of as run_as_of
from tagloom.sources import catalog as src
from tagloom.streaming.jobs import StreamJob
from tagloom.streaming.source import read_stream

#: Microseconds within which a purchase counts for a view.
DAY = 86_400_000_000


def _events(spark: SparkSession, data_dir: str, max_files: int | None) -> DataFrame:
    """Views and purchases by visitor, product and day of the view; a purchase counts for views of two days."""
    micros = F.unix_micros("log_time")
    views = read_stream(spark, data_dir, "web_logs", max_files).select(
        F.col("global_user_id").alias("user_id"), product_id_of_url(F.col("loc_url")).alias("product_id"), F.floor(micros / F.lit(DAY)).alias("day"), micros.alias("at"), "log_id"
    )
    lines = src.order_goods(spark, data_dir).where("c_order_sn IS NOT NULL").select("c_order_sn", F.col("product_id").try_cast("int").alias("product_id"))
    orders = read_stream(spark, data_dir, "shop_orders", max_files).where("finish_time IS NOT NULL")
    at = F.col("finish_time") * 1_000_000
    day = F.floor(at / F.lit(DAY))
    purchases = orders.join(lines, F.col("order_sn") == F.col("c_order_sn")).select(
        F.col("member_id").alias("user_id"), "product_id", F.explode(F.array(day - 1, day)).alias("day"), at.alias("at"), F.lit(None).cast("bigint").alias("log_id")
    )
    return views.union(purchases).where("user_id IS NOT NULL AND product_id IS NOT NULL")


def _judged(events: DataFrame) -> DataFrame:
    """The views of every visitor, product and day with something new, each with whether a purchase covers it.

    The state holds the views and purchases of each visitor, product and day.
    """
    is_view = F.col("log_id").isNotNull()
    seen = events.groupBy("user_id", "product_id", "day").agg(
        F.collect_set(F.when(is_view, F.struct("log_id", "at"))).alias("views"), F.collect_set(F.when(~is_view, F.col("at"))).alias("purchases")
    )
    views = seen.select("user_id", "product_id", "purchases", F.inline("views"))
    bought = F.exists("purchases", lambda paid: paid.between(F.col("at"), F.col("at") + DAY))
    return views.select("log_id", "user_id", "product_id", "at", bought.alias("bought"))


def stream_unbought_views(spark: SparkSession, data_dir: str, as_of=None, max_files: int | None = None) -> DataFrame:
    """Product views whose visitor did not buy the product within a day, for views at least a day old at ``as_of``.

    Every micro-batch stores the views that it saw or that an order may have changed, so reports are current
    while the streams run, and a late order takes back a view that was reported before.
    There is no watermark: hits and orders count however late they arrive.
    """
    job = StreamJob(spark, data_dir, "unbought_views", ["log_id"])
    found = job.run(_judged(_events(spark, data_dir, max_files)))
    if found is None:
        return spark.createDataFrame([], "log_id bigint, user_id bigint, product_id int, viewed_at timestamp")
    until = F.unix_micros(utc_midnight(run_as_of(spark, as_of)))
    waited = found.where(~F.col("bought") & (F.col("at") + DAY <= until))
    return waited.select("log_id", "user_id", "product_id", F.timestamp_micros("at").alias("viewed_at"))
