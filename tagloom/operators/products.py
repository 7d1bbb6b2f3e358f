"""How products sell: after a view of their page, and next to each other."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.operators.ids import reliable_checkpoint
from tagloom.operators.weblogs import product_id_of_url

_MICROS = 1_000_000


def view_purchase_conversion(logs: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per viewed product: its visitors, and those who bought it at or after their first view.

    A visitor's latest purchase decides, so each side comes down to a row per
    visitor and product before they meet; copies and repeats change neither.
    """
    micros = F.unix_micros("log_time")
    # Orders finish on whole seconds: the first one that is not before the view.
    second = ((micros + F.pmod(-micros, F.lit(_MICROS))) / _MICROS).cast("bigint")
    views = (
        logs.where(F.col("global_user_id").isNotNull() & F.col("loc_url").contains(".html"))
        .select(
            F.col("global_user_id").alias("user_id"),
            product_id_of_url(F.col("loc_url")).alias("product_id"),
            second.alias("second"),
        )
        .where(F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(F.min("second").alias("viewed"))
    )
    finished = orders.where("member_id IS NOT NULL AND finish_time IS NOT NULL")
    bought = (
        finished.join(lines.where("product_id IS NOT NULL"), F.col("order_sn") == F.col("c_order_sn"))
        .groupBy(F.col("member_id").alias("user_id"), "product_id")
        .agg(F.max("finish_time").alias("bought"))
    )
    counts = (
        views.join(bought, ["user_id", "product_id"], "left")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("bought") >= F.col("viewed")).alias("converted"))
    )
    return counts.select(
        F.col("product_id").cast("int").alias("product_id"),
        "viewers",
        "converted",
        (F.col("converted") / F.col("viewers")).alias("conversion"),
    )


def products_bought_together(lines: DataFrame, companions: int = 10) -> DataFrame:
    """For each product the ``companions`` others that share most orders with it, ties to the smaller id.

    Each pair of products in an order is counted once, smaller id first, and
    the counts, at most one per pair of products, are then read both ways.
    """
    baskets = lines.where("c_order_sn IS NOT NULL AND product_id IS NOT NULL").select("c_order_sn", "product_id").distinct()
    others = baskets.withColumnRenamed("product_id", "companion_id")
    pairs = (
        baskets.join(others, "c_order_sn")
        .where("product_id < companion_id")
        .groupBy("product_id", "companion_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    a, b = F.col("product_id"), F.col("companion_id")
    ways = F.array(F.struct(a.alias("product_id"), b.alias("companion_id")), F.struct(b.alias("product_id"), a.alias("companion_id")))
    both = pairs.select(F.explode(ways).alias("p"), "orders").select("p.*", "orders")
    best = Window.partitionBy("product_id").orderBy(F.desc("orders"), "companion_id")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= companions)
    return ranked.select("product_id", "rank", "companion_id", "orders")


def category_bundles(lines: DataFrame, least_orders: int = 5, least_categories: int = 3) -> DataFrame:
    """Sets of categories that many orders contain, with how often each category completes the others.

    Frequent sets are grown in pattern trees, which are spread over tasks by category.  Returns a row
    per set and category in it: the ``others`` as text, ``category_id``, the ``orders`` with the whole
    set, and ``confidence``, their share of the orders with the others.
    """
    known = lines.where("c_order_sn IS NOT NULL AND cate_id IS NOT NULL").select("c_order_sn", "cate_id").distinct()
    baskets = known.groupBy("c_order_sn").agg(F.collect_list("cate_id").alias("items")).where(F.size("items") >= least_categories - 1)
    baskets = reliable_checkpoint(baskets.select("items"))
    # The support is a share of all orders; half an order less keeps rounding from asking for one more.
    support = (least_orders - 0.5) / max(baskets.count(), least_orders)
    found = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets
    text = lambda items: F.array_join(items, ",")
    sets = reliable_checkpoint(found.where(F.size("items") >= least_categories - 1).select(F.array_sort("items").alias("items"), "freq"))
    bundles = sets.where(F.size("items") >= least_categories).select("items", F.col("freq").alias("orders"), F.explode("items").alias("category_id"))
    bundles = bundles.select(text(F.array_remove("items", F.col("category_id"))).alias("others"), "category_id", "orders")
    return bundles.join(sets.select(text("items").alias("others"), "freq"), "others").select(
        "others", "category_id", "orders", (F.col("orders") / F.col("freq")).alias("confidence")
    )
