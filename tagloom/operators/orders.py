"""Buyer-level order tags, purchases and category ratings.

All numeric per-buyer measures come from one ``groupBy(member_id)`` whose
partial aggregation runs map-side, so a buyer with millions of orders costs
one small partial row per input split, never a hot task.  Where the favourite
payment code is wanted too, the same pass groups by (buyer, code) first.
Catalyst prunes the aggregate to the measures a caller actually selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions import labels as L
from tagloom.functions.rules import upper_ladder
from tagloom.functions.times import as_date, utc_date_of_epoch


def buyer_measures(orders: DataFrame) -> DataFrame:
    """One row per non-null ``member_id`` with the numeric order measures.

    Amounts are truncated toward zero before the average and the maximum;
    ``monetary`` sums the exact amounts.  All measures are fixed-width, so
    this is a code-generated hash aggregate with map-side partial results.
    """
    whole = F.col("order_amount").cast("long")
    return (
        orders.where(F.col("member_id").isNotNull())
        .groupBy(F.col("member_id").alias("user_id"))
        .agg(
            F.avg(whole).alias("avg_amount"),
            F.max(whole).alias("max_amount"),
            F.max("finish_time").alias("last_finish_time"),
            F.count(F.lit(1)).alias("n"),
            F.count("order_sn").alias("frequency"),
            F.sum("order_amount").alias("monetary"),
        )
    )


def buyer_summary(orders: DataFrame) -> DataFrame:
    """One row per non-null ``member_id`` with every order measure and the favourite payment code.

    The orders are reduced once per (buyer, payment code), orders without a code
    being a group of their own; the few rows that this leaves per buyer are then
    combined.  The favourite is the most used code, ties to the smallest.
    """
    known = orders.where(F.col("member_id").isNotNull()).withColumnRenamed("member_id", "user_id")
    return summary_of_codes(known.groupBy("user_id", "payment_code").agg(*_code_measures()))


def _code_measures() -> list:
    whole = F.col("order_amount").cast("long")
    return [
        F.sum(whole.cast("double")).alias("whole_sum"),
        F.count(whole).alias("amounts"),
        F.max(whole).alias("max_amount"),
        F.max("finish_time").alias("last_finish_time"),
        F.count(F.lit(1)).alias("n"),
        F.count("order_sn").alias("frequency"),
        F.sum("order_amount").alias("monetary"),
    ]


def summary_of_codes(per_code: DataFrame) -> DataFrame:
    """Combine a buyer's rows per payment code into one."""
    # Rows without a code have no place in the order, so they are never picked.
    place = F.when(F.col("payment_code").isNotNull(), F.struct((-F.col("n")).alias("fewer"), F.col("payment_code")))
    return per_code.groupBy("user_id").agg(
        F.try_divide(F.sum("whole_sum"), F.sum("amounts")).alias("avg_amount"),
        F.max("max_amount").alias("max_amount"),
        F.max("last_finish_time").alias("last_finish_time"),
        F.sum("n").alias("n"),
        F.sum("frequency").alias("frequency"),
        F.sum("monetary").cast(per_code.schema["monetary"].dataType).alias("monetary"),
        F.min_by("payment_code", place).alias("payment_code"),
    )


def order_facts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order records and the lines under them, with one scan of either table.

    A row is either an order record (``pays``) or a purchased line, which counts for
    its product name (``names``), its category (``rates``) or both.  ``code_facts``,
    ``name_facts`` and ``category_facts`` read it; kept apart, they each group a few columns.

    An order record meets its lines by ``order_sn`` for names and by ``relation_order_sn`` for
    categories, mostly the same number.  It takes part in the join once per number, and once
    more as itself, which matches nothing and carries the measures.
    """
    def way(number: str, pays: bool, names, rates):
        flags = {"pays": F.lit(pays), "names": F.lit(names), "rates": F.lit(rates)}
        return F.struct(F.col(number).alias("number"), *[c.alias(k) for k, c in flags.items()])

    same = F.col("order_sn").eqNullSafe(F.col("relation_order_sn"))
    other = F.when(~same, way("relation_order_sn", False, False, True))
    ways = F.array(way("order_id", True, False, False), way("order_sn", False, True, same), other)
    used = F.filter(ways, lambda w: w["number"].isNotNull())
    measured = ("payment_code", "order_amount", "finish_time", "order_sn")
    records = (
        orders.where(F.col("member_id").isNotNull())
        .select(F.col("member_id").alias("user_id"), *measured, F.explode(used).alias("way"))
        .select("user_id", "way.*", *[F.when(F.col("way.pays"), F.col(c)).alias(c) for c in measured])
    )
    goods = lines.where(F.col("c_order_sn").isNotNull()).select("c_order_sn", "product_name", "cate_id")
    joined = records.join(goods, (F.col("number") == F.col("c_order_sn")) & ~F.col("pays"), "left")
    # Records without lines have nothing to tell but what they pay.
    told = F.col("pays") | F.col("product_name").isNotNull() | F.col("cate_id").isNotNull()
    return joined.where(told).drop("number", "c_order_sn")


def code_facts(facts: DataFrame) -> DataFrame:
    """The measures that ``summary_of_codes`` takes, per buyer and payment code."""
    return facts.where("pays").groupBy("user_id", "payment_code").agg(*_code_measures())


def name_facts(facts: DataFrame) -> DataFrame:
    """Distinct (user_id, product_name)."""
    return facts.where(F.col("names") & F.col("product_name").isNotNull()).select("user_id", "product_name").distinct()


def category_facts(facts: DataFrame) -> DataFrame:
    """Purchased lines per (buyer, category), as ``category_ratings`` counts them."""
    lines = facts.where(F.col("rates") & F.col("cate_id").isNotNull())
    return lines.groupBy("user_id", F.col("cate_id").alias("category_id")).agg(F.count(F.lit(1)).alias("rating"))


def buyer_summary_in_one_aggregate(orders: DataFrame) -> DataFrame:
    """``buyer_summary`` as a single aggregation (``mode`` picks the code).

    Streaming queries allow one stateful aggregation, so streams use this
    form; batch jobs use ``buyer_summary``, whose numeric part stays in a
    code-generated hash aggregate.
    """
    whole = F.col("order_amount").cast("long")
    return (
        orders.where(F.col("member_id").isNotNull())
        .groupBy(F.col("member_id").alias("user_id"))
        .agg(
            F.avg(whole).alias("avg_amount"),
            F.max(whole).alias("max_amount"),
            F.max("finish_time").alias("last_finish_time"),
            F.count(F.lit(1)).alias("n"),
            F.count("order_sn").alias("frequency"),
            F.sum("order_amount").alias("monetary"),
            F.mode("payment_code", True).alias("payment_code"),
        )
    )


def avg_amount_band(avg_amount):
    return upper_ladder(avg_amount, L.AVG_AMOUNT_BANDS, L.AVG_AMOUNT_OTHER, floor=0)


def max_amount_band(max_amount):
    return upper_ladder(max_amount, L.MAX_AMOUNT_BANDS, L.MAX_AMOUNT_OTHER, floor=0)


def days_since_last_finish(last_finish_time, as_of):
    return F.datediff(as_date(as_of), utc_date_of_epoch(last_finish_time))


def consumption_cycle(days):
    return upper_ladder(days, L.CONSUMPTION_CYCLES, L.CONSUMPTION_CYCLE_OTHER)


def tag_avg_order_amount(orders: DataFrame) -> DataFrame:
    return buyer_measures(orders).select("user_id", avg_amount_band(F.col("avg_amount")).alias("band"))


def tag_max_order_amount(orders: DataFrame) -> DataFrame:
    return buyer_measures(orders).select("user_id", max_amount_band(F.col("max_amount")).alias("band"))


def tag_payment_method(orders: DataFrame) -> DataFrame:
    """Every buyer with their favourite code; buyers whose codes are all null get null."""
    return buyer_summary(orders).select("user_id", "payment_code")


def tag_consumption_cycle(orders: DataFrame, as_of) -> DataFrame:
    days = days_since_last_finish(F.col("last_finish_time"), as_of)
    return buyer_measures(orders).select("user_id", consumption_cycle(days).alias("cycle"))


def order_count(orders: DataFrame) -> DataFrame:
    return buyer_measures(orders).select("user_id", "n")


def order_tags_from_summary(summary: DataFrame, as_of) -> DataFrame:
    days = days_since_last_finish(F.col("last_finish_time"), as_of)
    return summary.select(
        "user_id",
        avg_amount_band(F.col("avg_amount")).alias("avg_order_amount"),
        max_amount_band(F.col("max_amount")).alias("max_order_amount"),
        "payment_code",
        consumption_cycle(days).alias("consumption_cycle"),
        "n",
    )


def order_tags(orders: DataFrame, as_of) -> DataFrame:
    """Amount bands, payment method, consumption cycle and order count from one scan of the orders."""
    return order_tags_from_summary(buyer_summary(orders), as_of)


def purchased_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(user_id, product_name) for every line under every order record of a buyer.

    Lines attach to orders by ``order_sn``; a number repeated by a resubmitted
    record multiplies its lines, as every record is a purchase event.
    """
    o = orders.where(F.col("member_id").isNotNull() & F.col("order_sn").isNotNull()).select(
        F.col("member_id").alias("user_id"), "order_sn"
    )
    g = lines.where(F.col("c_order_sn").isNotNull()).select("c_order_sn", "product_name")
    return o.join(g, o["order_sn"] == g["c_order_sn"], "inner").select("user_id", "product_name")


def goods_bought(users: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every purchased line with the account's username; repeats kept."""
    u = users.select("user_id", "username")
    return purchased_lines(orders, lines).join(u, "user_id", "inner").select("user_id", "username", "product_name")


def goods_bought_profile(users: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct purchased product names per account, in code-point order.

    Pairs are de-duplicated before grouping, so the shuffle that gathers one
    account's list carries each name once, however often it was bought.
    """
    pairs = purchased_lines(orders, lines).where(F.col("product_name").isNotNull()).distinct()
    known = pairs.join(users.select("user_id"), "user_id", "left_semi")
    return known.groupBy("user_id").agg(F.array_sort(F.collect_list("product_name")).alias("goods_bought"))


def category_purchases(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(user_id, category_id, finish_time) of every purchased line, attached by ``relation_order_sn``."""
    o = orders.where(F.col("member_id").isNotNull() & F.col("relation_order_sn").isNotNull()).select(
        F.col("member_id").alias("user_id"), "relation_order_sn", "finish_time"
    )
    g = lines.where(F.col("c_order_sn").isNotNull() & F.col("cate_id").isNotNull()).select(
        "c_order_sn", F.col("cate_id").alias("category_id")
    )
    return o.join(g, o["relation_order_sn"] == g["c_order_sn"], "inner").select("user_id", "category_id", "finish_time")


def category_ratings(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Implicit ratings: purchased lines per (buyer, category)."""
    return category_purchases(orders, lines).groupBy("user_id", "category_id").agg(F.count(F.lit(1)).alias("rating"))
