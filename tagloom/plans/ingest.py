"""Ingest jobs: read raw sources with declared schemas and commit typed, clean tables.

Each job commits a complete new version of its output in the store, so a
rerun (or a restart after a stop) replaces the table whole and never adds
duplicates.  Rejected values and rows go to a quarantine table with the
reason, and every input row lands in exactly one of the outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.times import strict_date, timestamp_of_epoch, utc_date
from tagloom.sources import catalog as src
from tagloom.sources.store import Store, path_key

MONEY_TEXT = r"^-?[0-9]+(\.[0-9]{0,2})?\z"


def parse_money(text):
    """Plain decimal text (optional minus, digits, at most two decimals) as decimal(18,2), else null."""
    return F.when(text.rlike(MONEY_TEXT), text.try_cast("decimal(18,2)"))


def typed_users(users: DataFrame) -> DataFrame:
    return users.select(
        "user_id",
        "username",
        "email",
        "mobile",
        "qq",
        strict_date(F.col("birthday")).alias("birthday"),
        parse_money(F.col("money")).alias("money"),
        "source",
        "last_address_id",
        "big_customer_id",
        "gender",
        "job",
        "marriage",
        "nationality",
        "political_face",
        timestamp_of_epoch(F.col("register_time")).alias("register_time"),
        timestamp_of_epoch(F.col("last_login_time")).alias("last_login_time"),
    )


def user_rejects(users: DataFrame) -> DataFrame:
    """(user_id, column, raw_value) for non-null birthday or money text that does not parse."""
    bad_birthday = F.col("birthday").isNotNull() & strict_date(F.col("birthday")).isNull()
    bad_money = F.col("money").isNotNull() & parse_money(F.col("money")).isNull()
    entries = F.array(
        F.when(bad_birthday, F.struct(F.lit("birthday").alias("column"), F.col("birthday").alias("raw_value"))),
        F.when(bad_money, F.struct(F.lit("money").alias("column"), F.col("money").alias("raw_value"))),
    )
    return (
        users.where(bad_birthday | bad_money)
        .select("user_id", F.explode(entries).alias("e"))
        .where(F.col("e").isNotNull())
        .select("user_id", "e.column", "e.raw_value")
    )


def users_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed account table, with unparseable birthdays and money quarantined."""
    store = Store(spark)
    key = path_key(data_dir)
    raw = src.users(spark, data_dir)
    path = store.write(typed_users(raw), "ingest", "users", key)
    store.write(user_rejects(raw), "ingest", "users_quarantine", key)
    return store.read(path)


def typed_orders(orders: DataFrame) -> DataFrame:
    """Orders with UTC finish timestamps and a flag on order numbers used by more than one record.

    Uses per number are counted with map-side pre-aggregation, so even a
    number repeated by a large share of all records costs one partial count
    per task; only the repeated numbers are joined back (a small table that
    adaptive execution may broadcast, and whose skewed keys it can split).
    """
    repeated = (
        orders.where(F.col("order_sn").isNotNull())
        .groupBy("order_sn")
        .agg(F.count(F.lit(1)).alias("_uses"))
        .where(F.col("_uses") > 1)
        .select("order_sn", F.lit(True).alias("_repeated"))
    )
    flagged = orders.join(repeated, "order_sn", "left")
    return flagged.select(
        "order_id",
        "member_id",
        "order_sn",
        "relation_order_sn",
        "order_amount",
        timestamp_of_epoch(F.col("finish_time")).alias("finish_time"),
        "payment_code",
        "order_status",
        F.coalesce(F.col("_repeated"), F.lit(False)).alias("resubmitted"),
    )


def order_report(typed: DataFrame) -> DataFrame:
    """Counts of null buyers, null order numbers and negative amounts."""
    return typed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("member_id").isNull()).alias("null_member_id"),
        F.count_if(F.col("order_sn").isNull()).alias("null_order_sn"),
        F.count_if(F.col("order_amount") < 0).alias("negative_amount"),
        F.count_if(F.col("resubmitted")).alias("resubmitted"),
    )


def orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order table with the resubmission flag, plus a null/negative report."""
    store = Store(spark)
    key = path_key(data_dir)
    path = store.write(typed_orders(src.orders(spark, data_dir)), "ingest", "orders", key)
    typed = store.read(path)
    store.write(order_report(typed), "ingest", "orders_report", key)
    return typed


LINE_COLUMNS = ["line_id", "c_order_sn", "product_id", "product_name", "cate_id"]


def classify_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines with ``outcome`` ('clean' or 'quarantine') and ``reason``.

    A line is clean when its order number is the ``order_sn`` or the
    ``relation_order_sn`` of some order record.  Known numbers are made
    distinct first, so the left join keeps each line exactly once.
    """
    numbers = (
        orders.select(F.explode(F.array("order_sn", "relation_order_sn")).alias("number"))
        .where(F.col("number").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    joined = lines.join(numbers, lines["c_order_sn"] == numbers["number"], "left")
    reason = (
        F.when(F.col("c_order_sn").isNull(), F.lit("null order number"))
        .when(F.col("_known").isNull(), F.lit("no matching order"))
    )
    return joined.select(
        *LINE_COLUMNS,
        F.when(reason.isNull(), F.lit("clean")).otherwise(F.lit("quarantine")).alias("outcome"),
        reason.alias("reason"),
    )


def order_goods_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit clean and quarantined lines in one pass, as two partitions of one version."""
    store = Store(spark)
    classified = classify_lines(src.order_goods(spark, data_dir), src.orders(spark, data_dir))
    path = store.write(classified, "ingest", "order_goods", path_key(data_dir), partition_by=["outcome"])
    return clean_lines(store.read(path))


def clean_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == "clean").select(*LINE_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == "quarantine").select(*LINE_COLUMNS, "reason")


def distinct_hits(logs: DataFrame) -> DataFrame:
    """Each log_id once, with its UTC date.

    Rows sharing a log_id are identical copies, so ``distinct()`` removes
    them with a code-generated hash aggregate.
    """
    return logs.select("log_id", "global_user_id", "loc_url", "log_time").distinct().select(
        "log_id", "global_user_id", "loc_url", "log_time", utc_date(F.col("log_time")).alias("log_date")
    )


def web_logs_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the de-duplicated hits partitioned by UTC date.

    De-duplication shuffles on ``log_id``, which scatters every day over all
    tasks; a rebalance on ``log_date`` before the write lets adaptive
    execution split heavy days and merge light ones, so the table gets files
    sized by the data instead of one file per task and day.
    """
    store = Store(spark)
    hits = distinct_hits(src.web_logs(spark, data_dir)).hint("rebalance", "log_date")
    path = store.write(hits, "ingest", "web_logs", path_key(data_dir), partition_by=["log_date"])
    return store.read(path).select("log_id", "global_user_id", "loc_url", "log_time", "log_date")


def order_goods_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that match no order record, with the reason; the complement of the clean lines."""
    return quarantined_lines(classify_lines(src.order_goods(spark, data_dir), src.orders(spark, data_dir)))
