"""Declared schemas of the shop's raw source tables.

Sources are always read with these schemas, never inferred, so that a stray
file with a different layout fails loudly instead of silently retyping a tag.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(*spec: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


SHOP_USERS = _fields(
    ("user_id", LongType()),
    ("username", StringType()),
    ("email", StringType()),
    ("mobile", StringType()),
    ("qq", StringType()),
    ("birthday", StringType()),
    ("money", StringType()),
    ("source", StringType()),
    ("last_address_id", StringType()),
    ("big_customer_id", StringType()),
    ("gender", StringType()),
    ("job", StringType()),
    ("marriage", StringType()),
    ("nationality", StringType()),
    ("political_face", StringType()),
    ("register_time", LongType()),
    ("last_login_time", LongType()),
)

SHOP_ORDERS = _fields(
    ("order_id", LongType()),
    ("member_id", LongType()),
    ("order_sn", LongType()),
    ("relation_order_sn", LongType()),
    ("order_amount", DecimalType(18, 2)),
    ("finish_time", LongType()),
    ("payment_code", StringType()),
    ("order_status", StringType()),
)

ORDER_GOODS = _fields(
    ("line_id", LongType()),
    ("c_order_sn", LongType()),
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("cate_id", IntegerType()),
)

WEB_LOGS = _fields(
    ("log_id", LongType()),
    ("global_user_id", LongType()),
    ("loc_url", StringType()),
    ("log_time", TimestampType()),
)

PROFILE_TAGS = _fields(
    ("user_id", LongType()),
    ("gender", StringType()),
    ("age_group", StringType()),
    ("job", StringType()),
    ("marriage", StringType()),
    ("nationality", StringType()),
    ("political_face", StringType()),
    ("consumption_cycle", StringType()),
    ("spending_power", StringType()),
    ("updated_at", TimestampType()),
)

SEGMENT_MEMBERS = _fields(
    ("entry_id", LongType()),
    ("segment", StringType()),
    ("user_id", LongType()),
)

SCHEMAS: dict[str, StructType] = {
    "shop_users": SHOP_USERS,
    "shop_orders": SHOP_ORDERS,
    "order_goods": ORDER_GOODS,
    "web_logs": WEB_LOGS,
    "profile_tags": PROFILE_TAGS,
    "segment_members": SEGMENT_MEMBERS,
}
