"""Audience segments: accounts whose tags all match a rule, with their attributes.

A segment joins account tags with buyer or visitor tags on ``user_id``.  The
account-side rule is applied before the join and the other side's rule right
after its aggregation, so only candidate rows are shuffled into the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions import labels as L
from tagloom.functions.rules import codes_with_label
from tagloom.operators.attributes import age_group, gender, job, marriage, nationality, political_status, zodiac

MEMBER_COLUMNS = [
    "user_id",
    "username",
    "age_group",
    "birthday",
    "gender",
    "job",
    "last_address_id",
    "nationality",
    "marriage",
    "political_status",
    "qq",
    "mobile",
    "source",
]


def member_attributes(users: DataFrame) -> DataFrame:
    """Copied fields and decoded labels that describe a segment member."""
    return users.select(
        F.col("gender").alias("gender_code"),
        "user_id",
        "username",
        age_group(F.col("birthday")).alias("age_group"),
        "birthday",
        gender(F.col("gender")).alias("gender"),
        job(F.col("job")).alias("job"),
        "last_address_id",
        nationality(F.col("nationality")).alias("nationality"),
        marriage(F.col("marriage")).alias("marriage"),
        political_status(F.col("political_face")).alias("political_status"),
        "qq",
        "mobile",
        "source",
        zodiac(F.col("birthday")).alias("zodiac"),
    )


def segment(
    members: DataFrame,
    member_rule: Column,
    tags: DataFrame,
    tag_rule: Column,
    extra: list[str],
    raw_rule: Column | None = None,
) -> DataFrame:
    """Members matching ``member_rule`` joined with ``tags`` rows matching ``tag_rule``.

    ``raw_rule`` restates part of the member rule on raw account columns so
    that it reaches the scan; ``members`` must then still carry those columns.
    """
    chosen = members.where(member_rule) if raw_rule is None else members.where(raw_rule & member_rule)
    matched = tags.where(tag_rule)
    return chosen.join(matched, "user_id", "inner").select(*MEMBER_COLUMNS, *extra)


def high_spend_men(users: DataFrame, max_bands: DataFrame) -> DataFrame:
    """Men born in the 1980s whose largest order lies in the 5,000-9,999 band.

    ``max_bands`` is (user_id, max_order_amount).
    """
    rule = (F.col("gender") == L.MALE) & (F.col("age_group") == L.EIGHTIES)
    raw = codes_with_label(F.col("gender_code"), L.GENDER_CODES, L.GENDER_OTHER, L.MALE)
    return segment(
        member_attributes(users), rule, max_bands, F.col("max_order_amount") == L.HIGH_SPEND_BAND, ["max_order_amount"], raw
    )


def frequent_leo_women(users: DataFrame, frequency: DataFrame) -> DataFrame:
    """Women born under Leo who browse the shop often.

    ``frequency`` is (user_id, browse_frequency).
    """
    rule = (F.col("gender") == L.FEMALE) & (F.col("zodiac") == L.LEO)
    raw = codes_with_label(F.col("gender_code"), L.GENDER_CODES, L.GENDER_OTHER, L.FEMALE)
    return segment(
        member_attributes(users), rule, frequency, F.col("browse_frequency") == L.OFTEN, ["browse_frequency", "zodiac"], raw
    )


def high_spend_men_of(tagged: DataFrame) -> DataFrame:
    """The high-spend-men rule on a table that already carries every member and tag column."""
    rule = (F.col("gender") == L.MALE) & (F.col("age_group") == L.EIGHTIES) & (F.col("max_order_amount") == L.HIGH_SPEND_BAND)
    return tagged.where(rule).select(*MEMBER_COLUMNS, "max_order_amount")


def frequent_leo_women_of(tagged: DataFrame) -> DataFrame:
    """The frequent-Leo-women rule on a table that already carries every member and tag column."""
    rule = (F.col("gender") == L.FEMALE) & (F.col("zodiac") == L.LEO) & (F.col("browse_frequency") == L.OFTEN)
    return tagged.where(rule).select(*MEMBER_COLUMNS, "browse_frequency", "zodiac")
