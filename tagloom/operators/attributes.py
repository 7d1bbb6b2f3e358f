"""Account-level tags: decoded codes, readable times, birth decade, star sign, login habits.

Every tag is a ``Column`` over the raw account row, so any set of them is
computed in one projection of one scan, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions import labels as L
from tagloom.functions.rules import code_map, upper_ladder
from tagloom.functions.times import as_date, strict_date, utc_date_of_epoch, utc_hour, utc_text

PLAIN_FIELDS = [
    "username",
    "email",
    "mobile",
    "qq",
    "birthday",
    "money",
    "source",
    "last_address_id",
    "big_customer_id",
]


# -- column builders ------------------------------------------------------------------------
def gender(code: Column) -> Column:
    return code_map(code, L.GENDER_CODES, L.GENDER_OTHER)


def job(code: Column) -> Column:
    return code_map(code, L.JOB_CODES, L.JOB_OTHER)


def marriage(code: Column) -> Column:
    return code_map(code, L.MARRIAGE_CODES, L.MARRIAGE_OTHER)


def nationality(code: Column) -> Column:
    return code_map(code, L.NATIONALITY_CODES, L.NATIONALITY_OTHER)


def political_status(code: Column) -> Column:
    return code_map(code, L.POLITICAL_CODES, L.POLITICAL_OTHER)


def _lookup(labels, position: Column) -> Column:
    """``labels[position]`` (1-based) from a literal array; null position gives null.

    The explicit null guard matters: generated code for ``element_at`` can read
    a null computed index as -1 and return the last label.
    """
    return F.when(position.isNotNull(), F.element_at(F.array(*[F.lit(x) for x in labels]), position))


def age_group(birthday_text: Column, groups=L.AGE_GROUPS) -> Column:
    """Birth decade label of a strictly valid ``yyyy-MM-dd`` birthday; other years give null.

    The decade is found by arithmetic and a table lookup, so the birthday is
    parsed once per row rather than once per band.
    """
    starts = [start for start, _ in groups]
    assert starts == list(range(starts[0], starts[0] + 10 * len(starts), 10)), "decades must be consecutive"
    year = F.year(strict_date(birthday_text))
    first, last = starts[0], starts[-1] + 10
    slot = F.floor((year - F.lit(first)) / F.lit(10)).cast("int") + 1
    return F.when((year >= first) & (year < last), _lookup([label for _, label in groups], slot))


def zodiac(birthday_text: Column, month_only: bool = False, starts=L.ZODIAC_STARTS) -> Column:
    """Star sign of a strictly valid birthday.

    With the real cut-offs a sign starts on its listed day: a date before its
    month's start day belongs to the sign that started the month before.
    ``month_only`` gives every date the sign that starts in its month.
    """
    assert [m for m, _, _ in starts] == list(range(1, 13)), "one start per month, in month order"
    day = strict_date(birthday_text)
    month = F.month(day)
    signs = [sign for _, _, sign in starts]
    if month_only:
        return _lookup(signs, month)
    first_day = _lookup([d for _, d, _ in starts], month)
    previous = F.when(month == 1, F.lit(12)).otherwise(month - 1)
    return _lookup(signs, F.when(F.dayofmonth(day) >= first_day, month).otherwise(previous))


def register_time_text(epoch: Column) -> Column:
    return utc_text(epoch)


def login_daypart(epoch: Column, parts=L.LOGIN_DAYPARTS) -> Column:
    """Part-of-day label of the UTC hour, looked up in a 24-entry table built from the bands."""
    by_hour = [next(label for last, label in parts if hour <= last) for hour in range(24)]
    return _lookup(by_hour, utc_hour(epoch) + 1)


def login_recency(epoch: Column, as_of, bands=L.LOGIN_RECENCY) -> Column:
    days = F.datediff(as_of_date(as_of), utc_date_of_epoch(epoch))
    return upper_ladder(days, bands, None, inclusive=False)


def as_of_date(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else as_date(as_of)


# -- operators --------------------------------------------------------------------------------
def user_attributes(users: DataFrame) -> DataFrame:
    """The nine plain account fields, copied unchanged."""
    return users.select("user_id", *PLAIN_FIELDS)


def tag_gender(users: DataFrame) -> DataFrame:
    return users.select("user_id", gender(F.col("gender")).alias("gender_tag"))


def tag_job(users: DataFrame) -> DataFrame:
    return users.select("user_id", job(F.col("job")).alias("job_tag"))


def tag_marriage(users: DataFrame) -> DataFrame:
    return users.select("user_id", marriage(F.col("marriage")).alias("marriage_tag"))


def tag_nationality(users: DataFrame) -> DataFrame:
    return users.select("user_id", nationality(F.col("nationality")).alias("nationality_tag"))


def tag_political_status(users: DataFrame) -> DataFrame:
    return users.select("user_id", political_status(F.col("political_face")).alias("political_tag"))


def tag_register_time(users: DataFrame) -> DataFrame:
    return users.select("user_id", utc_text(F.col("register_time")).alias("register_time_text"))


def tag_last_login_time(users: DataFrame) -> DataFrame:
    return users.select("user_id", utc_text(F.col("last_login_time")).alias("last_login_text"))


def tag_age_group(users: DataFrame) -> DataFrame:
    return users.select("user_id", age_group(F.col("birthday")).alias("age_group"))


def tag_zodiac(users: DataFrame, month_only: bool = False) -> DataFrame:
    return users.select("user_id", zodiac(F.col("birthday"), month_only).alias("zodiac"))


def tag_login_daypart(users: DataFrame) -> DataFrame:
    t = F.col("last_login_time")
    return users.select("user_id", utc_text(t).alias("login_time"), login_daypart(t).alias("daypart"))


def tag_login_recency(users: DataFrame, as_of) -> DataFrame:
    return users.select("user_id", login_recency(F.col("last_login_time"), as_of).alias("recency"))


def attribute_columns(as_of) -> dict[str, Column]:
    """Every account-level tag as a named column over the raw account row."""
    return {
        "gender": gender(F.col("gender")),
        "job": job(F.col("job")),
        "marriage": marriage(F.col("marriage")),
        "nationality": nationality(F.col("nationality")),
        "political_status": political_status(F.col("political_face")),
        "register_time": utc_text(F.col("register_time")),
        "last_login_time": utc_text(F.col("last_login_time")),
        "age_group": age_group(F.col("birthday")),
        "zodiac": zodiac(F.col("birthday")),
        "login_daypart": login_daypart(F.col("last_login_time")),
        "login_recency": login_recency(F.col("last_login_time"), as_of),
    }


def user_attribute_tags(users: DataFrame, as_of) -> DataFrame:
    """All account-level tags in one projection of the account table."""
    cols = attribute_columns(as_of)
    return users.select("user_id", *[c.alias(name) for name, c in cols.items()])
