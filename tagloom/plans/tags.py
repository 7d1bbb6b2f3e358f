"""Read-only tag jobs: each reads the sources it needs from a data folder and returns its tag.

Every function takes ``(spark, data_dir)``; jobs that depend on a date also
take ``as_of`` (default: ``tagloom.plans.settings.as_of``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators import approx, attributes, orders, weblogs
from tagloom.plans.settings import as_of as run_as_of
from tagloom.sources import catalog as src


# -- accounts ---------------------------------------------------------------------------------
def user_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine plain account fields, one row per account."""
    return attributes.user_attributes(src.users(spark, data_dir))


def tag_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender label per account (male, female, unknown)."""
    return attributes.tag_gender(src.users(spark, data_dir))


def tag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupation label per account."""
    return attributes.tag_job(src.users(spark, data_dir))


def tag_marriage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marital-status label per account."""
    return attributes.tag_marriage(src.users(spark, data_dir))


def tag_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region label per account."""
    return attributes.tag_nationality(src.users(spark, data_dir))


def tag_political_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Political-status label per account."""
    return attributes.tag_political_status(src.users(spark, data_dir))


def tag_register_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-up time as UTC text per account."""
    return attributes.tag_register_time(src.users(spark, data_dir))


def tag_last_login_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last login time as UTC text per account."""
    return attributes.tag_last_login_time(src.users(spark, data_dir))


def tag_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth decade (1950s-2020s) per account."""
    return attributes.tag_age_group(src.users(spark, data_dir))


def tag_zodiac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star sign from the real birth date per account."""
    return attributes.tag_zodiac(src.users(spark, data_dir))


def tag_zodiac_month_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star sign that starts in the birth month, per account."""
    return attributes.tag_zodiac(src.users(spark, data_dir), month_only=True)


def tag_login_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part of day of the last login, with the login time text."""
    return attributes.tag_login_daypart(src.users(spark, data_dir))


def tag_login_recency(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Days-since-login band per account for the as-of date."""
    return attributes.tag_login_recency(src.users(spark, data_dir), run_as_of(spark, as_of))


def user_attribute_tags(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every account-level tag in one projection of the accounts."""
    return attributes.user_attribute_tags(src.users(spark, data_dir), run_as_of(spark, as_of))


# -- orders -----------------------------------------------------------------------------------
def tag_avg_order_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band of each buyer's average truncated order amount."""
    return orders.tag_avg_order_amount(src.orders(spark, data_dir))


def tag_max_order_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band of each buyer's largest truncated order amount."""
    return orders.tag_max_order_amount(src.orders(spark, data_dir))


def tag_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's most used payment code."""
    return orders.tag_payment_method(src.orders(spark, data_dir))


def tag_consumption_cycle(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Band of days since each buyer's latest finished order."""
    return orders.tag_consumption_cycle(src.orders(spark, data_dir), run_as_of(spark, as_of))


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records per buyer."""
    return orders.order_count(src.orders(spark, data_dir))


def order_tags(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """All buyer tags in one job: amount bands, payment code, cycle, count."""
    return orders.order_tags(src.orders(spark, data_dir), run_as_of(spark, as_of))


def goods_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchased line with the account's username and product name."""
    return orders.goods_bought(src.users(spark, data_dir), src.orders(spark, data_dir), src.order_goods(spark, data_dir))


def goods_bought_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's distinct purchased product names, sorted."""
    return orders.goods_bought_profile(
        src.users(spark, data_dir), src.orders(spark, data_dir), src.order_goods(spark, data_dir)
    )


def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchased lines per (buyer, category) as implicit ratings."""
    return orders.category_ratings(src.orders(spark, data_dir), src.order_goods(spark, data_dir))


# -- page hits --------------------------------------------------------------------------------
def tag_browse_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct page types each visitor viewed."""
    return weblogs.tag_browse_pages(src.web_logs(spark, data_dir))


def browse_pages_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's page types as one sorted list."""
    return weblogs.browse_pages_profile(src.web_logs(spark, data_dir))


def tag_browse_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band of each visitor's hits per day between first and last visit day."""
    return weblogs.tag_browse_frequency(src.web_logs(spark, data_dir))


def tag_browse_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band of minutes per hit for each visitor-day."""
    return weblogs.tag_browse_duration(src.web_logs(spark, data_dir))


def browse_duration_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browse-duration band of each visitor's latest visit day."""
    return weblogs.browse_duration_latest(src.web_logs(spark, data_dir))


def tag_login_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band of each visitor's use of each login page."""
    return weblogs.tag_login_frequency(src.web_logs(spark, data_dir))


def login_frequency_top_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login-frequency band of each visitor's most used login page."""
    return weblogs.login_frequency_top_url(src.web_logs(spark, data_dir))


def weblog_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """All visitor tags in one job."""
    return weblogs.weblog_tags(src.web_logs(spark, data_dir))


def product_view_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-page views per (visitor, product) as implicit ratings."""
    return weblogs.product_view_ratings(src.web_logs(spark, data_dir))


# -- sketches ---------------------------------------------------------------------------------
def approx_page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per page type."""
    return approx.page_reach(src.web_logs(spark, data_dir))


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct logged-in visitors per UTC day."""
    return approx.daily_visitors(src.web_logs(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most-viewed products with view counts."""
    return approx.top_products(src.web_logs(spark, data_dir))


def approx_weekly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct logged-in visitors per week, from daily sketches."""
    return approx.weekly_visitors(src.web_logs(spark, data_dir))


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles of order amounts, to help set amount band edges."""
    return approx.amount_quantiles(src.orders(spark, data_dir))
