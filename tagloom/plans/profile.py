"""Profile refresh jobs: compute a group of tags and merge it into the stored profile.

Tag groups follow how often their inputs change: ``once`` (write-once account
fields), ``yearly``, ``half_yearly``, ``weekly`` and ``daily``.  A refresh

1. computes the group's tags with one pass per source table,
2. commits them as a new version of the group table,
3. merges them into the current profile (``tagloom.operators.merge.upsert``)
   and commits the result as a new profile version, stamping the rows it
   wrote with the as-of date.

The current profile is the ``profile`` argument, or else what the last refresh
committed, or else the data folder's ``profile_tags`` table, or else empty, so
every refresh adds to what the others stored.  Nothing is ever written
over a table being read; a failed run leaves the previous version current,
and a rerun with the same inputs commits an identical version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.times import utc_midnight, utc_text
from tagloom.operators import attributes, merge, orders, rfm, segments, weblogs
from tagloom.operators.ids import reliable_checkpoint
from tagloom.plans import mining
from tagloom.plans.reports import store_segments
from tagloom.plans.settings import as_of as run_as_of
from tagloom.sources import catalog as src
from tagloom.sources.schemas import SCHEMAS
from tagloom.sources.store import Store, path_key

DAILY_COLUMNS = [
    "user_id",
    "last_address_id",
    "big_customer_id",
    "money",
    "last_login_time",
    "login_daypart",
    "payment_code",
    "avg_order_amount",
    "max_order_amount",
    "goods_bought",
    "spending_power",
    "browse_pages",
    "browse_frequency",
    "browse_duration",
    "login_frequency",
]

PROFILE_COLUMNS = [
    "user_id",
    *("gender", "birthday", "zodiac", "register_time"),
    *("username", "email", "mobile", "qq", "job", "marriage", "political_face", "nationality", "age_group"),
    "source",
    "consumption_cycle",
    *DAILY_COLUMNS[1:],
    *("cate_featured", "goods_preference", "updated_at"),
]


@dataclass
class Refresh:
    """What a refresh made: the group's committed rows and the merged profile.

    ``profile_path`` is the profile's new version, or None where it was not published.
    """

    group: DataFrame
    group_path: str
    profile: DataFrame
    profile_path: str | None


def current_profile(spark: SparkSession, data_dir: str, profile: DataFrame | str | None = None) -> DataFrame:
    if isinstance(profile, str):
        return spark.read.parquet(profile)
    if profile is not None:
        return profile
    latest = Store(spark).read_latest("profile", path_key(data_dir))
    return latest if latest is not None else received_profile(spark, data_dir)


def received_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data folder's ``profile_tags`` table, or an empty one where there is none yet."""
    if Store(spark).exists(src.table_path(data_dir, "profile_tags", src.source_format(spark))):
        return src.profile_tags(spark, data_dir)
    return spark.createDataFrame([], SCHEMAS["profile_tags"])


def commit_refresh(
    spark: SparkSession,
    data_dir: str,
    group_name: str,
    rows: DataFrame,
    as_of,
    profile: DataFrame | str | None = None,
    committed_path: str | None = None,
    publish: bool = True,
) -> Refresh:
    """Commit a group's rows, merge them into the current profile and commit the new profile.

    ``committed_path`` names a group table already committed, whose ``rows``
    are then merged without writing them again.  Without ``publish`` the merged
    profile is returned but not written.  The commit is refused if another job
    has published a profile since this one read the current one.
    """
    store = Store(spark)
    key = path_key(data_dir)
    group_path = committed_path or store.write(rows, "groups", group_name, key)
    group = rows if committed_path else store.read(group_path)
    base = store.latest("profile", key)
    current = current_profile(spark, data_dir, base if profile is None else profile)
    merged = merge.upsert(current, group, "user_id", "updated_at", utc_midnight(as_of))
    if not publish:
        return Refresh(group, group_path, merged, None)
    profile_path = store.replace(merged, base, "profile", key)
    return Refresh(group, group_path, store.read(profile_path), profile_path)


def commit_groups(spark: SparkSession, data_dir: str, groups: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    """Commit several groups' rows and one new profile with all of them; returns the committed rows."""
    store, key = Store(spark), path_key(data_dir)
    base = store.latest("profile", key)
    merged, stored = current_profile(spark, data_dir, base), {}
    for name, rows in groups.items():
        made = commit_refresh(spark, data_dir, name, rows, as_of, merged, publish=False)
        merged, stored[name] = made.profile, made.group
    store.replace(merged, base, "profile", key)
    return stored


def commit_to_received(
    spark: SparkSession, data_dir: str, groups: dict[str, DataFrame], as_of, profile: DataFrame | str | None = None
) -> DataFrame:
    """Commit groups to the stored profile, and show the received one (or ``profile``) with just these changes."""
    stored = commit_groups(spark, data_dir, groups, as_of)
    shown = received_profile(spark, data_dir) if profile is None else current_profile(spark, data_dir, profile)
    for rows in stored.values():
        shown = merge.upsert(shown, rows, "user_id", "updated_at", utc_midnight(as_of))
    return shown


# -- the upsert of decoded account tags ---------------------------------------------------------
def profile_upsert(spark: SparkSession, data_dir: str, as_of=None, profile=None) -> DataFrame:
    """Merge the six decoded account tags of every account into the stored profile.

    Returns the received profile with these tags.
    """
    day = run_as_of(spark, as_of)
    users = src.users(spark, data_dir)
    updates = users.select(
        "user_id",
        attributes.gender(F.col("gender")).alias("gender"),
        attributes.job(F.col("job")).alias("job"),
        attributes.marriage(F.col("marriage")).alias("marriage"),
        attributes.nationality(F.col("nationality")).alias("nationality"),
        attributes.political_status(F.col("political_face")).alias("political_face"),
        attributes.age_group(F.col("birthday")).alias("age_group"),
    )
    return commit_to_received(spark, data_dir, {"account_tags": updates}, day, profile)


# -- spending power ---------------------------------------------------------------------------
def spending_power_job(spark: SparkSession, data_dir: str, as_of=None, profile=None) -> DataFrame:
    """Score and cluster all buyers, keep the centres and tier map, and merge the tier into the stored profile.

    Returns the received profile with these tiers.
    """
    day = run_as_of(spark, as_of)
    store = Store(spark)
    key = path_key(data_dir)
    scores = rfm.rfm_scores(rfm.rfm_metrics(src.orders(spark, data_dir), day)).persist(StorageLevel.MEMORY_AND_DISK)
    model = rfm.fit_spending_power(scores)
    centres = spark.createDataFrame(
        [(i, c[0], c[1], c[2], t) for i, (c, t) in enumerate(zip(model.centers, model.tiers))],
        "cluster int, r double, f double, m double, tier string",
    )
    store.write(centres, "models", "spending_power", key, "centres")
    store.write(model.point_tiers, "models", "spending_power", key, "tier_map")
    tiers = rfm.assign_tiers(scores, model).select("user_id", F.col("tier").alias("spending_power"))
    shown = commit_to_received(spark, data_dir, {"spending_power": tiers}, day, profile)
    scores.unpersist()
    return shown


# -- groups computed from the accounts table ----------------------------------------------------
def once_rows(users: DataFrame) -> DataFrame:
    return users.select(
        "user_id",
        attributes.gender(F.col("gender")).alias("gender"),
        "birthday",
        attributes.zodiac(F.col("birthday")).alias("zodiac"),
        utc_text(F.col("register_time")).alias("register_time"),
    )


def yearly_rows(users: DataFrame) -> DataFrame:
    return users.select(
        "user_id",
        "username",
        "email",
        "mobile",
        "qq",
        attributes.job(F.col("job")).alias("job"),
        attributes.marriage(F.col("marriage")).alias("marriage"),
        attributes.political_status(F.col("political_face")).alias("political_face"),
        attributes.nationality(F.col("nationality")).alias("nationality"),
        attributes.age_group(F.col("birthday")).alias("age_group"),
    )


def half_yearly_rows(users: DataFrame) -> DataFrame:
    return users.select("user_id", "source")


def _group_refresh(name: str, rows_of):
    def run(spark: SparkSession, data_dir: str, as_of=None, profile=None, publish: bool = True) -> Refresh:
        day = run_as_of(spark, as_of)
        return commit_refresh(spark, data_dir, name, rows_of(spark, data_dir, day), day, profile, publish=publish)

    return run


refresh_once = _group_refresh("once", lambda spark, d, day: once_rows(src.users(spark, d)))
refresh_yearly = _group_refresh("yearly", lambda spark, d, day: yearly_rows(src.users(spark, d)))
refresh_half_yearly = _group_refresh("half_yearly", lambda spark, d, day: half_yearly_rows(src.users(spark, d)))
refresh_weekly = _group_refresh(
    "weekly",
    lambda spark, d, day: orders.tag_consumption_cycle(src.orders(spark, d), day).select(
        "user_id", F.col("cycle").alias("consumption_cycle")
    ),
)


def once_profile_build(spark: SparkSession, data_dir: str, as_of=None, profile=None) -> DataFrame:
    """Gender, raw birthday, star sign and sign-up time, merged into the profile."""
    return refresh_once(spark, data_dir, as_of, profile).group


def yearly_profile_refresh(spark: SparkSession, data_dir: str, as_of=None, profile=None) -> DataFrame:
    """Contact fields and the decoded job, marriage, political, nationality and age tags."""
    return refresh_yearly(spark, data_dir, as_of, profile).group


def half_yearly_profile_refresh(spark: SparkSession, data_dir: str, as_of=None, profile=None) -> DataFrame:
    """The sign-up channel, copied as it is."""
    return refresh_half_yearly(spark, data_dir, as_of, profile).group


def weekly_profile_refresh(spark: SparkSession, data_dir: str, as_of=None, profile=None) -> DataFrame:
    """The consumption-cycle band of every buyer."""
    return refresh_weekly(spark, data_dir, as_of, profile).group


# -- the daily group ----------------------------------------------------------------------------
def daily_rows(spark: SparkSession, data_dir: str, as_of) -> tuple[DataFrame, DataFrame]:
    """The daily group's wide rows plus segment attributes, and the buyers' category ratings.

    Every source is scanned once.  Order records with their lines, and a row per
    visitor, day and login page, feed several tags each and are checkpointed.
    """
    users = src.users(spark, data_dir)
    facts = reliable_checkpoint(orders.order_facts(src.orders(spark, data_dir), src.order_goods(spark, data_dir)))
    summary = reliable_checkpoint(orders.summary_of_codes(orders.code_facts(facts)))
    buyer_tags = orders.order_tags_from_summary(summary, as_of).drop("n", "consumption_cycle")
    scores = rfm.rfm_scores(rfm.rfm_from_summary(summary, as_of))
    tiers = rfm.assign_tiers(scores, rfm.fit_spending_power(scores)).select(
        "user_id", F.col("tier").alias("spending_power")
    )
    names = F.array_sort(F.collect_list("product_name"))
    goods = orders.name_facts(facts).groupBy("user_id").agg(names.alias("goods_bought"))
    visitors = weblogs.weblog_tags(src.web_logs(spark, data_dir)).drop("login_url")
    # One projection of the accounts: daily fields plus what the segments need.
    account_side = users.select(
        "user_id",
        F.lit(True).alias("_known"),
        "last_address_id",
        "big_customer_id",
        "money",
        utc_text(F.col("last_login_time")).alias("last_login_time"),
        attributes.login_daypart(F.col("last_login_time")).alias("login_daypart"),
        "username",
        "birthday",
        "qq",
        "mobile",
        "source",
        attributes.gender(F.col("gender")).alias("gender"),
        attributes.job(F.col("job")).alias("job"),
        attributes.marriage(F.col("marriage")).alias("marriage"),
        attributes.nationality(F.col("nationality")).alias("nationality"),
        attributes.political_status(F.col("political_face")).alias("political_status"),
        attributes.age_group(F.col("birthday")).alias("age_group"),
        attributes.zodiac(F.col("birthday")).alias("zodiac"),
    )
    # Full outer joins on the key: a row for every account, buyer and visitor.
    wide = (
        account_side.join(buyer_tags, "user_id", "full")
        .join(tiers, "user_id", "full")
        .join(goods, "user_id", "full")
        .join(visitors, "user_id", "full")
    )
    # Purchases are listed for accounts that exist.
    wide = wide.withColumn("goods_bought", F.when(F.col("_known"), F.col("goods_bought"))).drop("_known")
    return wide, orders.category_facts(facts)


def refresh_daily(spark: SparkSession, data_dir: str, as_of=None, profile=None, publish: bool = True) -> Refresh:
    day = run_as_of(spark, as_of)
    store = Store(spark)
    key = path_key(data_dir)
    wide, ratings = daily_rows(spark, data_dir, day)
    wide_path = store.write(wide, "groups", "daily", key)
    wide_rows = store.read(wide_path)
    store_segments(
        store,
        key,
        {
            "high_spend_men": segments.high_spend_men_of(wide_rows),
            "frequent_leo_women": segments.frequent_leo_women_of(wide_rows),
        },
    )
    store.write(mining.evaluate_ratings(ratings), "metrics", "als_evaluate", key)
    # The profile comes last: a failure before leaves the previous one current.
    return commit_refresh(spark, data_dir, "daily", wide_rows.select(*DAILY_COLUMNS), day, profile, wide_path, publish)


def daily_profile_refresh(spark: SparkSession, data_dir: str, as_of=None, profile=None) -> DataFrame:
    """Recompute the daily group, merge it into the profile, refresh segments, evaluate the recommender."""
    return refresh_daily(spark, data_dir, as_of, profile).group


# -- recommendations ------------------------------------------------------------------------------
def _store_field(spark: SparkSession, data_dir: str, rows: DataFrame, column: str) -> DataFrame:
    """Write one field of the profile for the users in ``rows`` and clear it for all others."""
    current = current_profile(spark, data_dir)
    if column in current.columns:
        former = current.where(F.col(column).isNotNull()).select("user_id").join(rows, "user_id", "left_anti")
        updates = rows.unionByName(former.withColumn(column, F.lit(None).cast("string")))
    else:
        updates = rows
    commit_refresh(spark, data_dir, column, updates, run_as_of(spark, None))
    return rows


def category_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend categories and store each buyer's unseen ones in the profile as ``cate_featured``."""
    return _store_field(spark, data_dir, mining.featured_categories(spark, data_dir), "cate_featured")


def product_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend products from page views and store them in the profile as ``goods_preference``."""
    return _store_field(spark, data_dir, mining.preferred_products(spark, data_dir), "goods_preference")


# -- everything ---------------------------------------------------------------------------------
def _with_all_groups(spark: SparkSession, data_dir: str, day: str, current: DataFrame) -> DataFrame:
    """``current`` with every tag group merged in and the recommendations replaced."""
    for step in (refresh_once, refresh_yearly, refresh_half_yearly, refresh_weekly, refresh_daily):
        current = step(spark, data_dir, day, current, publish=False).profile
    featured = mining.featured_categories(spark, data_dir)
    preference = mining.preferred_products(spark, data_dir)
    extras = featured.join(preference, "user_id", "full")
    # Without their old columns, users who are recommended nothing now end up with null.
    current = current.drop("cate_featured", "goods_preference")
    return commit_refresh(spark, data_dir, "recommendations", extras, day, current, publish=False).profile


def full_profile_build(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Build the profile from scratch: every group in turn for one as-of date, plus recommendations.

    Starts from an empty profile, so exactly the current accounts, buyers and
    visitors appear.  It is stored beside the profile that refreshes add to,
    which also holds users that only earlier data knew.
    """
    store = Store(spark)
    empty = spark.createDataFrame([], "user_id bigint, updated_at timestamp")
    built = _with_all_groups(spark, data_dir, run_as_of(spark, as_of), empty)
    return store.read(store.write(built, "profile_builds", path_key(data_dir)))


def stored_profile_refresh(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Bring the whole stored profile up to date: every tag group and both recommendation fields.

    The profile is written once, when all groups are merged, so a failed run leaves the earlier one current.
    """
    store, key = Store(spark), path_key(data_dir)
    base = store.latest("profile", key)
    refreshed = _with_all_groups(spark, data_dir, run_as_of(spark, as_of), current_profile(spark, data_dir, base))
    return store.read(store.replace(refreshed, base, "profile", key)).select(*PROFILE_COLUMNS)
