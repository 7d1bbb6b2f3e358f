"""Ingest outputs and the guarantees of the profile refresh jobs."""

import pytest
from pyspark.sql import functions as F

from tagloom.plans import ingest, profile, reports
from tagloom.sources import catalog as src
from tagloom.sources.store import Store, path_key


def test_users_ingest_types_and_quarantines(spark, odd):
    typed = ingest.users_ingest(spark, odd)
    raw = src.users(spark, odd)
    assert typed.count() == raw.count()
    assert dict(typed.dtypes)["birthday"] == "date" and dict(typed.dtypes)["money"] == "decimal(18,2)"
    store = Store(spark)
    rejects = store.read_latest("ingest", "users_quarantine", path_key(odd))
    bad_birthdays = raw.where(F.col("birthday").isNotNull()).join(
        typed.where(F.col("birthday").isNull()).select("user_id"), "user_id"
    )
    assert rejects.where(F.col("column") == "birthday").count() == bad_birthdays.count() > 0
    assert set(rejects.columns) == {"user_id", "column", "raw_value"}


def test_order_lines_land_in_exactly_one_output(spark, odd):
    clean = ingest.order_goods_ingest(spark, odd)
    quarantined = ingest.order_goods_quarantine(spark, odd)
    lines = src.order_goods(spark, odd)
    assert clean.count() + quarantined.count() == lines.count()
    assert clean.join(quarantined, "line_id").count() == 0


def test_orders_ingest_flags_resubmissions_and_reports(spark, sf001):
    typed = ingest.orders_ingest(spark, sf001)
    repeated = src.orders(spark, sf001).groupBy("order_sn").count().where("count > 1 AND order_sn IS NOT NULL")
    flagged = typed.where("resubmitted").select("order_sn").distinct()
    assert flagged.count() == repeated.count()
    report = Store(spark).read_latest("ingest", "orders_report", path_key(sf001)).first()
    assert report.null_member_id == src.orders(spark, sf001).where(F.col("member_id").isNull()).count()


def test_refresh_rerun_changes_nothing_and_keeps_other_columns(spark, sf001):
    store = Store(spark)
    first = profile.refresh_weekly(spark, sf001)
    second = profile.refresh_weekly(spark, sf001)
    a, b = store.read(first.profile_path), store.read(second.profile_path)
    assert sorted(a.collect()) == sorted(b.collect())
    before = src.profile_tags(spark, sf001).select("user_id", "gender", "spending_power")
    kept = a.select("user_id", "gender", "spending_power")
    assert before.exceptAll(kept).count() == 0


def test_failed_merge_commits_no_profile_version(spark, sf001):
    store = Store(spark)
    key = path_key(sf001)
    before = store.versions("profile", key)
    dupes = spark.createDataFrame([(1, "a"), (1, "b")], "user_id bigint, consumption_cycle string")
    with pytest.raises(Exception):
        profile.commit_refresh(spark, sf001, "weekly", dupes, "2024-07-01")
    assert store.versions("profile", key) == before


def test_daily_refresh_rows_and_segments(spark, sf001):
    daily = profile.daily_profile_refresh(spark, sf001)
    assert daily.columns == profile.DAILY_COLUMNS
    assert daily.count() == daily.select("user_id").distinct().count()
    members = reports.segment_refresh(spark, sf001)
    store = Store(spark)
    stored = store.read_latest("segments", "high_spend_men", path_key(sf001))
    assert stored.count() == members.where(F.col("segment") == "high_spend_men").count()


def test_sources_in_another_format_give_the_same_tags(spark, sf0001, tmp_path):
    from tagloom.plans import tags
    from tagloom.sources.schemas import SCHEMAS

    for name in SCHEMAS:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.orc(str(tmp_path / f"{name}.orc"))
    expected = sorted(tags.order_tags(spark, sf0001).collect()), sorted(tags.weblog_tags(spark, sf0001).collect())
    spark.conf.set("tagloom.source.format", "orc")
    try:
        got = sorted(tags.order_tags(spark, str(tmp_path)).collect()), sorted(tags.weblog_tags(spark, str(tmp_path)).collect())
    finally:
        spark.conf.unset("tagloom.source.format")
    assert got == expected


def test_distribution_report_refreshes_one_tag_and_keeps_the_rest(spark, sf0001):
    from tests.rows import spark_rows

    full = reports.tag_distribution_report(spark, sf0001)
    again = reports.tag_distribution_report(spark, sf0001, tags=["gender"])
    assert spark_rows(full) == spark_rows(again)
    assert {r.tag for r in again.select("tag").distinct().collect()} == {
        "gender", "job", "marriage", "nationality", "political_status", "age_group", "zodiac", "login_daypart",
        "avg_order_amount", "max_order_amount", "payment_method", "consumption_cycle", "browse_frequency",
        "browse_duration",
    }


def test_full_build_has_one_row_per_account_buyer_and_visitor(spark, sf0001):
    built = profile.full_profile_build(spark, sf0001)
    users = src.users(spark, sf0001).select("user_id")
    buyers = src.orders(spark, sf0001).where("member_id IS NOT NULL").select(F.col("member_id").alias("user_id"))
    visitors = src.web_logs(spark, sf0001).where("global_user_id IS NOT NULL").select(F.col("global_user_id").alias("user_id"))
    keys = users.union(buyers).union(visitors).distinct()
    assert built.count() == built.select("user_id").distinct().count() == keys.count()
    for column in ("gender", "job", "source", "consumption_cycle", "payment_code", "browse_frequency", "cate_featured", "goods_preference"):
        assert column in built.columns
