"""The stored profile grows with every refresh and only changes when a refresh succeeds."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from tagloom.operators import rfm
from tagloom.plans import mining, profile
from tagloom.plans.ingest import MONEY_TEXT
from tagloom.operators.weblogs import product_id_of_url
from tagloom.sources.store import Store, path_key
from tagloom.streaming import jobs as streams


@pytest.fixture
def shop(sf0001, tmp_path):
    """A copy of the small shop of its own, without a stored profile."""
    for name in ("shop_users", "shop_orders", "order_goods", "web_logs"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    return str(tmp_path)


def latest(spark, shop):
    return Store(spark).read_latest("profile", path_key(shop))


def test_refreshes_add_to_each_other(spark, shop):
    profile.half_yearly_profile_refresh(spark, shop)
    profile.weekly_profile_refresh(spark, shop)
    profile.once_profile_build(spark, shop)
    assert {"source", "consumption_cycle", "gender", "zodiac"} <= set(latest(spark, shop).columns)
    assert latest(spark, shop).where("source is not null").count() > 0


def test_all_jobs_write_to_one_profile(spark, shop):
    """Account tags, tiers, streams and the weekly refresh in turn: the profile ends up with the columns of all."""
    upserted = profile.profile_upsert(spark, shop)
    profile.spending_power_job(spark, shop)
    streamed = streams.stream_profile_refresh(spark, shop)
    profile.weekly_profile_refresh(spark, shop)
    stored = latest(spark, shop)
    told = lambda rows, column: sorted(map(tuple, rows.where(F.col(column).isNotNull()).select("user_id", column).collect()))
    assert told(stored, "gender") == told(upserted, "gender") != []
    assert told(stored, "spending_power") == told(mining.tag_spending_power(spark, shop).withColumnRenamed("tier", "spending_power"), "spending_power")
    for column in ("max_order_amount", "browse_pages", "consumption_cycle"):
        assert told(stored, column) == told(streamed, column) != []


def test_first_upsert_needs_no_profile(spark, shop):
    made = profile.profile_upsert(spark, shop)
    assert made.count() == spark.read.parquet(f"{shop}/shop_users.parquet").count()


def test_stale_base_is_refused(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    first = store.replace(spark.range(1), None, "t")
    second = store.replace(spark.range(2), first, "t")
    with pytest.raises(RuntimeError, match="changed since"):
        store.replace(spark.range(3), first, "t")
    assert store.latest("t") == second


def test_failed_evaluation_leaves_the_profile(spark, shop, monkeypatch):
    profile.half_yearly_profile_refresh(spark, shop)
    before = Store(spark).latest("profile", path_key(shop))
    monkeypatch.setattr(mining, "evaluate_ratings", lambda ratings: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        profile.daily_profile_refresh(spark, shop)
    assert Store(spark).latest("profile", path_key(shop)) == before


def test_recommendations_are_stored_and_cleared(spark, shop, monkeypatch):
    made = lambda rows: lambda spark, data_dir: spark.createDataFrame(rows, "user_id bigint, cate_featured string")
    for rows in ([(1, "5,6"), (2, "7")], [(2, "8")]):
        monkeypatch.setattr(mining, "featured_categories", made(rows))
        profile.category_recommendation_job(spark, shop)
    stored = {r.user_id: r.cate_featured for r in latest(spark, shop).collect()}
    assert stored[1] is None and stored[2] == "8"


def test_tiers_do_not_depend_on_partitions(spark, sf001):
    scores = rfm.rfm_scores(rfm.rfm_metrics(spark.read.parquet(f"{sf001}/shop_orders.parquet"), "2024-07-01")).persist()
    fits = [sorted(rfm.fit_spending_power(scores.repartition(n)).point_tiers.collect()) for n in (1, 7, 29)]
    assert fits[0] == fits[1] == fits[2]


def test_text_that_ends_in_a_line_break_is_no_number(spark):
    row = spark.createDataFrame([("12\n", "/product/42\n.html"), ("12", "/product/42.html")], "money string, url string")
    got = row.select(F.col("money").rlike(MONEY_TEXT), product_id_of_url(F.col("url"))).collect()
    assert [tuple(r) for r in got] == [(False, None), (True, 42)]


def test_late_copied_and_future_hits_count_as_in_a_batch(spark, tmp_path):
    """Made-up hits: one far in the future first, then normal ones, one six days late and a copy a month late."""
    at = lambda day, hour: dt.datetime(2024, 3, day, hour)
    files = [
        [(1, 9, "/index.html", dt.datetime(2030, 1, 1))],
        [(2, 9, "/index.html", at(20, 8)), (3, 9, "/index.html", at(20, 9))],
        [(4, 9, "/index.html", at(14, 7)), (2, 9, "/index.html", at(20, 8))],
    ]
    schema = "log_id bigint, global_user_id bigint, loc_url string, log_time timestamp"
    for rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/web_logs.parquet")
        landed = streams.stream_web_logs_dedup(spark, str(tmp_path))
        days = streams.stream_browse_duration(spark, str(tmp_path))
    assert sorted(r.log_id for r in landed.collect()) == [1, 2, 3, 4]
    assert days.count() == 3
