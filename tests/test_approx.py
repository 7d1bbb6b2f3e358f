"""Sketch-based reports stay within their error bounds of exact brute-force answers."""

from pyspark.sql import functions as F

from tagloom.functions.times import utc_date
from tagloom.operators import approx, weblogs
from tagloom.plans import tags
from tagloom.sources import catalog as src


def test_page_reach_within_five_percent(spark, sf001):
    logs = src.web_logs(spark, sf001)
    exact = dict(
        logs.where(F.col("global_user_id").isNotNull())
        .select(weblogs.page_type(F.col("loc_url")).alias("p"), "global_user_id")
        .where(F.col("p").isNotNull())
        .groupBy("p")
        .agg(F.countDistinct("global_user_id"))
        .collect()
    )
    est = dict(tags.approx_page_reach(spark, sf001).collect())
    assert set(est) == set(exact)
    for page, n in exact.items():
        assert abs(est[page] - n) <= 0.05 * n


def test_daily_and_weekly_visitors_within_three_percent(spark, sf001):
    logs = src.web_logs(spark, sf001).where(F.col("global_user_id").isNotNull())
    day = utc_date(F.col("log_time"))
    exact = dict(logs.groupBy(day.alias("d")).agg(F.countDistinct("global_user_id")).collect())
    est = dict(tags.approx_daily_visitors(spark, sf001).collect())
    assert set(est) == set(exact)
    assert all(abs(est[d] - n) <= 0.03 * n for d, n in exact.items())
    week = F.date_trunc("week", day).cast("date")
    exact_w = dict(logs.groupBy(week.alias("w")).agg(F.countDistinct("global_user_id")).collect())
    est_w = dict(tags.approx_weekly_visitors(spark, sf001).collect())
    assert set(est_w) == set(exact_w)
    assert all(abs(est_w[w] - n) <= 0.03 * n for w, n in exact_w.items())


def test_top_products_cover_the_true_top(spark, sf001):
    logs = src.web_logs(spark, sf001)
    exact = dict(
        logs.select("log_id", weblogs.product_id_of_url(F.col("loc_url")).alias("p"))
        .where(F.col("p").isNotNull())
        .distinct()
        .groupBy("p")
        .count()
        .collect()
    )
    top = dict(tags.approx_top_products(spark, sf001).collect())
    assert len(top) == min(100, len(exact))
    cut = sorted(exact.values(), reverse=True)[len(top) - 1]
    assert all(p in top for p, c in exact.items() if c >= 1.02 * cut)
    assert all(exact[p] >= 0.98 * cut and abs(v - exact[p]) <= 0.01 * exact[p] for p, v in top.items())


def test_amount_deciles_rank_within_half_percent(spark, sf001):
    amounts = sorted(
        r[0] for r in src.orders(spark, sf001).where(F.col("order_amount").isNotNull()).select("order_amount").collect()
    )
    n = len(amounts)
    for q, value in tags.approx_order_amount_quantiles(spark, sf001).collect():
        lo = amounts.index(value) + 1
        hi = n - amounts[::-1].index(value)
        target = q * n
        assert lo - 0.005 * n <= target <= hi + 0.005 * n, (q, value)


def test_sketch_reports_on_small_odd_rows(spark):
    import datetime as dt

    # Made-up hits: two visitors, one anonymous hit, a copy and a null URL.
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, 7, "/index.html", ts), (1, 7, "/index.html", ts), (2, 8, "/index.html", ts), (3, None, "/index.html", ts), (4, 8, None, ts)]
    logs = spark.createDataFrame(rows, "log_id bigint, global_user_id bigint, loc_url string, log_time timestamp")
    assert approx.page_reach(logs).collect()[0].visitors_est == 2.0
    assert approx.daily_visitors(logs).collect()[0].visitors_est == 2.0
