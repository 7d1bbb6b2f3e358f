"""Boundary rows for every tag rule, on small tables built here (odd values included)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tagloom.operators import attributes, orders, weblogs
from tagloom.sources.schemas import SHOP_ORDERS, SHOP_USERS, WEB_LOGS

UTC = dt.timezone.utc


def epoch(*args) -> int:
    return int(dt.datetime(*args, tzinfo=UTC).timestamp())


def users(spark, **columns):
    """Account rows with only the given columns set; ids are 1..n."""
    n = len(next(iter(columns.values())))
    rows = []
    for i in range(n):
        row = {f.name: None for f in SHOP_USERS.fields}
        row["user_id"] = i + 1
        for k, v in columns.items():
            row[k] = v[i]
        rows.append(tuple(row[f.name] for f in SHOP_USERS.fields))
    return spark.createDataFrame(rows, SHOP_USERS)


def by_id(df, col):
    return [r[col] for r in df.orderBy("user_id").collect()]


def test_code_maps_match_exact_text(spark):
    codes = ["1", "2", "0", "01", " 1", "", None, "3"]
    u = users(spark, gender=codes, job=codes, marriage=codes, nationality=codes, political_face=codes)
    assert by_id(attributes.tag_gender(u), "gender_tag") == ["男", "女", "未知", "未知", "未知", "未知", "未知", "未知"]
    assert by_id(attributes.tag_job(u), "job_tag") == ["学生", "公务员", "其他", "其他", "其他", "其他", "其他", "军人"]
    assert by_id(attributes.tag_marriage(u), "marriage_tag") == ["未婚", "已婚", "其他", "其他", "其他", "其他", "其他", "离异"]
    assert by_id(attributes.tag_nationality(u), "nationality_tag") == [
        "中国大陆", "中国香港", "未知", "未知", "未知", "未知", "未知", "中国澳门"
    ]
    assert by_id(attributes.tag_political_status(u), "political_tag") == [
        "群众", "党员", "未知", "未知", "未知", "未知", "未知", "无党派人士"
    ]


def test_age_group_edges_and_malformed_birthdays(spark):
    days = ["1949-12-31", "1950-01-01", "1989-12-31", "2000-01-01", "2029-12-31", "2030-01-01",
            "1988/07/03", "19880703", " 1988-07-03", "1988-7-3", "2021-02-30", "0000-00-00", "", None]
    got = by_id(attributes.tag_age_group(users(spark, birthday=days)), "age_group")
    assert got == [None, "50后", "80后", "00后", "20后", None] + [None] * 8


def test_zodiac_real_cutoffs_and_month_only(spark):
    days = ["1990-07-22", "1990-07-23", "1990-08-23", "1990-12-22", "1991-01-20", "1991-01-21", "2000-02-29", "1990-02-30", None]
    u = users(spark, birthday=days)
    assert by_id(attributes.tag_zodiac(u), "zodiac") == ["巨蟹座", "狮子座", "狮子座", "摩羯座", "摩羯座", "水瓶座", "双鱼座", None, None]
    month_only = by_id(attributes.tag_zodiac(u, month_only=True), "zodiac")
    assert month_only[:7] == ["狮子座", "狮子座", "处女座", "摩羯座", "水瓶座", "水瓶座", "双鱼座"]
    assert month_only[7:] == [None, None]


def test_login_daypart_and_text_in_utc(spark):
    times = [epoch(2024, 7, 1, 7, 59, 59), epoch(2024, 7, 1, 8), epoch(2024, 7, 1, 22), epoch(2024, 7, 1, 12, 59, 59), None]
    got = attributes.tag_login_daypart(users(spark, last_login_time=times)).orderBy("user_id").collect()
    assert [r.daypart for r in got] == ["0-7点", "8-12点", "22-24点", "8-12点", None]
    assert got[0].login_time == "2024-07-01 07:59:59"
    assert got[4].login_time is None


def test_time_text_ignores_session_zone(spark):
    u = users(spark, register_time=[epoch(2024, 1, 1, 0, 30)], last_login_time=[epoch(2024, 1, 1, 23, 30)])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        row = attributes.user_attribute_tags(u, "2024-07-01").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.register_time == "2024-01-01 00:30:00"
    assert row.last_login_time == "2024-01-01 23:30:00"
    assert row.login_daypart == "22-24点"


def test_login_recency_days(spark):
    times = [epoch(2024, 7, 1, 12), epoch(2024, 6, 30, 23), epoch(2024, 6, 2), epoch(2024, 6, 1), epoch(2024, 7, 2, 5), None]
    got = by_id(attributes.tag_login_recency(users(spark, last_login_time=times), "2024-07-01"), "recency")
    assert got == ["1天内", "7天内", "30天内", None, "1天内", None]


def order_rows(spark, rows):
    """(member_id, amount, payment_code, finish_time, order_sn) tuples as order records."""
    full = []
    for i, (member, amount, code, finish, sn) in enumerate(rows):
        amt = None if amount is None else Decimal(str(amount))
        full.append((i + 1, member, sn, sn, amt, finish, code, "1"))
    return spark.createDataFrame(full, SHOP_ORDERS)


def test_amount_bands_truncate_then_aggregate(spark):
    o = order_rows(spark, [
        (1, 999.90, "a", 1, 1),
        (2, 999, "a", 1, 2), (2, 1000, "a", 1, 3),
        (3, -5, "a", 1, 4),
        (4, None, "a", 1, 5),
        (5, 9999.99, "a", 1, 6),
        (6, 10000, "a", 1, 7),
        (None, 50, "a", 1, 8),
    ])
    avg = dict(orders.tag_avg_order_amount(o).collect())
    assert avg == {1: "单价：0-999", 2: "单价：1000-2999", 3: "单价：10000-", 4: "单价：10000-", 5: "单价：5000-9999", 6: "单价：10000-"}
    mx = dict(orders.tag_max_order_amount(o).collect())
    assert mx[1] == "最高：0-999" and mx[2] == "最高：1000-2999" and mx[3] == "最高：10000-" and mx[5] == "最高：5000-9999"


def test_payment_method_mode_with_ties(spark):
    o = order_rows(spark, [
        (1, 1, "b", 1, 1), (1, 1, "a", 1, 2), (1, 1, None, 1, 3), (1, 1, None, 1, 4),
        (2, 1, None, 1, 5),
        (3, 1, "Alipay", 1, 6), (3, 1, "alipay", 1, 7), (3, 1, "alipay", 1, 8), (3, 1, " alipay", 1, 9),
    ])
    assert dict(orders.tag_payment_method(o).collect()) == {1: "a", 2: None, 3: "alipay"}


def test_consumption_cycle_days(spark):
    as_of = "2024-07-01"
    rows = [(1, 1, "a", epoch(2024, 7, 2, 1), 1), (2, 1, "a", epoch(2024, 6, 24), 2), (3, 1, "a", epoch(2024, 6, 23), 3),
            (4, 1, "a", epoch(2024, 2, 2), 4), (5, 1, "a", epoch(2024, 2, 1), 5), (6, 1, "a", None, 6),
            (7, 1, "a", 999999999, 7), (7, 1, "a", 1719000000, 8)]
    got = dict(orders.tag_consumption_cycle(order_rows(spark, rows), as_of).collect())
    assert got == {1: "近7天", 2: "近7天", 3: "近2周", 4: "近5月", 5: "近半年", 6: "近半年", 7: "近2周"}


def hits(spark, rows):
    """(log_id, user, url, time) tuples as page hits."""
    return spark.createDataFrame(rows, WEB_LOGS)


def t(*args):
    return dt.datetime(*args, tzinfo=UTC)


def test_page_types_first_match(spark):
    urls = ["/product/index.html", "/member/doLogin", "/toMemberLogin.html", "/itemList/3.html", "/product/7.html",
            "/orderList.html", "/myorder.html", "/login.html", "/INDEX.html", None]
    df = hits(spark, [(i, 1, u, t(2024, 1, 1)) for i, u in enumerate(urls)])
    got = {r.page_type for r in weblogs.tag_browse_pages(df).collect()}
    assert got == {"首页", "登录页", "分类页", "商品页", "我的订单页"}
    one = hits(spark, [(1, 5, "/member/doLogin", t(2024, 1, 1)), (2, 5, "/login.html", t(2024, 1, 1))])
    assert [r.page_type for r in weblogs.tag_browse_pages(one).collect()] == ["登录页"]


def test_browse_frequency_rate_and_copies(spark):
    rows = []
    lid = 0
    for user, n in [(1, 7), (2, 8), (3, 15)]:
        for k in range(n):
            lid += 1
            rows.append((lid, user, "/x", t(2024, 1, 1 + k % 2, 10)))
    rows.append((999, 4, "/x", t(2024, 1, 1)))
    rows += [(1, 1, "/x", t(2024, 1, 1, 10))] * 3  # re-delivered copies of hit 1
    rows.append((1000, None, "/x", t(2024, 1, 1)))
    got = dict(weblogs.tag_browse_frequency(hits(spark, rows)).collect())
    assert got == {1: "很少", 2: "偶尔", 3: "经常", 4: "经常"}


def test_browse_duration_minutes_per_hit(spark):
    base = t(2024, 3, 1, 9)
    gaps = {1: 120, 2: 121, 3: 600, 4: 601}
    rows = []
    for user, gap in gaps.items():
        rows.append((user * 10, user, "/a", base))
        rows.append((user * 10 + 1, user, "/b", base + dt.timedelta(seconds=gap, microseconds=999)))
    rows.append((50, 5, "/a", base))
    got = {r.user_id: r.duration for r in weblogs.tag_browse_duration(hits(spark, rows)).collect()}
    assert got == {1: "1分钟内", 2: "1-5分钟", 3: "1-5分钟", 4: "5分钟以上", 5: "1分钟内"}


def test_browse_duration_days_are_utc_dates(spark):
    rows = [(1, 1, "/a", t(2024, 3, 1, 23, 59, 0)), (2, 1, "/a", t(2024, 3, 2, 0, 1, 0))]
    got = sorted((r.log_date, r.duration) for r in weblogs.tag_browse_duration(hits(spark, rows)).collect())
    assert got == [(dt.date(2024, 3, 1), "1分钟内"), (dt.date(2024, 3, 2), "1分钟内")]


def test_login_frequency_bands_and_top_url(spark):
    rows = [
        (1, 1, "/login.html", t(2024, 1, 1)), (2, 1, "/login.html", t(2024, 1, 10)),
        (3, 2, "/login.html", t(2024, 1, 1)), (4, 2, "/login.html", t(2024, 1, 4)),
        (5, 3, "/login.html", t(2024, 1, 1)),
        (6, 4, "/m/login.html", t(2024, 1, 1, 1)), (7, 4, "/m/login.html", t(2024, 1, 1, 2)),
        (8, 4, "/login.html", t(2024, 1, 1, 3)), (9, 4, "/login.html", t(2024, 1, 1, 4)),
        (10, 5, "/login.html?next=/", t(2024, 1, 1)), (11, 5, "/toMemberLogin.html", t(2024, 1, 1)),
    ]
    df = hits(spark, rows)
    bands = {(r.user_id, r.url): r.band for r in weblogs.tag_login_frequency(df).collect()}
    assert bands == {(1, "/login.html"): "较少", (2, "/login.html"): "一般", (3, "/login.html"): "经常",
                     (4, "/m/login.html"): "牛", (4, "/login.html"): "牛"}
    top = {r.user_id: (r.url, r.hits) for r in weblogs.login_frequency_top_url(df).collect()}
    assert top[4] == ("/login.html", 2)
    assert 5 not in top


@pytest.mark.parametrize(
    "url, pid",
    [
        ("/product/42.html?x=1", 42),
        ("/product/42.html#reviews", 42),
        ("/product/ 42 .html", 42),
        ("/shop/product/7.html/product/8.html", 7),
        ("/a.html?r=/product/42.html", None),
        ("/product/abc.html", None),
        ("/product/42", None),
        ("/product/.html", None),
        ("/Product/42.HTML", None),
        ("/product/99999999999.html", None),
        ("/product/4.2.html", None),
        (None, None),
    ],
)
def test_product_id_of_url(spark, url, pid):
    row = spark.createDataFrame([(url,)], "u string").select(weblogs.product_id_of_url(F.col("u")).alias("p")).first()
    assert row.p == pid


def test_product_views_count_each_hit_once(spark):
    rows = [(1, 1, "/product/5.html", t(2024, 1, 1)), (1, 1, "/product/5.html", t(2024, 1, 1)),
            (2, 1, "/product/5.html?a", t(2024, 1, 2)), (3, None, "/product/5.html", t(2024, 1, 2)),
            (4, 2, "/product/6.html", t(2024, 1, 2))]
    got = {(r.user_id, r.product_id): r.rating for r in weblogs.product_view_ratings(hits(spark, rows)).collect()}
    assert got == {(1, 5): 2, (2, 6): 1}
