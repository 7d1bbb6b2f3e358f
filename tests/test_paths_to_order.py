"""Paths to an order against a search for every path in every order's journey."""

import datetime as dt
import re
from collections import defaultdict

import pytest

from tagloom.operators import journeys
from tagloom.plans import insights
from tests.rows import duck_rows

NAMES = dict(zip("ABCDE", ["首页", "登录页", "分类页", "商品页", "我的订单页"]))
JOURNEYS = """
WITH hits AS (
    SELECT DISTINCT log_id, global_user_id AS u, epoch_us(log_time) AS micros,
           CASE WHEN contains(loc_url, 'index') THEN 'A'
                WHEN contains(loc_url, 'toMemberLogin') OR (contains(loc_url, 'Login') AND contains(loc_url, 'member')) THEN 'B'
                WHEN contains(loc_url, 'itemList') THEN 'C'
                WHEN contains(loc_url, 'product') THEN 'D'
                WHEN contains(loc_url, 'orderList') OR contains(loc_url, 'myorder') THEN 'E' END AS page
    FROM web_logs
)
SELECT member_id, string_agg(page, '' ORDER BY micros, log_id)
FROM shop_orders JOIN hits ON u = member_id AND micros BETWEEN (finish_time - 86400) * 1000000 AND finish_time * 1000000
WHERE page IS NOT NULL GROUP BY member_id, order_id
"""


def paths(journeys_of: dict, least_share: float) -> dict:
    found, level = {}, list("ABCDE")
    while level:
        path = level.pop()
        pattern = re.compile(".*".join(path))
        buyers = sum(any(pattern.search(j) for j in js) for js in journeys_of.values())
        if buyers >= 2 and buyers / len(journeys_of) >= least_share:
            level += [path + page for page in "ABCDE" if page != path[-1]]
            if len(path) > 1:
                found[">".join(NAMES[p] for p in path)] = (buyers, buyers / len(journeys_of))
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_journeys(spark, folder, request):
    data = request.getfixturevalue(folder)
    found = defaultdict(set)
    for buyer, journey in duck_rows(data, JOURNEYS)[1]:
        found[buyer].add(journey)
    rows = insights.paths_to_order(spark, data).collect()
    expected = paths(found, 0.05)
    assert len(rows) == len(expected) > 100
    assert {r.path: (r.buyers, r.share) for r in rows} == expected


def tables(spark, orders, hits):
    urls = {"A": "/index", "C": "/itemList", "D": "/product/1.html", "-": "/help"}
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    logs = [(i, u, urls[p], start + dt.timedelta(seconds=at)) for i, u, p, at in hits]
    ends = [(u, None if at is None else int(start.timestamp()) + at) for u, at in orders]
    return (
        spark.createDataFrame(ends, "member_id bigint, finish_time bigint"),
        spark.createDataFrame(logs, "log_id bigint, global_user_id bigint, loc_url string, log_time timestamp"),
    )


def test_edges_of_the_day_before(spark):
    """Made-up hits: both ends of the day count, paths do not span two orders, and ties go by log id."""
    day = 86400
    hits = [
        (1, 1, "A", 0), (2, 1, "-", 5), (3, 1, "A", 9), (4, 1, "D", day),  # within the day before, ends included
        (6, 2, "D", 50), (5, 2, "A", 50), (5, 2, "A", 50),  # at one instant, one of them delivered twice
        (7, 3, "A", 0), (8, 3, "D", day + 1),  # a second too far apart
        (9, 4, "A", 10), (10, 4, "D", 30 * day),  # before different orders
        (11, 5, "A", 10), (12, None, "D", 20),  # a visitor without orders, and nobody
    ]
    orders = [(1, day), (1, day), (2, 50), (3, day + 1), (4, 10), (4, 30 * day), (1, None), (None, 40)]
    rows = journeys.paths_to_order(*tables(spark, orders, hits)).collect()
    assert [tuple(r) for r in rows] == [("首页>商品页", 2, 0.5)]


def test_no_orders(spark):
    orders, logs = tables(spark, [(1, 10)], [(1, 1, "A", 0)])
    assert journeys.paths_to_order(orders.limit(0), logs).count() == 0
    assert journeys.paths_to_order(orders, logs.limit(0)).count() == 0
