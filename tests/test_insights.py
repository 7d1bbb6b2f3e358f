"""Follow-up jobs whose results depend on a model: their exact parts, and the laws that hold for any model."""

from collections import Counter

import pytest

from tagloom.operators import accounts
from tagloom.plans import insights, mining, profile
from tests.rows import diff, duck_rows

POPULAR = """
WITH rated AS (
    SELECT o.member_id AS u, g.cate_id AS c, count(*) FILTER (WHERE o.finish_time < 1711929600) AS past,
           count(*) FILTER (WHERE o.finish_time >= 1711929600) AS later
    FROM shop_orders o JOIN order_goods g ON g.c_order_sn = o.relation_order_sn
    WHERE o.member_id IS NOT NULL AND g.cate_id IS NOT NULL AND o.finish_time IS NOT NULL GROUP BY ALL
), targets AS (SELECT u, c FROM rated WHERE past = 0 AND u IN (SELECT u FROM rated WHERE past > 0)),
best AS (SELECT c FROM rated GROUP BY c HAVING sum(past) > 0 ORDER BY sum(past) DESC, c LIMIT 10),
shown AS (
    SELECT u, c FROM (SELECT DISTINCT u FROM targets), best EXCEPT SELECT u, c FROM rated WHERE past > 0
)
SELECT *, hits / recommended AS precision, hits / bought AS recall FROM (SELECT 'popular' AS method, (SELECT count(DISTINCT u) FROM targets) AS buyers, (SELECT count(*) FROM targets) AS bought,
       (SELECT count(*) FROM shown) AS recommended, (SELECT count(*) FROM shown JOIN targets USING (u, c)) AS hits)
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backtest_counts_and_popular_categories(spark, folder, request):
    data = request.getfixturevalue(folder)
    rows = {r.method: r for r in insights.recommendation_backtest(spark, data).collect()}
    columns, expected = duck_rows(data, POPULAR)
    assert Counter([tuple(round(x, 9) if isinstance(x, float) else x for x in rows["popular"])]) == expected
    model = rows["model"]
    assert list(model.asDict()) == columns
    assert (model.buyers, model.bought) == (rows["popular"].buyers, rows["popular"].bought)
    assert 0 <= model.hits <= model.recommended <= 10 * model.buyers


def test_backtest_without_later_orders(spark, sf0001):
    rows = insights.recommendation_backtest(spark, sf0001, cutoff="2100-01-01").collect()
    assert {tuple(r) for r in rows} == {(m, 0, 0, 0, 0, None, None) for m in ("model", "popular")}


def test_category_coverage(spark):
    unseen = spark.createDataFrame([(1, "7,5"), (2, "5"), (3, "9,7,5")], "user_id bigint, categories string")
    got = {tuple(r) for r in insights.category_coverage(unseen, 4).collect()}
    assert got == {(None, 3, 0.75, None), (5, 3, 0.75, 1), (7, 2, 0.5, 2), (9, 1, 0.25, 3)}
    assert [tuple(r) for r in insights.category_coverage(unseen.limit(0), 0).collect()] == [(None, 0, None, None)]


def test_spending_power_distribution_adds_up(spark, odd):
    rows = insights.spending_power_distribution(spark, odd).collect()
    assert insights.spending_power_distribution(spark, odd).count() == len(rows) == 26
    buyers = mining.tag_spending_power(spark, odd)
    for measure in ("tier", "r", "f", "m"):
        mine = {r.value: r.n for r in rows if r.measure == measure}
        assert sum(mine.values()) == buyers.count()
        counted = {str(v) if v is not None else None: n for v, n in buyers.groupBy(measure).count().collect()}
        assert {v: n for v, n in mine.items() if n} == counted
    assert sum(r.n_stored for r in rows if r.measure == "tier") == spark.read.parquet(f"{odd}/profile_tags.parquet").count()
    assert all(r.n_stored is None for r in rows if r.measure != "tier")


def test_accounts_linked_through_others(spark):
    """Made-up accounts: 1, 2 and 3 form a chain; blank and missing contacts link nobody."""
    rows = [
        (1, "A@x.example", "100", None),
        (2, "b@x.example", "100", " "),
        (3, " B@X.example ", None, " "),
        (4, "100", "", "a@x.example"),
        (5, None, "", None),
    ]
    users = spark.createDataFrame(rows, "user_id bigint, email string, mobile string, qq string")
    got = {tuple(r) for r in accounts.linked_accounts(users).collect()}
    assert got == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)}
