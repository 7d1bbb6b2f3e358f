"""Similar buyers against all pairs, ties aside, and without any cap on how many buy the same."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tagloom.operators import similar
from tagloom.plans import insights
from tests.rows import duck_rows

BOUGHT = """
SELECT DISTINCT member_id, product_id FROM shop_orders JOIN order_goods ON c_order_sn = order_sn
WHERE member_id IS NOT NULL AND product_id IS NOT NULL
"""


def check(rows, baskets, least=0.5, most=10):
    """Every row is exact, and each buyer's similarities are the highest there are."""
    got = defaultdict(list)
    for r in rows:
        a, b = baskets[r.user_id], baskets[r.similar_id]
        assert r.user_id != r.similar_id
        assert (r.shared, r.similarity) == (len(a & b), len(a & b) / len(a | b))
        got[r.user_id].append(r.similarity)
    assert len({(r.user_id, r.similar_id) for r in rows}) == len(rows)
    for user, mine in baskets.items():
        all_others = (len(mine & b) / len(mine | b) for other, b in baskets.items() if other != user)
        assert sorted(got[user], reverse=True) == sorted((s for s in all_others if s >= least), reverse=True)[:most]


def tables(spark, baskets):
    orders = spark.createDataFrame([(u, f"n{u}") for u in baskets] * 2 + [(None, "n1"), (1, None)], "member_id bigint, order_sn string")
    lines = [(f"n{u}", p) for u, b in baskets.items() for p in b]
    return orders, spark.createDataFrame(lines + lines[:5] + [("n1", None), (None, 1)], "c_order_sn string, product_id int")


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stored_purchases(spark, folder, request):
    data = request.getfixturevalue(folder)
    baskets = defaultdict(set)
    for user, product in duck_rows(data, BOUGHT)[1]:
        baskets[user].add(product)
    check(insights.similar_buyers(spark, data).collect(), baskets)


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8])
def test_sizes_from_one_to_many(spark, least):
    """Made-up baskets: near copies of large ones, many small ones, and forty buyers of one product alone."""
    draw = random.Random(7)
    baskets = {u: {1} for u in range(1, 41)}
    for u in range(41, 141):
        baskets[u] = {min(int(draw.paretovariate(0.7)), 60) for _ in range(draw.randint(1, 12))}
    for u in range(141, 201):
        whole = range(100, 100 + draw.choice([17, 40, 90]))
        baskets[u] = set(draw.sample(whole, draw.randint(len(whole) // 2, len(whole))))
    check(similar.similar_buyers(*tables(spark, baskets), least=least, most=4).collect(), baskets, least, 4)


def test_a_shared_item_or_two_pair_nobody(spark):
    """Made-up baskets, of which any two share the best-seller and many also a rare product: hardly any are compared."""
    draw = random.Random(3)
    rows = [(i, [*sorted(draw.sample(range(4000), size - 1)), 5000]) for i, size in enumerate([8] * 3000 + [40] * 1000)]
    sets = spark.createDataFrame(rows, "id bigint, items array<int>").withColumn("size", F.size("items"))
    assert similar._alike_at_first(sets, 0.5).count() < 100


def test_no_purchases(spark):
    orders, lines = tables(spark, {1: {1}})
    assert similar.similar_buyers(orders.limit(0), lines).count() == 0
    assert similar.similar_buyers(orders, lines).count() == 0
