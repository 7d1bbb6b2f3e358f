"""Audience sizes, bundles and journeys on small made-up tables where results are worked out by hand or by brute force."""

import datetime as dt
import random
from itertools import combinations

import pytest

from tagloom.operators import audiences, journeys, products


def test_audiences_are_sized_from_the_index(spark):
    rows = [(i, "ab"[i % 2], None if i % 3 == 0 else str(i % 5)) for i in range(1000)]
    tagged = spark.createDataFrame(rows, "user_id bigint, x string, y string").repartition(7)
    index = audiences.label_index(tagged, {"first": "x", "second": "y"})
    size = lambda **wanted: audiences.audience_size(index, wanted)
    assert size(first=["a"]) == 500
    assert size(first=["b"], second=["1", "4", "no such label"]) == sum(x == "b" and y in ("1", "4") for _, x, y in rows)
    assert size(second=["no such label"]) == 0
    pairs = {tuple(r) for r in audiences.label_overlaps(index).collect()}
    assert pairs == {("first", a, "second", b, sum((x, y) == (a, b) for _, x, y in rows)) for a in "ab" for b in "01234"}
    assert audiences.label_overlaps(audiences.label_index(tagged.limit(0), {"first": "x"})).count() == 0


def test_subtotals_tell_null_from_all(spark):
    rows = [(1, "a", 10), (1, "a", None), (2, None, -3), (None, "a", 5)]
    orders = spark.createDataFrame(rows, "member_id bigint, payment_code string, order_amount int")
    orders = orders.withColumn("order_amount", orders.order_amount.cast("decimal(18,2)"))
    tags = spark.createDataFrame([(1, "80后", "狮子座"), (2, None, None), (3, "90后", None)], "user_id bigint, age_group string, zodiac string")
    rows = {tuple(r)[:6]: (r.orders, r.revenue) for r in audiences.revenue_by_audience(orders, tags).collect()}
    assert rows[None, None, None, True, True, True] == (4, 12)
    assert rows[None, None, None, False, True, True] == (1, -3)
    assert rows["a", None, None, False, True, True] == (3, 15)
    assert rows["a", None, None, False, False, False] == (1, 5)
    assert all(sum(n for key, (n, _) in rows.items() if key[3:] == flags) == 4 for flags in {key[3:] for key in rows})


@pytest.mark.parametrize("minutes", [1, 60, 10_000])
def test_last_page_for_any_slice_length(spark, minutes):
    """A busy visitor with ties and copies, one who orders before the first hit, and orders without a date."""
    random.seed(minutes)
    start = 1_700_000_000
    at = lambda second: dt.datetime.fromtimestamp(second, dt.timezone.utc)
    hits = [(i, 7, start + random.randrange(40_000) // 20 * 20 + i % 2 / 2, f"/product/{i}.html") for i in range(400)] + [(900, 8, start + 50, None)]
    orders = [(i, 7, start + random.randrange(-500, 60_000) // 10 * 10) for i in range(150)] + [(200, 8, start), (201, 8, start + 50), (202, None, start), (203, 7, None)]
    want = {}
    for order, user, end in orders:
        before = [(t, i) for i, u, t, _ in hits if u == user and end is not None and t <= end]
        want[order] = (user, max(before)[1] if before else None)
    logs = spark.createDataFrame([(i, u, at(t), url) for i, u, t, url in hits + hits[:50]], "log_id bigint, global_user_id bigint, log_time timestamp, loc_url string")
    records = spark.createDataFrame(orders, "order_id bigint, member_id bigint, finish_time bigint")
    found = journeys.last_page_before_order(records, logs, minutes).collect()
    assert len(found) == len(orders) and {r.order_id: (r.user_id, r.log_id) for r in found} == want


def test_waits_for_the_next_order(spark):
    """Orders on June 1, June 3 and June 3; a later repeat of the first and one after the last day change nothing."""
    day = lambda *d: int(dt.datetime(2024, *d, 12, tzinfo=dt.timezone.utc).timestamp())
    rows = [(1, 1, day(6, 1)), (1, 1, day(6, 9)), (1, 2, day(6, 3)), (1, 3, day(6, 3)), (1, 4, day(7, 5)), (1, None, day(6, 2)), (None, 5, day(6, 2))]
    orders = spark.createDataFrame(rows, "member_id bigint, order_sn bigint, finish_time bigint")
    got = sorted(tuple(r) for r in journeys.time_to_next_order(orders, "2024-07-01").collect())
    assert got == [(0, 3, 1, pytest.approx(2 / 3)), (2, 2, 1, pytest.approx(1 / 3))]


def test_bundles_match_brute_force(spark):
    random.seed(3)
    baskets = {i: {random.choice([1, 2, 7, 10, 11, 30]) for _ in range(6)} for i in range(40)}
    rows = [(i, c) for i, cs in baskets.items() for c in (*cs, *cs, None)] + [(None, 1), (None, 2), (None, 7)]
    found = products.category_bundles(spark.createDataFrame(rows, "c_order_sn bigint, cate_id int"))
    holding = lambda wanted: sum(set(wanted) <= b for b in baskets.values())
    want = set()
    for size in range(3, 7):
        for bundle in combinations(sorted(set().union(*baskets.values())), size):
            if holding(bundle) >= 5:
                for c in bundle:
                    others = [x for x in bundle if x != c]
                    want.add((",".join(map(str, others)), c, holding(bundle), holding(bundle) / holding(others)))
    assert len({len(w[0].split(",")) for w in want}) > 1
    assert {tuple(r) for r in found.collect()} == want
    none = products.category_bundles(spark.createDataFrame([], "c_order_sn bigint, cate_id int"))
    assert none.count() == 0 and dict(none.dtypes)["category_id"] == "int"
