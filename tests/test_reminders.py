"""Unbought views over several micro-batches: late orders, copies, restarts and any order of arrival."""

import datetime as dt

import pytest

from tagloom.streaming import reminders
from tagloom.streaming.reminders import stream_unbought_views

T = 1_710_000_000


def land(spark, folder, hits=(), orders=()):
    at = lambda second: dt.datetime.fromtimestamp(second, dt.timezone.utc)
    tables = {
        "web_logs": ([(i, u, f"/product/{p}.html", at(t)) for i, u, p, t in hits], "log_id bigint, global_user_id bigint, loc_url string, log_time timestamp"),
        "shop_orders": ([(i, u, n, t) for i, u, n, t in orders], "order_id bigint, member_id bigint, order_sn bigint, finish_time bigint"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("late_first", [False, True])
def test_late_orders_take_views_back(spark, tmp_path, late_first):
    day = 86_400
    spark.createDataFrame([(1, 50, 7), (2, 51, 8)], "line_id bigint, c_order_sn bigint, product_id bigint").write.parquet(f"{tmp_path}/order_goods.parquet")
    first = dict(hits=[(1, 9, 7, T), (2, 9, 7, T + 0.5), (3, 9, 8, T), (4, 5, 7, T)], orders=[])
    # Bought exactly a day after the first view, half a second before a day after the second, and before the last.
    late = dict(hits=[(1, 9, 7, T), (5, 9, 7, T + day + 1)], orders=[(1, 9, 50, T + day), (2, 9, 51, T - 1), (3, None, 50, T)])
    reported = []
    for part in (late, first) if late_first else (first, late):
        land(spark, tmp_path, **part)
        reported.append(sorted(r.log_id for r in stream_unbought_views(spark, str(tmp_path)).collect()))
    assert reported == [[5] if late_first else [1, 2, 3, 4], [3, 4, 5]]
    again = stream_unbought_views(spark, str(tmp_path))
    assert sorted(r.log_id for r in again.collect()) == [3, 4, 5]
    assert stream_unbought_views(spark, str(tmp_path), as_of="2024-03-10").count() == 0


def test_no_python_call_per_visitor_and_product(spark, sf0001):
    """There are about as many visitors, products and days as views, so each must cost very little."""
    judged = reminders._judged(reminders._events(spark, sf0001, None))
    assert "Python" not in judged._jdf.queryExecution().logical().toString()
    assert "Pandas" not in judged._jdf.queryExecution().logical().toString()
