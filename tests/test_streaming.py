"""Streaming jobs: results after stops and restarts equal the batch tags over everything landed."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from tagloom.operators import orders, weblogs
from tagloom.plans import ingest
from tagloom.sources.schemas import SHOP_ORDERS, WEB_LOGS
from tagloom.sources.store import Store, path_key
from tagloom.streaming import jobs

UTC = dt.timezone.utc


def t(day, hour=10, minute=0, second=0):
    return dt.datetime(2024, 2, day, hour, minute, second, tzinfo=UTC)


FIRST = [
    (1, 1, "/index.html", t(1)),
    (2, 1, "/product/5.html", t(1, 10, 1)),
    (3, 1, "/login.html", t(1, 10, 2)),
    (4, 2, "/product/5.html", t(3)),
    (5, None, "/product/6.html", t(3)),
    (6, 2, "/m/login.html", t(4)),
    (7, 3, None, t(4)),
]
# Second arrival: re-delivered copies of hits 2 and 4, and hits up to three days late.
SECOND = [
    (2, 1, "/product/5.html", t(1, 10, 1)),
    (4, 2, "/product/5.html", t(3)),
    (8, 1, "/product/5.html", t(6)),
    (9, 1, "/myorder.html", t(3, 9)),
    (10, 2, "/login.html", t(2)),
    (11, 3, "/itemList/2.html", t(5)),
    (12, 1, "/login.html", t(1, 10, 30)),
]


def land(spark, folder, name, rows, schema, part):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def as_set(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture()
def landing(spark):
    folder = tempfile.mkdtemp(prefix="tagloom-landing-")
    land(spark, folder, "web_logs", FIRST, WEB_LOGS, 1)
    return folder


@pytest.mark.parametrize(
    "stream, batch",
    [
        (jobs.stream_browse_pages, weblogs.tag_browse_pages),
        (jobs.stream_product_view_ratings, weblogs.product_view_ratings),
        (jobs.stream_browse_duration, weblogs.tag_browse_duration),
        (jobs.stream_login_frequency, weblogs.tag_login_frequency),
        (jobs.stream_browse_frequency, weblogs.tag_browse_frequency),
    ],
)
def test_log_streams_survive_restart(spark, landing, stream, batch):
    first = as_set(stream(spark, landing))
    assert first == as_set(batch(spark.createDataFrame(FIRST, WEB_LOGS)))
    land(spark, landing, "web_logs", SECOND, WEB_LOGS, 2)
    after = as_set(stream(spark, landing))
    assert after == as_set(batch(spark.createDataFrame(FIRST + SECOND, WEB_LOGS)))
    # A restart with nothing new changes nothing.
    assert as_set(stream(spark, landing)) == after


def test_hit_landing_never_outputs_a_log_id_twice(spark, landing):
    jobs.stream_web_logs_dedup(spark, landing)
    land(spark, landing, "web_logs", SECOND, WEB_LOGS, 2)
    landed = jobs.stream_web_logs_dedup(spark, landing)
    jobs.stream_web_logs_dedup(spark, landing)
    expected = ingest.distinct_hits(spark.createDataFrame(FIRST + SECOND, WEB_LOGS))
    assert as_set(landed) == as_set(expected)
    assert landed.count() == landed.select("log_id").distinct().count() == 12


def order(i, member, amount, code, finish):
    return (i, member, 100 + i, 100 + i, None if amount is None else Decimal(amount), finish, code, "1")


def test_order_tags_stream_equals_batch(spark):
    folder = tempfile.mkdtemp(prefix="tagloom-orders-")
    first = [order(1, 1, "999.90", "a", 1719000000), order(2, 1, "5000", "b", 1718000000), order(3, 2, None, None, None)]
    second = [order(4, 1, "-5", "b", 1719500000), order(5, 3, "12000", "cod", 1700000000), order(6, None, "1", "a", 1)]
    land(spark, folder, "shop_orders", first, SHOP_ORDERS, 1)
    jobs.stream_order_tags(spark, folder, "2024-07-01")
    land(spark, folder, "shop_orders", second, SHOP_ORDERS, 2)
    got = as_set(jobs.stream_order_tags(spark, folder, "2024-07-01"))
    expected = as_set(orders.order_tags(spark.createDataFrame(first + second, SHOP_ORDERS), "2024-07-01"))
    assert got == expected
    stored = Store(spark).read_latest("profile", path_key(folder))
    columns = ["user_id", "avg_order_amount", "payment_code", "consumption_cycle"]
    assert as_set(stored.select(columns)) == as_set(orders.order_tags(spark.createDataFrame(first + second, SHOP_ORDERS), "2024-07-01").select(columns))


def test_compaction_keeps_the_newest_row_per_key(spark):
    folder = tempfile.mkdtemp(prefix="tagloom-compact-")
    job = jobs.StreamJob(spark, folder, "compaction_check", ["k"], compact_every=2)
    for batch, rows in enumerate([[(1, 10), (2, 20)], [(1, 11)], [(3, 30)], [(2, 22), (3, 33)], [(4, 40)]]):
        job._merge_batch(spark.createDataFrame(rows, "k bigint, v bigint"), batch)
    assert len(list(job._numbered("base"))) == 2
    assert as_set(job.result()) == {(1, 11), (2, 22), (3, 33), (4, 40)}


def test_replaced_folders_are_removed(spark):
    job = jobs.StreamJob(spark, tempfile.mkdtemp(prefix="tagloom-bounded-"), "bounded_check", ["k"], compact_every=2)
    folders = []
    for batch in range(12):
        job._merge_batch(spark.createDataFrame([(batch % 3, batch)], "k bigint, v bigint"), batch)
        folders.append(sum(len(job.store._children(job.store.table_dir(*job.base, part))) for part in ("base", "changes")))
    assert max(folders) <= 7
    assert as_set(job.result()) == {(0, 9), (1, 10), (2, 11)}


# Third arrival: more hits, some up to three days behind the newest hit seen so far.
THIRD = [
    (13, 1, "/product/5.html", t(9)),
    (14, 2, "/login.html", t(6, 23)),
    (15, 3, "/index.html", t(8)),
    (8, 1, "/product/5.html", t(6)),
]


@pytest.mark.parametrize(
    "stream, batch",
    [
        (jobs.stream_browse_duration, weblogs.tag_browse_duration),
        (jobs.stream_product_view_ratings, weblogs.product_view_ratings),
        (jobs.stream_browse_frequency, weblogs.tag_browse_frequency),
    ],
)
def test_one_file_per_micro_batch_keeps_late_hits(spark, stream, batch):
    folder = tempfile.mkdtemp(prefix="tagloom-batches-")
    for part, rows in enumerate([FIRST, SECOND, THIRD], start=1):
        land(spark, folder, "web_logs", rows, WEB_LOGS, part)
    got = as_set(stream(spark, folder, max_files=1))
    assert got == as_set(batch(spark.createDataFrame(FIRST + SECOND + THIRD, WEB_LOGS)))
