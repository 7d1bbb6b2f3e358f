"""Profile merge semantics, label counts and the versioned store."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagloom.operators import distribution, merge
from tagloom.sources.store import Store

STAMP = dt.datetime(2024, 7, 1)


def profile(spark):
    return spark.createDataFrame(
        [(1, "男", "x", STAMP.replace(year=2023)), (2, "女", "y", STAMP.replace(year=2022)), (3, None, "z", STAMP.replace(year=2021))],
        "user_id bigint, gender string, spending_power string, updated_at timestamp",
    )


def test_upsert_sets_inserts_clears_and_keeps(spark):
    updates = spark.createDataFrame([(2, "男", "a"), (3, None, None), (4, "女", "b")], "user_id bigint, gender string, job string")
    stamp = F.lit(STAMP).cast("timestamp")
    out = {r.user_id: r for r in merge.upsert(profile(spark), updates, "user_id", "updated_at", stamp).collect()}
    assert set(out) == {1, 2, 3, 4}
    assert (out[1].gender, out[1].spending_power, out[1].job) == ("男", "x", None)
    assert out[1].updated_at.year == 2023
    assert (out[2].gender, out[2].spending_power, out[2].job) == ("男", "y", "a")
    assert out[2].updated_at == STAMP
    assert (out[3].gender, out[3].job) == (None, None)
    assert (out[4].gender, out[4].spending_power, out[4].job) == ("女", None, "b")


def test_upsert_is_idempotent(spark):
    updates = spark.createDataFrame([(2, "男"), (5, "女")], "user_id bigint, gender string")
    once = merge.upsert(profile(spark), updates)
    twice = merge.upsert(once, updates)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_upsert_fails_on_duplicate_update_keys(spark):
    updates = spark.createDataFrame([(2, "男"), (2, "女")], "user_id bigint, gender string")
    with pytest.raises(Exception, match="duplicate update key"):
        merge.upsert(profile(spark), updates).collect()


def test_upsert_on_composite_keys(spark):
    current = spark.createDataFrame([(1, "a", 1), (1, "b", 2)], "u bigint, k string, n bigint")
    updates = spark.createDataFrame([(1, "b", 5), (2, "a", 1)], "u bigint, k string, n bigint")
    got = sorted(tuple(r) for r in merge.upsert(current, updates, ["u", "k"]).collect())
    assert got == [(1, "a", 1), (1, "b", 5), (2, "a", 1)]


def test_label_counts_keep_nulls_and_format(spark):
    tagged = spark.createDataFrame(
        [("未知", "未知")] * 1234 + [(None, "x")], "gender string, nationality string"
    )
    long = distribution.long_labels(tagged, {"gender": "gender", "nationality": "nationality"})
    rows = {(r.tag, r.label): (r.n, r.n_formatted) for r in distribution.label_counts(long).collect()}
    assert rows[("gender", "未知")] == (1234, "1,234")
    assert rows[("nationality", "未知")] == (1234, "1,234")
    assert rows[("gender", None)] == (1, "1")
    assert sum(n for (tag, _), (n, _) in rows.items() if tag == "gender") == 1235


def test_store_versions_commit_and_supersede(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    assert store.latest("t") is None
    first = store.write(spark.range(3), "t")
    second = store.write(spark.range(5), "t")
    assert store.versions("t") == [first, second]
    assert store.read_latest("t").count() == 5
    # A version without a commit marker (a failed write) is never read.
    (tmp_path / "store" / "t" / "v=99999999T999999999999-deadbeef").mkdir()
    assert store.latest("t") == second


def test_store_replaces_with_empty_version(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.write(spark.range(3), "seg")
    empty = spark.range(3).where("id < 0")
    store.write(empty, "seg")
    assert store.read_latest("seg").count() == 0


def test_results_ignore_input_partitioning(spark, sf001):
    from tagloom.operators import attributes, orders, weblogs
    from tagloom.sources import catalog as src

    users, ords, logs = src.users(spark, sf001), src.orders(spark, sf001), src.web_logs(spark, sf001)
    for parts in (1, 13):
        u, o, w = users.repartition(parts), ords.repartition(parts), logs.repartition(parts)
        got = (
            sorted(attributes.user_attribute_tags(u, "2024-07-01").collect()),
            sorted(orders.order_tags(o, "2024-07-01").collect()),
            sorted(weblogs.weblog_tags(w).collect()),
        )
        if parts == 1:
            first = got
        else:
            assert got == first
