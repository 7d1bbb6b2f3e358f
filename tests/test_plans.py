"""Plan shape: pruned scans, no Python evaluation, and the expected number of shuffles."""

import contextlib
import io
import re

import pytest

from tagloom.plans import reports, tags


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def nodes(p: str, name: str) -> int:
    """Number of plan nodes called ``name`` (the formatted plan's numbered detail headers)."""
    return len(re.findall(rf"^\(\d+\) {name}\b", p, flags=re.M))


def test_account_tags_are_one_scan_without_shuffle(spark, sf001):
    p = plan(tags.user_attribute_tags(spark, sf001))
    assert nodes(p, "Exchange") == 0
    assert nodes(p, "Scan parquet") == 1


def test_single_tag_reads_only_its_columns(spark, sf001):
    p = plan(tags.tag_gender(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,gender:string>" in p


def test_order_tags_aggregate_orders_with_hash_aggregates_and_prune(spark, sf001):
    p = plan(tags.order_tags(spark, sf001))
    # One scan, reduced per (buyer, code) and then per buyer, and no object-hash
    # (sort-fallback) aggregate over the order rows themselves.
    assert nodes(p, "Scan parquet") == 1
    assert nodes(p, "Exchange") == 2
    assert nodes(p, "ObjectHashAggregate") == 0
    for read in p.split("ReadSchema:")[1:]:
        assert "order_id" not in read.splitlines()[0]


def test_segment_filters_reach_the_scan(spark, sf001):
    p = plan(reports.segment_high_spend_men(spark, sf001))
    assert "PushedFilters: [IsNotNull(member_id)]" in p


@pytest.mark.parametrize(
    "job",
    [tags.user_attribute_tags, tags.order_tags, tags.weblog_tags, tags.product_view_ratings, tags.goods_bought_profile,
     reports.tag_distribution],
)
def test_no_python_in_the_data_path(spark, sf001, job):
    p = plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in p


def physical(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


@pytest.mark.parametrize("job", [tags.order_tags, tags.weblog_tags, tags.goods_bought_profile, tags.product_view_ratings])
def test_shuffles_on_account_keys_are_pre_aggregated(spark, sf001, job):
    lines = physical(job(spark, sf001))
    checked = 0
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning(user_id" in line or "Exchange hashpartitioning(member_id" in line:
            child = lines[i + 1]
            assert "Aggregate" in child or "Window" in child, f"raw rows shuffled by account:\n{line}\n{child}"
            checked += 1
    assert checked >= 1


def test_distribution_reads_every_source_once(spark, sf001):
    df = reports.tag_distribution(spark, sf001)
    df.collect()
    # After execution the adaptive plan is final and shows reused shuffles as ReusedExchange;
    # its text also carries the initial plan, which is left out here.
    text = df._jdf.queryExecution().executedPlan().toString()
    final = text.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    scans = [line for line in final.splitlines() if "FileScan" in line]
    for table in ("shop_users", "shop_orders", "web_logs"):
        assert sum(f"{table}.parquet" in line for line in scans) == 1, table


def test_segment_gender_rule_reaches_the_scan(spark, sf001):
    p = plan(reports.segment_high_spend_men(spark, sf001))
    assert "In(gender, [1])" in p or "EqualTo(gender,1)" in p


def test_label_predicates_on_raw_codes_match_the_decoded_labels(spark):
    from pyspark.sql import functions as F

    from tagloom.functions import labels as L
    from tagloom.functions.rules import code_map, codes_with_label

    df = spark.createDataFrame([(c,) for c in ["1", "2", "0", "01", " 1", "", None]], "g string")
    for label in ("男", "女", "未知", "none of these"):
        decoded = code_map(F.col("g"), L.GENDER_CODES, L.GENDER_OTHER) == label
        raw = codes_with_label(F.col("g"), L.GENDER_CODES, L.GENDER_OTHER, label)
        rows = df.select(F.coalesce(decoded, F.lit(False)).alias("a"), F.coalesce(raw, F.lit(False)).alias("b")).collect()
        assert all(r.a == r.b for r in rows), label


def scanned(plan_text: str) -> list[str]:
    """Where each scan of an executed plan reads from, without those of the plan that it replaced while it ran."""
    final = plan_text.split("== Initial Plan ==")[0]
    numbers = re.findall(r"Scan parquet\s+\((\d+)\)", final)
    return [re.search(rf"^\({n}\) Scan parquet.*?^Location: (.*?)$", plan_text, re.M | re.S)[1] for n in numbers]


def test_daily_refresh_reads_every_source_once(spark, sf0001):
    """Looks at every plan that the refresh ran."""
    from tagloom.plans import profile

    bus = spark.sparkContext._jsc.sc().listenerBus()
    record = spark._jsparkSession.sharedState().statusStore()
    bus.waitUntilEmpty()
    # Old records are dropped after a while, so new ones are told by their number, not by their place.
    numbered = lambda: {x.executionId(): x for x in map(record.executionsList().apply, range(record.executionsList().size()))}
    last = max(numbered(), default=-1)
    profile.daily_profile_refresh(spark, sf0001)
    bus.waitUntilEmpty()
    ran = [x for number, x in numbered().items() if number > last]
    places = [place for x in ran for place in scanned(x.physicalPlanDescription())]
    for table in ("shop_users", "shop_orders", "order_goods", "web_logs"):
        assert sum(f"{table}.parquet" in place for place in places) == 1, (table, places)
