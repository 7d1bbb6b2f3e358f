"""Scores learned from past behaviour: better than chance, blind to the future, and defined where nothing can be learned."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.operators import propensity
from tagloom.plans import insights
from tagloom.sources import catalog as src


def ranked_right(higher, lower) -> float:
    """Share of pairs in which the first has the higher score; ties count half."""
    higher, lower = np.array(higher)[:, None], np.array(lower)[None]
    return float(((higher > lower) + (higher == lower) / 2).mean())


def test_churn_risk_ranks_buyers_without_looking_ahead(spark, sf001):
    rows = insights.churn_risk(spark, sf001).collect()
    assert ranked_right([r.risk for r in rows if not r.ordered], [r.risk for r in rows if r.ordered]) >= 0.65
    assert all(0 <= r.risk <= 1 for r in rows)
    cut = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    orders = src.orders(spark, sf001).where(F.col("finish_time") < int(cut.timestamp()))
    blind = propensity.churn_risk(orders, src.web_logs(spark, sf001).where(F.col("log_time") < F.lit(cut)), "2024-04-01").collect()
    risk = {r.user_id: r.risk for r in rows}
    assert len(blind) == len(rows) and all(r.risk == pytest.approx(risk[r.user_id], abs=1e-6) and not r.ordered for r in blind)
    assert propensity.churn_risk(orders.limit(0), src.web_logs(spark, sf001), "2024-04-01").count() == 0


def test_lookalikes_find_held_out_members(spark):
    """Made-up accounts: members mostly have label a; the rest and a few of the members have others."""
    rows = [(i, i % 4 == 0, "a" if i % 4 == 0 and i % 44 else "bcd"[i % 3], None if i % 7 else "x") for i in range(1, 2001)]
    tagged = spark.createDataFrame(rows, "user_id bigint, m boolean, first string, second string")
    found = propensity.lookalikes(tagged, tagged.where("m"), ["first", "second"]).collect()
    assert len(found) == 2000 and all(r.held_out == (r.member and r.user_id % 5 == 0) for r in found)
    assert ranked_right([r.score for r in found if r.held_out], [r.score for r in found if not r.member]) > 0.8
    assert propensity.lookalikes(tagged, tagged.where("user_id % 5 = 0"), ["first"]) is None


def test_segment_lookalikes_score_every_account(spark, odd):
    found = insights.segment_lookalikes(spark, odd).groupBy("segment").agg(
        F.count("*").alias("n"), F.count_distinct("user_id").alias("ids"), F.count("score").alias("scores")
    )
    users = src.users(spark, odd).count()
    assert {tuple(r)[1:] for r in found.collect()} == {(users, users, users)}
