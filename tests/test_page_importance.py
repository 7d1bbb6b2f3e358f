"""Page importance against a dense solution of the same moves, and the moves against hits in plain order."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from tagloom.operators import journeys
from tests.rows import duck_rows

HITS = """
SELECT DISTINCT global_user_id, epoch_us(log_time), log_id, regexp_extract(loc_url, '^[^?#]+')
FROM web_logs WHERE global_user_id IS NOT NULL AND regexp_extract(loc_url, '^[^?#]+') != ''
"""


def plain_moves(hits) -> Counter:
    moves, hits = Counter(), sorted(hits)
    for (user, at, _, page), (after, then, _, to) in zip(hits, [*hits[1:], (None,) * 4]):
        moved = user == after and then - at <= 1_800_000_000 and to != page
        moves[page, to if moved else None] += 1
        moves[page, None] += 0
    return moves


def dense(moves) -> dict:
    pages = sorted({page for page, _ in moves})
    place = {page: i for i, page in enumerate(pages)}
    chances = np.zeros((len(pages), len(pages)))
    for (page, to), n in moves.items():
        if to is not None:
            chances[place[page], place[to]] = n
    left = chances.sum(1, keepdims=True)
    chances = np.where(left > 0, chances / np.maximum(left, 1), 1 / len(pages))
    held = np.linalg.solve(np.eye(len(pages)) - 0.85 * chances.T, np.full(len(pages), 0.15 / len(pages)))
    return dict(zip(pages, held))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stored_hits(spark, folder, request):
    data = request.getfixturevalue(folder)
    logs = spark.read.parquet(f"{data}/web_logs.parquet")
    expected = plain_moves(duck_rows(data, HITS)[1])
    rows = journeys.page_moves(logs).collect()
    assert {(r.page, r.to): r.moves for r in rows} == expected and len(rows) == len(expected)
    got = {r.page: r.importance for r in journeys.page_importance(logs).collect()}
    held = dense(expected)
    assert got.keys() == held.keys() and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[page] / held[page] - 1) < 1e-3 for page in held)


def test_visits_across_midnight_and_pauses(spark):
    """Made-up hits: a move over midnight counts, one after 31 minutes does not, and reloads are no moves."""
    midnight = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)
    minutes = [(1, -5, "/a?x=1"), (1, 10, "/b"), (1, 11, "/b#top"), (1, 42, "/a"), (2, 0, "/c"), (None, 1, "/d"), (2, 1, None), (2, 2, "?q")]
    rows = [(i, user, url, midnight + dt.timedelta(minutes=m)) for i, (user, m, url) in enumerate(minutes)]
    logs = spark.createDataFrame(rows * 2, "log_id bigint, global_user_id bigint, loc_url string, log_time timestamp")
    got = {(r.page, r.to): r.moves for r in journeys.page_moves(logs).collect()}
    assert got == {("/a", "/b"): 1, ("/a", None): 1, ("/b", None): 2, ("/c", None): 1}
    assert journeys.page_importance(logs.limit(0)).count() == 0
