"""Best items by factors: the same as from scoring every pair, at a fraction of the pairs."""

import numpy as np
import pytest

from tagloom.operators import best_items as best

K = 10


def factors(n: int, seed: int) -> np.ndarray:
    """Made up: a few directions of taste with noise, and mostly short vectors, as of rarely seen items."""
    rng = np.random.default_rng(seed)
    long = rng.random((n, 1)) < 0.1
    return ((rng.normal(size=(n, 6)) * 0.3 + 0.5) * np.where(long, 1.0, 0.05)).astype(np.float32)


def table(spark, rows: np.ndarray):
    return spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rows)], "id int, features array<float>")


@pytest.mark.parametrize("chunk", [best.ITEMS_PER_CHUNK, 700])
def test_finds_what_scoring_all_pairs_finds(spark, monkeypatch, chunk):
    monkeypatch.setattr(best, "ITEMS_PER_CHUNK", chunk)
    users, items = factors(300, 1), factors(2000, 2)
    items[1000:1100] = items[:100]  # equal scores go to the smaller id
    scores = (users.astype(float) @ items.T.astype(float)).astype(np.float32)
    expected = {u: sorted(range(len(items)), key=lambda i: (-row[i], i))[:K] for u, row in enumerate(scores)}
    found = best.best_items(table(spark, users), table(spark, items), K).collect()
    assert {r.id: [x.item for x in r.best] for r in found} == expected
    assert all(x.score == pytest.approx(scores[r.id, x.item], rel=1e-6) for r in found for x in r.best)


def test_fewer_items_than_asked_for_and_scores_below_zero(spark):
    users, items = np.array([[1.0, 0.0], [-1.0, 0.0], [0.0, 0.0]]), np.array([[1.0, 2.0], [-3.0, 1.0], [2.0, 0.0]])
    found = best.best_items(table(spark, users), table(spark, items), K).collect()
    assert {r.id: [x.item for x in r.best] for r in found} == {0: [2, 0, 1], 1: [1, 0, 2], 2: [0, 1, 2]}


def test_a_large_catalogue_is_mostly_passed_over(monkeypatch):
    users, items, scored = factors(500, 3).astype(float), factors(40000, 4).astype(float), []
    scores = best._scores
    monkeypatch.setattr(best, "_scores", lambda u, i: scored.append(len(u) * i.shape[1]) or scores(u, i))
    best.top_scores(users, np.arange(len(items), dtype=np.int32), items, K)
    assert sum(scored) < 0.1 * len(users) * len(items)
