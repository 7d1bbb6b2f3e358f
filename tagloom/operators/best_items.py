"""The items that a factor model scores highest for each user, without scoring every pair.

A score is the dot product of a user's and an item's factors.  Items with
similar factors are put into small cells, and the smallest and largest value of
each factor in a cell bound what its items can score for a user.  Cells that
can't reach a user's ``k`` best so far are passed over, so the result is the same
as from scoring all pairs, while a user meets a small share of a large catalogue.

Users are dealt into parts and items into chunks of bounded size; a task searches
one chunk for one part, and each user's finds are merged.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USERS_PER_PART = 65536
ITEMS_PER_CHUNK = 524288
CELL = 256
BATCH = 4096
_LOW = 2**31 - 1


def best_items(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(id, best) for each row of ``users``: its ``k`` best (item, score), highest score first, ties by item.

    Both tables have an int ``id`` and an array of floats ``features``, all of one length.
    """
    n_users, n_items = users.count(), items.count()
    # Smaller tables still give every core some parts.
    cores = users.sparkSession.sparkContext.defaultParallelism
    parts = max(ceil(n_users / USERS_PER_PART), min(ceil(n_users / BATCH), 2 * cores), 1)
    chunks = max(ceil(n_items / ITEMS_PER_CHUNK), 1)
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = users.select("id", "features", dealt(parts).alias("part"), each(chunks).alias("chunk"))
    right = items.select("id", "features", dealt(chunks).alias("chunk"), each(parts).alias("part"))

    def search(some_users: pa.Table, some_items: pa.Table) -> pa.Table:
        ids, found, scores = some_users["id"].to_numpy(), np.empty((0, k), np.int32), np.empty((0, k), np.float32)
        if len(ids) and some_items.num_rows:
            found, scores = top_scores(_matrix(some_users), some_items["id"].to_numpy(), _matrix(some_items), k)
        ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        lists = {"items": found, "scores": scores}
        return pa.table(
            {"id": ids[: len(found)], **{name: pa.ListArray.from_arrays(ends, x.ravel()) for name, x in lists.items()}}
        )

    found = left.groupBy("part", "chunk").cogroup(right.groupBy("part", "chunk")).applyInArrow(
        search, "id int, items array<int>, scores array<float>"
    )
    best = F.transform(F.arrays_zip("items", "scores"), lambda x: F.struct(x["items"].alias("item"), x["scores"].alias("score")))
    found = found.select("id", best.alias("best"))
    if chunks == 1:
        return found
    by_score = F.transform(F.flatten(F.collect_list("best")), lambda x: F.struct((-x["score"]).alias("below"), x["item"].alias("item"), x["score"].alias("score")))
    ranked = F.slice(F.array_sort(by_score), 1, k)
    return found.groupBy("id").agg(
        F.transform(ranked, lambda x: F.struct(x["item"].alias("item"), x["score"].alias("score"))).alias("best")
    )


def _matrix(table: pa.Table) -> np.ndarray:
    values = np.concatenate([c.flatten().to_numpy() for c in table["features"].chunks])
    return values.reshape(table.num_rows, -1).astype(np.float64)


def _cells(factors: np.ndarray) -> list[np.ndarray]:
    """Row numbers in cells of at most ``CELL``, halved again and again along the factor that varies most."""
    done, open_cells = [], [np.arange(len(factors))]
    while open_cells:
        rows = open_cells.pop()
        if len(rows) <= CELL:
            done.append(rows)
            continue
        inside = factors[rows]
        order = np.argpartition(inside[:, np.ptp(inside, axis=0).argmax()], len(rows) // 2)
        open_cells += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return done


def top_scores(users: np.ndarray, ids: np.ndarray, items: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Item ids and scores of the ``k`` best items (or all, if fewer) per user, best first."""
    k = min(k, len(ids))
    cells = _cells(items)
    low = np.array([items[c].min(axis=0) for c in cells])
    high = np.array([items[c].max(axis=0) for c in cells])
    factors = [items[c].T.copy() for c in cells]
    # A score and its item in one whole number that sorts by score, then by smaller item.
    places = [_LOW - ids[c].astype(np.int64) for c in cells]
    # Scores are rounded to 32 bits; bounds get more than that on top.
    margin = 1e-6 * np.sqrt((items**2).sum(axis=1).max())
    kept = []
    for start in range(0, len(users), BATCH):
        some = users[start : start + BATCH]
        bound = np.maximum(some, 0) @ high.T + np.minimum(some, 0) @ low.T
        bound = (bound + margin * np.sqrt((some**2).sum(axis=1))[:, None]).T.copy()
        best = np.full((len(some), k), np.iinfo(np.int64).min)
        worst = np.full(len(some), -np.inf, np.float32)

        def visit(cell: int, rows: np.ndarray) -> None:
            scores = _scores(some[rows], factors[cell])
            better = scores.max(axis=1) >= worst[rows]
            rows, scores = rows[better], scores[better]
            both = np.concatenate([best[rows], _sortable(scores) + places[cell]], axis=1)
            best[rows] = both = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
            least = both.min(axis=1)
            worst[rows] = np.where(least == np.iinfo(np.int64).min, -np.inf, _score(least))

        # The most promising cell first, as it already gives most users a high mark to beat.
        first = bound.argmax(axis=0)
        for cell in np.unique(first):
            visit(cell, np.flatnonzero(first == cell))
        bound[first, np.arange(len(some))] = -np.inf
        for cell in np.argsort(-bound.max(axis=1)):
            rows = np.flatnonzero((bound[cell] >= worst) & (bound[cell] > -np.inf))
            if len(rows):
                visit(cell, rows)
        kept.append(best)
    best = np.sort(np.concatenate(kept), axis=1)[:, ::-1]
    return (_LOW - (best & 0xFFFFFFFF)).astype(np.int32), _score(best)


def _scores(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    # Adding zero turns -0.0 into 0.0, which sorts as it should.
    return (users @ items).astype(np.float32) + np.float32(0)


def _sortable(scores: np.ndarray) -> np.ndarray:
    bits = scores.view(np.int32)
    return np.where(bits < 0, bits ^ _LOW, bits).astype(np.int64) << 32


def _score(sortable: np.ndarray) -> np.ndarray:
    bits = (sortable >> 32).astype(np.int32)
    return np.where(bits < 0, bits ^ _LOW, bits).astype(np.int32).view(np.float32)
