"""Cross-validated error of many implicit-feedback ALS settings, in about as many passes as the longest has iterations.

``ALS`` hands out the factors of its last iteration only, so settings that differ
in nothing else would repeat each other's iterations, and each fit would deal out
and join the ratings anew.  Here every pass reads the ratings once, grouped by
user, and takes all settings and folds one iteration further.  The rules are those
of ``ALS``: confidence ``1 + alpha * rating``, regularisation times the number of
ratings, and random unit vectors as the users' starting factors.

Tasks hold the items' factors and, per setting, the sums that the next item
factors are solved from.  Both grow with the items, not with users or ratings.
"""

from __future__ import annotations

from itertools import product
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.ids import dense_index, reliable_checkpoint

RESULT = "fold int, rank int, reg_param double, numbers array<double>, squares double, n bigint"


def grid_errors(
    ratings: DataFrame,
    item_col: str,
    ranks: list[int],
    iterations: list[int],
    reg_params: list[float],
    alpha: float,
    folds: int,
    seed: int,
) -> dict[tuple[int, int, float], float]:
    """Mean RMSE over the folds by (rank, iterations, regularisation), for positive ratings (user_id, item, rating).

    A seeded hash of user and item names the fold that holds a rating out.  Held-out
    ratings of users or items without any other rating are skipped; NaN if that leaves none.
    """
    fixed = reliable_checkpoint(ratings)
    index = reliable_checkpoint(dense_index(fixed, item_col, "item"))
    items = index.count()
    users = reliable_checkpoint(user_histories(fixed.join(F.broadcast(index), item_col), item_col, folds, seed))
    start = F.array(*[F.xxhash64("user_id", F.lit(seed), F.lit(i)).cast("double") for i in range(max(ranks))])
    factors = dict.fromkeys(product(range(folds), ranks, reg_params))
    errors = dict.fromkeys(product(ranks, iterations, reg_params), 0.0)
    for done in range(max(iterations) + 1):
        given = users if done else users.withColumn("start", start)
        sums = given.mapInArrow(_sum_up(factors, items, alpha, done in iterations), RESULT)
        # One row per setting and fold, as long as the items' factors.
        for row in sums.groupBy("fold", "rank", "reg_param").applyInPandas(_solve_items(items), RESULT).collect():
            factors[row["fold"], row["rank"], row["reg_param"]] = np.reshape(row["numbers"], (items, row["rank"]))
            if done in iterations:
                rmse = (row["squares"] / row["n"]) ** 0.5 if row["n"] else float("nan")
                errors[row["rank"], done, row["reg_param"]] += rmse / folds
    return errors


def user_histories(ratings: DataFrame, item_col: str, folds: int, seed: int) -> DataFrame:
    """One row per user: its items, their ratings and the folds that hold them out, as arrays in the items' order."""
    fold = F.pmod(F.xxhash64("user_id", item_col, F.lit(seed)), F.lit(folds)).cast("int")
    # Every task returns sums of the same size, so there are no more tasks than keep the cores busy.
    tasks = 2 * ratings.sparkSession.sparkContext.defaultParallelism
    rated = F.array_sort(F.collect_list(F.struct("item", F.col("rating").cast("double").alias("rating"), fold.alias("fold"))))
    return (
        ratings.repartition(tasks, "user_id")
        .groupBy("user_id")
        .agg(rated.alias("rated"))
        .select("user_id", *[F.col(f"rated.{c}").alias(c) for c in ("item", "rating", "fold")])
    )


def _sum_up(factors: dict, items: int, alpha: float, scored: bool):
    """Solves the users' factors from the items' and sums up what the next item factors follow from.

    Where no item factors are known yet, the users' starting factors are taken.
    """

    def run(batches):
        totals = {setting: [np.zeros((items + 1, setting[1] * (setting[1] + 3) // 2 + 1)), 0.0, 0] for setting in factors}
        for batch in batches:
            item, rating, fold = (batch[c].flatten().to_numpy() for c in ("item", "rating", "fold"))
            user = np.repeat(np.arange(len(batch)), batch["item"].value_lengths().to_numpy())
            start = batch["start"].flatten().to_numpy().reshape(len(batch), -1) if "start" in batch.schema.names else None
            for held_out in {setting[0] for setting in factors}:
                kept = fold != held_out
                if not kept.any():
                    continue
                part = Ratings(user[kept], item[kept], alpha * rating[kept], len(batch))
                tested = ~kept & part.has_ratings[user]
                for setting, total in totals.items():
                    if setting[0] == held_out:
                        y = factors[setting]
                        x = part.unit_vectors(start[:, : setting[1]]) if y is None else part.user_factors(y, setting[2])
                        part.add_item_sums(total[0], x)
                        if scored:
                            # Items that nobody else has rated have no factors.
                            known = tested & y.any(axis=1)[item]
                            error = np.einsum("ij,ij->i", x[user[known]], y[item[known]]) - rating[known]
                            total[1] += float(error @ error)
                            total[2] += len(error)
        yield _as_batch([(*setting, sums.ravel(), squares, n) for setting, (sums, squares, n) in totals.items()])

    return run


class Ratings:
    """Ratings of some users, sorted by user, laid out for solving many settings: users by how many they have, and by item."""

    def __init__(self, user: np.ndarray, item: np.ndarray, weight: np.ndarray, users: int):
        counts = np.bincount(user, minlength=users)
        first = np.cumsum(counts) - counts
        self.has_ratings = counts > 0
        self.groups = []
        for count in np.unique(counts[self.has_ratings]):
            members = np.flatnonzero(counts == count)
            place = first[members][:, None] + np.arange(count)
            self.groups.append((members, item[place], weight[place]))
        order = np.argsort(item, kind="stable")
        self.user, self.weight = user[order], weight[order][:, None]
        self.items, starts = np.unique(item[order], return_index=True)
        self.bounds = [*starts.tolist(), len(item)]

    def unit_vectors(self, start: np.ndarray) -> np.ndarray:
        """``start`` (users x rank) scaled to length 1; zero for users without ratings."""
        return start / np.linalg.norm(start, axis=1, keepdims=True) * self.has_ratings[:, None]

    def user_factors(self, y: np.ndarray, reg: float) -> np.ndarray:
        """Least-squares factors (users x rank) for the item factors ``y`` (items x rank); zero for users without ratings.

        In the basis where the products over all items are diagonal, a user's ratings
        add a matrix of their number's rank, so the smaller of two equal systems is solved:
        one unknown per rating, or one per factor.
        """
        spread, basis = np.linalg.eigh(y.T @ y)
        y = y @ basis
        x = np.zeros((len(self.has_ratings), y.shape[1]))
        for members, items, weight in self.groups:
            count = items.shape[1]
            rated, base = np.take(y, items, axis=0), np.maximum(spread, 0) + reg * count
            across = rated.transpose(0, 2, 1)
            if count < len(base):
                a, b = (rated / base) @ across, 1 + 1 / weight
                a[:, range(count), range(count)] += 1 / weight
                x[members] = (across @ np.linalg.solve(a, b[..., None]))[..., 0] / base
            else:
                a, b = (across * weight[:, None]) @ rated, across @ (1 + weight)[..., None]
                a[:, range(len(base)), range(len(base))] += base
                x[members] = np.linalg.solve(a, b)[..., 0]
        return x @ basis.T

    def add_item_sums(self, sums: np.ndarray, x: np.ndarray) -> None:
        """Add each item's equations for the user factors ``x``; the last row takes the products over all users."""
        i, j = np.triu_indices(x.shape[1])
        rated = np.take(x, self.user, axis=0)
        weighted = rated * self.weight
        products = np.empty((len(self.items), x.shape[1], x.shape[1]))
        for place, (start, end) in enumerate(zip(self.bounds, self.bounds[1:])):
            np.matmul(weighted[start:end].T, rated[start:end], out=products[place])
        wanted = np.add.reduceat(rated + weighted, self.bounds[:-1], axis=0)
        sums[self.items] += np.column_stack([products[:, i, j], wanted, np.diff(self.bounds)])
        sums[-1, : len(i)] += (x.T @ x)[i, j]


def _solve_items(items: int):
    """The next item factors of one setting and fold from the sums of all tasks."""

    def run(key: tuple[Any, ...], parts: pd.DataFrame) -> pd.DataFrame:
        _, rank, reg = key
        sums = np.sum(parts["numbers"].to_list(), axis=0).reshape(items + 1, -1)
        i, j = np.triu_indices(rank)
        a = np.empty((items, rank, rank))
        a[:, i, j] = a[:, j, i] = sums[:-1, : len(i)] + sums[-1, : len(i)]
        wanted, counts = sums[:-1, len(i) : -1], sums[:-1, -1]
        a[:, range(rank), range(rank)] += reg * counts[:, None]
        y, rated = np.zeros((items, rank)), counts > 0
        y[rated] = np.linalg.solve(a[rated], wanted[rated][..., None])[..., 0]
        return pd.DataFrame([(*key, y.ravel(), parts["squares"].sum(), parts["n"].sum())], columns=parts.columns)

    return run


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int32(), pa.float64(), pa.list_(pa.float64()), pa.float64(), pa.int64())
    names = ("fold", "rank", "reg_param", "numbers", "squares", "n")
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)
