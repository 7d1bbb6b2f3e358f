"""Shards by weighted rendezvous hashing.

Every row draws a score for each shard from its key and the shard's number,
and goes to the shard with the best one.  Another shard only draws scores of
its own, so the rows it wins are the only ones that move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.rows import with_position
from tagloom.operators.ids import reliable_checkpoint


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a key; shards win rows in proportion to their weights."""
    scores = []
    for shard, weight in enumerate(weights):
        if weight <= 0:
            raise ValueError("a shard's weight must be above 0")
        # A uniform draw from (0, 1); -log of it over the weight is exponential, and the least one wins.
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        scores.append(F.struct((-F.log(draw) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard")))
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def assign_shards(rows: DataFrame, key: str, weights: Sequence[float], added_weight: float = 1.0) -> DataFrame:
    """Add ``shard``, ``slot`` (the row's place in its shard, from 0) and ``grown_shard``.

    ``grown_shard`` is the row's shard once one more shard of ``added_weight`` exists.
    Rows are sorted by shard and key over all tasks, so no task holds a whole shard.
    Rows with equal keys, null ones too, share a shard; their other columns spread them over tasks.
    """
    dealt = rows.withColumns(
        {"shard": rendezvous(F.col(key), weights), "grown_shard": rendezvous(F.col(key), [*weights, added_weight])}
    )
    dealt = reliable_checkpoint(dealt)
    starts, before = [], 0
    for shard, count in sorted((r["shard"], r["count"]) for r in dealt.groupBy("shard").count().collect()):
        starts.append((shard, before))
        before += count
    starts = rows.sparkSession.createDataFrame(starts, "shard int, _before bigint")
    order = F.col("shard"), F.col(key), F.xxhash64(*rows.columns)
    placed = with_position(dealt, *order, name="_position").join(F.broadcast(starts), "shard")
    return placed.select(*rows.columns, "shard", (F.col("_position") - F.col("_before")).alias("slot"), "grown_shard")
