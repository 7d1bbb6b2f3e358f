"""Audit of what filters take from a corpus in every order that they could run in.

Which filters a document fails does not depend on their order, so documents
are counted by the set of filters that they fail.  The sets of filters that
have run so far form a lattice; running one more is an edge.  How many orders
reach a set, counted forward, times how many leave the next one, counted
backward, is the number of orders that take the edge.  These numbers weight
what the edges remove for the Shapley values, and each order's steps are read
from the same edges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.rows import text_parts, written

#: Fewest words, least percentage of different words, most percentage of capitals, and characters that are not wanted.
LEAST_WORDS, LEAST_DIFFERENT, MOST_CAPITALS, UNWANTED = 200, 50, 2, b"#$%&*|"
#: Filters by letter, in the order of their bits: short, repetitive, shouting, markup, copied.
FILTERS = "ABCDE"
_CAPITALS = bytes(range(65, 91))
#: Bytes that continue a character.
_INNER = bytes(range(0x80, 0xC0))
_COUNTS = ["n", "good", "toxic"]


def failed_alone(text: bytes) -> int:
    """Bits of the filters that a text fails by itself; only whether it is a copy depends on other texts."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _INNER))
    return (
        (len(words) < LEAST_WORDS)
        | (100 * len(set(words)) < LEAST_DIFFERENT * len(words)) << 1
        | (100 * capitals > MOST_CAPITALS * characters) << 2
        | (len(text.translate(None, UNWANTED)) < len(text)) << 3
    )


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source) and the bits of all ``failed`` filters of every document.

    A document is a copy if one with a smaller ``doc_id`` has the same text.  Rows without an
    id come before all others; rows that share an id and a text are no copies of each other.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 2):
            texts = [t or b"" for t in batch.column(2).to_pylist()]
            alone = pa.array([failed_alone(t) for t in texts], pa.int32())
            sums = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), alone, sums], ["doc_id", "part", "failed", "sum"])

    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))).alias("doc_id")
    part = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part")
    rows = docs.select(doc_id, part, F.col("text").cast("binary")).mapInArrow(measure, "doc_id bigint, part string, failed int, sum binary")
    rows = written(rows)
    # Copies meet as one partial row per task, and the first of each text finds its row by its own id.
    first = rows.groupBy("sum").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copied = F.when(F.col("first"), 0).otherwise(1 << 4)
    return rows.join(first, ["doc_id", "sum"], "left").select("doc_id", "part", F.col("failed").bitwiseOR(copied).alias("failed"))


def orders_through(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """For every set of filters, how many orders of its members reach it and how many of the others leave it."""
    full = (1 << filters) - 1
    reach, leave = np.zeros(full + 1, object), np.zeros(full + 1, object)
    reach[0] = leave[full] = 1
    # A set's bits read as a number are more than those of any set within it.
    for state in range(1, full + 1):
        reach[state] = sum(reach[state ^ 1 << one] for one in range(filters) if state >> one & 1)
    for state in range(full - 1, -1, -1):
        leave[state] = sum(leave[state | 1 << one] for one in range(filters) if not state >> one & 1)
    return reach, leave


def interactions(counts: np.ndarray, names: Sequence[str]) -> pd.DataFrame:
    """What each step of each order keeps and removes.

    ``counts`` has a row for every set of failed filters (as bits) with the numbers of all,
    good and toxic documents that fail exactly these.
    """
    filters, states = len(names), np.arange(len(counts))
    # Documents that are left once the filters of a state have run, whatever their order.
    left = np.array([counts[states & state == 0].sum(0) for state in states])
    reach, leave = orders_through(filters)
    shapley = [
        sum(int(reach[s] * leave[s | 1 << one]) * int(left[s, 0] - left[s | 1 << one, 0]) for s in states if not s >> one & 1)
        for one in range(filters)
    ]
    failing = [int(counts[states >> one & 1 == 1, 0].sum()) for one in range(filters)]
    rows = []
    for order in permutations(range(filters)):
        state, name = 0, "".join(names[i] for i in order)
        for step, one in enumerate(order, 1):
            after = state | 1 << one
            removed, good, toxic = (int(x) for x in left[state] - left[after])
            rows.append((name, step, int(left[after, 0]), removed, failing[one] - removed, int(counts[1 << one, 0]), good, toxic, shapley[one]))
            state = after
    return pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every source, order of the five filters and step, what that step does.

    Returns ``part`` (the source), ``filter_order``, ``step``, the documents ``kept`` after the step, those ``removed``
    by it, ``redundant`` (failing its filter but gone before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (removed ones with such a label in ``labels``) and ``shapley``, what the filter removes over all orders.

    A null text is an empty one, a null source is ''.  Several labels of one document count as one, good
    or toxic if any says so.  An empty table gives no rows.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    counts = failures(docs).join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    def of_part(rows: pd.DataFrame) -> pd.DataFrame:
        # At most one row per set of filters.
        table = np.zeros((1 << len(FILTERS), len(_COUNTS)), np.int64)
        table[rows["failed"]] = rows[_COUNTS]
        found = interactions(table, FILTERS)
        found.insert(0, "part", rows["part"].iloc[0])
        return found

    numbers = "kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    schema = "part string, filter_order string, step int, " + ", ".join(f"{n} bigint" for n in numbers)
    return counts.groupBy("part").applyInPandas(of_part, schema)
