"""Sizes of audiences: accounts by combinations of tag labels, and the revenue that they bring.

Accounts are kept as bitmaps, one per label, in blocks of a few thousand
accounts.  An audience that needs several labels is the AND of their bitmaps,
so it can be sized from the index alone.  A block holds all of its labels, so
no account is joined with another or moved between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK = "tags array<string>, labels array<string>, bitmaps array<binary>"
_PAIRS = "tag_a string, label_a string, tag_b string, label_b string, accounts bigint"


def label_index(tagged: DataFrame, tags: dict[str, str]) -> DataFrame:
    """Bitmaps of the accounts that have each label; one row per block of accounts.

    ``tagged`` has one row per account, ``tags`` maps tag names to its columns.  A null is no label.
    """
    names = sorted(tags)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for name, column in zip(names, batch.columns):
                codes = column.dictionary_encode()
                code = codes.indices.fill_null(-1).to_numpy(zero_copy_only=False)
                for i, label in enumerate(codes.dictionary.to_pylist()):
                    found.append((name, label, np.packbits(code == i).tobytes()))
            kinds = (pa.string(), pa.string(), pa.binary())
            columns = [pa.array([list(part)], pa.list_(kind)) for part, kind in zip(zip(*found), kinds)]
            if found:
                yield pa.RecordBatch.from_arrays(columns, ["tags", "labels", "bitmaps"])

    return tagged.select(*[F.col(tags[n]).cast("string").alias(n) for n in names]).mapInArrow(build, _BLOCK)


def _matrix(bitmaps: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(bitmaps), np.uint8).reshape(len(bitmaps), -1)


def label_overlaps(index: DataFrame) -> DataFrame:
    """``accounts`` that any two labels of different tags have in common, where there are some.

    Each pair appears once, with the tag whose name comes first as ``tag_a``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tags, labels, bitmaps in zip(*[c.to_pylist() for c in batch.columns]):
                have, rows = _matrix(bitmaps), []
                # Labels are in the order of their tags.
                later = np.searchsorted(np.array(tags), tags, "right")
                for i, start in enumerate(later):
                    both = np.bitwise_count(have[start:] & have[i]).sum(1, dtype=np.int64)
                    rows += [(tags[i], labels[i], tags[j], labels[j], int(both[j - start])) for j in start + np.flatnonzero(both)]
                names = [x.split()[0] for x in _PAIRS.split(", ")]
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema([*[(n, pa.string()) for n in names[:4]], (names[4], pa.int64())]))

    pairs = index.mapInArrow(count, _PAIRS)
    return pairs.groupBy("tag_a", "label_a", "tag_b", "label_b").agg(F.sum("accounts").alias("accounts"))


def audience_size(index: DataFrame, wanted: dict[str, list[str]]) -> int:
    """Accounts that have, for every tag in ``wanted``, one of the labels listed for it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            for tags, labels, bitmaps in zip(*[c.to_pylist() for c in batch.columns]):
                have = _matrix(bitmaps)
                left = np.full(have.shape[1], 255, np.uint8)
                for tag, any_of in wanted.items():
                    rows = [i for i, (t, x) in enumerate(zip(tags, labels)) if t == tag and x in any_of]
                    left &= np.bitwise_or.reduce(have[rows], 0) if rows else np.uint8(0)
                sizes.append(int(np.bitwise_count(left).sum()))
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], ["n"])

    if not wanted:
        raise ValueError("name at least one tag")
    return index.mapInArrow(count, "n bigint").agg(F.sum("n")).first()[0] or 0


def revenue_by_audience(orders: DataFrame, audiences: DataFrame) -> DataFrame:
    """Orders and revenue by payment code, age group and star sign, with all subtotals.

    ``audiences`` is (user_id, age_group, zodiac).  A null in a selected column is a value like any
    other; in a subtotal, the flags ``all_...`` tell the columns that it sums over.
    """
    # A row per buyer and payment code goes into the join, so no buyer, nor the orders without one, is a hot key.
    bought = orders.groupBy("member_id", "payment_code").agg(F.count("*").alias("n"), F.sum("order_amount").alias("amount"))
    tagged = bought.join(audiences, F.col("member_id") == F.col("user_id"), "left")
    by = {"payment_code": "all_payment_codes", "age_group": "all_age_groups", "zodiac": "all_zodiacs"}
    return tagged.cube(*by).agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in by.items()],
        F.sum("n").alias("orders"),
        F.sum("amount").cast("decimal(28,2)").alias("revenue"),
    )
