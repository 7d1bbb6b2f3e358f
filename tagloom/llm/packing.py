"""Packing of pieces of text into training sequences of fixed length.

Shortest-pack-first over the histogram of piece lengths: the lengths are
placed longest first, each into the emptiest packs that it fits, and whole
numbers of equal packs are handled at once as a pattern with a count.  The
work on the histogram depends on the sequence length alone, not on the
number of pieces.  The patterns then reach the pieces by rank: the k-th
piece of a length takes the k-th place planned for that length.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.bpe import token_ids
from tagloom.llm.rows import with_position
from tagloom.operators.ids import reliable_checkpoint


def plan_packs(histogram: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Patterns of piece lengths that fill packs of ``size``, each with the number of such packs."""
    room: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        if not 0 < length <= size:
            raise ValueError(f"pieces must have 1 to {size} tokens, not {length}")
        left = histogram[length]
        while left:
            widest = max((free for free, packs in room.items() if packs), default=0)
            count, pattern = room[widest].pop() if widest >= length else (left, [])
            used = min(count, left)
            if used < count:
                room[widest].append((count - used, pattern))
            room[(widest if pattern else size) - length].append((used, [*pattern, length]))
            left -= used
    return [pack for packs in room.values() for pack in packs]


def _places(patterns: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int]]:
    """Per place in a pattern: length, first rank that takes it, first sequence, offset."""
    taken: dict[int, int] = defaultdict(int)
    places, sequence = [], 0
    for count, pattern in patterns:
        offset = 0
        for length in pattern:
            places.append((length, taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return places


def pack(pieces: DataFrame, size: int, length: str = "length") -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` may carry any other columns (token ids, say), which are kept.  No
    sequence is longer than ``size`` and offsets leave no gap.  An empty table gives
    an empty one.
    """
    pieces = reliable_checkpoint(pieces).withColumn("_row", F.monotonically_increasing_id())
    histogram = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}  # at most one row per length
    # The pieces in order of length, and in the same order where each place's run of pieces begins.
    numbered = with_position(pieces.select("_row", F.col(length).alias("_length")), F.col("_length"), F.col("_row"))
    lengths = sorted(histogram)
    before = dict(zip(lengths, accumulate([0, *[histogram[n] for n in lengths]])))
    places = sorted((before[n] + rank, sequence, offset) for n, rank, sequence, offset in _places(plan_packs(histogram, size)))
    shared = pieces.sparkSession.sparkContext.broadcast(np.array(places, np.int64).reshape(-1, 3).T)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(position: pd.Series) -> pd.DataFrame:
        starts, sequences, offsets = shared.value
        at = np.searchsorted(starts, position, "right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + position.to_numpy() - starts[at], "offset": offsets[at]})

    placed = numbered.select("_row", place("position").alias("_place"))
    return pieces.join(placed.select("_row", "_place.*"), "_row").drop("_row")


def token_pieces(docs: DataFrame, vocabulary_file: str, end_id: int, size: int) -> DataFrame:
    """Cut every document, closed by ``end_id``, into pieces of at most ``size`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` (little-endian 32-bit numbers) and
    ``doc_tokens``.  A null or empty text is the end token alone.
    """
    closed = F.concat("ids", F.lit(bytearray(end_id.to_bytes(4, "little"))))
    whole = token_ids(docs, vocabulary_file, ["doc_id"]).select("doc_id", closed.alias("_ids"))
    cut = whole.select(
        "doc_id",
        "_ids",
        (F.octet_length("_ids") / 4).cast("bigint").alias("doc_tokens"),
        F.explode(F.sequence(F.lit(0), F.octet_length("_ids") - 1, F.lit(4 * size))).alias("_at"),
    )
    return cut.select(
        "doc_id",
        (F.col("_at") / 4).cast("bigint").alias("start"),
        F.least(F.lit(size), F.col("doc_tokens") - F.col("_at") / 4).cast("bigint").alias("length"),
        F.col("_ids").substr(F.col("_at") + 1, F.lit(4 * size)).alias("ids"),
        "doc_tokens",
    )
