"""Near duplicates by SimHash fingerprints, compared through pivot distance tables.

For every distinct fingerprint the Hamming distances to a set of fixed
reference fingerprints are tabulated.  Two fingerprints cannot differ in
fewer bits than their distances to any reference do, so a pair whose
largest such difference exceeds the limit is discarded by the tables; the
rest is verified bit by bit.

The pairs come from blocks of bits: of ``limit + 2`` blocks at least two are
equal in fingerprints that differ in at most ``limit`` bits, so rows meet only
on the values of two blocks, and no link is lost.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.rows import map_texts
from tagloom.operators.components import connected_components
from tagloom.operators.ids import reliable_checkpoint

#: Reference fingerprints; eight distances share a column.
PIVOTS = 16
_SEED = 42


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """64 bits, each set if it is set in over half of the text's shingle hashes."""
    words = text.lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= words_per_shingle:
        return xxhash.xxh64_intdigest(joined, _SEED)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    last = ends[words_per_shingle - 1 :].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], _SEED) for a, b in zip(starts.tolist(), last)])
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 19):
        bits = np.unpackbits(np.frombuffer(hashes[at : at + (1 << 19)], np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(last)).tobytes())


def fingerprints(docs: DataFrame, words_per_shingle: int = 3, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys`` and ``fingerprint`` (a bigint) of every text; 0 for one without words."""

    def make():
        def apply(texts: list[bytes]) -> dict[str, list]:
            found = np.array([fingerprint(t, words_per_shingle) for t in texts], np.uint64)
            return {"fingerprint": found.view(np.int64)}

        return apply

    return map_texts(docs, list(keys), make, "fingerprint bigint")


def _pivots() -> list[int]:
    """The reference fingerprints: hashes of 0, 1, 2, ..., as signed numbers."""
    values = [xxhash.xxh64_intdigest(str(i), _SEED) for i in range(PIVOTS)]
    return [v - (1 << 64) if v >> 63 else v for v in values]


def _table(fp: Column, pivots: list[int]) -> Column:
    """Distances to up to eight pivots, a byte each."""
    packed = F.lit(0).cast("bigint")
    for i, pivot in enumerate(pivots):
        packed = packed.bitwiseOR(F.shiftleft(F.bit_count(fp.bitwiseXOR(F.lit(pivot))).cast("bigint"), 8 * i))
    return packed


def _near(a: Column, b: Column, places: int, limit: int) -> Column:
    """Whether no distance in two packed tables differs by more than the limit."""
    byte = lambda x, i: F.shiftrightunsigned(x, 8 * i).bitwiseAND(F.lit(255).cast("bigint"))
    near = F.lit(True)
    for i in range(places):
        near = near & (F.abs(byte(a, i) - byte(b, i)) <= limit)
    return near


def link_fingerprints(found: DataFrame, limit: int) -> DataFrame:
    """All pairs of ``fingerprint`` values (distinct rows) that differ in 1 to ``limit`` bits.

    Each pair carries the rows' ``first_id`` as ``left_id`` and ``right_id``.
    """
    fp, pivots = F.col("fingerprint"), _pivots()
    tables = [pivots[i : i + 8] for i in range(0, PIVOTS, 8)]
    edges = [round(64 * i / (limit + 2)) for i in range(limit + 3)]
    block = lambda i: F.shiftrightunsigned(fp, edges[i]).bitwiseAND(F.lit((1 << (edges[i + 1] - edges[i])) - 1))
    keys = F.array(
        *[
            F.struct(F.lit(n).alias("pair"), block(i).alias("x"), block(j).alias("y"))
            for n, (i, j) in enumerate(combinations(range(limit + 2), 2))
        ]
    )
    rows = found.select("first_id", fp, *[_table(fp, t).alias(f"t{i}") for i, t in enumerate(tables)], F.explode(keys).alias("k"))
    rows = rows.select("first_id", "fingerprint", *[f"t{i}" for i in range(len(tables))], "k.*")
    a, b = rows.alias("a"), rows.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("pair", "x", "y")]
    meet = same[0] & same[1] & same[2] & (F.col("a.fingerprint") < F.col("b.fingerprint"))
    for i, table in enumerate(tables):
        meet = meet & _near(F.col(f"a.t{i}"), F.col(f"b.t{i}"), len(table), limit)
    verified = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= limit
    return a.join(b, meet & verified).select(F.col("a.first_id").alias("left_id"), F.col("b.first_id").alias("right_id"))


def group_near_copies(docs: DataFrame, limit: int = 2, words_per_shingle: int = 3) -> DataFrame:
    """Group documents that are linked, directly or through others, by close fingerprints.

    Returns ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the smallest
    ``doc_id`` of the group.  Texts without words share fingerprint 0.  Rows with a null
    ``doc_id`` are grouped but never name a group; one that only such rows form has a null id.
    """
    return group_fingerprints(reliable_checkpoint(fingerprints(docs, words_per_shingle)), limit)


def group_fingerprints(rows: DataFrame, limit: int) -> DataFrame:
    """``group_near_copies`` for checkpointed rows of ``doc_id`` and ``fingerprint``."""
    distinct = reliable_checkpoint(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(link_fingerprints(distinct, limit), "left_id", "right_id")
    named = distinct.join(groups, distinct["first_id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
