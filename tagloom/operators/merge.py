"""Merging freshly computed tags into a stored profile table.

The merge is a full outer join on the key with a matched flag: for keys in
the update, written columns take the new value (a null clears the old one);
every other column and every key not in the update keeps its stored value.
Update keys must be unique.  The check is a key-partitioned count that
shares the join's shuffle, so it costs no extra pass, and a duplicate
aborts the job before anything is committed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HIT = "__updated"


def matched_flag(updates: DataFrame, key: str | list[str]) -> Column:
    """True for every update row; fails the job when its key occurs twice.

    The flag is computed over a key-partitioned window, so the update arrives
    at the join already partitioned by the key and the check adds no shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rows = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    shown = F.concat_ws(",", *[F.col(k).cast("string") for k in keys])
    return F.when(rows > 1, F.raise_error(F.concat(F.lit("duplicate update key: "), shown))).otherwise(F.lit(True))


def upsert(
    current: DataFrame,
    updates: DataFrame,
    key: str | list[str] = "user_id",
    stamp_column: str | None = None,
    stamp: Column | None = None,
) -> DataFrame:
    """The profile after writing ``updates`` into ``current``.

    Columns are the union of both sides, in ``current``'s order followed by
    new ones.  With ``stamp_column`` set, rows touched by the update get
    ``stamp`` there; untouched rows keep theirs.
    """
    keys = [key] if isinstance(key, str) else list(key)
    written = [c for c in updates.columns if c not in keys]
    fresh = updates.select(
        *keys, *[F.col(c).alias(f"__new_{c}") for c in written], matched_flag(updates, keys).alias(_HIT)
    )
    joined = current.join(fresh, keys, "full")
    hit = F.coalesce(F.col(_HIT), F.lit(False))
    out = []
    for c in current.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in written:
            out.append(F.when(hit, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c))
        elif stamp_column is not None and c == stamp_column:
            out.append(F.when(hit, stamp).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    for c in written:
        if c not in current.columns:
            out.append(F.col(f"__new_{c}").alias(c))
    if stamp_column is not None and stamp_column not in current.columns:
        out.append(F.when(hit, stamp).alias(stamp_column))
    return joined.select(*out)
