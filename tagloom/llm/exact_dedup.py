"""Exact duplicates by merging sorted runs of text digests in a tree.

Rows are dealt to a fixed number of runs.  Each run is reduced to one entry
per text, then groups of runs merge round by round until one is left; at
every level an entry keeps the row that stays and the number of rows behind
it.  Copies of one text thus meet a few at a time, however many there are,
and each run is itself spread over partitions by its digests.  Entries are
matched by a short digest and verified by a cryptographic one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.operators.ids import reliable_checkpoint

#: Runs at the start, and how many of them merge into one in a round.
RUNS = 64
FAN_IN = 8


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def text_sum() -> Column:
    """SHA-256 of ``text`` in lower case, as bytes; a null text counts as empty."""
    return F.unhex(F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256))


def group_copies(docs: DataFrame) -> DataFrame:
    """Find texts that are equal but for the case of A-Z.

    Returns one row per document: ``doc_id``, ``keep_id`` (the largest ``doc_id`` of its
    group, which stays), ``group_size``, ``kept`` and ``text_sha256``.  A null text counts
    as empty.  A null ``doc_id`` ranks below all others.  Of rows that repeat both text
    and ``doc_id``, exactly one is kept.
    """
    rows = reliable_checkpoint(docs.select("doc_id", text_sum().alias("_sum"))).select(
        F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("_at"),
        "_sum",
        F.xxhash64("_sum").alias("_key"),
    )
    level = rows.select(F.pmod(F.xxhash64("_at"), F.lit(RUNS)).alias("_run"), "_key", "_sum", "_at", F.lit(1).cast("bigint").alias("_n"))
    runs = RUNS
    while True:
        level = level.groupBy("_run", "_key", "_sum").agg(F.max("_at").alias("_at"), F.sum("_n").alias("_n"))
        if runs == 1:
            break
        runs = -(-runs // FAN_IN)
        level = level.withColumn("_run", F.floor(F.col("_run") / FAN_IN))
    stays = level.select("_key", "_sum", F.col("_at").alias("_keep"), F.col("_n").alias("group_size"))
    return rows.join(stays, ["_key", "_sum"]).select(
        "_at.doc_id",
        F.col("_keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("_at.row") == F.col("_keep.row")).alias("kept"),
        F.lower(F.hex("_sum")).alias("text_sha256"),
    )
