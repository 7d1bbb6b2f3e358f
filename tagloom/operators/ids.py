"""Dense 32-bit indexes for 64-bit keys, built on the cluster.

ALS only takes int ids, while account ids exceed 32 bits in large shops.
``StringIndexer`` would pull every key onto the driver, so keys are numbered
where they lie: a checkpoint fixes the distinct keys and their partitions,
one aggregate counts rows per partition (one small row per partition, the
only thing that reaches the driver), and each key's index is its partition's
offset plus its position in the partition.  The keys are sorted across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.sources.store import checkpoint_dir

INT_MAX = 2**31 - 1


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        shared = checkpoint_dir(df.sparkSession)
        if shared is None:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(shared)
    return df.checkpoint(eager=True)


def dense_index(keys: DataFrame, key: str, index: str) -> DataFrame:
    """Map each distinct value of ``key`` to its place, from 0, among the sorted values, as int column ``index``.

    The index thus depends on the values alone, not on how the rows are partitioned.
    """
    distinct = reliable_checkpoint(keys.select(key).where(F.col(key).isNotNull()).distinct().orderBy(key))
    placed = distinct.select(
        key,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    # One row per partition: bounded by the partition count, not by the data.
    sizes = sorted((r["_part"], r["_size"]) for r in placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size")).collect())
    starts, total = [], 0
    for part, size in sizes:
        starts.append((part, total))
        total += size
    offsets = keys.sparkSession.createDataFrame(starts, "_part int, _offset bigint")
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    numbered = placed.join(F.broadcast(offsets), "_part").select(
        key, (F.col("_offset") + position).alias("_ix")
    )
    guarded = F.when(F.col("_ix") > INT_MAX, F.raise_error(F.lit("more keys than a 32-bit index holds"))).otherwise(
        F.col("_ix")
    )
    return numbered.select(key, guarded.cast("int").alias(index))
