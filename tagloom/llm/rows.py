"""Row plumbing that several operators share: numbering, Arrow batches and bounded samples."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.operators.ids import reliable_checkpoint
from tagloom.sources.store import checkpoint_dir

#: Bits that ``monotonically_increasing_id`` leaves for the row number within a partition.
_ROW_BITS = 33
#: Bytes of text that a task turns into Python objects at a time.
TEXT_AT_ONCE = 8_000_000


def with_position(rows: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Number the rows 0, 1, 2, ... in the given order, without a task that holds them all.

    The rows are sorted by range over many partitions and checkpointed; only one
    count per partition reaches the driver.  The sort samples its input, so give it
    checkpointed or cheap rows.
    """
    placed = reliable_checkpoint(rows.orderBy(*order)).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono")
    )
    counts = sorted((r["_part"], r["count"]) for r in placed.groupBy("_part").count().collect())
    starts, total = [], 0
    for part, count in counts:
        starts.append((part, total - (part << _ROW_BITS)))
        total += count
    offsets = rows.sparkSession.createDataFrame(starts, "_part int, _shift bigint")
    numbered = placed.join(F.broadcast(offsets), "_part")
    return numbered.select(*rows.columns, (F.col("_mono") + F.col("_shift")).alias(name))


def text_parts(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches where their texts pass ``TEXT_AT_ONCE`` bytes, so that few of them are copied at a time."""
    import pyarrow.compute as pc

    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype("int64")
        part = sizes.cumsum() // TEXT_AT_ONCE
        cuts = [0, *((part[1:] != part[:-1]).nonzero()[0] + 1).tolist(), len(part)]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame, keys: list[str], make: Callable[[], Callable[[list[bytes]], dict[str, list]]], schema: str
) -> DataFrame:
    """Apply a function of whole UTF-8 texts to every document, batch by batch.

    ``make`` runs once per task and returns the function, so that it can build what
    it needs there.  The function gets the texts of an Arrow batch (a null text as an
    empty one) and returns the new columns, named and typed by ``schema``.  If ``text``
    itself is among the ``keys``, it is sent to the tasks once.
    """
    out = docs.select(*keys).schema
    for field in docs.sparkSession.createDataFrame([], schema).schema:
        out = out.add(field)
    names = [f.name for f in out]
    at = keys.index("text") if "text" in keys else len(keys)
    sent = docs.select(*keys) if "text" in keys else docs.select(*keys, F.col("text").cast("binary").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        apply, arrow = make(), to_arrow_schema(out)
        for batch in text_parts(batches, at):
            new = apply([t or b"" for t in batch.column(at).cast(pa.binary()).to_pylist()])
            columns = [batch.column(i) for i in range(len(keys))] + [
                pa.array(new[n], type=arrow.field(n).type) for n in names[len(keys) :]
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return sent.mapInArrow(run, out)


def bounded_sample(rows: DataFrame, stratum: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``stratum``, chosen by a hash of ``key``.

    All rows are taken where there are no more than that.  The choice depends on the
    keys alone, not on how the rows are partitioned.
    """
    sizes = {r[stratum]: r["count"] for r in rows.groupBy(stratum).count().collect()}
    share = F.lit(0.0)
    for value, count in sizes.items():
        share = F.when(F.col(stratum).eqNullSafe(F.lit(value)), F.lit(min(1.0, most / count))).otherwise(share)
    point = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(point < share)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[list[str], list[int]]:
    """Texts and their labels (0 or 1) for about ``most`` rows of each label, on the driver, in order of ``doc_id``.

    The labels are sampled first.  That sample is small whatever the tables' sizes, so
    it is sent to the documents and no text is shuffled.  A null text is an empty one.
    """
    chosen = bounded_sample(labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()), label, "doc_id", most)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", label)), "doc_id").collect()
    found.sort(key=lambda r: (r.doc_id, r.text or "", r[label]))
    return [r.text or "" for r in found], [r[label] for r in found]


def written(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as a Parquet table in the shared checkpoint folder and read it back.

    Like a checkpoint, this cuts the lineage and survives lost executors, but the
    files are compressed and read column by column.  They stay until that folder is cleaned.
    """
    shared = checkpoint_dir(rows.sparkSession)
    if shared is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = f"{shared}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
