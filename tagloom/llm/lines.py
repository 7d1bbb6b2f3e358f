"""Removal of lines that several documents share, in a way that can be undone.

Two tables hold what is known of a corpus: each *reference* says that a
document has a line, and each *count* says in how many documents a line
occurs and which is the last of them.  Lines are matched by 128-bit digests.
Documents can be added to the index and taken out again; the counts stay
exact either way, so a line comes back where the documents that it was
shared with are gone.

Most lines are in one document only.  Cuckoo filters, one per shard of the
digests, hold the few that are in enough documents, so that only references to
those are looked up in the counts.  The filters follow every change: lines
enter them and leave them as their counts pass the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from tagloom.llm.rows import text_parts, written

#: Buckets of a shard's filter, places per bucket, and lines that a shard holds at most on average.
BUCKETS, PLACES, SHARD_LINES = 1 << 17, 4, 400_000
#: Share of the places that can be filled, and rounds in which displaced fingerprints look for a place.
FULLEST, ROUNDS = 0.95, 500
#: Filters (of a megabyte each) that are sent to every task; with more, all references are looked up.
SENT_FILTERS = 64
#: A line with over this share of all references is looked up without a shuffle; there are fewer than 10,000 of them.
HOT_SHARE = 1e-4

_SPACE = b" \t\n\v\f\r"
#: Bytes that continue a character.
_INNER = bytes(range(0x80, 0xC0))
_LINE = ["hi", "lo"]


class CuckooFilter:
    """A set of 64-bit hashes, kept as 16-bit fingerprints, that may also say yes to others.

    Each fingerprint lies in one of two buckets; either can be told from the
    other and the fingerprint alone.  A filter that has no place left says yes to all.
    """

    def __init__(self, table: bytes | None = None):
        table = bytes(2 * BUCKETS * PLACES) if table is None else table
        self.table = np.frombuffer(bytearray(table), np.uint16).reshape(-1, PLACES)

    @staticmethod
    def _at(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = hashes.view(np.uint64)
        mark = np.maximum(hashes & np.uint64(0xFFFF), 1).astype(np.uint16)
        return mark, (hashes >> np.uint64(16)).astype(np.int64) % BUCKETS

    @staticmethod
    def _other(mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (mark.astype(np.int64) * 0x5BD1 % BUCKETS)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.table):
            return np.ones(len(hashes), bool)
        mark, bucket = self._at(hashes)
        here, there = self.table[bucket], self.table[self._other(mark, bucket)]
        return ((here == mark[:, None]) | (there == mark[:, None])).any(1)

    def add(self, hashes: np.ndarray) -> None:
        """Take in hashes that are not in the filter yet."""
        if np.count_nonzero(self.table) + len(hashes) > FULLEST * self.table.size:
            self.table = self.table[:0]
        mark, bucket = self._at(hashes)
        random = np.random.default_rng(len(hashes))
        for _ in range(ROUNDS):
            if not len(mark) or not len(self.table):
                return
            # One fingerprint per bucket and round; the others try their other bucket next.
            _, now = np.unique(bucket, return_index=True)
            waits = np.ones(len(mark), bool)
            waits[now] = False
            at, row = bucket[now], self.table[bucket[now]]
            free = row == 0
            place = np.where(free.any(1), free.argmax(1), random.integers(0, PLACES, len(now)))
            moved = row[np.arange(len(now)), place]
            self.table[at, place] = mark[now]
            out = moved > 0
            mark, bucket = np.append(mark[waits], moved[out]), np.append(bucket[waits], at[out])
            bucket = self._other(mark, bucket)
        if len(mark):
            self.table = self.table[:0]

    def remove(self, hashes: np.ndarray) -> None:
        """Take out hashes that were added before."""
        mark, bucket = self._at(hashes)
        while len(mark) and len(self.table):
            # Equal fingerprints of the same buckets go one at a time.
            other = self._other(mark, bucket)
            _, now = np.unique(np.minimum(bucket, other) << 16 | mark, return_index=True)
            at = np.where((self.table[bucket[now]] == mark[now, None]).any(1), bucket[now], other[now])
            place = (self.table[at] == mark[now, None]).argmax(1)
            self.table[at, place] = 0
            mark, bucket = np.delete(mark, now), np.delete(bucket, now)


def _keys(text: bytes) -> list[bytes]:
    """What each line is compared by: without white space around it, A-Z in lower case."""
    return [line.strip(_SPACE) for line in text.lower().split(b"\n")]


def _digests(keys: list[bytes], least: int) -> list[bytes | None]:
    """A digest per line, None for those with fewer than ``least`` characters."""
    long = lambda k: len(k) >= least and (k.isascii() or len(k.translate(None, _INNER)) >= least)
    return [xxhash.xxh3_128_digest(k) if long(k) else None for k in keys]


def _doc_id(name: str = "doc_id"):
    return F.coalesce(F.col(name).cast("bigint"), F.lit(-(1 << 63)))


def references(docs: DataFrame, least: int) -> DataFrame:
    """One row (``hi``, ``lo``, ``doc_id``) per document and different line of at least ``least`` characters in it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 1):
            found = [{d for d in _digests(_keys(t or b""), least) if d} for t in batch.column(1).to_pylist()]
            halves = np.frombuffer(b"".join(d for digests in found for d in sorted(digests)), "<i8").reshape(-1, 2)
            owner = np.repeat(batch.column(0).to_numpy(), [len(digests) for digests in found])
            yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(owner)], [*_LINE, "doc_id"])

    texts = docs.select(_doc_id().alias("doc_id"), F.col("text").cast("binary"))
    return texts.mapInArrow(find, "hi bigint, lo bigint, doc_id bigint")


def _count(found: DataFrame) -> DataFrame:
    return found.groupBy(*_LINE).agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_doc"))


def _update_filter(_: tuple, old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    table = CuckooFilter(old["table"].iloc[0] if len(old) else None)
    enters = changes["enters"].to_numpy(bool)
    table.remove(changes["lo"].to_numpy(np.int64)[~enters])
    table.add(changes["lo"].to_numpy(np.int64)[enters])
    shard = (old if len(old) else changes)["shard"].iloc[0]
    return pd.DataFrame({"shard": [shard], "table": [table.table.tobytes()]})


@dataclass
class LineIndex:
    """References, counts and filters of a corpus; all are tables in shared storage.

    Changes give a new index and leave the old one usable.  Documents without an id
    share one place before all others.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    #: Documents that have to share a line, and its least length in characters.
    shared: int
    least: int

    @classmethod
    def empty(cls, docs: DataFrame, shared: int = 3, least: int = 20) -> LineIndex:
        """An index of no documents; ``docs`` only names the session."""
        make = docs.sparkSession.createDataFrame
        return cls(
            make([], "hi bigint, lo bigint, doc_id bigint"),
            make([], "hi bigint, lo bigint, documents bigint, last_doc bigint"),
            make([], "shard int, table binary"),
            *(0, shared, least),
        )

    def add(self, docs: DataFrame) -> LineIndex:
        """The index with more documents; their ids must be new to it."""
        new = written(references(docs, self.least))
        both = self.counts.withColumn("was", F.col("documents")).unionByName(_count(new).withColumn("was", F.lit(0)))
        counts = both.groupBy(*_LINE).agg(*[f(c).alias(c) for f, c in ((F.sum, "documents"), (F.max, "last_doc"), (F.sum, "was"))])
        return self._changed(self.references.unionByName(new), counts)

    def remove(self, ids: DataFrame) -> LineIndex:
        """The index without the documents whose ``doc_id`` is among ``ids``.

        Only lines of these documents are counted again.
        """
        ids = ids.select(_doc_id().alias("doc_id")).distinct()
        touched = self.references.join(ids, "doc_id", "left_semi").select(*_LINE).distinct()
        left = written(self.references.join(ids, "doc_id", "left_anti"))
        again = self.counts.join(touched, _LINE).select(*_LINE, F.col("documents").alias("was"))
        again = again.join(_count(left.join(touched, _LINE, "left_semi")), _LINE, "left")
        again = again.select(*_LINE, F.coalesce("documents", F.lit(0)).alias("documents"), "last_doc", "was")
        same = self.counts.join(touched, _LINE, "left_anti").withColumn("was", F.col("documents"))
        return self._changed(left, again.unionByName(same))

    def _changed(self, references: DataFrame, counts: DataFrame) -> LineIndex:
        counts = written(counts)
        common, was = F.col("documents") >= self.shared, F.col("was") >= self.shared
        shards, filters = self.shards, self.filters
        need = -(-counts.where(common).count() // SHARD_LINES)
        if need > shards:  # the filters are full: build larger ones
            shards, filters, was = max(need, 2 * shards), filters.limit(0), F.lit(False)
        if shards:
            changes = counts.where(common != was).select(
                F.pmod("hi", F.lit(shards)).cast("int").alias("shard"), "lo", common.alias("enters")
            )
            pairs = filters.groupBy("shard").cogroup(changes.groupBy("shard"))
            filters = written(pairs.applyInPandas(_update_filter, "shard int, table binary"))
        counts = counts.where("documents > 0").drop("was")
        return LineIndex(references, counts, filters, shards, self.shared, self.least)

    def _candidates(self) -> DataFrame:
        """References to lines that may be in enough documents."""
        if not 0 < self.shards <= SENT_FILTERS:
            return self.references
        tables, shards = {r.shard: bytes(r.table) for r in self.filters.collect()}, self.shards
        sent = self.references.sparkSession.sparkContext.broadcast(tables)

        def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = {shard: CuckooFilter(table) for shard, table in sent.value.items()}
            for batch in batches:
                hi, lo = (batch.column(c).to_numpy() for c in _LINE)
                may = np.zeros(len(hi), bool)
                for shard, one in filters.items():
                    mine = np.flatnonzero(hi % shards == shard)
                    may[mine] = one.holds(lo[mine])
                yield batch.filter(pa.array(may))

        return written(self.references.mapInArrow(test, self.references.schema))

    def superseded(self) -> DataFrame:
        """References to shared lines from all documents but the last that has the line."""
        found, common = self._candidates(), self.counts.where(F.col("documents") >= self.shared)
        total = self.counts.agg(F.sum("documents")).first()[0] or 0
        is_hot = F.col("documents") > HOT_SHARE * total
        hot = F.broadcast(common.where(is_hot).select(*_LINE, "last_doc"))
        rest = common.where(~is_hot).select(*_LINE, "last_doc")
        known = found.join(hot, _LINE).unionByName(found.join(hot, _LINE, "left_anti").join(rest, _LINE))
        return known.where("doc_id < last_doc").select("doc_id", *_LINE)


def _cut(least: int):
    """Take the listed lines out of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 1):
            n_lines, n_dropped, kept = [], [], []
            ends = (16 * batch.column(2).offsets.to_numpy().astype(np.int64)).tolist()
            halves = [batch.column(2).values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1)]
            digests = np.stack(halves, 1).astype("<i8").tobytes()
            for text, a, b in zip(batch.column(1).to_pylist(), ends, ends[1:]):
                lines = text.split(b"\n")
                n_lines.append(len(lines))
                if a < b:
                    gone = {digests[i : i + 16] for i in range(a, b, 16)}
                    lines = [x for x, d in zip(lines, _digests(_keys(text), least)) if d not in gone]
                    text = b"\n".join(lines)
                n_dropped.append(n_lines[-1] - len(lines))
                kept.append(text)
            counts = [pa.array(n, pa.int64()) for n in (n_lines, n_dropped)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(kept, pa.binary())], ["doc", "n_lines", "n_dropped", "kept"])

    return run


def drop_shared_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Drop lines that enough documents of ``index`` share, except from the last of these documents.

    ``docs`` are documents of the index, all or some.  Returns ``doc`` (a struct of all columns but
    ``text``), ``n_lines``, ``n_dropped`` and ``kept``, the other lines joined as they were, as bytes.

    A null text is an empty one, which has one empty line.  Rows with the same ``doc_id`` are
    treated alike, so each keeps a line of which that id is the last.  Documents without
    an id come before all others.  White space around a line and the case of A-Z do not matter.
    """
    # A document's list is no longer than its text.
    gone = index.superseded().groupBy("doc_id").agg(F.collect_list(F.struct(*_LINE)).alias("_gone"))
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(bytearray())).alias("text")
    texts = docs.select(_doc_id().alias("doc_id"), rest, text).join(gone, "doc_id", "left").select("doc", "text", "_gone")
    out = texts.select("doc").schema
    for name in ("n_lines", "n_dropped"):
        out = out.add(name, LongType())
    return texts.mapInArrow(_cut(index.least), out.add("kept", BinaryType()))
