"""Removal of text that repeats, by prefix-free parsing.

A rolling hash picks trigger positions by content alone: of every window of
``LENGTH`` bytes, the least hash among its short strings.  Triggers cut the
corpus into overlapping phrases, so that every window lies in exactly one
phrase and equal windows lie at equal places around equal triggers.  Then

1. phrases that are equal form one entry of the *dictionary*; all windows of
   every occurrence but the first (in corpus order, which the parse keeps) repeat;
2. different phrases around the same trigger may still share windows.  Their
   suffixes are sorted and each but the first in corpus order repeats.

Both sorts are split over tasks by hashes of content.  Occurrences within one
batch of texts are resolved where they are read, so that a passage which
half the corpus repeats sends one row per batch, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from tagloom.llm.rows import written

#: Bytes of a string whose repetition is removed, and of the strings that triggers are chosen by.
LENGTH, TRIGGER = 100, 32
#: Bytes of phrases or windows that are sorted at a time, on average.
SORTED_BYTES = 128_000_000
#: Bytes hashed at a time, and bits that number the places in such a buffer.
BUFFER, PLACE_BITS = 1_000_000, 21

_U = np.uint64
_SPREAD = _U(0xBF58476D1CE4E5B9)
#: Columns that are shipped between tasks: phrases with their triggers, and single windows.
_PHRASE = {"trigger": "<u4", "phrase": "<u8", "doc_id": "<i8", "sum": "<i8", "first": "<i4", "size": "<u1", "lead": "<u1", "before": "<u2", "after": "<u2"}
_WINDOW = {"window": "<u8", "check": "<u4", "doc_id": "<i8", "sum": "<i8", "first": "<i4"}
_MARK = "doc_id bigint, sum bigint, first int, last int, open boolean"


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the 256 bytes, and powers of an odd base with their inverses."""
    values = np.random.Generator(np.random.PCG64(20)).integers(0, 2**64, 256, np.uint64)
    base = 0xD6E8FEB86659FD93
    size = 1 << PLACE_BITS
    return values, _powers(base, size), _powers(pow(base, -1, 1 << 64), size)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < size:
        out = np.concatenate([out, out * _U(pow(base, len(out), 1 << 64))])
    return out[:size]


def _rolling(text: np.ndarray) -> np.ndarray:
    """A hash of the ``TRIGGER`` bytes from each place on, by doubling the hashed length."""
    h, step = _tables()[0][text], 1
    while step < TRIGGER:
        h = h[:-step] * _U(0x9E3779B97F4A7C15 + 2 * step) + h[step:]
        step *= 2
    h ^= h >> _U(29)
    h *= _SPREAD
    h ^= h >> _U(32)
    return h


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of ``width`` values from each place on."""
    have = 1
    while 2 * have <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    return np.minimum(x[: len(x) - (width - have)], x[width - have :]) if have < width else x


class Buffer:
    """Some documents' bytes in one array; very long ones come in slices that overlap by a window."""

    def __init__(self, units: list[tuple[int, int, bytes]]):
        self.doc = np.array([u[0] for u in units])
        self.base = np.array([u[1] for u in units])
        sizes = np.array([len(u[2]) for u in units])
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.text = np.frombuffer(b"".join([u[2] for u in units]), np.uint8)

    @classmethod
    def over(cls, texts: list[bytes]) -> Iterator[Buffer]:
        units, size = [], 0
        for doc, text in enumerate(texts):
            for at in range(0, max(1, len(text) - LENGTH + 1), BUFFER):
                part = text[at : at + BUFFER + LENGTH - 1]
                if len(part) < LENGTH:
                    continue
                if size + len(part) > BUFFER + LENGTH - 1:
                    yield cls(units)
                    units, size = [], 0
                units.append((doc, at, part))
                size += len(part)
        if units:
            yield cls(units)

    def prefix_sums(self) -> np.ndarray:
        values, powers, _ = _tables()
        sums = np.zeros(len(self.text) + 1, np.uint64)
        np.cumsum((values[self.text] ^ _U(0x5851F42D4C957F2D)) * powers[: len(self.text)], out=sums[1:])
        return sums

    def locate(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The document and the place in it of places in the buffer."""
        unit = np.searchsorted(self.starts, at, "right") - 1
        return self.doc[unit], (self.base[unit] + at - self.starts[unit]).astype(np.int32)

    def phrases(self) -> dict[str, np.ndarray]:
        """The parse: one row per phrase, in text order."""
        h = _rolling(self.text)
        ranked = (h >> _U(PLACE_BITS) << _U(PLACE_BITS)) | np.arange(len(h), dtype=np.uint64)
        trigger = (_least(ranked, LENGTH - TRIGGER + 1) & _U((1 << PLACE_BITS) - 1)).astype(np.int64)
        inside = np.zeros(len(trigger) + 1, np.int8)
        inside[self.starts] += 1
        inside[self.ends - LENGTH + 1] -= 1
        window = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
        trigger = trigger[window]
        cut = np.flatnonzero(np.diff(trigger, prepend=-1))
        first, last, at = window[cut], window[np.append(cut[1:], len(window)) - 1], trigger[cut]
        sums, back = self.prefix_sums(), _tables()[2]
        content = (sums[last + LENGTH] - sums[first]) * back[first]
        shape = ((at - first) << 8 | (last - first)).astype(np.uint64)
        unit = np.searchsorted(self.starts, at, "right") - 1
        beside = lambda place, there: np.where(there, (h[np.clip(place, 0, len(h) - 1)] >> _U(48)) | _U(1), _U(0)).astype("<u2")
        doc, start = self.locate(first)
        return {
            # Triggers are told apart by 32 bits, 0 being none; equal phrases agree in 64 more.
            "trigger": np.maximum(h[at] >> _U(32), 1).astype(np.uint32),
            "phrase": content ^ (shape * _SPREAD),
            "doc": doc,
            "first": start,
            "size": (last - first).astype("<u1"),
            "lead": (at - first).astype("<u1"),
            # Any window reaches TRIGGER bytes beyond its trigger on one side at least.
            "before": beside(at - TRIGGER, at - TRIGGER >= self.starts[unit]),
            "after": beside(at + TRIGGER, at + 2 * TRIGGER <= self.ends[unit]),
        }


def _ship(rows: dict[str, np.ndarray], kinds: dict[str, str]) -> bytes:
    """Columns as bytes; the first bytes of all numbers come first, then the second ones, as that packs better."""
    return b"".join(np.ascontiguousarray(rows[k].astype(t)).view(np.uint8).reshape(len(rows[k]), -1).T.tobytes() for k, t in kinds.items())


def _unship(parts: list[bytes], kinds: dict[str, str]) -> dict[str, np.ndarray]:
    width = sum(np.dtype(t).itemsize for t in kinds.values())
    found: dict[str, list] = {k: [] for k in kinds}
    for part in parts:
        n, at = len(part) // width, 0
        for k, t in kinds.items():
            size = np.dtype(t).itemsize
            plane = np.frombuffer(part, np.uint8, n * size, at).reshape(size, n)
            found[k].append(np.ascontiguousarray(plane.T).view(t).ravel())
            at += n * size
    return {k: np.concatenate(v) for k, v in found.items()}


def _groups(*keys: np.ndarray) -> np.ndarray:
    """Whether each row of sorted keys begins a group."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return new


def _later(new: np.ndarray, *place: np.ndarray) -> np.ndarray:
    """Whether each row lies elsewhere than the first row of its group."""
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = np.zeros(len(new), bool)
    for p in place:
        later |= p != p[head]
    return later


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, list[bytes]]]:
    """Batches of (doc_id, sum, text, ...) in corpus order; documents too short to hold a window are left out."""
    for batch in batches:
        batch = batch.filter(pa.compute.greater_equal(pa.compute.binary_length(batch["text"]), LENGTH))
        if batch.num_rows:
            batch = batch.sort_by([("doc_id", "ascending"), ("sum", "ascending")])
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            yield batch, ids, batch["sum"].to_numpy(zero_copy_only=False), batch["text"].to_pylist()


def _deal(rows: dict[str, np.ndarray], kinds: dict[str, str], to: np.ndarray, tasks: int) -> pa.RecordBatch:
    """Rows as one binary value for each task that some of them go to."""
    task = (to % _U(tasks)).astype(np.int64)
    order = np.argsort(task, kind="stable")
    edges = np.searchsorted(task[order], np.arange(tasks + 1))
    some = [t for t in range(tasks) if edges[t] < edges[t + 1]]
    rows = {k: rows[k][order] for k in kinds}
    parts = [_ship({k: v[edges[t] : edges[t + 1]] for k, v in rows.items()}, kinds) for t in some]
    return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(parts, pa.binary())], ["task", "part"])


def _merge(found: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {k: np.concatenate([f[k] for f in found]) for k in found[0]}


def _parse(tasks: int):
    """Ship every batch's phrases; later occurrences within it are shipped as already resolved, with trigger 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, sums, texts in _batches(batches):
            rows = _merge([b.phrases() for b in Buffer.over(texts)])
            order = np.lexsort((rows["phrase"], rows["trigger"]))
            new = _groups(rows["trigger"][order], rows["phrase"][order])
            doc = rows.pop("doc")
            rows |= {"doc_id": ids[doc], "sum": sums[doc]}
            again = np.zeros(len(doc), bool)
            again[order] = _later(new, rows["doc_id"][order], rows["sum"][order], rows["first"][order])
            # Resolved rows are dealt by document, as they need no partner.
            to = np.where(again, rows["sum"].view(np.uint64), rows["trigger"])
            rows["trigger"][again] = 0
            yield _deal(rows, _PHRASE, to, tasks)

    return run


def _marks(rows: dict[str, np.ndarray], first: np.ndarray, last: np.ndarray, still_open: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame(
        {"doc_id": rows["doc_id"], "sum": rows["sum"], "first": first, "last": last, "open": still_open}
    )


def _resolve_phrases(parts: pd.DataFrame) -> pd.DataFrame:
    """Mark the windows of repeated phrases, and leave open those that different phrases may share."""
    rows = _unship(parts["part"].tolist(), _PHRASE)
    order = np.lexsort((rows["first"], rows["sum"], rows["doc_id"], rows["phrase"], rows["trigger"]))
    rows = {k: v[order] for k, v in rows.items()}
    local = rows["trigger"] == 0
    new = _groups(rows["trigger"], rows["phrase"])
    again = local | _later(new, rows["doc_id"], rows["sum"], rows["first"])
    entry = np.flatnonzero(new & ~local)  # the dictionary
    shared = np.zeros((2, len(local)), bool)
    for side, name in enumerate(("before", "after")):
        near = rows[name][entry]
        by = np.lexsort((near, rows["trigger"][entry]))
        head = _groups(rows["trigger"][entry][by], near[by])
        alone = head & np.append(head[1:], True)
        shared[side, entry[by]] = ~alone & (near[by] > 0)
    # Windows that reach far on one side only need a partner that shares that side.
    trigger = rows["first"] + rows["lead"]
    first = np.where(shared[0] | again, rows["first"], np.maximum(rows["first"], trigger - (LENGTH - 2 * TRIGGER)))
    last = rows["first"] + rows["size"]
    last = np.where(shared[1] | again, last, np.minimum(last, trigger - TRIGGER))
    is_open = (shared[0] | shared[1]) & ~again & (first <= last)
    told = again | is_open
    return _marks({k: rows[k][told] for k in ("doc_id", "sum")}, first[told], last[told], is_open[told])


def _open_windows(tasks: int):
    """Ship the windows of phrases that are still open, by content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, sums, texts in _batches(batches):
            spans = batch["spans"].to_pylist()
            found = []
            back = _tables()[2]
            for buffer in Buffer.over(texts):
                total = buffer.prefix_sums()
                first, last = [], []
                for doc, base, start, end in zip(buffer.doc, buffer.base, buffer.starts, buffer.ends):
                    for span in spans[doc]:
                        a, b = max(span["first"] - base, 0), min(span["last"] - base, end - start - LENGTH)
                        if a <= b:
                            first.append(start + a)
                            last.append(start + b)
                if not first:
                    continue
                first, last = np.array(first), np.array(last)
                size = last - first + 1
                at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                window = (total[at + LENGTH] - total[at]) * back[at]
                h = _rolling(buffer.text)
                check = (h[at] ^ (h[at + LENGTH - TRIGGER] * _SPREAD) ^ (h[at + LENGTH // 2] >> _U(7))) >> _U(32)
                doc, start = buffer.locate(at)
                found.append({"window": window ^ (window >> _U(31)), "check": check.astype("<u4"), "doc_id": ids[doc], "sum": sums[doc], "first": start})
            if found:
                rows = _merge(found)
                yield _deal(rows, _WINDOW, rows["window"], tasks)

    return run


def _resolve_windows(parts: pd.DataFrame) -> pd.DataFrame:
    rows = _unship(parts["part"].tolist(), _WINDOW)
    order = np.lexsort((rows["first"], rows["sum"], rows["doc_id"], rows["check"], rows["window"]))
    rows = {k: v[order] for k, v in rows.items()}
    again = _later(_groups(rows["window"], rows["check"]), rows["doc_id"], rows["sum"], rows["first"])
    rows = {k: v[again] for k, v in rows.items()}
    # Windows side by side become one mark.
    order = np.lexsort((rows["first"], rows["sum"], rows["doc_id"]))
    rows = {k: v[order] for k, v in rows.items()}
    head = _groups(rows["doc_id"], rows["sum"], rows["first"] - np.arange(len(order)))
    tail = np.append(head[1:], True)[: len(head)]
    last = rows["first"][tail]
    rows = {k: v[head] for k, v in rows.items()}
    return _marks(rows, rows["first"], last, np.zeros(len(last), bool))


def _whole_characters(text: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Mark all bytes of the UTF-8 characters that have a marked byte."""
    character = np.cumsum((text & 0xC0) != 0x80)
    hit = np.zeros(len(text) + 1, bool)
    hit[character[out]] = True
    return hit[character]


def _cut(batches: Iterator[pa.RecordBatch], whole_characters: bool = False) -> Iterator[pa.RecordBatch]:
    """Take the marked windows out of every text."""
    for batch in batches:
        kept, removed, spans = [], [], []
        offsets = batch["spans"].offsets.to_numpy()
        values = batch["spans"].values
        first, last = (values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        for i, text in enumerate(batch["text"].to_pylist()):
            a, b = offsets[i], offsets[i + 1]
            if a == b:
                kept.append(text), removed.append(0), spans.append(0)
                continue
            edge = np.zeros(len(text) + 1, np.int32)
            np.add.at(edge, first[a:b], 1)
            np.add.at(edge, last[a:b] + LENGTH, -1)
            out = np.cumsum(edge[:-1]) > 0
            letters = np.frombuffer(text, np.uint8)
            if whole_characters:
                out = _whole_characters(letters, out)
            kept.append(letters[~out].tobytes())
            removed.append(int(out.sum()))
            spans.append(int(out[0]) + int((out[1:] & ~out[:-1]).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch["doc"], pa.compute.binary_length(batch["text"]).cast(pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["doc", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def _tasks(spark: SparkSession, size: int | None) -> int:
    """Into how many parts a sort of so many bytes is split: more data makes more parts, not larger ones."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(size or 0) // SORTED_BYTES))


def _identified(docs: DataFrame, *columns: Column) -> DataFrame:
    """Texts with what tells documents apart: the id and a 64-bit hash of the text.

    Where the id is missing, a second hash takes its place; it lies below all ids that are in use.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(bytearray()))
    missing = F.lit(-(1 << 63)) + F.shiftrightunsigned(F.xxhash64(text, F.lit("no id")), 2)
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), missing)
    return docs.select(*columns, doc_id.alias("doc_id"), F.xxhash64(text).alias("sum"), text.alias("text"))


def remove_repeats(docs: DataFrame, tasks: int | None = None, whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a ``LENGTH``-byte string that also starts earlier in the corpus.

    Corpus order is by ``doc_id``, then by place in the text; strings do not cross
    documents and are judged on the input.  Returns ``doc`` (a struct of all columns but
    ``text``), ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the
    remaining bytes.  A cut may split a character; with ``whole_characters``, what is left of it is removed too.

    A null text is empty.  Documents without an id come before all others, in an order of
    their own; ids must be above -2^62.  Rows that repeat both ``doc_id`` and text count as one document, so
    neither loses text to the other; rows that share only the ``doc_id`` are documents of their own.
    ``tasks`` is the number of parts that the sorts are split into, by default as many as the text needs.
    """
    spark = docs.sparkSession
    texts = _identified(docs)
    # A phrase takes up about as many bytes as it adds to the text.
    parts = tasks or _tasks(spark, texts.agg(F.sum(F.octet_length("text"))).first()[0])
    blobs = "task int, part binary"
    marks = written(texts.mapInArrow(_parse(parts), blobs).groupBy("task").applyInPandas(_resolve_phrases, _MARK))

    def by_doc(found: DataFrame) -> DataFrame:
        return found.groupBy("doc_id", "sum").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    unsure = marks.where("open")
    windows = unsure.agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0]
    parts = tasks or _tasks(spark, (windows or 0) * sum(np.dtype(t).itemsize for t in _WINDOW.values()))
    shipped = texts.join(by_doc(unsure), ["doc_id", "sum"]).mapInArrow(_open_windows(parts), blobs)
    more = shipped.groupBy("task").applyInPandas(_resolve_windows, _MARK)
    spans = by_doc(marks.where("not open").unionByName(more))
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    none = F.array().cast("array<struct<first:int,last:int>>")
    whole = _identified(docs, rest.alias("doc"))
    joined = whole.join(spans, ["doc_id", "sum"], "left").select("doc", "text", F.coalesce("spans", none).alias("spans"))
    kept = joined.select("doc").schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        kept = kept.add(name, LongType())
    kept = kept.add("kept", BinaryType())
    return joined.mapInArrow(partial(_cut, whole_characters=whole_characters), kept)
