"""Language identification with n-gram filters that answer for all languages at once.

One Bloom filter per language is stored bit-sliced: each slot of the table
holds a bitmask with one bit per language (in several tables where there are
over 64 languages), so combining an n-gram's slots with AND gives every language that has it.  A text's n-grams are counted per
language; the counts are corrected for the share of hits that each filter
gives by chance, and the highest corrected share decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.llm.rows import bounded_sample, map_texts

#: Labelled texts per language that the filters are built from, at most (about).
SAMPLE = 1_000
#: Bytes per n-gram, n-grams kept per language, slots of the table, and slots per n-gram.
GRAM, KEPT, SLOT_BITS, HASHES = 4, 20_000, 20, 3
#: Language of a text without letters.
UNKNOWN = "und"
_FACTORS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)
_LETTER = re.compile(r"[^\W\d_]")


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of lower-cased texts as numbers, with the place where each text's begin."""
    parts = [b" " * (GRAM - 1) + t.lower() + b" " for t in texts]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    flat = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint32)
    found = np.zeros(max(0, len(flat) - GRAM + 1), np.uint32)
    for i in range(GRAM):
        found = found << np.uint32(8) | flat[i : i + len(found)]
    return found, np.cumsum(sizes) - sizes


class Filters:
    """Bit-sliced Bloom filters of the most frequent n-grams of each language."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        self.tables = [self._table([counts[x] for x in self.languages[at : at + 64]]) for at in range(0, len(self.languages), 64)]
        filled = [bits.mean() for table in self.tables for bits in self._by_language(table)]
        self.by_chance = np.array(filled[: len(self.languages)]) ** HASHES

    def _table(self, grams_of: list[np.ndarray]) -> np.ndarray:
        table = np.zeros(1 << SLOT_BITS, np.uint64)
        for bit, found in enumerate(grams_of):
            for slot in self._slots(found):
                table[slot] |= np.uint64(1 << bit)
        return table.astype(next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if len(grams_of) <= 8 * np.dtype(t).itemsize))

    @staticmethod
    def _by_language(masks: np.ndarray) -> Iterator[np.ndarray]:
        """For each bit of the masks, 0 or 1 per mask."""
        one = masks.dtype.type(1)
        return (masks >> masks.dtype.type(bit) & one for bit in range(8 * masks.dtype.itemsize))

    @staticmethod
    def _slots(found: np.ndarray) -> list[np.ndarray]:
        return [(found * np.uint32(f)) >> np.uint32(32 - SLOT_BITS) for f in _FACTORS[:HASHES]]

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        """The language of each text and its part in the corrected shares of all languages."""
        names, scores = [], []
        for at in range(0, len(texts), 256):
            some = texts[at : at + 256]
            found, starts = grams(some)
            slots, hits = self._slots(found), []
            for table in self.tables:
                masks = np.bitwise_and.reduce([table[slot] for slot in slots])
                hits += [np.add.reduceat(bits.astype(np.int32), starts) for bits in self._by_language(masks)]
            share = np.array(hits[: len(self.languages)]).T / np.diff(starts, append=len(found))[:, None]
            share = np.clip((share - self.by_chance) / (1 - self.by_chance), 0, None)
            best = share.argmax(1)
            part = share.max(1) / np.maximum(share.sum(1), 1e-12)
            for text, b, p in zip(some, best, part):
                # The pattern also matches number signs such as a half.
                known = any(m[0].isalpha() for m in _LETTER.finditer(text.decode()))
                names.append(self.languages[b] if known else UNKNOWN)
                scores.append(float(p) if known else 0.0)
        return names, scores


def learn_filters(labelled: DataFrame, sample: int = SAMPLE) -> Filters:
    """Build the filters from rows with ``doc_id``, ``text`` and a non-null ``lang``.

    N-grams are counted on a bounded sample of each language, spread over the tasks;
    the driver gets the ``KEPT`` most frequent ones of each, ties to the smaller number.
    """
    chosen = bounded_sample(labelled.where("lang is not null and text is not null"), "lang", "doc_id", sample)

    def count(batches):
        import pandas as pd

        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found, often = np.unique(grams([t.encode() for t in texts])[0], return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": found.astype(np.int64), "n": often})

    counts = chosen.select("lang", "text").mapInPandas(count, "lang string, gram bigint, n bigint")
    often = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(often)).where(F.col("rank") <= KEPT)
    return Filters({lang: x["gram"].to_numpy().astype(np.uint32) for lang, x in top.select("lang", "gram").toPandas().groupby("lang")})


def identify(docs: DataFrame, filters: Filters, keys: list[str]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1); a null text or one without letters is ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def make():
        def apply(texts: list[bytes]) -> dict[str, list]:
            names, scores = shared.value.predict(texts) if shared.value.languages else ([UNKNOWN] * len(texts), [0.0] * len(texts))
            return {"lang_pred": names, "score": scores}

        return apply

    return map_texts(docs, keys, make, "lang_pred string, score double")
