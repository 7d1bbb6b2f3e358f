"""Audit of how the sources of a language differ in the words they use.

A translate table lowers A-Z and blanks everything else in ASCII that is not
a letter, so one pass and one split give a text's terms.  A counter per
document gives their frequencies; tasks add them up per language and source
and hand on sparse counts.  From these, every source gets its distance to
each other source of its language and the terms that set it apart.

Probabilities are whole billionths, smoothed so that none is zero, and all
arithmetic is exact.  Results therefore do not depend on how rows are split.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.llm.rows import text_parts, written

#: Documents of a language that a term occurs in, at least, to be compared.
LEAST_DOCUMENTS = 10
#: Terms listed per source.
TOP_TERMS = 10
#: Different terms whose counts a task holds before it hands them on.
HELD_TERMS = 500_000
#: Probabilities (sources times terms) that are compared at a time.
BLOCK = 50_000

_TERMS = bytes(b | 0x20 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_GROUP = ["lang", "source"]


def terms(text: bytes) -> list[bytes]:
    """Runs of letters A-Z, in lower case, and of all characters beyond ASCII."""
    return text.translate(_TERMS).split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per language, source and term of a task's documents.

    Each language and source also gets a row for the empty term, so that none without terms is lost.
    """
    documents, uses, held = defaultdict(Counter), defaultdict(Counter), 0

    def handed_on() -> pa.RecordBatch:
        rows = [(*group, term, n, uses[group][term]) for group, found in documents.items() for term, n in found.items()]
        documents.clear(), uses.clear()
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays(columns, [*_GROUP, "term", "documents", "uses"])

    for batch in text_parts(batches, 2):
        for lang, source, text in zip(*[c.to_pylist() for c in batch.columns]):
            group, found = (lang, source), Counter(terms(text))
            before = len(documents[group])
            documents[group].update([b"", *found])
            uses[group].update(found)
            held += len(documents[group]) - before
            if held > HELD_TERMS:
                yield handed_on()
                held = 0
    if documents:
        yield handed_on()


def term_counts(docs: DataFrame) -> DataFrame:
    """``documents`` with a term and its ``uses`` per ``lang``, ``source`` and ``term``; nulls count as ''.

    The empty term stands for the documents themselves.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*_GROUP, "text")])
    found = rows.select(*_GROUP, F.col("text").cast("binary")).mapInArrow(
        _counted, "lang string, source string, term binary, documents bigint, uses bigint"
    )
    return found.groupBy(*_GROUP, "term").agg(F.sum("documents").alias("documents"), F.sum("uses").alias("uses"))


def _billionths(uses: Column) -> Column:
    """A term's smoothed probability in a group with ``total`` uses of ``kept`` terms."""
    share = F.call_function("div", F.lit(1_000_000_000).cast("decimal(10,0)") * (uses + 2).cast("decimal(20,0)"), F.col("total") + 2 * F.col("kept"))
    return F.lit(1) + F.when(F.col("kept") > 0, share).otherwise(0)


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _distances(block: pd.DataFrame) -> pd.DataFrame:
    """Sums over a block of terms for each two sources of a language.

    Rows without a term give the probability that a source has for terms it does not use.
    """
    sources = block[block["term"].isna()].sort_values("source")
    block = block[block["term"].notna()]
    names = sources["source"].to_numpy()
    code, found = pd.factorize(block["term"])
    p = np.repeat(sources["p"].to_numpy(np.int64)[:, None], len(found), 1)
    p[np.searchsorted(names, block["source"].to_numpy()), code] = block["p"].to_numpy(np.int64)
    out = []
    for i, name in enumerate(names[:-1]):
        value = ((p[i + 1 :] - p[i]) ** 2 // (p[i + 1 :] + p[i])).sum(1)
        out.append(pd.DataFrame({"lang": sources["lang"].iloc[0], "source": name, "item": names[i + 1 :], "value": value}))
    return pd.concat(out) if out else pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})


def compare_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far the sources of each language are apart, and by which terms.

    Terms in at least ``least`` documents of a language are compared.  With p and q the
    probabilities of a term in billionths, its value is (p - q)^2 / (p + q), rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part 'pair' the item is
    another source of the language and the value is the sum over all terms; in part 'term' the items are
    the ``top`` terms that the source uses more than its language does, with their values.

    A null text, language or source counts as ''.  A language without common terms has distances of 0.
    Repeated rows are documents of their own; equal values are ranked by item, in the order of its bytes.
    """
    counts = written(term_counts(docs))
    used = counts.where(F.octet_length("term") > 0)
    common = used.groupBy("lang", "term").agg(F.sum("documents").alias("n"), F.sum("uses").alias("in_lang")).where(F.col("n") >= least)
    common = written(common.drop("n"))
    size = common.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("in_lang").alias("total"))
    kept = written(used.join(common, ["lang", "term"]).select(*_GROUP, "term", "uses", "in_lang"))
    own = kept.groupBy(*_GROUP).agg(F.sum("uses").alias("total"))
    groups = counts.select(*_GROUP).distinct().join(own, _GROUP, "left").join(size.drop("total"), "lang", "left")
    groups = written(groups.select(*_GROUP, F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("kept", F.lit(0)).alias("kept")))

    known = kept.join(groups, _GROUP).withColumn("p", _billionths(F.col("uses")))
    in_lang = size.withColumnRenamed("total", "_total").drop("kept")
    q = known.drop("total").join(in_lang, "lang").withColumnRenamed("_total", "total").withColumn("q", _billionths(F.col("in_lang")))
    words = q.where("p > q").select(*_GROUP, F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), _apart(F.col("p"), F.col("q")).alias("value"))

    # Every block of terms holds all sources of a language, so their number decides how many terms it takes.
    blocks = groups.groupBy("lang").agg((F.lit(1) + F.floor(F.count("*") * F.max("kept") / BLOCK)).cast("int").alias("blocks"))
    place = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block")
    dense = known.join(blocks, "lang").select(*_GROUP, "term", "p", place)
    unused = groups.join(blocks, "lang").select(
        *_GROUP, F.lit(None).cast("binary").alias("term"), _billionths(F.lit(0)).alias("p"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    )
    parts = dense.unionByName(unused).groupBy("lang", "block").applyInPandas(_distances, "lang string, source string, item string, value bigint")
    sums = parts.groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))
    ways = F.explode(F.array(*[F.struct(F.col(a).alias("source"), F.col(b).alias("item")) for a, b in (("source", "item"), ("item", "source"))]))
    pairs = sums.select("lang", ways.alias("way"), "value").select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value")

    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, words)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))
