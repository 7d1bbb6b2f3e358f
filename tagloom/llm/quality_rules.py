"""Quality rules whose thresholds follow the corpus.

Every text is measured whole.  Fixed rules reject texts that are too short or
mostly repeat themselves.  For the rest, the shares of symbols, capitals,
repeated words and repeated lines are compared with what is usual for the
text's language and source: mergeable quantile sketches hold each group's
distribution, and a text far above the group's quartiles is rejected.  A sketch
counts values by logarithmic buckets, so it is the same however texts are split over tasks.
The fewer texts a group has, the more its limit leans on that of its language,
and a language's on that of the corpus; no size switches from one to the other.

Junk must not raise the limit that it is held against.  An upper quartile that
lies much further from the median than the lower one counts as junk, so up to
half a group's texts may be bad.  For sources that are worse than that, the
medians of all groups, each weighing the same, set a ceiling.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.rows import map_texts
from tagloom.operators.ids import reliable_checkpoint

_SPACE = b" \t\n\v\f\r"
_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#*$%&|<>"
#: Bytes that continue a character.
_INNER = bytes(range(0x80, 0xC0))

#: A text is far out when it lies this many spreads above its group's upper quartile.
SPREADS = 4.0
#: An upper quartile is believed up to this many times the lower quartile's distance from the median.
SKEW = 2.0
#: No limit lies more than this many spreads above the usual group's median; sources differ more than the texts of one.
GROUP_SPREADS = 12.0
#: Least spread per share, so that a uniform group tolerates a stray symbol or a heading in capitals.
LEAST_SPREAD = {"symbols": 0.005, "capitals": 0.04, "repeats": 0.05, "lines": 0.05}
#: Relative width of the sketches' buckets.
BUCKET = 0.01
#: Rows at which a group's own limit weighs as much as the wider one that it leans on.
EVEN_ROWS = 20
#: Groups whose thresholds are sent to every task; more than these are joined by a shuffle.
BROADCAST_GROUPS = 100_000

_MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_capitals bigint, n_lines bigint"


def measure_text(text: bytes) -> tuple[int, ...]:
    """The counts named in ``_MEASURES`` for one text."""
    words = text.split()
    chars = len(text.translate(None, _SPACE + _INNER))
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    lines = [x for x in text.split(b"\n") if x.strip(_SPACE)]
    again = 0
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) < len(windows):
        number: dict = {}
        at = np.fromiter((number.setdefault(w, len(number)) for w in windows), np.int64, len(windows))
        hit = np.bincount(at)[at] > 1
        covered = np.zeros(len(words), bool)
        for i in range(3):
            covered[i : i + len(hit)] |= hit
        again = int(covered.sum())
    return len(words), chars, symbols, len(lines) - len(set(lines)), again, capitals, len(lines)


def measure(docs: DataFrame, carried: list[str]) -> DataFrame:
    """Measure every text (a null one as empty).

    The ``carried`` columns come along in the struct ``doc``, except that ``text`` stays a column of its own.
    """
    doc = F.struct(*[F.col(f"`{c}`") for c in carried if c != "text"]).alias("doc")
    rows = docs.select(doc, F.col("lang").alias("_lang"), F.col("source").alias("_source"), "text")
    keys = ["doc", "_lang", "_source", *(["text"] if "text" in carried else [])]

    def make():
        names = [x.split()[0] for x in _MEASURES.split(", ")]
        return lambda texts: dict(zip(names, map(list, zip(*map(measure_text, texts))))) or dict.fromkeys(names, [])

    return map_texts(rows, keys, make, _MEASURES)


def _shares() -> dict[str, Column]:
    per = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0)).cast("double")
    return {
        "symbols": per("n_symbols", "word_chars"),
        "capitals": per("n_capitals", "word_chars"),
        "repeats": per("n_repeat_words", "n_words"),
        "lines": per("n_dup_lines", "n_lines"),
    }


def base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _bucket(share: Column) -> Column:
    """The middle of a share's bucket; buckets are ``BUCKET`` wide in proportion, and shares under a millionth are 0."""
    step = math.log1p(BUCKET)
    return F.when(share >= 1e-6, F.round(F.exp(F.round(F.ln(share) / step) * step), 12)).otherwise(0.0)


def _quartiles(buckets: DataFrame, *by: str) -> DataFrame:
    """``n`` texts per group and, by name of the share, its quartiles."""
    each = [
        F.percentile(F.when(F.col("name") == n, F.col("value")), F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75)]), F.col("n")).alias(n)
        for n in LEAST_SPREAD
    ]
    # Every text has one value of each share.
    return buckets.groupBy(*by).agg((F.sum("n") / len(LEAST_SPREAD)).alias("n"), *each)


def thresholds(measured: DataFrame) -> DataFrame:
    """The highest usual value of each share per ``_lang`` and ``_source``, from the texts that pass the fixed rules."""
    names = list(LEAST_SPREAD)
    values = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), _bucket(c).alias("value")) for n, c in _shares().items()]))
    sketched = measured.where(~base_failed()).select("_lang", "_source", values.alias("share"))
    buckets = reliable_checkpoint(sketched.groupBy("_lang", "_source", "share.name", "share.value").agg(F.count("*").alias("n")))
    groups = reliable_checkpoint(_quartiles(buckets, "_lang", "_source"))
    languages = _quartiles(buckets, "_lang").select(F.col("_lang").alias("_of"), F.struct("n", *names).alias("wide"))
    corpus = _quartiles(buckets).where("n > 0").select(*[_limit(F.col(n), n).alias(n) for n in names]).first()
    corpus = corpus or dict.fromkeys(names, 1.0)  # no text passes the fixed rules
    found = groups.join(languages, groups["_lang"].eqNullSafe(languages["_of"]))
    ceiling = _ceiling(groups, names)
    limits = []
    for n in names:
        own, wide = (F.least(_limit(F.col(c), n), F.lit(ceiling[n])) for c in (n, f"wide.{n}"))
        language = _blend(wide, F.col("wide.n"), F.lit(min(corpus[n], ceiling[n])))
        limits.append(_blend(own, F.col("n"), language).alias(f"most_{n}"))
    return found.select(F.col("_lang").alias("_l"), F.col("_source").alias("_s"), *limits)


def _limit(quartiles: Column, name: str) -> Column:
    lower, middle, upper = (quartiles[i] for i in range(3))
    least = F.lit(LEAST_SPREAD[name])
    upper = F.least(upper, middle + F.greatest(SKEW * (middle - lower), least))
    return upper + SPREADS * F.greatest(upper - middle, least)


def _blend(own: Column, rows: Column, wider: Column) -> Column:
    """A limit drawn from so many rows, held back by a wider one."""
    return (rows * own + EVEN_ROWS * wider) / (rows + EVEN_ROWS)


def _ceiling(groups: DataFrame, names: list[str]) -> dict[str, float]:
    """The highest limit that any group may have, from the medians of all groups."""
    usual = groups.agg(*[F.percentile(F.col(n)[1], F.array(F.lit(0.25), F.lit(0.5))).alias(n) for n in names]).first()
    if usual is None or usual[names[0]] is None:
        return dict.fromkeys(names, 1.0)
    return {n: middle + GROUP_SPREADS * max(middle - lower, LEAST_SPREAD[n]) for n, (lower, middle) in usual.asDict().items()}


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured texts.

    Null languages and sources form groups of their own.
    """
    limits = reliable_checkpoint(thresholds(measured))
    if limits.count() <= BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    usual = F.lit(True)
    for name, share in _shares().items():
        usual = usual & (share <= F.coalesce(f"most_{name}", F.lit(1.0)))
    same = F.col("_lang").eqNullSafe(F.col("_l")) & F.col("_source").eqNullSafe(F.col("_s"))
    return (
        measured.join(limits, same, "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & usual)
        .drop("_l", "_s", *[f"most_{n}" for n in LEAST_SPREAD])
    )
