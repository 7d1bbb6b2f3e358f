"""Toxic language by a weighted lexicon.

Texts are folded first: accents go, and in words that mix scripts look-alike letters
become Latin ones, as do digits and signs that stand in for letters.  Words of other
scripts stay as they are; where a script puts no spaces, each two neighbours make a word.  An
Aho-Corasick automaton then finds all lexicon entries in one pass.  Entries
are beginnings of words with weights; phrases in which an entry is harmless
take its weight back.  The sum is set against the text's length.

Entries, phrases and weights are learned from labelled texts.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from tagloom.llm.rows import labelled_texts, map_texts

#: Labelled texts per label that the lexicon is learned from, at most (about).
SAMPLE = 3_000
#: Lengths of word beginnings that can be entries, besides whole words.
BEGINNINGS = range(4, 9)
#: An entry occurs in this many toxic texts and this share of them at least, and is this many times as common in them.
LEAST_TEXTS, LEAST_SHARE, LEAST_RATIO = 4, 0.005, 12.0

#: Letters of Greek and Cyrillic that look like Latin ones.
_ALIKE = str.maketrans("αβγεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧавекмнорстухіјѕԁАВЕКМНОРСТУХІЈЅ", "abyeikvoptuxABEZHIKMNOPTYXabekmhopctyxijsdABEKMHOPCTYXIJS")
#: A character beyond accented Latin ones, a word with Latin letters and Greek or Cyrillic ones, and what is no letter.
_OTHER_SCRIPT = re.compile("[^\x00-\u036f\u1e00-\u20cf]")
_MIXED = re.compile("(?=\\w*[A-Za-z])(?=\\w*[\u0370-\u052f])\\w+")
_NO_LETTER = re.compile(r"[\W\d_]")
#: Runs of scripts that are written without spaces: Thai to Myanmar, Khmer, kana and Han.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]+")
#: Digits and signs that stand for letters.
_STANDS_FOR = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
_STANDS_FOR_ANY = str.maketrans(_STANDS_FOR)
_PLAIN = bytes(
    ord(_STANDS_FOR.get(chr(b), chr(b).lower() if chr(b).isalpha() and b < 128 else " ")) for b in range(256)
)


def _pairs(run: re.Match) -> str:
    found = run[0]
    return " " + " ".join(found[i : i + 2] for i in range(max(1, len(found) - 1))) + " "


def fold(text: str) -> str:
    """Lower-case letters without accents, and spaces, with a space at both ends."""
    if text.isascii():
        return f" {text.encode().translate(_PLAIN).decode()} "
    if not _OTHER_SCRIPT.search(text):
        return f" {unicodedata.normalize('NFKD', text).encode('ascii', 'ignore').translate(_PLAIN).decode()} "
    text = _MIXED.sub(lambda word: word[0].translate(_ALIKE), text)
    text = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)).lower()
    text = _NO_LETTER.sub(" ", text.translate(_STANDS_FOR_ANY))
    return f" {_UNSPACED.sub(_pairs, text)} "


class Lexicon:
    """Weights of entries (beginnings of words and phrases), and how a sum becomes a probability."""

    def __init__(self, entries: dict[str, float], slope: float = 1.0, offset: float = 0.0):
        self.entries, self.slope, self.offset = entries, slope, offset
        self._automaton = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_automaton": None}

    def density(self, text: str) -> float:
        """The weights found per word of the text, on a scale that keeps one entry visible in a long one."""
        if not self.entries:
            return 0.0
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for entry, weight in self.entries.items():
                self._automaton.add_word(" " + entry, weight)
            self._automaton.make_automaton()
        folded = fold(text)
        total = sum(weight for _, weight in self._automaton.iter(folded))
        return max(total, 0.0) / math.sqrt(folded.count(" ") + 20)

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.density(text) + self.offset))))


def learn_lexicon(texts: list[str], toxic: np.ndarray) -> Lexicon:
    """Learn entries, exception phrases and the scale from texts and their labels (0 or 1)."""
    folded = [fold(t).split() for t in texts]
    seen = (Counter(), Counter())
    for words, label in zip(folded, toxic):
        distinct = set(words)
        found = {w + " " for w in distinct}
        for n in BEGINNINGS:
            found.update(w[:n] for w in distinct if len(w) >= n)
        seen[int(label)].update(found)
    sizes = [max(1, int((toxic == k).sum())) for k in (0, 1)]
    weight = lambda x: math.log((seen[1][x] + 0.5) / (sizes[1] + 1)) - math.log((seen[0][x] + 0.5) / (sizes[0] + 1))
    least = max(LEAST_TEXTS, LEAST_SHARE * sizes[1])
    strong = {x: w for x, n in seen[1].items() if n >= least and (w := weight(x)) >= math.log(LEAST_RATIO)}
    # Of entries that begin alike, the one that tells most stays, so that no word counts twice.
    entries: dict[str, float] = {}
    for x in sorted(strong, key=lambda x: (-seen[1][x] * strong[x], x)):
        if not any(x[:n] in entries for n in range(1, len(x))) and not any(e.startswith(x) for e in entries):
            entries[x] = strong[x]
    harmless = (Counter(), Counter())
    for words, label in zip(folded, toxic):
        for i, word in enumerate(words):
            hit = next((e for n in range(1, len(word) + 2) if (e := (word + " ")[:n]) in entries), None)
            if hit:
                around = {(f"{a} {b} ", hit) for a, b in zip(words[max(i - 1, 0) : i + 1], words[max(i, 1) : i + 2])}
                harmless[int(label)].update(around)
    exceptions = {p: -entries[e] for (p, e), n in harmless[0].items() if n >= least and not harmless[1][p, e]}
    lexicon = Lexicon(entries | exceptions)
    x = np.array([lexicon.density(t) for t in texts])
    lexicon.slope, lexicon.offset = _logistic(x, toxic)
    return lexicon


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, slightly held back so that separable labels stay finite."""
    if len(x) == 0 or y.min() == y.max():
        return 1.0, -3.0
    a = np.stack([x, np.ones(len(x))], 1)
    w = np.zeros(2)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        slope = a.T @ (p - y) + 0.01 * w
        curve = (a * (p * (1 - p))[:, None]).T @ a + 0.01 * np.eye(2)
        w -= np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(w[0]), float(w[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """Learn from the texts of a bounded sample of each value of ``toxic`` (0 or 1) in ``labels``."""
    texts, toxic = labelled_texts(docs, labels, "toxic", sample)
    return learn_lexicon(texts, np.array(toxic, np.int64))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, keys: list[str]) -> DataFrame:
    """Add ``score``, the probability that a whole text is toxic; a null text is scored as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def make():
        return lambda texts: {"score": [shared.value.score(t.decode()) for t in texts]}

    return map_texts(docs, keys, make, "score double")
