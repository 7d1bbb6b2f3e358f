"""Shared lines, source divergence and filter interactions against plain Python on small made-up tables."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from tagloom.llm import divergence, filter_audit, lines

SCHEMA = "doc_id bigint, text string, lang string, source string, kept string, value string, n_lines string"


def table(spark, rows):
    """Documents from (doc_id, text, lang, source) with extra columns whose names the operators use too."""
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


# -- shared lines ---------------------------------------------------------------------------------
LONG = "A line of more than twenty characters"
DOCUMENTS = {
    1: f"{LONG}\nown text of the first one\n{LONG}",
    2: f"  {LONG.upper()}\t\nshort line",
    3: f"{LONG}\r\nshort line\n\n",
    4: f"own\n{LONG}\n{LONG}\nzwanzig Zeichen: äöü \n",
    5: "zwanzig Zeichen: äöü\nshort line",
    6: "Zwanzig Zeichen: äöü\n" * 3,
    7: "",
    8: None,
    9: "word " * 30_000,
}


def lines_left(texts):
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, k: len(k) >= 20 and len(holders[k]) >= 3 and i != max(holders[k])
    out = {}
    for i, text in texts.items():
        every = (text or "").split("\n")
        kept = [x for x in every if not gone(i, key(x))]
        out[i] = (len(every), len(every) - len(kept), "\n".join(kept).encode())
    return out


def cleaned(docs, index):
    return {r.doc.doc_id: (r.n_lines, r.n_dropped, bytes(r.kept)) for r in lines.drop_shared_lines(docs, index).collect()}


def documents(spark, texts):
    return table(spark, [(i, t, "en", None) for i, t in texts.items()])


def test_shared_lines_stay_in_the_last_document(spark, monkeypatch):
    docs = documents(spark, DOCUMENTS)
    index = lines.LineIndex.empty(docs).add(docs)
    want = lines_left(DOCUMENTS)
    assert want[1][1] == 2 and want[4][1] == 1 and want[5][1] == 1
    assert cleaned(docs, index) == want
    # No line counts as hot, and the filters are too many to be sent: the results are the same.
    monkeypatch.setattr(lines, "HOT_SHARE", 1.0)
    monkeypatch.setattr(lines, "SENT_FILTERS", 0)
    assert cleaned(docs, index) == want
    assert cleaned(docs.limit(0), index) == {}


def test_documents_come_and_go(spark):
    first = {i: DOCUMENTS[i] for i in (1, 2, 5, 7)}
    docs = documents(spark, DOCUMENTS)
    index = lines.LineIndex.empty(docs).add(documents(spark, first))
    assert cleaned(documents(spark, first), index) == lines_left(first)
    index = index.add(documents(spark, {i: t for i, t in DOCUMENTS.items() if i not in first}))
    assert cleaned(docs, index) == lines_left(DOCUMENTS)
    # Without the last holder the one before takes its place; with two holders left, nothing is shared.
    for gone in ({4}, {4, 2}):
        left = {i: t for i, t in DOCUMENTS.items() if i not in gone}
        after = index.remove(documents(spark, {i: None for i in gone}))
        assert cleaned(documents(spark, left), after) == lines_left(left)
        held = sum(lines.CuckooFilter(r.table).table.astype(bool).sum() for r in after.filters.collect())
        assert held == after.counts.where("documents >= 3").count()


def test_documents_without_an_id_share_a_place_before_all_others(spark):
    docs = table(spark, [(None, LONG, None, None), (None, LONG, None, None), (1, LONG, None, None)])
    found = lines.drop_shared_lines(docs, lines.LineIndex.empty(docs).add(docs)).collect()
    assert sorted((r.doc.doc_id or 0, r.n_dropped) for r in found) == [(0, 1), (0, 1), (1, 0)]


def test_cuckoo_filter_holds_what_is_in_it():
    random = np.random.default_rng(1)
    hashes = np.unique(random.integers(-(2**63), 2**63 - 1, lines.SHARD_LINES, np.int64))
    random.shuffle(hashes)
    gone, stays = hashes[:100_000], hashes[100_000:]
    held = lines.CuckooFilter()
    held.add(hashes)
    assert held.holds(hashes).all()
    held.remove(gone)
    assert held.holds(stays).all() and held.holds(gone).mean() < 0.001
    assert np.count_nonzero(held.table) == len(stays)
    # A filter that is asked to hold more than it can say yes to everything.
    held.add(random.integers(-(2**63), 2**63 - 1, 4 * lines.SHARD_LINES, np.int64))
    assert held.holds(gone).all()


# -- source divergence ----------------------------------------------------------------------------
def divergence_of(rows, least, top):
    documents, uses, in_lang = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = [lower(w) for w in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        documents[lang or ""].update(set(found))
        uses[lang or "", source or ""].update(found)
        in_lang[lang or ""].update(found)
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    out = set()
    for lang in documents:
        kept = [w for w, n in documents[lang].items() if n >= least]

        def billionths(counts):
            total = sum(counts[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (counts[w] + 2) // total for w in kept}

        whole = billionths(in_lang[lang])
        own = {s: billionths(c) for (x, s), c in uses.items() if x == lang}
        for s, p in own.items():
            parts = {
                "pair": [(sum(apart(p[w], q[w]) for w in kept), t) for t, q in own.items() if t != s],
                "term": [(apart(p[w], whole[w]), w) for w in kept if uses[lang, s][w] and p[w] > whole[w]],
            }
            for part, items in parts.items():
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, w, v, i) for i, (v, w) in enumerate(items[: top if part == "term" else None], 1)}
    return out


def test_sources_are_compared_exactly(spark, monkeypatch):
    texts = ["The cat, the dog", "the CAT! x_y", "Über über 中文 42", "dog dog dog é", "", None, "the " * 5000]
    rows = [(i, texts[i * i % 7], ("en", "de", None)[i % 3], ("a", "b", "ü", None, "c")[i % 5]) for i in range(90)]
    rows += [(None, "rare", "fr", "a"), (90, None, "fr", "b"), *rows[:4]]
    want = divergence_of(rows, 3, 2)
    assert {r[5] for r in want if r[2] == "term"} == {1, 2} and ("fr", "a", "pair", "b", 0, 1) in want
    docs = table(spark, rows)
    assert Counter(map(tuple, divergence.compare_sources(docs, 3, 2).collect())) == Counter(want)
    # Many small blocks of terms add up to the same sums.
    monkeypatch.setattr(divergence, "BLOCK", 7)
    assert {tuple(r) for r in divergence.compare_sources(docs, 3, 2).collect()} == want
    assert divergence.compare_sources(docs.limit(0)).count() == 0


def test_few_terms_are_held_at_a_time(spark, monkeypatch):
    docs = table(spark, [(i, f"word{i % 7 * 'x'} and", "en", "a") for i in range(40)])
    want = sorted(map(tuple, divergence.term_counts(docs).collect()))
    monkeypatch.setattr(divergence, "HELD_TERMS", 2)
    assert sorted(map(tuple, divergence.term_counts(docs).collect())) == want


# -- filter interactions --------------------------------------------------------------------------
def test_every_order_of_the_filters(spark):
    long = " ".join(f"w{i}" for i in range(200))
    texts = ["", None, "A B C", long, long + " $", "x " * 250, "x " * 250 + "&", long.upper(), "one|two", "é" * 100 + "AB", "É" * 98 + "ABC"]
    rows = [(i, texts[i % 11], None, ("a", None)[i % 2]) for i in range(40)] + [(None, long, None, "a"), (3, long, None, None)]
    labels = [(i, i % 2, i % 3 == 0) for i in range(0, 40, 2)] + [(4, 1, None), (None, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t}
    first = {}
    place = lambda i: -1 if i is None else i
    for i, text, _, _ in rows:
        first[text or ""] = min(place(i), first.get(text or "", 99))
    parts = defaultdict(list)
    for i, text, _, source in rows:
        text = text or ""
        words = text.split()
        tests = (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search("[#$%&*|]", text)),
            place(i) > first[text],
        )
        parts[source or ""].append((i, {f for f, failed in zip("ABCDE", tests) if failed}))
    want = set()
    for part, docs in parts.items():
        steps, removed_by = [], Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                removed, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                removed_by[f] += len(removed)
                failing = sum(f in d[1] for d in docs) - len(removed)
                lost = [sum(d[0] in marked for d in removed if d[0] is not None) for marked in (good, toxic)]
                steps.append((f, part, "".join(order), step, len(left), len(removed), failing, sum(d[1] == {f} for d in docs), *lost))
        want |= {(*s[1:], removed_by[s[0]]) for s in steps}
    marked = spark.createDataFrame([(i, q, None if t is None else int(t)) for i, q, t in labels], "doc_id bigint, quality int, toxic int")
    docs = table(spark, rows)
    found = filter_audit.audit_filters(docs, marked).collect()
    assert len(found) == 1200 and {tuple(r) for r in found} == want
    assert filter_audit.audit_filters(docs.limit(0), marked).count() == 0


@pytest.mark.parametrize("filters", [1, 3, 5])
def test_orders_through_the_lattice(filters):
    reach, leave = filter_audit.orders_through(filters)
    taken = Counter(frozenset(order[:n]) for order in permutations(range(filters)) for n in range(filters + 1))
    assert all(reach[s] * leave[s] == taken[frozenset(i for i in range(filters) if s >> i & 1)] for s in range(1 << filters))
