"""The text jobs over a whole stored table: exact ones against plain Python, learned ones by what was held out."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tagloom.llm import jobs
from tests.conftest import data_root

WORD = "[^\x20\x09-\x0d]+"


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in jobs.documents(spark, folder).select("doc_id", "text").collect()}


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_packed_pieces_hold_the_library_s_tokens(spark, folder, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    ids = {i: np.array([*library.encode(t, add_special_tokens=False).ids, 1], "<u4") for i, t in texts.items()}
    pieces, packs = defaultdict(list), defaultdict(list)
    for r in jobs.pack_documents(spark, folder).collect():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        assert r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        packs[r.sequence_id].append((r.offset, r.length))
    for runs, ends in ((pieces, {i: len(x) for i, x in ids.items()}), (packs, None)):
        for key, run in runs.items():
            end = 0
            for start, length in sorted(run):
                assert start == end and length > 0
                end += length
            assert end == ends[key] if ends else end <= 2048
    assert set(pieces) == set(texts) and set(packs) == set(range(len(packs)))
    total = sum(map(len, ids.values()))
    assert len(packs) <= 1.02 * total / 2048 + 1


def test_exact_copies_are_those_of_a_plain_grouping(spark, folder, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[lower(text)].append(i)
    expected = {(i, max(g), len(g), i == max(g), sha(text)) for text, g in groups.items() for i in g}
    rows = jobs.find_exact_copies(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(rows) == len(texts) and {tuple(r) for r in rows} == expected


def test_quality_measures_are_those_of_plain_counting(spark, folder, texts):
    rows = jobs.apply_quality_rules(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        words = re.findall(WORD, text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        measures = len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert any(r.kept for r in rows)


def test_shards_are_even_and_grow_by_taking_rows(spark, folder, texts):
    slots = defaultdict(list)
    for r in jobs.shard_documents(spark, folder).collect():
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 8, zlib.crc32(data), "key")
        assert r.grown_shard in (r.shard, 24)
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(24)) and sum(map(len, slots.values())) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shared_lines_stay_in_the_last_document_of_all(spark, folder, texts):
    strip = "\x20\x09\x0a\x0b\x0c\x0d"
    holders = defaultdict(set)
    keys = {i: [lower(x.strip(strip)) for x in t.split("\n")] for i, t in texts.items()}
    for i, lines in keys.items():
        for key in lines:
            holders[key].add(i)
    goes = lambda i, key: len(key) >= 20 and len(holders[key]) >= 3 and i != max(holders[key])
    rows = jobs.drop_shared_lines(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        lines = texts[r.doc_id].split("\n")
        left = [x for x, key in zip(lines, keys[r.doc_id]) if not goes(r.doc_id, key)]
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (len(lines), len(lines) - len(left), sha("\n".join(left)))


@pytest.mark.parametrize(
    "job, label, parts, rest, least",
    [(jobs.classify_quality, "quality", 3, 1, 0.9), (jobs.score_toxicity, "toxic", 5, 0, 0.9), (jobs.identify_languages, "lang", 3, 1, 0.95)],
)
def test_held_out_documents_are_told_apart(spark, job, label, parts, rest, least):
    folder = str(data_root() / "sf0.1")  # smaller tables have too few toxic texts to learn rare words from
    table = jobs.documents(spark, folder) if label == "lang" else spark.read.parquet(f"{folder}/labels.parquet")
    truth = {r.doc_id: r[label] for r in table.where(f"{label} IS NOT NULL").select("doc_id", label).collect()}
    rows = job(spark, folder).collect()
    assert len(rows) == jobs.documents(spark, folder).count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == rest) and 0 <= r.score <= 1 for r in rows)
    found = "lang_pred" if label == "lang" else "predicted"
    classes = defaultdict(list)
    for r in rows:
        if r.held_out and r.doc_id in truth and r[found] != "und":
            classes[truth[r.doc_id]].append(r[found] == truth[r.doc_id])
    # Each class counts the same, however rare it is.
    assert len(classes) > 1 and np.mean([np.mean(right) for right in classes.values()]) >= least
