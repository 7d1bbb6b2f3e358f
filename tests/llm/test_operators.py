"""Small tables with nulls, ties, repeated rows and clashing column names against plain Python."""

import os

import numpy as np
import pytest
import xxhash

from tagloom.llm import bpe, classifier, exact_dedup, language, packing, quality_rules, sharding, simhash, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, kept string, ids string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["The quick brown fox", "the QUICK brown fox", "É é", "é É", "", None, "it's <|endoftext|> 42\n\t!!", "ab" * 900, "a b c " * 900]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None, "x", "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, "the quick brown fox", None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_tokens_match_the_library(docs, none):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    for r in bpe.token_ids(docs.where("doc_id is not null"), VOCABULARY, ["doc_id"]).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
    assert bpe.encode_and_decode(none, VOCABULARY, ["doc_id"]).count() == 0


def test_long_words_stream_to_the_same_tokens():
    merges = bpe.Merges(bpe.read_vocabulary(VOCABULARY))
    word = b"".join([b"thing", b"ation", b"an", b"er"][i * i % 4] for i in range(1500))
    whole = merges.merge([*(merges.symbol[b] for b in word[:-1]), merges.last_symbol[word[-1]]])
    assert list(merges.encode_word(word)) == whole
    decoder = bpe.ByteDecoder(merges)
    assert "".join(decoder.feed([i]) for i in whole).strip() == word.decode()


def test_unusual_characters_become_the_library_s_tokens():
    """Made-up texts: letters whose lower case is rare, accents of their own, odd white space and special tokens."""
    from tokenizers import Tokenizer

    texts = ["\u023a\u023e \u023aa 5\u023e", "d\u0323og e\u0301 \u0301e", "a\x1cb c\x85d\xa0e", "ΑΣ ΣΑΣ.", "don't 'll <|endoftext|>x", "na\u00efve\u2014\u201cq\u201d 中文 ½ Ⅷ", "\u0130st ß", ""]
    encoder = bpe.TextEncoder(bpe.read_vocabulary(VOCABULARY))
    beside = bpe.TextEncoder(bpe.read_vocabulary(VOCABULARY), side_by_side=True)
    assert list(beside.encode([t.encode() for t in texts])) == list(encoder.encode([t.encode() for t in texts]))
    library = Tokenizer.from_file(VOCABULARY)
    library.no_truncation()
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packs_hold_every_piece_once_without_gaps(docs, none):
    got = packing.pack(packing.token_pieces(docs, VOCABULARY, 1, 64), 64).collect()
    assert sum(r.length for r in got if r.start == 0 or r.doc_tokens > 64) == sum(r.doc_tokens for r in got if r.start == 0)
    packs = {}
    for r in got:
        packs.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in packs.values():
        places.sort()
        assert [p[0] for p in places] == [sum(q[1] for q in places[:i]) for i in range(len(places))]
        assert sum(p[1] for p in places) <= 64
    assert packing.pack(packing.token_pieces(none, VOCABULARY, 1, 64), 64).count() == 0


def test_exact_copies(docs, none):
    got = exact_dedup.group_copies(docs).collect()
    fox = [r for r in got if r.group_size == 4]
    assert len(got) == len(TEXTS) + 2 and len(fox) == 4 and {r.keep_id for r in fox} == {1}
    assert [r.doc_id for r in fox if r.kept] == [1]
    assert {r.doc_id: r.keep_id for r in got if r.doc_id in (2, 3, 4, 5)} == {2: 2, 3: 3, 4: 5, 5: 5}
    assert exact_dedup.group_copies(none).count() == 0


def test_links_of_close_fingerprints_are_all_found(spark, docs, none):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 40)
    flips = base[rng.integers(0, 40, 400)] ^ (1 << rng.integers(0, 63, 400)) ^ (1 << rng.integers(0, 63, 400))
    values = sorted({*map(int, base), *map(int, flips)})
    table = spark.createDataFrame(list(enumerate(values)), "first_id bigint, fingerprint bigint")
    got = {tuple(sorted(r)) for r in simhash.link_fingerprints(table, 2).collect()}
    near = {(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 2}
    assert got == {tuple(sorted(p)) for p in near}
    groups = {r.doc_id: r for r in simhash.group_near_copies(docs).collect()}
    assert groups[1].component_id == 0 and groups[5].component_id == 4 and groups[4].fingerprint == 0
    assert simhash.fingerprint(b"One two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.group_near_copies(none).count() == 0


def test_a_further_shard_only_takes_rows(spark, docs, none):
    many = spark.range(3000).withColumnRenamed("id", "doc_id")
    got = sharding.assign_shards(many, "doc_id", [1.0, 1.0, 2.0]).collect()
    sizes = [sorted(r.slot for r in got if r.shard == s) for s in range(3)]
    assert all(s == list(range(len(s))) for s in sizes) and 1350 < len(sizes[2]) < 1650
    assert all(r.grown_shard in (r.shard, 3) for r in got)
    assert sharding.assign_shards(docs.select("doc_id"), "doc_id", [1.0] * 4).count() == docs.count()
    assert sharding.assign_shards(none.select("doc_id"), "doc_id", [1.0]).count() == 0


def test_quality_measures(docs, none):
    assert quality_rules.measure_text("a b c a b c\nx\nx\n#é".encode())[:5] == (9, 10, 1, 1, 6)
    got = {r.doc.doc_id: r for r in quality_rules.judge(quality_rules.measure(docs, ["doc_id"])).collect()}
    assert got[8].base_failed and not got[8].kept and got[5].n_words == 0
    assert quality_rules.judge(quality_rules.measure(none, ["doc_id"])).count() == 0


def judged(spark, groups):
    """Kept texts per (source, is junk), for made-up groups of (source, clean texts, junk texts, symbols in a clean text)."""
    word = lambda i, j: f"w{(i * 7919 + j * j * 31 + j) % 99991}x"
    rows = []
    for source, clean, junk, symbols in groups:
        for i in range(clean + junk):
            n = symbols + i % 3 * (symbols > 0) if i < clean else 60 + i % 40
            text = " ".join(word(i, j) + "#" * (j < n) for j in range(100))
            rows.append((i >= clean, text, "en", source))
    docs = spark.createDataFrame(rows, "junk boolean, text string, lang string, source string")
    kept = quality_rules.judge(quality_rules.measure(docs, ["junk", "source"])).where("kept")
    return {(r.source, r.junk): r["count"] for r in kept.groupBy("doc.source", "doc.junk").count().collect()}


def test_junk_does_not_raise_the_limit_of_its_own_group(spark):
    got = judged(spark, [("a", 300, 0, 0), ("b", 300, 0, 0), ("third", 200, 100, 0), ("most", 60, 240, 0), ("markup", 300, 0, 15)])
    assert got == {("a", False): 300, ("b", False): 300, ("third", False): 200, ("most", False): 60, ("markup", False): 300}


def test_a_small_group_has_limits_of_its_own(spark):
    got = judged(spark, [("a", 300, 0, 0), ("b", 300, 0, 0), ("c", 300, 0, 0), ("markup", 60, 0, 15)])
    assert got["markup", False] == 60 and got["a", False] == 300


def test_limits_do_not_depend_on_how_texts_are_split(spark):
    rows = spark.range(200_000).selectExpr(
        "'en' AS _lang", "concat('s', id % 2) AS _source", "100 + id % 900 AS n_words", "500 + id % 4000 AS word_chars",
        "pmod(hash(id), 50) AS n_symbols", "pmod(hash(id, 1), 90) AS n_capitals", "pmod(hash(id, 2), 40) AS n_repeat_words",
        "id % 7 AS n_dup_lines", "20 AS n_lines",
    )
    once, again = (sorted(map(tuple, quality_rules.thresholds(rows.repartition(n)).collect())) for n in (3, 16))
    assert once == again and len(once) == 2 and all(0 < x < 1 for x in once[0][2:])


def test_number_signs_are_no_letters_and_any_number_of_languages_works():
    learned = {f"l{i:02d}": language.grams([f"{chr(97 + i % 26)}{chr(97 + i // 26)}yx ".encode() * 3])[0] for i in range(70)}
    filters = language.Filters(learned)
    found, scores = filters.predict([b"ayx " * 9, "½ ² ①②③".encode(), b"aayx " * 5, b"rcyx " * 5])
    assert found[1:] == ["und", "l00", "l69"] and scores[1] == 0


def test_toxic_words_of_other_scripts():
    """Made-up insults in Russian and Chinese; the Latin word with Cyrillic look-alikes is part of the test."""
    for bad, good in (("ты полный дурачина сегодня", "ты полный порядок сегодня"), ("你真是个笨蛋啊", "你真是个好人啊")):
        lexicon = toxicity.learn_lexicon([bad, good] * 20, np.array([1, 0] * 20))
        assert lexicon.score(bad[3:]) > 0.5 > lexicon.score(good[3:])
    assert toxicity.fold("жизнь Möhre mоrоn!") == " жизнь mohre moron  "


def test_languages_and_scores_of_odd_texts(spark, docs, none):
    train = spark.createDataFrame(
        [(i, w * 30, lang) for i, (w, lang) in enumerate([("the cat and the dog ", "en"), ("der Hund und die Katze ", "de")] * 5)],
        "doc_id bigint, text string, lang string",
    )
    filters = language.learn_filters(train)
    assert filters.predict([b"and the dog", b"und die Katze", b"", b"12 !"])[0] == ["en", "de", "und", "und"]
    assert language.identify(none, filters, ["doc_id"]).count() == 0
    assert language.identify(docs, language.learn_filters(none), ["doc_id"]).count() == docs.count()
    # Made-up insults: the look-alike letters and digits are part of the test.
    texts = ["a fine m0r0n in the park", "a fine day in the park"] * 20
    lexicon = toxicity.learn_lexicon(texts, np.array([1, 0] * 20))
    assert lexicon.score("such a mоrοn") > 0.5 > lexicon.score("such a fine day") and 0 <= lexicon.score("") < 0.5
    network = classifier.train([b"calm words in a row " * 20, b"### $$$ %%% &&& " * 20] * 40, np.array([1.0, 0.0] * 40))
    good, bad, empty = network.predict([b"words in a calm row " * 9, b"$$$ ### %%% " * 9, b""])
    assert good > 0.5 > bad and 0 <= empty <= 1
    assert classifier.score_quality(docs, network, ["doc_id"]).count() == docs.count()
