import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, sum string"


def prose(seed, words=120):
    """Text without any repeated passage."""
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 99991}x" for i in range(words)) + "."


def through(spark, rows, stages=4):
    docs = spark.createDataFrame(rows, SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:stages]:
        docs = stage(spark, docs, "")
    return docs


def test_bad_and_copied_documents_go_and_clean_ones_stay(spark):
    clean = [(i, prose(i), "en", "s", 0, "x") for i in range(12)]
    odd = [
        (100, prose(3).upper().lower(), "en", "s", 0, None),  # a copy of document 3
        (101, "word " * 200, None, None, None, None),
        (102, None, None, None, None, None),
        (103, "", "en", None, None, None),
        (104, prose(104), None, None, None, None),
        (104, prose(104), None, None, None, None),
        (None, prose(200), "de", "s", None, None),
    ]
    out = through(spark, clean + odd)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "sum"]
    got = {r.doc_id: r for r in out.collect()}
    assert set(got) == {*range(12), 100, 104, None} - {3}
    assert out.count() == len(got)
    assert got[5].text == prose(5) and got[5].n_chars == len(prose(5)) and got[5]["sum"] == "x"


def test_documents_that_share_an_id_or_have_none_all_stay(spark):
    near = lambda i: prose(i, 600) + " end"
    rows = [(None, prose(i, 600), "en", "s", 0, None) for i in range(5)]
    rows += [(7, prose(i, 600), "en", "s", 0, None) for i in range(5, 8)]
    copies = [(None, prose(0, 600), "en", "s", 0, None), (None, near(1), "en", "s", 0, None), (3, near(5), "en", "s", 0, None)]
    got = through(spark, rows + copies, stages=3).collect()
    # Of near copies the one with the smallest id stays, and of those without ids any one.
    texts = sorted(r.text.removesuffix(" end") for r in got)
    assert texts == sorted(prose(i, 600) for i in range(8))
    assert sorted(r.doc_id or 0 for r in got) == [0] * 5 + [3, 7, 7]


def test_cuts_remove_split_characters_and_nothing_else(spark):
    """Made-up texts: a replacement character is part of them, and the repeated passage begins and ends within letters."""
    shared = prose(1, 40)
    rows = [(1, f"\ufffd one \u00e9{shared}\u00e9", "en", "s", 0, None), (2, f"\ufffd two \u0129{shared}\u00f1 \ufffd", "en", "s", 0, None)]
    # U+00E9 and U+0129 end in the same byte, U+00E9 and U+00F1 begin with the same one.
    got = {r.doc_id: r.text for r in corpus_pipeline.repeated_text(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}
    assert got == {1: rows[0][1], 2: "\ufffd two  \ufffd"}


def test_all_stages_take_an_empty_table(spark):
    assert through(spark, [], stages=5).count() == 0
