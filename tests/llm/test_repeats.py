import random
import zlib

from tagloom.llm.repeats import LENGTH, remove_repeats

SCHEMA = "doc_id bigint, text string, lang string"


def brute_force(rows):
    """Bytes left of each text when every window that starts earlier in the corpus is taken out."""
    texts = sorted({(r[0] is not None, r[0] or 0, (r[1] or "").encode()) for r in rows}, key=lambda x: x[:2])
    seen, out = set(), {}
    for known, doc_id, text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - LENGTH + 1):
            window = text[i : i + LENGTH]
            if window in seen:
                gone[i : i + LENGTH] = [True] * LENGTH
            seen.add(window)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id if known else None, text] = (sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g))
    return out


def check(spark, rows):
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA), tasks=3).collect()
    want = brute_force(rows)
    assert len(got) == len(rows)
    texts = {}
    for r in rows:
        texts.setdefault(r[0], []).append((r[1] or "").encode())
    for r in got:
        options = [want[r.doc.doc_id, t] for t in texts[r.doc.doc_id]]
        assert (r.n_removed, r.n_spans, bytes(r.kept)) in options
        assert r.n_bytes == r.n_removed + len(r.kept)
    return got


def prose(rng, words):
    return " ".join("".join(rng.choice("aeiourstlné") for _ in range(rng.randint(1, 9))) for _ in range(words))


def test_same_bytes_go_as_by_brute_force(spark):
    rng = random.Random(3)
    common = [prose(rng, 40) for _ in range(6)]
    rows = []
    for i in range(60):
        parts = [prose(rng, rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(common)
            at = rng.randint(0, 60)
            parts += [passage[at : at + rng.randint(90, 260)], prose(rng, rng.randint(0, 12))]
        rows.append((i, rng.choice(["", " "]).join(parts), "en"))
    rows += [(100 + i, rows[i][1], "en") for i in range(5)]  # whole copies
    check(spark, rows)


def test_periodic_empty_null_and_repeated_rows(spark):
    rows = [
        (1, "a" * 450, None),
        (2, "ab" * 130 + "a" * 120, "x"),
        (3, None, None),
        (4, "", "en"),
        (5, "short", "en"),
        (None, "a" * 99 + "b", "en"),
        (7, "b" + "a" * 99, "en"),
        (8, "xyz " * 60, "en"),
        (8, "xyz " * 60, "en"),
    ]
    check(spark, rows)


def test_documents_that_share_id_and_checksum(spark):
    """Two texts of one id with equal CRC-32 and the same passage: the one that counts as later loses it."""
    rng = random.Random(9)
    passage = prose(rng, 70)[:300]
    seen = {}
    for i in range(10**7):
        text = f"{i * 2654435761 % 2**32:x}" * (1 + i % 3) + passage
        other = seen.setdefault(zlib.crc32(text.encode()), text)
        if len(other) != len(text):
            break
    assert zlib.crc32(other.encode()) == zlib.crc32(text.encode()) and other != text
    for doc_id in (7, None):
        got = remove_repeats(spark.createDataFrame([(doc_id, other, "x"), (doc_id, text, "y")], SCHEMA), tasks=3).collect()
        assert sorted(r.n_removed > 0 for r in got) == [False, True]
        assert {r.n_removed for r in got} <= {0, *range(len(passage.encode()), len(passage.encode()) + 9)}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA), tasks=3).count() == 0
