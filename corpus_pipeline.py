"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept.  Its result is
written as Parquet and read again, so a failed run loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm import exact_dedup, jobs, packing, quality_rules, repeats, simhash
from tagloom.operators.ids import reliable_checkpoint
from tagloom.sources.store import store_root


#: Stands for a missing id, which comes before all others.
NO_ID = -(1 << 63)


def _told_apart(docs: DataFrame) -> DataFrame:
    """Whole documents as ``doc`` with what tells them apart: ``id``, which is never null, and the digest ``sum``.

    Ids alone do not: sources may lack them or use the same ones.
    """
    return docs.select(F.struct("*").alias("doc"), F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), exact_dedup.text_sum().alias("sum"))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    judged = quality_rules.judge(quality_rules.measure(docs, docs.columns))
    return judged.where("kept").select(*[F.col("text" if c == "text" else f"doc.`{c}`") for c in docs.columns])


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text; rows that repeat the id too are made one."""
    kept = exact_dedup.group_copies(docs).where("kept")
    kept = kept.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.unhex("text_sha256").alias("sum"))
    # Both steps go by the same keys, so texts are shuffled once.
    return _told_apart(docs).join(kept, ["id", "sum"], "left_semi").dropDuplicates(["id", "sum"]).select("doc.*")


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies; one without an id only if none has any."""
    marked = _told_apart(docs)
    texts = marked.select("id", "sum", "doc.text")
    rows = reliable_checkpoint(simhash.fingerprints(texts, words_per_shingle=3, keys=("id", "sum")))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    found = simhash.group_fingerprints(rows.select(F.col("row").alias("doc_id"), "fingerprint"), limit=2)
    groups = found.select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct((F.col("id") == NO_ID).alias("no_id"), "id", "sum")).alias("first")
    kept = rows.join(groups, "row").groupBy("component_id").agg(first).select("first.id", "first.sum")
    return marked.join(kept, ["id", "sum"], "left_semi").select("doc.*")


def repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut text that occurs earlier in the corpus; documents of which nothing is left go."""
    left = repeats.remove_repeats(docs, whole_characters=True).where(F.length("kept") > 0)
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    columns = [text.alias(c) if c == "text" else F.char_length(text).cast("bigint").alias(c) if c == "n_chars" else F.col(f"doc.`{c}`") for c in docs.columns]
    return left.select(*columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences, a row per piece with its token ids."""
    pieces = packing.token_pieces(docs, jobs.vocabulary_file(), jobs.END_ID, jobs.SEQUENCE)
    return packing.pack(pieces, jobs.SEQUENCE)


STAGES = [
    ("quality rules", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("repeated text", repeated_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = jobs.documents(spark, sf_dir)
    root = f"{store_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
