"""Jobs that apply the operators of this package to the documents stored in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm import bpe, classifier, divergence, exact_dedup, filter_audit, language, lines, packing, quality_rules, repeats, sharding, simhash, toxicity
from tagloom.operators.ids import reliable_checkpoint

#: Tokens per training sequence, the id that closes a document, and the number of shards.
SEQUENCE, END_ID, SHARDS = 2048, 1, 24


def vocabulary_file() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _fold(key: Column, parts: int) -> Column:
    """A document's part of ``parts``, by the CRC-32 of its id as text; null without an id, which is never learned from."""
    return F.crc32(key.cast("string").cast("binary")) % parts


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents' tokens into training sequences; one row per piece, with its place and a digest of its ids."""
    pieces = packing.token_pieces(documents(spark, data_dir), vocabulary_file(), END_ID, SEQUENCE)
    return packing.pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), SEQUENCE)


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text (but for the case of A-Z) stays."""
    return exact_dedup.group_copies(documents(spark, data_dir))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids and back, with digests of both to compare runs by."""
    return bpe.encode_and_decode(documents(spark, data_dir), vocabulary_file(), ["doc_id"])


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements and whether it passes the fixed and the corpus-wide quality rules."""
    measured = quality_rules.measure(documents(spark, data_dir), ["doc_id"])
    judged = quality_rules.judge(reliable_checkpoint(measured))
    return judged.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once text that occurs earlier in the corpus is removed."""
    found = repeats.remove_repeats(documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; a third of the labels is held out from training."""
    held_out = _fold(F.col("doc_id"), 3) == 1
    docs = documents(spark, data_dir)
    network = classifier.learn_quality(docs, _labels(spark, data_dir).where(~held_out))
    scored = classifier.score_quality(docs, network, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to shards by their id, with the shard they would be in if there were one more."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(bytearray()))
    rows = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    return sharding.assign_shards(rows, "doc_id", [1.0] * SHARDS)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out from learning."""
    docs = documents(spark, data_dir)
    held_out = _fold(F.col("doc_id"), 3) == 1
    filters = language.learn_filters(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = language.identify(docs, filters, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the labels is held out from learning."""
    held_out = _fold(F.col("doc_id"), 5) == 0
    docs = documents(spark, data_dir)
    lexicon = toxicity.learn_toxicity(docs, _labels(spark, data_dir).where(~held_out))
    scored = toxicity.score_toxicity(docs, lexicon, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints are linked by at most two differing bits."""
    found = simhash.group_near_copies(documents(spark, data_dir), limit=2, words_per_shingle=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once long lines that three or more documents share stay in the last of them only."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = lines.drop_shared_lines(docs, lines.LineIndex.empty(docs).add(docs))
    return found.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart by the words they use, and the words that set each apart."""
    return divergence.compare_sources(documents(spark, data_dir))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from every source, for each order that they could run in."""
    return filter_audit.audit_filters(documents(spark, data_dir), _labels(spark, data_dir))
