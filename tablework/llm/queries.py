"""Queries that apply the operators of this package to a folder of tables.

Each takes (spark, tables_dir), reads whole tables and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm import textarrays as ta
from tablework.llm.decontaminate import find_questions
from tablework.llm.filter_audit import audit_filters, text_failures
from tablework.llm.language import fit_language, identify_language
from tablework.llm.multi_index import nearest
from tablework.llm.near_copies import near_copies
from tablework.llm.packing import cut_documents, pack
from tablework.llm.quality import fit_quality, score_quality
from tablework.llm.repeated_text import remove_repeats
from tablework.llm.secret_scan import find_secrets, spans_text
from tablework.llm.sharding import shuffle_into_shards
from tablework.llm.toxicity import fit_toxicity, score_toxicity
from tablework.session import read_table


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw the labels of fold 1 of 3."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(ta.fold("doc_id", 3) != 1)
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels))
    return scored.select("doc_id", (ta.fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of fold 0 of 5."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(ta.fold("doc_id", 5) != 0)
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
    return scored.select("doc_id", (ta.fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from dictionaries without text of fold 1 of 3."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language(docs.where(ta.fold("doc_id", 3) != 1))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", (ta.fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "reliable")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of three kinds, a hash of their spans, all spans."""
    base = ("assign", "access", "hex")
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(k) for k in base), F.sha2(spans_text("secrets", base), 256).alias("base_sha256"),
                        spans_text("secrets").alias("spans"))


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts are at most one apart."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return shuffle_into_shards(docs, 24, ["doc_id", "text"]).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 4096 tokens."""
    pieces = cut_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                           f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    packed = pack(pieces, ["doc_id", "start", "ids_crc32"])
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark questions, also with other numbers or names."""
    return find_questions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copies among all documents: four-word shingles, at least 80 % in common."""
    return near_copies(read_table(spark, tables_dir, "documents"), words=4)


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without strings of 200 bytes that occur elsewhere too."""
    out = remove_repeats(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


#: Documents that each filter removes. A copy of a smaller document fails filter E.
FILTERS = {
    "A": "size(words) < 200",
    "B": "100 * size(array_distinct(words)) < 50 * size(words)",
    "C": "100 * regexp_count(text, '[A-Z]') > 2 * length(text)",
    "D": "text rlike '[#$%&*|]'",
}


def filter_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order: short, repetitive, shouted
    and marked texts, and copies."""
    failed = text_failures(read_table(spark, tables_dir, "documents"), FILTERS, copy="E", keep=["source"])
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(failed.join(labels, "doc_id", "left"), "ABCDE", part="source", outcomes=["good", "toxic"])
