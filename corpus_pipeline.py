"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and works on all
documents that the step before has kept; ``run`` writes every result to the shared scratch
folder and reads it back, so a lost executor costs one stage at most.

NULL and empty texts are clean documents: they pass every stage and end as a piece that holds
the end mark alone. Empty tables give empty results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.components import saved
from tablework.llm.decontaminate import find_questions
from tablework.llm.near_copies import near_copies
from tablework.llm.packing import cut_documents, pack
from tablework.llm.secret_scan import find_secrets, redact
from tablework.llm.toxicity import fit_toxicity, score_toxicity
from tablework.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the table of labels, doesn't reject."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model, name="__toxic", keep_text=True).where("__toxic < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-copies; repeated rows count as copies too.

    Documents are told apart by id and text, so one whose id occurs twice doesn't go with its
    namesake. Texts without words are copies of nothing but the same text under the same id.
    """
    docs = docs.withColumn("__key", F.struct("doc_id", F.xxhash64("text").alias("text")))
    extra = near_copies(docs, key="__key").where(~F.col("kept")).select("__key").distinct()
    return docs.join(extra, "__key", "left_anti").dropDuplicates(["__key"]).drop("__key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark questions. Rows with the same id are judged together."""
    leaks = find_questions(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    found = find_secrets(docs, name="__secrets", keep_text=True)
    found = found.withColumn("text", redact("text", "__secrets"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        found = found.withColumn("n_chars", F.when(F.size("__secrets") > 0, length).otherwise(F.col("n_chars")))
    return found.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids as pieces of training sequences."""
    pieces = cut_documents(docs.select("doc_id", "text"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return pack(pieces, ["doc_id", "start", "ids_crc32"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
