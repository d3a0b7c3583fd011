"""Each stage of the corpus pipeline on made-up documents."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "amber basil cedar delta ember fjord grove heron inlet jetty knoll larch maple north ocean pearl".split()


def prose(seed: int, n: int = 60) -> str:
    return " ".join(WORDS[i] + str(i % 3) for i in np.random.default_rng(seed).integers(0, len(WORDS), n))


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)


ODD = [(90, None), (91, ""), (92, " \n"), (None, None)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Labels and benchmark questions. Made up: rude words mark toxic documents."""
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, 1, int(i % 2)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, prose(500, 20)), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def kept(frame):
    return sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in frame.collect())


def test_toxic_documents_go_and_odd_ones_stay(spark, tables):
    docs = docs_of(spark, [(i, prose(i) + (" vilescum grobnik" * 9 if i % 2 else "")) for i in range(80)] + ODD)
    out = pipeline.drop_toxic(spark, docs, tables)
    assert out.columns == docs.columns
    assert {r.doc_id for r in out.collect()} == {i for i in range(80) if i % 2 == 0} | {i for i, _ in ODD}


def test_one_document_of_each_group_of_copies_stays(spark, tables):
    near = prose(1).split()
    rows = [(1, prose(1)), (2, prose(1)), (3, " ".join([*near[:-1], "end"])), (4, prose(2)), (4, prose(1)), (4, prose(2)), (None, prose(3)), *ODD, (91, "")]
    docs = docs_of(spark, rows)
    out = pipeline.drop_near_copies(spark, docs, tables)
    assert out.columns == docs.columns
    assert kept(out) == kept(docs_of(spark, [(1, prose(1)), (4, prose(2)), (None, prose(3)), *ODD]))


def test_leaked_questions_go_and_secrets_are_hidden(spark, tables):
    docs = docs_of(spark, [(1, f"before {prose(500, 20)} after"), (2, prose(4)), (3, "my password=abc123XYZ is here"), *ODD])
    clean = pipeline.drop_benchmark_leaks(spark, docs, tables)
    assert {r.doc_id for r in clean.collect()} == {2, 3, *(i for i, _ in ODD)}
    hidden = pipeline.redact_secrets(spark, clean, tables)
    row = hidden.where("doc_id = 3").first()
    assert "abc123XYZ" not in row.text and row.n_chars == len(row.text)
    assert hidden.columns == docs.columns and hidden.count() == clean.count()
    assert pipeline.redact_secrets(spark, docs.drop("n_chars"), tables).count() == docs.count()


def test_packing_keeps_every_document_and_empty_tables_stay_empty(spark, tables):
    packed = pipeline.pack_sequences(spark, docs_of(spark, [(2, prose(4)), *ODD]), tables)
    assert sorted((r.doc_id or 0, r.length) for r in packed.where("doc_tokens = 1").collect()) == [(0, 1), (90, 1), (91, 1), (92, 1)]
    assert packed.count() == 5
    empty = docs_of(spark, [])
    for name, stage in pipeline.STAGES:
        assert stage(spark, empty, tables).count() == 0, name
