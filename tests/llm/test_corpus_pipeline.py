from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

OWN = ["found", "near_key", "near_copy", "row", "doc", "mix_key", "mix_copies", "mix_copy"]


@pytest.fixture
def clashing(documents):
    """Documents with columns named like those that the stages make on their way."""
    def make(rows):
        return documents(rows).withColumns({name: F.concat(F.lit(name), "doc_id") for name in OWN})
    return make


def doc_ids(df):
    rows = df.collect()
    assert all(r[name] == f"{name}{r['doc_id']}" for r in rows for name in OWN)
    return sorted(r["doc_id"] for r in rows)


def test_stages_keep_columns_of_any_name(spark, clashing, tmp_path):
    text = "the old house by the river has a red door and a small garden with apple trees"
    docs = clashing([(1, text, "en", "a"), (2, text, "en", "a"), (3, "das alte Haus am Fluss", "de", "b"), (4, "12 + 3", "de", "b")])
    spark.createDataFrame([(1, 1), (3, 0)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert known.columns == docs.columns and doc_ids(known) == [1, 2, 3]
    different = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert different.columns == docs.columns and doc_ids(different) == [1, 3, 4]
    mixed = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns and set(doc_ids(mixed)) <= {1, 2, 3, 4}


def test_mixing_repeats_sources_up_to_their_weight(spark, clashing, tmp_path):
    """Three sources of equal size weigh 5, 2 and 1 and share 150 percent; none is taken more than twice."""
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = clashing([(i, "one two three four", None, "abc"[i % 3]) for i in range(300)])
    taken = {r["source"]: r["count"] for r in corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).groupBy("source").count().collect()}
    assert taken["a"] == 200 and abs(taken["b"] - 500 / 3) <= 1 and abs(taken["c"] - 250 / 3) <= 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packing_takes_every_document(spark, clashing):
    packed = corpus_pipeline.pack(spark, clashing([(i, "some words " * i, None, None) for i in range(40)]), "").collect()
    assert {r["doc_id"] for r in packed} == set(range(40)) and all(r["offset"] + r["length"] <= 2048 for r in packed)


@pytest.mark.parametrize("label", [None, "und"])
def test_unlabelled_documents_stay(spark, documents, label):
    texts = ["A plain text.", "жук", "", None, "12 + 30 = 42", "A plain text."]
    docs = documents([(i, t, label, "web") for i, t in enumerate(texts)])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 5]


def test_labelled_documents_need_a_letter(spark, documents):
    texts = ["the house is old", "das Haus ist alt", None, "12 + 30 = 42", "the old house"]
    docs = documents([(i, t, lang, "web") for i, (t, lang) in enumerate(zip(texts, ["en", "de", "en", "de", None]))])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 4]
