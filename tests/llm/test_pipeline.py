"""The corpus pipeline on rows that are repeated or have no id. All texts and keys are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)


def test_each_document_stays_once(spark):
    rng = random.Random(3)
    fresh = lambda: " ".join(f"w{rng.getrandbits(40)}" for _ in range(60))
    texts = {i: fresh() for i in range(6)}
    rows = [(i, t, "en", len(t)) for i, t in texts.items()] * 3
    rows += [(9, texts[2], "en", len(texts[2])), (None, texts[3], "en", len(texts[3]))]  # copies under other ids
    alone = [fresh(), fresh() + " password = hunter22"]
    rows += [(None, t, "de", len(t)) for t in alone]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_chars bigint").repartition(5)
    for name in ("near duplicates", "repeated passages", "secrets"):
        docs = STAGES[name](spark, docs, "").persist()
        assert docs.columns == ["doc_id", "text", "lang", "n_chars"]
        assert sorted(r.doc_id for r in docs.where("doc_id IS NOT NULL").collect()) == list(texts)
        assert docs.where("doc_id IS NULL AND lang = 'de'").count() == docs.where("doc_id IS NULL").count() == 2
    assert {r.text for r in docs.collect()} == {*texts.values(), alone[0], alone[1].replace("password = hunter22", "[secret]")}
    assert docs.where(F.col("n_chars") != F.length("text")).count() == 0


#: Names of columns that the stages add for themselves.
CLASHING = ["_text", "_lines", "kept", "clean_text", "n_words", "row_no", "marks", "n_removed", "kept_text", "spans", "redacted",
            "rest", "component_id", "c0", "a.b", "ids"]


@pytest.fixture
def marked(spark):
    """Two documents worth keeping, and a column of every clashing name."""
    rng = random.Random(4)
    texts = [" ".join(f"{rng.choice(['the', 'of'])} w{rng.getrandbits(30)}" for _ in range(60)) + "." for _ in range(2)]
    rows = [(i, t, len(t), *[f"{n}-{i}" for n in CLASHING]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ["doc_id", "text", "n_chars", *CLASHING])


def test_stages_leave_other_columns_alone(spark, marked):
    docs = marked
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").persist()
        assert docs.columns == marked.columns, name
        assert {tuple(r)[3:] for r in docs.collect()} == {tuple(r)[3:] for r in marked.collect()}, name
    pieces = STAGES["packing"](spark, docs, "").collect()
    assert {r.doc_id for r in pieces} == {0, 1}


def test_run_on_whole_and_empty_tables(spark, marked, tmp_path):
    for folder, docs in (("some", marked), ("none", marked.where("false"))):
        docs.write.parquet(f"{tmp_path}/{folder}/documents.parquet")
        pieces = corpus_pipeline.run(spark, f"{tmp_path}/{folder}")
        assert {r.doc_id for r in pieces.collect()} == ({0, 1} if folder == "some" else set())
