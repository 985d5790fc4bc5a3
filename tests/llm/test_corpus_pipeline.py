"""Stages of the corpus pipeline on rows whose ids repeat or are missing."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = "alpha beta gamma delta river stone cloud paper green seven window market".split()


def _kept(spark, stage, rows, folder="") -> list:
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = stage(spark, docs, str(folder))
    assert found.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_one_copy_stays_with_repeated_and_missing_ids(spark):
    rng = random.Random(2)
    a, b, c = (" ".join(rng.choices(WORDS, k=80)) for _ in range(3))
    rows = [(1, a, "en"), (1, a, "en"), (None, a, "en"), (1, b, "en"), (2, b, "en"), (None, c, "en"), (None, c, "en")]
    assert _kept(spark, corpus_pipeline.drop_exact_copies, rows) == sorted([(1, a), (2, b), (None, c)], key=str)
    assert _kept(spark, corpus_pipeline.drop_near_copies, rows) == sorted([(1, a), (1, b), (None, c)], key=str)


def test_rejected_rows_go_alone(spark, tmp_path):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choices(WORDS, k=60)).capitalize() + "."
    bad = lambda: "!! ".join(rng.choices(WORDS, k=60)).upper()
    taught = [(i, good() if i % 2 else bad(), "en") for i in range(100)]
    spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    odd = [(500, good(), "en"), (500, bad(), "en"), (None, bad(), "en"), (None, good(), "en")]
    expected = sorted([(i, t) for i, t, _ in taught if i % 2] + [odd[0][:2], odd[3][:2]], key=str)
    assert _kept(spark, corpus_pipeline.keep_good_quality, taught + odd, tmp_path) == expected
    rows = [(1, "alpha beta", "en"), (1, "12 !?", "en"), (None, "", "en"), (None, "gamma", "en")]
    assert _kept(spark, corpus_pipeline.keep_known_languages, rows) == [(1, "alpha beta"), (None, "gamma")]
