"""Held-out accuracy of the learned operators, and their defined results for odd rows."""

import os

from pyspark.sql import functions as F

from fxlake.llm.language_id import document_languages, identify_languages, learn_languages
from fxlake.llm.quality_model import document_scores, learn_quality, score_quality
from tests.llm.rows import ODD_ROWS, documents


def test_languages_of_texts_not_learned_from(spark, folders):
    docs = spark.read.parquet(f"{folders['sf0.01']}/documents.parquet")
    got = document_languages(spark, folders["sf0.01"])
    assert got.count() == docs.count()
    held = got.where("held_out and lang_pred <> 'und'").join(docs.where("lang is not null"), "doc_id")
    assert held.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.95


def test_language_of_odd_rows(spark):
    docs = documents(spark, [*ODD_ROWS, (1, "12 34 !")])
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "de"), ("x", None)] * 5, "text string, lang string")
    got = {r.doc_id: r for r in identify_languages(docs, learn_languages(labelled)).collect()}
    assert len(got) == len(ODD_ROWS) + 1
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (1, 9001, 9002, 9003))
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in identify_languages(docs, learn_languages(labelled.limit(0))).collect()} == {"und"}


def test_quality_of_texts_not_learned_from(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = document_scores(spark, folder).where("held_out").join(labels, "doc_id").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad)) > 0.85


def test_quality_of_odd_rows(spark):
    docs = documents(spark, ODD_ROWS)
    labels = spark.createDataFrame([(9004, 1), (9005, None), (None, 0)], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        got = score_quality(docs, learn_quality(docs, some)).collect()
        assert len(got) == len(ODD_ROWS)
        assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got)
