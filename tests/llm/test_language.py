import pytest

from fleetpulse.llm.language import fit_language_model, held_out, predict_languages
from pyspark.sql import functions as F


def test_held_out_documents_are_told_apart(documents):
    predicted = predict_languages(documents)
    rows = predicted.join(documents.select("doc_id", "lang"), "doc_id").filter("held_out and lang is not null").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_training_ignores_held_out_labels(documents):
    wrong = documents.withColumn("lang", F.when(held_out(F.col("doc_id")), "xx").otherwise(F.col("lang")))
    assert "xx" not in fit_language_model(wrong).languages


def test_odd_rows_get_a_defined_language(odd_documents, odd_rows, make_docs):
    rows = predict_languages(odd_documents.limit(200).unionByName(odd_rows)).collect()
    assert len(rows) == 200 + odd_rows.count()
    silent = predict_languages(odd_rows).collect()  # no labels at all
    assert {(r.lang_pred, r.score) for r in silent} == {("und", 0.0)}
    assert predict_languages(make_docs([])).count() == 0


@pytest.mark.parametrize("text", [None, "", "12 34 !?"])
def test_texts_without_letters_are_undetermined(documents, make_docs, text):
    rows = predict_languages(documents.unionByName(make_docs([(-5, text)]))).filter("doc_id = -5").collect()
    assert [r.lang_pred for r in rows] == ["und"]
