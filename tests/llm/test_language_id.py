"""Held-out accuracy, rejected texts and odd rows."""

from __future__ import annotations

from llm.llm_rows import documents, empty
from pyspark.sql import functions as F

from quayside.llm.language_id import document_languages, guess, identify_languages, learn_dictionaries

# Made-up texts in two languages.
ENGLISH = "the house stood near the river and they were walking there with their brother when the rain came over the hills "
GERMAN = "das haus stand nahe am fluss und sie gingen dort mit ihrem bruder als der regen über die hügel kam und nicht aufhörte "


def test_held_out_documents_get_their_language(spark, sf01):
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    guesses = document_languages(spark, sf01)
    assert guesses.count() == truth.count()
    hidden = guesses.where("held_out").join(truth, "doc_id")
    total, right, sure, sure_right = hidden.agg(
        F.count("*"), F.count_if(F.col("lang") == F.col("lang_pred")), F.count("language"),
        F.count_if(F.col("lang") == F.col("language"))).first()
    assert right >= 0.98 * total and sure >= 0.9 * total and sure_right >= 0.99 * sure


def test_narrow_margins_are_rejected():
    known = (("de", GERMAN.encode() * 3), ("en", ENGLISH.encode() * 3))
    assert guess("They were walking near the river with their brother", known)[0::2] == ("en", "en")
    assert guess("Sie gingen dort mit ihrem Bruder und der Regen kam", known)[0::2] == ("de", "de")
    closest, score, language = guess("xqj", known)
    assert closest == "de" and score == 0.5 and language is None


def test_odd_rows(spark):
    docs = documents(spark)
    known = spark.createDataFrame([(ENGLISH, "en"), (ENGLISH, "en"), (GERMAN, "de"), (None, "fr"), ("who knows", None), ("", "es")],
                                  "text string, language string")
    dictionaries = learn_dictionaries(known)
    assert sorted(dictionaries) == ["de", "en", "es"]
    rows = identify_languages(docs, dictionaries).collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert all((row.closest is None) == (not any(map(str.isalpha, row.doc.text or ""))) for row in rows)
    assert identify_languages(empty(docs), dictionaries).collect() == []
    assert learn_dictionaries(empty(known)) == {}
    assert {row.closest for row in identify_languages(docs, {}).collect()} == {None}
