import os

from pyspark.sql import functions as F

from marketlens.llm.language_model import (document_languages, fit_language_model,
                                           identify_languages)


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).join(truth, "doc_id").toPandas()
    known = found[found.held_out & found.lang.notna() & (found.lang_pred != "und")]
    assert len(found) == truth.count() and len(known) > 100
    assert (known.lang == known.lang_pred).mean() > 0.97
    assert found.score.between(0, 1).all()


def test_odd_texts_and_no_rows(spark, no_documents):
    rows = [(1, "the cat sat on the mat and then it left", "en"), (2, "der Hund und die Katze schlafen nicht", "de"),
            (3, None, "en"), (4, "12 34 !?", "de"), (5, "", None), (6, "the mat", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs)
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, model).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "en"}
    assert fit_language_model(no_documents) is None
    assert identify_languages(docs, None).where(F.col("lang_pred") != "und").count() == 0
    assert identify_languages(no_documents, model).count() == 0
