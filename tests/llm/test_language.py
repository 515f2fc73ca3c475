"""Languages of texts: held-out accuracy, kernel values against set sizes, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from reportfold.llm import language


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = language.document_languages(spark, root).where("held_out").join(
        spark.read.parquet(f"{root}/documents.parquet").where("lang is not null and text is not null").select("doc_id", "lang"), "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right >= 0.99


def test_kernel_is_the_share_of_common_sequences():
    texts = ["The cat sat.", "the CAT; sat", "Der Hund", "the dog", "", "12 !"]
    grams = []
    for t in texts:
        letters = " ".join("".join(c if c.isalpha() else " " for c in t.lower()).split())
        grams.append({f" {letters} "[i:i + n] for n in range(1, 5) for i in range(len(letters) + 3 - n)} if letters else set())
    found = language.presence(texts)
    assert found.sum(axis=1).tolist() == [len(g) for g in grams]
    columns = found.T / np.sqrt(np.maximum(found.sum(axis=1), 1))
    wanted = [[len(a & b) / max((len(a) * len(b)) ** 0.5, 1) for b in grams] for a in grams]
    assert np.allclose(language.products(found, columns), wanted)


def test_odd_rows(spark):
    texts = [("fr", "le chat est sur la table avec nous "), ("en", "the cat is on the table with us ")]
    rows = [(i, texts[i % 2][1] * (i % 3 + 1), texts[i % 2][0], 5) for i in range(40)]
    odd = [(None, "the table", "en", 1), (50, None, "en", 2), (51, "", None, 3), (52, "12 ??", "fr", 4), (53, "the table is on us " * 100_000, None, 5)] * 2
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score int").repartition(3)
    model = language.train(docs, sample=10, landmarks=4)
    found = {r.doc_id: r for r in language.predict(docs, model).collect()}
    assert language.predict(docs, model).count() == len(rows + odd)
    assert all(found[i].lang_pred == texts[i % 2][0] and 0.5 < found[i].score <= 1 for i in range(40))
    assert found[None].lang_pred == found[53].lang_pred == "en"
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (50, 51, 52))
    unlabelled = language.train(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language.predict(docs, unlabelled).collect()} == {"und"}
    assert language.predict(docs.limit(0), model).isEmpty()
