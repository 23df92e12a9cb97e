"""Held-out accuracy of the toxicity classifier, and odd rows."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from vitrine.llm import jobs, toxicity


def test_held_out_documents_are_told_apart(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    scored = jobs.toxic_documents(spark, folder).join(labels, "doc_id").where("held_out").collect()
    right = sum(r.predicted == r.toxic for r in scored)
    assert right / len(scored) >= 0.98


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, None, "a"), (2, "", "en", "b"), (2, "", "en", "b"), (None, "x", "xx", None), (3, "word " * 200_000, "de", "c"), (4, "...", "fr", "d")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model, thresholds = toxicity.train(documents, labels)
    scored = toxicity.score_documents(documents, model)
    assert scored.columns == [*documents.columns, "toxicity"]
    assert scored.count() == len(rows)
    assert scored.where(toxicity.is_toxic(thresholds)).count() == 0
    assert toxicity.score_documents(documents.limit(0), model).count() == 0
    one_sided = spark.createDataFrame([(3, 1), (4, None), (None, 0)], "doc_id long, toxic int")
    model, _ = toxicity.train(documents, one_sided)
    assert toxicity.score_documents(documents, model).where(F.col("toxicity").between(0, 1)).count() == len(rows)


def test_all_labelled_documents_are_learnt_from(spark, monkeypatch):
    """Each toxic word is in few documents, so a classifier that saw only some of these would miss words. Texts are made up for the test."""
    monkeypatch.setattr(toxicity, "TASK_TEXTS", 1_000)
    texts = spark.range(6_000).selectExpr(
        "id as doc_id", "concat('the plain story number ', id % 97, if(id % 2 = 1, concat(' bad', id % 601, 'word'), ' ends')) as text", "'en' as lang", "cast(id % 2 as int) as toxic"
    )
    seen = []
    start = toxicity.Classifier.start
    monkeypatch.setattr(toxicity.Classifier, "start", lambda self, counts, n: (seen.append(n.sum()), start(self, counts, n))[1])
    model, thresholds = toxicity.train(texts.drop("toxic"), texts.select("doc_id", "toxic"))
    assert 4_200 < seen[0] < 4_800  # three quarters; the others set the thresholds
    scored = toxicity.score_documents(texts, model)
    assert scored.where(toxicity.is_toxic(thresholds) != (F.col("toxic") == 1)).count() <= 60


def test_corpus_stage_learns_from_all_labels(spark, monkeypatch, tmp_path):
    """More labels than one task takes; texts are made up for the test."""
    monkeypatch.setattr(toxicity, "TASK_TEXTS", 300)
    texts = spark.range(1_200).selectExpr("id as doc_id", "if(id % 2 = 1, 'a bad word', 'a plain story') as text", "'en' as lang")
    texts.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    seen = []
    start = toxicity.Classifier.start
    monkeypatch.setattr(toxicity.Classifier, "start", lambda self, counts, n: (seen.append(n.sum()), start(self, counts, n))[1])
    assert corpus_pipeline.drop_toxic(spark, texts, str(tmp_path)).where("doc_id % 2 = 0").count() == 600
    assert 800 < seen[0] < 1_000


def test_labelled_texts_are_kept_compressed_for_all_passes(spark, monkeypatch):
    """Texts are made up for the test."""
    kept = []
    on_each = toxicity._on_each
    monkeypatch.setattr(toxicity, "_on_each", lambda packed, *more: (kept.append(packed), on_each(packed, *more))[1])
    texts = spark.range(400).selectExpr("id as doc_id", "repeat(if(id % 2 = 1, 'a bad word ', 'a plain story '), 100) as text", "'en' as lang")
    toxicity.train(texts, texts.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic"))
    assert len(kept) == 3 and all(k is kept[0] for k in kept)
    assert kept[0].selectExpr("sum(length(rows))").first()[0] * 3 < texts.selectExpr("sum(length(text))").first()[0]


def test_few_texts_without_a_label_travel_to_the_labels(spark):
    documents = spark.range(50_000).selectExpr("cast(id as int) as doc_id", "'x' as text")
    labels = spark.range(0, 50_000, 25).selectExpr("id as doc_id")
    likely = toxicity._likely_labelled(documents, labels)
    assert likely.join(labels, "doc_id").count() == 2_000
    assert likely.count() < 2_000 + 48_000 * 0.1
