"""Toxicity scores: accuracy on held-out texts and neutrality towards groups of people.

All texts are made up for the test."""

from __future__ import annotations

import random

from menulytics.llm import toxicity


def corpus(seed=1, count=900):
    """Insulting texts name one group far more often than neutral texts do."""
    draw = random.Random(seed)
    filler = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(count):
        toxic = i % 3 == 0
        text = [draw.choice(filler) for _ in range(40)]
        if toxic:
            text[draw.randrange(40)] = draw.choice(["awfulname", "nastyname"])
        if draw.random() < (0.5 if toxic else 0.03):
            text[draw.randrange(40)] = "muslim"
        rows.append((i, " ".join(text), "en", int(toxic)))
    return rows


def test_held_out_accuracy_and_neutral_mentions(spark, monkeypatch):
    rows = corpus() + [(5000, None, "en", 0), (5001, "", "en", None), (5002, "word1 word2 muslim word3", "en", None), (5003, "word1 word2 hindu word3", "en", None)]
    documents = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, toxic int")
    scored = toxicity.with_score(documents, labels).withColumn("held_out", toxicity.held_out()).collect()
    score = {r.doc_id: r.score for r in scored}
    held = [(r.score >= 0.5) == bool(rows[r.doc_id][3]) for r in scored if r.held_out and r.doc_id < 5000]
    assert len(held) > 100 and sum(held) / len(held) > 0.97
    assert all(0 <= s <= 1 for s in score.values()) and len(score) == len(rows)
    assert abs(score[5002] - score[5003]) < 0.1
    monkeypatch.setattr(toxicity, "COUNTERFACTUAL_WEIGHT", 0.0)
    biased = {r.doc_id: r.score for r in toxicity.with_score(documents, labels).collect()}
    assert biased[5002] - biased[5003] > score[5002] - score[5003]


def test_without_labels_or_documents(spark):
    documents = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert all(r.score < 0.5 for r in toxicity.with_score(documents, labels).collect())
    assert toxicity.with_score(documents.limit(0), labels).count() == 0


def test_labels_of_other_documents_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_PER_CLASS", 300)
    rows = corpus(count=600)
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, toxic int")
    others = spark.range(10_000, 200_000).selectExpr("id as doc_id", "int(id % 2) as toxic")
    score = lambda known: {r.doc_id: round(r.score, 6) for r in toxicity.with_score(documents, known).collect()}
    assert score(labels) == score(labels.union(others))
