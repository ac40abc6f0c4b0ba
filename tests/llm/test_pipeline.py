"""The corpus pipeline on a small corpus made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(draw, count=80):
    return " ".join(f"w{draw.randrange(3000)}" for _ in range(count))


def test_stages_take_effect_and_clean_documents_stay(spark, tmp_path):
    draw = random.Random(1)
    clean = {i: f"{prose(draw)}\n{prose(draw)}" for i in range(400)}
    passage = prose(draw, 30)
    near = clean[1].replace("\n", " ").split()
    near[10] = near[100] = "other"
    texts = clean | {i: f"{prose(draw)} awfulname {prose(draw)}" for i in range(1000, 1200)}
    texts |= {500: clean[0], 501: " ".join(near), 502: f"{prose(draw)} {passage} {prose(draw)}", 503: f"{clean[2]}\n{prose(draw)}", 504: None, 505: ""}
    folder = str(tmp_path)
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 1000)) for i in texts if i < 400 or i >= 1000], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/stage{i}")
        docs = spark.read.parquet(f"{folder}/stage{i}")
        left.append({r[0] for r in docs.select("doc_id").collect()})
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    everything = set(texts)
    assert left[0] == everything - set(range(1000, 1200))
    assert left[1] == left[0] - {500}
    assert left[2] == left[1] - {501, 505}
    assert left[3] == left[4] == left[2] - {502}
    assert {r[0] for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == left[4]
