"""Passage removal against a table of all byte windows."""

from __future__ import annotations

import hashlib
import random

from menulytics.llm import substrings
from menulytics.llm.queries import documents_without_repeated_passages


def plain(documents, length=50):
    first, out = {}, {}
    texts = {i: (t or "").encode() for i, t in documents}
    for i in sorted(texts):
        for at in range(len(texts[i]) - length + 1):
            first.setdefault(texts[i][at:at + length], i)
    for i, data in texts.items():
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if first[data[at:at + length]] < i:
                gone[at:at + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def digests(rows):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows}


def test_matches_a_table_of_windows(spark, monkeypatch):
    draw = random.Random(9)
    noise = lambda n: "".join(draw.choice("ab é\n") for _ in range(n))
    passages = [noise(n) for n in (49, 50, 51, 90, 300, 1000)]
    texts = {i * 3 % 101: "".join(draw.choice([noise(draw.randrange(80)), p := draw.choice(passages), p[draw.randrange(20):]]) for _ in range(draw.randrange(6))) for i in range(90)}
    texts |= {200: None, 201: "", 202: "a" * 500, 203: "a" * 49, 204: "a" * 50, 205: "b" + "a" * 700, 206: passages[5], 207: passages[5], 208: "ab" * 400}
    monkeypatch.setattr(substrings, "GROUP_BYTES", 5000)
    frame = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, start int").repartition(3)
    assert digests(substrings.without_repeated_passages(frame).collect()) == plain(texts.items())
    assert substrings.without_repeated_passages(frame.limit(0)).count() == 0


def test_query_on_sample_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert {r[0]: tuple(r[1:]) for r in documents_without_repeated_passages(spark, folder).collect()} == plain(documents)
