"""Benchmark decontamination against a plain scan of every word window."""

from __future__ import annotations

import hashlib
import random
import re

from menulytics.llm import decontamination
from menulytics.llm.queries import benchmark_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(documents, benchmark, window=10):
    """Hits by comparing every window of every document with every item's windows."""
    table = {}
    for item, text in benchmark:
        w = words(text)
        n = min(len(w), window)
        for i in range(len(w) - n + 1 if n else 0):
            table.setdefault(tuple(w[i:i + n]), set()).add(item)
    out = {}
    for doc, text in documents:
        w, hit, items = words(text), set(), set()
        for n in {len(k) for k in table}:
            for i in range(len(w) - n + 1):
                if found := table.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        out[doc] = (len(w), len(hit), sorted(str(x) for x in items if x is not None))
    return out


def test_matches_a_plain_scan(spark):
    draw = random.Random(5)
    vocabulary = ["ale", "Bread", "été", "soup", "7up", "pie", "x", "ÉCLAIR"]
    text = lambda n: " ".join(draw.choice(vocabulary) + draw.choice(["", ",", "\n"]) for _ in range(n))
    benchmark = [(i, text(n)) for i, n in enumerate([12, 30, 10, 9, 3, 40])] + [(6, None), (7, ""), (8, "..."), (None, text(11)), (1, text(14))]
    documents = [(i, text(draw.randrange(60))) for i in range(40)]
    documents += [(100 + i, f"{text(5)} {b} {text(5)}") for i, (_, b) in enumerate(benchmark)]
    documents += [(200, None), (201, ""), (202, "!"), (203, benchmark[1][1] * 3), (204, "w" * 700_000 + " " + benchmark[1][1])]
    found = decontamination.contamination(
        spark.createDataFrame([(d, t, "x", 1) for d, t in documents], "doc_id long, text string, items string, n_words int"),
        spark.createDataFrame(benchmark, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == plain(documents, benchmark)


def test_blocks_of_the_benchmark_add_up(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_ROWS", 4)
    benchmark = [(i, " ".join(f"w{j}" for j in range(i, i + 12))) for i in range(4)]
    documents = [(0, benchmark[0][1] + " " + benchmark[3][1]), (0, benchmark[0][1] + " " + benchmark[3][1]), (1, "w1 w2")]
    found = decontamination.contamination(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == plain(documents[1:], benchmark)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in decontamination.contamination(documents, benchmark).collect()] == [False]
    assert decontamination.contamination(documents.limit(0), benchmark).count() == 0


def test_query_on_sample_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    benchmark = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    expected = {d: (n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0) for d, (n, h, i) in plain(documents, benchmark).items()}
    assert {r[0]: tuple(r[1:]) for r in benchmark_contamination(spark, folder).collect()} == expected
