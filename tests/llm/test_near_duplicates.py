"""Near-duplicate groups and weighted signatures against exact similarity."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from menulytics.llm import near_duplicates as nd


def bag(text):
    w = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def similarity(a, b):
    common = sum((a & b).values())
    return common / max(1, sum(a.values()) + sum(b.values()) - common)


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(3)
    hashes = draw.integers(0, 2**63, 60).astype(np.uint64)
    one, two = draw.integers(1, 12, 60), draw.integers(1, 12, 60)
    two[:20] = one[:20]
    owner = np.repeat([0, 1], 60)
    size = 4096
    found = nd.signatures(owner, np.concatenate([hashes, hashes]), np.concatenate([one, two]), 2, size)
    expected = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert abs((found[0] == found[1]).mean() - expected) < 4 * (expected * (1 - expected) / size) ** 0.5
    alone = nd.signatures(owner[:60], hashes, one, 1, size)
    assert (alone[0] == found[0]).all()


def test_groups_match_exact_similarity(spark):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = [draw.choice(words) for _ in range(draw.randrange(60, 300))]
        for copies in range(draw.randrange(1, 9)):
            text = list(base)
            for _ in range(draw.randrange(0, 4)):
                text[draw.randrange(len(text))] = "changed"
            texts.append(" ".join(text))
    texts += ["", None, "!?", "one two", "One, two", "one three", "a b c d e " * 4000, "a b c d e " * 3900]
    rows = [(i * 3, t, "x", 0) for i, t in enumerate(texts)]
    rows.append(rows[0])
    bags = {i: bag(t) for i, t, *_ in rows}
    parent = {i: i for i in bags}
    for _ in bags:
        for i in bags:
            for j in bags:
                if similarity(bags[i], bags[j]) >= 0.8 or not (bags[i] or bags[j]):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, size string, group_id int")).collect()
    assert {r.doc_id: r.group_id for r in found} == parent and len(found) == len(bags)


def test_near_copies_among_many_texts_with_one_long_passage(spark):
    passage = [f"p{i}" for i in range(100)]
    texts = []
    for family in range(150):
        own = [f"f{family}x{i}" for i in range(25)]
        for copy in range(2):
            text = passage + own
            for at in (106, 112, 122):
                text[at] = f"changed{copy}x{at}"
            texts.append(" ".join(text))
    bags = [bag(t) for t in texts]
    assert similarity(bags[0], bags[1]) >= 0.8 > similarity(bags[0], bags[2])
    found = nd.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in found} == {i: i // 2 * 2 for i in range(300)}


def test_rare_items_find_every_similar_pair(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 3)
    draw = random.Random(5)
    rows = []
    for family in range(6):
        base = list(range(family * 1000, family * 1000 + draw.randrange(5, 60))) + list(range(-40, 0)) * (family % 2)
        for _ in range(8):
            kept = [x for x in base if draw.random() > 0.07]
            rows.append((len(rows), draw.choice([family * 8, len(rows)]), kept + [10**6 + len(rows) * 100 + i for i in range(draw.randrange(6))]))
    bag = spark.createDataFrame(rows, "doc_id long, component long, bag array<long>")
    share = lambda x, y: len(set(x) & set(y)) / len(set(x) | set(y))
    expected = {(a, b) for a, c, x in rows for b, d, y in rows if a < b and c != d and share(x, y) >= 0.8}
    pairs = nd.open_pairs(bag)
    assert len(expected) > 20 and {(r.a, r.b) for r in nd.similar(pairs, bag).collect()} == expected
    found = {(r.a, r.b) for r in pairs.collect()}
    assert len(found) < len(rows) ** 2 / 8


def test_members_of_one_group_do_not_meet(spark):
    rows = [(i, 0, [*range(50), 100 + i]) for i in range(40)] + [(40, 40, [*range(48), 200])]
    pairs = nd.open_pairs(spark.createDataFrame(rows, "doc_id long, component long, bag array<long>")).collect()
    assert {(r.a, r.b) for r in pairs} == {(i, 40) for i in range(40)}


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
