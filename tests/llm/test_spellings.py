"""Spelling variants against a comparison of all words with each other; the words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from menulytics.llm import spellings

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    rows = {}
    for word, n in words.items():
        others = sorted((-words[w], w) for w in words if near(word, w))
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        rows[word] = (form, n, len(others), words.get(form))
    def root(word):
        return root(rows[word][0]) if rows[word][0] else word
    return {(w, form, root(w), n, n_near, form_n) for w, (form, n, n_near, form_n) in rows.items()}


@pytest.fixture
def texts():
    draw = random.Random(2)
    parts = ["th", "er", "ing", "on", "é", "ü", "aa", "a", "Ñ", "s", "Q"]
    base = ["".join(draw.choices(parts, k=draw.randint(3, 7))) for _ in range(120)] + ["aaaaa", "aaaaaa", "ababa", "babab"]
    words = []
    for i, word in enumerate(base):
        for _ in range(3 + 2 ** (i % 8)):
            words.append(word)
            at = draw.randrange(len(word))
            words.append(word[:at] + draw.choice(["", "x", word[at] + "e"]) + word[at + 1 :])
    words += ["chain" + "uvwxy"[:i] for i in range(6) for _ in range(3 * 2**i)]
    draw.shuffle(words)
    return [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "×÷ ÿ-", "Straße" * 3, "w" * 70_000]


@pytest.mark.parametrize("common", [256, 20, 1])
def test_equals_comparing_all_words(spark, texts, common, monkeypatch):
    monkeypatch.setattr(spellings, "COMMON", common)
    found = spellings.spelling_variants(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(3))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(texts)
    assert any(r[1] and r[1] != r[2] for r in rows)


def test_word_runs():
    words, starts, first = spellings.word_runs(pa.array(["Éa-b", None, "cD", "x", " é1É"]))
    assert words.to_pylist() == ["Éa", "b", "cd", "x", "é", "É"]
    assert starts.tolist() == [0, 4, 5, 7, 9, 12] and first.tolist() == [0, 2, 2, 3, 4, 6]


def test_empty_table(spark):
    assert spellings.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
