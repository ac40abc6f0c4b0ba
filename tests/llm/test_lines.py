"""Repeated-line removal against a comparison of every pair of lines."""

from __future__ import annotations

import random
import re

from menulytics.llm import lines


def words(line):
    return tuple(re.findall(r"[0-9a-z\x80-\U0010ffff]+", line.lower()))


def within_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def near(a, b):
    """One edited word in long lines, one edited character in short ones."""
    if min(len(a), len(b)) >= lines.LEAST_WORDS:
        return within_one(a, b)
    a, b = ("".join(" ".join(x)) if len(x) < lines.LEAST_WORDS else "" for x in (a, b))
    return min(len(a), len(b)) >= lines.LEAST_CHARACTERS and within_one(a, b)


def plain(documents):
    """Drop each line with an equal or nearly equal line before it."""
    seen, out = [], {}
    for doc, text in sorted(set(documents), key=lambda x: x[0]):
        kept = []
        for line in (text or "").split("\n"):
            w = words(line)
            if not w or not any(w == s or near(w, s) for s in seen):
                kept.append(line)
            if w:
                seen.append(w)
        out[doc] = None if text is None else "\n".join(kept)
    return out


def test_matches_all_pairs(spark):
    draw = random.Random(4)
    vocabulary = ["a", "b", "é", "Pie", "7"]
    bases = [[draw.choice(vocabulary) for _ in range(draw.randrange(9, 16))] for _ in range(12)]
    documents = []
    for doc in range(40):
        text = []
        for _ in range(draw.randrange(6)):
            line = list(draw.choice(bases))
            for _ in range(draw.randrange(3)):
                at = draw.randrange(len(line))
                line[at:at + draw.randrange(2)] = draw.choice([[], ["new"], ["a"]])
            text.append(draw.choice(["", " "]).join([" ".join(line), draw.choice(["", ".", "!"])]))
        documents.append((doc * 7 % 41, "\n".join(text)))
    documents += [(50, None), (51, ""), (52, "\n\n--\n"), (53, "yes\nno\nYes\n"), (54, "yes"), (55, "x " * 300_000 + "\nend of text")]
    frame = spark.createDataFrame([(d, t, "s", 1) for d, t in documents] + [(None, "yes", "s", 1)], "doc_id long, text string, lines string, line int")
    found = lines.without_repeated_lines(frame)
    assert found.columns == ["doc_id", "text", "lines", "line", "removed_lines"]
    got = {r.doc_id: r.text for r in found.collect()}
    assert got.pop(None) == "yes"
    assert got == plain(documents)


def test_short_lines_with_one_changed_character(spark):
    text = ["Copyright 2023 Example Inc", "copyright 2024, Example Inc.", "Copyright 2023 ExampleInc", "Copyright 1999 Example Inc", "Café Zoë 漢字 bar",
            "Cafe Zoë 漢字 bar", "Café Zoë 漢字字 bar", "Café Zoë 漢 bar", "1", "2", "page one", "page two", "Menu of the day", "Menu of the bay", "Menu of the days", "enu of the day"]
    draw = random.Random(9)
    text += ["".join(draw.choice("ab é") for _ in range(draw.randrange(9, 14))) for _ in range(150)]
    rows = [(i, line) for i, line in enumerate(text)]
    got = {r.doc_id: r.text for r in lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == plain(rows)
    assert [i for i in range(16) if got[i]] == [0, 3, 4, 8, 9, 10, 11, 12]


def test_empty_table_and_repeated_rows(spark):
    assert lines.without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = lines.without_repeated_lines(spark.createDataFrame([(1, "one\ntwo")] * 2, "doc_id long, text string")).collect()
    assert [r.text for r in rows] == ["one\ntwo"] * 2
