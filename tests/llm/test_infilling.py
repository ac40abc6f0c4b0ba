"""Fill-in-the-middle texts against a direct version over characters, and the position set against a plain list."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from menulytics.llm.infilling import Positions, fill_in_middle, restored_text


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    drawn = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, kept, order = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or kept % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if order % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("share, form", [(0.001, "array"), (0.5, "bitmap"), (0.9999, "runs")])
def test_position_set(share, form):
    marks = np.random.default_rng(5).random(150_000) < share
    held = Positions(marks)
    assert held.containers[0][1] == form and len(held) == marks.sum()
    places = np.flatnonzero(marks)
    ranks = [*range(0, len(places), max(1, len(places) // 300)), len(places) - 1]
    assert [held.select(k) for k in ranks] == places[ranks].tolist()


def test_every_text_is_cut_and_restored(spark):
    texts = ["", None, "a", "two words", "é\n漢字 mixed; tEXT 😀\0", "holds <S> itself", "<<P", "word " * 60_000, "漢" * 70_000, " <", "x" * 100_000]
    rows = [(i, texts[i % len(texts)], "kept out") for i in range(132)] + [(None, "no id", ""), (5, "twice", ""), (5, "twice", "")]
    found = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3))
    found = found.withColumn("restored", restored_text()).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[-1])
    wanted = [(i, *expected(i, t), t or "") for i, t, _ in rows]
    assert sorted((tuple(r) for r in found), key=key) == sorted(wanted, key=key)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
