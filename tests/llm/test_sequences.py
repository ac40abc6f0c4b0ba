"""Token files against the tokenizers library, a known checksum, shuffled reads and damage made for the test."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from menulytics.llm import sequences


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def library(model, texts):
    from tokenizers import Tokenizer
    return [e.ids for e in Tokenizer.from_str(model).encode_batch([t or "" for t in texts], add_special_tokens=False)]


TEXTS = ["", None, "a", " a", "a  b", "a \n b", "a\n\nb\n", "x\n y", "don't  stop'll ", "tab\t x", "a  b   c", "a　 　b", "é  è \x85 ü", "漢字 かな  x",
         "n0 12 345  6", "end  <|endoftext|> of\n<|endoftext|>\n", "😀 😀\r\n x", "\x1c  a", "word " * 30_000 + "é" * 50_000]


def test_checksums():
    def plain(data):
        state = 0xFFFFFFFF
        for byte in data:
            state ^= byte
            for _ in range(8):
                state = state >> 1 ^ (sequences.POLYNOMIAL if state & 1 else 0)
        state ^= 0xFFFFFFFF
        return state, ((state >> 15 | state << 17) + sequences.MASK) & 0xFFFFFFFF
    assert plain(b"123456789")[0] == 0xE3069283
    records = [np.random.default_rng(n).bytes(n) for n in (4, 9, 255, 256, 257, 1000, 12)] + [b"123456789", bytes(600)]
    assert sequences.checksums(records).tolist() == [plain(r)[1] for r in records]


def test_words_encode_as_whole_texts(model):
    import pyarrow as pa
    rng = np.random.default_rng(3)
    bits = [" ", "  ", "\n", "a", "Bé", "'s", "1", "<", "<|endoftext|>", " ", "\t", "-", "漢", " "]
    texts = TEXTS + ["".join(rng.choice(bits, 12)) for _ in range(3000)]
    tokens, starts = sequences.Encoder(model).encode(pa.array(texts))
    assert [tokens[a:b].tolist() for a, b in zip(starts, starts[1:])] == library(model, texts)


def test_files_hold_every_text_in_order(spark, model, tmp_path):
    rows = [(7 * i % 101 - 5, TEXTS[i % len(TEXTS)], 1) for i in range(101)] + [(None, "no id", 1), (3, "twice", 1), (3, "twice", 1)]
    folder = f"file://{tmp_path}/out"
    sequences.write_sequences(spark.createDataFrame(rows, "doc_id long, text string, size int").repartition(5), model, folder)
    index = sequences.sequence_index(spark, folder)
    found = sequences.read_sequences(index, folder).collect()
    tokens = lambda r: np.frombuffer(r.tokens, "<u4").tolist()
    by_start = sorted(found, key=lambda r: r.start)
    assert [r.start for r in by_start] == np.cumsum([0, *(len(tokens(r)) for r in by_start)])[:-1].tolist()
    ids = [r.doc_id for r in by_start]
    assert ids == [None] + sorted(r[0] for r in rows if r[0] is not None)
    ids_of = dict(zip(TEXTS + ["no id", "twice"], library(model, TEXTS + ["no id", "twice"])))
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, tokens(r)) for r in found), key=key) == sorted(((i, ids_of[t] + [0]) for i, t, _ in rows), key=key)
    shuffled = sequences.read_sequences(index.orderBy(F.rand(4)), folder).collect()
    assert sorted(shuffled, key=lambda r: r.start) == by_start and shuffled != by_start
    sequences.write_sequences(spark.createDataFrame([], "doc_id long, text string"), model, f"{folder}-none")
    assert sequences.read_sequences(sequences.sequence_index(spark, f"{folder}-none"), f"{folder}-none").count() == 0


def test_damage_is_found():
    payloads = [b"a" * 20, b"b" * 700]
    records = sequences.framed(payloads)
    sizes, data = [len(r) for r in records], b"".join(records)
    assert sequences.payloads(data, sizes, "") == payloads
    for at in (2, 9, 15, sizes[0] + 300, len(data) - 1):
        with pytest.raises(ValueError, match=f"record {int(at >= sizes[0])}"):
            sequences.payloads(data[:at] + b"?" + data[at + 1 :], sizes, "")
    with pytest.raises(ValueError):
        sequences.payloads(data[:-1], sizes, "")
