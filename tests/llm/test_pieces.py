"""Piece encoding against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import sentencepiece

from menulytics.llm import pieces


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_equals_the_library_and_round_trips(spark, data_dir):
    draw = random.Random(2)
    alphabet = "aeiou thn\n\t  .,ñé漢😀\x00A1-"
    texts = ["", None, " ", "  a", "hello world", "\n", "\n\n a", "a" * 3000, "the the  the   the"] + [
        "".join(draw.choice(alphabet) for _ in range(draw.randrange(80))) for _ in range(300)]
    texts += [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(60).collect()]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, pieces int")
    encoded = pieces.encode_documents(frame, model_file())
    got = {r.doc_id: r for r in encoded.collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    for i, text in enumerate(texts):
        if "\x00" not in (text or ""):
            assert got[i].pieces == library.encode(text or ""), text
        assert got[i].round_trip
    decoded = {r.doc_id: r.text for r in pieces.decode_documents(encoded, model_file()).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(texts)}


def test_forgetting_words_changes_nothing(monkeypatch):
    table = pieces.PieceTable(model_file())
    monkeypatch.setattr(pieces, "REMEMBERED", 2)
    encoder, texts = pieces.Encoder(table), ["one two three", "two four", "one"]
    assert [encoder.encode(pa.array([t]))[0].tolist() for t in texts] == [pieces.Encoder(table).encode(pa.array([t]))[0].tolist() for t in texts]
    assert encoder.encode(pa.array([], pa.string()))[0].tolist() == []


def test_empty_table(spark):
    assert pieces.encode_documents(spark.createDataFrame([], "doc_id long, text string"), model_file()).count() == 0
