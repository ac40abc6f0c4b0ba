"""Encoding texts into the pieces of a SentencePiece model, and decoding.

No piece of the supported models continues after a space or spans a line
break, so a text falls into words (with the spaces before them) that encode on
their own.  The distinct words of a batch are encoded together: neighbouring
symbols are joined to the table of pieces, each word takes its best-scored
pair, and this repeats until no pair is a piece.  Characters that no piece
covers become one piece per UTF-8 byte."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulytics.llm.wordscan import chunks, text_bytes

#: Distinct words a task remembers with their pieces (about 100 MB).
REMEMBERED = 400_000
NONE = np.iinfo(np.int64).max


class PieceTable:
    """The pieces of a model file, the pairs of symbols that form a piece, and its byte pieces."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        self.bytes = np.zeros(256, np.int64)
        self.text: list[bytes] = [b""] * size
        known: dict[str, int] = {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.text[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                if re.search("[^▁]▁|\n.|.\n", piece, re.S):
                    raise ValueError(f"piece {piece!r} spans words; this model is not supported")
                known[piece] = i
                self.text[i] = piece.replace("▁", " ").encode()
        self.size = size
        self.characters = {c: i for i, c in enumerate(sorted({c for p in known for c in p} - known.keys()), size)}
        symbols = known | self.characters
        pairs = {}
        for piece, i in known.items():
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        self.pairs = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        order = np.unique([-model.get_score(int(i)) for i in range(size)], return_inverse=True)[1]
        self.rank = order[self.joined]
        self.symbol = np.full(0x110000, -1, np.int32)
        for piece, i in symbols.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i

    def _pairs(self, word: np.ndarray, symbol: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of the symbols ``at`` joined with their right neighbours, rank NONE if that is no piece."""
        after = np.minimum(at + 1, len(word) - 1)
        pair = np.where((after > at) & (word[after] == word[at]) & (symbol[after] >= 0) & (symbol[at] >= 0), symbol[at] << 32 | symbol[after], -1)
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pair, self.rank[place], NONE), self.joined[place]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words in a row, and where each word's ids start (one more entry than words)."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        symbol = self.symbol[points].astype(np.int64)
        point = points.astype(np.int64)
        done = []
        rank, joined = self._pairs(word, symbol, np.arange(len(word)))
        while len(word):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            at = np.flatnonzero((rank == np.repeat(best, lengths)) & (rank < NONE))
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])] if len(at) else at  # ties go to the left
            symbol[at] = joined[at]
            kept = np.ones(len(word), bool)
            kept[at + 1] = False
            changed = np.zeros(len(word), bool)
            changed[at] = True
            active = np.repeat(best < NONE, lengths)
            done.append((word[~active], symbol[~active], point[~active]))
            kept &= active
            word, symbol, point, rank, joined, changed = (x[kept] for x in (word, symbol, point, rank, joined, changed))
            changed[:-1] |= changed[1:]
            again = np.flatnonzero(changed)
            rank[again], joined[again] = self._pairs(word, symbol, again)
        word, symbol, point = (np.concatenate(x) for x in zip(*done)) if done else [np.zeros(0, np.int64)] * 3
        order = np.argsort(word, kind="stable")
        word, symbol, point = word[order], symbol[order], point[order]
        bare = (symbol < 0) | (symbol >= self.size)
        width = np.where(bare, 1 + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000), 1)
        out = np.repeat(symbol, width)
        raw = np.frombuffer("".join(map(chr, point[bare])).encode("utf-8", "surrogatepass"), np.uint8)
        out[np.repeat(bare, width)] = self.bytes[raw]
        return out, np.searchsorted(np.repeat(word, width), np.arange(len(words) + 1))

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of a row of piece ids; the space put before the first word is dropped."""
        return b"".join([self.text[i] for i in ids.tolist()])[1:]


def split_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, each with the spaces before it, and where each
    text's words start.  Every text gets a space in front, as the models expect."""
    data, offsets = text_bytes(column)
    filled = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][filled], 0x20)
    offsets = offsets + np.append(0, np.cumsum(filled))
    space, line = data == 0x20, data == 0x0A
    begins = line | space
    begins[1:] &= ~(space[1:] & space[:-1])
    begins[1:] |= line[:-1]
    begins[offsets[:-1][filled]] = True
    starts = np.flatnonzero(begins)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
    return words, np.searchsorted(starts, offsets)


class Encoder:
    """Encodes texts, remembering the pieces of words it has met."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's ids start."""
        words, last = split_words(texts)
        words = words.dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.number) > REMEMBERED:
            self.forget()
        fresh = [w for w in distinct if w not in self.number]
        ids, starts = self.table.encode_words([w.replace(" ", "▁") for w in fresh])
        self.number.update(zip(fresh, range(len(self.number), len(self.number) + len(fresh))))
        self.ids, self.starts = np.concatenate([self.ids, ids.astype(np.int32)]), np.concatenate([self.starts, self.starts[-1] + starts[1:]])
        number = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        width = self.starts[number + 1] - self.starts[number]
        ends = np.cumsum(width)
        out = self.ids[np.repeat(self.starts[number] - (ends - width), width) + np.arange(width.sum())]
        return out, np.append(0, ends)[last]


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """The documents' columns doc_id, pieces (ids of the whole text) and
    round_trip (decoding gives the text back).

    Ids equal those of the SentencePiece library for models without text
    normalisation.  Null and empty texts have no pieces; only a text that
    holds the space marker U+2581 itself decodes differently, to a space.
    The piece table is broadcast: its size is that of the model file."""
    table = documents.sparkSession.sparkContext.broadcast(PieceTable(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(table.value)
        for batch in chunks(batches, "text"):
            ids, starts = encoder.encode(batch.column("text"))
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            same = [table.value.decode(ids[a:b]) == (t or b"") for t, a, b in zip(texts, starts, starts[1:])]
            pieces = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pieces, pa.array(same)], ["doc_id", "pieces", "round_trip"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, pieces array<int>, round_trip boolean")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id and text of encoded documents; a null list of pieces gives an empty text."""
    table = encoded.sparkSession.sparkContext.broadcast(PieceTable(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [table.value.decode(np.array(ids or [], np.int64)).decode("utf-8", "replace") for ids in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "pieces").mapInArrow(run, f"doc_id {kind}, text string")
