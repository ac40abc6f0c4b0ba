"""Vectorised scanning of whole texts inside Arrow tasks.

A word is a maximal run of digits, letters a-z (A-Z are lower-cased) and
bytes above 0x7F, so every non-ASCII character counts as a letter.  Words are
found and hashed for a whole batch at once with numpy, in blocks that keep
the temporary arrays small however long a text is."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Bytes of text one call of a kernel sees (a longer text comes alone), and bytes hashed at a time.
CHUNK_BYTES, BLOCK_BYTES = 4 << 20, 1 << 18

#: Byte to word character: 0 for separators, A-Z lower-cased, other word bytes themselves.
FOLD = np.zeros(256, np.uint8)
FOLD[0x30:0x3A], FOLD[0x61:0x7B], FOLD[0x80:] = np.arange(0x30, 0x3A), np.arange(0x61, 0x7B), np.arange(0x80, 0x100)
FOLD[0x41:0x5B] = FOLD[0x61:0x7B]

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Multiplier that joins word hashes into hashes of word sequences.
STEP = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(table: np.ndarray) -> np.ndarray:
    """A random 64-bit code for each byte value; bytes that ``table`` maps to 0 get 0."""
    return np.where(table > 0, mix(table.astype(np.uint64) + np.uint64(1)), np.uint64(0))


FOLD_CODES = byte_codes(FOLD)


def powers(n: int, _known: dict[str, np.ndarray] = {}) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and BASE ** -i modulo 2 ** 64 for i below ``n``."""
    if len(_known.get("up", ())) < n:
        for name, base in (("up", BASE), ("down", BASE_INVERSE)):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _known[name] = np.multiply.accumulate(factors)
    return _known["up"][:n], _known["down"][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, nulls as empty, and where each text starts (one more entry than texts)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8)[offsets[0] : offsets[-1]] if values is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


class Words:
    """The words of a batch of texts, given as bytes and where each text
    starts: ``start`` and ``end`` byte positions, ``text`` (number of the
    text), ``hash``, and ``prefix`` (hash of the first ``prefix_bytes`` bytes,
    or of the word if it is shorter)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, prefix_bytes: int = 0):
        self.offsets = offsets
        parts = list(self._blocks(data, prefix_bytes))
        self.start, self.end, self.hash, self.prefix = (np.concatenate(x) for x in zip(*parts)) if parts else (
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
        self.text = np.searchsorted(self.offsets, self.start, "right") - 1
        self.texts = len(offsets) - 1

    def _blocks(self, data: np.ndarray, prefix_bytes: int) -> Iterator[tuple[np.ndarray, ...]]:
        low = 0
        while low < len(data):
            high = self._cut(data, min(low + BLOCK_BYTES, len(data)))
            block = data[low:high]
            inside = FOLD[block] > 0
            borders = self.offsets[np.searchsorted(self.offsets, low) : np.searchsorted(self.offsets, high)] - low
            before = np.zeros(len(block) + 1, bool)
            before[1:] = inside
            after = before[1:].copy()
            before[borders] = False
            start = np.flatnonzero(inside & ~before[:-1])
            after[:-1], after[-1] = inside[1:], False
            after[borders[borders > 0] - 1] = False
            end = np.flatnonzero(inside & ~after) + 1
            up, down = powers(max(len(block), BLOCK_BYTES))
            total = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(FOLD_CODES[block] * up[: len(block)], out=total[1:])
            word = mix((total[end] - total[start]) * down[start])
            prefix = mix((total[np.minimum(end, start + prefix_bytes)] - total[start]) * down[start]) if prefix_bytes else word
            yield start + low, end + low, word, prefix
            low = high

    def _cut(self, data: np.ndarray, at: int) -> int:
        """The first position from ``at`` on that splits no word."""
        step = 1024
        while at < len(data):
            border = self.offsets[np.searchsorted(self.offsets, at)]
            gaps = np.flatnonzero(FOLD[data[at : at + step]] == 0)
            if border <= at + (gaps[0] if len(gaps) else step - 1):
                return int(border)
            if len(gaps):
                return int(at + gaps[0])
            at, step = at + step, step * 2
        return len(data)

    def runs(self, length: int) -> np.ndarray:
        """Positions of the words that start ``length`` consecutive words of one text."""
        last = len(self.hash) - length + 1
        return np.flatnonzero(self.text[:last] == self.text[length - 1 :]) if last > 0 else np.zeros(0, np.int64)


def sequence_hash(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive word hashes that start at each position ``at``."""
    out = np.zeros(len(at), np.uint64)
    for i in range(length):
        out = out * np.uint64(STEP) + words[at + i]
    return mix(out)


def lists(owner: np.ndarray, values: np.ndarray | pa.Array, rows: int, kind: pa.DataType) -> pa.Array:
    """A list column: row i holds the values whose ascending ``owner`` is i."""
    offsets = np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind) if isinstance(values, np.ndarray) else values)


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``size`` bytes of text, or one row."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1][1:]
        low = 0
        while low < len(ends):
            limit = (ends[low - 1] if low else 0) + size
            high = max(low + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(low, high - low)
            low = high


def map_texts(frame: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType, column: str = "text") -> DataFrame:
    """Apply ``kernel`` to bounded slices of the frame's batches inside its tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, column):
            yield kernel(chunk)

    return frame.mapInArrow(run, schema)


def bound_batches(spark: SparkSession, size: str = "16m") -> None:
    """Let Spark hand tasks Arrow batches of bounded size, so that a run of
    very long texts cannot fill an executor; a size the user set stays."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) in (None, str(2**31 - 1), str(2**63 - 1)):
        spark.conf.set(key, size)
