"""Removal of passages that earlier documents already hold, byte by byte.

A byte goes when a string of :data:`LENGTH` bytes around it also starts in a
document with a smaller id.  Every such string (window) is keyed by the
smallest hash of the short sequences in it; neighbouring windows mostly have
the same key and form a run.  Equal runs of two documents settle all their
windows at once.  Where only keys are equal, as at the edges of a shared
passage, the run's windows are compared one by one."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulytics.llm.staging import staged, staged_for_some
from menulytics.llm.wordscan import byte_codes, chunks, mix, powers, text_bytes

#: Bytes of a window and of the sequences whose smallest hash is its key.
LENGTH, GRAM = 50, 20
#: Bytes scanned at a time, and bytes of text whose keys one group compares.
SCAN_BYTES, GROUP_BYTES = 1 << 19, 4 << 20
#: What is compared of a run and of a window.  Keys count within their group, and
#: runs of different keys that look equal are only compared once more.
RUN = np.dtype([("doc", "<i8"), ("key", "<u4"), ("content", "<i8"), ("start", "<i4"), ("count", "<i4")])
WINDOW = np.dtype([("doc", "<i8"), ("key", "<u8"), ("start", "<i4")])
CODES = byte_codes(np.arange(256)) + np.uint64(0x1F83D9ABFB41BD6B)


class Bytes:
    """Hashes of any substring of a batch of texts."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_bytes(column)
        self.up, self.down = powers(len(self.data) + 1)
        self.total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(CODES[self.data] * self.up[:-1], out=self.total[1:])

    def hash(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.down[start])

    def runs(self) -> tuple[np.ndarray, ...]:
        """Text, key, hash, start and number of windows of every run."""
        last = len(self.data) - LENGTH + 1
        if last < 1:
            return (np.zeros(0, np.int64),) * 5
        grams = self.hash(slice(0, len(self.data) - GRAM + 1), slice(GRAM, len(self.data) + 1))
        width, reach = LENGTH - GRAM + 1, 1
        while reach * 2 <= width:
            grams, reach = np.minimum(grams[:-reach], grams[reach:]), reach * 2
        key = np.minimum(grams[:last], grams[width - reach : width - reach + last])
        inside = np.ones(last + 1, bool)  # windows that cross no border of texts
        for border in self.offsets[1:]:
            inside[max(0, border - LENGTH + 1) : border] = False
        inside[last] = False
        begins = inside[:-1] & np.append(True, (key[1:] != key[:-1]) | ~inside[:-2])
        start = np.flatnonzero(begins)
        ends = np.flatnonzero(inside[:-1] & (np.append(key[1:] != key[:-1], True) | ~inside[1:])) + 1
        text = np.searchsorted(self.offsets, start, "right") - 1
        return text, key[start], self.hash(start, ends + LENGTH - 1), start - self.offsets[text], ends - start


def grouped(documents: DataFrame, groups: int, kernel: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]], kind: np.dtype) -> DataFrame:
    """Records (``kind``) of the text, key and more numbers that ``kernel`` makes
    of each batch, packed into one binary value per batch and group of keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", SCAN_BYTES):
            text, key, *more = kernel(batch)
            group = (key % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            group = group[order]
            records = np.empty(len(order), kind)
            for name, values in zip(kind.names, (batch.column("doc_id").to_numpy()[text], key // np.uint64(groups), *more)):
                records[name] = values[order]
            starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, np.int64)
            ends = pa.py_buffer(np.append(starts, len(group)) * kind.itemsize)
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, ends, pa.py_buffer(records.tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(group[starts]), packed.cast(pa.binary())], ["group", "records"])

    return documents.mapInArrow(run, "group long, records binary")


def columns(table: pa.Table, kind: np.dtype) -> list[np.ndarray]:
    records = text_bytes(table.column("records").combine_chunks())[0].view(kind)
    return [np.ascontiguousarray(records[name]) for name in kind.names]


def smallest(doc: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """For every row the smallest ``doc`` among rows with equal keys."""
    order = np.lexsort((doc, *keys))
    new = np.append(True, np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0))
    out = np.empty(len(doc), np.int64)
    out[order] = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return out


def settle_runs(table: pa.Table) -> pa.Table:
    """The runs that repeat a smaller document's, and (open) those to compare window by window."""
    doc, key, content, start, count = columns(table, RUN)
    owner = smallest(doc, content, key)
    several = smallest(content, key) != -smallest(-content, key)
    repeated, is_open = doc > owner, (doc == owner) & several
    kept = repeated | is_open
    return pa.table({"doc_id": doc[kept], "start": start[kept].astype(np.int64), "count": count[kept].astype(np.int64), "open": is_open[kept]})


def settle_windows(table: pa.Table) -> pa.Table:
    """The windows that repeat a smaller document's."""
    doc, key, start = columns(table, WINDOW)
    kept = doc > smallest(doc, key)
    return pa.table({"doc_id": doc[kept], "start": start[kept].astype(np.int64), "count": np.ones(kept.sum(), np.int64)})


def open_windows(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Text, hash and start of every window of the runs listed for each text."""
    texts = Bytes(batch.column("text"))
    starts, counts = batch.column("starts"), batch.column("counts").flatten().to_numpy()
    text = np.repeat(np.arange(len(batch)), np.diff(starts.offsets.to_numpy()))
    at = np.repeat(starts.flatten().to_numpy(), counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    text = np.repeat(text, counts)
    place = at + texts.offsets[text]
    return text, texts.hash(place, place + LENGTH), at


def repeated_windows(documents: DataFrame) -> DataFrame:
    """Runs of windows (doc_id, start, count) that also start in a document with a smaller id."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, size // GROUP_BYTES)

    def scan(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        return Bytes(batch.column("text")).runs()

    runs = staged(grouped(documents, groups, scan, RUN).groupBy("group")
                  .applyInArrow(settle_runs, "doc_id long, start long, count long, open boolean"))
    unsettled = runs.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("runs"))

    def compare(texts: DataFrame) -> DataFrame:
        listed = texts.select("doc_id", "text", F.col("runs.start").alias("starts"), F.col("runs.count").alias("counts"))
        return (grouped(listed, groups, open_windows, WINDOW).groupBy("group")
                .applyInArrow(settle_windows, "doc_id long, start long, count long"))

    windows = staged_for_some(documents, unsettled, compare)
    return runs.where("not open").drop("open").union(windows)


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans (removed stretches) and kept, the bytes left.

    Strings are compared as in the input, whatever is removed from it.  A null
    text is empty; doc_id must be a whole number and name one document; rows
    without it keep all their bytes."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    repeated = repeated_windows(texts.where("doc_id is not null")).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            starts, counts = batch.column("starts"), batch.column("counts").flatten().to_numpy()
            first = np.repeat(offsets[:-1], np.diff(starts.offsets.to_numpy())) + starts.flatten().to_numpy()
            change = np.bincount(first, minlength=len(data) + 1) - np.bincount(first + counts + LENGTH - 1, minlength=len(data) + 1)
            gone = np.cumsum(change)[:-1] > 0
            begins = gone & np.append(True, ~gone[:-1])[: len(gone)]
            begins[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
            removed, spans = (np.append(0, np.cumsum(x))[offsets] for x in (gone, begins))
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(np.diff(x)) for x in (offsets, removed, spans)), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    empty = F.array().cast("array<long>")
    marked = texts.join(repeated, "doc_id", "left").select(
        "doc_id", "text", F.coalesce("runs.start", empty).alias("starts"), F.coalesce("runs.count", empty).alias("counts"))
    return marked.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
