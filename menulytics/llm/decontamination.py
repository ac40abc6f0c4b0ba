"""Benchmark decontamination by winnowing.

Every window of consecutive benchmark words is represented by the smallest
hash of the short word sequences it holds.  A text can only contain the
window where one of its own windows has the same smallest hash, so texts and
benchmark are joined on these fingerprints, and the few matches are extended
to whole windows.  Every shared run of at least a window is found."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulytics.llm.wordscan import Words, lists, map_texts, sequence_hash, text_bytes

#: Words of a window, and words of the sequences whose smallest hash stands for it.
WINDOW, GRAM = 10, 5
#: Benchmark windows that a task holds at a time (about 50 MB); larger benchmarks take several passes.
BLOCK_ROWS = 1_000_000


def fingerprints(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window of ``length`` words and the smallest hash of its sequences."""
    at, gram = words.runs(length), min(GRAM, length)
    if not len(at):
        return at, np.zeros(0, np.uint64)
    hashes = sequence_hash(words.hash, np.arange(len(words.hash) - gram + 1), gram)
    smallest = hashes[: len(words.hash) - length + 1].copy()
    for i in range(1, length - gram + 1):
        np.minimum(smallest, hashes[i : i + len(smallest)], out=smallest)
    return at, smallest[at]


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct windows (length, fingerprint, hash) of each benchmark item, ids as text.

    An item of fewer words than a window is one window; one without words has none."""
    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(*text_bytes(batch.column("text")))
        counts = np.bincount(words.text, minlength=words.texts)
        rows = []
        for length in np.unique(np.minimum(counts[counts > 0], window)):
            at, smallest = fingerprints(words, int(length))
            kept = np.minimum(counts[words.text[at]], window) == length
            at, smallest = at[kept], smallest[kept]
            rows.append((words.text[at], np.full(len(at), length), smallest, sequence_hash(words.hash, at, int(length))))
        owner, length, smallest, whole = (np.concatenate(x) for x in zip(*rows)) if rows else [np.zeros(0, np.int64)] * 4
        return pa.RecordBatch.from_arrays(
            [batch.column("item").take(pa.array(owner)), pa.array(length, pa.int32()), pa.array(smallest.view(np.int64)), pa.array(whole.view(np.int64))],
            ["item", "length", "fingerprint", "window"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    return map_texts(items, kernel, "item string, length int, fingerprint long, window long").distinct()


def find_windows(documents: DataFrame, windows: pa.Table) -> DataFrame:
    """Per document: its number of words, the positions of words inside any of
    the given benchmark windows, and the items these windows belong to."""
    windows = windows.sort_by("window")
    table = {name: windows.column(name).to_numpy().view(np.uint64) for name in ("fingerprint", "window")}
    order = np.argsort(table["window"], kind="stable")
    hashes, lengths = table["window"][order], windows.column("length").to_numpy()[order]
    known = {int(n): np.unique(table["fingerprint"][order][lengths == n]) for n in np.unique(lengths)}
    shared = documents.sparkSession.sparkContext.broadcast((hashes, known, windows.column("item").combine_chunks().take(pa.array(order))))

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, known, items = shared.value
        words = Words(*text_bytes(batch.column("text")))
        hit = np.zeros(len(words.hash), bool)
        found = []
        for length, prints in known.items():
            at, smallest = fingerprints(words, length)
            place = np.searchsorted(prints, smallest)
            at = at[prints[np.minimum(place, len(prints) - 1)] == smallest]
            whole = sequence_hash(words.hash, at, length)
            low, high = np.searchsorted(hashes, whole), np.searchsorted(hashes, whole, "right")
            at, low, high = at[high > low], low[high > low], high[high > low]
            for i in range(length):
                hit[at + i] = True
            pairs = np.unique(np.stack([words.text[at], low, high]), axis=1)
            sizes = pairs[2] - pairs[1]
            inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            found.append((np.repeat(pairs[0], sizes), np.repeat(pairs[1], sizes) + inside))
        owner, item = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 2
        order = np.argsort(owner, kind="stable")
        at = np.flatnonzero(hit)
        counts = np.bincount(words.text, minlength=words.texts)
        first = np.cumsum(counts) - counts
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(counts, pa.int64()),
            lists(words.text[at], at - first[words.text[at]], words.texts, pa.int32()),
            lists(owner[order], items.take(pa.array(item[order])), words.texts, pa.string()),
        ], ["doc_id", "n_words", "hits", "items"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_texts(documents.select("doc_id", F.col("text").cast("string").alias("text")), kernel,
                     f"doc_id {kind}, n_words long, hits array<int>, items array<string>")


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which documents hold passages of which benchmark items.

    A passage is a window of consecutive item words.  Returns doc_id, n_words,
    n_hit (words inside any passage), items (ids as sorted text) and
    contaminated.  A null or empty text has no words and no hits; rows that
    repeat a doc_id become one row; items without an id mark words but are not
    listed; an empty benchmark marks nothing.  The benchmark is broadcast in
    blocks of a fixed number of windows, each joined to all documents."""
    windows = benchmark_windows(benchmark, window)
    blocks = max(1, -(-windows.count() // BLOCK_ROWS))
    found = None
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("item", "window"), F.lit(blocks)) == block).toArrow()
        marked = find_windows(documents, part)
        found = marked if found is None else found.union(marked)
    return (
        found.groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
             F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        .select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                F.filter("items", lambda x: x.isNotNull()).alias("items"), (F.size("hits") > 0).alias("contaminated"))
    )
