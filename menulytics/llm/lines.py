"""Removal of repeated lines across a corpus, tolerating one edit.

An edit adds, leaves out or replaces one unit: a word in lines of ten words or
more, a character in shorter ones.  Two lines are within one edit exactly when
leaving out one unit of one or both, at the same place, makes them equal.
Every such variant of a line becomes a hashed key and equal keys are joined.
Only lines that share their first or last half with another line can be within
one edit, so only these get variants."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulytics.llm.staging import staged, staged_for_some
from menulytics.llm.wordscan import FOLD, Words, lists, map_texts, mix, powers, text_bytes

#: Lines of at least so many words are compared by words, others by characters (lower-cased words with one space between).
LEAST_WORDS = 10
#: One edited character in fewer than these makes another line: 1 and 2, or yes and yet, are no repeats.
LEAST_CHARACTERS = 10


class Lines:
    """The lines with words of a batch of texts: ``text`` (row), ``number``
    within the text, ``size`` in units, whether an edited line can be a repeat
    (``editable``), and hashes of spans of their units."""

    def __init__(self, column: pa.Array):
        data, offsets = text_bytes(column)
        breaks = np.flatnonzero(data == 10) + 1
        starts = np.concatenate([offsets[:-1], breaks])
        text = np.concatenate([np.arange(len(column)), np.searchsorted(offsets, breaks - 1, "right") - 1])
        order = np.lexsort((text, starts))
        starts, text = starts[order], text[order]
        found = Words(data, np.append(starts, len(data)))
        line, words = np.unique(found.text, return_counts=True)
        by_word = np.repeat(words >= LEAST_WORDS, words)
        units, count = self._units(data, found, by_word)
        self.size = np.add.reduceat(count, np.cumsum(words) - words) if len(words) else words
        self.first = np.cumsum(self.size) - self.size
        self.editable = (words >= LEAST_WORDS) | (self.size > LEAST_CHARACTERS)
        self.text = text[line]
        self.number = line - np.searchsorted(text, self.text)
        self.up, self.down = powers(len(units) + 1)
        self.total = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * self.up[:-1], out=self.total[1:])

    @staticmethod
    def _units(data: np.ndarray, found: Words, by_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all units, and how many each word has: one, or its characters and a space."""
        start, length = found.start[~by_word], (found.end - found.start)[~by_word]
        before = np.cumsum(length) - length
        folded = FOLD[data[np.repeat(start - before, length) + np.arange(length.sum())]].astype(np.uint64)
        leads = folded & np.uint64(0xC0) != 0x80
        leads[before] = True
        leads = np.flatnonzero(leads)
        shift = np.arange(len(folded)) - np.repeat(leads, np.diff(np.append(leads, len(folded))))
        characters = np.add.reduceat(folded << (8 * (shift & 7)).astype(np.uint64), leads) if len(leads) else folded
        count = np.ones(len(by_word), np.int64)
        count[~by_word] += np.diff(np.append(np.searchsorted(leads, before), len(leads)))
        units = np.full(count.sum(), mix(np.array([32], np.uint64))[0])
        last = np.cumsum(count) - 1
        units[last[by_word]] = found.hash[by_word]
        free = np.ones(len(units), bool)
        free[last] = False
        units[free] = mix(characters)
        return units, count

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Position-free sum of the units from ``start`` up to ``end``."""
        return (self.total[end] - self.total[start]) * self.down[start]

    def whole(self) -> np.ndarray:
        return mix(self.span(self.first, self.first + self.size))


def line_table(documents: DataFrame) -> DataFrame:
    """Every line with words: doc_id, line, hash of its units, and for lines that
    may be edited the hashed halves it must share with a line one edit away."""
    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = Lines(batch.column("text"))
        start, end = lines.first, lines.first + lines.size
        keys = []
        for less in (0, 1):  # the shorter line of a pair has as many units, or one fewer
            half = (lines.size - less) // 2
            tag = mix(half.astype(np.uint64) + np.uint64(11))
            keys += [mix(lines.span(start, start + half) + tag), mix(lines.span(end - half, end) ^ tag)]
        keys = np.stack(keys, axis=1)
        keep = np.repeat(lines.editable[:, None], 4, axis=1)
        keep[:, 2:] &= (lines.size % 2 == 0)[:, None]  # otherwise both halves are as long as before
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id").take(pa.array(lines.text)), pa.array(lines.number.astype(np.int32)), pa.array(lines.whole().view(np.int64)),
            lists(np.nonzero(keep)[0], keys[keep].view(np.int64), len(keys), pa.int64()),
        ], ["doc_id", "line", "content", "halves"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_texts(documents, kernel, f"doc_id {kind}, line int, content long, halves array<long>")


def variants(documents: DataFrame) -> DataFrame:
    """Keys of the lines listed in ``lines`` of each document.

    Lines of equal length that differ in one place share a key of kind 0; a
    line (kind 1) shares a key with every line that has one unit more (kind 2)."""
    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = Lines(batch.column("text"))
        wanted = batch.column("lines")
        pairs = np.repeat(np.arange(len(batch)), np.diff(wanted.offsets.to_numpy())) << 32 | wanted.flatten().to_numpy()
        at = np.flatnonzero(np.isin(lines.text << 32 | lines.number, pairs))
        each = np.repeat(at, lines.size[at])
        start, end = lines.first[each], (lines.first + lines.size)[each]
        out = start + np.arange(len(each)) - np.repeat(np.cumsum(lines.size[at]) - lines.size[at], lines.size[at])
        shorter = lines.span(start, out) + lines.span(out + 1, end) * lines.up[out - start]
        place = mix((out - start).astype(np.uint64) << np.uint64(32) | (end - start).astype(np.uint64))
        whole = lines.whole()
        key = np.concatenate([mix(shorter + place), whole[at], mix(shorter)])
        owner, kind = np.concatenate([each, at, each]), np.repeat([0, 1, 2], [len(each), len(at), len(each)])
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id").take(pa.array(lines.text[owner])), pa.array(lines.number[owner].astype(np.int32)),
            pa.array(whole[owner].view(np.int64)), pa.array(key.view(np.int64)), pa.array(kind.astype(np.int32)),
        ], ["doc_id", "line", "content", "key", "kind"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_texts(documents, kernel, f"doc_id {kind}, line int, content long, key long, kind int")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Per document with any, the numbers of the lines that repeat an earlier
    line (by doc_id, a whole number, then line) exactly or within one edit."""
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).where("doc_id is not null")
    lines = staged(line_table(texts))
    place = (F.col("doc_id").cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + F.col("line")).alias("place")
    lines = lines.withColumn("place", place)
    firsts = staged(lines.groupBy("content").agg(F.min("place").alias("first")))
    long_lines = lines.where("size(halves) > 0").select("content", F.explode("halves").alias("half"))
    shared = long_lines.groupBy("half").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low < high").select("half")
    close = long_lines.join(shared, "half", "left_semi").select("content").distinct()
    located = lines.join(firsts.join(close, "content", "left_semi"), "content").where("place = first")
    wanted = located.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    keys = staged_for_some(texts, wanted, lambda some: variants(some).withColumn("first", place).drop("doc_id", "line"))
    earliest = keys.groupBy("key").agg(
        *(F.min(F.when(F.col("kind") == kind, F.col("first"))).alias(f"first_{kind}") for kind in range(3)), F.count("*").alias("lines")).where("lines > 1")
    other = F.when(F.col("kind") == 0, F.col("first_0")).when(F.col("kind") == 1, F.col("first_2")).otherwise(F.col("first_1"))
    near = keys.join(earliest, "key").where(other < F.col("first")).select("content", F.lit(True).alias("near")).distinct()
    known = firsts.join(near, "content", "left")
    return (lines.select("doc_id", "line", "content", "place").join(known, "content").where(F.col("near") | (F.col("first") < F.col("place")))
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("lines")))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with every repeated line removed, and ``removed_lines``.

    All columns stay; the earliest of equal or nearly equal lines is kept.  A
    line also goes if the earlier line it resembles repeats a still earlier one.
    Lines without words (blank lines, rules) are never removed.  A null text
    stays null; rows without a doc_id stay as they are; rows that repeat a
    doc_id count as one document."""
    repeated = repeated_lines(documents).select(F.col("doc_id").alias("_id"), F.col("lines").alias("_lines"))
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("_lines", i)), "\n")
    return (
        documents.join(repeated, F.col("doc_id") == F.col("_id"), "left")
        .select(*(F.when(F.col("_id").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(c) for c in documents.columns),
                F.coalesce(F.size("_lines"), F.lit(0)).alias("removed_lines"))
    )
