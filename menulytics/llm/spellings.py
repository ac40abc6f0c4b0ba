"""Spelling variants: rare words one character away from a common word.

Near words are found through an index of grams of different lengths.  Common
grams are extended until they are rare, so each place of a word gives one gram
that few words share.  One edit can only affect the grams that cover the edited
character; the others keep their distance from the word's start or from its
end.  So of a word's grams it is enough to look up the rarest ones, until no
edit can affect them all, and to compare the words that meet there."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulytics.llm.staging import staged
from menulytics.llm.wordscan import map_texts, text_bytes

#: Shortest and longest grams.  A gram is common if it stands in more than COMMON
#: places and in more than one of PLACES: so there are at most PLACES common grams of each length.
LEAST, MOST, COMMON, PLACES = 2, 6, 1024, 1 << 18

LOWER = np.zeros(256, np.uint8)
LOWER[0x61:0x7B] = LOWER[0x41:0x5B] = np.arange(0x61, 0x7B)


def word_runs(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all texts (runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z
    in lower case), the byte each begins at, and where each text's words begin."""
    data, offsets = text_bytes(column)
    lead = data == 0xC3  # the first byte of U+00C0 to U+00FF, and of nothing else
    accent = lead.copy()
    accent[1:] |= lead[:-1]
    lower = np.where(accent, data, LOWER[data])
    inside = lower > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    begins[borders] = inside[borders]
    starts = np.flatnonzero(begins)
    kept = np.cumsum(inside)
    ends = np.append(kept[starts] - 1, kept[-1:] if len(data) else 0)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(lower[inside])), starts, np.searchsorted(starts, offsets)


def count_words(documents: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """The words of whole texts with at least ``least_length`` characters and
    ``least_count`` occurrences, as word and n.  Each slice of a task's texts is
    counted before it is shuffled."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = word_runs(batch.column("text"))[0].dictionary_encode()
        n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        long = pc.greater_equal(pc.utf8_length(words.dictionary), least_length)
        return pa.RecordBatch.from_arrays([words.dictionary.filter(long).cast(pa.string()), pa.array(n).filter(long)], ["word", "n"])

    counts = map_texts(documents.select(F.col("text").cast("string").alias("text")), run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def common_grams(words: DataFrame) -> dict[str, int]:
    """The common grams shorter than the longest, with their number of places."""
    grams = words.select(F.explode(F.expr(
        f"flatten(transform(sequence({LEAST}, {MOST - 1}), q -> transform(sequence(1, greatest(1, length(word) - q + 1)), p -> substring(word, p, q))))")).alias("gram"))
    places = words.agg(F.sum(F.length("word"))).first()[0] or 0
    counted = grams.groupBy("gram").count().where(F.col("count") > max(COMMON, places // PLACES))
    return {r["gram"]: r["count"] for r in counted.collect()}


def letters(word: str) -> int:
    """One bit for each letter that stands in the word; some letters share a bit."""
    bits = 0
    for letter in word:
        bits |= 1 << ord(letter) % 63
    return bits


def looked_up(word: str, common: dict[str, int]) -> Iterator[tuple[str, str, int]]:
    """The grams that a word is looked up by: a name for how it was cut into
    grams, the gram, and its place.

    An edit affects only the grams that cover the edited character (or end with
    the word, if they would have grown further).  So from the rarest gram on, a
    word needs no more grams than it takes to have none of its characters in all
    of them.  Where all its grams together share a character, the word is looked
    up by grams of the shortest length too, which never do in four characters."""
    size = len(word)
    grown = []
    for start in range(size - LEAST + 1):
        end = start + LEAST
        while end - start < MOST and word[start:end] in common:
            end += 1
            if end > size:
                break
        grown.append((start, end))
    for cut, grams in ("grown", grown), ("short", [(start, start + LEAST) for start in range(size - LEAST + 1)]):
        low, high = 0, size + 1
        for _, gram, start, end in sorted((common.get(word[start:end], 0), word[start:end], start, end) for start, end in grams):
            yield cut, gram, start
            low, high = max(low, start), min(high, end)
            if low >= high:
                return


def near_words(words: DataFrame) -> DataFrame:
    """Every two words (of column ``word``, all different and of five characters
    or more) that differ by one inserted, deleted or replaced character, once:
    word and longer (the later one, if both are as long).

    A gram before the edit keeps its distance from the start, one after it the
    distance from the end; so words meet by gram, place and length.  Most that
    meet differ in more than two of their letters and need no full comparison.
    Only the common grams, whose number is bounded, are sent to all tasks."""
    shared = words.sparkSession.sparkContext.broadcast(common_grams(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(word, len(word), letters(word), *found) for word in batch.column("word").to_pylist() for found in looked_up(word, shared.value)]
            kinds = (pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], ["word", "size", "letters", "cut", "gram", "place"])

    # both steps take longer than their tables' sizes suggest, so their partitions are not merged
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = words.select("word").repartition(parts, "word")
    grams = staged(spread.mapInArrow(run, "word string, size int, letters long, cut string, gram string, place int"))

    def meeting(name: str, longer: int) -> DataFrame:
        size = F.col("size") - longer
        keys = (F.xxhash64(F.lit("same"), "cut", "gram", "place", "size"), F.xxhash64(F.lit("start"), "cut", "gram", "place", size),
                F.xxhash64(F.lit("end"), "cut", "gram", F.col("size") - F.col("place"), size))
        met = grams.select(F.col("word").alias(name), F.col("letters").alias(f"{name}_letters"), F.explode(F.array(*keys)).alias("key"))
        return met.repartition(parts, "key")

    alike = F.bit_count(F.col("word_letters").bitwiseXOR(F.col("longer_letters"))) <= 2
    pairs = meeting("word", 0).join(meeting("longer", 1).hint("merge"), "key").where(
        alike & ((F.length("word") < F.length("longer")) | (F.col("word") < F.col("longer"))) & (F.levenshtein("word", "longer", 1) == 1))
    return pairs.select("word", "longer").distinct()


def spelling_variants(documents: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """The words of the documents with at least ``least_length`` characters and
    ``least_count`` occurrences, with their usual forms: word, form, root, n,
    n_near, form_n.

    Words are near if they differ by one inserted, deleted or replaced
    character; n_near counts a word's near words.  Its form is the most frequent
    of them (ties: the first in code-point order) if that is at least ``times``
    as frequent, else null; form_n is the form's count.  Its root is the end of
    the chain of forms, the word itself if it has none.  Null texts have no
    words; repeated rows count again; other columns are not read."""
    if least_length < 4 or times < 2:
        raise ValueError("words need four characters at least, and forms twice the count")
    words = staged(count_words(documents, least_length, least_count))
    pairs = near_words(words)
    near = pairs.union(pairs.select("longer", "word")).toDF("word", "near").join(words.toDF("near", "near_n"), "near")
    near = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = -F.col("best.col1") >= times * F.col("n")
    found = staged(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.col1")).alias("form_n")))

    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    longest = int(words.agg(F.max("n")).first()[0] or 1).bit_length()  # counts double along a chain
    for _ in range(longest.bit_length()):  # each round doubles the part of a chain that is followed
        roots = staged(roots.join(roots.toDF("root", "further"), "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
