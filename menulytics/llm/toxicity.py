"""Toxicity scores from a counterfactually regularised classifier.

A sparse logistic model over words and word beginnings is trained on labelled
texts.  Each training text that names a group of people is also seen with the
names swapped for others of their kind, and any change of its score is
penalised, so a neutral mention of a group does not make a text toxic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulytics.llm.staging import staged
from menulytics.llm.wordscan import Words, lists, map_texts, text_bytes

#: Terms that are swapped for the next one of their line.
IDENTITY_TERMS = (
    "christian muslim jewish hindu buddhist atheist",
    "christians muslims jews hindus buddhists atheists",
    "women men",
    "woman man",
    "gay straight lesbian bisexual",
    "black white asian latino",
    "african european american mexican indian chinese",
    "immigrant refugee native",
    "immigrants refugees natives",
    "deaf blind disabled",
    "femmes hommes",
    "musulmans chrétiens juifs",
    "mujeres hombres",
    "musulmanes cristianos judíos",
    "frauen männer",
    "muslime christen juden",
)
#: Features are hashed into this many slots; a word's first bytes are a feature too.
SLOTS, PREFIX_BYTES = 1 << 18, 4
#: Labelled texts per class that training uses at most, chosen by a hash of their id.
SAMPLE_PER_CLASS = 5_000
#: Weight of score changes under swapped identity terms, sparsity, step size, and passes over the sample.
COUNTERFACTUAL_WEIGHT, SPARSITY, RATE, PASSES = 1.0, 5e-4, 1.0, 100


def term_swaps(terms: tuple[str, ...] = IDENTITY_TERMS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the identity terms, ascending, and hash and beginning of the term that replaces each."""
    groups = [line.split() for line in terms]
    words = Words(*text_bytes(pa.array([t for g in groups for t in g])), PREFIX_BYTES)
    after = np.concatenate([start + (np.arange(len(g)) + 1) % len(g) for start, g in zip(np.cumsum([0, *map(len, groups)]), groups)])
    order = np.argsort(words.hash)
    return words.hash[order], words.hash[after][order], words.prefix[after][order]


def features(text: np.ndarray, words: np.ndarray, beginnings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct feature slots of each text: text and slot, ordered by text."""
    slot = np.concatenate([words % np.uint64(SLOTS), (beginnings ^ np.uint64(0x5DEECE66D)) % np.uint64(SLOTS)]).astype(np.int64)
    pairs = np.unique(np.tile(text, 2) * SLOTS + slot)
    return pairs // SLOTS, pairs % SLOTS


def training_features(texts: DataFrame) -> DataFrame:
    """Per labelled text: its slots, and its slots with identity terms swapped (empty if it has none)."""
    swaps = term_swaps()

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(*text_bytes(batch.column("text")), PREFIX_BYTES)
        known, word, beginning = swaps
        place = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
        named = known[place] == words.hash
        affected = np.isin(words.text, words.text[named])
        swapped = features(words.text[affected], np.where(named, word[place], words.hash)[affected], np.where(named, beginning[place], words.prefix)[affected])
        plain = features(words.text, words.hash, words.prefix)
        return pa.RecordBatch.from_arrays([batch.column("toxic"), *(lists(owner, slot, len(batch), pa.int32()) for owner, slot in (plain, swapped))],
                                          ["toxic", "slots", "swapped"])

    return map_texts(texts, kernel, "toxic int, slots array<int>, swapped array<int>")


def fit(sample: pa.Table, totals: dict[int, int]) -> tuple[np.ndarray, float]:
    """Weights and intercept of the model; ``totals`` counts all labelled rows per class.

    Proximal adaptive gradient steps on the log loss, weighted to the classes'
    real shares, plus the squared score change of texts with swapped terms."""
    toxic = sample.column("toxic").to_numpy().astype(float)
    if len(np.unique(toxic)) < 2:  # nothing to learn: the share of toxic labels decides
        share = toxic.mean() if len(toxic) else 0.0
        return np.zeros(SLOTS), 20.0 * (2 * share - 1)
    sides = []
    for name in ("slots", "swapped"):
        column = sample.column(name).combine_chunks()
        slot = column.flatten().to_numpy()
        sides.append((np.repeat(np.arange(len(toxic)), np.diff(column.offsets.to_numpy())), slot))
    (row, slot), (row_swapped, slot_swapped) = sides
    in_toxic, everywhere = np.bincount(slot, toxic[row], SLOTS), np.bincount(slot, minlength=SLOTS)
    usual = np.minimum(in_toxic / toxic.sum(), (everywhere - in_toxic) / (1 - toxic).sum())
    usable = (everywhere >= 3) & (usual <= 0.3)  # words usual in both classes tell nothing
    row, slot = row[usable[slot]], slot[usable[slot]]
    paired = np.isin(row, row_swapped)
    row_plain, slot_plain = row[paired], slot[paired]
    row_swapped, slot_swapped = row_swapped[usable[slot_swapped]], slot_swapped[usable[slot_swapped]]
    share = np.where(toxic == 1, totals[1] / toxic.sum(), totals[0] / (1 - toxic).sum())
    share /= share.sum()
    weights, intercept, seen, seen_intercept = np.zeros(SLOTS), 0.0, np.full(SLOTS, 1e-8), 1e-8
    count = len(toxic)
    for _ in range(PASSES):
        score = intercept + np.bincount(row, weights[slot], count)
        error = share * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic)
        slope = np.bincount(slot, error[row], SLOTS)
        if len(row_swapped):
            change = share * COUNTERFACTUAL_WEIGHT * (np.bincount(row_plain, weights[slot_plain], count) - np.bincount(row_swapped, weights[slot_swapped], count))
            slope += np.bincount(slot_plain, change[row_plain], SLOTS) - np.bincount(slot_swapped, change[row_swapped], SLOTS)
        seen += slope**2
        step = RATE / np.sqrt(seen)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * SPARSITY, 0)
        seen_intercept += error.sum() ** 2
        intercept -= RATE / seen_intercept**0.5 * error.sum()
    return weights, intercept


def train(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit the model on labelled documents; the sample is bounded by :data:`SAMPLE_PER_CLASS`.
    Labels of documents that are not there have no part in it."""
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    labels = staged(labels.join(documents.select("doc_id"), "doc_id", "left_semi"))
    totals = {0: 0, 1: 0} | {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = None
    for kind in (0, 1):
        part = labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
        chosen = part if chosen is None else chosen.union(part)
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    return fit(training_features(texts.select("toxic", "text")).toArrow(), totals)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def with_score(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with ``score``, the probability that their text is toxic.

    Every text is scored whole from its words alone; texts without words, and
    null texts, get the score of a text without features.  Without labels of
    both classes every score is close to 0 or 1, as the labels are."""
    weights, intercept = train(documents, labels.where(~held_out()))
    model = documents.sparkSession.sparkContext.broadcast((weights.astype(np.float32), intercept))

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        weights, intercept = model.value
        words = Words(*text_bytes(batch.column("text")), PREFIX_BYTES)
        row, slot = features(words.text, words.hash, words.prefix)
        score = intercept + np.bincount(row, weights[slot], len(batch))
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(score, -30, 30))))], [*batch.schema.names, "score"])

    kept = documents.drop("score")
    schema = type(kept.schema)([*kept.schema.fields]).add("score", "double")
    return map_texts(kept, kernel, schema)
