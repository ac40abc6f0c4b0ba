"""Near-duplicate documents by BagMinHash.

A text is the multiset of its five-word sequences.  Its signature holds, for
each component, the earliest point of Poisson processes laid over the weight
(count) range of every sequence; two signatures agree in a component with
probability equal to the weighted Jaccard similarity of the multisets.
Processes cover doubling ranges of the weight and are split at their first
point until a range is a single unit, so that texts with different counts
still share the points of the weight they have in common.  Texts that share a
band of the signature are candidates and their multiset overlap decides.

Candidates first meet one text of each band bucket, which joins large groups at
little cost.  Texts whose buckets still hold several groups then meet over their
rarest sequences, which finds every similar pair among them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulytics.llm.components import components
from menulytics.llm.staging import staged, staged_for_some
from menulytics.llm.wordscan import Words, lists, map_texts, mix, sequence_hash, text_bytes

#: Words of a sequence, least similarity, components of a signature.
SHINGLE, SIMILARITY, COMPONENTS = 5, 0.8, 128
#: Components per band.  Texts at the least similarity miss every band of 4 once in 20 million pairs; longer bands split large groups.
BANDS = (4, 8)
#: Fixed-point scale of process times: sums are then exact and do not depend on how points are batched.
TICKS = float(1 << 36)
#: 64-bit words of a text's parities, and texts of a common item that one task compares with others.
PARITY_WORDS, BLOCK = 8, 1000
#: Slack of comparisons with a share of a size.
ROUNDING = 1e-6


def shingles(data: np.ndarray, offsets: np.ndarray, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct word sequences of each text: text, hash and count, ordered
    by text.  A text of fewer words is a single sequence; one without words has none."""
    words = Words(data, offsets)
    counts = np.bincount(words.text, minlength=words.texts)
    owner, hashes = [], []
    for n in (*np.unique(counts[(counts > 0) & (counts < length)]), length):
        at = words.runs(int(n))
        at = at[np.minimum(counts[words.text[at]], length) == n]
        owner.append(words.text[at])
        hashes.append(sequence_hash(words.hash, at, int(n)))
    owner, hashes = np.concatenate(owner), np.concatenate(hashes)
    _, first, count = np.unique(hashes ^ mix(owner.astype(np.uint64)), return_index=True, return_counts=True)
    order = np.argsort(owner[first], kind="stable")
    return owner[first][order], hashes[first][order], count[order]


def signatures(owner: np.ndarray, hashes: np.ndarray, count: np.ndarray, texts: int, size: int = COMPONENTS) -> np.ndarray:
    """BagMinHash signatures (texts x size) of weighted elements."""
    signature = np.full((texts, size), np.iinfo(np.int64).max)
    low = [np.zeros(len(count), np.int64)]
    element = [np.arange(len(count))]
    span = [np.ones(len(count), np.int64)]
    edge = 1
    while len(count) and edge < count.max():  # ranges (1, 2], (2, 4], (4, 8] ... that the count reaches into
        reached = np.flatnonzero(count > edge)
        element.append(reached), low.append(np.full(len(reached), edge)), span.append(np.full(len(reached), edge))
        edge *= 2
    element, low, span = (np.concatenate(x) for x in (element, low, span))
    seed = mix(hashes[element] + mix(low.astype(np.uint64) + np.uint64(7)))
    time, step = np.zeros(len(element), np.int64), np.zeros(len(element), np.uint64)
    waiting = np.zeros(len(element), bool)  # its next point is already known to be at ``time``
    while len(element):
        row = owner[element]
        active = np.bincount(row, minlength=texts)
        points = np.where(span > 1, 1, np.clip(2 * size // active[row], 1, 4 * size))  # few elements: many points at once
        at = np.repeat(np.arange(len(element)), points)
        starts = np.cumsum(points) - points
        number = (np.arange(len(at)) - starts[at]).astype(np.uint64)
        draw = mix(seed[at] + (step[at] + number + np.uint64(1)) * np.uint64(0xA0761D6478BD642F))
        gap = (-np.log1p(-((draw >> np.uint64(11)) / float(1 << 53))) * TICKS).astype(np.int64) // span[at]
        gap[starts[waiting]] = 0
        total = np.cumsum(gap)
        moment = time[at] + total - (total[starts] - gap[starts])[at]
        unit = span[at] == 1
        place = row[at[unit]] * size + (mix(draw[unit]) % np.uint64(size)).astype(np.int64)
        np.minimum.at(signature.reshape(-1), place, moment[unit])
        latest = signature.max(axis=1)
        last = starts + points - 1
        time, step = moment[last], step + points.astype(np.uint64)
        alive = time < latest[row]
        whole, split = np.flatnonzero(alive & (span == 1)), np.flatnonzero(alive & (span > 1))
        half, right = span[split] // 2, (draw[starts[split]] & np.uint64(1)).astype(bool)
        parts = [(element[whole], low[whole], span[whole], seed[whole], time[whole], step[whole], np.zeros(len(whole), bool))]
        for side in (False, True):
            start = low[split] + half * side
            parts.append((element[split], start, half, mix(seed[split] + np.uint64(1 + side)), time[split], np.zeros(len(split), np.uint64), right == side))
        element, low, span, seed, time, step, waiting = (np.concatenate(x) for x in zip(*parts))
        inside = low < count[element]
        element, low, span, seed, time, step, waiting = (x[inside] for x in (element, low, span, seed, time, step, waiting))
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    """Hashes of the bands of each signature (texts x bands)."""
    keys = []
    for width in BANDS:
        for start in range(0, signature.shape[1], width):
            key = np.full(len(signature), width << 32 | start, np.uint64)
            for column in range(start, start + width):
                key = mix(key + signature[:, column].astype(np.uint64))
            keys.append(key)
    return np.stack(keys, axis=1)


def single_items(hashes: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The multiset as a set, each repeat of a sequence with its own hash: place in ``hashes``, and hash."""
    at = np.repeat(np.arange(len(count)), count)
    repeat = np.arange(len(at)) - (np.cumsum(count) - count)[at]
    return at, mix(hashes[at] + mix(repeat.astype(np.uint64)))


def parities(owner: np.ndarray, hashes: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """For each text, whether the number of its items in each of 64 *
    PARITY_WORDS classes is odd.  Two texts differ in at least as many items as parities."""
    at, items = single_items(hashes, count)
    words = np.zeros(texts * PARITY_WORDS, np.uint64)
    place = owner[at] * PARITY_WORDS + (items >> np.uint64(6)).astype(np.int64) % PARITY_WORDS
    np.bitwise_xor.at(words, place, np.uint64(1) << (items & np.uint64(63)))
    return words


def sketch(documents: DataFrame) -> DataFrame:
    """Per document: a hash of its multiset, its size, its parities and its band keys."""
    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        owner, hashes, count = shingles(*text_bytes(batch.column("text")))
        keys = band_keys(signatures(owner, hashes, count, len(batch)))
        size = np.bincount(owner, count, len(batch)).astype(np.int64)
        total = np.zeros(len(batch), np.uint64)
        np.add.at(total, owner, mix(hashes) * count.astype(np.uint64))
        rows = np.repeat(np.arange(len(batch)), np.where(size > 0, keys.shape[1], 0))
        odd = lists(np.repeat(np.arange(len(batch)), PARITY_WORDS), parities(owner, hashes, count, len(batch)).view(np.int64), len(batch), pa.int64())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total.view(np.int64)), pa.array(size), odd,
                                           lists(rows, keys[size > 0].reshape(-1).view(np.int64), len(batch), pa.int64())], ["doc_id", "content", "size", "odd", "bands"])

    return map_texts(documents, kernel, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, content long, size long, odd array<long>, bands array<long>")


def bags(documents: DataFrame) -> DataFrame:
    """The documents, one row per doc_id, with ``bag`` in place of their text:
    the multiset as a set, each repeat of a sequence with its own hash."""
    others = [c for c in documents.columns if c != "text"]

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        owner, hashes, count = shingles(*text_bytes(batch.column("text")))
        at, items = single_items(hashes, count)
        return pa.RecordBatch.from_arrays([*map(batch.column, others), lists(owner[at], items.view(np.int64), len(batch), pa.int64())], [*others, "bag"])

    kinds = ", ".join(f"{c} {documents.schema[c].dataType.simpleString()}" for c in others)
    return map_texts(documents, kernel, f"{kinds}, bag array<long>").dropDuplicates(["doc_id"])


def bucket_members(texts: DataFrame) -> DataFrame:
    """The texts of every band bucket that holds several: bucket, doc_id, size, odd and members (their number)."""
    each = texts.select("doc_id", "size", "odd", F.explode("bands").alias("bucket"))
    counts = each.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    return staged(each.join(counts, "bucket"))


def can_be_similar(a: str, b: str) -> F.Column:
    """False only for texts whose sizes or parities rule out the least similarity."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    differ = sum((F.bit_count(F.col(f"{a}.odd")[i].bitwiseXOR(F.col(f"{b}.odd")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    return ((F.least(size_a, size_b) >= SIMILARITY * F.greatest(size_a, size_b))
            & (differ * (1 + SIMILARITY) <= (size_a + size_b) * (1 - SIMILARITY) + 1))  # the 1 allows for rounding


def hub_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of every text with the hub of each of its buckets, the text
    with the most neighbours over all its buckets: they grow with the texts and
    not with the square of a group."""
    weight = shared.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    ranked = shared.join(weight, "doc_id")
    hub = ranked.groupBy("bucket").agg(F.max(F.struct("weight", "doc_id", "size", "odd")).alias("hub"))
    return (
        ranked.alias("x").join(hub, "bucket").where("x.doc_id != hub.doc_id").where(can_be_similar("x", "hub"))
        .select(F.least("x.doc_id", "hub.doc_id").alias("a"), F.greatest("x.doc_id", "hub.doc_id").alias("b")).distinct()
    )


def open_texts(shared: DataFrame, found: DataFrame) -> DataFrame:
    """The texts (doc_id, component) that share a bucket with a text of another component of ``found``."""
    texts = shared.select("bucket", "doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    several = texts.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    return texts.join(several, "bucket", "left_semi").select("doc_id", "component").distinct()


def rare_items(bag: DataFrame) -> DataFrame:
    """The items by which each text (doc_id, component, bag) can be found: item,
    and how many rarer items the text has ``before`` it.

    Two texts of the least similarity share one of the rarest fifth of their
    items.  Items that no other text has come first in this order and lead to
    no one, so a text with many of them is left out."""
    items = bag.select("doc_id", F.explode("bag").alias("item"))
    usual = items.groupBy("item").agg(F.count("*").alias("texts")).where("texts > 1")
    ordered = items.join(usual, "item").groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("texts", "item"))).alias("usual"))
    own = F.col("size") - F.size("usual")
    reach = F.size("usual") - F.ceil(SIMILARITY * F.col("size") - ROUNDING) + 1
    return (
        ordered.join(bag.select("doc_id", "component", F.size("bag").alias("size")), "doc_id").where(reach > 0)
        .select("doc_id", "component", "size", own.alias("own"), F.posexplode(F.slice("usual", F.lit(1), reach.cast("int"))).alias("at", "found"))
        .select("doc_id", "component", "size", (F.col("own") + F.col("at")).alias("before"), "found.item")
    )


def open_pairs(bag: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts (doc_id, component, bag) of different components that can be similar.

    Texts meet over their rare items.  Of two texts one is outside the item's
    largest component, so members of a large group are not compared with one
    another.  Texts of a very common item are dealt over several blocks."""
    rare = staged(rare_items(bag))
    largest = (rare.groupBy("item", "component").agg(F.count("*").alias("texts"))
               .groupBy("item").agg(F.max(F.struct("texts", "component")).alias("most"), F.sum("texts").alias("all")).where("most.texts < all")
               .select("item", F.col("most.component").alias("largest"), F.ceil(F.col("all") / BLOCK).cast("int").alias("blocks")))
    texts = staged(rare.join(largest, "item"))
    x = texts.where("component != largest").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("x")
    y = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")).alias("y")
    apart = (F.col("x.component") != F.col("y.component")) & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.doc_id") < F.col("y.doc_id")))
    left = F.least(F.col("x.size") - F.col("x.before"), F.col("y.size") - F.col("y.before"))  # items the two can still share
    enough = left >= SIMILARITY / (1 + SIMILARITY) * (F.col("x.size") + F.col("y.size")) - ROUNDING
    pairs = x.join(y, [F.col("x.item") == F.col("y.item"), F.col("x.block") == F.col("y.block"), apart, enough])
    return pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def similar(pairs: DataFrame, bag: DataFrame) -> DataFrame:
    """The pairs (a, b) whose multisets (doc_id, bag) overlap enough."""
    bag = bag.select("doc_id", "bag")
    both = pairs.join(bag.toDF("a", "bag_a"), "a").join(bag.toDF("b", "bag_b"), "b")
    common = F.size(F.array_intersect("bag_a", "bag_b"))
    return both.where(common >= SIMILARITY * (F.size("bag_a") + F.size("bag_b") - common)).select("a", "b")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of documents with equal or nearly equal texts.

    Returns one row per doc_id with group_id, the smallest doc_id of its
    group; a document without near copies is its own group.  Null and empty
    texts, and texts without words, count as copies of one another.  Rows that
    repeat a doc_id become one row; rows without a doc_id are left out."""
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).where("doc_id is not null")
    sketches = staged(sketch(texts))
    copies = sketches.groupBy("content", "size").agg(F.min("doc_id").alias("first"))
    groups = sketches.select("doc_id", "content", "size").join(copies, ["content", "size"]).groupBy("doc_id").agg(F.min("first").alias("first"))
    groups = staged(groups)
    firsts = groups.where("doc_id = first").select("doc_id")
    shared = bucket_members(sketches.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    pairs = staged(hub_pairs(shared))
    links = staged(similar(pairs, staged_for_some(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), bags)))
    bag = staged_for_some(texts, open_texts(shared, components(links)), bags)
    more = similar(staged(open_pairs(bag)), bag)
    found = components(links.union(more))
    return groups.join(found.withColumnRenamed("node", "first"), "first", "left").select("doc_id", F.coalesce("component", "first").alias("group_id"))
