"""Secrets in texts: known shapes, and strings that pass tests of randomness.

Known shapes are assignments to secret-sounding names, access key ids and long
hexadecimal runs.  Other long strings are tested against the alphabet of their
likely encoding: are its characters equally frequent (chi-squared), do high and
low ones alternate as often as chance has it (runs), and are neighbours
unrelated (serial correlation)?  Strings that fail are ordinary names and
words; how many of them may be wrongly told so is held down by false-discovery
control among strings of similar length.  The rest are reported as random."""

from __future__ import annotations

import math
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulytics.llm.staging import staged
from menulytics.llm.wordscan import map_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS, HEX = re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")
LEAST = {"assign": 12, "access": 18, "hex": 16}
KINDS = ("assign", "access", "hex", "random")
#: Strings tested for randomness, and a quick look for texts that can hold any span.
TOKEN = re.compile("[A-Za-z0-9+/_-]{20,}")
HINT = "(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{16}|[A-Za-z0-9+/_-]{20}"
#: Encodings from narrow to wide; a string belongs to the first that holds it and needs a letter.
ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz",
             "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdefghijklmnopqrstuvwxyz",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
             "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-")
#: Share of strings called ordinary that may be random, and steps per factor of ten in which p-values are counted.
FALSE_DISCOVERIES, STEPS = 0.05, 10


def tail(z: float) -> float:
    """Chance of a normal value above ``z``."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(text: str) -> float | None:
    """p-value of the text being random in its encoding; None if it has none."""
    if not re.search("[A-Za-z]", text):
        return None
    alphabet = next((a for a in ALPHABETS if set(text) <= set(a)), None)
    if alphabet is None:
        return None
    n, size = len(text), len(alphabet)
    at = [alphabet.index(c) for c in text]
    expected = n / size
    freedom = size - 1
    squared = sum((at.count(i) - expected) ** 2 for i in set(at)) / expected + (size - len(set(at))) * expected
    uniform = tail(((squared / freedom) ** (1 / 3) - 1 + 2 / (9 * freedom)) / math.sqrt(2 / (9 * freedom)))
    high = [i >= size / 2 for i in at]
    ups = sum(high)
    downs = n - ups
    mean = 1 + 2 * ups * downs / n
    spread = (mean - 1) * (mean - 2) / (n - 1)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    alternating = 2 * tail(abs(runs - mean) / math.sqrt(spread)) if spread > 0 else 2.0**-n
    centre = sum(at) / n
    variance = sum((i - centre) ** 2 for i in at)
    serial = 2 * tail(abs(sum((a - centre) * (b - centre) for a, b in zip(at, at[1:])) / variance + 1 / n) * math.sqrt(n)) if variance else 0.0
    return min(1.0, 3 * min(uniform, alternating, serial))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the known shapes: start, number of the kind, end; in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST["access"]]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= LEAST["hex"]]
    return sorted(found)


def tested_strings(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Other strings with an encoding: start, end, length band, and p-value as steps below 1."""
    out, at, reach = [], 0, 0  # reach: the last end among known spans that start before the string ends
    for m in TOKEN.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reach = max(reach, known[at][2])
            at += 1
        if reach > m.start():
            continue
        if (p := randomness(m[0])) is not None:
            out.append((m.start(), m.end(), len(m[0]).bit_length(), min(300, int(-math.log10(max(p, 1e-30)) * STEPS))))
    return out


SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
TESTED = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("band", pa.int32()), ("level", pa.int32())])


def scan(documents: DataFrame) -> DataFrame:
    """Per document: spans of known shapes, and the strings tested for randomness."""
    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text")
        hinted = pc.match_substring_regex(texts, HINT).fill_null(False).to_pylist()
        known, tested = [[]] * len(batch), [[]] * len(batch)
        for i, hint in enumerate(hinted):
            if hint:
                text = texts[i].as_py()
                known[i] = known_spans(text)
                tested[i] = tested_strings(text, known[i])
        name = lambda rows, kind: pa.array([[dict(zip(kind.names, x)) for x in row] for row in rows], pa.list_(kind))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), name(known, SPAN), name(tested, TESTED)], ["doc_id", "known", "tested"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_texts(documents.select("doc_id", F.col("text").cast("string").alias("text")), kernel,
                     f"doc_id {kind}, known array<struct<start int, kind int, end int>>, tested array<struct<start int, end int, band int, level int>>")


def ordinary_levels(scanned: DataFrame) -> dict[int, int]:
    """Per length band, the level from which strings count as ordinary
    (Benjamini-Hochberg over all strings of the band; at most 301 counts each)."""
    counts: dict[int, dict[int, int]] = {}
    for r in scanned.select(F.explode("tested").alias("t")).groupBy("t.band", "t.level").count().collect():
        counts.setdefault(r.band, {})[r.level] = r["count"]
    limits = {}
    for band, levels in counts.items():
        below, total = 0, sum(levels.values())
        for level in sorted(levels, reverse=True):
            below += levels[level]
            if 10 ** (-level / STEPS) <= FALSE_DISCOVERIES * below / total:
                limits[band] = level
    return limits


def secret_spans(documents: DataFrame) -> DataFrame:
    """Per document: ``known`` and ``spans`` (known and random), each an array
    of (start, kind, end) in order; positions count characters, ends exclusive.

    Null and empty texts have no spans.  Kinds are numbered as in :data:`KINDS`."""
    scanned = staged(scan(documents))
    limits = ordinary_levels(scanned)
    table = F.create_map(*(F.lit(x) for pair in (limits or {0: 0}).items() for x in pair))
    random = F.filter("tested", lambda x: x["level"] < F.coalesce(F.try_element_at(table, x["band"]), F.lit(10**6)))
    added = F.transform(random, lambda x: F.struct(x["start"].alias("start"), F.lit(3).alias("kind"), x["end"].alias("end")))
    return scanned.select("doc_id", "known", F.array_sort(F.concat("known", added)).alias("spans"))


def span_text(spans: str) -> F.Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")
