"""Fill-in-the-middle examples: texts cut in three, with the middle moved last.

A text falls into units: runs of letters A-Z and a-z, and single other
characters.  Both cuts lie between units.  Where units begin is held as a
compressed set of byte positions, in containers of 65,536 positions each, so
even a very long text needs a few bits per unit; a cut after k units is the
k-th member of that set, found by a search over the containers' sizes and a
selection inside one container."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulytics.llm.wordscan import map_texts, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Positions per container, and the bytes of a container that holds one bit for each.
SPAN, BITMAP_BYTES = 1 << 16, 1 << 13

LETTER = np.zeros(256, bool)
LETTER[0x41:0x5B] = LETTER[0x61:0x7B] = True


class Positions:
    """An ordered set of positions, given as one mark per position.

    Each container takes the smallest of three forms: an array of its
    positions, a bitmap, or runs of neighbouring positions."""

    def __init__(self, marks: np.ndarray):
        self.containers = [self._container(marks[low : low + SPAN]) for low in range(0, len(marks), SPAN)]
        self.before = np.cumsum([0, *(size for size, _, _ in self.containers)])

    def __len__(self) -> int:
        return int(self.before[-1])

    @staticmethod
    def _container(marks: np.ndarray) -> tuple[int, str, tuple[np.ndarray, ...]]:
        places = np.flatnonzero(marks)
        first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        forms = {"array": 2 * len(places), "bitmap": BITMAP_BYTES, "runs": 4 * len(first)}
        form = min(forms, key=forms.get)
        if form == "array":
            held = (places.astype(np.uint16),)
        elif form == "bitmap":
            held = (np.packbits(marks),)
        else:
            held = (places[first].astype(np.uint16), first.astype(np.uint16))
        return len(places), form, held

    def select(self, k: int) -> int:
        """The member that has ``k`` smaller ones."""
        at = int(np.searchsorted(self.before, k, "right")) - 1
        k -= int(self.before[at])
        _, form, held = self.containers[at]
        if form == "array":
            place = held[0][k]
        elif form == "bitmap":
            upto = np.cumsum(np.bitwise_count(held[0]), dtype=np.int64)
            byte = int(np.searchsorted(upto, k, "right"))
            bits = np.flatnonzero(np.unpackbits(held[0][byte : byte + 1]))
            place = 8 * byte + bits[k - (upto[byte - 1] if byte else 0)]
        else:
            run = int(np.searchsorted(held[1], k, "right")) - 1
            place = int(held[0][run]) + k - int(held[1][run])
        return at * SPAN + int(place)


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A mark for every byte of the texts that begins a unit."""
    letter = LETTER[data]
    inside = letter.copy()
    inside[1:] &= letter[:-1]
    inside[offsets[:-1][offsets[:-1] < len(data)]] = False
    return ~inside & ((data & 0xC0) != 0x80)


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Each document as a training text for filling gaps: doc_id, n (units),
    form, prefix_chars, middle_chars and output.

    The cuts and the form follow from the SHA-256 of ``seed`` and the doc_id,
    so a rerun gives the same texts.  Form ``psm`` reads prefix, suffix,
    middle, form ``spm`` suffix, prefix, middle, each part after its marker.
    Form ``plain`` is the text itself: for ``plain_percent`` of documents, and
    always for empty texts and texts that hold a marker.  Its character counts
    are null.  A null text counts as empty and a null doc_id as an empty name;
    repeated rows give equal rows.  Other columns are not read."""
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("text"))
        starts, characters = unit_starts(data, offsets), (data & 0xC0) != 0x80
        rows = []
        for name, low, high in zip(batch.column("name").to_pylist(), offsets.tolist(), offsets[1:].tolist()):
            text = data[low:high].tobytes()
            borders = Positions(np.append(starts[low:high], True))
            drawn = hashlib.sha256(f"{seed}:{name}".encode()).digest()
            one, two, kept, order = (int.from_bytes(drawn[i : i + 4]) for i in range(0, 16, 4))
            if not text or kept % 100 >= 100 - plain_percent or any(m in text for m in markers):
                rows.append((len(borders) - 1, "plain", None, None, text))
                continue
            first, last = (borders.select(k) for k in sorted((one % len(borders), two % len(borders))))
            prefix, middle, suffix = text[:first], text[first:last], text[last:]
            if order % 100 < suffix_first_percent:
                form, parts = "spm", (markers[1], suffix, markers[0], prefix, markers[2], middle)
            else:
                form, parts = "psm", (markers[0], prefix, markers[1], suffix, markers[2], middle)
            rows.append((len(borders) - 1, form, np.count_nonzero(characters[low : low + first]),
                         np.count_nonzero(characters[low + first : low + last]), b"".join(parts)))
        n, form, before, inside, output = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(before, pa.int64()),
             pa.array(inside, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    read = documents.select("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("name"), F.col("text").cast("string").alias("text"))
    return map_texts(read, run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output="output", form="form") -> F.Column:
    """The text that a fill-in-the-middle example was made of."""
    part = F.split(F.col(output), "<[PSM]>", -1)
    return (F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col(output)))
