"""Token sequences on disk: length-delimited binary records with an offset index.

A record is framed as TFRecord readers expect: the payload's length (8 bytes),
a masked CRC-32C of the length, the payload, and a masked CRC-32C of it.  The
payload holds the bytes per token (4 bytes), the doc_id (8) and the tokens.
The index, a Parquet table beside the files, says where each record lies, so
training can read records in any order without scanning the files."""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menulytics.llm.wordscan import chunks, text_bytes

#: Distinct words a Python worker remembers with their tokens (about 150 MB), and bytes read at a time.
REMEMBERED, READ_BYTES = 500_000, 4 << 20
#: Words encoded as the lines of one text, and what they look like.
LINES, PLAIN = 2000, re.compile(r" ?[^\s\u180e]+")
LETTER = np.zeros(256, bool)
LETTER[0x41:0x5B] = LETTER[0x61:0x7B] = True
HEAD = np.dtype([("width", "<u4"), ("doc_id", "<i8")])
NO_ID = np.iinfo(np.int64).min
INDEX = "part int, file string, at long, size long, doc_id long, n_tokens long, before long"

# ---------------------------------------------------------------- checksums

#: The reflected polynomial of CRC-32C, bytes checked per step, and the constant added to masked checksums.
POLYNOMIAL, STEP, MASK = 0x82F63B78, 256, 0xA282EAD8


@lru_cache(maxsize=1)
def remainders() -> np.ndarray:
    """Row i: what each byte value at place i of a step leaves at the step's end."""
    last = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        last = np.where(last & 1, last >> 1 ^ np.uint32(POLYNOMIAL), last >> 1)
    rows = [last]
    for _ in range(STEP - 1):
        rows.append(rows[-1] >> 8 ^ last[rows[-1] & 0xFF])
    return np.array(rows[::-1], np.uint32)


def checksums(records: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of each record of four bytes or more."""
    table, places = remainders(), np.arange(STEP) * 256
    steps = np.array([-(-len(r) // STEP) for r in records], np.int64)
    first = np.cumsum(steps) - steps
    data = np.zeros(int(steps.sum()) * STEP, np.uint8)  # zeros before a record change nothing
    for record, end in zip(records, ((first + steps) * STEP).tolist()):
        data[end - len(record) : end] = np.frombuffer(record, np.uint8)
        data[end - len(record) : end - len(record) + 4] ^= 0xFF
    left = np.concatenate([np.zeros(0, np.uint32), *(
        np.bitwise_xor.reduce(table.ravel()[data[low : low + (1 << 20)].reshape(-1, STEP) + places], axis=1)
        for low in range(0, len(data), 1 << 20))])
    state = np.zeros(len(records), np.uint32)
    order = np.argsort(-steps, kind="stable")
    for i in range(int(steps.max(initial=0))):
        active = order[: np.count_nonzero(steps > i)]
        old = state[active]
        for byte in range(4):
            left[first[active] + i] ^= table[byte][old >> np.uint32(8 * byte) & np.uint32(0xFF)]
        state[active] = left[first[active] + i]
    state ^= np.uint32(0xFFFFFFFF)
    return (state >> np.uint32(15) | state << np.uint32(17)) + np.uint32(MASK)


# ---------------------------------------------------------------- tokens


class Encoder:
    """Encodes texts with a model of the tokenizers library, each distinct word once.

    Models that split texts by byte-level rules never let a token run from a
    visible character into white space, from a letter into punctuation, nor across
    the last space before a visible character, so the texts between such places
    encode on their own.
    Texts of other models are encoded whole."""

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(model)
        rules = json.loads(model)
        split = rules.get("pre_tokenizer") or {}
        self.by_word = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not rules.get("normalizer")
        self.visible, self.follows = np.zeros(256, bool), np.zeros(256, bool)
        self.visible[0x21:0x7F] = True
        self.follows[0x21:0x7F] = self.follows[0xC3:0xE0] = self.follows[0xE4:0xF5] = True  # lead bytes of no white space
        self.closes = self.visible & ~LETTER
        self.closes[0x30:0x3A] = False
        for token in self.model.get_added_tokens_decoder().values():
            self.follows[token.content.encode()[0]] = False
            self.closes[list(token.content.encode())] = False
        breaks = self.model.encode("\n", add_special_tokens=False).ids
        self.by_word &= len(breaks) == 1
        self.line_break = breaks[0] if breaks else -1
        self.width = 2 if self.model.get_vocab_size() <= 1 << 16 else 4
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.tokens, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _words(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The separately encoded parts of all texts, and where each text's parts begin."""
        data, offsets = text_bytes(column)
        begins = np.zeros(len(data) + 1, bool)
        if self.by_word and len(data):
            begins[:-2] = (data[:-1] == 0x20) & self.follows[data[1:]]
            begins[1:-1] |= (data[1:] == 0x0A) & self.visible[data[:-1]] | self.closes[data[1:]] & LETTER[data[:-1]]
        begins[offsets[:-1]] = True
        begins[-1] = False
        starts = np.flatnonzero(begins)
        return (pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)),
                np.searchsorted(starts, offsets))

    def _encode_lines(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of words without inner or trailing white space, in a row,
        and how many each has.  As lines of a text they encode faster than one by
        one, and no token crosses a line break that has visible text before it."""
        texts = ["\n".join((*words[low : low + LINES], "")) for low in range(0, len(words), LINES)]
        found = [np.array(e.ids, np.uint32) for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]
        tokens = np.concatenate([np.zeros(0, np.uint32), *found])
        ends = np.flatnonzero(tokens == self.line_break)
        return np.delete(tokens, ends), np.diff(ends, prepend=-1) - 1

    def _encode_each(self, words: set[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The words in some order, their tokens in a row, and how many each has."""
        words = list(words)
        found = [e.ids for e in self.model.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return words, np.fromiter((t for ids in found for t in ids), np.uint32, int(sizes.sum())), sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts in a row, and where each text's tokens start (one more entry than texts)."""
        words, first = self._words(texts)
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.number) > REMEMBERED:
            self.forget()
        fresh = [w for w in distinct if w not in self.number]
        plain = [w for w in fresh if self.by_word and PLAIN.fullmatch(w)]
        for known, tokens, sizes in (plain, *self._encode_lines(plain)), self._encode_each(set(fresh).difference(plain)):
            self.number.update(zip(known, range(len(self.number), len(self.number) + len(known))))
            self.tokens = np.concatenate([self.tokens, tokens])
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes))
        number = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        sizes = self.starts[number + 1] - self.starts[number]
        ends = np.cumsum(sizes)
        tokens = self.tokens[np.repeat(self.starts[number] - (ends - sizes), sizes) + np.arange(sizes.sum())]
        return tokens, np.append(0, ends)[first]


@lru_cache(maxsize=1)
def encoder(model: str) -> Encoder:
    """The encoder of this Python worker, kept from task to task."""
    return Encoder(model)


# ---------------------------------------------------------------- files


def framed(payloads: list[bytes]) -> list[bytes]:
    """Each payload of four bytes or more as a record."""
    lengths = [len(p).to_bytes(8, "little") for p in payloads]
    return [b"".join((n, a, p, b)) for n, a, p, b in zip(
        lengths, checksums(lengths).astype("<u4").view("V4").tolist(), payloads, checksums(payloads).astype("<u4").view("V4").tolist())]


def payloads(data: bytes, sizes: list[int], place: str) -> list[bytes]:
    """The payloads of neighbouring records of the given sizes; fails if a length or checksum is wrong."""
    ends = np.cumsum(sizes)
    records = [data[end - size : end] for end, size in zip(ends.tolist(), sizes)]
    found = [r[12:-4] for r in records]
    stated = np.frombuffer(b"".join(r[:12] + r[-4:] for r in records), np.dtype([("length", "<u8"), ("head", "<u4"), ("body", "<u4")]))
    right = ((stated["length"] == np.array(sizes) - 16) & (stated["head"] == checksums([r[:8] for r in records]))
             & (stated["body"] == checksums(found))) if len(data) == ends[-1] else np.zeros(1, bool)
    if not right.all():
        raise ValueError(f"damaged record {int(np.argmin(right))} after {place}")
    return found


def write_sequences(documents: DataFrame, model: str, folder: str, end_token: int = 0) -> None:
    """Encode every whole text with ``model`` (the JSON of a tokenizers model)
    and write the tokens, ``end_token`` after each text, in ascending doc_id
    order to a new ``folder``.

    The folder must be one that all machines share.  A task that is run again
    writes a new file, and the index only names files of finished tasks.  Null
    texts count as empty; rows without a doc_id come first; rows that share a
    doc_id are all written, in the order of a hash of their texts.  Other
    columns are not read."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("tie"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name, encode = f"{part:06d}-{uuid.uuid4().hex}.records", encoder(shared.value)
        store.create_dir(path)
        at = before = 0
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in chunks(batches, "text"):
                tokens, starts = encode.encode(batch.column("text"))
                tokens = np.insert(tokens, starts[1:], end_token).astype(f"<u{encode.width}")
                starts = starts + np.arange(len(starts))
                heads = np.zeros(batch.num_rows, HEAD)
                heads["width"], heads["doc_id"] = encode.width, batch.column("doc_id").fill_null(NO_ID)
                records = framed([h + tokens[a:b].tobytes() for h, a, b in zip(heads.view(f"V{HEAD.itemsize}").tolist(), starts, starts[1:])])
                out.write(b"".join(records))
                sizes = np.fromiter(map(len, records), np.int64, len(records))
                ends, same = np.cumsum(sizes), np.full(len(records), part, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(same), pa.array([name] * len(records)), pa.array(at + ends - sizes), pa.array(sizes), batch.column("doc_id"),
                     pa.array(np.diff(starts)), pa.array(before + starts[:-1])], ["part", "file", "at", "size", "doc_id", "n_tokens", "before"])
                at, before = at + int(ends[-1]), before + int(starts[-1])

    ordered.mapInArrow(run, INDEX).write.parquet(f"{folder}/index")


def sequence_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record of ``folder`` lies (file, at, size), its doc_id and
    n_tokens, and ``start``: the tokens of all records before it.

    The tokens before each file come from one row per file."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("held").over(order), F.lit(0)).alias("earlier"))
    return index.join(files, "part").select("file", "at", "size", "doc_id", "n_tokens", (F.col("earlier") + F.col("before")).alias("start"))


def read_sequences(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name, in their order: doc_id,
    start, and tokens as little-endian unsigned 32-bit integers.

    For a shuffled pass over the data, sort the index by a random number first.
    Neighbouring records are read together; a damaged one stops the job."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        opened, source = None, None
        for batch in batches:
            file, at, size, start = (batch.column(c) for c in ("file", "at", "size", "start"))
            file, at, size = file.to_pylist(), at.to_numpy(), size.to_numpy()
            low = 0
            while low < len(file):
                high, total = low + 1, size[low]
                while high < len(file) and file[high] == file[low] and at[high] == at[high - 1] + size[high - 1] and total < READ_BYTES:
                    total += size[high]
                    high += 1
                if opened != file[low]:
                    opened, source = file[low], store.open_input_file(f"{path}/{file[low]}")
                source.seek(int(at[low]))
                found = payloads(source.read(int(total)), size[low:high].tolist(), f"byte {at[low]} of {file[low]}")
                heads = np.frombuffer(b"".join(p[: HEAD.itemsize] for p in found), HEAD)
                tokens = [np.frombuffer(p, f"<u{w}", offset=HEAD.itemsize).astype("<u4").tobytes() for p, w in zip(found, heads["width"].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(heads["doc_id"], mask=heads["doc_id"] == NO_ID), start.slice(low, high - low), pa.array(tokens, pa.binary())], ["doc_id", "start", "tokens"])
                low = high

    return index.select("file", "at", "size", "start").mapInArrow(run, "doc_id long, start long, tokens binary")
