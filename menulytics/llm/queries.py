"""Corpus jobs: each applies one operator to the whole of its tables in a
folder (``documents``, ``benchmark``, ``labels``, ``pages``, ``embeddings``
as Parquet) and returns one row per document, page or result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulytics.llm import decontamination
from menulytics.llm import infilling
from menulytics.llm import lines
from menulytics.llm import near_duplicates
from menulytics.llm import pages
from menulytics.llm import pieces
from menulytics.llm import secrets
from menulytics.llm import sequences
from menulytics.llm import substrings
from menulytics.llm import toxicity
from menulytics.llm import vectors
from menulytics.llm import warc
from menulytics.llm.staging import new_folder
from menulytics.llm.wordscan import bound_batches
from menulytics.sources.tables import table_path


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table; batches handed to Python tasks are bounded."""
    bound_batches(spark)
    return spark.read.parquet(table_path(folder, name))


def digest(items) -> F.Column:
    """SHA-256, in lower-case hex, of an array of texts joined by commas."""
    return F.sha2(F.array_join(items, ","), 256)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie inside passages of benchmark
    items, and which items these are, as a count and a digest."""
    found = decontamination.contamination(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        digest("items").alias("items_sha256"), "contaminated")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest doc_id."""
    return near_duplicates.near_duplicates(corpus_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    found = lines.without_repeated_lines(corpus_table(spark, folder, "documents"))
    return found.select("doc_id", "text", "removed_lines")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, and whether its label was held out of training."""
    found = toxicity.with_score(corpus_table(spark, folder, "documents").select("doc_id", "text"), corpus_table(spark, folder, "labels"))
    return found.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def piece_model() -> str:
    """The SentencePiece model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, their number, and whether they decode to its text."""
    found = pieces.encode_documents(corpus_table(spark, folder, "documents"), piece_model())
    return found.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "round_trip")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    found = corpus_table(spark, folder, "embeddings")
    return vectors.nearest(found, found.where("vec_id % 50 = 0"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without the parts around it."""
    return pages.with_article(corpus_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: counts by known shape, a digest of these spans, and all spans."""
    found = secrets.secret_spans(corpus_table(spark, folder, "documents"))
    number = lambda kind: F.size(F.filter("known", lambda x: x["kind"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, ("assign", "access", "hex")), F.sha2(secrets.span_text("known"), 256).alias("base_sha256"),
                        secrets.span_text("spans").alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as read back from the archives it was written to."""
    archives = f"{new_folder(spark)}/archives"
    warc.write_archives(corpus_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).where("record_type is not null").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of the rest."""
    found = substrings.without_repeated_passages(corpus_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: where it was cut, and digests of the text and of what it restores to."""
    found = infilling.fill_in_middle(corpus_table(spark, folder, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infilling.restored_text(), 256).alias("restored_sha256"))


def token_model() -> str:
    """The byte-level model in the folder that TOKENIZER_DIR names, as JSON."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def stored_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The token sequence of every document as read back from the files it was
    written to: its place in the whole, its length and a checksum."""
    files = f"{new_folder(spark)}/sequences"
    sequences.write_sequences(corpus_table(spark, folder, "documents"), token_model(), files)
    found = sequences.read_sequences(sequences.sequence_index(spark, files), files)
    return found.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
