"""Turn a raw corpus into training data: documents in, piece ids out.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the documents that the one before it kept.  Their order:
toxic documents go; lines that repeat earlier lines go, and with them
documents that have no line left; one document of each near-duplicate group
stays; documents that hold benchmark passages go; the rest is encoded."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulytics.llm.decontamination import contamination
from menulytics.llm.lines import without_repeated_lines
from menulytics.llm.near_duplicates import near_duplicates
from menulytics.llm.pieces import encode_documents
from menulytics.llm.queries import corpus_table, piece_model
from menulytics.llm.staging import staged
from menulytics.llm.toxicity import with_score


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is more likely harmless than toxic."""
    return with_score(docs, corpus_table(spark, sf_dir, "labels")).where("score < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without their repeated lines; one that loses all its lines goes."""
    kept = without_repeated_lines(docs).where("removed_lines = 0 or trim(both ' \n\r\t' from text) != ''")
    return kept.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    return docs.join(near_duplicates(docs).where("doc_id != group_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    found = contamination(docs, corpus_table(spark, sf_dir, "benchmark"))
    return docs.join(found.where("contaminated"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document left."""
    return encode_documents(docs, piece_model()).select("doc_id", "pieces", "round_trip")


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a corpus folder, each written to the shared folder before the next."""
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
