"""Writers of analysis results: header CSV, JSON lines and plain text.

Every writer replaces earlier output at its path, so writing again never
duplicates rows, and returns the number of records written (from the
written files, so it counts what is on disk)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Quoted text may hold line breaks, so a CSV file is read back by one task; this keeps files small.
CSV_RECORDS_PER_FILE = 500_000


def flatten_arrays(df: DataFrame, sep: str = ", ") -> DataFrame:
    """Array columns joined into text, for formats without arrays."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(field.name).cast("array<string>"), sep).alias(field.name))
        elif isinstance(field.dataType, (T.MapType, T.StructType)):
            cols.append(F.to_json(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> int:
    (flatten_arrays(df).write.mode("overwrite").option("header", True).option("escape", '"')
     .option("maxRecordsPerFile", CSV_RECORDS_PER_FILE).csv(path))
    return _count(df.sparkSession, path, "csv")


def write_json(df: DataFrame, path: str) -> int:
    df.write.mode("overwrite").json(path)
    return _count(df.sparkSession, path, "json")


def write_text(df: DataFrame, column: str, path: str) -> int:
    df.select(F.col(column).cast("string")).write.mode("overwrite").text(path)
    return _count(df.sparkSession, path, "text")


def write_parquet(df: DataFrame, path: str) -> int:
    df.write.mode("overwrite").parquet(path)
    return _count(df.sparkSession, path, "parquet")


def _count(spark: SparkSession, path: str, fmt: str) -> int:
    reader = spark.read
    if fmt == "csv":  # quoted text may hold quotes and line breaks
        reader = reader.option("header", True).option("escape", '"').option("multiLine", True)
    return reader.format(fmt).load(path).count()
