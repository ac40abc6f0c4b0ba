"""Canonical menu categories.

Raw category text is matched, stripped and lower-cased, against a fixed list
of synonyms; spellings that are not listed go to the most similar synonym
when the Ratcliff-Obershelp similarity reaches the cutoff, and anything else
keeps its own text in title case.  Null or blank text is ``Uncategorized``.
The Python part runs only over the distinct spellings of a table, never per
row."""

from __future__ import annotations

import difflib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from menulytics.functions.text import strip

# Category synonyms (stripped, lower-case spelling -> canonical category).
CATEGORY_SYNONYMS = {
    "main": "Mains",
    "mains": "Mains",
    "main dish": "Mains",
    "main dishes": "Mains",
    "entree": "Mains",
    "entrees": "Mains",
    "starter": "Starters",
    "starters": "Starters",
    "appetizer": "Starters",
    "appetizers": "Starters",
    "dessert": "Desserts",
    "desserts": "Desserts",
    "sweet": "Desserts",
    "sweets": "Desserts",
    "side": "Sides",
    "sides": "Sides",
    "side dish": "Sides",
    "side dishes": "Sides",
    "drink": "Drinks",
    "drinks": "Drinks",
    "beverage": "Drinks",
    "beverages": "Drinks",
}

UNCATEGORIZED = "Uncategorized"
FUZZY_CUTOFF = 0.8
_WHITE_SPACE = " \t\n\r\f\v"


def canonical_category(raw: str | None, cutoff: float = FUZZY_CUTOFF) -> str:
    """Canonical category of one raw spelling."""
    if raw is None:
        return UNCATEGORIZED
    stripped = raw.strip(_WHITE_SPACE)
    if not stripped:
        return UNCATEGORIZED
    key = stripped.lower()
    if key in CATEGORY_SYNONYMS:
        return CATEGORY_SYNONYMS[key]
    best = None
    matcher = difflib.SequenceMatcher()
    matcher.set_seq2(key)
    for synonym in CATEGORY_SYNONYMS:
        matcher.set_seq1(synonym)
        score = matcher.ratio()
        if score >= cutoff and (best is None or (score, synonym) > best):
            best = (score, synonym)
    if best is not None:
        return CATEGORY_SYNONYMS[best[1]]
    return stripped.title()


@F.pandas_udf(T.StringType())
def _canonical_udf(raw: pd.Series) -> pd.Series:
    return raw.map(lambda v: canonical_category(None if pd.isna(v) else v))


def category_map(df: DataFrame, column: str = "category") -> DataFrame:
    """One row per distinct raw spelling of ``column``, null included:
    ``raw_category`` and its canonical ``category``."""
    distinct = df.select(F.col(column).alias("raw_category")).distinct()
    return distinct.select("raw_category", _canonical_udf("raw_category").alias("category"))


def with_canonical_category(df: DataFrame, column: str = "category", output: str = "category") -> DataFrame:
    """``df`` with ``output`` holding the canonical category of ``column``.

    The distinct spellings are mapped once and joined back with a null-safe
    equality; Spark's adaptive execution broadcasts the mapping when its
    measured size allows it and falls back to a shuffled join otherwise."""
    mapping = category_map(df, column).withColumnRenamed("category", "__canonical")
    joined = df.join(mapping, df[column].eqNullSafe(mapping["raw_category"]), "left")
    return joined.withColumn(output, F.col("__canonical")).drop("raw_category", "__canonical")


def mentions(col: Column | str, word: str) -> Column:
    """True when the text contains ``word`` in any case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c).contains(word.lower())


def is_uncategorized_raw(col: Column | str) -> Column:
    """Raw category that is null or blank after stripping."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip(c) == F.lit(""))
