"""Per-site statistics attached to the rows they describe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_group_stats(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """``df`` with one-row-per-group aggregates joined back on ``keys``.

    The aggregate is partial (map-side) before its shuffle, and the joined
    side has one row per group, so a hot group never lands in one task."""
    stats = df.groupBy(*keys).agg(*aggs)
    return df.join(stats, list(keys), "left")


def with_site_stats(df: DataFrame, keys: Sequence[str], **aggs: Column) -> DataFrame:
    """``df`` with each named aggregate over the rows sharing ``keys``,
    computed as a window.

    For item-grain tables only: a site's rows are bounded by the size of its
    menu, so a window per site stays small, and no self-join duplicates the
    table's plan."""
    w = Window.partitionBy(*keys)
    return df.select("*", *[agg.over(w).alias(name) for name, agg in aggs.items()])


def top_n(df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each partition in ``order``, numbered from 1.

    A ``row_number`` filter lets Spark cut each partition to ``n`` rows before
    the shuffle."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def global_position(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based position over the whole table in ``order``
    (which must end in a unique key), without moving all rows to one task.

    Rows are range-partitioned on the order, numbered within each range, and
    shifted by the row counts of the earlier ranges; only that small table
    of per-range counts is gathered."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    joined = local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    position = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int")
    return joined.withColumn(name, position).drop("_part", "_local", "_offset")
