"""Preparation of raw point-of-sale exports into the analysis inputs of
export sites: prepared sales and a derived menu with imputed costs.

Three variants: the default repairs amounts and keeps complete lines with a
median-price menu; the strict one guesses column roles from headers and
converts line totals to unit prices, with a distinct-price menu; the lenient
one fills defaults and ranks a mean-price menu by orders.  Each writes its
outputs in overwrite mode, so running again gives the same files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulytics.config import DEFAULT_CONFIG, AnalysisConfig
from menulytics.operators import pos
from menulytics.operators.pos import (PREPARED_POS_SALES_SQL, STANDARDIZE_POS_SALES_LENIENT_SQL,
                                      STANDARDIZE_POS_SALES_SQL)
from menulytics.plans.outputs import output_folder
from menulytics.sources.tables import read_table

SALES_COLUMNS = ("site_id", "order_datetime", "item_name", "category", "qty", "price")


def _write_sales(df: DataFrame, path: str) -> None:
    """Prepared sales in time order: a distributed range sort on the time."""
    df.select(*SALES_COLUMNS).orderBy("order_datetime", "site_id").write.mode("overwrite").parquet(path)


def prepare_pos_exports(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                        cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Repair, filter and write prepared sales, the median-price menu with
    imputed costs, and a preparation summary; returns the prepared sales."""
    out = output_folder(spark, "prepare_pos_exports", output_dir, source_dir)
    raw = read_table(spark, source_dir, "pos_exports")
    prepared = pos.prepared_sales(raw)
    _write_sales(prepared, f"{out}/sales")
    menu = pos.derive_menu_median(prepared)
    costed = pos.impute_menu_costs(menu, cfg.cost_seed)
    costed.write.mode("overwrite").parquet(f"{out}/menu")
    pos.prep_summary(raw, prepared, menu, costed).write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/sales")


def prepare_pos_exports_strict(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                               cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Strict preparation; sites whose dates all fail are reported in the
    ``errors`` output and write nothing else.  Returns the standardised sales."""
    out = output_folder(spark, "prepare_pos_exports_strict", output_dir, source_dir)
    raw = read_table(spark, source_dir, "pos_exports")
    pos.undated_sites(raw).write.mode("overwrite").parquet(f"{out}/errors")
    sales = pos.standardize_pos_sales(raw)
    _write_sales(sales, f"{out}/sales")
    written = spark.read.parquet(f"{out}/sales")
    menu = pos.derive_menu_distinct(written)
    costed = pos.impute_menu_costs(menu, cfg.cost_seed)
    costed.write.mode("overwrite").parquet(f"{out}/menu")
    kept = written.withColumn("raw_price", F.col("price")).where(
        F.col("order_datetime").isNotNull() & F.col("price").isNotNull())
    pos.prep_summary(raw, kept, menu, costed).write.mode("overwrite").parquet(f"{out}/summary")
    return written


def prepare_pos_exports_lenient(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                                cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lenient preparation with a mean-price menu, most ordered first, costed
    by plural category keywords.  Returns the standardised sales."""
    out = output_folder(spark, "prepare_pos_exports_lenient", output_dir, source_dir)
    raw = read_table(spark, source_dir, "pos_exports")
    sales = pos.standardize_pos_sales_lenient(raw)
    _write_sales(sales, f"{out}/sales")
    written = spark.read.parquet(f"{out}/sales")
    menu = pos.impute_menu_costs(pos.derive_menu_mean(written), cfg.cost_seed, plural=True)
    menu.orderBy("site_id", "rank").write.mode("overwrite").parquet(f"{out}/menu")
    return written


# The rows each job returns, as SQL over the raw exports.
PREPARE_POS_EXPORTS_SQL = PREPARED_POS_SALES_SQL
PREPARE_POS_EXPORTS_STRICT_SQL = STANDARDIZE_POS_SALES_SQL
PREPARE_POS_EXPORTS_LENIENT_SQL = STANDARDIZE_POS_SALES_LENIENT_SQL
