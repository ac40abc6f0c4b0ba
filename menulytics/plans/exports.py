"""Export of the analysis tables and metrics to folders: tables as header
CSV (arrays joined with ', '), metrics as JSON lines and notes as text.
Writing again replaces the earlier output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menulytics.config import DEFAULT_CONFIG, AnalysisConfig
from menulytics.operators import quality
from menulytics.plans.analysis import ChainAnalysis
from menulytics.plans.outputs import output_folder
from menulytics.sources import sinks


def export_results(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                   cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the datasets and return one row per dataset: its name, format
    and the number of records written."""
    out = output_folder(spark, "export_results", output_dir, source_dir)
    a = ChainAnalysis(spark, source_dir, cfg, stage_items=True)
    a.materialize(f"{a.stage_folder}/clean", ("clean_menu", "valid_lines", "item_days", "cost_waste"))
    summary = quality.validation_summary(a.lines_sites, a.clean_menu, a.clean_item_days, a.cost_waste,
                                         a.validate_menu, a.validate_orders)
    notes = quality.data_quality_notes(a.data_quality_report)
    written = []
    for name, df in (("clean_menu", a.clean_menu), ("clean_order_lines", a.clean_order_lines),
                     ("cost_waste", a.cost_waste), ("ingest_bookings", a.current_bookings),
                     ("item_performance", a.item_performance), ("staff_performance", a.staff_performance)):
        written.append((name, "csv", sinks.write_csv(df, f"{out}/{name}")))
    for name, df in (("topline_metrics", a.topline), ("validation_summary", summary),
                     ("data_quality_report", a.data_quality_report),
                     ("item_insights", a.item_insights.drop("gross_profit", "item_name"))):
        written.append((name, "json", sinks.write_json(df, f"{out}/{name}")))
    written.append(("data_quality_notes", "text", sinks.write_text(notes, "note", f"{out}/data_quality_notes")))
    return spark.createDataFrame(written, "dataset string, format string, rows bigint")
