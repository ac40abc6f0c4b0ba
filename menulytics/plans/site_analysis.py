"""The full analysis of every site, written to a folder.

Per site with order lines: read the exports with fixed schemas, apply the
cleaning gates and validation, stop sites that fail (only their findings and
the reasons are written), and write every analysis table of the others.  The clean tables of all sites are written
first, outside the output folder, and read back, so the exports are cleaned once and every later table starts from files: the job's lineage stays short and a lost executor only repeats
work since the last written table.  Every table is written in overwrite
mode, so a rerun replaces rather than duplicates; with ``resume`` a rerun
skips tables already completely written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulytics.config import DEFAULT_CONFIG, AnalysisConfig
from menulytics.operators import cleaning, insights, matching, rankings, timeline
from menulytics.operators.insights import INSIGHT_TABLES_SQL
from menulytics.plans.analysis import ChainAnalysis
from menulytics.plans.gates import stopped_site_reasons
from menulytics.plans.outputs import is_complete, output_folder


# Tables that the checks of every site share, each built from those before it.
CLEAN_TABLES = ("typed_lines", "clean_menu", "item_days", "cost_waste")


def site_status(a: ChainAnalysis) -> DataFrame:
    """Per 'lines' site: whether it is stopped, and its validation counts."""
    menu_ok = a.menu_gate.select("site_id", F.col("accepted").alias("_menu_ok"))
    dates_ok = cleaning.order_date_gate(a.sites, a.typed_lines, a.cfg).select("site_id", F.col("passed").alias("_dates_ok"))
    match_ok = matching.unmatched_sales(a.lines_sites, a.clean_order_lines, a.cfg).select(
        "site_id", F.col("passed").alias("_match_ok"))
    findings = a.validate_menu.unionByName(a.validate_orders)
    counts = findings.groupBy("site_id").agg(
        F.count_if(F.col("severity") == "error").alias("error_count"),
        F.count_if(F.col("severity") == "warning").alias("warning_count"))
    df = (a.lines_sites.join(menu_ok, "site_id", "left").join(dates_ok, "site_id", "left")
          .join(match_ok, "site_id", "left").join(counts, "site_id", "left").fillna(0, ["error_count", "warning_count"]))
    valid = (F.coalesce("_menu_ok", F.lit(False)) & F.coalesce("_dates_ok", F.lit(False))
             & F.coalesce("_match_ok", F.lit(False)) & (F.col("error_count") == 0))
    return df.select("site_id", valid.alias("valid"), "error_count", "warning_count")


def full_site_analysis(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                       cfg: AnalysisConfig = DEFAULT_CONFIG, resume: bool = False) -> DataFrame:
    """Run the analysis of every site and write its tables under
    ``output_dir``; returns one summary row per 'lines' site."""
    out = output_folder(spark, "full_site_analysis", output_dir, source_dir)
    return analyze_sites(ChainAnalysis(spark, source_dir, cfg), out, resume)


def analyze_sites(a: ChainAnalysis, out: str, resume: bool = False) -> DataFrame:
    """The analysis of every site of ``a``, written under ``out``."""
    spark = a.spark

    def write(name: str, df: DataFrame, folder: str = out) -> DataFrame:
        path = f"{folder}/{name}"
        if not (resume and is_complete(spark, path)):
            df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    # Clean tables of all sites first: the checks and the tables of valid sites start from these.
    staged = output_folder(spark, "site_analysis_clean", None, out)
    for name in CLEAN_TABLES:
        a.use(name, write(name, getattr(a, name), staged))

    status = write("site_status", site_status(a))
    valid = status.where("valid").select("site_id")
    stopped = status.where(~F.col("valid")).select("site_id")
    write("stopped_site_findings", a.validate_menu.unionByName(a.validate_orders).join(stopped, "site_id", "left_semi"))
    write("stopped_site_reasons", stopped_site_reasons(a))

    def analysed(df: DataFrame) -> DataFrame:
        return df.join(valid, "site_id", "left_semi")

    clean = {name: analysed(getattr(a, name)) for name in ("clean_menu", "valid_lines", "item_days", "cost_waste")}
    for name, df in clean.items():
        a.use(name, write(name, df))
    a.use("clean_order_lines", write("clean_order_lines", a.clean_order_lines))

    items = write("item_performance", analysed(a.tagged))
    a.use("tagged", items)
    a.use("topline", write("topline_metrics", analysed(a.topline)))
    for name in ("category_summary", "staff_performance", "booking_summary", "weekday_performance", "daypart_performance",
                 "data_quality_report"):
        a.use(name, write(name, analysed(getattr(a, name))))
    write("monthly_performance", analysed(timeline.monthly_performance(a.line_gp_after_waste)))
    write("time_highlights", analysed(timeline.time_highlights(a.weekday_performance, a.daypart_performance)))
    write("reliability_score", analysed(a.reliability))
    suite = write("scenario_suite", analysed(a.scenario_suite))
    opps = write("opportunity_list", analysed(a.opportunity_list))
    risks = write("risk_list", analysed(a.risk_list))
    write("action_plan", analysed(rankings.action_plan(opps, risks, suite)))
    item_insights = write("item_insights", analysed(a.item_insights))
    summary = write("insight_summary", analysed(insights.insight_summary(
        a.lines_sites, item_insights, a.topline, a.reliability, a.item_performance)))

    result = (status.join(items.groupBy("site_id").agg(F.count(F.lit(1)).alias("_items")), "site_id", "left")
              .join(a.topline.select("site_id", "total_revenue", "total_gp_after_waste"), "site_id", "left")
              .join(summary.select("site_id", "risk_count", "opportunity_count", "reliability_score"), "site_id", "left"))
    return result.select(
        "site_id", "valid", "error_count", "warning_count",
        F.when(F.col("valid"), F.coalesce("_items", F.lit(0))).cast("long").alias("item_count"),
        F.when(F.col("valid"), F.col("total_revenue")).alias("total_revenue"),
        F.when(F.col("valid"), F.col("total_gp_after_waste")).alias("total_gp_after_waste"),
        F.when(F.col("valid"), F.col("risk_count")).alias("risk_count"),
        F.when(F.col("valid"), F.col("opportunity_count")).alias("opportunity_count"),
        F.when(F.col("valid"), F.col("reliability_score")).alias("reliability_score"))


# ---------------------------------------------------------------- reference SQL
# The summary rows the job returns, as SQL over the exports.

FULL_SITE_ANALYSIS_SQL = INSIGHT_TABLES_SQL + """,
gates AS (
  SELECT g.site_id, g.accepted AS menu_ok,
         (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE order_ts IS NULL) / count(*) ELSE 0.0 END
          FROM typed_lines t WHERE t.site_id = g.site_id) <= 0.05 AS dates_ok,
         (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE NOT matched) / count(*) ELSE 0.0 END
          FROM clean_order_lines l WHERE l.site_id = g.site_id) <= 0.20 AS match_ok,
         (SELECT count(*) FROM (SELECT * FROM menu_checks UNION ALL SELECT * FROM order_checks) f
          WHERE f.site_id = g.site_id AND f.severity = 'error') AS error_count,
         (SELECT count(*) FROM (SELECT * FROM menu_checks UNION ALL SELECT * FROM order_checks) f
          WHERE f.site_id = g.site_id AND f.severity = 'warning') AS warning_count
  FROM menu_gate_result g),
status AS (SELECT *, menu_ok AND dates_ok AND match_ok AND error_count = 0 AS valid FROM gates)
SELECT s.site_id, s.valid, s.error_count, s.warning_count,
       CASE WHEN s.valid THEN (SELECT count(*) FROM clean_menu m WHERE m.site_id = s.site_id) END AS item_count,
       CASE WHEN s.valid THEN t.total_revenue END AS total_revenue,
       CASE WHEN s.valid THEN t.total_gp_after_waste END AS total_gp_after_waste,
       CASE WHEN s.valid THEN su.risk_count END AS risk_count,
       CASE WHEN s.valid THEN su.opportunity_count END AS opportunity_count,
       CASE WHEN s.valid THEN su.reliability_score END AS reliability_score
FROM status s LEFT JOIN topline t USING (site_id) LEFT JOIN summary su USING (site_id)"""
