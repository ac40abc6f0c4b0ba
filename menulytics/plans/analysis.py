"""The analysis of one chain, wired lazily.

:class:`ChainAnalysis` reads the export tables of a folder and exposes every
derived table as a cached property.  Nothing runs until a result is asked
for; tables that many results share (the clean menu, the clean lines, item
performance) are built once per instance so that one Spark plan can reuse
their exchanges.  :meth:`ChainAnalysis.materialize` writes the shared
tables to a folder and reads them back, which cuts their lineage for long
jobs and lets them survive the loss of executors.

With ``stage_items`` the item-grain hub (item performance with classes and
tags) and the site toplines are written once to the session's shared
checkpoint folder and read back: reports that combine many item-level
results then start from those small written tables instead of re-planning
and re-running the fact-table aggregations for every branch."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from menulytics.config import DEFAULT_CONFIG, AnalysisConfig
from menulytics.operators import (bookings, cleaning, diagnostics, insights, matching, performance, quality,
                                  rankings, scenarios, staff, timeline)
from menulytics.session import shared_folder
from menulytics.sources.tables import read_table


class ChainAnalysis:
    def __init__(self, spark: SparkSession, source_dir: str, cfg: AnalysisConfig = DEFAULT_CONFIG,
                 stage_items: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.cfg = cfg
        self.stage_items = stage_items

    @cached_property
    def stage_folder(self) -> str:
        """A folder of this analysis under the shared checkpoint folder."""
        return f"{shared_folder(self.spark)}/menulytics-{uuid.uuid4().hex}"

    def _staged(self, name: str, df: DataFrame) -> DataFrame:
        if not self.stage_items:
            return df
        path = f"{self.stage_folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # ------------------------------------------------------------ raw tables
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @cached_property
    def sites(self) -> DataFrame:
        return self.table("sites")

    @cached_property
    def lines_sites(self) -> DataFrame:
        """Sites that send order lines, menus, waste and bookings."""
        return self.sites.where("feed = 'lines'").select("site_id")

    @cached_property
    def menu_items(self) -> DataFrame:
        return self.table("menu_items")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @cached_property
    def waste_logs(self) -> DataFrame:
        return self.table("waste_logs")

    @cached_property
    def staff_roster(self) -> DataFrame:
        return self.table("staff_roster")

    @cached_property
    def bookings(self) -> DataFrame:
        return self.table("bookings")

    @cached_property
    def pos_exports(self) -> DataFrame:
        return self.table("pos_exports")

    @cached_property
    def item_labels(self) -> DataFrame:
        return self.table("item_labels")

    # ------------------------------------------------------------ menus
    @cached_property
    def latest_menu(self) -> DataFrame:
        return cleaning.latest_export(self.menu_items)

    @cached_property
    def menu_rows(self) -> DataFrame:
        return cleaning.menu_rows(self.latest_menu)

    @cached_property
    def menu_gate(self) -> DataFrame:
        return cleaning.menu_gate(self.sites, self.menu_rows, self.cfg)

    @cached_property
    def clean_menu(self) -> DataFrame:
        return cleaning.clean_menu(self.menu_rows, self.lines_sites, self.cfg)

    # ------------------------------------------------------------ order lines
    @cached_property
    def current_lines(self) -> DataFrame:
        return cleaning.current_order_lines(self.order_lines)

    @cached_property
    def typed_lines(self) -> DataFrame:
        return cleaning.typed_order_lines(self.current_lines)

    @cached_property
    def valid_lines(self) -> DataFrame:
        return cleaning.valid_order_lines(self.typed_lines)

    @cached_property
    def clean_order_lines(self) -> DataFrame:
        return cleaning.match_order_lines(self.valid_lines, self.clean_menu)

    @cached_property
    def item_days(self) -> DataFrame:
        """Valid lines summed per site, item name and date."""
        return cleaning.item_days(self.valid_lines)

    @cached_property
    def clean_item_days(self) -> DataFrame:
        return cleaning.match_item_days(self.item_days, self.clean_menu)

    # ------------------------------------------------------------ waste, bookings
    @cached_property
    def cost_waste(self) -> DataFrame:
        return cleaning.cost_waste(self.waste_logs, self.clean_menu)

    @cached_property
    def current_bookings(self) -> DataFrame:
        return cleaning.ingest_bookings(self.bookings)

    # ------------------------------------------------------------ items
    @cached_property
    def _performance(self) -> DataFrame:
        return performance.item_performance(self.clean_menu, self.item_days, self.cost_waste)

    @cached_property
    def tagged(self) -> DataFrame:
        """Item performance with menu-engineering class, flags and tags."""
        perf = self._performance
        classified = performance.classify(perf, performance.menu_thresholds(perf, self.cfg))
        return self._staged("items", performance.tag_items(classified))

    @cached_property
    def item_performance(self) -> DataFrame:
        if not self.stage_items:
            return self._performance
        return self.tagged.select(*self._performance.columns)

    @cached_property
    def classified(self) -> DataFrame:
        if not self.stage_items:
            return performance.classify(self._performance, self.menu_thresholds)
        return self.tagged.drop("tags", "consultant_tags", "gp_vs_cat_pct_points")

    @cached_property
    def menu_thresholds(self) -> DataFrame:
        return performance.menu_thresholds(self.item_performance, self.cfg)

    @cached_property
    def topline(self) -> DataFrame:
        return self._staged("topline", performance.topline_metrics(self.item_performance, self.item_days))

    @cached_property
    def category_summary(self) -> DataFrame:
        return performance.category_summary(self.item_performance)

    @cached_property
    def scenario_suite(self) -> DataFrame:
        return scenarios.scenario_suite(self.tagged, self.cfg)

    # ------------------------------------------------------------ lines priced
    @cached_property
    def typed_waste(self) -> DataFrame:
        return cleaning.typed_waste(self.waste_logs)

    @cached_property
    def priced_lines(self) -> DataFrame:
        return matching.price_lines(self.clean_order_lines, self.clean_menu)

    @cached_property
    def staff_performance(self) -> DataFrame:
        return staff.staff_performance(self.priced_lines, self.staff_roster, self.cfg)

    @cached_property
    def booking_summary(self) -> DataFrame:
        return bookings.booking_summary(self.current_bookings)

    # ------------------------------------------------------------ time
    @cached_property
    def time_granularity(self) -> DataFrame:
        return timeline.time_granularity(self.lines_sites, self.clean_order_lines)

    @cached_property
    def line_gp_after_waste(self) -> DataFrame:
        return timeline.line_gp_after_waste(self.clean_order_lines, self.item_performance)

    @cached_property
    def weekday_performance(self) -> DataFrame:
        return timeline.weekday_performance(self.line_gp_after_waste)

    @cached_property
    def daypart_performance(self) -> DataFrame:
        return timeline.daypart_performance(self.line_gp_after_waste, self.time_granularity)

    # ------------------------------------------------------------ quality
    @cached_property
    def validate_menu(self) -> DataFrame:
        return quality.validate_menu(self.lines_sites, self.clean_menu)

    @cached_property
    def validate_orders(self) -> DataFrame:
        return quality.validate_orders(self.lines_sites, self.clean_item_days, self.cost_waste)

    @cached_property
    def data_quality_report(self) -> DataFrame:
        return quality.data_quality_report(self.lines_sites, self.clean_menu, self.clean_item_days,
                                           self.cost_waste, self.staff_roster, self.current_bookings)

    @cached_property
    def reliability(self) -> DataFrame:
        return quality.reliability_score(self.data_quality_report)

    # ------------------------------------------------------------ insights
    @cached_property
    def issues(self) -> DataFrame:
        inputs = insights.insight_inputs(self.classified, self.category_summary, self.topline)
        return insights.item_issue_detection(inputs)

    @cached_property
    def opportunity_range(self) -> DataFrame:
        return insights.opportunity_range(self.item_performance, self.topline, cfg=self.cfg)

    @cached_property
    def item_insights(self) -> DataFrame:
        return insights.item_insights(self.issues, self.classified, self.opportunity_range, self.reliability)

    @cached_property
    def insight_summary(self) -> DataFrame:
        return insights.insight_summary(self.lines_sites, self.item_insights, self.topline, self.reliability,
                                        self.item_performance)

    @cached_property
    def opportunity_list(self) -> DataFrame:
        return rankings.opportunity_list(self.tagged, self.category_summary, self.topline, self.booking_summary)

    @cached_property
    def risk_list(self) -> DataFrame:
        return rankings.risk_list(self.tagged, self.category_summary, self.topline)

    # ------------------------------------------------------------ raw diagnostics
    @cached_property
    def diagnose_menu(self) -> DataFrame:
        return diagnostics.diagnose_menu(self.lines_sites, self.latest_menu)

    @cached_property
    def diagnose_sales(self) -> DataFrame:
        return diagnostics.diagnose_sales(self.lines_sites, self.order_lines, self.latest_menu)

    @cached_property
    def diagnose_waste(self) -> DataFrame:
        return diagnostics.diagnose_waste(self.lines_sites, self.waste_logs, self.latest_menu)

    @cached_property
    def diagnose_relationships(self) -> DataFrame:
        return diagnostics.diagnose_relationships(self.lines_sites, self.latest_menu, self.order_lines)

    @cached_property
    def overall_quality(self) -> DataFrame:
        return diagnostics.overall_quality(self.lines_sites, self.diagnose_menu, self.diagnose_sales,
                                           self.diagnose_waste, self.diagnose_relationships)

    @cached_property
    def health_status(self) -> DataFrame:
        return diagnostics.health_status(self.overall_quality, self.diagnose_menu, self.diagnose_sales,
                                         self.diagnose_waste, self.order_lines)

    # ------------------------------------------------------------ lineage
    def use(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (typically a written copy) as the table ``name`` from
        now on; cached tables built from the old one are rebuilt on demand."""
        self.__dict__[name] = df
        for dependent in _DEPENDENTS.get(name, ()):
            self.__dict__.pop(dependent, None)
        if name == "tagged":
            self.stage_items = True

    def materialize(self, folder: str, names: tuple[str, ...] = ("clean_menu", "item_days", "cost_waste")) -> None:
        """Write the named shared tables under ``folder`` and read them back,
        so later results start from the written files."""
        for name in names:
            path = f"{folder.rstrip('/')}/{name}"
            getattr(self, name).write.mode("overwrite").parquet(path)
            self.use(name, self.spark.read.parquet(path))


# Cached tables built from each materialisable table, dropped when it is replaced.
_DOWNSTREAM = ("clean_order_lines", "clean_item_days", "_performance", "item_performance", "menu_thresholds", "classified", "tagged", "topline",
               "category_summary", "scenario_suite", "priced_lines", "staff_performance", "time_granularity",
               "line_gp_after_waste", "weekday_performance", "daypart_performance", "validate_menu",
               "validate_orders", "data_quality_report", "reliability", "issues", "opportunity_range",
               "item_insights", "insight_summary", "opportunity_list", "risk_list")
_DEPENDENTS = {
    "clean_menu": ("cost_waste",) + _DOWNSTREAM,
    "typed_lines": ("valid_lines", "item_days") + _DOWNSTREAM,
    "valid_lines": ("item_days",) + _DOWNSTREAM,
    "item_days": tuple(n for n in _DOWNSTREAM if n != "clean_order_lines"),
    "cost_waste": _DOWNSTREAM,
    "tagged": tuple(n for n in _DOWNSTREAM if n not in ("clean_order_lines", "clean_item_days", "_performance", "priced_lines",
                                                         "staff_performance", "time_granularity", "validate_menu",
                                                         "validate_orders", "data_quality_report", "reliability")),
    "topline": ("opportunity_range", "item_insights", "insight_summary", "opportunity_list", "risk_list", "issues"),
}
