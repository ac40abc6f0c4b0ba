"""Ready-made reports: one function per report, taking a Spark session and
the folder holding the chain's export tables, returning a DataFrame.

Each function builds a :class:`~menulytics.plans.analysis.ChainAnalysis`
over the folder and selects the report's columns; nothing runs until the
caller acts on the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from functools import reduce

from pyspark.sql import functions as F

from menulytics.operators import (baskets, bookings, chain, cleaning, diagnostics, evaluation, forecasts, headers, history,
                                  insights, matching, performance, pos, pricing, quality, rankings, scenarios, staff, timeline)
from menulytics.plans import exports, gates, health_gate, pos_prep, site_analysis
from menulytics.plans.analysis import ChainAnalysis
from menulytics.streaming import bookings as booking_stream
from menulytics.streaming import order_lines as line_stream


def _a(spark: SparkSession, source_dir: str) -> ChainAnalysis:
    return ChainAnalysis(spark, source_dir)


def _deep(spark: SparkSession, source_dir: str) -> ChainAnalysis:
    """An analysis for reports that combine many results: the clean menu, the
    costed waste, the daily sales per item and the item-grain hub are written
    once to the shared folder and every branch reads them back, instead of
    re-cleaning the exports per branch.  The till lines are never copied."""
    analysis = ChainAnalysis(spark, source_dir, stage_items=True)
    analysis.materialize(f"{analysis.stage_folder}/clean")
    return analysis


# ---------------------------------------------------------------- cleaning

def normalize_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical category of every raw category spelling in the menu exports."""
    return cleaning.normalize_categories(_a(spark, source_dir).menu_items)


def parse_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every exported price or cost text with the amount it reads as."""
    return cleaning.money_texts(_a(spark, source_dir).menu_items)


def duplicate_menu_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names held twice in a site's latest menu export, and whether the copies disagree."""
    return cleaning.duplicate_menu_items(_a(spark, source_dir).menu_rows)


def menu_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acceptance of each site's latest menu export by the cleaning gates."""
    return _a(spark, source_dir).menu_gate


def clean_menu(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned, typed menu of each accepted site with unit economics."""
    return _a(spark, source_dir).clean_menu


def clean_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current, typed, matched row per till line."""
    return _a(spark, source_dir).clean_order_lines


def order_date_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site, the share of till lines whose order time cannot be read."""
    a = _a(spark, source_dir)
    return cleaning.order_date_gate(a.sites, a.typed_lines, a.cfg)


def cost_waste(spark: SparkSession, source_dir: str) -> DataFrame:
    """Waste entries of menu items costed at unit cost."""
    return _a(spark, source_dir).cost_waste


def waste_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each menu item wasted for each stated reason, to tell spoilage
    from preparation errors."""
    a = _a(spark, source_dir)
    return cleaning.waste_by_reason(a.waste_logs, a.clean_menu)


def ingest_bookings_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every booking, computed in one batch."""
    return _a(spark, source_dir).current_bookings


# ---------------------------------------------------------------- matching

def assign_item_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stable item ids for menu items and off-menu names sold."""
    a = _a(spark, source_dir)
    return matching.assign_item_ids(a.clean_menu, a.clean_order_lines)


def unmatched_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site, clean lines naming no menu item and the twenty-percent gate."""
    a = _a(spark, source_dir)
    return matching.unmatched_sales(a.lines_sites, a.clean_order_lines, a.cfg)


def unmatched_waste(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site, waste entries naming no menu item."""
    a = _a(spark, source_dir)
    return matching.unmatched_waste(a.typed_waste, a.clean_menu)


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales codes, sales names and waste names absent from the clean menu."""
    a = _a(spark, source_dir)
    return matching.orphan_keys(a.valid_lines, a.typed_waste, a.clean_menu)


def unsold_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Menu items that no clean line sold."""
    a = _a(spark, source_dir)
    return matching.unsold_items(a.clean_menu, a.valid_lines)


def price_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every clean line priced at menu price and unit gross profit."""
    return _a(spark, source_dir).priced_lines.select(
        "order_id", "line_no", "site_id", "item_id", "qty", "line_revenue", "line_gp")


# ---------------------------------------------------------------- items

def item_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per menu item: units, revenue, gross profit before and after waste, margins."""
    return _a(spark, source_dir).item_performance


def contribution_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each item's share of its site's gross profit and waste cost."""
    return performance.contribution_shares(_a(spark, source_dir).item_performance)


def category_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each item's margin against its category at the same site."""
    return performance.category_benchmarks(_a(spark, source_dir).item_performance)


def menu_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site, the volume and margin cut-offs of menu engineering."""
    return _a(spark, source_dir).menu_thresholds


def menu_engineering(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star, Plowhorse, Puzzle or Dog for every menu item."""
    return performance.menu_engineering(_a(spark, source_dir).classified)


def consultant_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six consultant tags of every menu item."""
    return performance.consultant_tags(_a(spark, source_dir).tagged)


def topline_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline totals and margins per site."""
    return _a(spark, source_dir).topline


def category_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, profit, waste and units per category of each site."""
    return _a(spark, source_dir).category_summary


def rank_quadrants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second menu classifier over sold items by percentile ranks."""
    return performance.rank_quadrants(_a(spark, source_dir).item_performance)


def daily_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold per site and date with the site's daily mean."""
    return performance.daily_units(_a(spark, source_dir).valid_lines)


# ---------------------------------------------------------------- staff and bookings

def staff_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staff member: sales taken and estimated revenue and profit per hour."""
    return _a(spark, source_dir).staff_performance


def staff_attendance_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staff name: sales taken and per-hour figures from assumed attendance."""
    a = _a(spark, source_dir)
    return staff.staff_attendance_summary(a.priced_lines, a.staff_roster, a.valid_lines, a.cfg)


def top_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site, the twenty staff with the highest profit per hour."""
    a = _a(spark, source_dir)
    return staff.top_staff(a.staff_performance, a.cfg.top_staff)


def booking_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings, covers and no-shows per site and weekday."""
    return _a(spark, source_dir).booking_summary


# ---------------------------------------------------------------- time

def time_granularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each site's till times carry a time of day."""
    return _a(spark, source_dir).time_granularity


def line_gp_after_waste(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every clean line priced with its item's waste spread over units sold."""
    return _a(spark, source_dir).line_gp_after_waste


def monthly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, profit after waste and transactions per site and month."""
    return timeline.monthly_performance(_a(spark, source_dir).line_gp_after_waste)


def weekday_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, profit after waste and transactions per site and weekday."""
    return _a(spark, source_dir).weekday_performance


def daypart_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, profit after waste and transactions per site and daypart."""
    return _a(spark, source_dir).daypart_performance


def time_highlights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strongest and weakest weekday and daypart, and the weekend share."""
    a = _a(spark, source_dir)
    return timeline.time_highlights(a.weekday_performance, a.daypart_performance)


def approx_monthly_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct orders per site and month, from a fixed-size sketch."""
    return timeline.approx_monthly_transactions(_a(spark, source_dir).clean_order_lines)


# ---------------------------------------------------------------- scenarios

def price_scenario(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every item's price up ten percent with volume by constant elasticity."""
    return scenarios.price_scenario(_a(spark, source_dir).item_performance)


def cost_scenario(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every unit cost up five percent, per item."""
    return scenarios.cost_scenario(_a(spark, source_dir).item_performance)


def scenario_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four standard what-ifs per site."""
    return _deep(spark, source_dir).scenario_suite


# ---------------------------------------------------------------- rankings

def top_margin_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site, the ten items earning the most gross profit."""
    return rankings.top_margin_items(_a(spark, source_dir).item_performance)


def top_items_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site and class, the ten items earning the most gross profit."""
    return rankings.top_items_by_class(_a(spark, source_dir).classified)


def top_waste_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site, the ten items with the highest waste cost."""
    return rankings.top_waste_items(_a(spark, source_dir).item_performance)


def menu_matrix_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data behind the menu-engineering scatter chart."""
    return rankings.menu_matrix_points(_a(spark, source_dir).classified)


def opportunity_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site, up to ten ranked profit opportunities."""
    return _deep(spark, source_dir).opportunity_list


def risk_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site, up to ten ranked risks."""
    return _deep(spark, source_dir).risk_list


def action_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site: first opportunities, first risks and scenario effects."""
    a = _deep(spark, source_dir)
    return rankings.action_plan(a.opportunity_list, a.risk_list, a.scenario_suite)


# ---------------------------------------------------------------- insights

def item_issue_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven quantified item problems and opportunities."""
    return _deep(spark, source_dir).issues.drop("item_name")


def opportunity_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low and high profit uplift of bringing each item to a target margin."""
    return _a(spark, source_dir).opportunity_range.drop("item_name")


def item_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detected item issues scored into insights."""
    return _deep(spark, source_dir).item_insights.drop("gross_profit", "item_name")


def top_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site, the leading opportunities and risks."""
    return insights.top_insights(_deep(spark, source_dir).item_insights).drop("id")


def insight_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site, counts of risks and opportunities and the summed uplift."""
    return _deep(spark, source_dir).insight_summary


def waste_strategy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site, the waste-related insights and the saving they promise."""
    return insights.waste_strategy(_deep(spark, source_dir).item_insights)


def profit_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site, profit after waste now and under three capture levels."""
    a = _deep(spark, source_dir)
    return insights.profit_projection(a.topline, a.insight_summary)


# ---------------------------------------------------------------- validation and quality

def validate_menu(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors and warnings raised on each site's clean menu."""
    return _a(spark, source_dir).validate_menu


def validate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors, warnings and notes raised on each site's clean lines."""
    return _a(spark, source_dir).validate_orders


def validation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each site's cleaned data may be analysed, with its facts."""
    a = _a(spark, source_dir)
    return quality.validation_summary(a.lines_sites, a.clean_menu, a.clean_item_days, a.cost_waste,
                                      a.validate_menu, a.validate_orders)


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts, date coverage and value problems per site."""
    return _a(spark, source_dir).data_quality_report


def data_quality_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ordered data-quality notes of each site."""
    return quality.data_quality_notes(_a(spark, source_dir).data_quality_report)


def reliability_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 0-100 data reliability score of each site."""
    return _a(spark, source_dir).reliability


def reconcile_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether topline totals agree with category totals."""
    a = _a(spark, source_dir)
    return quality.reconcile_totals(a.topline, a.category_summary)


# ---------------------------------------------------------------- raw diagnostics

def diagnose_menu(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score of each site's raw latest menu export."""
    return _a(spark, source_dir).diagnose_menu


def diagnose_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score of each site's raw till lines."""
    return _a(spark, source_dir).diagnose_sales


def diagnose_waste(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score of each site's raw waste log."""
    return _a(spark, source_dir).diagnose_waste


def diagnose_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sites where much of the menu never sells."""
    return _a(spark, source_dir).diagnose_relationships


def overall_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted diagnostic score, safety and level of each site."""
    return _a(spark, source_dir).overall_quality


def basic_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quick structural checks of each site's raw exports."""
    a = _a(spark, source_dir)
    return diagnostics.basic_checks(a.lines_sites, a.latest_menu, a.order_lines)


def health_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Health status of each site's raw exports."""
    return _a(spark, source_dir).health_status


# ---------------------------------------------------------------- evaluation

def label_recall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of analyst-labelled items the engine found, per label."""
    a = _deep(spark, source_dir)
    return evaluation.label_recall(a.item_labels, a.tagged, a.item_insights)


def validation_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass-fail checks of the rank classifier against the labels."""
    a = _deep(spark, source_dir)
    return evaluation.validation_scorecard(a.item_labels, performance.rank_quadrants(a.item_performance),
                                           a.item_performance)


def expected_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the analyst labels expect, per site."""
    return evaluation.expected_metrics(_a(spark, source_dir).item_labels)


# ---------------------------------------------------------------- point-of-sale exports

def repair_pos_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw POS lines with one missing amount filled from the other two."""
    rep = pos.repair_pos_amounts(_a(spark, source_dir).pos_exports)
    return rep.select("site_id", "order_id", "price", "quantity", "order_total", "filled")


def prepared_pos_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """POS lines kept as prepared sales."""
    return pos.prepared_sales(_a(spark, source_dir).pos_exports).drop("raw_price")


def standardize_pos_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict standardisation of raw POS lines."""
    return pos.standardize_pos_sales(_a(spark, source_dir).pos_exports)


def standardize_pos_sales_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lenient standardisation of raw POS lines."""
    return pos.standardize_pos_sales_lenient(_a(spark, source_dir).pos_exports)


def derive_menu_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Menu of median prices from prepared POS sales."""
    return pos.derive_menu_median(pos.prepared_sales(_a(spark, source_dir).pos_exports))


def derive_menu_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Menu of distinct prices from strictly standardised POS sales."""
    return pos.derive_menu_distinct(pos.standardize_pos_sales(_a(spark, source_dir).pos_exports))


def derive_menu_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Menu of mean prices ranked by orders, from lenient POS sales."""
    return pos.derive_menu_mean(pos.standardize_pos_sales_lenient(_a(spark, source_dir).pos_exports))


def impute_menu_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The median-price menu with seeded imputed costs."""
    a = _a(spark, source_dir)
    menu = pos.derive_menu_median(pos.prepared_sales(a.pos_exports))
    return pos.impute_menu_costs(menu, a.cfg.cost_seed)


def prep_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export site, a summary of POS preparation."""
    a = _a(spark, source_dir)
    prepared = pos.prepared_sales(a.pos_exports)
    menu = pos.derive_menu_median(prepared)
    return pos.prep_summary(a.pos_exports, prepared, menu, pos.impute_menu_costs(menu, a.cfg.cost_seed))


# ---------------------------------------------------------------- chain

def chain_site_league(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every analysed site ranked by margin after waste."""
    a = _deep(spark, source_dir)
    return chain.chain_site_league(a.sites, a.topline, a.reliability, a.health_status)


def chain_category_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category performance across the whole chain."""
    return chain.chain_category_summary(_a(spark, source_dir).category_summary)


# ---------------------------------------------------------------- headers

# Export tables and the kind of file whose header aliases apply to them.
HEADER_KINDS = (("menu_items", "menu"), ("order_lines", "sales"), ("waste_logs", "waste"))


def map_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every export renamed to the standard columns (by alias for menus, sales
    and waste, by role keywords for POS exports): where each column came from and
    how many rows fill it.  An export that lacks a required column is refused."""
    a = _a(spark, source_dir)
    parts = []
    for table, kind in HEADER_KINDS:
        df = a.table(table)
        parts.append(_header_rows(headers.map_columns(df, kind), table, headers.alias_mapping(df.columns, kind), "alias"))
    raw = a.pos_exports.drop("site_id")
    for strict, method in ((True, "role_strict"), (False, "role_lenient")):
        roles = headers.guess_roles(raw.columns, strict=strict)
        mapped = headers.rename_to_roles(raw, roles)
        parts.append(_header_rows(mapped, "pos_exports", {col: role for role, col in roles.items() if col}, method))
    return reduce(DataFrame.unionByName, parts)


def _header_rows(mapped: DataFrame, table: str, mapping: dict, method: str) -> DataFrame:
    filled = mapped.agg(*[F.count(F.col(name)).alias(name) for name in mapping.values()])
    entries = ", ".join(f"'{src}', '{dst}', `{dst}`" for src, dst in mapping.items())
    rows = filled.selectExpr(f"stack({len(mapping)}, {entries}) as (source_column, standard_name, filled_rows)")
    return rows.select(F.lit(table).alias("table"), F.lit(method).alias("method"), "source_column", "standard_name",
                       "filled_rows", F.array().cast("array<string>").alias("missing_required"))


# ---------------------------------------------------------------- writing jobs and streams

def full_site_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Analyse every site, writing its tables; one summary row per site."""
    return site_analysis.full_site_analysis(spark, source_dir)


def health_check_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every site's raw exports and gate its analysis."""
    return health_gate.health_check_gate(spark, source_dir)


def prepare_pos_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepared sales and derived menus of export sites, written."""
    return pos_prep.prepare_pos_exports(spark, source_dir)


def prepare_pos_exports_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict POS preparation, written."""
    return pos_prep.prepare_pos_exports_strict(spark, source_dir)


def prepare_pos_exports_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lenient POS preparation, written."""
    return pos_prep.prepare_pos_exports_lenient(spark, source_dir)


def export_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the analysis tables and metrics; one row per dataset written."""
    return exports.export_results(spark, source_dir)


def ingest_order_lines_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Till lines ingested as a stream into the clean, upserted line table."""
    return line_stream.ingest_order_lines_stream(spark, source_dir)


def stream_daily_site_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-site daily totals kept current as till lines stream in."""
    return line_stream.stream_daily_site_revenue(spark, source_dir)


def ingest_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking messages merged as a stream into current bookings."""
    return booking_stream.ingest_bookings(spark, source_dir)


# ---------------------------------------------------------------- export history

def menu_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price and cost changes of each item between a site's menu exports."""
    a = _a(spark, source_dir)
    return history.menu_price_history(cleaning.menu_rows(a.menu_items))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-arriving till lines per site and order date."""
    return history.late_arrivals(_a(spark, source_dir).typed_lines)


# ---------------------------------------------------------------- planning ahead

def revenue_at_menu_in_force(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and profit at the prices of the time, beside those of the latest menu."""
    a = _a(spark, source_dir)
    return pricing.revenue_at_menu_in_force(a.clean_order_lines, a.menu_items, a.clean_menu)


def measured_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category, how sales answered real price changes."""
    a = _a(spark, source_dir)
    return pricing.measured_elasticity(a.clean_order_lines, cleaning.menu_rows(a.menu_items))


def item_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Menu items ordered together, and how much more often than chance."""
    return baskets.item_pairs(_a(spark, source_dir).clean_order_lines)


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily units of every menu item: four weeks ahead, and four held out."""
    a = _a(spark, source_dir)
    a.materialize(f"{a.stage_folder}/clean", ("clean_menu", "item_days"))
    return forecasts.demand_forecast(a.clean_item_days.withColumnRenamed("first_order", "order_ts"), a.clean_menu)


def staff_hours_from_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staff, hours and earnings per hour of each site and month, from hire dates."""
    a = _a(spark, source_dir)
    return staff.staff_hours_from_roster(a.priced_lines, a.staff_roster, a.cfg)


def seat_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """How full bookings make each site by weekday and hour."""
    a = _a(spark, source_dir)
    return bookings.seat_utilization(a.current_bookings, a.sites)


def pos_file_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each exported POS file can be prepared, and what it lacks."""
    return pos.pos_file_gate(_a(spark, source_dir).pos_exports)


def stopped_site_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every failed check of each stopped site, with its measure and limit."""
    return gates.stopped_site_reasons(_a(spark, source_dir))
