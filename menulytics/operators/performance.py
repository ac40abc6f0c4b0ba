"""Item performance: the hub table and the classifications built on it.

Sales and waste are aggregated to item grain *before* they are joined to the
menu, so the fact tables are shuffled once each, already reduced by partial
aggregation, and the joins run on item-grain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menulytics.config import DEFAULT_CONFIG, AnalysisConfig
from menulytics.functions.numbers import div0, quantile_by_size, round_half_even
from menulytics.operators.cleaning import CLEAN_TABLES_SQL
from menulytics.operators.stats import with_site_stats


def item_performance(menu: DataFrame, item_days: DataFrame, costed_waste: DataFrame) -> DataFrame:
    """Per clean menu item: units sold, revenue, gross profit before and after
    waste, and both margins.  Unsold items and items without waste get 0.

    Sales are summed per (site_id, item_name) before the join to the menu;
    a line is matched exactly when that pair is on the clean menu.  Waste joins
    by name too, since an item's code may be missing from the export."""
    units = item_days.groupBy("site_id", "item_name").agg(F.sum("qty").alias("units_sold"))
    waste = costed_waste.groupBy("site_id", "item_name").agg(
        F.sum("waste_qty").alias("waste_qty"), F.sum("waste_cost").alias("waste_cost"))
    perf = (menu.join(units, ["site_id", "item_name"], "left").join(waste, ["site_id", "item_name"], "left")
            .fillna(0, ["units_sold"]).fillna(0.0, ["waste_qty", "waste_cost"]))
    revenue = F.col("units_sold") * F.col("sell_price")
    gross = F.col("units_sold") * F.col("gp_per_unit")
    perf = (perf.withColumn("revenue", revenue).withColumn("gross_profit", gross)
            .withColumn("gp_after_waste", F.col("gross_profit") - F.col("waste_cost"))
            .withColumn("gp_pct_after_waste", div0(F.col("gp_after_waste"), F.col("revenue"))))
    return perf.select("site_id", "item_id", "item_name", "category", "sell_price", "cost_per_unit",
                       "gp_per_unit", "units_sold", "waste_qty", "waste_cost", "revenue", "gross_profit",
                       "gp_after_waste", "gp_pct", "gp_pct_after_waste")


def contribution_shares(perf: DataFrame) -> DataFrame:
    """Each item's share of its site's gross profit and waste cost."""
    df = with_site_stats(perf, ["site_id"], _gp=F.sum("gross_profit"), _waste=F.sum("waste_cost"))
    return df.select("site_id", "item_id",
                     div0(F.col("gross_profit"), F.col("_gp")).alias("margin_contribution_pct"),
                     div0(F.col("waste_cost"), F.col("_waste")).alias("waste_contribution_pct"))


def category_benchmarks(perf: DataFrame) -> DataFrame:
    """Each item's margin against its category at the same site."""
    df = with_site_stats(perf, ["site_id", "category"], cat_avg_gp_pct=F.avg("gp_pct"),
                         _gp=F.sum("gross_profit"), _gaw=F.sum("gp_after_waste"), _rev=F.sum("revenue"))
    return df.select(
        "site_id", "item_id", "category", "cat_avg_gp_pct",
        div0(F.col("_gp"), F.col("_rev")).alias("cat_gp_pct"),
        div0(F.col("_gaw"), F.col("_rev")).alias("cat_gp_pct_after_waste"),
        ((F.col("gp_pct") - F.col("cat_avg_gp_pct")) * F.lit(100.0)).alias("gp_vs_cat_pct_points"),
    )


def menu_thresholds(perf: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per site, the menu-size-aware quantile cut-offs of volume and margin.

    Quantiles are exact and linearly interpolated; they are computed over the
    item-grain table, whose size per site is bounded by the menu."""
    qs = [cfg.volume_quantile, cfg.medium_menu_quantile, cfg.small_menu_quantile]
    mqs = [cfg.margin_quantile, cfg.medium_menu_quantile, cfg.small_menu_quantile]
    stats = perf.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.percentile(F.col("units_sold").cast("double"), F.array(*[F.lit(q) for q in qs])).alias("_u"),
        F.percentile(F.col("gp_pct"), F.array(*[F.lit(q) for q in mqs])).alias("_m"),
    )
    n = F.col("item_count")
    p = (F.when(n < cfg.small_menu_items, F.lit(cfg.small_menu_quantile))
         .when(n < cfg.medium_menu_items, F.lit(cfg.medium_menu_quantile))
         .otherwise(F.lit(cfg.volume_quantile)))
    return stats.select("site_id", "item_count", p.alias("p"),
                        quantile_by_size(F.col("_u"), n, cfg).alias("units_threshold"),
                        quantile_by_size(F.col("_m"), n, cfg).alias("margin_threshold"))


def classify(perf: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Item performance with volume and margin flags and the menu
    engineering class (Star, Plowhorse, Puzzle, Dog)."""
    df = perf.join(thresholds.select("site_id", "units_threshold", "margin_threshold"), "site_id", "left")
    high_volume = F.col("units_sold") >= F.col("units_threshold")
    high_margin = F.col("gp_pct") >= F.col("margin_threshold")
    klass = (F.when(high_volume & high_margin, "Star").when(high_volume, "Plowhorse")
             .when(high_margin, "Puzzle").otherwise("Dog"))
    return (df.withColumn("is_high_volume", high_volume).withColumn("is_high_margin", high_margin)
            .withColumn("menu_engineering_class", klass).drop("units_threshold", "margin_threshold"))


def menu_engineering(classified: DataFrame) -> DataFrame:
    return classified.select("site_id", "item_id", "item_name", "units_sold", "gp_pct", "is_high_volume",
                             "is_high_margin", "menu_engineering_class")


# Consultant tags, in the order they are listed.
CONSULTANT_TAGS = (
    "Strategic Anchor",
    "Underpriced Driver",
    "Overpriced Risk",
    "Premium Opportunity",
    "High Waste Risk",
    "Top Waste Contributor",
)


def tag_items(classified: DataFrame) -> DataFrame:
    """Classified items with the six consultant tags (``tags`` array and the
    comma-joined ``consultant_tags``) and the category comparison points."""
    df = with_site_stats(classified, ["site_id", "category"], _cat_avg=F.avg("gp_pct"))
    df = df.withColumn("gp_vs_cat_pct_points", (F.col("gp_pct") - F.col("_cat_avg")) * F.lit(100.0)).drop("_cat_avg")
    df = with_site_stats(
        df, ["site_id"],
        _q_price_80=F.percentile("sell_price", 0.8),
        _q_gp_50=F.percentile("gp_pct", 0.5),
        _q_units=F.percentile(F.col("units_sold").cast("double"), F.array(F.lit(0.3), F.lit(0.4))),
        _q_waste_80=F.percentile("waste_cost", 0.8),
    )
    pts = F.col("gp_vs_cat_pct_points")
    units = F.col("units_sold")
    rules = [
        (F.col("sell_price") > F.col("_q_price_80")) & (F.col("gp_pct") > F.col("_q_gp_50")),
        (pts > 3) & F.col("is_high_volume"),
        (units < F.element_at("_q_units", 1)) & (pts < 1),
        (pts > 5) & (units < F.element_at("_q_units", 2)),
        (F.col("waste_cost") > 0) & (F.col("waste_cost") > F.lit(0.15) * F.greatest(F.col("gross_profit"), F.lit(1.0))),
        F.col("waste_cost") > F.col("_q_waste_80"),
    ]
    tags = F.array_compact(F.array(*[F.when(rule, F.lit(tag)) for rule, tag in zip(rules, CONSULTANT_TAGS)]))
    return (df.withColumn("tags", tags).withColumn("consultant_tags", F.array_join("tags", ", "))
            .drop("_q_price_80", "_q_gp_50", "_q_units", "_q_waste_80"))


def consultant_tags(tagged: DataFrame) -> DataFrame:
    return tagged.select("site_id", "item_id", "tags", "consultant_tags")


def topline_metrics(perf: DataFrame, item_days: DataFrame) -> DataFrame:
    """Headline totals per site, with the distinct trading dates of all its
    clean lines, matched or not."""
    totals = perf.groupBy("site_id").agg(
        F.sum("revenue").alias("total_revenue"), F.sum("gross_profit").alias("total_gp"),
        F.sum("gp_after_waste").alias("total_gp_after_waste"), F.sum("waste_cost").alias("total_waste_cost"),
        F.sum("units_sold").alias("total_units_sold"))
    days = item_days.groupBy("site_id").agg(F.countDistinct("sale_date").alias("days_of_data"))
    df = totals.join(days, "site_id", "left").fillna(0, ["days_of_data"])
    return df.select(
        "site_id", "total_revenue", "total_gp", F.col("total_gp").alias("total_gp_before_waste"),
        "total_gp_after_waste", "total_waste_cost", "total_units_sold",
        div0(F.col("total_gp"), F.col("total_revenue")).alias("avg_gp_pct"),
        div0(F.col("total_gp"), F.col("total_revenue")).alias("avg_gp_pct_before_waste"),
        div0(F.col("total_gp_after_waste"), F.col("total_revenue")).alias("avg_gp_pct_after_waste"),
        "days_of_data")


def category_summary(perf: DataFrame) -> DataFrame:
    """Revenue, profit, waste and units per category of each site."""
    df = perf.groupBy("site_id", "category").agg(
        F.sum("revenue").alias("total_revenue"), F.sum("gross_profit").alias("total_gp"),
        F.sum("gp_after_waste").alias("total_gp_after_waste"), F.sum("waste_cost").alias("total_waste"),
        F.sum("units_sold").alias("units_sold"))
    return df.select("site_id", "category", "total_revenue", "total_gp", "total_gp_after_waste", "total_waste",
                     "units_sold", div0(F.col("total_gp"), F.col("total_revenue")).alias("gp_pct"),
                     div0(F.col("total_gp_after_waste"), F.col("total_revenue")).alias("gp_pct_after_waste"))


def _average_rank(value: str, partition: list[str]) -> tuple[F.Column, F.Column]:
    """Mean 1-based ascending position of tied values, and the group size."""
    w = Window.partitionBy(*partition)
    rank = F.rank().over(w.orderBy(value))
    ties = F.count(F.lit(1)).over(Window.partitionBy(*partition, value))
    return rank + (ties - F.lit(1)) / F.lit(2.0), F.count(F.lit(1)).over(w)


def rank_quadrants(perf: DataFrame) -> DataFrame:
    """A second classifier over sold items: percentile ranks of volume and of
    the margin rounded to one place, high at 0.5 and above."""
    sold = perf.where(F.col("units_sold") > 0)
    units, price, cost = F.col("units_sold"), F.col("sell_price"), F.col("cost_per_unit")
    margin = F.when(price != 0, round_half_even((units * (price - cost)) / (units * price) * F.lit(100.0), 1))
    sold = sold.withColumn("margin", margin).withColumn("_has_margin", F.col("margin").isNotNull())
    vol_rank, vol_n = _average_rank("units_sold", ["site_id"])
    mar_rank, mar_n = _average_rank("margin", ["site_id", "_has_margin"])
    df = (sold.withColumn("volume_rank", vol_rank / vol_n)
          .withColumn("margin_rank", F.when(F.col("_has_margin"), mar_rank / mar_n)))
    high_v = F.col("volume_rank") >= 0.5
    high_m = F.coalesce(F.col("margin_rank") >= 0.5, F.lit(False))
    quadrant = (F.when(high_v & high_m, "Star").when(high_v, "Plowhorse").when(high_m, "Puzzle")
                .otherwise("Dog"))
    return df.select("site_id", "item_id", "item_name", "units_sold", "margin", "volume_rank", "margin_rank",
                     quadrant.alias("quadrant"))


def daily_units(valid_lines: DataFrame) -> DataFrame:
    """Units sold per site and date, with the site's mean over its dates."""
    daily = valid_lines.groupBy("site_id", F.to_date("order_ts").alias("sale_date")).agg(
        F.sum("qty").alias("units"))
    return with_site_stats(daily, ["site_id"], mean_daily_units=F.avg("units"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL of the item-grain reports, built on the clean tables.

ITEM_TABLES_SQL = CLEAN_TABLES_SQL + """,
units AS (SELECT site_id, item_name, sum(qty) AS units_sold FROM valid_lines GROUP BY ALL),
waste AS (SELECT site_id, item_name, sum(waste_qty) AS waste_qty, sum(waste_cost) AS waste_cost FROM cost_waste GROUP BY ALL),
perf0 AS (
  SELECT m.site_id, m.item_id, m.item_name, m.category, m.sell_price, m.cost_per_unit, m.gp_per_unit,
         CAST(coalesce(u.units_sold, 0) AS BIGINT) AS units_sold, coalesce(w.waste_qty, 0.0) AS waste_qty,
         coalesce(w.waste_cost, 0.0) AS waste_cost, m.gp_pct
  FROM clean_menu m LEFT JOIN units u USING (site_id, item_name) LEFT JOIN waste w USING (site_id, item_name)),
perf AS (
  SELECT site_id, item_id, item_name, category, sell_price, cost_per_unit, gp_per_unit, units_sold, waste_qty,
         waste_cost, units_sold * sell_price AS revenue, units_sold * gp_per_unit AS gross_profit,
         units_sold * gp_per_unit - waste_cost AS gp_after_waste, gp_pct,
         CASE WHEN units_sold * sell_price > 0 THEN (units_sold * gp_per_unit - waste_cost) / (units_sold * sell_price)
              ELSE 0.0 END AS gp_pct_after_waste
  FROM perf0),
thresholds AS (
  SELECT site_id, count(*) AS item_count,
         CASE WHEN count(*) < 30 THEN 0.7 WHEN count(*) < 80 THEN 0.6 ELSE 0.5 END::DOUBLE AS p,
         CASE WHEN count(*) < 30 THEN quantile_cont(units_sold::DOUBLE, 0.7)
              WHEN count(*) < 80 THEN quantile_cont(units_sold::DOUBLE, 0.6)
              ELSE quantile_cont(units_sold::DOUBLE, 0.5) END AS units_threshold,
         CASE WHEN count(*) < 30 THEN quantile_cont(gp_pct, 0.7) WHEN count(*) < 80 THEN quantile_cont(gp_pct, 0.6)
              ELSE quantile_cont(gp_pct, 0.5) END AS margin_threshold
  FROM perf GROUP BY site_id),
classified AS (
  SELECT p.*, p.units_sold >= t.units_threshold AS is_high_volume, p.gp_pct >= t.margin_threshold AS is_high_margin,
         CASE WHEN p.units_sold >= t.units_threshold AND p.gp_pct >= t.margin_threshold THEN 'Star'
              WHEN p.units_sold >= t.units_threshold THEN 'Plowhorse'
              WHEN p.gp_pct >= t.margin_threshold THEN 'Puzzle' ELSE 'Dog' END AS menu_engineering_class
  FROM perf p JOIN thresholds t USING (site_id)),
site_quantiles AS (
  SELECT site_id, quantile_cont(sell_price, 0.8) AS q_price_80, quantile_cont(gp_pct, 0.5) AS q_gp_50,
         quantile_cont(units_sold::DOUBLE, 0.3) AS q_units_30, quantile_cont(units_sold::DOUBLE, 0.4) AS q_units_40,
         quantile_cont(waste_cost, 0.8) AS q_waste_80, quantile_cont(gp_pct_after_waste, 0.4) AS q_paw_40,
         median(units_sold::DOUBLE) AS med_units
  FROM perf GROUP BY site_id),
benchmarks AS (
  SELECT site_id, item_id, item_name, category, avg(gp_pct) OVER w AS cat_avg_gp_pct,
         CASE WHEN sum(revenue) OVER w > 0 THEN sum(gross_profit) OVER w / sum(revenue) OVER w ELSE 0.0 END AS cat_gp_pct,
         CASE WHEN sum(revenue) OVER w > 0 THEN sum(gp_after_waste) OVER w / sum(revenue) OVER w ELSE 0.0 END
           AS cat_gp_pct_after_waste,
         (gp_pct - avg(gp_pct) OVER w) * 100 AS gp_vs_cat_pct_points
  FROM perf WINDOW w AS (PARTITION BY site_id, category)),
tagged AS (
  SELECT c.*, b.gp_vs_cat_pct_points,
    list_filter([
      CASE WHEN c.sell_price > q.q_price_80 AND c.gp_pct > q.q_gp_50 THEN 'Strategic Anchor' END,
      CASE WHEN b.gp_vs_cat_pct_points > 3 AND c.is_high_volume THEN 'Underpriced Driver' END,
      CASE WHEN c.units_sold < q.q_units_30 AND b.gp_vs_cat_pct_points < 1 THEN 'Overpriced Risk' END,
      CASE WHEN b.gp_vs_cat_pct_points > 5 AND c.units_sold < q.q_units_40 THEN 'Premium Opportunity' END,
      CASE WHEN c.waste_cost > 0 AND c.waste_cost > 0.15 * greatest(c.gross_profit, 1.0) THEN 'High Waste Risk' END,
      CASE WHEN c.waste_cost > q.q_waste_80 THEN 'Top Waste Contributor' END], lambda x: x IS NOT NULL) AS tags
  FROM classified c JOIN site_quantiles q USING (site_id) JOIN benchmarks b USING (site_id, item_name)),
topline AS (
  SELECT site_id, sum(revenue) AS total_revenue, sum(gross_profit) AS total_gp, sum(gross_profit) AS total_gp_before_waste,
         sum(gp_after_waste) AS total_gp_after_waste, sum(waste_cost) AS total_waste_cost,
         CAST(sum(units_sold) AS BIGINT) AS total_units_sold,
         CASE WHEN sum(revenue) > 0 THEN sum(gross_profit) / sum(revenue) ELSE 0.0 END AS avg_gp_pct,
         CASE WHEN sum(revenue) > 0 THEN sum(gross_profit) / sum(revenue) ELSE 0.0 END AS avg_gp_pct_before_waste,
         CASE WHEN sum(revenue) > 0 THEN sum(gp_after_waste) / sum(revenue) ELSE 0.0 END AS avg_gp_pct_after_waste,
         coalesce((SELECT count(DISTINCT CAST(order_ts AS DATE)) FROM valid_lines v WHERE v.site_id = perf.site_id), 0)
           AS days_of_data
  FROM perf GROUP BY site_id),
category_summary AS (
  SELECT site_id, category, sum(revenue) AS total_revenue, sum(gross_profit) AS total_gp,
         sum(gp_after_waste) AS total_gp_after_waste, sum(waste_cost) AS total_waste,
         CAST(sum(units_sold) AS BIGINT) AS units_sold,
         CASE WHEN sum(revenue) > 0 THEN sum(gross_profit) / sum(revenue) ELSE 0.0 END AS gp_pct,
         CASE WHEN sum(revenue) > 0 THEN sum(gp_after_waste) / sum(revenue) ELSE 0.0 END AS gp_pct_after_waste
  FROM perf GROUP BY site_id, category)
"""

ITEM_PERFORMANCE_SQL = ITEM_TABLES_SQL + "SELECT * FROM perf"
MENU_THRESHOLDS_SQL = ITEM_TABLES_SQL + "SELECT * FROM thresholds"
MENU_ENGINEERING_SQL = ITEM_TABLES_SQL + """
SELECT site_id, item_id, item_name, units_sold, gp_pct, is_high_volume, is_high_margin, menu_engineering_class
FROM classified"""
CONSULTANT_TAGS_SQL = ITEM_TABLES_SQL + "SELECT site_id, item_id, tags, array_to_string(tags, ', ') AS consultant_tags FROM tagged"
TOPLINE_METRICS_SQL = ITEM_TABLES_SQL + "SELECT * FROM topline"
CATEGORY_SUMMARY_SQL = ITEM_TABLES_SQL + "SELECT * FROM category_summary"
CATEGORY_BENCHMARKS_SQL = ITEM_TABLES_SQL + "SELECT * EXCLUDE (item_name) FROM benchmarks"
CONTRIBUTION_SHARES_SQL = ITEM_TABLES_SQL + """
SELECT site_id, item_id,
       CASE WHEN sum(gross_profit) OVER w > 0 THEN gross_profit / sum(gross_profit) OVER w ELSE 0.0 END
         AS margin_contribution_pct,
       CASE WHEN sum(waste_cost) OVER w > 0 THEN waste_cost / sum(waste_cost) OVER w ELSE 0.0 END AS waste_contribution_pct
FROM perf WINDOW w AS (PARTITION BY site_id)"""
DAILY_UNITS_SQL = ITEM_TABLES_SQL + """
SELECT site_id, sale_date, units, avg(units) OVER (PARTITION BY site_id) AS mean_daily_units
FROM (SELECT site_id, CAST(order_ts AS DATE) AS sale_date, CAST(sum(qty) AS BIGINT) AS units FROM valid_lines GROUP BY ALL)"""
RANK_QUADRANTS_SQL = ITEM_TABLES_SQL + """,
sold AS (
  SELECT *, CASE WHEN sell_price <> 0 THEN round_even((units_sold * (sell_price - cost_per_unit)) / (units_sold * sell_price)
                                                       * 100.0 * 10, 0) / 10 END AS margin
  FROM perf WHERE units_sold > 0),
ranked AS (
  SELECT *, (rank() OVER (PARTITION BY site_id ORDER BY units_sold)
             + (count(*) OVER (PARTITION BY site_id, units_sold) - 1) / 2.0) / count(*) OVER (PARTITION BY site_id)
             AS volume_rank,
         CASE WHEN margin IS NOT NULL THEN
           (rank() OVER (PARTITION BY site_id, margin IS NULL ORDER BY margin)
            + (count(*) OVER (PARTITION BY site_id, margin) - 1) / 2.0)
           / count(*) OVER (PARTITION BY site_id, margin IS NULL) END AS margin_rank
  FROM sold)
SELECT site_id, item_id, item_name, units_sold, margin, volume_rank, margin_rank,
       CASE WHEN volume_rank >= 0.5 AND coalesce(margin_rank >= 0.5, false) THEN 'Star'
            WHEN volume_rank >= 0.5 THEN 'Plowhorse' WHEN coalesce(margin_rank >= 0.5, false) THEN 'Puzzle'
            ELSE 'Dog' END AS quadrant
FROM ranked"""
