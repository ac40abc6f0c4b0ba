"""Top-k reports and ranked recommendations.

Every ranking is a window partitioned by site (and class or type) over an
item-grain table, with the table's key as the final tie-break, so results
never depend on row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menulytics.functions.numbers import div0
from menulytics.functions.text import short_label
from menulytics.operators.bookings import BOOKING_SUMMARY_SQL
from menulytics.operators.performance import ITEM_TABLES_SQL
from menulytics.operators.scenarios import SCENARIO_CTES
from menulytics.operators.stats import top_n, with_site_stats


def top_margin_items(perf: DataFrame, n: int = 10) -> DataFrame:
    top = top_n(perf, ["site_id"], [F.desc("gross_profit"), F.asc("item_id")], n)
    return top.select("site_id", "rank", "item_id", "item_name", "category", "units_sold", "gross_profit", "gp_pct")


def top_items_by_class(classified: DataFrame, n: int = 10) -> DataFrame:
    top = top_n(classified, ["site_id", "menu_engineering_class"], [F.desc("gross_profit"), F.asc("item_id")], n)
    return top.select("site_id", "menu_engineering_class", "rank", "item_id", "item_name", "units_sold", "gross_profit")


def top_waste_items(perf: DataFrame, n: int = 10) -> DataFrame:
    """Items with the highest waste cost, their combined waste cost and its
    share of the site's waste cost."""
    totals = with_site_stats(perf, ["site_id"], _site_waste=F.sum("waste_cost"))
    top = top_n(totals, ["site_id"], [F.desc("waste_cost"), F.asc("item_id")], n)
    top = with_site_stats(top, ["site_id"], top_total=F.sum("waste_cost"))
    return top.select("site_id", "rank", "item_id", "item_name", "waste_qty", "waste_cost", "top_total",
                      div0(F.col("top_total"), F.col("_site_waste")).alias("top_share"))


def menu_matrix_points(classified: DataFrame) -> DataFrame:
    """Data behind the menu-engineering scatter chart."""
    df = classified.select("site_id", "item_id", short_label("item_name").alias("label"),
                           F.col("units_sold").alias("units"), (F.col("gp_pct") * F.lit(100.0)).alias("margin_pct"),
                           F.col("menu_engineering_class").alias("class"))
    return with_site_stats(
        df, ["site_id"], median_units=F.median(F.col("units").cast("double")), median_margin_pct=F.median("margin_pct"),
        min_units=F.min("units"), max_units=F.max("units"), min_margin_pct=F.min("margin_pct"),
        max_margin_pct=F.max("margin_pct"))


def _rule(df: DataFrame, rule: str, order_no: int, subject: str, value, n: int | None, order) -> DataFrame:
    picked = df.withColumn("_value", value)
    if n is None:
        picked = picked.withColumn("_pos", F.row_number().over(Window.partitionBy("site_id").orderBy(*order)))
    else:
        picked = top_n(picked, ["site_id"], order, n, "_pos")
    return picked.select("site_id", F.lit(order_no).alias("_rule_no"), "_pos", F.lit(rule).alias("rule"),
                         F.col(subject).alias("subject"), F.col("_value").cast("double").alias("value"))


def tag(name: str):
    """True for items carrying the consultant tag ``name``."""
    return F.array_contains("tags", name)


def _first(rules: list[DataFrame], n: int = 10) -> DataFrame:
    union = rules[0]
    for r in rules[1:]:
        union = union.unionByName(r)
    top = top_n(union, ["site_id"], [F.asc("_rule_no"), F.asc("_pos")], n, "position")
    return top.select("site_id", "position", "rule", "subject", "value")


def opportunity_list(tagged: DataFrame, categories: DataFrame, topline: DataFrame, bookings: DataFrame) -> DataFrame:
    """Up to ten ranked profit opportunities per site from six rules:
    underpriced drivers, premium puzzles, plowhorses, weak categories, waste
    reduction and booking days."""
    gp_desc = [F.desc("gross_profit"), F.asc("item_id")]
    weak = (categories.join(topline.select("site_id", "avg_gp_pct_after_waste", "total_revenue")
                            .withColumnRenamed("total_revenue", "_site_rev"), "site_id")
            .where(F.col("gp_pct_after_waste") < F.col("avg_gp_pct_after_waste")))
    covers = bookings.groupBy("site_id").agg(
        F.min_by("day_of_week", F.struct(-F.col("total_covers"), F.col("weekday_no"))).alias("_best"),
        F.min_by("day_of_week", F.struct(F.col("total_covers"), F.col("weekday_no"))).alias("_worst"),
        F.max("total_covers").alias("_most"))
    rules = [
        _rule(tagged.where(tag("Underpriced Driver")), "underpriced_driver", 1, "item_name", F.col("gross_profit"), 5, gp_desc),
        _rule(tagged.where((F.col("menu_engineering_class") == "Puzzle") & tag("Premium Opportunity")),
              "premium_puzzle", 2, "item_name", F.col("gross_profit"), 5, gp_desc),
        _rule(tagged.where(F.col("menu_engineering_class") == "Plowhorse"), "plowhorse", 3, "item_name",
              F.col("units_sold"), 5, [F.desc("units_sold"), F.asc("item_id")]),
        _rule(weak, "weak_category", 4, "category", div0(F.col("total_revenue"), F.col("_site_rev")), 3,
              [F.desc("total_revenue"), F.asc("category")]),
        _rule(tagged.where(F.col("waste_cost") > 0), "waste_reduction", 5, "item_name", F.col("waste_cost"), 5,
              [F.desc("waste_cost"), F.asc("item_id")]),
        covers.select("site_id", F.lit(6).alias("_rule_no"), F.lit(1).alias("_pos"), F.lit("booking_days").alias("rule"),
                      F.concat_ws(" / ", "_best", "_worst").alias("subject"), F.col("_most").cast("double").alias("value")),
    ]
    return _first(rules)


def risk_list(tagged: DataFrame, categories: DataFrame, topline: DataFrame) -> DataFrame:
    """Up to ten ranked risks per site: overpriced items, true dogs after
    waste, waste-heavy items and small categories."""
    dogs = with_site_stats(tagged, ["site_id"], _q_units=F.percentile(F.col("units_sold").cast("double"), 0.3),
                           _q_paw=F.percentile("gp_pct_after_waste", 0.4))
    dogs = dogs.where((F.col("units_sold") <= F.col("_q_units")) & (F.col("gp_pct_after_waste") <= F.col("_q_paw")))
    small = (categories.join(topline.select("site_id", F.col("total_revenue").alias("_site_rev")), "site_id")
             .where(F.col("total_revenue") < F.lit(0.08) * F.col("_site_rev")))
    rules = [
        _rule(tagged.where(tag("Overpriced Risk")), "overpriced", 1, "item_name", F.col("units_sold"), 5,
              [F.asc("units_sold"), F.asc("item_id")]),
        _rule(dogs, "true_dog", 2, "item_name", F.col("gp_after_waste"), 5, [F.asc("gp_after_waste"), F.asc("item_id")]),
        _rule(tagged.where(tag("Top Waste Contributor")), "waste_heavy", 3, "item_name", F.col("waste_cost"), 5,
              [F.desc("waste_cost"), F.asc("item_id")]),
        _rule(small, "small_category", 4, "category", div0(F.col("total_revenue"), F.col("_site_rev")), None,
              [F.asc("category")]),
    ]
    return _first(rules)


def action_plan(opportunities: DataFrame, risks: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per site: the first five opportunities, the first three risks and the
    profit effect of every standard scenario."""
    opp = opportunities.where(F.col("position") <= 5).select(
        "site_id", F.lit("opportunity").alias("section"), "position", "subject", "value")
    risk = risks.where(F.col("position") <= 3).select(
        "site_id", F.lit("risk").alias("section"), "position", "subject", "value")
    order = F.when(F.col("scenario").startswith("A_"), 1).when(F.col("scenario").startswith("B_"), 2) \
        .when(F.col("scenario").startswith("C_"), 3).otherwise(4)
    scen = scenarios.select("site_id", F.lit("scenario").alias("section"), order.cast("int").alias("position"),
                            F.col("scenario").alias("subject"), F.col("delta_gp_after_waste").alias("value"))
    return opp.unionByName(risk).unionByName(scen)


# ---------------------------------------------------------------- reference SQL

TOP_MARGIN_ITEMS_SQL = ITEM_TABLES_SQL + """
SELECT site_id, CAST(row_number() OVER (PARTITION BY site_id ORDER BY gross_profit DESC, item_id) AS INTEGER) AS rank,
       item_id, item_name, category, units_sold, gross_profit, gp_pct
FROM perf QUALIFY rank <= 10"""
TOP_ITEMS_BY_CLASS_SQL = ITEM_TABLES_SQL + """
SELECT site_id, menu_engineering_class,
       CAST(row_number() OVER (PARTITION BY site_id, menu_engineering_class ORDER BY gross_profit DESC, item_id) AS INTEGER)
         AS rank, item_id, item_name, units_sold, gross_profit
FROM classified QUALIFY rank <= 10"""
TOP_WASTE_ITEMS_SQL = ITEM_TABLES_SQL + """,
top AS (SELECT *, CAST(row_number() OVER (PARTITION BY site_id ORDER BY waste_cost DESC, item_id) AS INTEGER) AS rank,
               sum(waste_cost) OVER (PARTITION BY site_id) AS site_waste
        FROM perf QUALIFY rank <= 10)
SELECT site_id, rank, item_id, item_name, waste_qty, waste_cost, sum(waste_cost) OVER (PARTITION BY site_id) AS top_total,
       CASE WHEN site_waste > 0 THEN sum(waste_cost) OVER (PARTITION BY site_id) / site_waste ELSE 0.0 END AS top_share
FROM top"""
MENU_MATRIX_POINTS_SQL = ITEM_TABLES_SQL + """
SELECT site_id, item_id, CASE WHEN length(item_name) <= 22 THEN item_name ELSE substr(item_name, 1, 19) || '...' END AS label,
       units_sold AS units, gp_pct * 100 AS margin_pct, menu_engineering_class AS class,
       median(units_sold::DOUBLE) OVER w AS median_units, median(gp_pct * 100) OVER w AS median_margin_pct,
       min(units_sold) OVER w AS min_units, max(units_sold) OVER w AS max_units,
       min(gp_pct * 100) OVER w AS min_margin_pct, max(gp_pct * 100) OVER w AS max_margin_pct
FROM classified WINDOW w AS (PARTITION BY site_id)"""

_BOOKING_DAYS_SQL = f"""
  SELECT site_id, 6 AS rule_no, 1 AS pos, 'booking_days' AS rule,
         arg_min(day_of_week, (-total_covers, weekday_no)) || ' / ' || arg_min(day_of_week, (total_covers, weekday_no))
           AS subject, CAST(max(total_covers) AS DOUBLE) AS value
  FROM ({BOOKING_SUMMARY_SQL}) GROUP BY site_id"""

LIST_TABLES_SQL = ITEM_TABLES_SQL + f""",
opportunity_rules AS (
  SELECT site_id, 1 AS rule_no, row_number() OVER (PARTITION BY site_id ORDER BY gross_profit DESC, item_id) AS pos,
         'underpriced_driver' AS rule, item_name AS subject, gross_profit AS value
  FROM tagged WHERE list_contains(tags, 'Underpriced Driver') QUALIFY pos <= 5
  UNION ALL
  SELECT site_id, 2, row_number() OVER (PARTITION BY site_id ORDER BY gross_profit DESC, item_id) AS pos, 'premium_puzzle',
         item_name, gross_profit
  FROM tagged WHERE menu_engineering_class = 'Puzzle' AND list_contains(tags, 'Premium Opportunity') QUALIFY pos <= 5
  UNION ALL
  SELECT site_id, 3, row_number() OVER (PARTITION BY site_id ORDER BY units_sold DESC, item_id) AS pos, 'plowhorse',
         item_name, CAST(units_sold AS DOUBLE)
  FROM tagged WHERE menu_engineering_class = 'Plowhorse' QUALIFY pos <= 5
  UNION ALL
  SELECT c.site_id, 4, row_number() OVER (PARTITION BY c.site_id ORDER BY c.total_revenue DESC, c.category) AS pos,
         'weak_category', c.category, CASE WHEN t.total_revenue > 0 THEN c.total_revenue / t.total_revenue ELSE 0.0 END
  FROM category_summary c JOIN topline t USING (site_id)
  WHERE c.gp_pct_after_waste < t.avg_gp_pct_after_waste QUALIFY pos <= 3
  UNION ALL
  SELECT site_id, 5, row_number() OVER (PARTITION BY site_id ORDER BY waste_cost DESC, item_id) AS pos, 'waste_reduction',
         item_name, waste_cost
  FROM tagged WHERE waste_cost > 0 QUALIFY pos <= 5
  UNION ALL {_BOOKING_DAYS_SQL}),
opportunity_list AS (
  SELECT site_id, CAST(row_number() OVER (PARTITION BY site_id ORDER BY rule_no, pos) AS INTEGER) AS position, rule,
         subject, value
  FROM opportunity_rules QUALIFY position <= 10),
risk_rules AS (
  SELECT site_id, 1 AS rule_no, row_number() OVER (PARTITION BY site_id ORDER BY units_sold, item_id) AS pos,
         'overpriced' AS rule, item_name AS subject, CAST(units_sold AS DOUBLE) AS value
  FROM tagged WHERE list_contains(tags, 'Overpriced Risk') QUALIFY pos <= 5
  UNION ALL
  SELECT t.site_id, 2, row_number() OVER (PARTITION BY t.site_id ORDER BY t.gp_after_waste, t.item_id) AS pos, 'true_dog',
         t.item_name, t.gp_after_waste
  FROM tagged t JOIN site_quantiles q USING (site_id)
  WHERE t.units_sold <= q.q_units_30 AND t.gp_pct_after_waste <= q.q_paw_40 QUALIFY pos <= 5
  UNION ALL
  SELECT site_id, 3, row_number() OVER (PARTITION BY site_id ORDER BY waste_cost DESC, item_id) AS pos, 'waste_heavy',
         item_name, waste_cost
  FROM tagged WHERE list_contains(tags, 'Top Waste Contributor') QUALIFY pos <= 5
  UNION ALL
  SELECT c.site_id, 4, row_number() OVER (PARTITION BY c.site_id ORDER BY c.category) AS pos, 'small_category', c.category,
         CASE WHEN t.total_revenue > 0 THEN c.total_revenue / t.total_revenue ELSE 0.0 END
  FROM category_summary c JOIN topline t USING (site_id) WHERE c.total_revenue < 0.08 * t.total_revenue),
risk_list AS (
  SELECT site_id, CAST(row_number() OVER (PARTITION BY site_id ORDER BY rule_no, pos) AS INTEGER) AS position, rule,
         subject, value
  FROM risk_rules QUALIFY position <= 10)
"""
OPPORTUNITY_LIST_SQL = LIST_TABLES_SQL + "SELECT * FROM opportunity_list"
RISK_LIST_SQL = LIST_TABLES_SQL + "SELECT * FROM risk_list"
ACTION_PLAN_SQL = LIST_TABLES_SQL + SCENARIO_CTES + """
SELECT site_id, 'opportunity' AS section, position, subject, value FROM opportunity_list WHERE position <= 5
UNION ALL SELECT site_id, 'risk', position, subject, value FROM risk_list WHERE position <= 3
UNION ALL SELECT site_id, 'scenario', CAST(CASE left(scenario, 1) WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 ELSE 4 END
                                           AS INTEGER), scenario, scenario_gp_after_waste - base_gp_after_waste FROM long"""
