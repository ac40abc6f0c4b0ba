"""What-if projections over the item table: price changes with a constant
price elasticity of volume, and cost inflation.  The four standard
scenarios are evaluated in one pass over the items and one aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menulytics.config import DEFAULT_CONFIG, AnalysisConfig
from menulytics.functions.categories import mentions
from menulytics.operators.performance import ITEM_TABLES_SQL


def _price_projection(selected: Column, pct: float, elasticity: float) -> dict[str, Column]:
    p, u, c, w = F.col("sell_price"), F.col("units_sold"), F.col("cost_per_unit"), F.col("waste_qty")
    new_price = F.when(selected, p * F.lit(1.0 + pct)).otherwise(p)
    ratio = F.when(p == 0, F.lit(1.0)).otherwise(new_price / p)
    new_units = F.greatest(F.lit(0.0), F.rint(u * F.pow(ratio, F.lit(elasticity)))).cast("long")
    new_waste = F.when(u == 0, w).otherwise(F.rint(new_units * w / u))
    return {
        "new_price": new_price,
        "new_units": new_units,
        "new_waste_qty": new_waste,
        "new_revenue": new_units * new_price,
        "new_gp_after_waste": new_units * (new_price - c) - new_waste * c,
    }


def price_scenario(perf: DataFrame, selection: Column | None = None, pct: float = 0.10,
                   elasticity: float = -1.0) -> DataFrame:
    """Per item: the price of selected items changed by ``pct``, volume
    projected by ``elasticity``, waste scaled with volume."""
    selected = F.lit(True) if selection is None else F.coalesce(selection, F.lit(False))
    proj = _price_projection(selected, pct, elasticity)
    return perf.select("site_id", "item_id", selected.alias("selected"),
                       *[expr.alias(name) for name, expr in proj.items()])


def cost_scenario(perf: DataFrame, pct: float = 0.05) -> DataFrame:
    """Per item: unit costs raised by ``pct``; prices, volumes and waste cost
    stay at their baseline."""
    inflated = F.col("cost_per_unit") * F.lit(1.0 + pct)
    gp_unit = F.col("sell_price") - inflated
    return perf.select("site_id", "item_id", inflated.alias("inflated_cost"), gp_unit.alias("inflated_gp_per_unit"),
                       F.col("revenue").alias("new_revenue"),
                       (gp_unit * F.col("units_sold") - F.col("waste_cost")).alias("new_gp_after_waste"))


# Standard scenarios: name, kind and size.  Price scenarios select items by rule.
STANDARD_SCENARIOS = (
    ("A_premium_up_8", "price", 0.08),
    ("B_puzzles_down_10", "price", -0.10),
    ("C_mains_up_5", "price", 0.05),
    ("D_cost_inflation_5", "cost", 0.05),
)


def _selection(name: str) -> Column:
    if name == "A_premium_up_8":
        return (F.col("menu_engineering_class") == "Star") | F.array_contains("tags", "Strategic Anchor")
    if name == "B_puzzles_down_10":
        return F.col("menu_engineering_class") == "Puzzle"
    return mentions("category", "Main")


def scenario_suite(tagged: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per site and standard scenario: base, scenario and delta totals of
    revenue and profit after waste, and the direction of the profit change."""
    aggs = [F.sum("revenue").alias("base_revenue"), F.sum("gp_after_waste").alias("base_gp_after_waste")]
    for i, (name, kind, pct) in enumerate(STANDARD_SCENARIOS):
        if kind == "price":
            proj = _price_projection(F.coalesce(_selection(name), F.lit(False)), pct, cfg.elasticity)
            rev, gaw = proj["new_revenue"], proj["new_gp_after_waste"]
        else:
            rev = F.col("revenue")
            gaw = (F.col("sell_price") - F.col("cost_per_unit") * F.lit(1.0 + pct)) * F.col("units_sold") - F.col("waste_cost")
        aggs += [F.sum(rev).alias(f"_rev{i}"), F.sum(gaw).alias(f"_gaw{i}")]
    totals = tagged.groupBy("site_id").agg(*aggs)
    rows = ", ".join(f"'{name}', _rev{i}, _gaw{i}" for i, (name, _, _) in enumerate(STANDARD_SCENARIOS))
    long = totals.selectExpr("site_id", "base_revenue", "base_gp_after_waste",
                             f"stack({len(STANDARD_SCENARIOS)}, {rows}) as (scenario, scenario_revenue, scenario_gp_after_waste)")
    delta = F.col("scenario_gp_after_waste") - F.col("base_gp_after_waste")
    band = cfg.direction_band
    direction = F.when(delta > band, "positive").when(delta < -band, "negative").otherwise("neutral")
    return long.select("site_id", "scenario", "base_revenue", "base_gp_after_waste", "scenario_revenue",
                       "scenario_gp_after_waste",
                       (F.col("scenario_revenue") - F.col("base_revenue")).alias("delta_revenue"),
                       delta.alias("delta_gp_after_waste"), direction.alias("direction"))


# ---------------------------------------------------------------- reference SQL

def _sql_price(selected: str, pct: float) -> tuple[str, str, str]:
    new_price = f"(CASE WHEN {selected} THEN sell_price * {1.0 + pct!r} ELSE sell_price END)"
    ratio = f"(CASE WHEN sell_price = 0 THEN 1.0 ELSE {new_price} / sell_price END)"
    new_units = f"CAST(greatest(0.0, round_even(units_sold * pow({ratio}, -1.0), 0)) AS BIGINT)"
    new_waste = f"(CASE WHEN units_sold = 0 THEN waste_qty ELSE round_even({new_units} * waste_qty / units_sold, 0) END)"
    return (f"{new_units} * {new_price}",
            f"{new_units} * ({new_price} - cost_per_unit) - {new_waste} * cost_per_unit", new_waste)


PRICE_SCENARIO_SQL = ITEM_TABLES_SQL + f"""
SELECT site_id, item_id, true AS selected, sell_price * 1.1 AS new_price,
       CAST(greatest(0.0, round_even(units_sold * pow(CASE WHEN sell_price = 0 THEN 1.0 ELSE sell_price * 1.1 / sell_price END,
                                                       -1.0), 0)) AS BIGINT) AS new_units,
       {_sql_price('true', 0.10)[2]} AS new_waste_qty, {_sql_price('true', 0.10)[0]} AS new_revenue, {_sql_price('true', 0.10)[1]} AS new_gp_after_waste
FROM perf"""
COST_SCENARIO_SQL = ITEM_TABLES_SQL + """
SELECT site_id, item_id, cost_per_unit * 1.05 AS inflated_cost, sell_price - cost_per_unit * 1.05 AS inflated_gp_per_unit,
       revenue AS new_revenue, (sell_price - cost_per_unit * 1.05) * units_sold - waste_cost AS new_gp_after_waste
FROM perf"""
_A = _sql_price("(menu_engineering_class = 'Star' OR list_contains(tags, 'Strategic Anchor'))", 0.08)
_B = _sql_price("menu_engineering_class = 'Puzzle'", -0.10)
_C = _sql_price("coalesce(contains(lower(category), 'main'), false)", 0.05)
SCENARIO_CTES = f""",
totals AS (
  SELECT site_id, sum(revenue) AS base_revenue, sum(gp_after_waste) AS base_gp_after_waste,
         sum({_A[0]}) AS ra, sum({_A[1]}) AS ga, sum({_B[0]}) AS rb, sum({_B[1]}) AS gb,
         sum({_C[0]}) AS rc, sum({_C[1]}) AS gc, sum(revenue) AS rd,
         sum((sell_price - cost_per_unit * 1.05) * units_sold - waste_cost) AS gd
  FROM tagged GROUP BY site_id),
long AS (
  SELECT site_id, base_revenue, base_gp_after_waste, 'A_premium_up_8' AS scenario, ra AS scenario_revenue, ga AS scenario_gp_after_waste FROM totals
  UNION ALL SELECT site_id, base_revenue, base_gp_after_waste, 'B_puzzles_down_10', rb, gb FROM totals
  UNION ALL SELECT site_id, base_revenue, base_gp_after_waste, 'C_mains_up_5', rc, gc FROM totals
  UNION ALL SELECT site_id, base_revenue, base_gp_after_waste, 'D_cost_inflation_5', rd, gd FROM totals)
"""
SCENARIO_SUITE_SQL = ITEM_TABLES_SQL + SCENARIO_CTES + """
SELECT site_id, scenario, base_revenue, base_gp_after_waste, scenario_revenue, scenario_gp_after_waste,
       scenario_revenue - base_revenue AS delta_revenue, scenario_gp_after_waste - base_gp_after_waste AS delta_gp_after_waste,
       CASE WHEN scenario_gp_after_waste - base_gp_after_waste > 100 THEN 'positive'
            WHEN scenario_gp_after_waste - base_gp_after_waste < -100 THEN 'negative' ELSE 'neutral' END AS direction
FROM long"""
