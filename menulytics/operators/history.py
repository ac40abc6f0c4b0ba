"""How exports change over time: price and cost changes between a site's
successive menu exports, and till lines that arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menulytics.functions.numbers import div0, round_half_even
from menulytics.operators.cleaning import CLEAN_TABLES_SQL, sql_money, sql_strip


def menu_price_history(rows: DataFrame) -> DataFrame:
    """Per site and item name, every change of price or cost from one menu
    export to the next (first appearances included), with the unit gross
    profit and margin before and after.

    ``rows`` are cleaned menu rows of every export (names stripped, amounts
    parsed); an export that lists a name twice with different amounts keeps
    the lowest price, then the lowest cost.  The window runs per (site,
    name) over exports, whose count per item is small."""
    per_export = (rows.where(F.col("sell_price").isNotNull() & F.col("cost_per_unit").isNotNull())
                  .groupBy("site_id", "item_name", "exported_at")
                  .agg(F.min(F.struct("sell_price", "cost_per_unit")).alias("_v"))
                  .select("site_id", "item_name", "exported_at", "_v.sell_price", "_v.cost_per_unit"))
    w = Window.partitionBy("site_id", "item_name").orderBy("exported_at")
    df = (per_export.withColumn("previous_price", F.lag("sell_price").over(w))
          .withColumn("previous_cost", F.lag("cost_per_unit").over(w))
          .withColumn("previous_export", F.lag("exported_at").over(w)))
    changed = (F.col("previous_price").isNull() | (F.col("previous_price") != F.col("sell_price"))
               | (F.col("previous_cost") != F.col("cost_per_unit")))
    gp = round_half_even(F.col("sell_price") - F.col("cost_per_unit"), 2)
    previous_gp = round_half_even(F.col("previous_price") - F.col("previous_cost"), 2)
    return df.where(changed).select(
        "site_id", "item_name", "exported_at", "previous_export", "previous_price", "sell_price", "previous_cost",
        "cost_per_unit", previous_gp.alias("previous_gp_per_unit"), gp.alias("gp_per_unit"),
        F.when(F.col("previous_price").isNotNull(), div0(previous_gp, F.col("previous_price"))).alias("previous_gp_pct"),
        div0(gp, F.col("sell_price")).alias("gp_pct"))


def late_arrivals(typed: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per site and order date: current lines, those arriving more than
    ``late_after_hours`` after their order time, and the mean and largest
    delay of the late ones in hours.  A partial aggregation per (site, date)."""
    delay = F.timestamp_diff("SECOND", F.col("order_ts"), F.col("ingested_at")) / F.lit(3600.0)
    dated = typed.where(F.col("order_ts").isNotNull()).withColumn("_delay", delay)
    late = F.col("_delay") > late_after_hours
    return dated.groupBy("site_id", F.to_date("order_ts").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"),
        F.avg(F.when(late, F.col("_delay"))).alias("mean_late_hours"),
        F.max(F.when(late, F.col("_delay"))).alias("max_late_hours"))


# ---------------------------------------------------------------- reference SQL

MENU_PRICE_HISTORY_SQL = f"""
WITH rows AS (
  SELECT site_id, {sql_strip('item_name')} AS item_name, exported_at, {sql_money('sell_price')} AS sell_price,
         {sql_money('cost_per_unit')} AS cost_per_unit
  FROM menu_items),
per_export AS (
  SELECT site_id, item_name, exported_at, sell_price, cost_per_unit FROM rows
  WHERE sell_price IS NOT NULL AND cost_per_unit IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site_id, item_name, exported_at ORDER BY sell_price, cost_per_unit) = 1),
chained AS (
  SELECT *, lag(sell_price) OVER w AS previous_price, lag(cost_per_unit) OVER w AS previous_cost,
         lag(exported_at) OVER w AS previous_export
  FROM per_export WINDOW w AS (PARTITION BY site_id, item_name ORDER BY exported_at))
SELECT site_id, item_name, exported_at, previous_export, previous_price, sell_price, previous_cost, cost_per_unit,
       round_even((previous_price - previous_cost) * 100, 0) / 100 AS previous_gp_per_unit,
       round_even((sell_price - cost_per_unit) * 100, 0) / 100 AS gp_per_unit,
       CASE WHEN previous_price IS NULL THEN NULL WHEN previous_price > 0
            THEN (round_even((previous_price - previous_cost) * 100, 0) / 100) / previous_price ELSE 0.0 END
         AS previous_gp_pct,
       CASE WHEN sell_price > 0 THEN (round_even((sell_price - cost_per_unit) * 100, 0) / 100) / sell_price ELSE 0.0 END
         AS gp_pct
FROM chained
WHERE previous_price IS NULL OR previous_price <> sell_price OR previous_cost <> cost_per_unit"""

LATE_ARRIVALS_SQL = CLEAN_TABLES_SQL + """
SELECT site_id, CAST(order_ts AS DATE) AS order_date, count(*) AS lines,
       count(*) FILTER (WHERE date_diff('second', order_ts, ingested_at) / 3600.0 > 24) AS late_lines,
       avg(date_diff('second', order_ts, ingested_at) / 3600.0)
         FILTER (WHERE date_diff('second', order_ts, ingested_at) / 3600.0 > 24) AS mean_late_hours,
       max(date_diff('second', order_ts, ingested_at) / 3600.0)
         FILTER (WHERE date_diff('second', order_ts, ingested_at) / 3600.0 > 24) AS max_late_hours
FROM typed_lines WHERE order_ts IS NOT NULL GROUP BY ALL"""
