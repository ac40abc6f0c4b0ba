"""Performance over time: months, weekdays and dayparts, after spreading
each item's waste over the units it sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulytics.functions.dates import daypart, weekday_name, weekday_number
from menulytics.functions.numbers import ratio_or_one
from menulytics.operators.performance import ITEM_TABLES_SQL


def time_granularity(lines_sites: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """Per 'lines' site: whether it has lines, and whether every line's time
    is midnight (a date-only till), which rules out daypart analysis."""
    flags = clean_lines.groupBy("site_id").agg(
        F.bool_and((F.hour("order_ts") == 0) & (F.minute("order_ts") == 0)).alias("_midnight"))
    df = lines_sites.join(flags, "site_id", "left")
    has = F.col("_midnight").isNotNull()
    return df.select("site_id", has.alias("has_datetime"), (has & F.col("_midnight")).alias("has_date_only"))


def line_gp_after_waste(clean_lines: DataFrame, perf: DataFrame) -> DataFrame:
    """Every clean line priced, with its item's waste cost spread over the
    item's units sold; unmatched lines count 0."""
    items = perf.select("site_id", "item_name", "sell_price", "gp_per_unit", "waste_cost", "units_sold")
    df = clean_lines.join(items, ["site_id", "item_name"], "left")
    waste_per_unit = F.when(F.col("units_sold") > 0, F.col("waste_cost") / F.col("units_sold")).otherwise(F.lit(0.0))
    revenue = F.coalesce(F.col("qty") * F.col("sell_price"), F.lit(0.0))
    gaw = F.coalesce(F.col("qty") * (F.col("gp_per_unit") - waste_per_unit), F.lit(0.0))
    return df.select("order_id", "line_no", "site_id", "order_ts", "qty",
                     revenue.alias("line_revenue"), gaw.alias("line_gp_after_waste"))


def _by_period(lines: DataFrame, *keys) -> DataFrame:
    return lines.groupBy("site_id", *keys).agg(
        F.sum("line_revenue").alias("revenue"), F.sum("line_gp_after_waste").alias("gp_after_waste"),
        F.countDistinct("order_id").alias("transactions"))


def monthly_performance(lines: DataFrame) -> DataFrame:
    return _by_period(lines, F.date_format("order_ts", "yyyy-MM").alias("month"))


def weekday_performance(lines: DataFrame) -> DataFrame:
    return _by_period(lines, weekday_name("order_ts").alias("day_of_week"),
                      weekday_number("order_ts").alias("weekday_no"))


def daypart_performance(lines: DataFrame, granularity: DataFrame) -> DataFrame:
    """Per daypart, for sites whose tills record times of day.

    Sites are chosen after their lines are summed: a join on the site alone
    would bring all lines of a site into one task.  It is an inner join, since
    Spark moves a semi-join back below the sums."""
    timed = granularity.where(~F.col("has_date_only")).select("site_id").distinct()
    return _by_period(lines, daypart("order_ts").alias("daypart")).join(timed, "site_id")


def approx_monthly_transactions(clean_lines: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Distinct orders per site and month estimated with a HyperLogLog++
    sketch (fixed memory per group, merged map-side), with exact line counts."""
    return clean_lines.groupBy("site_id", F.date_format("order_ts", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("order_id", relative_error).cast("double").alias("transactions_estimate"))


def time_highlights(weekdays: DataFrame, dayparts: DataFrame) -> DataFrame:
    """Per site: best and worst weekday (ties to the earlier weekday) and
    daypart (ties to the first label) by revenue, and the Friday plus
    Saturday share of weekday revenue."""
    rev = F.col("revenue")
    week = weekdays.groupBy("site_id").agg(
        F.min_by("day_of_week", F.struct(-rev, F.col("weekday_no"))).alias("best_weekday"),
        F.min_by("day_of_week", F.struct(rev, F.col("weekday_no"))).alias("worst_weekday"),
        F.sum(F.when(F.col("weekday_no").isin(5, 6), rev).otherwise(F.lit(0.0))).alias("_weekend"),
        F.sum(rev).alias("_total"))
    parts = dayparts.groupBy("site_id").agg(
        F.min_by("daypart", F.struct(-rev, F.col("daypart"))).alias("best_daypart"),
        F.min_by("daypart", F.struct(rev, F.col("daypart"))).alias("worst_daypart"))
    df = week.join(parts, "site_id", "left")
    return df.select("site_id", "best_weekday", "worst_weekday", "best_daypart", "worst_daypart",
                     ratio_or_one(F.col("_weekend"), F.col("_total")).alias("weekend_share"))


# ---------------------------------------------------------------- reference SQL

LINE_GP_SQL = ITEM_TABLES_SQL + """,
line_gp AS (
  SELECT l.order_id, l.line_no, l.site_id, l.order_ts, l.qty,
         coalesce(l.qty * p.sell_price, 0.0) AS line_revenue,
         coalesce(l.qty * (p.gp_per_unit - CASE WHEN p.units_sold > 0 THEN p.waste_cost / p.units_sold ELSE 0.0 END), 0.0)
           AS line_gp_after_waste
  FROM clean_order_lines l LEFT JOIN perf p ON p.site_id = l.site_id AND p.item_name = l.item_name),
granularity AS (
  SELECT s.site_id, g.midnight IS NOT NULL AS has_datetime, coalesce(g.midnight, false) AS has_date_only
  FROM sites s LEFT JOIN (SELECT site_id, bool_and(hour(order_ts) = 0 AND minute(order_ts) = 0) AS midnight
                          FROM clean_order_lines GROUP BY site_id) g USING (site_id)
  WHERE s.feed = 'lines'),
weekdays AS (
  SELECT site_id, dayname(order_ts) AS day_of_week, CAST(isodow(order_ts) AS INTEGER) AS weekday_no,
         sum(line_revenue) AS revenue, sum(line_gp_after_waste) AS gp_after_waste, count(DISTINCT order_id) AS transactions
  FROM line_gp GROUP BY ALL),
dayparts AS (
  SELECT site_id, CASE WHEN hour(order_ts) < 5 THEN 'Overnight (00-05)' WHEN hour(order_ts) < 11 THEN 'Breakfast (05-11)'
                       WHEN hour(order_ts) < 15 THEN 'Lunch (11-15)' WHEN hour(order_ts) < 17 THEN 'Afternoon (15-17)'
                       WHEN hour(order_ts) < 22 THEN 'Dinner (17-22)' ELSE 'Late Night (22-24)' END AS daypart,
         sum(line_revenue) AS revenue, sum(line_gp_after_waste) AS gp_after_waste, count(DISTINCT order_id) AS transactions
  FROM line_gp WHERE site_id IN (SELECT site_id FROM granularity WHERE NOT has_date_only) GROUP BY ALL)
"""
LINE_GP_AFTER_WASTE_SQL = LINE_GP_SQL + "SELECT * FROM line_gp"
TIME_GRANULARITY_SQL = LINE_GP_SQL + "SELECT * FROM granularity"
MONTHLY_PERFORMANCE_SQL = LINE_GP_SQL + """
SELECT site_id, strftime(order_ts, '%Y-%m') AS month, sum(line_revenue) AS revenue,
       sum(line_gp_after_waste) AS gp_after_waste, count(DISTINCT order_id) AS transactions
FROM line_gp GROUP BY ALL"""
WEEKDAY_PERFORMANCE_SQL = LINE_GP_SQL + "SELECT * FROM weekdays"
DAYPART_PERFORMANCE_SQL = LINE_GP_SQL + "SELECT * FROM dayparts"
TIME_HIGHLIGHTS_SQL = LINE_GP_SQL + """
SELECT w.site_id, w.best_weekday, w.worst_weekday, d.best_daypart, d.worst_daypart,
       w.weekend / CASE WHEN w.total > 0 THEN w.total ELSE 1.0 END AS weekend_share
FROM (SELECT site_id, arg_min(day_of_week, (-revenue, weekday_no)) AS best_weekday,
             arg_min(day_of_week, (revenue, weekday_no)) AS worst_weekday,
             sum(CASE WHEN weekday_no IN (5, 6) THEN revenue ELSE 0.0 END) AS weekend, sum(revenue) AS total
      FROM weekdays GROUP BY site_id) w
LEFT JOIN (SELECT site_id, arg_min(daypart, (-revenue, daypart)) AS best_daypart,
                  arg_min(daypart, (revenue, daypart)) AS worst_daypart
           FROM dayparts GROUP BY site_id) d USING (site_id)"""
