"""Staff performance from the lines each person took."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulytics.config import DEFAULT_CONFIG, AnalysisConfig
from menulytics.functions.numbers import div0
from menulytics.functions.text import is_blank, strip
from menulytics.operators.cleaning import CLEAN_TABLES_SQL
from menulytics.operators.stats import top_n


def staff_performance(priced: DataFrame, roster: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (site_id, staff_id): lines, units, revenue and gross profit taken,
    and per-hour figures from hours estimated as the site's roster size times
    the yearly hours, shared out by lines handled."""
    lines = priced.where(F.col("staff_id").isNotNull())
    per_staff = lines.groupBy("site_id", "staff_id").agg(
        F.count(F.lit(1)).alias("orders_handled"), F.sum("qty").alias("units_sold"),
        F.sum(F.coalesce("line_revenue", F.lit(0.0))).alias("revenue"),
        F.sum(F.coalesce("line_gp", F.lit(0.0))).alias("gp"))
    roster_size = roster.groupBy("site_id").agg(F.count(F.lit(1)).alias("_roster"))
    site_lines = per_staff.groupBy("site_id").agg(F.sum("orders_handled").alias("_lines"))
    people = roster.select("staff_id", "staff_name", "role")
    df = (per_staff.join(site_lines, "site_id", "left").join(roster_size, "site_id", "left")
          .join(people, "staff_id", "left").fillna(0, ["_roster"]))
    hours = div0(F.col("_roster") * F.lit(cfg.yearly_hours_per_staff) * F.col("orders_handled"), F.col("_lines"))
    df = df.withColumn("est_hours_worked", hours)
    return df.select("site_id", "staff_id", "staff_name", "role", "orders_handled", "units_sold", "revenue", "gp",
                     "est_hours_worked",
                     div0(F.col("revenue"), F.col("est_hours_worked")).alias("revenue_per_hour"),
                     div0(F.col("gp"), F.col("est_hours_worked")).alias("gp_per_hour"))


def staff_hours_from_roster(priced: DataFrame, roster: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per site and month: staff employed by role, their hours, and what the site
    earned per hour.

    Every site of the roster or the lines has a row in every month in which any
    site sold something.  A person works a twelfth of the yearly hours in a
    month, in proportion to its days from the hiring date on; nobody leaves."""
    earned = priced.groupBy("site_id", F.trunc("order_ts", "month").alias("month")).agg(
        F.sum(F.coalesce("line_revenue", F.lit(0.0))).alias("revenue"), F.sum(F.coalesce("line_gp", F.lit(0.0))).alias("gp"))
    months = earned.agg(F.collect_set("month")).scalar()
    spine = roster.select("site_id").union(earned.select("site_id")).distinct().select("site_id", F.explode(months).alias("month"))
    days = F.dayofmonth(F.last_day("month"))
    employed = F.least(F.date_diff(F.last_day("month"), "hired_on") + 1, days) / days
    role = F.when(is_blank("role"), F.lit("unknown")).otherwise(F.lower(strip("role")))
    roles = (spine.join(roster.select("site_id", role.alias("role"), "hired_on"), "site_id").where(F.col("hired_on") <= F.last_day("month"))
             .groupBy("site_id", "month", "role").agg(F.count(F.lit(1)).alias("n"), F.sum(employed).alias("employed")))
    staff = roles.groupBy("site_id", "month").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("role", "n")))).alias("staff_by_role"), F.sum("n").alias("staff"),
        (F.sum("employed") * (cfg.yearly_hours_per_staff / 12)).alias("hours"))
    df = (spine.join(staff, ["site_id", "month"], "left").join(earned, ["site_id", "month"], "left")
          .fillna(0, ["staff"]).fillna(0.0, ["hours", "revenue", "gp"]))
    none = F.create_map().cast("map<string,bigint>")
    return df.select("site_id", F.date_format("month", "yyyy-MM").alias("month"), F.coalesce("staff_by_role", none).alias("staff_by_role"),
                     "staff", "hours", "revenue", "gp", div0("revenue", "hours").alias("revenue_per_hour"), div0("gp", "hours").alias("gp_per_hour"))


def top_staff(perf: DataFrame, n: int = 20) -> DataFrame:
    """Per site, the staff with the highest gross profit per hour."""
    top = top_n(perf, ["site_id"], [F.desc("gp_per_hour"), F.asc("staff_id")], n)
    return top.select("site_id", "rank", "staff_id", "staff_name", "role", "orders_handled", "revenue", "gp_per_hour")


def staff_attendance_summary(priced: DataFrame, roster: DataFrame, valid_lines: DataFrame,
                             cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (site_id, staff_name) of rostered staff: sales taken, gross profit
    at menu cost, and per-hour figures from an assumed attendance share of
    the site's trading days."""
    named = priced.join(roster.select("staff_id", "staff_name"), "staff_id", "inner")
    per_name = named.groupBy("site_id", "staff_name").agg(
        F.count(F.lit(1)).alias("orders_handled"), F.sum("qty").alias("units_sold"),
        F.sum(F.coalesce("line_revenue", F.lit(0.0))).alias("revenue"),
        F.sum(F.coalesce("line_cost", F.lit(0.0))).alias("_cost"))
    days = valid_lines.groupBy("site_id").agg(F.countDistinct(F.to_date("order_ts")).alias("_days"))
    roles = (roster.where(F.col("role").isNotNull()).groupBy("site_id", "staff_name", "role")
             .agg(F.count(F.lit(1)).alias("_n")))
    roles = top_n(roles, ["site_id", "staff_name"], [F.desc("_n"), F.asc("role")], 1, "_r").select(
        "site_id", "staff_name", F.col("role").alias("_role"))
    df = per_name.join(days, "site_id", "left").join(roles, ["site_id", "staff_name"], "left")
    hours = F.greatest(F.coalesce("_days", F.lit(0)), F.lit(1)) * F.lit(cfg.attendance_share * cfg.shift_hours)
    gp = F.col("revenue") - F.col("_cost")
    return df.select("site_id", "staff_name", "orders_handled", "units_sold", "revenue", gp.alias("gp"),
                     F.coalesce("_role", F.lit("Server")).alias("role"), F.lit("average").alias("performance_level"),
                     (F.col("revenue") / hours).alias("revenue_per_hour"), (gp / hours).alias("gp_per_hour"))


# ---------------------------------------------------------------- reference SQL

STAFF_TABLES_SQL = CLEAN_TABLES_SQL + """,
priced AS (
  SELECT l.*, l.qty * m.sell_price AS line_revenue, l.qty * m.gp_per_unit AS line_gp, l.qty * m.cost_per_unit AS line_cost
  FROM clean_order_lines l LEFT JOIN clean_menu m ON m.site_id = l.site_id AND m.item_name = l.item_name),
per_staff AS (
  SELECT site_id, staff_id, count(*) AS orders_handled, CAST(sum(qty) AS BIGINT) AS units_sold,
         sum(coalesce(line_revenue, 0.0)) AS revenue, sum(coalesce(line_gp, 0.0)) AS gp
  FROM priced WHERE staff_id IS NOT NULL GROUP BY ALL),
staff_perf AS (
  SELECT p.site_id, p.staff_id, r.staff_name, r.role, p.orders_handled, p.units_sold, p.revenue, p.gp,
         CASE WHEN sum(p.orders_handled) OVER (PARTITION BY p.site_id) > 0
              THEN coalesce((SELECT count(*) FROM staff_roster x WHERE x.site_id = p.site_id), 0) * 1920.0
                   * p.orders_handled / sum(p.orders_handled) OVER (PARTITION BY p.site_id) ELSE 0.0 END AS est_hours_worked
  FROM per_staff p LEFT JOIN staff_roster r ON r.staff_id = p.staff_id),
staff_performance AS (
  SELECT *, CASE WHEN est_hours_worked > 0 THEN revenue / est_hours_worked ELSE 0.0 END AS revenue_per_hour,
         CASE WHEN est_hours_worked > 0 THEN gp / est_hours_worked ELSE 0.0 END AS gp_per_hour
  FROM staff_perf)
"""
STAFF_PERFORMANCE_SQL = STAFF_TABLES_SQL + "SELECT * FROM staff_performance"
TOP_STAFF_SQL = STAFF_TABLES_SQL + """
SELECT site_id, CAST(row_number() OVER (PARTITION BY site_id ORDER BY gp_per_hour DESC, staff_id) AS INTEGER) AS rank,
       staff_id, staff_name, role, orders_handled, revenue, gp_per_hour
FROM staff_performance QUALIFY rank <= 20"""
STAFF_ATTENDANCE_SUMMARY_SQL = STAFF_TABLES_SQL + """,
named AS (SELECT p.*, r.staff_name FROM priced p JOIN staff_roster r ON r.staff_id = p.staff_id),
roles AS (SELECT site_id, staff_name, role FROM staff_roster WHERE role IS NOT NULL GROUP BY site_id, staff_name, role
          QUALIFY row_number() OVER (PARTITION BY site_id, staff_name ORDER BY count(*) DESC, role) = 1),
days AS (SELECT site_id, count(DISTINCT CAST(order_ts AS DATE)) AS d FROM valid_lines GROUP BY site_id),
sums AS (SELECT site_id, staff_name, count(*) AS orders_handled, CAST(sum(qty) AS BIGINT) AS units_sold,
                sum(coalesce(line_revenue, 0.0)) AS revenue, sum(coalesce(line_cost, 0.0)) AS cost
         FROM named GROUP BY ALL)
SELECT s.site_id, s.staff_name, s.orders_handled, s.units_sold, s.revenue, s.revenue - s.cost AS gp,
       coalesce(r.role, 'Server') AS role, 'average' AS performance_level,
       s.revenue / (greatest(coalesce(d.d, 0), 1) * 0.6 * 8) AS revenue_per_hour,
       (s.revenue - s.cost) / (greatest(coalesce(d.d, 0), 1) * 0.6 * 8) AS gp_per_hour
FROM sums s LEFT JOIN roles r USING (site_id, staff_name) LEFT JOIN days d USING (site_id)"""
