"""Diagnostics of the raw exports, before any cleaning.

Each source is profiled with one aggregation per site; checks are then
evaluated in order from the profile, each carrying a severity and a
penalty, and a site's score is 100 minus its penalties, floored at 0.
Names are compared exactly as exported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menulytics.config import DEFAULT_CONFIG, AnalysisConfig
from menulytics.functions.dates import ORDER_LINE_LAYOUTS, parse_timestamp
from menulytics.functions.numbers import div0, plain_decimal
from menulytics.functions.text import is_blank
from menulytics.operators.cleaning import CLEAN_TABLES_SQL, sql_plain_decimal, sql_strip, sql_timestamp

SEVERITIES = ("critical", "error", "warning", "info")


def _scored(profile: DataFrame, checks: list[tuple[Column, str, Column, Column]]) -> DataFrame:
    """Score and the ordered names and severities of the checks that fire.

    Each check is (condition, name, severity, penalty)."""
    fired = [F.when(F.coalesce(cond, F.lit(False)),
                    F.struct(F.lit(name).alias("check"), sev.alias("severity"), pen.cast("double").alias("penalty")))
             for cond, name, sev, pen in checks]
    df = profile.withColumn("_fired", F.array_compact(F.array(*fired)))
    total = F.aggregate("_fired", F.lit(0.0), lambda acc, x: acc + x["penalty"])
    return df.select("site_id", F.greatest(F.lit(0.0), F.lit(100.0) - total).alias("score"),
                     F.transform("_fired", lambda x: x["check"]).alias("checks"),
                     F.transform("_fired", lambda x: x["severity"]).alias("severities"))


def diagnose_menu(lines_sites: DataFrame, latest: DataFrame) -> DataFrame:
    """Score each 'lines' site's raw latest menu export."""
    price, cost = plain_decimal("sell_price"), plain_decimal("cost_per_unit")
    names = latest.groupBy("site_id", "item_name").agg(F.count(F.lit(1)).alias("_n"))
    dups = names.groupBy("site_id").agg(F.max("_n").alias("_max_copies"))
    prof = latest.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_blank("category")).alias("blank_category"),
        F.count_if((cost > price) & (price > 0)).alias("cost_above_price"),
        F.count_if(price <= 0).alias("price_not_positive"),
        F.countDistinct("sell_price").alias("distinct_prices"),
        F.max(price).alias("top_price"), F.min(F.when(price > 0, price)).alias("least_positive_price"),
        F.countDistinct("category").alias("distinct_categories"))
    df = lines_sites.join(prof, "site_id", "left").join(dups, "site_id", "left").fillna(0, ["rows"])
    has, rows = F.col("rows") > 0, F.col("rows")
    lit = F.lit
    return _scored(df, [
        (~has, "no_menu", lit("critical"), lit(50)),
        (has & (F.col("_max_copies") > 1), "duplicate_names", lit("critical"), lit(30)),
        (has & (F.col("blank_category") > 0), "blank_category", lit("error"), lit(20)),
        (has & (F.col("cost_above_price") > 0), "cost_above_price", lit("warning"), lit(10)),
        (has & (F.col("price_not_positive") > 0), "price_not_positive", lit("warning"), lit(5)),
        (has & (rows > 10) & (F.col("distinct_prices") < 0.3 * rows), "few_distinct_prices", lit("info"), lit(5)),
        (has & ((F.col("top_price") > 100) | (F.col("least_positive_price") < 1)), "price_range", lit("info"), lit(0)),
        (has & (F.col("distinct_categories") < 3) & (rows > 20), "few_categories", lit("info"), lit(0)),
    ])


def diagnose_sales(lines_sites: DataFrame, order_lines: DataFrame, latest: DataFrame) -> DataFrame:
    """Score each 'lines' site's raw order lines, repeats included.

    Lines are first counted per (site, raw name) so that the comparison with
    the menu's names runs on distinct names, not on every line."""
    ts = parse_timestamp("order_datetime", ORDER_LINE_LAYOUTS)
    qty = plain_decimal("qty")
    per_name = order_lines.groupBy("site_id", "item_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(ts.isNull()).alias("bad_dates"),
        F.count_if(qty < 0).alias("negative_qty"), F.count_if(qty == 0).alias("zero_qty"),
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
    menu_names = latest.select("site_id", "item_name").distinct().withColumn("_on_menu", F.lit(True))
    per_name = per_name.join(menu_names, ["site_id", "item_name"], "left")
    prof = per_name.groupBy("site_id").agg(
        F.sum("n").alias("rows"), F.sum("bad_dates").alias("bad_dates"),
        F.sum(F.when(F.col("_on_menu").isNull(), F.col("n")).otherwise(F.lit(0))).alias("unmatched"),
        F.sum("negative_qty").alias("negative_qty"), F.sum("zero_qty").alias("zero_qty"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.max(F.when(F.col("item_name").isNotNull(), F.col("n"))).alias("top_name_rows"))
    df = lines_sites.join(prof, "site_id", "left").fillna(0, ["rows"])
    rows, has = F.col("rows"), F.col("rows") > 0
    bad_pct = F.col("bad_dates") / rows * 100
    un_pct = F.col("unmatched") / rows * 100
    span = F.timestamp_diff("DAY", F.col("first_ts"), F.col("last_ts"))
    lit = F.lit
    return _scored(df, [
        (~has, "no_sales", lit("critical"), lit(50)),
        (has & (F.col("bad_dates") > 0), "bad_dates", F.when(bad_pct > 5, "critical").otherwise("warning"),
         F.least(lit(30.0), 2 * bad_pct)),
        (has & (F.col("unmatched") > 0), "unmatched_items",
         F.when(un_pct > 20, "error").when(un_pct > 5, "warning").otherwise("info"), F.least(lit(25.0), un_pct)),
        (has & (F.col("negative_qty") > 0), "negative_qty", lit("error"), lit(15)),
        (has & (F.col("zero_qty") > 0), "zero_qty", lit("warning"), lit(5)),
        (has & (rows < 100), "few_rows", lit("warning"), lit(10)),
        (has & (span < 7), "short_span", lit("info"), lit(5)),
        (has & (F.col("top_name_rows") > 0.5 * rows), "dominant_item", lit("info"), lit(0)),
    ])


def diagnose_waste(lines_sites: DataFrame, waste_logs: DataFrame, latest: DataFrame) -> DataFrame:
    """Score each 'lines' site's raw waste log; sites without waste rows give
    no row."""
    qty = plain_decimal("waste_qty")
    per_name = waste_logs.join(lines_sites, "site_id", "left_semi").groupBy("site_id", "item_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(qty < 0).alias("negative"), F.count_if(qty > 100).alias("large"))
    menu_names = latest.select("site_id", "item_name").distinct().withColumn("_on_menu", F.lit(True))
    per_name = per_name.join(menu_names, ["site_id", "item_name"], "left")
    prof = per_name.groupBy("site_id").agg(
        F.sum("n").alias("rows"), F.count_if(F.col("_on_menu").isNull()).alias("unmatched_names"),
        F.sum("negative").alias("negative"), F.sum("large").alias("large"))
    pct = F.col("unmatched_names") / F.col("rows") * 100
    lit = F.lit
    return _scored(prof, [
        (F.col("unmatched_names") > 0, "unmatched_names", F.when(pct > 10, "warning").otherwise("info"),
         F.least(lit(20.0), pct)),
        (F.col("negative") > 0, "negative_qty", lit("warning"), lit(15)),
        (F.col("large") > 0, "large_qty", lit("info"), lit(0)),
    ])


def diagnose_relationships(lines_sites: DataFrame, latest: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per 'lines' site: the share of its menu that no raw order line names."""
    rows = latest.groupBy("site_id").agg(F.count(F.lit(1)).alias("menu_rows"))
    sold = order_lines.select("site_id", "item_name").where(F.col("item_name").isNotNull()).distinct()
    unsold = (latest.select("site_id", "item_name").where(F.col("item_name").isNotNull()).distinct()
              .join(sold, ["site_id", "item_name"], "left_anti")
              .groupBy("site_id").agg(F.count(F.lit(1)).alias("unsold_names")))
    df = lines_sites.join(rows, "site_id", "left").join(unsold, "site_id", "left").fillna(0, ["menu_rows", "unsold_names"])
    share = div0(F.col("unsold_names"), F.col("menu_rows"))
    return df.select("site_id", "menu_rows", "unsold_names", share.alias("unsold_share"), (share > 0.30).alias("flagged"))


def overall_quality(lines_sites: DataFrame, menu_diag: DataFrame, sales_diag: DataFrame, waste_diag: DataFrame,
                    relationships: DataFrame) -> DataFrame:
    """Per 'lines' site: weighted score of the three diagnostics over the
    sources present, counts of findings by severity, safety and level."""
    def part(diag: DataFrame, name: str) -> DataFrame:
        return diag.select("site_id", F.col("score").alias(f"{name}_score"),
                           F.col("severities").alias(f"{name}_sev"))

    df = (lines_sites.join(part(menu_diag, "menu"), "site_id", "left").join(part(sales_diag, "sales"), "site_id", "left")
          .join(part(waste_diag, "waste"), "site_id", "left")
          .join(relationships.select("site_id", "flagged"), "site_id", "left"))
    weights = {"menu": 0.4, "sales": 0.5, "waste": 0.1}
    num = sum((F.coalesce(F.col(f"{k}_score") * w, F.lit(0.0)) for k, w in weights.items()), F.lit(0.0))
    den = sum((F.when(F.col(f"{k}_score").isNotNull(), F.lit(w)).otherwise(F.lit(0.0)) for k, w in weights.items()),
              F.lit(0.0))
    sev = F.concat(*[F.coalesce(F.col(f"{k}_sev"), F.array().cast("array<string>")) for k in weights])
    df = df.withColumn("_sev", sev)

    def count(level: str) -> Column:
        return F.size(F.filter("_sev", lambda s: s == level)).cast("long")

    info = count("info") + F.when(F.coalesce("flagged", F.lit(False)), 1).otherwise(0)
    score = F.when(den > 0, num / den).otherwise(F.lit(0.0))
    df = df.select("site_id", score.alias("overall_score"), count("critical").alias("critical_count"),
                   count("error").alias("error_count"), count("warning").alias("warning_count"),
                   info.cast("long").alias("info_count"))
    level = (F.when(F.col("overall_score") >= 90, "excellent").when(F.col("overall_score") >= 75, "good")
             .when(F.col("overall_score") >= 60, "acceptable").otherwise("poor"))
    safe = (F.col("critical_count") == 0) & (F.col("error_count") < 3)
    return df.select("site_id", "overall_score", "critical_count", "error_count", "warning_count", "info_count",
                     safe.alias("safe"), level.alias("level"))


def basic_checks(lines_sites: DataFrame, latest: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Quick structural checks of each 'lines' site's raw exports."""
    menu_rows = latest.groupBy("site_id").agg(F.count(F.lit(1)).alias("_menu"))
    sales_rows = order_lines.groupBy("site_id").agg(F.count(F.lit(1)).alias("_sales"))
    df = lines_sites.join(menu_rows, "site_id", "left").join(sales_rows, "site_id", "left").fillna(0, ["_menu", "_sales"])
    issues = F.array_compact(F.array(
        F.when(F.col("_menu") == 0, F.lit("menu_empty")), F.when(F.col("_sales") == 0, F.lit("sales_empty")),
        F.when((F.col("_sales") >= 1) & (F.col("_sales") <= 9), F.lit("few_sales"))))
    return df.select("site_id", issues.alias("issues"), (F.lit(100.0) - 10 * F.size(issues)).alias("fallback_score"))


def health_status(quality: DataFrame, menu_diag: DataFrame, sales_diag: DataFrame, waste_diag: DataFrame,
                  order_lines: DataFrame) -> DataFrame:
    """Per 'lines' site: score, five-step level, reliability of the verdict,
    finding counts and the leading critical or error findings."""
    rows = order_lines.groupBy("site_id").agg(F.count(F.lit(1)).alias("_rows"))

    def serious(diag: DataFrame, name: str) -> DataFrame:
        pairs = F.arrays_zip(F.col("checks").alias("c"), F.col("severities").alias("s"))
        picked = F.filter(pairs, lambda p: p["s"].isin("critical", "error"))
        return diag.select("site_id", F.transform(picked, lambda p: p["c"]).alias(f"_{name}"))

    df = (quality.join(rows, "site_id", "left").join(serious(menu_diag, "m"), "site_id", "left")
          .join(serious(sales_diag, "s"), "site_id", "left").join(serious(waste_diag, "w"), "site_id", "left")
          .fillna(0, ["_rows"]))
    empty = F.array().cast("array<string>")
    findings = F.slice(F.concat(*[F.coalesce(F.col(c), empty) for c in ("_m", "_s", "_w")]), 1, 5)
    score = F.col("overall_score")
    level = (F.when(score >= 90, "excellent").when(score >= 75, "good").when(score >= 60, "acceptable")
             .when(score >= 40, "poor").otherwise("critical"))
    reliability = (F.when((score >= 85) & (F.col("_rows") > 1000), "high")
                   .when((score >= 70) & (F.col("_rows") > 100), "medium").otherwise("low"))
    return df.select("site_id", score.alias("score"), level.alias("level"), reliability.alias("reliability"), "safe",
                     "critical_count", "error_count", "warning_count", "info_count", findings.alias("top_findings"))


def health_check_gate(menu_diag: DataFrame, sales_diag: DataFrame, waste_diag: DataFrame, status: DataFrame,
                      cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per 'lines' site: the diagnostic scores and whether the site may be
    analysed (safe and scoring at least the configured minimum)."""
    df = (status.join(menu_diag.select("site_id", F.col("score").alias("menu_score")), "site_id", "left")
          .join(sales_diag.select("site_id", F.col("score").alias("sales_score")), "site_id", "left")
          .join(waste_diag.select("site_id", F.col("score").alias("waste_score")), "site_id", "left"))
    passed = F.col("safe") & (F.col("score") >= cfg.min_health_score)
    return df.select("site_id", "menu_score", "sales_score", "waste_score", F.col("score").alias("overall_score"),
                     "safe", "level", "critical_count", "error_count", passed.alias("passed"))


# ---------------------------------------------------------------- reference SQL

def _sql_scored(fired: list[str]) -> str:
    """Score, checks and severities from a list of check structs."""
    lst = f"list_filter([{', '.join(fired)}], lambda x: x IS NOT NULL)"
    return (f"greatest(0.0, 100.0 - coalesce(list_sum([CAST(x.penalty AS DOUBLE) FOR x IN {lst}]), 0.0)) AS score, "
            f"[x.c FOR x IN {lst}] AS checks, [x.s FOR x IN {lst}] AS severities")


def _check(cond: str, name: str, severity: str, penalty: str) -> str:
    return f"CASE WHEN coalesce({cond}, false) THEN {{'c': '{name}', 's': {severity}, 'penalty': {penalty}}} END"


_PRICE = sql_plain_decimal("m.sell_price")
_COST = sql_plain_decimal("m.cost_per_unit")
_QTY = sql_plain_decimal("qty")
_WQTY = sql_plain_decimal("waste_qty")

DIAGNOSTIC_CTES = f""",
menu_profile_raw AS (
  SELECT s.site_id, count(m.site_id) AS rows,
         coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM latest_menu x WHERE x.site_id = s.site_id
                                       GROUP BY x.item_name)), 0) AS max_copies,
         count(*) FILTER (WHERE m.site_id IS NOT NULL AND (m.category IS NULL OR {sql_strip('m.category')} = ''))
           AS blank_category,
         count(*) FILTER (WHERE {_COST} > {_PRICE} AND {_PRICE} > 0) AS cost_above_price,
         count(*) FILTER (WHERE {_PRICE} <= 0) AS price_not_positive,
         count(DISTINCT m.sell_price) AS distinct_prices, max({_PRICE}) AS top_price,
         min({_PRICE}) FILTER (WHERE {_PRICE} > 0) AS least_positive_price,
         count(DISTINCT m.category) AS distinct_categories
  FROM lines_sites s LEFT JOIN latest_menu m USING (site_id) GROUP BY s.site_id),
diag_menu AS (
  SELECT site_id, {_sql_scored([
      _check("rows = 0", "no_menu", "'critical'", "50"),
      _check("rows > 0 AND max_copies > 1", "duplicate_names", "'critical'", "30"),
      _check("rows > 0 AND blank_category > 0", "blank_category", "'error'", "20"),
      _check("rows > 0 AND cost_above_price > 0", "cost_above_price", "'warning'", "10"),
      _check("rows > 0 AND price_not_positive > 0", "price_not_positive", "'warning'", "5"),
      _check("rows > 10 AND distinct_prices < 0.3 * rows", "few_distinct_prices", "'info'", "5"),
      _check("rows > 0 AND (top_price > 100 OR least_positive_price < 1)", "price_range", "'info'", "0"),
      _check("distinct_categories < 3 AND rows > 20", "few_categories", "'info'", "0")])}
  FROM menu_profile_raw),
sales_names AS (
  SELECT o.site_id, o.item_name, count(*) AS n,
         count(*) FILTER (WHERE {sql_timestamp('o.order_datetime')} IS NULL) AS bad_dates,
         count(*) FILTER (WHERE {_QTY} < 0) AS negative_qty, count(*) FILTER (WHERE {_QTY} = 0) AS zero_qty,
         min({sql_timestamp('o.order_datetime')}) AS first_ts, max({sql_timestamp('o.order_datetime')}) AS last_ts,
         EXISTS (SELECT 1 FROM latest_menu m WHERE m.site_id = o.site_id AND m.item_name = o.item_name) AS on_menu
  FROM order_lines o GROUP BY o.site_id, o.item_name),
sales_profile AS (
  SELECT s.site_id, coalesce(sum(n), 0) AS rows, sum(bad_dates) AS bad_dates,
         sum(CASE WHEN NOT on_menu THEN n ELSE 0 END) AS unmatched, sum(negative_qty) AS negative_qty,
         sum(zero_qty) AS zero_qty, min(first_ts) AS first_ts, max(last_ts) AS last_ts,
         max(n) FILTER (WHERE item_name IS NOT NULL) AS top_name_rows
  FROM lines_sites s LEFT JOIN sales_names USING (site_id) GROUP BY s.site_id),
diag_sales AS (
  SELECT site_id, {_sql_scored([
      _check("rows = 0", "no_sales", "'critical'", "50"),
      _check("rows > 0 AND bad_dates > 0", "bad_dates",
             "CASE WHEN bad_dates / rows * 100 > 5 THEN 'critical' ELSE 'warning' END", "least(30.0, 2 * bad_dates / rows * 100)"),
      _check("rows > 0 AND unmatched > 0", "unmatched_items",
             "CASE WHEN unmatched / rows * 100 > 20 THEN 'error' WHEN unmatched / rows * 100 > 5 THEN 'warning' ELSE 'info' END",
             "least(25.0, unmatched / rows * 100)"),
      _check("rows > 0 AND negative_qty > 0", "negative_qty", "'error'", "15"),
      _check("rows > 0 AND zero_qty > 0", "zero_qty", "'warning'", "5"),
      _check("rows > 0 AND rows < 100", "few_rows", "'warning'", "10"),
      _check("rows > 0 AND date_diff('day', first_ts, last_ts) - CASE WHEN last_ts::TIME < first_ts::TIME THEN 1 ELSE 0 END < 7",
             "short_span", "'info'", "5"),
      _check("rows > 0 AND top_name_rows > 0.5 * rows", "dominant_item", "'info'", "0")])}
  FROM sales_profile),
waste_names AS (
  SELECT w.site_id, w.item_name, count(*) AS n, count(*) FILTER (WHERE {_WQTY} < 0) AS negative,
         count(*) FILTER (WHERE {_WQTY} > 100) AS large,
         EXISTS (SELECT 1 FROM latest_menu m WHERE m.site_id = w.site_id AND m.item_name = w.item_name) AS on_menu
  FROM waste_logs w WHERE w.site_id IN (SELECT site_id FROM lines_sites) GROUP BY w.site_id, w.item_name),
waste_profile AS (
  SELECT site_id, sum(n) AS rows, count(*) FILTER (WHERE NOT on_menu) AS unmatched_names, sum(negative) AS negative,
         sum(large) AS large
  FROM waste_names GROUP BY site_id),
diag_waste AS (
  SELECT site_id, {_sql_scored([
      _check("unmatched_names > 0", "unmatched_names",
             "CASE WHEN unmatched_names / rows * 100 > 10 THEN 'warning' ELSE 'info' END",
             "least(20.0, unmatched_names / rows * 100)"),
      _check("negative > 0", "negative_qty", "'warning'", "15"),
      _check("large > 0", "large_qty", "'info'", "0")])}
  FROM waste_profile),
diag_relationships AS (
  SELECT s.site_id, coalesce(r.menu_rows, 0) AS menu_rows, coalesce(u.unsold_names, 0) AS unsold_names,
         CASE WHEN coalesce(r.menu_rows, 0) > 0 THEN coalesce(u.unsold_names, 0) / r.menu_rows ELSE 0.0 END AS unsold_share,
         CASE WHEN coalesce(r.menu_rows, 0) > 0 THEN coalesce(u.unsold_names, 0) / r.menu_rows ELSE 0.0 END > 0.3 AS flagged
  FROM lines_sites s
  LEFT JOIN (SELECT site_id, count(*) AS menu_rows FROM latest_menu GROUP BY site_id) r USING (site_id)
  LEFT JOIN (SELECT site_id, count(*) AS unsold_names FROM (SELECT DISTINCT site_id, item_name FROM latest_menu m
             WHERE item_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.site_id = m.site_id
                                                         AND o.item_name = m.item_name)) GROUP BY site_id) u USING (site_id)),
quality AS (
  SELECT s.site_id,
         CASE WHEN (CASE WHEN m.score IS NOT NULL THEN 0.4 ELSE 0 END + CASE WHEN sa.score IS NOT NULL THEN 0.5 ELSE 0 END
                    + CASE WHEN w.score IS NOT NULL THEN 0.1 ELSE 0 END) > 0
              THEN (coalesce(m.score * 0.4, 0.0) + coalesce(sa.score * 0.5, 0.0) + coalesce(w.score * 0.1, 0.0))
                   / (CASE WHEN m.score IS NOT NULL THEN 0.4 ELSE 0 END + CASE WHEN sa.score IS NOT NULL THEN 0.5 ELSE 0 END
                      + CASE WHEN w.score IS NOT NULL THEN 0.1 ELSE 0 END) ELSE 0.0 END AS overall_score,
         list_concat(coalesce(m.severities, []), coalesce(sa.severities, []), coalesce(w.severities, [])) AS sev,
         coalesce(r.flagged, false) AS flagged
  FROM lines_sites s LEFT JOIN diag_menu m USING (site_id) LEFT JOIN diag_sales sa USING (site_id)
  LEFT JOIN diag_waste w USING (site_id) LEFT JOIN diag_relationships r USING (site_id)),
overall AS (
  SELECT site_id, overall_score, CAST(len(list_filter(sev, lambda x: x = 'critical')) AS BIGINT) AS critical_count,
         CAST(len(list_filter(sev, lambda x: x = 'error')) AS BIGINT) AS error_count,
         CAST(len(list_filter(sev, lambda x: x = 'warning')) AS BIGINT) AS warning_count,
         CAST(len(list_filter(sev, lambda x: x = 'info')) + CASE WHEN flagged THEN 1 ELSE 0 END AS BIGINT) AS info_count
  FROM quality),
overall_quality AS (
  SELECT *, critical_count = 0 AND error_count < 3 AS safe,
         CASE WHEN overall_score >= 90 THEN 'excellent' WHEN overall_score >= 75 THEN 'good'
              WHEN overall_score >= 60 THEN 'acceptable' ELSE 'poor' END AS level
  FROM overall),
health AS (
  SELECT q.site_id, q.overall_score AS score,
         CASE WHEN q.overall_score >= 90 THEN 'excellent' WHEN q.overall_score >= 75 THEN 'good'
              WHEN q.overall_score >= 60 THEN 'acceptable' WHEN q.overall_score >= 40 THEN 'poor' ELSE 'critical' END AS level,
         CASE WHEN q.overall_score >= 85 AND coalesce(n.n, 0) > 1000 THEN 'high'
              WHEN q.overall_score >= 70 AND coalesce(n.n, 0) > 100 THEN 'medium' ELSE 'low' END AS reliability,
         q.safe, q.critical_count, q.error_count, q.warning_count, q.info_count,
         list_concat(
           coalesce([x[1] FOR x IN list_zip(m.checks, m.severities) IF x[2] IN ('critical', 'error')], []),
           coalesce([x[1] FOR x IN list_zip(sa.checks, sa.severities) IF x[2] IN ('critical', 'error')], []),
           coalesce([x[1] FOR x IN list_zip(w.checks, w.severities) IF x[2] IN ('critical', 'error')], []))[1:5]
           AS top_findings
  FROM overall_quality q LEFT JOIN (SELECT site_id, count(*) AS n FROM order_lines GROUP BY site_id) n USING (site_id)
  LEFT JOIN diag_menu m USING (site_id) LEFT JOIN diag_sales sa USING (site_id) LEFT JOIN diag_waste w USING (site_id))
"""
DIAGNOSTIC_TABLES_SQL = (CLEAN_TABLES_SQL + ",\nlines_sites AS (SELECT site_id FROM sites WHERE feed = 'lines')"
                         + DIAGNOSTIC_CTES)
DIAGNOSE_MENU_SQL = DIAGNOSTIC_TABLES_SQL + "SELECT * FROM diag_menu"
DIAGNOSE_SALES_SQL = DIAGNOSTIC_TABLES_SQL + "SELECT * FROM diag_sales"
DIAGNOSE_WASTE_SQL = DIAGNOSTIC_TABLES_SQL + "SELECT * FROM diag_waste"
DIAGNOSE_RELATIONSHIPS_SQL = DIAGNOSTIC_TABLES_SQL + "SELECT * FROM diag_relationships"
OVERALL_QUALITY_SQL = DIAGNOSTIC_TABLES_SQL + "SELECT * FROM overall_quality"
HEALTH_STATUS_SQL = DIAGNOSTIC_TABLES_SQL + "SELECT * FROM health"
HEALTH_CHECK_GATE_SQL = DIAGNOSTIC_TABLES_SQL + """
SELECT h.site_id, m.score AS menu_score, s.score AS sales_score, w.score AS waste_score, h.score AS overall_score, h.safe,
       h.level, h.critical_count, h.error_count, h.safe AND h.score >= 60 AS passed
FROM health h LEFT JOIN diag_menu m USING (site_id) LEFT JOIN diag_sales s USING (site_id)
LEFT JOIN diag_waste w USING (site_id)"""
BASIC_CHECKS_SQL = DIAGNOSTIC_TABLES_SQL + """
SELECT s.site_id, list_filter([CASE WHEN coalesce(m.n, 0) = 0 THEN 'menu_empty' END,
                               CASE WHEN coalesce(o.n, 0) = 0 THEN 'sales_empty' END,
                               CASE WHEN coalesce(o.n, 0) BETWEEN 1 AND 9 THEN 'few_sales' END], lambda x: x IS NOT NULL) AS issues,
       100.0 - 10 * len(list_filter([CASE WHEN coalesce(m.n, 0) = 0 THEN 1 END, CASE WHEN coalesce(o.n, 0) = 0 THEN 1 END,
                                     CASE WHEN coalesce(o.n, 0) BETWEEN 1 AND 9 THEN 1 END], lambda x: x IS NOT NULL))
         AS fallback_score
FROM lines_sites s LEFT JOIN (SELECT site_id, count(*) AS n FROM latest_menu GROUP BY site_id) m USING (site_id)
LEFT JOIN (SELECT site_id, count(*) AS n FROM order_lines GROUP BY site_id) o USING (site_id)"""
