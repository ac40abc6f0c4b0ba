"""Chain-level views across all sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulytics.functions.numbers import div0
from menulytics.operators.diagnostics import DIAGNOSTIC_CTES
from menulytics.operators.performance import ITEM_TABLES_SQL
from menulytics.operators.quality import QUALITY_TABLES_SQL
from menulytics.operators.stats import global_position


def chain_site_league(sites: DataFrame, topline: DataFrame, reliability: DataFrame, health: DataFrame) -> DataFrame:
    """Every analysed site ranked by margin after waste, then revenue, with
    its share of chain revenue, data reliability and health level."""
    chain_revenue = topline.select(F.sum("total_revenue")).scalar()
    df = (topline.join(sites.select("site_id", "site_name", "concept"), "site_id", "left")
          .join(reliability.select("site_id", F.col("level").alias("reliability_level")), "site_id", "left")
          .join(health.select("site_id", F.col("level").alias("health_level")), "site_id", "left")
          .withColumn("_chain", chain_revenue))
    ranked = global_position(df, [F.desc("avg_gp_pct_after_waste"), F.desc("total_revenue"), F.asc("site_id")])
    return ranked.select("site_id", "rank", "site_name", "concept", "total_revenue", "total_gp_after_waste",
                         "avg_gp_pct_after_waste", div0(F.col("total_revenue"), F.col("_chain")).alias("revenue_share"),
                         "reliability_level", "health_level")


def chain_category_summary(categories: DataFrame) -> DataFrame:
    """Category performance across the whole chain."""
    per_cat = categories.groupBy("category").agg(
        F.countDistinct("site_id").alias("sites"), F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_gp").alias("total_gp"), F.sum("total_gp_after_waste").alias("total_gp_after_waste"),
        F.sum("total_waste").alias("total_waste"), F.sum("units_sold").alias("units_sold"))
    df = per_cat.withColumn("_chain", categories.select(F.sum("total_revenue")).scalar())
    return df.select("category", "sites", "total_revenue", "total_gp", "total_gp_after_waste", "total_waste",
                     "units_sold", div0(F.col("total_gp"), F.col("total_revenue")).alias("gp_pct"),
                     div0(F.col("total_gp_after_waste"), F.col("total_revenue")).alias("gp_pct_after_waste"),
                     div0(F.col("total_revenue"), F.col("_chain")).alias("revenue_share"))


# ---------------------------------------------------------------- reference SQL

CHAIN_CATEGORY_SUMMARY_SQL = ITEM_TABLES_SQL + """
SELECT category, count(DISTINCT site_id) AS sites, sum(total_revenue) AS total_revenue, sum(total_gp) AS total_gp,
       sum(total_gp_after_waste) AS total_gp_after_waste, sum(total_waste) AS total_waste,
       CAST(sum(units_sold) AS BIGINT) AS units_sold,
       CASE WHEN sum(total_revenue) > 0 THEN sum(total_gp) / sum(total_revenue) ELSE 0.0 END AS gp_pct,
       CASE WHEN sum(total_revenue) > 0 THEN sum(total_gp_after_waste) / sum(total_revenue) ELSE 0.0 END AS gp_pct_after_waste,
       CASE WHEN (SELECT sum(total_revenue) FROM category_summary) > 0
            THEN sum(total_revenue) / (SELECT sum(total_revenue) FROM category_summary) ELSE 0.0 END AS revenue_share
FROM category_summary GROUP BY category"""

CHAIN_SITE_LEAGUE_SQL = QUALITY_TABLES_SQL + DIAGNOSTIC_CTES + """
SELECT t.site_id,
       CAST(row_number() OVER (ORDER BY t.avg_gp_pct_after_waste DESC, t.total_revenue DESC, t.site_id) AS INTEGER) AS rank,
       s.site_name, s.concept, t.total_revenue, t.total_gp_after_waste, t.avg_gp_pct_after_waste,
       CASE WHEN sum(t.total_revenue) OVER () > 0 THEN t.total_revenue / sum(t.total_revenue) OVER () ELSE 0.0 END
         AS revenue_share,
       CASE WHEN r.score >= 80 THEN 'high' WHEN r.score >= 60 THEN 'medium' ELSE 'low' END AS reliability_level,
       h.level AS health_level
FROM topline t LEFT JOIN sites s USING (site_id) LEFT JOIN reliability r USING (site_id) LEFT JOIN health h USING (site_id)"""
