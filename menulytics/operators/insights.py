"""Quantified item insights: seven rules that flag risks and opportunities
per item with an impact estimate, scored into insights with an id, label,
impact range, strength, urgency, confidence and tags, and the per-site
summaries built on them.  All rules are evaluated in one projection and
exploded, so the item table is read once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulytics.config import DEFAULT_CONFIG, AnalysisConfig
from menulytics.operators.quality import QUALITY_TABLES_SQL
from menulytics.operators.stats import top_n, with_site_stats

# Issue types: (name, type, strength, urgency).
ISSUES = (
    ("negative_gp_after_waste", "risk", 95, "high"),
    ("high_waste_ratio", "risk", 85, "high"),
    ("overpriced_low_volume", "risk", 70, "medium"),
    ("underperformer", "risk", 60, "low"),
    ("underpriced_high_performer", "opportunity", 80, "medium"),
    ("avoidable_waste", "opportunity", 75, "medium"),
    ("high_volume_strong_margin", "opportunity", 70, "low"),
)
ISSUE_TYPE = {name: kind for name, kind, _, _ in ISSUES}
ISSUE_STRENGTH = {name: strength for name, _, strength, _ in ISSUES}
ISSUE_URGENCY = {name: urgency for name, _, _, urgency in ISSUES}
RANGE_ISSUES = ("underpriced_high_performer", "high_volume_strong_margin")


def insight_inputs(classified: DataFrame, categories: DataFrame, topline: DataFrame) -> DataFrame:
    """Classified items with the site's median units (``med``), the site's
    margin after waste (``overall``) and the category's (``cat``)."""
    df = with_site_stats(classified, ["site_id"], med=F.median(F.col("units_sold").cast("double")))
    df = df.join(topline.select("site_id", F.col("avg_gp_pct_after_waste").alias("overall")), "site_id", "left")
    cats = categories.select("site_id", "category", F.col("gp_pct_after_waste").alias("_cat"))
    return (df.join(cats, ["site_id", "category"], "left")
            .withColumn("cat", F.coalesce("_cat", "overall")).drop("_cat"))


def item_issue_detection(inputs: DataFrame) -> DataFrame:
    """One row per firing (item, issue) with its raw impact estimate."""
    units, rev, gp = F.col("units_sold"), F.col("revenue"), F.col("gross_profit")
    gaw, paw, waste = F.col("gp_after_waste"), F.col("gp_pct_after_waste"), F.col("waste_cost")
    med, overall, cat, klass = F.col("med"), F.col("overall"), F.col("cat"), F.col("menu_engineering_class")
    wr = F.try_divide(waste, gp)
    negative = gaw < 0
    underpriced = klass.isin("Star", "Plowhorse") & (paw >= cat + 0.03) & (paw >= overall + 0.03)
    rules = {
        "negative_gp_after_waste": (negative, F.abs(gaw)),
        "high_waste_ratio": (~negative & (gp > 0) & (waste > 0) & (wr > 0.20), 0.5 * waste),
        "overpriced_low_volume": (klass.isin("Puzzle", "Dog") & (units < med) & (paw <= cat + 0.01), 0.02 * rev),
        "underperformer": ((units < 0.3 * med) & (paw < cat - 0.05) & (rev > 0),
                           F.when(gaw < 0, F.abs(gaw)).otherwise(0.01 * rev)),
        "underpriced_high_performer": (underpriced, 0.03 * rev),
        "avoidable_waste": ((gaw > 0) & (waste > 0) & (gp > 0) & (wr > 0.10) & (wr <= 0.30), 0.4 * waste),
        "high_volume_strong_margin": ((units >= 1.5 * med) & (paw >= overall + 0.05) & ~underpriced, 0.02 * rev),
    }
    structs = [F.when(F.coalesce(cond, F.lit(False)),
                      F.struct(F.lit(name).alias("issue"), F.lit(ISSUE_TYPE[name]).alias("type"),
                               impact.cast("double").alias("impact_estimate")))
               for name, (cond, impact) in rules.items()]
    return inputs.select("site_id", "item_id", "item_name", F.inline(F.array_compact(F.array(*structs))))


def opportunity_range(perf: DataFrame, topline: DataFrame, target: float | None = None,
                      cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Low and high profit uplift of bringing each item to a target margin
    after waste (by default the site's margin plus the configured uplift)."""
    df = perf.join(topline.select("site_id", "avg_gp_pct_after_waste"), "site_id", "left")
    tgt = F.lit(target) if target is not None else F.col("avg_gp_pct_after_waste") + F.lit(cfg.insight_target_uplift)
    u = F.greatest(F.col("units_sold"), F.lit(1)).cast("double")
    uplift = (F.col("target") * F.col("sell_price") - F.col("gp_after_waste") / u) * u
    conf = cfg.insight_confidence
    return (df.withColumn("target", tgt).withColumn("uplift", uplift).select(
        "site_id", "item_id", "item_name", "target", "uplift",
        F.when(F.col("uplift") > 0, F.col("uplift") * F.lit(0.5 * conf)).otherwise(F.lit(0.0)).alias("impact_low"),
        F.when(F.col("uplift") > 0, F.col("uplift") * F.lit(1.5 * conf)).otherwise(F.lit(0.0)).alias("impact_high")))


def _lookup(mapping: dict, key):
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair]), key)


def item_insights(issues: DataFrame, classified: DataFrame, ranges: DataFrame, reliability: DataFrame) -> DataFrame:
    """Detected issues scored into insights."""
    items = classified.select("site_id", "item_name", "category", "menu_engineering_class", "gross_profit")
    df = (issues.join(items, ["site_id", "item_name"], "left")
          .join(ranges.select("site_id", "item_name", F.col("impact_low").alias("_rl"), F.col("impact_high").alias("_rh")),
                ["site_id", "item_name"], "left")
          .join(reliability.select("site_id", F.col("score").alias("confidence")), "site_id", "left"))
    slug = F.regexp_replace(F.replace(F.lower("item_name"), F.lit(" "), F.lit("_")), r"[()]", "")
    issue, impact = F.col("issue"), F.col("impact_estimate")
    in_range = issue.isin(*RANGE_ISSUES)
    low = F.when(impact > 0, 0.5 * impact).when(in_range, F.col("_rl")).otherwise(F.lit(0.0))
    high = F.when(impact > 0, 1.5 * impact).when(in_range, F.col("_rh")).otherwise(F.lit(0.0))
    label = F.concat(F.col("item_name"), F.lit(" – "), F.initcap(F.replace(issue, F.lit("_"), F.lit(" "))))
    tags = F.array(issue, F.lower("category"), F.lower("menu_engineering_class"))
    return df.select(
        "site_id", "item_id", "item_name", "issue", F.concat(issue, F.lit("_"), F.substring(slug, 1, 30)).alias("id"), "type",
        label.alias("label"), low.alias("impact_low"), high.alias("impact_high"),
        _lookup(ISSUE_STRENGTH, issue).cast("int").alias("strength"), _lookup(ISSUE_URGENCY, issue).alias("urgency"),
        F.col("confidence").cast("double").alias("confidence"), tags.alias("tags"), "gross_profit")


def top_insights(insights: DataFrame, n: int = 10) -> DataFrame:
    """Per site and type: opportunities by high impact, risks by strength;
    ties by the item's gross profit, then item id and issue."""
    key = F.when(F.col("type") == "opportunity", F.col("impact_high")).otherwise(F.col("strength").cast("double"))
    ranked = top_n(insights.withColumn("_key", key), ["site_id", "type"],
                   [F.desc("_key"), F.desc("gross_profit"), F.asc("item_id"), F.asc("issue")], n)
    return ranked.select("site_id", "type", "rank", "item_id", "issue", "label", "impact_low", "impact_high",
                         "strength", "id")


def insight_summary(lines_sites: DataFrame, insights: DataFrame, topline: DataFrame, reliability: DataFrame,
                    perf: DataFrame) -> DataFrame:
    """Per 'lines' site: risk and opportunity counts, the summed opportunity
    range and the context figures reported with them."""
    is_opp = F.col("type") == "opportunity"
    counts = insights.groupBy("site_id").agg(
        F.count_if(F.col("type") == "risk").alias("risk_count"), F.count_if(is_opp).alias("opportunity_count"),
        F.sum(F.when(is_opp, F.col("impact_low"))).alias("uplift_low"),
        F.sum(F.when(is_opp, F.col("impact_high"))).alias("uplift_high"))
    analysed = perf.select("site_id").distinct().withColumn("_analysed", F.lit(True))
    df = (lines_sites.join(counts, "site_id", "left").join(topline, "site_id", "left")
          .join(reliability.select("site_id", "score", "level"), "site_id", "left")
          .join(analysed, "site_id", "left")
          .fillna(0, ["risk_count", "opportunity_count"]).fillna(0.0, ["uplift_low", "uplift_high"]))
    analysed_col = F.coalesce("_analysed", F.lit(False))
    return df.select(
        "site_id", "risk_count", "opportunity_count", "uplift_low", "uplift_high",
        ((F.col("uplift_low") + F.col("uplift_high")) / 2).alias("uplift_mid"),
        F.coalesce("avg_gp_pct_after_waste", F.lit(0.0)).alias("overall_gp_pct_after_waste"),
        F.coalesce("days_of_data", F.lit(0)).cast("long").alias("days_of_data"),
        F.coalesce("total_units_sold", F.lit(0)).cast("long").alias("total_units_sold"),
        F.when(analysed_col, F.col("score")).otherwise(F.lit(0.0)).alias("reliability_score"),
        F.when(analysed_col, F.col("level")).otherwise(F.lit("low")).alias("reliability_level"))


# Tags that mark an insight as waste-related.
WASTE_TAGS = ("waste", "high_waste_ratio", "avoidable_waste")


def waste_strategy(insights: DataFrame, n: int = 5) -> DataFrame:
    """Per site with insights: the waste-related ones, the first five of each
    type in report order and the saving the opportunities promise."""
    waste = insights.where(F.arrays_overlap("tags", F.array(*[F.lit(t) for t in WASTE_TAGS])))
    key = F.when(F.col("type") == "opportunity", F.col("impact_high")).otherwise(F.col("strength").cast("double"))
    firsts = top_n(waste.withColumn("_key", key), ["site_id", "type"],
                   [F.desc("_key"), F.desc("gross_profit"), F.asc("item_id"), F.asc("issue")], n, "_pos")

    def ids(kind: str):
        picked = F.filter(F.array_sort(F.collect_list(F.struct("_pos", "id", "type"))), lambda s: s["type"] == kind)
        return F.transform(picked, lambda s: s["id"])

    tops = firsts.groupBy("site_id").agg(ids("risk").alias("top_risk_ids"), ids("opportunity").alias("top_opportunity_ids"))
    counts = waste.groupBy("site_id").agg(
        F.count_if(F.col("type") == "risk").alias("risk_count"),
        F.count_if(F.col("type") == "opportunity").alias("opportunity_count"),
        F.sum(F.when(F.col("type") == "opportunity", F.col("impact_high"))).alias("estimated_saving"))
    sites = insights.select("site_id").distinct()
    empty = F.array().cast("array<string>")
    df = sites.join(counts, "site_id", "left").join(tops, "site_id", "left")
    return df.select("site_id", F.coalesce("risk_count", F.lit(0)).cast("long").alias("risk_count"),
                     F.coalesce("opportunity_count", F.lit(0)).cast("long").alias("opportunity_count"),
                     F.coalesce("top_risk_ids", empty).alias("top_risk_ids"),
                     F.coalesce("top_opportunity_ids", empty).alias("top_opportunity_ids"),
                     F.coalesce("estimated_saving", F.lit(0.0)).alias("estimated_saving"))


def profit_projection(topline: DataFrame, summary: DataFrame) -> DataFrame:
    """Per site: profit after waste now and under conservative, target and
    optimistic capture of the identified opportunities."""
    df = topline.select("site_id", "total_gp_after_waste").join(
        summary.select("site_id", "uplift_low", "uplift_mid", "uplift_high"), "site_id", "left").fillna(
        0.0, ["uplift_low", "uplift_mid", "uplift_high"])
    return df.selectExpr(
        "site_id",
        "stack(4, 'baseline', total_gp_after_waste, 'conservative', total_gp_after_waste + uplift_low, "
        "'target', total_gp_after_waste + uplift_mid, 'optimistic', total_gp_after_waste + uplift_high) "
        "as (projection, gp_after_waste)")


# ---------------------------------------------------------------- reference SQL

INSIGHT_TABLES_SQL = QUALITY_TABLES_SQL + """,
inputs AS (
  SELECT t.*, q.med_units AS med, tl.avg_gp_pct_after_waste AS overall,
         coalesce(cs.gp_pct_after_waste, tl.avg_gp_pct_after_waste) AS cat,
         CASE WHEN t.gross_profit <> 0 THEN t.waste_cost / t.gross_profit END AS wr
  FROM tagged t JOIN site_quantiles q USING (site_id) LEFT JOIN topline tl USING (site_id)
  LEFT JOIN category_summary cs USING (site_id, category)),
flags AS (
  SELECT *, gp_after_waste < 0 AS neg,
         menu_engineering_class IN ('Star', 'Plowhorse') AND gp_pct_after_waste >= cat + 0.03
           AND gp_pct_after_waste >= overall + 0.03 AS underpriced
  FROM inputs),
issues AS (
  SELECT site_id, item_id, item_name, 'negative_gp_after_waste' AS issue, 'risk' AS type, abs(gp_after_waste) AS impact_estimate
  FROM flags WHERE neg
  UNION ALL SELECT site_id, item_id, item_name, 'high_waste_ratio', 'risk', 0.5 * waste_cost FROM flags
    WHERE NOT neg AND gross_profit > 0 AND waste_cost > 0 AND wr > 0.20
  UNION ALL SELECT site_id, item_id, item_name, 'overpriced_low_volume', 'risk', 0.02 * revenue FROM flags
    WHERE menu_engineering_class IN ('Puzzle', 'Dog') AND units_sold < med AND gp_pct_after_waste <= cat + 0.01
  UNION ALL SELECT site_id, item_id, item_name, 'underperformer', 'risk',
                   CASE WHEN gp_after_waste < 0 THEN abs(gp_after_waste) ELSE 0.01 * revenue END FROM flags
    WHERE units_sold < 0.3 * med AND gp_pct_after_waste < cat - 0.05 AND revenue > 0
  UNION ALL SELECT site_id, item_id, item_name, 'underpriced_high_performer', 'opportunity', 0.03 * revenue FROM flags WHERE underpriced
  UNION ALL SELECT site_id, item_id, item_name, 'avoidable_waste', 'opportunity', 0.4 * waste_cost FROM flags
    WHERE gp_after_waste > 0 AND waste_cost > 0 AND gross_profit > 0 AND wr > 0.10 AND wr <= 0.30
  UNION ALL SELECT site_id, item_id, item_name, 'high_volume_strong_margin', 'opportunity', 0.02 * revenue FROM flags
    WHERE units_sold >= 1.5 * med AND gp_pct_after_waste >= overall + 0.05 AND NOT underpriced),
ranges AS (
  SELECT p.site_id, p.item_id, p.item_name, t.avg_gp_pct_after_waste + 0.05 AS target,
         ((t.avg_gp_pct_after_waste + 0.05) * p.sell_price - p.gp_after_waste / greatest(p.units_sold, 1))
           * greatest(p.units_sold, 1) AS uplift
  FROM perf p LEFT JOIN topline t USING (site_id)),
insights AS (
  SELECT i.site_id, i.item_id, i.item_name, i.issue,
         i.issue || '_' || substr(replace(replace(replace(lower(t.item_name), ' ', '_'), '(', ''), ')', ''), 1, 30) AS id,
         i.type, t.item_name || ' – ' || array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(i.issue, '_')], ' ')
           AS label,
         CASE WHEN i.impact_estimate > 0 THEN 0.5 * i.impact_estimate
              WHEN i.issue IN ('underpriced_high_performer', 'high_volume_strong_margin')
                THEN CASE WHEN r.uplift > 0 THEN r.uplift * 0.3 ELSE 0.0 END ELSE 0.0 END AS impact_low,
         CASE WHEN i.impact_estimate > 0 THEN 1.5 * i.impact_estimate
              WHEN i.issue IN ('underpriced_high_performer', 'high_volume_strong_margin')
                THEN CASE WHEN r.uplift > 0 THEN r.uplift * 0.9 ELSE 0.0 END ELSE 0.0 END AS impact_high,
         CAST(CASE i.issue WHEN 'negative_gp_after_waste' THEN 95 WHEN 'high_waste_ratio' THEN 85
              WHEN 'underpriced_high_performer' THEN 80 WHEN 'avoidable_waste' THEN 75 WHEN 'high_volume_strong_margin' THEN 70
              WHEN 'overpriced_low_volume' THEN 70 ELSE 60 END AS INTEGER) AS strength,
         CASE WHEN i.issue IN ('negative_gp_after_waste', 'high_waste_ratio') THEN 'high'
              WHEN i.issue IN ('underpriced_high_performer', 'avoidable_waste', 'overpriced_low_volume') THEN 'medium'
              ELSE 'low' END AS urgency,
         rel.score AS confidence, [i.issue, lower(t.category), lower(t.menu_engineering_class)] AS tags, t.gross_profit
  FROM issues i JOIN tagged t USING (site_id, item_name) LEFT JOIN ranges r USING (site_id, item_name)
  LEFT JOIN reliability rel USING (site_id)),
summary AS (
  SELECT s.site_id, coalesce(c.risk_count, 0) AS risk_count, coalesce(c.opportunity_count, 0) AS opportunity_count,
         coalesce(c.uplift_low, 0.0) AS uplift_low, coalesce(c.uplift_high, 0.0) AS uplift_high,
         (coalesce(c.uplift_low, 0.0) + coalesce(c.uplift_high, 0.0)) / 2 AS uplift_mid,
         coalesce(t.avg_gp_pct_after_waste, 0.0) AS overall_gp_pct_after_waste,
         CAST(coalesce(t.days_of_data, 0) AS BIGINT) AS days_of_data,
         CAST(coalesce(t.total_units_sold, 0) AS BIGINT) AS total_units_sold,
         CASE WHEN t.site_id IS NOT NULL THEN r.score ELSE 0.0 END AS reliability_score,
         CASE WHEN t.site_id IS NOT NULL THEN CASE WHEN r.score >= 80 THEN 'high' WHEN r.score >= 60 THEN 'medium'
              ELSE 'low' END ELSE 'low' END AS reliability_level
  FROM lines_sites s
  LEFT JOIN (SELECT site_id, count(*) FILTER (WHERE type = 'risk') AS risk_count,
                    count(*) FILTER (WHERE type = 'opportunity') AS opportunity_count,
                    sum(impact_low) FILTER (WHERE type = 'opportunity') AS uplift_low,
                    sum(impact_high) FILTER (WHERE type = 'opportunity') AS uplift_high
             FROM insights GROUP BY site_id) c USING (site_id)
  LEFT JOIN topline t USING (site_id) LEFT JOIN reliability r USING (site_id))
"""
ITEM_ISSUE_DETECTION_SQL = INSIGHT_TABLES_SQL + "SELECT * EXCLUDE (item_name) FROM issues"
OPPORTUNITY_RANGE_SQL = INSIGHT_TABLES_SQL + """
SELECT site_id, item_id, target, uplift, CASE WHEN uplift > 0 THEN uplift * 0.3 ELSE 0.0 END AS impact_low,
       CASE WHEN uplift > 0 THEN uplift * 0.9 ELSE 0.0 END AS impact_high
FROM ranges"""
ITEM_INSIGHTS_SQL = INSIGHT_TABLES_SQL + """
SELECT site_id, item_id, issue, id, type, label, impact_low, impact_high, strength, urgency, confidence, tags FROM insights"""
INSIGHT_SUMMARY_SQL = INSIGHT_TABLES_SQL + "SELECT * FROM summary"
PROFIT_PROJECTION_SQL = INSIGHT_TABLES_SQL + """
SELECT t.site_id, p.projection,
       t.total_gp_after_waste + CASE p.projection WHEN 'baseline' THEN 0.0 WHEN 'conservative' THEN coalesce(s.uplift_low, 0.0)
         WHEN 'target' THEN coalesce(s.uplift_mid, 0.0) ELSE coalesce(s.uplift_high, 0.0) END AS gp_after_waste
FROM topline t LEFT JOIN summary s USING (site_id)
CROSS JOIN (VALUES ('baseline'), ('conservative'), ('target'), ('optimistic')) p(projection)"""
TOP_INSIGHTS_SQL = INSIGHT_TABLES_SQL + """
SELECT site_id, type,
       CAST(row_number() OVER (PARTITION BY site_id, type ORDER BY
         CASE WHEN type = 'opportunity' THEN impact_high ELSE strength END DESC, gross_profit DESC, item_id, issue)
         AS INTEGER) AS rank,
       item_id, issue, label, impact_low, impact_high, strength
FROM insights QUALIFY rank <= 10"""
WASTE_STRATEGY_SQL = INSIGHT_TABLES_SQL + """,
waste_insights AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, type ORDER BY
              CASE WHEN type = 'opportunity' THEN impact_high ELSE strength END DESC, gross_profit DESC, item_id, issue) AS pos
  FROM insights WHERE list_has_any(tags, ['waste', 'high_waste_ratio', 'avoidable_waste']))
SELECT s.site_id, coalesce(w.risk_count, 0) AS risk_count, coalesce(w.opportunity_count, 0) AS opportunity_count,
       coalesce(w.top_risk_ids, []) AS top_risk_ids, coalesce(w.top_opportunity_ids, []) AS top_opportunity_ids,
       coalesce(w.estimated_saving, 0.0) AS estimated_saving
FROM (SELECT DISTINCT site_id FROM insights) s
LEFT JOIN (SELECT site_id, count(*) FILTER (WHERE type = 'risk') AS risk_count,
                  count(*) FILTER (WHERE type = 'opportunity') AS opportunity_count,
                  list(id ORDER BY pos) FILTER (WHERE type = 'risk' AND pos <= 5) AS top_risk_ids,
                  list(id ORDER BY pos) FILTER (WHERE type = 'opportunity' AND pos <= 5) AS top_opportunity_ids,
                  sum(impact_high) FILTER (WHERE type = 'opportunity') AS estimated_saving
           FROM waste_insights GROUP BY site_id) w USING (site_id)"""
