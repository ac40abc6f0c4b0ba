"""Checks of the classifiers against analyst labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menulytics.operators.insights import INSIGHT_TABLES_SQL
from menulytics.operators.performance import ITEM_TABLES_SQL

# Labels checked against the engine's results, with their pass marks.
LABEL_MARKS = (("star", 0.70), ("dog", 0.50), ("high_waste", 0.60), ("opportunity", 0.60))


def _labels(item_labels: DataFrame) -> DataFrame:
    """One label row per (site_id, item_name), the label tags renamed."""
    return item_labels.dropDuplicates(["site_id", "item_name"]).withColumnRenamed("tags", "label_tags")


def _stack(df: DataFrame, rows: list[tuple[str, ...]], names: str) -> DataFrame:
    body = ", ".join(", ".join(r) for r in rows)
    return df.selectExpr("site_id", f"stack({len(rows)}, {body}) as ({names})")


def label_recall(item_labels: DataFrame, tagged: DataFrame, insights: DataFrame) -> DataFrame:
    """Per site and label: the share of labelled items the engine found."""
    opp = (insights.where(F.col("type") == "opportunity").select("site_id", "item_name").distinct()
           .withColumn("_opp", F.lit(True)))
    engine = (tagged.select("site_id", "item_name", "menu_engineering_class", "tags")
              .join(opp, ["site_id", "item_name"], "left"))
    df = _labels(item_labels).join(engine, ["site_id", "item_name"], "left")
    klass = F.col("menu_engineering_class")
    tags = F.coalesce(F.col("tags"), F.array().cast("array<string>"))
    flags = {
        "star": (F.col("expected_quadrant") == "Star", klass == "Star"),
        "dog": (F.col("expected_quadrant") == "Dog", klass == "Dog"),
        "high_waste": (F.array_contains("label_tags", "high_waste"),
                       F.array_contains(tags, "High Waste Risk") | F.array_contains(tags, "Top Waste Contributor")),
        "opportunity": (F.col("is_opportunity"), F.col("_opp")),
    }
    aggs = []
    for label, (expected, found) in flags.items():
        e = F.coalesce(expected, F.lit(False))
        aggs += [F.count_if(e).alias(f"{label}_e"), F.count_if(e & F.coalesce(found, F.lit(False))).alias(f"{label}_f")]
    counts = df.groupBy("site_id").agg(*aggs)
    long = _stack(counts, [(f"'{label}'", f"{label}_e", f"{label}_f", f"{mark}D") for label, mark in LABEL_MARKS],
                  "label, expected, found, mark")
    recall = F.when(F.col("expected") == 0, F.lit(1.0)).otherwise(F.col("found") / F.col("expected"))
    long = long.withColumn("recall", recall).withColumn("passed", F.col("recall") >= F.col("mark"))
    all_passed = F.min(F.col("passed").cast("int")).over(Window.partitionBy("site_id")) == 1
    return long.select("site_id", "label", "expected", "found", "recall", "passed", all_passed.alias("all_passed"))


def validation_scorecard(item_labels: DataFrame, quadrants: DataFrame, perf: DataFrame) -> DataFrame:
    """Per site: five pass-fail checks of the rank classifier against the
    labels and plausibility bounds, with a score and verdict."""
    q = quadrants.select("site_id", "item_name", "quadrant")
    w = perf.select("site_id", "item_name", "waste_qty")
    df = _labels(item_labels).join(q, ["site_id", "item_name"], "left").join(w, ["site_id", "item_name"], "left")

    def share(expected, found):
        e = F.coalesce(expected, F.lit(False))
        return F.try_divide(F.count_if(e & F.coalesce(found, F.lit(False))), F.count_if(e))

    labelled = df.groupBy("site_id").agg(
        share(F.col("expected_quadrant") == "Star", F.col("quadrant") == "Star").alias("star_recall"),
        share(F.col("expected_quadrant") == "Dog", F.col("quadrant") == "Dog").alias("dog_recall"),
        share(F.array_contains("label_tags", "high_waste"), F.col("waste_qty") > 10).alias("high_waste_recall"))
    margins = quadrants.groupBy("site_id").agg(F.avg("margin").alias("mean_margin"))
    waste = perf.groupBy("site_id").agg(F.sum("waste_cost").alias("_w"), F.sum("gross_profit").alias("_gp"))
    df = labelled.join(margins, "site_id", "left").join(waste, "site_id", "left").withColumn(
        "waste_share", F.when(F.col("_gp") > 0, F.col("_w") / F.col("_gp")))
    long = _stack(df, [("'star_recall'", "star_recall", "star_recall >= 0.5D"),
                       ("'dog_recall'", "dog_recall", "dog_recall >= 0.3D"),
                       ("'high_waste_recall'", "high_waste_recall", "high_waste_recall >= 0.5D"),
                       ("'mean_margin'", "mean_margin", "mean_margin >= 40D AND mean_margin <= 80D"),
                       ("'waste_share'", "waste_share", "true")],
                  "check, value, passed")
    by_site = Window.partitionBy("site_id")
    score = F.count_if(F.coalesce(F.col("passed"), F.lit(False))).over(by_site) / F.lit(5.0)
    verdict = F.when(F.col("score") >= 0.8, "working").when(F.col("score") >= 0.6, "needs_improvement") \
        .otherwise("needs_work")
    return (long.withColumn("score", score).withColumn("verdict", verdict)
            .select("site_id", "check", "value", "passed", "score", "verdict"))


def expected_metrics(item_labels: DataFrame) -> DataFrame:
    """Per site: what the labels expect, as counts and sorted name lists."""
    labels = _labels(item_labels)

    def names(tag: str):
        return F.array_sort(F.collect_list(F.when(F.array_contains("label_tags", tag), F.col("item_name"))))

    return labels.groupBy("site_id").agg(
        F.count_if(F.col("expected_quadrant") == "Star").alias("total_star_items"),
        F.count_if(F.coalesce("is_opportunity", F.lit(False))).alias("total_opportunity_items"),
        names("high_waste").alias("high_waste_items"), names("anchor").alias("anchor_items"),
        names("overpriced_low_volume").alias("overpriced_low_volume_items"))


# ---------------------------------------------------------------- reference SQL

_LABELS_SQL = "(SELECT * FROM item_labels QUALIFY row_number() OVER (PARTITION BY site_id, item_name) = 1)"

LABEL_RECALL_SQL = INSIGHT_TABLES_SQL + f""",
joined AS (
  SELECT l.site_id, l.expected_quadrant, l.tags AS label_tags, l.is_opportunity, t.menu_engineering_class,
         coalesce(t.tags, []) AS tags,
         EXISTS (SELECT 1 FROM insights i WHERE i.site_id = t.site_id AND i.item_name = t.item_name AND i.type = 'opportunity')
           AS has_opportunity
  FROM {_LABELS_SQL} l LEFT JOIN tagged t USING (site_id, item_name)),
counts AS (
  SELECT site_id, 'star' AS label, count(*) FILTER (WHERE expected_quadrant = 'Star') AS expected,
         count(*) FILTER (WHERE expected_quadrant = 'Star' AND menu_engineering_class = 'Star') AS found, 0.7 AS mark
  FROM joined GROUP BY site_id
  UNION ALL SELECT site_id, 'dog', count(*) FILTER (WHERE expected_quadrant = 'Dog'),
         count(*) FILTER (WHERE expected_quadrant = 'Dog' AND menu_engineering_class = 'Dog'), 0.5 FROM joined GROUP BY site_id
  UNION ALL SELECT site_id, 'high_waste', count(*) FILTER (WHERE list_contains(label_tags, 'high_waste')),
         count(*) FILTER (WHERE list_contains(label_tags, 'high_waste') AND (list_contains(tags, 'High Waste Risk')
                                                                          OR list_contains(tags, 'Top Waste Contributor'))),
         0.6 FROM joined GROUP BY site_id
  UNION ALL SELECT site_id, 'opportunity', count(*) FILTER (WHERE coalesce(is_opportunity, false)),
         count(*) FILTER (WHERE coalesce(is_opportunity, false) AND has_opportunity), 0.6 FROM joined GROUP BY site_id),
recall AS (
  SELECT site_id, label, expected, found, CASE WHEN expected = 0 THEN 1.0 ELSE found / expected END AS recall, mark
  FROM counts)
SELECT site_id, label, expected, found, recall, recall >= mark AS passed,
       bool_and(recall >= mark) OVER (PARTITION BY site_id) AS all_passed
FROM recall"""

EXPECTED_METRICS_SQL = f"""
SELECT site_id, count(*) FILTER (WHERE expected_quadrant = 'Star') AS total_star_items,
       count(*) FILTER (WHERE coalesce(is_opportunity, false)) AS total_opportunity_items,
       coalesce(list_sort(list(item_name) FILTER (WHERE list_contains(tags, 'high_waste'))), []) AS high_waste_items,
       coalesce(list_sort(list(item_name) FILTER (WHERE list_contains(tags, 'anchor'))), []) AS anchor_items,
       coalesce(list_sort(list(item_name) FILTER (WHERE list_contains(tags, 'overpriced_low_volume'))), [])
         AS overpriced_low_volume_items
FROM {_LABELS_SQL} GROUP BY site_id"""

VALIDATION_SCORECARD_SQL = ITEM_TABLES_SQL + f""",
sold AS (
  SELECT *, CASE WHEN sell_price <> 0 THEN round_even((units_sold * (sell_price - cost_per_unit)) / (units_sold * sell_price)
                                                       * 100.0 * 10, 0) / 10 END AS margin
  FROM perf WHERE units_sold > 0),
ranked AS (
  SELECT *, (rank() OVER (PARTITION BY site_id ORDER BY units_sold)
             + (count(*) OVER (PARTITION BY site_id, units_sold) - 1) / 2.0) / count(*) OVER (PARTITION BY site_id) AS vr,
         CASE WHEN margin IS NOT NULL THEN (rank() OVER (PARTITION BY site_id, margin IS NULL ORDER BY margin)
              + (count(*) OVER (PARTITION BY site_id, margin) - 1) / 2.0)
              / count(*) OVER (PARTITION BY site_id, margin IS NULL) END AS mr
  FROM sold),
quadrants AS (
  SELECT *, CASE WHEN vr >= 0.5 AND coalesce(mr >= 0.5, false) THEN 'Star' WHEN vr >= 0.5 THEN 'Plowhorse'
                 WHEN coalesce(mr >= 0.5, false) THEN 'Puzzle' ELSE 'Dog' END AS quadrant
  FROM ranked),
labelled AS (
  SELECT l.site_id,
         count(*) FILTER (WHERE l.expected_quadrant = 'Star' AND q.quadrant = 'Star')
           / nullif(count(*) FILTER (WHERE l.expected_quadrant = 'Star'), 0) AS star_recall,
         count(*) FILTER (WHERE l.expected_quadrant = 'Dog' AND q.quadrant = 'Dog')
           / nullif(count(*) FILTER (WHERE l.expected_quadrant = 'Dog'), 0) AS dog_recall,
         count(*) FILTER (WHERE list_contains(l.tags, 'high_waste') AND p.waste_qty > 10)
           / nullif(count(*) FILTER (WHERE list_contains(l.tags, 'high_waste')), 0) AS high_waste_recall
  FROM {_LABELS_SQL} l LEFT JOIN quadrants q USING (site_id, item_name) LEFT JOIN perf p USING (site_id, item_name)
  GROUP BY l.site_id),
site AS (
  SELECT l.*, (SELECT avg(margin) FROM quadrants q WHERE q.site_id = l.site_id) AS mean_margin,
         (SELECT CASE WHEN sum(gross_profit) > 0 THEN sum(waste_cost) / sum(gross_profit) END FROM perf p
          WHERE p.site_id = l.site_id) AS waste_share
  FROM labelled l),
checks AS (
  SELECT site_id, 'star_recall' AS "check", star_recall AS value, star_recall >= 0.5 AS passed FROM site
  UNION ALL SELECT site_id, 'dog_recall', dog_recall, dog_recall >= 0.3 FROM site
  UNION ALL SELECT site_id, 'high_waste_recall', high_waste_recall, high_waste_recall >= 0.5 FROM site
  UNION ALL SELECT site_id, 'mean_margin', mean_margin, mean_margin >= 40 AND mean_margin <= 80 FROM site
  UNION ALL SELECT site_id, 'waste_share', waste_share, true FROM site)
SELECT site_id, "check", value, passed, count(*) FILTER (WHERE passed) OVER (PARTITION BY site_id) / 5.0 AS score,
       CASE WHEN count(*) FILTER (WHERE passed) OVER (PARTITION BY site_id) / 5.0 >= 0.8 THEN 'working'
            WHEN count(*) FILTER (WHERE passed) OVER (PARTITION BY site_id) / 5.0 >= 0.6 THEN 'needs_improvement'
            ELSE 'needs_work' END AS verdict
FROM checks"""
