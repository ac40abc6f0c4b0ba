"""How the facts match the clean menu: unmatched sales and waste, orphan
keys, unsold items, priced lines and stable item ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menulytics.config import DEFAULT_CONFIG, AnalysisConfig
from menulytics.functions.numbers import div0
from menulytics.operators.cleaning import CLEAN_TABLES_SQL
from menulytics.operators.stats import top_n


def _ranked_names(counts: DataFrame, n: int, order) -> DataFrame:
    """Per site, an array of the first ``n`` names in ``order``."""
    top = top_n(counts, ["site_id"], order, n, "_pos")
    return top.groupBy("site_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "item_name"))), lambda s: s["item_name"])
        .alias("names"))


def unmatched_sales(lines_sites: DataFrame, clean_lines: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per 'lines' site: clean lines naming no menu item, their share, the ten
    most frequent such names and the gate on that share."""
    counts = clean_lines.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("matched")).alias("unmatched_lines"))
    names = (clean_lines.where(~F.col("matched") & F.col("item_name").isNotNull())
             .groupBy("site_id", "item_name").agg(F.count(F.lit(1)).alias("n")))
    top = _ranked_names(names, 10, [F.desc("n"), F.asc("item_name")])
    df = (lines_sites.join(counts, "site_id", "left").join(top, "site_id", "left")
          .fillna(0, ["lines", "unmatched_lines"]))
    share = div0(F.col("unmatched_lines"), F.col("lines"))
    return df.select("site_id", "lines", "unmatched_lines", share.alias("unmatched_share"),
                     F.coalesce("names", F.array().cast("array<string>")).alias("top_unmatched"),
                     (share <= cfg.max_unmatched_sales_share).alias("passed"))


def unmatched_waste(typed_waste: DataFrame, menu: DataFrame) -> DataFrame:
    """Per site with waste entries: entries naming no menu item, their share
    and up to five of their names in code-point order."""
    keys = menu.select("site_id", "item_name", F.lit(True).alias("_on_menu"))
    flagged = typed_waste.join(keys, ["site_id", "item_name"], "left").withColumn(
        "_unmatched", F.col("_on_menu").isNull())
    counts = flagged.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("waste_rows"), F.count_if("_unmatched").alias("unmatched_rows"))
    names = flagged.where("_unmatched").groupBy("site_id", "item_name").agg(F.count(F.lit(1)).alias("n"))
    sample = _ranked_names(names, 5, [F.asc("item_name")])
    df = counts.join(sample, "site_id", "left")
    return df.select("site_id", "waste_rows", "unmatched_rows",
                     div0(F.col("unmatched_rows"), F.col("waste_rows")).alias("unmatched_share"),
                     F.coalesce("names", F.array().cast("array<string>")).alias("sample_names"))


def orphan_keys(valid_lines: DataFrame, typed_waste: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales codes, sales names and waste names that are not on the site's
    clean menu, with the number of rows carrying each.

    Each source is counted per key first, then anti-joined to the menu, so
    the join runs on distinct keys rather than on fact rows."""
    ids = menu.select("site_id", F.col("item_id").alias("key"))
    names = menu.select("site_id", F.col("item_name").alias("key"))
    sales_ids = (valid_lines.where(F.col("exported_item_id").isNotNull())
                 .groupBy("site_id", F.col("exported_item_id").alias("key")).agg(F.count(F.lit(1)).alias("rows"))
                 .join(ids, ["site_id", "key"], "left_anti")
                 .select("site_id", F.lit("sales_id").alias("source"), F.col("key").cast("string").alias("key_value"), "rows"))
    sales_names = (valid_lines.where(F.col("item_name").isNotNull())
                   .groupBy("site_id", F.col("item_name").alias("key")).agg(F.count(F.lit(1)).alias("rows"))
                   .join(names, ["site_id", "key"], "left_anti")
                   .select("site_id", F.lit("sales_name").alias("source"), F.col("key").alias("key_value"), "rows"))
    waste_names = (typed_waste.where(F.col("item_name").isNotNull())
                   .groupBy("site_id", F.col("item_name").alias("key")).agg(F.count(F.lit(1)).alias("rows"))
                   .join(names, ["site_id", "key"], "left_anti")
                   .select("site_id", F.lit("waste_name").alias("source"), F.col("key").alias("key_value"), "rows"))
    return sales_ids.unionByName(sales_names).unionByName(waste_names)


def unsold_items(menu: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """Clean menu items of each site that no clean line sold."""
    sold = valid_lines.select("site_id", "item_name").where(F.col("item_name").isNotNull()).distinct()
    return menu.join(sold, ["site_id", "item_name"], "left_anti").select("site_id", "item_name", "item_id", "category")


def price_lines(clean_lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Every clean line priced at its menu price and unit gross profit; both
    are null for unmatched lines."""
    prices = menu.select("site_id", "item_name", "sell_price", "gp_per_unit", "cost_per_unit")
    joined = clean_lines.join(prices, ["site_id", "item_name"], "left")
    return joined.select(
        "order_id", "line_no", "site_id", "item_id", "qty", "staff_id", "order_ts", "matched",
        (F.col("qty") * F.col("sell_price")).alias("line_revenue"),
        (F.col("qty") * F.col("gp_per_unit")).alias("line_gp"),
        (F.col("qty") * F.col("cost_per_unit")).alias("line_cost"),
    )


def assign_item_ids(menu: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """Stable ids for every menu item and every off-menu name sold at an
    accepted site: menu items keep theirs, off-menu names follow the site's
    largest menu id in code-point order of name."""
    menu_ids = menu.select("site_id", "item_name", "item_id", F.lit(True).alias("on_menu"))
    top = menu.groupBy("site_id").agg(F.max("item_id").alias("_m"))
    off = (clean_lines.where(~F.col("matched") & F.col("item_name").isNotNull())
           .select("site_id", "item_name").distinct().join(top, "site_id", "inner"))
    rank = F.row_number().over(Window.partitionBy("site_id").orderBy("item_name"))
    off_ids = off.select("site_id", "item_name", (F.col("_m") + rank).alias("item_id"), F.lit(False).alias("on_menu"))
    return menu_ids.unionByName(off_ids)


# ---------------------------------------------------------------- reference SQL

UNMATCHED_SALES_SQL = CLEAN_TABLES_SQL + """,
counts AS (SELECT site_id, count(*) AS lines, count(*) FILTER (WHERE NOT matched) AS unmatched_lines
           FROM clean_order_lines GROUP BY site_id),
names AS (SELECT site_id, list(item_name ORDER BY n DESC, item_name) AS top_unmatched
          FROM (SELECT site_id, item_name, count(*) AS n FROM clean_order_lines
                WHERE NOT matched AND item_name IS NOT NULL GROUP BY site_id, item_name
                QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY n DESC, item_name) <= 10)
          GROUP BY site_id)
SELECT s.site_id, coalesce(c.lines, 0) AS lines, coalesce(c.unmatched_lines, 0) AS unmatched_lines,
       CASE WHEN coalesce(c.lines, 0) > 0 THEN c.unmatched_lines / c.lines ELSE 0.0 END AS unmatched_share,
       coalesce(n.top_unmatched, []) AS top_unmatched,
       CASE WHEN coalesce(c.lines, 0) > 0 THEN c.unmatched_lines / c.lines ELSE 0.0 END <= 0.2 AS passed
FROM sites s LEFT JOIN counts c USING (site_id) LEFT JOIN names n USING (site_id) WHERE s.feed = 'lines'"""
UNMATCHED_WASTE_SQL = CLEAN_TABLES_SQL + """,
flagged AS (SELECT w.site_id, w.item_name, m.item_name IS NULL AS unmatched
            FROM typed_waste w LEFT JOIN clean_menu m ON m.site_id = w.site_id AND m.item_name = w.item_name)
SELECT site_id, count(*) AS waste_rows, count(*) FILTER (WHERE unmatched) AS unmatched_rows,
       count(*) FILTER (WHERE unmatched) / count(*) AS unmatched_share,
       coalesce((SELECT list(item_name ORDER BY item_name)[1:5] FROM (SELECT DISTINCT item_name FROM flagged f2
                 WHERE f2.site_id = f.site_id AND f2.unmatched)), []) AS sample_names
FROM flagged f GROUP BY site_id"""
UNSOLD_ITEMS_SQL = CLEAN_TABLES_SQL + """
SELECT site_id, item_name, item_id, category FROM clean_menu m
WHERE NOT EXISTS (SELECT 1 FROM valid_lines v WHERE v.site_id = m.site_id AND v.item_name = m.item_name)"""
PRICE_LINES_SQL = CLEAN_TABLES_SQL + """
SELECT l.order_id, l.line_no, l.site_id, l.item_id, l.qty, l.qty * m.sell_price AS line_revenue,
       l.qty * m.gp_per_unit AS line_gp
FROM clean_order_lines l LEFT JOIN clean_menu m ON m.site_id = l.site_id AND m.item_name = l.item_name"""
ORPHAN_KEYS_SQL = CLEAN_TABLES_SQL + """
SELECT site_id, 'sales_id' AS source, CAST(exported_item_id AS VARCHAR) AS key_value, count(*) AS rows
FROM valid_lines v WHERE exported_item_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_menu m WHERE m.site_id = v.site_id AND m.item_id = v.exported_item_id)
GROUP BY ALL
UNION ALL
SELECT site_id, 'sales_name', item_name, count(*) FROM valid_lines v WHERE item_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_menu m WHERE m.site_id = v.site_id AND m.item_name = v.item_name)
GROUP BY ALL
UNION ALL
SELECT site_id, 'waste_name', item_name, count(*) FROM typed_waste w WHERE item_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_menu m WHERE m.site_id = w.site_id AND m.item_name = w.item_name)
GROUP BY ALL"""
ASSIGN_ITEM_IDS_SQL = CLEAN_TABLES_SQL + """
SELECT site_id, item_name, item_id, true AS on_menu FROM clean_menu
UNION ALL
SELECT o.site_id, o.item_name, t.m + row_number() OVER (PARTITION BY o.site_id ORDER BY o.item_name), false
FROM (SELECT DISTINCT site_id, item_name FROM clean_order_lines WHERE NOT matched AND item_name IS NOT NULL) o
JOIN (SELECT site_id, max(item_id) AS m FROM clean_menu GROUP BY site_id) t USING (site_id)"""
