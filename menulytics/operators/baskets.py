"""Which menu items are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulytics.operators.cleaning import CLEAN_TABLES_SQL


def item_pairs(clean_lines: DataFrame) -> DataFrame:
    """Per site and two menu items that some order holds: the orders with both,
    with either, and the lift over chance.

    An order holds an item once, however many lines name it, so it never has
    more items than its site's menu.  One shuffle by order serves the distinct
    items, their pairing and the number of orders; pairs are counted before they
    are shuffled."""
    held = (clean_lines.where("matched").select("site_id", "order_id", "item_name")
            .repartition("site_id", "order_id").distinct())
    orders = held.groupBy("site_id", "order_id").count().groupBy("site_id").agg(F.count(F.lit(1)).alias("orders"))
    single = held.groupBy("site_id", "item_name").agg(F.count(F.lit(1)).alias("n"))
    together = (held.withColumnRenamed("item_name", "item_a").join(held.withColumnRenamed("item_name", "item_b"), ["site_id", "order_id"])
                .where("item_a < item_b").groupBy("site_id", "item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_together")))
    found = (together.join(single.toDF("site_id", "item_a", "orders_a"), ["site_id", "item_a"])
             .join(single.toDF("site_id", "item_b", "orders_b"), ["site_id", "item_b"]).join(orders, "site_id"))
    lift = F.col("orders_together") * F.col("orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return found.select("site_id", "item_a", "item_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


# ---------------------------------------------------------------- reference SQL

ITEM_PAIRS_SQL = CLEAN_TABLES_SQL + """,
held AS (SELECT DISTINCT site_id, order_id, item_name FROM clean_order_lines WHERE matched),
single AS (SELECT site_id, item_name, count(*) AS n FROM held GROUP BY ALL),
orders AS (SELECT site_id, count(DISTINCT order_id) AS n FROM held GROUP BY ALL)
SELECT p.site_id, p.item_a, p.item_b, p.n AS orders_together, a.n AS orders_a, b.n AS orders_b, p.n * o.n / (a.n * b.n) AS lift
FROM (SELECT x.site_id, x.item_name AS item_a, y.item_name AS item_b, count(*) AS n
      FROM held x JOIN held y ON x.site_id = y.site_id AND x.order_id = y.order_id AND x.item_name < y.item_name GROUP BY ALL) p
JOIN single a ON a.site_id = p.site_id AND a.item_name = p.item_a JOIN single b ON b.site_id = p.site_id AND b.item_name = p.item_b
JOIN orders o ON o.site_id = p.site_id"""
