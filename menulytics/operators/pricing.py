"""What sales earned at the prices of their time, and how they answered price changes.

A site's menu exports are few, so each line finds its export in a short sorted
list that an ordinary join brings along; there is no join over time ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menulytics.functions.numbers import parse_money, round_half_even
from menulytics.functions.text import strip
from menulytics.operators.cleaning import CLEAN_TABLES_SQL, sql_money, sql_strip


def _in_force(versions: str, when: str = "order_ts") -> F.Column:
    """The last of the sorted ``versions`` exported by then, or else the first."""
    return F.coalesce(F.try_element_at(F.filter(versions, lambda v: v["exported_at"] <= F.col(when)), F.lit(-1)),
                      F.try_element_at(versions, F.lit(1)))


def revenue_at_menu_in_force(clean_lines: DataFrame, menu_items: DataFrame, menu: DataFrame) -> DataFrame:
    """Per site and month: revenue and gross profit at the prices and costs in
    force when each line was sold, and at the latest clean ``menu``.

    A line takes the amounts of the latest export up to its time that gives its
    item exactly one readable pair of price and cost, else of the earliest later
    one; a line whose item never has such a pair is unpriced and adds nothing."""
    amounts = F.struct(parse_money("sell_price").alias("price"), parse_money("cost_per_unit").alias("cost"))
    pairs = menu_items.select("site_id", strip("item_name").alias("item_name"), "exported_at", amounts.alias("pair")).where(
        "pair.price is not null and pair.cost is not null and exported_at is not null")
    versions = (pairs.groupBy("site_id", "item_name", "exported_at").agg(F.min("pair").alias("pair"), F.max("pair").alias("other"))
                .where("pair = other").groupBy("site_id", "item_name")
                .agg(F.array_sort(F.collect_list(F.struct("exported_at", "pair"))).alias("versions")))
    latest = menu.select("site_id", "item_name", "sell_price", "gp_per_unit")
    lines = clean_lines.join(versions, ["site_id", "item_name"], "left").join(latest, ["site_id", "item_name"], "left")
    lines = lines.withColumn("then", _in_force("versions")["pair"])
    profit = round_half_even(F.col("then.price") - F.col("then.cost"), 2)
    total = lambda amount: F.coalesce(F.sum(F.col("qty") * amount), F.lit(0.0))
    return lines.groupBy("site_id", F.date_format("order_ts", "yyyy-MM").alias("month")).agg(
        total(F.col("then.price")).alias("revenue"), total(profit).alias("gross_profit"),
        total(F.col("sell_price")).alias("latest_revenue"), total(F.col("gp_per_unit")).alias("latest_gross_profit"),
        F.count_if(F.col("then").isNull()).alias("unpriced_lines"))


def measured_elasticity(clean_lines: DataFrame, rows: DataFrame) -> DataFrame:
    """Per category, the median elasticity of an item's share of its site's
    units over all price changes from one menu export to the next.

    ``rows`` are the cleaned menu rows of every export.  An item counts where
    both exports give it one readable price above 0, both differ, and it sold in
    the periods of both; the first period also takes earlier orders."""
    exports = rows.where("exported_at is not null").select("site_id", "exported_at").distinct()
    following = exports.withColumn("next_export", F.lead("exported_at").over(Window.partitionBy("site_id").orderBy("exported_at")))
    periods = exports.groupBy("site_id").agg(F.array_sort(F.collect_list(F.struct("exported_at"))).alias("exports"))
    sold = (clean_lines.join(periods, "site_id").groupBy("site_id", _in_force("exports")["exported_at"].alias("exported_at"), "item_name")
            .agg(F.sum("qty").alias("units")))
    shares = sold.join(sold.groupBy("site_id", "exported_at").agg(F.sum("units").alias("site_units")), ["site_id", "exported_at"])
    prices = rows.groupBy("site_id", "item_name", "exported_at").agg(
        F.min("sell_price").alias("price"), F.max("sell_price").alias("other"), F.min("category").alias("category")).where("price = other and price > 0")
    items = prices.join(shares, ["site_id", "item_name", "exported_at"]).select(
        "site_id", "item_name", "exported_at", "price", "category", (F.col("units") / F.col("site_units")).alias("share"))
    later = items.select("site_id", "item_name", F.col("exported_at").alias("next_export"), F.col("price").alias("new_price"),
                         F.col("share").alias("new_share"), F.col("category").alias("new_category"))
    changes = (items.join(following, ["site_id", "exported_at"]).join(later, ["site_id", "item_name", "next_export"])
               .where("price != new_price"))
    measured = F.log(F.col("new_share") / F.col("share")) / F.log(F.col("new_price") / F.col("price"))
    found = changes.groupBy(F.col("new_category").alias("category")).agg(
        F.count(F.lit(1)).alias("price_changes"), F.median(measured).alias("elasticity"))
    return found.withColumn("plausible", F.col("elasticity").between(-2.0, -0.1))


# ---------------------------------------------------------------- reference SQL

REVENUE_AT_MENU_IN_FORCE_SQL = CLEAN_TABLES_SQL + f""",
versions AS (
  SELECT site_id, item_name, exported_at, min(price) AS price, min(cost) AS cost
  FROM (SELECT site_id, {sql_strip('item_name')} AS item_name, exported_at, {sql_money('sell_price')} AS price,
               {sql_money('cost_per_unit')} AS cost FROM menu_items)
  WHERE price IS NOT NULL AND cost IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT {{'price': price, 'cost': cost}}) = 1),
found AS (
  SELECT l.order_id, l.line_no, coalesce(
           arg_max({{'price': v.price, 'cost': v.cost}}, v.exported_at) FILTER (WHERE v.exported_at <= l.order_ts),
           arg_min({{'price': v.price, 'cost': v.cost}}, v.exported_at)) AS pair
  FROM clean_order_lines l JOIN versions v USING (site_id, item_name) GROUP BY ALL)
SELECT l.site_id, strftime(l.order_ts, '%Y-%m') AS month, coalesce(sum(l.qty * f.pair.price), 0.0) AS revenue,
       coalesce(sum(l.qty * round_even((f.pair.price - f.pair.cost) * 100, 0) / 100), 0.0) AS gross_profit,
       coalesce(sum(l.qty * m.sell_price), 0.0) AS latest_revenue, coalesce(sum(l.qty * m.gp_per_unit), 0.0) AS latest_gross_profit,
       count(*) FILTER (WHERE f.pair IS NULL) AS unpriced_lines
FROM clean_order_lines l LEFT JOIN found f USING (order_id, line_no)
LEFT JOIN clean_menu m ON m.site_id = l.site_id AND m.item_name = l.item_name
GROUP BY ALL"""

MEASURED_ELASTICITY_SQL = CLEAN_TABLES_SQL + f""",
exports AS (
  SELECT *, lead(exported_at) OVER w AS next_export, lag(exported_at) OVER w IS NULL AS is_first
  FROM (SELECT DISTINCT site_id, exported_at FROM menu_items) WINDOW w AS (PARTITION BY site_id ORDER BY exported_at)),
sold AS (
  SELECT e.site_id, e.exported_at, l.item_name, sum(l.qty) AS units, sum(sum(l.qty)) OVER (PARTITION BY e.site_id, e.exported_at) AS site_units
  FROM clean_order_lines l JOIN exports e ON e.site_id = l.site_id AND (l.order_ts >= e.exported_at OR e.is_first)
       AND (e.next_export IS NULL OR l.order_ts < e.next_export)
  GROUP BY e.site_id, e.exported_at, l.item_name),
prices AS (
  SELECT m.site_id, {sql_strip('m.item_name')} AS item_name, m.exported_at, min({sql_money('m.sell_price')}) AS price, min(c.category) AS category
  FROM menu_items m LEFT JOIN category_map c ON c.raw_category IS NOT DISTINCT FROM m.category
  GROUP BY ALL HAVING count(DISTINCT {sql_money('m.sell_price')}) = 1 AND min({sql_money('m.sell_price')}) > 0),
items AS (SELECT p.*, s.units / s.site_units AS share FROM prices p JOIN sold s USING (site_id, item_name, exported_at)),
changes AS (
  SELECT b.category, ln(b.share / a.share) / ln(b.price / a.price) AS elasticity
  FROM items a JOIN exports e USING (site_id, exported_at)
  JOIN items b ON b.site_id = a.site_id AND b.item_name = a.item_name AND b.exported_at = e.next_export
  WHERE a.price <> b.price)
SELECT category, count(*) AS price_changes, median(elasticity) AS elasticity, median(elasticity) BETWEEN -2 AND -0.1 AS plausible
FROM changes GROUP BY category"""
