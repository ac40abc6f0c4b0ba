"""Preparation of raw point-of-sale exports into analysis inputs.

Export sites send only raw POS lines.  These operators repair missing
amounts, standardise the lines strictly or leniently, derive a menu from
the prices actually charged, and give it imputed unit costs from a seeded,
repeatable draw per item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menulytics.functions.dates import POS_LAYOUTS, parse_timestamp
from menulytics.functions.numbers import plain_decimal, round_half_even
from menulytics.functions.text import is_missing_text, strip
from menulytics.operators.cleaning import sql_plain_decimal, sql_strip
from menulytics.operators.headers import guess_roles, rename_to_roles
from menulytics.operators.stats import with_group_stats

# Cost share ranges by category keyword (first substring match wins), and
# the range of categories matching none.
COST_SHARE_RANGES = (("starter", 0.25, 0.32), ("main", 0.28, 0.36), ("dessert", 0.20, 0.30),
                     ("drink", 0.15, 0.25), ("side", 0.25, 0.35))
DEFAULT_COST_SHARE = (0.28, 0.35)
# The same ranges keyed by plural category names, with their own default.
PLURAL_COST_SHARE_RANGES = (("starters", 0.25, 0.32), ("mains", 0.28, 0.36), ("desserts", 0.20, 0.30),
                            ("sides", 0.25, 0.35), ("drinks", 0.15, 0.25))
PLURAL_DEFAULT_COST_SHARE = (0.25, 0.35)
# Fixed cost shares by canonical category, for menus costed without a draw.
FIXED_COST_SHARES = {"Mains": 0.32, "Starters": 0.28, "Desserts": 0.25, "Drinks": 0.20}


def repair_pos_amounts(pos: DataFrame) -> DataFrame:
    """Every POS line with one missing amount filled from the other two:
    unit price, then quantity, then line total."""
    price, qty, total = plain_decimal("price"), plain_decimal("quantity"), plain_decimal("order_total")
    df = pos.withColumn("_p0", price).withColumn("_q0", qty).withColumn("_t0", total)
    p = F.coalesce(F.col("_p0"), F.when(F.col("_q0") != 0, F.col("_t0") / F.col("_q0")))
    df = df.withColumn("_p1", p)
    q = F.coalesce(F.col("_q0"), F.when(F.col("_p1") != 0, F.col("_t0") / F.col("_p1")))
    df = df.withColumn("_q1", q)
    t = F.coalesce(F.col("_t0"), F.col("_p1") * F.col("_q1"))
    filled = (F.when(F.col("_p0").isNull() & F.col("_p1").isNotNull(), "price")
              .when(F.col("_q0").isNull() & F.col("_q1").isNotNull(), "quantity")
              .when(F.col("_t0").isNull() & t.isNotNull(), "order_total"))
    return df.select("site_id", "order_id", F.col("_p1").alias("price"), F.col("_q1").alias("quantity"),
                     t.alias("order_total"), filled.alias("filled"), "item", "category", "order_date")


def prepared_sales(pos: DataFrame) -> DataFrame:
    """Repaired POS lines that carry an item, category, price, quantity and
    readable date; ``raw_price`` keeps the price before rounding."""
    rep = repair_pos_amounts(pos)
    ts = parse_timestamp("order_date", POS_LAYOUTS)
    kept = rep.withColumn("order_datetime", ts).where(
        ~is_missing_text("item") & ~is_missing_text("category") & F.col("price").isNotNull()
        & F.col("quantity").isNotNull() & F.col("order_datetime").isNotNull())
    return kept.select("site_id", "order_datetime", F.col("item").alias("item_name"), "category",
                       round_half_even("quantity").try_cast("long").alias("qty"),
                       round_half_even("price", 2).alias("price"), F.col("price").alias("raw_price"))


def pos_file_gate(pos: DataFrame) -> DataFrame:
    """Per exported file, whether it can be prepared: it needs one readable date,
    one item name and one price or line total; ``missing`` says what it lacks."""
    has = {"date": parse_timestamp("order_date", POS_LAYOUTS).isNotNull(), "item": ~is_missing_text("item"),
           "price": plain_decimal("price").isNotNull() | plain_decimal("order_total").isNotNull()}
    files = pos.groupBy("site_id", "export_file").agg(
        F.count(F.lit(1)).alias("rows"), *[F.max(F.coalesce(found, F.lit(False))).alias(f"_{name}") for name, found in has.items()])
    missing = F.array_compact(F.array(*[F.when(~F.col(f"_{name}"), F.lit(name)) for name in has]))
    return files.select("site_id", "export_file", "rows", missing.alias("missing"), (F.size(missing) == 0).alias("accepted"))


def _role(df: DataFrame, roles: dict, role: str) -> Column:
    return F.col(roles[role]) if roles.get(role) else F.lit(None).cast("string")


def line_total_to_unit_price(df: DataFrame, price: str = "price", qty: str = "qty") -> DataFrame:
    """Per site, when the median of ``price / qty`` over lines with more than
    one unit is above 0, those lines' prices are line totals and become unit
    prices.  The median's buffer holds distinct values with their counts, so
    it stays small however many lines a site has."""
    multi = (F.col(qty) > 1) & F.col(price).isNotNull()
    df = with_group_stats(df, ["site_id"], F.median(F.when(multi, F.col(price) / F.col(qty))).alias("_unit_med"))
    unit = F.when(multi & (F.col("_unit_med") > 0), F.col(price) / F.col(qty)).otherwise(F.col(price))
    return df.withColumn(price, unit).drop("_unit_med")


def _standardize_strict_all(pos: DataFrame) -> DataFrame:
    roles = guess_roles([c for c in pos.columns if c != "site_id"], strict=True)
    rename_to_roles(pos, roles)  # refuses exports without a date, item or price
    qty = F.coalesce(plain_decimal(_role(pos, roles, "quantity")), F.lit(1.0))
    df = pos.select("site_id", parse_timestamp(_role(pos, roles, "order_date"), POS_LAYOUTS).alias("order_datetime"),
                    _role(pos, roles, "item").alias("item_name"), _role(pos, roles, "category").alias("category"),
                    qty.alias("_qty"), plain_decimal(_role(pos, roles, "price")).alias("_price"))
    df = line_total_to_unit_price(df, "_price", "_qty")
    df = with_group_stats(df, ["site_id"], F.count(F.col("order_datetime")).alias("_dated"))
    return df.select("site_id", "order_datetime", "item_name", "category", F.col("_qty").try_cast("long").alias("qty"),
                     round_half_even("_price", 2).alias("price"), "_dated")


def standardize_pos_sales(pos: DataFrame) -> DataFrame:
    """Strict standardisation: every line of sites with at least one
    readable date; line totals become unit prices where a site's tills
    record totals."""
    return _standardize_strict_all(pos).where(F.col("_dated") > 0).drop("_dated")


def undated_sites(pos: DataFrame) -> DataFrame:
    """Export sites none of whose POS dates can be read."""
    return (_standardize_strict_all(pos).where(F.col("_dated") == 0).select("site_id").distinct()
            .withColumn("reason", F.lit("no readable order dates")))


def standardize_pos_sales_lenient(pos: DataFrame) -> DataFrame:
    """Lenient standardisation: trimmed text, defaults for unreadable
    numbers, undated lines dropped."""
    roles = guess_roles([c for c in pos.columns if c != "site_id"], strict=False)
    df = pos.select(
        "site_id", parse_timestamp(_role(pos, roles, "order_date"), POS_LAYOUTS).alias("order_datetime"),
        F.coalesce(strip(_role(pos, roles, "item")), F.lit("None")).alias("item_name"),
        F.coalesce(strip(_role(pos, roles, "category")), F.lit("None")).alias("category"),
        F.coalesce(plain_decimal(_role(pos, roles, "quantity")).try_cast("long"), F.lit(1)).alias("qty"),
        F.coalesce(plain_decimal(_role(pos, roles, "price")), F.lit(0.0)).alias("price"))
    return df.where(F.col("order_datetime").isNotNull())


def derive_menu_median(prepared: DataFrame) -> DataFrame:
    """Median unrounded price per item and category of each site."""
    return prepared.groupBy("site_id", "item_name", "category").agg(F.median("raw_price").alias("sell_price"))


def derive_menu_distinct(standardized: DataFrame) -> DataFrame:
    """Distinct item, category and price combinations (null category as
    Mains)."""
    return (standardized.select("site_id", "item_name", F.coalesce("category", F.lit("Mains")).alias("category"),
                                F.col("price").alias("sell_price")).distinct())


def derive_menu_mean(lenient: DataFrame) -> DataFrame:
    """Mean price and order count per item and category, ranked by orders."""
    df = lenient.groupBy("site_id", "item_name", "category").agg(
        F.avg("price").alias("sell_price"), F.count(F.lit(1)).alias("times_ordered"))
    rank = F.row_number().over(Window.partitionBy("site_id").orderBy(F.desc("times_ordered"), "item_name", "category"))
    return df.withColumn("rank", rank.cast("int"))


def _share_range(category: Column, ranges, default) -> tuple[Column, Column]:
    low, high = None, None
    lowered = F.lower(category)
    for word, lo, hi in ranges:
        cond = F.coalesce(lowered.contains(word), F.lit(False))
        low = F.when(cond, F.lit(lo)) if low is None else low.when(cond, F.lit(lo))
        high = F.when(cond, F.lit(hi)) if high is None else high.when(cond, F.lit(hi))
    return low.otherwise(F.lit(default[0])), high.otherwise(F.lit(default[1]))


def seeded_uniform(seed: int, *cols: Column) -> Column:
    """A repeatable draw in [0, 1) from the seed and the given columns alone,
    independent of row order and partitioning."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def fixed_rate_costs(menu: DataFrame, default: float = 0.30) -> DataFrame:
    """A derived menu costed at a fixed share of price per canonical category."""
    rates = F.create_map(*[F.lit(x) for pair in FIXED_COST_SHARES.items() for x in pair])
    share = F.coalesce(F.try_element_at(rates, F.col("category")), F.lit(default))
    cost = round_half_even(F.col("sell_price") * F.col("cost_share"), 2)
    return (menu.withColumn("cost_share", share).withColumn("cost_per_unit", cost)
            .withColumn("gp_per_unit", round_half_even(F.col("sell_price") - F.col("cost_per_unit"), 2)))


def impute_menu_costs(menu: DataFrame, seed: int = 2025, plural: bool = False) -> DataFrame:
    """A derived menu with unit costs: a seeded cost share drawn uniformly
    from the range of the item's category."""
    ranges, default = (PLURAL_COST_SHARE_RANGES, PLURAL_DEFAULT_COST_SHARE) if plural else \
        (COST_SHARE_RANGES, DEFAULT_COST_SHARE)
    low, high = _share_range(F.col("category"), ranges, default)
    share = low + (high - low) * seeded_uniform(seed, F.col("site_id"), F.col("item_name"))
    cost = round_half_even(F.col("sell_price") * F.col("cost_share"), 2)
    return (menu.withColumn("cost_share", share).withColumn("cost_per_unit", cost)
            .withColumn("gp_per_unit", round_half_even(F.col("sell_price") - F.col("cost_per_unit"), 2)))


def prep_summary(pos: DataFrame, prepared: DataFrame, menu: DataFrame, costed: DataFrame) -> DataFrame:
    """Per export site: rows read and kept, items and categories of the
    derived menu, date and price ranges, mean cost share and sales value."""
    raw = pos.groupBy("site_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    kept = prepared.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("kept_rows"), F.min("order_datetime").alias("first_order"),
        F.max("order_datetime").alias("last_order"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), F.sum(F.col("price") * F.col("qty")).alias("sales_value"))
    per_cat = menu.groupBy("site_id", "category").agg(F.count(F.lit(1)).alias("n"))
    cats = per_cat.groupBy("site_id").agg(
        F.sum("n").alias("menu_items"),
        F.map_from_entries(F.collect_list(F.struct("category", "n"))).alias("items_per_category"))
    share = costed.groupBy("site_id").agg(F.avg("cost_share").alias("mean_cost_share"))
    df = (raw.join(kept, "site_id", "left").join(cats, "site_id", "left").join(share, "site_id", "left")
          .fillna(0, ["kept_rows", "menu_items"]))
    return df.select("site_id", "raw_rows", "kept_rows", "menu_items",
                     F.coalesce("items_per_category", F.create_map().cast("map<string,bigint>")).alias("items_per_category"),
                     "first_order", "last_order", "min_price", "max_price", "mean_cost_share",
                     F.coalesce("sales_value", F.lit(0.0)).alias("sales_value"))


# ---------------------------------------------------------------- reference SQL

def _sql_pos_timestamp(x: str) -> str:
    t = sql_strip(x)
    layouts = [(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
               (r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}", "%m/%d/%Y %H:%M"), (r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}", "%d/%m/%Y %H:%M")]
    parts = [f"CASE WHEN regexp_full_match({t}, '{rx}') THEN try_strptime({t}, '{fmt}') END" for rx, fmt in layouts]
    return f"CAST(coalesce({', '.join(parts)}) AS TIMESTAMP)"


def _sql_missing_text(x: str) -> str:
    return f"({x} IS NULL OR {sql_strip(x)} = '' OR lower({sql_strip(x)}) = 'nan')"


POS_TABLES_SQL = f"""WITH
amounts AS (
  SELECT *, {sql_plain_decimal('price')} AS p0, {sql_plain_decimal('quantity')} AS q0,
         {sql_plain_decimal('order_total')} AS t0
  FROM pos_exports),
step1 AS (SELECT *, coalesce(p0, CASE WHEN q0 <> 0 THEN t0 / q0 END) AS p1 FROM amounts),
step2 AS (SELECT *, coalesce(q0, CASE WHEN p1 <> 0 THEN t0 / p1 END) AS q1 FROM step1),
repaired AS (
  SELECT *, coalesce(t0, p1 * q1) AS t1,
         CASE WHEN p0 IS NULL AND p1 IS NOT NULL THEN 'price' WHEN q0 IS NULL AND q1 IS NOT NULL THEN 'quantity'
              WHEN t0 IS NULL AND coalesce(t0, p1 * q1) IS NOT NULL THEN 'order_total' END AS filled
  FROM step2),
prepared AS (
  SELECT site_id, {_sql_pos_timestamp('order_date')} AS order_datetime, item AS item_name, category,
         CAST(round_even(q1, 0) AS BIGINT) AS qty, round_even(p1 * 100, 0) / 100 AS price, p1 AS raw_price
  FROM repaired
  WHERE NOT {_sql_missing_text('item')} AND NOT {_sql_missing_text('category')} AND p1 IS NOT NULL AND q1 IS NOT NULL
    AND {_sql_pos_timestamp('order_date')} IS NOT NULL),
strict_rows AS (
  SELECT site_id, {_sql_pos_timestamp('order_date')} AS order_datetime, item AS item_name, category,
         coalesce({sql_plain_decimal('quantity')}, 1.0) AS q, {sql_plain_decimal('price')} AS p
  FROM pos_exports),
strict_sites AS (
  SELECT site_id, median(p / q) FILTER (WHERE q > 1 AND p IS NOT NULL) AS unit_med, count(order_datetime) AS dated
  FROM strict_rows GROUP BY site_id),
standardized AS (
  SELECT r.site_id, r.order_datetime, r.item_name, r.category, CAST(trunc(r.q) AS BIGINT) AS qty,
         round_even(CASE WHEN r.q > 1 AND r.p IS NOT NULL AND s.unit_med > 0 THEN r.p / r.q ELSE r.p END * 100, 0) / 100
           AS price
  FROM strict_rows r JOIN strict_sites s USING (site_id) WHERE s.dated > 0),
lenient AS (
  SELECT site_id, {_sql_pos_timestamp('order_date')} AS order_datetime, coalesce({sql_strip('item')}, 'None') AS item_name,
         coalesce({sql_strip('category')}, 'None') AS category,
         coalesce(CAST(trunc({sql_plain_decimal('quantity')}) AS BIGINT), 1) AS qty,
         coalesce({sql_plain_decimal('price')}, 0.0) AS price
  FROM pos_exports WHERE {_sql_pos_timestamp('order_date')} IS NOT NULL)
"""
REPAIR_POS_AMOUNTS_SQL = POS_TABLES_SQL + """
SELECT site_id, order_id, p1 AS price, q1 AS quantity, t1 AS order_total, filled FROM repaired"""
PREPARED_POS_SALES_SQL = POS_TABLES_SQL + "SELECT site_id, order_datetime, item_name, category, qty, price FROM prepared"
STANDARDIZE_POS_SALES_SQL = POS_TABLES_SQL + "SELECT * FROM standardized"
STANDARDIZE_POS_SALES_LENIENT_SQL = POS_TABLES_SQL + "SELECT * FROM lenient"
DERIVE_MENU_MEDIAN_SQL = POS_TABLES_SQL + """
SELECT site_id, item_name, category, median(raw_price) AS sell_price FROM prepared GROUP BY ALL"""
DERIVE_MENU_DISTINCT_SQL = POS_TABLES_SQL + """
SELECT DISTINCT site_id, item_name, coalesce(category, 'Mains') AS category, price AS sell_price FROM standardized"""
DERIVE_MENU_MEAN_SQL = POS_TABLES_SQL + """
SELECT site_id, item_name, category, avg(price) AS sell_price, count(*) AS times_ordered,
       CAST(row_number() OVER (PARTITION BY site_id ORDER BY count(*) DESC, item_name, category) AS INTEGER) AS rank
FROM lenient GROUP BY site_id, item_name, category"""
