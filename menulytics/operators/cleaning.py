"""Cleaning of raw exports into the typed tables every analysis joins to.

* Menus: a site's menu is its latest export; names are stripped, categories
  made canonical, prices and costs parsed.  A gate accepts or rejects each
  site's menu.
* Order lines: the latest arrival of each (order_id, line_no) is the line;
  times are read by the site layouts, quantities truncated, and each line is
  matched by (site_id, item_name) to the clean menu.
* Waste: entries are costed at the unit cost of the menu item they name.
* Bookings: the latest message of each booking is its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menulytics.config import DEFAULT_CONFIG, AnalysisConfig
from menulytics.functions.categories import category_map, is_uncategorized_raw, with_canonical_category
from menulytics.functions.dates import ORDER_LINE_LAYOUTS, parse_timestamp, weekday_name
from menulytics.functions.numbers import parse_money, plain_decimal, round_half_even, div0
from menulytics.functions.text import is_blank, strip

# ---------------------------------------------------------------- menus


def latest_export(menu_items: DataFrame) -> DataFrame:
    """Rows of each site's latest menu export (greatest ``exported_at``)."""
    latest = menu_items.groupBy("site_id").agg(F.max("exported_at").alias("exported_at"))
    return menu_items.join(latest, ["site_id", "exported_at"], "left_semi")


def normalize_categories(menu_items: DataFrame) -> DataFrame:
    """Canonical category of every distinct raw category spelling."""
    return category_map(menu_items, "category")


def money_texts(menu_items: DataFrame) -> DataFrame:
    """Every distinct non-null price or cost text with the amount it reads as."""
    texts = (menu_items.select(F.col("sell_price").alias("raw_text"))
             .union(menu_items.select(F.col("cost_per_unit").alias("raw_text")))
             .where(F.col("raw_text").isNotNull()).distinct())
    amount = parse_money("raw_text")
    return texts.select("raw_text", amount.alias("amount"), amount.isNull().alias("failed"))


def menu_rows(latest: DataFrame) -> DataFrame:
    """Rows of the latest exports with stripped names, canonical categories
    and parsed amounts, plus the flags the gates count."""
    typed = latest.select(
        "site_id", "item_id", "exported_at",
        strip("item_name").alias("item_name"),
        F.col("category").alias("raw_category"),
        is_uncategorized_raw("category").alias("uncategorized"),
        parse_money("sell_price").alias("sell_price"),
        parse_money("cost_per_unit").alias("cost_per_unit"),
    )
    return with_canonical_category(typed, "raw_category", "category")


def _kept_versions(rows: DataFrame) -> DataFrame:
    """Rows keeping a price and cost, identical cleaned rows counted once."""
    kept = rows.where(F.col("sell_price").isNotNull() & F.col("cost_per_unit").isNotNull())
    return kept.groupBy("site_id", "item_name", "category", "sell_price", "cost_per_unit").agg(
        F.min("item_id").alias("item_id"), F.count(F.lit(1)).alias("copies"))


def duplicate_menu_items(rows: DataFrame) -> DataFrame:
    """Names held by more than one priced row of a site's latest export, with
    the number of rows and of distinct cleaned versions."""
    versions = _kept_versions(rows)
    per_name = versions.groupBy("site_id", "item_name").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return (per_name.where(F.col("rows") > 1)
            .withColumn("conflicting", F.col("versions") > 1)
            .select("site_id", "item_name", "rows", "versions", "conflicting"))


def menu_gate(sites: DataFrame, rows: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accept or reject each 'lines' site's latest menu export.

    A site is accepted when no row lacks a category, at most the configured
    share of rows lacks a readable price or cost, and no name is held by two
    different cleaned rows."""
    counts = rows.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if("uncategorized").alias("uncategorized_rows"),
        F.count_if(F.col("sell_price").isNull() | F.col("cost_per_unit").isNull()).alias("rows_dropped"),
    )
    conflicts = (_kept_versions(rows).groupBy("site_id", "item_name").count().where(F.col("count") > 1)
                 .groupBy("site_id").agg(F.count(F.lit(1)).alias("duplicate_names")))
    lines_sites = sites.where(F.col("feed") == "lines").select("site_id")
    gate = (lines_sites.join(counts, "site_id", "left").join(conflicts, "site_id", "left")
            .fillna(0, ["rows_read", "uncategorized_rows", "rows_dropped", "duplicate_names"]))
    share = div0(F.col("rows_dropped"), F.col("rows_read"))
    return gate.select(
        "site_id", "rows_read", "uncategorized_rows", "rows_dropped", share.alias("dropped_share"),
        "duplicate_names",
        ((F.col("rows_read") > 0) & (F.col("uncategorized_rows") == 0)
         & (share <= cfg.max_dropped_menu_share) & (F.col("duplicate_names") == 0)).alias("accepted"),
    )


def unit_economics(menu: DataFrame) -> DataFrame:
    """Unit gross profit (rounded half to even to 2 places) and the margin and
    cost shares of the price, both 0 when the price is not above 0."""
    gp = round_half_even(F.col("sell_price") - F.col("cost_per_unit"), 2)
    return (menu.withColumn("gp_per_unit", gp)
            .withColumn("gp_pct", div0(F.col("gp_per_unit"), F.col("sell_price")))
            .withColumn("cost_pct", div0(F.col("cost_per_unit"), F.col("sell_price"))))


def clean_menu(rows: DataFrame, lines_sites: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """One typed row per (site_id, item_name) of each site the menu gate
    accepts.

    One aggregation collapses identical cleaned rows (rows without a price
    or cost form their own groups); the gate's counts per site and the
    versions per name are then windows over that menu-grain result, so the
    menu is cleaned once.  ``item_id`` is the exported code at sites that
    export codes, else 1..n by name in code-point order within the site."""
    complete = F.col("sell_price").isNotNull() & F.col("cost_per_unit").isNotNull()
    groups = (rows.join(lines_sites, "site_id", "left_semi")
              .groupBy("site_id", "item_name", "category", "sell_price", "cost_per_unit")
              .agg(F.min("item_id").alias("item_id"), F.count(F.lit(1)).alias("_n"),
                   F.count_if("uncategorized").alias("_uncategorized")))
    by_site, by_name = Window.partitionBy("site_id"), Window.partitionBy("site_id", "item_name")
    groups = groups.withColumn("_versions", F.count_if(complete).over(by_name))
    groups = groups.select(
        "*", F.sum("_n").over(by_site).alias("_rows"), F.sum("_uncategorized").over(by_site).alias("_uncat"),
        F.sum(F.when(~complete, F.col("_n")).otherwise(F.lit(0))).over(by_site).alias("_dropped"),
        F.max(F.when(complete & (F.col("_versions") > 1), 1).otherwise(0)).over(by_site).alias("_conflicts"))
    accepted = ((F.col("_uncat") == 0) & (div0(F.col("_dropped"), F.col("_rows")) <= cfg.max_dropped_menu_share)
                & (F.col("_conflicts") == 0))
    versions = groups.where(complete & accepted)
    has_codes = F.max(F.col("item_id").isNotNull().cast("int")).over(by_site) == 1
    position = F.row_number().over(by_site.orderBy("item_name")).cast("long")
    menu = versions.withColumn("item_id", F.when(has_codes, F.col("item_id")).otherwise(position))
    menu = unit_economics(menu)
    return menu.select("site_id", "item_id", "item_name", "category", "sell_price", "cost_per_unit",
                       "gp_per_unit", "gp_pct", "cost_pct")


# ---------------------------------------------------------------- order lines


# Order-line columns the analyses use; free-text kitchen notes are left in the file.
LINE_COLUMNS = ("site_id", "order_datetime", "item_id", "item_name", "qty", "staff_id", "ingested_at")


def current_order_lines(order_lines: DataFrame) -> DataFrame:
    """The latest arrival of every (order_id, line_no).

    Lines are hash-partitioned on the line key (which has no hot values) and
    ``max_by`` keeps one version per line.  Repeats are rare, so there is
    no map-side partial aggregation to gain: shuffling first lets the
    aggregation run after the single shuffle with a single sort.  Only the
    used columns enter the shuffle."""
    cols = [c for c in LINE_COLUMNS if c in order_lines.columns]
    latest = F.max_by(F.struct(*cols), F.col("ingested_at"))
    keyed = order_lines.select("order_id", "line_no", *cols).repartition("order_id", "line_no")
    return keyed.groupBy("order_id", "line_no").agg(latest.alias("v")).select(
        "order_id", "line_no", *[F.col(f"v.{c}").alias(c) for c in cols])


def typed_order_lines(current: DataFrame, layouts: tuple[str, ...] = ORDER_LINE_LAYOUTS) -> DataFrame:
    """Current lines with ``order_ts`` read by the till layouts, ``qty`` read
    as a plain decimal truncated toward zero (anything else 0) and the name
    stripped; no line is dropped yet."""
    qty = F.coalesce(plain_decimal("qty").try_cast("long"), F.lit(0))
    return current.select(
        "site_id", "order_id", "line_no", parse_timestamp("order_datetime", layouts).alias("order_ts"),
        strip("item_name").alias("item_name"), qty.alias("qty"), "staff_id",
        F.col("item_id").alias("exported_item_id"), "ingested_at", "order_datetime",
    )


def valid_order_lines(typed: DataFrame) -> DataFrame:
    """Typed lines with a readable time and a quantity above 0."""
    return typed.where(F.col("order_ts").isNotNull() & (F.col("qty") > 0))


def item_days(valid: DataFrame) -> DataFrame:
    """Valid lines summed per site, item name and date: ``qty``, the number of
    ``lines``, and the first and last order time.

    Reports on items, sites and data quality need no more than this, and it is
    far smaller than the lines."""
    return valid.groupBy("site_id", "item_name", F.to_date("order_ts").alias("sale_date")).agg(
        F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("lines"),
        F.min("order_ts").alias("first_order"), F.max("order_ts").alias("last_order"))


def match_item_days(days: DataFrame, menu: DataFrame) -> DataFrame:
    """Item days with ``matched``: whether the clean menu has the item."""
    keys = menu.select("site_id", "item_name", F.lit(True).alias("matched"))
    return days.join(keys, ["site_id", "item_name"], "left").fillna(False, ["matched"])


def match_order_lines(valid: DataFrame, menu: DataFrame) -> DataFrame:
    """Valid lines matched by (site_id, item_name) to the clean menu."""
    keys = menu.select("site_id", "item_name", F.col("item_id"), F.lit(True).alias("matched"))
    joined = valid.join(keys, ["site_id", "item_name"], "left")
    return joined.select("site_id", "order_id", "line_no", "order_ts", "item_name", "qty", "staff_id",
                         "item_id", F.coalesce("matched", F.lit(False)).alias("matched"), "ingested_at")


def order_date_gate(sites: DataFrame, typed: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per 'lines' site, the share of current lines whose time cannot be read."""
    counts = typed.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("order_ts").isNull()).alias("bad_dates"))
    lines_sites = sites.where(F.col("feed") == "lines").select("site_id")
    gate = lines_sites.join(counts, "site_id", "left").fillna(0, ["lines", "bad_dates"])
    share = div0(F.col("bad_dates"), F.col("lines"))
    return gate.select("site_id", "lines", "bad_dates", share.alias("bad_share"),
                       (share <= cfg.max_bad_date_share).alias("passed"))


# ---------------------------------------------------------------- waste


def typed_waste(waste_logs: DataFrame, *more: F.Column) -> DataFrame:
    """Every waste entry with its name stripped and quantity read (else 0),
    and ``more`` columns."""
    return waste_logs.select(
        "site_id", "logged_at", strip("item_name").alias("item_name"),
        F.coalesce(plain_decimal("waste_qty"), F.lit(0.0)).alias("waste_qty"), *more,
    )


def cost_waste(waste_logs: DataFrame, menu: DataFrame) -> DataFrame:
    """Waste entries that name a clean menu item, costed at its unit cost."""
    costs = menu.select("site_id", "item_name", "item_id", "cost_per_unit")
    joined = typed_waste(waste_logs).join(costs, ["site_id", "item_name"], "inner")
    return joined.select("site_id", "logged_at", "item_name", "item_id", "waste_qty",
                         (F.col("waste_qty") * F.col("cost_per_unit")).alias("waste_cost"))


def waste_by_reason(waste_logs: DataFrame, menu: DataFrame) -> DataFrame:
    """Per menu item and stated reason, its waste entries, quantity and cost.
    Entries are summed before they meet the menu; a reason that is not given
    reads ``unknown``."""
    reason = F.when(is_blank("reason"), F.lit("unknown")).otherwise(F.lower(strip("reason"))).alias("reason")
    wasted = typed_waste(waste_logs, reason).groupBy("site_id", "item_name", "reason").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("waste_qty").alias("waste_qty"))
    costs = menu.select("site_id", "item_name", "item_id", "cost_per_unit")
    return wasted.join(costs, ["site_id", "item_name"]).select(
        "site_id", "item_id", "item_name", "reason", "entries", "waste_qty",
        (F.col("waste_qty") * F.col("cost_per_unit")).alias("waste_cost"))


# ---------------------------------------------------------------- bookings

# Booking statuses (lower-case letters only) and the state they stand for.
BOOKING_STATUSES = {
    "arrived": "Arrived",
    "show": "Arrived",
    "seated": "Arrived",
    "noshow": "No-show",
    "cancelled": "Cancelled",
    "booked": "Booked",
}


def normalize_status(col) -> F.Column:
    letters = F.regexp_replace(F.lower(strip(col)), r"[^\p{L}]", "")
    mapping = F.create_map(*[F.lit(x) for pair in BOOKING_STATUSES.items() for x in pair])
    return F.try_element_at(mapping, letters)


def booking_state(messages: DataFrame) -> DataFrame:
    """Typed current state of bookings from their messages (already reduced
    to one message per booking)."""
    return messages.select(
        "booking_id", "site_id", "booking_datetime", "covers", strip("source").alias("source"),
        normalize_status(F.col("status")).alias("status"),
        weekday_name("booking_datetime").alias("day_of_week"), "updated_at",
    )


def ingest_bookings(bookings: DataFrame) -> DataFrame:
    """One current row per booking: its latest message, status normalised and
    weekday derived from the reserved slot."""
    cols = [c for c in bookings.columns if c != "booking_id"]
    latest = bookings.repartition("booking_id").groupBy("booking_id").agg(
        F.max_by(F.struct(*cols), F.col("updated_at")).alias("v"))
    return booking_state(latest.select("booking_id", *[F.col(f"v.{c}").alias(c) for c in cols]))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB SQL stating what the cleaning reports return, over the export
# tables registered as views under their names.  The common table
# expressions are shared by the SQL of later reports.

# White space stripped from exported text, and the plain-decimal pattern.
SQL_WHITE_SPACE = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
SQL_PLAIN_DECIMAL = r"'-?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def sql_strip(x: str) -> str:
    return f"trim({x}, {SQL_WHITE_SPACE})"


def sql_plain_decimal(x: str) -> str:
    t = sql_strip(x)
    return f"(CASE WHEN regexp_full_match({t}, {SQL_PLAIN_DECIMAL}) THEN CAST({t} AS DOUBLE) END)"


def sql_money(x: str) -> str:
    t = f"regexp_replace({x}, '[£$€]', '', 'g')"
    t = f"regexp_replace({t}, '(?i)GBP|USD|EUR', '', 'g')"
    t = f"regexp_replace({t}, '[ \\t\\n\\r\\f\\v]', '', 'g')"
    t = f"regexp_replace({t}, ',', '', 'g')"
    return f"(CASE WHEN regexp_full_match({t}, {SQL_PLAIN_DECIMAL}) THEN CAST({t} AS DOUBLE) END)"


def sql_timestamp(x: str) -> str:
    t = sql_strip(x)
    layouts = [(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
               (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", "%Y-%m-%dT%H:%M:%S"),
               (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
               (r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}", "%m/%d/%Y %H:%M"),
               (r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}", "%d/%m/%Y %H:%M")]
    parts = [f"CASE WHEN regexp_full_match({t}, '{rx}') THEN try_strptime({t}, '{fmt}') END" for rx, fmt in layouts]
    return f"CAST(coalesce({', '.join(parts)}) AS TIMESTAMP)"


def _synonym_rows() -> str:
    from menulytics.functions.categories import CATEGORY_SYNONYMS
    return ", ".join(f"('{k}', '{v}')" for k, v in CATEGORY_SYNONYMS.items())


# Ratcliff-Obershelp similarity of each raw spelling to each synonym: the
# matching blocks are found by a recursive work list of segments, each
# taking its longest common run (earliest in the synonym, then in the
# spelling) and queueing the segments to its left and right.
CATEGORY_CTES = f"""
synonyms(s, grp) AS (VALUES {_synonym_rows()}),
raw_categories AS (SELECT DISTINCT category AS raw FROM menu_items),
category_keys AS (SELECT raw, lower({sql_strip('raw')}) AS t FROM raw_categories),
fuzzy_pairs AS (
  SELECT k.raw, y.s, k.t FROM category_keys k, synonyms y
  WHERE k.t <> '' AND k.t NOT IN (SELECT s FROM synonyms)),
blocks(raw, s, t, segs, matched) AS (
  SELECT raw, s, t, [{{'alo': 0, 'ahi': length(s), 'blo': 0, 'bhi': length(t)}}], 0 FROM fuzzy_pairs
  UNION ALL
  SELECT raw, s, t,
         list_concat(segs[2:],
           CASE WHEN k > 0 AND seg.alo < i AND seg.blo < j
                THEN [{{'alo': seg.alo, 'ahi': i, 'blo': seg.blo, 'bhi': j}}] ELSE [] END,
           CASE WHEN k > 0 AND i + k < seg.ahi AND j + k < seg.bhi
                THEN [{{'alo': i + k, 'ahi': seg.ahi, 'blo': j + k, 'bhi': seg.bhi}}] ELSE [] END),
         matched + k
  FROM (
    SELECT raw, s, t, segs, matched, seg,
           code // 1000000 AS k, 999 - (code // 1000) % 1000 AS i, 999 - code % 1000 AS j
    FROM (
      SELECT raw, s, t, segs, matched, segs[1] AS seg,
             coalesce(list_max(flatten([[
               coalesce(list_position([substr(s, ii + L + 1, 1) <> substr(t, jj + L + 1, 1)
                                       FOR L IN range(0, least(segs[1].ahi - ii, segs[1].bhi - jj))], true) - 1,
                        least(segs[1].ahi - ii, segs[1].bhi - jj)) * 1000000 + (999 - ii) * 1000 + (999 - jj)
               FOR jj IN range(segs[1].blo, segs[1].bhi)] FOR ii IN range(segs[1].alo, segs[1].ahi)])), 0) AS code
      FROM blocks WHERE len(segs) > 0)) AS step),
similarity AS (
  SELECT raw, s, 2.0 * matched / (length(s) + length(t)) AS ratio FROM blocks WHERE len(segs) = 0),
best_synonym AS (
  SELECT raw, arg_max(s, (ratio, s)) AS s FROM similarity WHERE ratio >= 0.8 GROUP BY raw),
category_map AS (
  SELECT c.raw AS raw_category,
    CASE WHEN c.raw IS NULL OR {sql_strip('c.raw')} = '' THEN 'Uncategorized'
         WHEN exact.grp IS NOT NULL THEN exact.grp
         WHEN fuzzy.grp IS NOT NULL THEN fuzzy.grp
         ELSE array_to_string([CASE WHEN ix = 1 OR NOT regexp_matches(substr({sql_strip('c.raw')}, ix - 1, 1), '\\pL')
                                    THEN upper(substr({sql_strip('c.raw')}, ix, 1))
                                    ELSE lower(substr({sql_strip('c.raw')}, ix, 1)) END
                               FOR ix IN range(1, length({sql_strip('c.raw')}) + 1)], '') END AS category
  FROM category_keys c
  LEFT JOIN synonyms exact ON exact.s = c.t
  LEFT JOIN best_synonym b ON b.raw IS NOT DISTINCT FROM c.raw
  LEFT JOIN synonyms fuzzy ON fuzzy.s = b.s)"""

# The clean tables: menu rows of the latest exports, the gate, the clean
# menu, the current typed lines, the clean lines and the costed waste.
CLEAN_TABLES_SQL = f"""WITH RECURSIVE {CATEGORY_CTES},
latest_menu AS (
  SELECT m.* FROM menu_items m
  JOIN (SELECT site_id, max(exported_at) AS exported_at FROM menu_items GROUP BY site_id) l
    USING (site_id, exported_at)),
menu_rows AS (
  SELECT m.site_id, m.item_id, {sql_strip('m.item_name')} AS item_name, m.category AS raw_category,
         (m.category IS NULL OR {sql_strip('m.category')} = '') AS uncategorized, c.category,
         {sql_money('m.sell_price')} AS sell_price, {sql_money('m.cost_per_unit')} AS cost_per_unit
  FROM latest_menu m LEFT JOIN category_map c ON c.raw_category IS NOT DISTINCT FROM m.category),
kept_versions AS (
  SELECT site_id, item_name, category, sell_price, cost_per_unit, min(item_id) AS item_id, count(*) AS copies
  FROM menu_rows WHERE sell_price IS NOT NULL AND cost_per_unit IS NOT NULL
  GROUP BY site_id, item_name, category, sell_price, cost_per_unit),
menu_gate AS (
  SELECT s.site_id, coalesce(r.rows_read, 0) AS rows_read, coalesce(r.uncategorized_rows, 0) AS uncategorized_rows,
         coalesce(r.rows_dropped, 0) AS rows_dropped,
         CASE WHEN coalesce(r.rows_read, 0) > 0 THEN r.rows_dropped / r.rows_read ELSE 0.0 END AS dropped_share,
         coalesce(d.duplicate_names, 0) AS duplicate_names
  FROM sites s
  LEFT JOIN (SELECT site_id, count(*) AS rows_read, count(*) FILTER (WHERE uncategorized) AS uncategorized_rows,
                    count(*) FILTER (WHERE sell_price IS NULL OR cost_per_unit IS NULL) AS rows_dropped
             FROM menu_rows GROUP BY site_id) r USING (site_id)
  LEFT JOIN (SELECT site_id, count(*) AS duplicate_names
             FROM (SELECT site_id, item_name FROM kept_versions GROUP BY ALL HAVING count(*) > 1) GROUP BY site_id) d
    USING (site_id)
  WHERE s.feed = 'lines'),
menu_gate_result AS (
  SELECT *, (rows_read > 0 AND uncategorized_rows = 0 AND dropped_share <= 0.05 AND duplicate_names = 0) AS accepted
  FROM menu_gate),
clean_menu AS (
  SELECT site_id,
         CASE WHEN max(CASE WHEN item_id IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY site_id) = 1 THEN item_id
              ELSE row_number() OVER (PARTITION BY site_id ORDER BY item_name) END AS item_id,
         item_name, category, sell_price, cost_per_unit,
         round_even((sell_price - cost_per_unit) * 100, 0) / 100 AS gp_per_unit,
         CASE WHEN sell_price > 0 THEN (round_even((sell_price - cost_per_unit) * 100, 0) / 100) / sell_price
              ELSE 0.0 END AS gp_pct,
         CASE WHEN sell_price > 0 THEN cost_per_unit / sell_price ELSE 0.0 END AS cost_pct
  FROM kept_versions WHERE site_id IN (SELECT site_id FROM menu_gate_result WHERE accepted)),
current_lines AS (
  SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY ingested_at DESC) = 1),
typed_lines AS (
  SELECT site_id, order_id, line_no, {sql_timestamp('order_datetime')} AS order_ts,
         {sql_strip('item_name')} AS item_name, CAST(trunc(coalesce({sql_plain_decimal('qty')}, 0)) AS BIGINT) AS qty,
         staff_id, item_id AS exported_item_id, ingested_at
  FROM current_lines),
valid_lines AS (SELECT * FROM typed_lines WHERE order_ts IS NOT NULL AND qty > 0),
clean_order_lines AS (
  SELECT v.site_id, v.order_id, v.line_no, v.order_ts, v.item_name, v.qty, v.staff_id, m.item_id,
         m.item_name IS NOT NULL AS matched, v.ingested_at
  FROM valid_lines v LEFT JOIN clean_menu m ON m.site_id = v.site_id AND m.item_name = v.item_name),
typed_waste AS (
  SELECT site_id, logged_at, {sql_strip('item_name')} AS item_name,
         coalesce({sql_plain_decimal('waste_qty')}, 0.0) AS waste_qty
  FROM waste_logs),
cost_waste AS (
  SELECT w.site_id, w.logged_at, w.item_name, m.item_id, w.waste_qty, w.waste_qty * m.cost_per_unit AS waste_cost
  FROM typed_waste w JOIN clean_menu m ON m.site_id = w.site_id AND m.item_name = w.item_name)
"""

NORMALIZE_CATEGORIES_SQL = CLEAN_TABLES_SQL + "SELECT raw_category, category FROM category_map"
PARSE_MONEY_SQL = f"""
SELECT raw_text, {sql_money('raw_text')} AS amount, {sql_money('raw_text')} IS NULL AS failed
FROM (SELECT sell_price AS raw_text FROM menu_items UNION SELECT cost_per_unit FROM menu_items)
WHERE raw_text IS NOT NULL"""
MENU_GATE_SQL = CLEAN_TABLES_SQL + "SELECT * FROM menu_gate_result"
DUPLICATE_MENU_ITEMS_SQL = CLEAN_TABLES_SQL + """
SELECT site_id, item_name, sum(copies) AS rows, count(*) AS versions, count(*) > 1 AS conflicting
FROM kept_versions GROUP BY site_id, item_name HAVING sum(copies) > 1"""
CLEAN_MENU_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_menu"
CLEAN_ORDER_LINES_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_order_lines"
COST_WASTE_SQL = CLEAN_TABLES_SQL + "SELECT * FROM cost_waste"
WASTE_BY_REASON_SQL = CLEAN_TABLES_SQL + f"""
SELECT w.site_id, m.item_id, m.item_name, coalesce(nullif(lower({sql_strip('w.reason')}), ''), 'unknown') AS reason,
       count(*) AS entries, sum(coalesce({sql_plain_decimal('w.waste_qty')}, 0.0)) AS waste_qty,
       sum(coalesce({sql_plain_decimal('w.waste_qty')}, 0.0) * m.cost_per_unit) AS waste_cost
FROM waste_logs w JOIN clean_menu m ON m.site_id = w.site_id AND m.item_name = {sql_strip('w.item_name')}
GROUP BY ALL"""
ORDER_DATE_GATE_SQL = CLEAN_TABLES_SQL + """
SELECT s.site_id, coalesce(n, 0) AS lines, coalesce(bad, 0) AS bad_dates,
       CASE WHEN coalesce(n, 0) > 0 THEN bad / n ELSE 0.0 END AS bad_share,
       CASE WHEN coalesce(n, 0) > 0 THEN bad / n ELSE 0.0 END <= 0.05 AS passed
FROM sites s LEFT JOIN (SELECT site_id, count(*) AS n, count(*) FILTER (WHERE order_ts IS NULL) AS bad
                        FROM typed_lines GROUP BY site_id) USING (site_id)
WHERE s.feed = 'lines'"""
INGEST_BOOKINGS_SQL = """
SELECT booking_id, site_id, booking_datetime, covers, trim(source, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS source,
       CASE regexp_replace(lower(trim(status, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '[^\\pL]', '', 'g')
         WHEN 'arrived' THEN 'Arrived' WHEN 'show' THEN 'Arrived' WHEN 'seated' THEN 'Arrived'
         WHEN 'noshow' THEN 'No-show' WHEN 'cancelled' THEN 'Cancelled' WHEN 'booked' THEN 'Booked' END AS status,
       dayname(booking_datetime) AS day_of_week, updated_at
FROM bookings QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) = 1"""
INGEST_BOOKINGS_BATCH_SQL = INGEST_BOOKINGS_SQL
