"""Reports without reference SQL, checked by brute force, bounds, round
trips and reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from menulytics import reports
from menulytics.operators import pos
from menulytics.operators.stats import global_position
from menulytics.plans.exports import export_results
from menulytics.plans.health_gate import run_health_check_gate
from menulytics.plans.site_analysis import full_site_analysis


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_approx_transactions_within_five_percent(spark, odd):
    approx = {(r.site_id, r.month): r for r in reports.approx_monthly_transactions(spark, odd).collect()}
    exact = {(r.site_id, r.month): r.transactions for r in reports.monthly_performance(spark, odd).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key].transactions_estimate - n) <= 0.05 * n


def test_global_position_matches_a_sort(spark):
    df = spark.range(500).withColumn("v", (F.col("id") * 7919) % 13)
    got = [r.id for r in global_position(df, [F.desc("v"), F.asc("id")], partitions=7).orderBy("rank").collect()]
    expected = [i for _, i in sorted(((-(i * 7919 % 13), i) for i in range(500)))]
    assert got == expected
    ranks = [r.rank for r in global_position(df, [F.asc("id")], partitions=3).collect()]
    assert sorted(ranks) == list(range(1, 501))


def test_imputed_costs_are_seeded_bounded_and_order_free(spark, odd):
    menu = reports.derive_menu_median(spark, odd)
    a = pos.impute_menu_costs(menu, 2025).collect()
    b = pos.impute_menu_costs(menu.repartition(5).orderBy(F.rand(7)), 2025).collect()
    def key(r):
        return (r.site_id, r.item_name, r.category)

    assert sorted(a, key=key) == sorted(b, key=key)
    for r in a:
        low, high = next(((lo, hi) for word, lo, hi in pos.COST_SHARE_RANGES if word in (r.category or "").lower()),
                         pos.DEFAULT_COST_SHARE)
        assert low <= r.cost_share <= high
    other = {key(r): r.cost_share for r in pos.impute_menu_costs(menu, 1).collect()}
    assert any(other[key(r)] != r.cost_share for r in a)


def test_prep_summary_counts(spark, odd):
    summary = {r.site_id: r for r in reports.prep_summary(spark, odd).collect()}
    raw = {r.site_id: r["count"] for r in spark.read.parquet(f"{odd}/pos_exports.parquet").groupBy("site_id").count().collect()}
    kept = {r.site_id: r["count"] for r in reports.prepared_pos_sales(spark, odd).groupBy("site_id").count().collect()}
    assert set(summary) == set(raw)
    for site, r in summary.items():
        assert r.raw_rows == raw[site] and r.kept_rows == kept.get(site, 0)
        assert sum(r.items_per_category.values()) == r.menu_items
        assert 0.15 <= r.mean_cost_share <= 0.36


def test_map_columns_reports_roles(spark, odd):
    rows = reports.map_columns(spark, odd).collect()
    strict = {r.standard_name: r.source_column for r in rows if r.method == "role_strict"}
    assert strict == {"order_date": "order_date", "item": "item", "category": "category", "quantity": "quantity",
                      "price": "price"}
    assert all(r.missing_required == [] for r in rows)


def test_export_results_round_trip(spark, odd, tmp_path):
    out = str(tmp_path / "exports")
    written = {r.dataset: r for r in export_results(spark, odd, out).collect()}
    assert written["clean_menu"].rows == reports.clean_menu(spark, odd).count()
    assert written["item_insights"].rows == reports.item_insights(spark, odd).count()
    assert written["data_quality_notes"].rows == reports.data_quality_notes(spark, odd).count()
    again = {r.dataset: r.rows for r in export_results(spark, odd, out).collect()}
    assert again == {k: v.rows for k, v in written.items()}


def test_full_site_analysis_is_idempotent(spark, odd, tmp_path):
    out = str(tmp_path / "analysis")
    first = sorted(full_site_analysis(spark, odd, out).collect())
    second = sorted(full_site_analysis(spark, odd, out, resume=True).collect())
    assert first == second
    for r in first:
        if not r.valid:
            assert r.item_count is None and r.total_revenue is None
    valid = {r.site_id for r in first if r.valid}
    written = {r.site_id for r in spark.read.parquet(f"{out}/item_performance").select("site_id").distinct().collect()}
    assert written == valid
    stopped = {r.site_id for r in first if not r.valid}
    lines = reports.clean_order_lines(spark, odd).where(~F.col("site_id").isin(*stopped)) if stopped else reports.clean_order_lines(spark, odd)
    assert spark.read.parquet(f"{out}/clean_order_lines").count() == lines.count()
    for table in (tmp_path / "analysis").iterdir():
        sites = {r.site_id for r in spark.read.parquet(str(table)).select("site_id").distinct().collect()}
        if table.name.startswith("stopped_site"):
            assert sites <= stopped
        elif table.name != "site_status":
            assert sites <= valid, table.name
    assert {r.site_id for r in spark.read.parquet(f"{out}/stopped_site_reasons").collect()} == stopped


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_full_site_analysis_equals_reference_sql(spark, data_dir, sample, tmp_path):
    import duckdb

    from menulytics.plans.site_analysis import FULL_SITE_ANALYSIS_SQL
    from menulytics.sources.tables import TABLES
    folder = f"{data_dir}/{sample}"
    con = duckdb.connect()
    for table in TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = sorted(con.sql(FULL_SITE_ANALYSIS_SQL).fetchall())
    got = sorted(tuple(r) for r in full_site_analysis(spark, folder, str(tmp_path / "out")).collect())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:5] == e[:5] and g[7:9] == e[7:9]
        for a, b in ((g[5], e[5]), (g[6], e[6]), (g[9], e[9])):
            assert (a is None and b is None) or a == pytest.approx(b)


def test_health_gate_exit_status(spark, odd, tmp_path):
    gate, status = run_health_check_gate(spark, odd, str(tmp_path / "gate"))
    rows = gate.collect()
    assert status == (0 if all(r.passed for r in rows) else 1)
    assert spark.read.parquet(str(tmp_path / "gate" / "findings")).count() > 0


def test_fixed_rate_costs_and_line_totals(spark):
    menu = spark.createDataFrame([(1, "Soup", "Starters", 10.0), (1, "Tea", "Bar", 3.0)],
                                 "site_id long, item_name string, category string, sell_price double")
    costs = {r.item_name: r for r in pos.fixed_rate_costs(menu).collect()}
    assert costs["Soup"].cost_per_unit == 2.8 and costs["Soup"].gp_per_unit == 7.2
    assert costs["Tea"].cost_share == 0.30
    # Made-up till lines: site 1 records line totals, site 2 unit prices with negative refunds.
    lines = spark.createDataFrame([(1, 20.0, 2.0), (1, 30.0, 3.0), (1, 5.0, 1.0), (2, -4.0, 2.0), (2, 6.0, 1.0)],
                                  "site_id long, price double, qty double")
    got = sorted((r.site_id, r.price) for r in pos.line_total_to_unit_price(lines).collect())
    assert got == [(1, 5.0), (1, 10.0), (1, 10.0), (2, -4.0), (2, 6.0)]


def test_menu_price_history_on_made_up_exports(spark, tmp_path):
    from datetime import datetime

    from tests.conftest import write_exports
    first, second = datetime(2023, 12, 31), datetime(2024, 6, 1)
    # Made-up exports: Soup unchanged, Pie repriced (listed twice in the second export), Tea unpriced then priced.
    menu = [(1, None, "Soup", "Starters", "6.00", "2.00", first), (1, None, "Soup ", "Starters", "6", "2", second),
            (1, None, "Pie", "Mains", "12", "4", first), (1, None, "Pie", "Mains", "13", "4", second),
            (1, None, "Pie", "Mains", "14", "4", second), (1, None, "Tea", "Drinks", "TBC", "1", first),
            (1, None, "Tea", "Drinks", "3", "1", second)]
    folder = write_exports(spark, str(tmp_path / "exports"), menu_items=menu)
    rows = {(r.item_name, r.exported_at): r for r in reports.menu_price_history(spark, folder).collect()}
    assert set(rows) == {("Soup", first), ("Pie", first), ("Pie", second), ("Tea", second)}
    pie = rows[("Pie", second)]
    assert (pie.previous_price, pie.sell_price, pie.previous_gp_per_unit, pie.gp_per_unit) == (12.0, 13.0, 8.0, 9.0)
    assert rows[("Tea", second)].previous_price is None


def test_full_site_analysis_cleans_the_till_lines_once(spark, data_dir, tmp_path):
    from menulytics.plans.analysis import ChainAnalysis
    from menulytics.plans.site_analysis import analyze_sites
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        read.add(1)
        return True

    a = ChainAnalysis(spark, f"{data_dir}/sf0.001")
    lines = a.order_lines.count()
    a.use("order_lines", a.order_lines.where(counted("line_no")))
    analyze_sites(a, str(tmp_path / "out")).collect()
    assert read.value == lines
