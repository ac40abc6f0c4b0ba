"""The health-check gate: score each site's raw exports before analysis and
decide whether it may be analysed.

The job writes every finding per site and the gate rows, and reports one
chain-level outcome, failing when any site fails, as an exit status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulytics.config import DEFAULT_CONFIG, AnalysisConfig
from menulytics.operators import diagnostics
from menulytics.operators.diagnostics import HEALTH_CHECK_GATE_SQL as GATE_ROWS_SQL
from menulytics.plans.analysis import ChainAnalysis
from menulytics.plans.outputs import output_folder


def gate_rows(a: ChainAnalysis) -> DataFrame:
    return diagnostics.health_check_gate(a.diagnose_menu, a.diagnose_sales, a.diagnose_waste, a.health_status, a.cfg)


def findings(a: ChainAnalysis) -> DataFrame:
    """One row per fired diagnostic check: site, source, order, check, severity."""
    parts = []
    for source, diag in (("menu", a.diagnose_menu), ("sales", a.diagnose_sales), ("waste", a.diagnose_waste)):
        parts.append(diag.select("site_id", F.lit(source).alias("source"),
                                 F.posexplode(F.arrays_zip(F.col("checks").alias("check"),
                                                           F.col("severities").alias("severity"))).alias("position", "f"))
                     .select("site_id", "source", (F.col("position") + 1).alias("position"),
                             F.col("f.check").alias("check"), F.col("f.severity").alias("severity")))
    rel = a.diagnose_relationships.where("flagged").select(
        "site_id", F.lit("relationships").alias("source"), F.lit(1).alias("position"),
        F.lit("unsold_menu_items").alias("check"), F.lit("info").alias("severity"))
    out = parts[0]
    for p in parts[1:] + [rel]:
        out = out.unionByName(p)
    return out


def run_health_check_gate(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                          cfg: AnalysisConfig = DEFAULT_CONFIG) -> tuple[DataFrame, int]:
    """Write the findings and gate rows under ``output_dir``; returns the gate
    rows (read back from the written files) and the chain's exit status:
    0 when every site passes, 1 otherwise."""
    out = output_folder(spark, "health_check_gate", output_dir, source_dir)
    a = ChainAnalysis(spark, source_dir, cfg)
    findings(a).write.mode("overwrite").parquet(f"{out}/findings")
    gate_rows(a).write.mode("overwrite").parquet(f"{out}/gate")
    gate = spark.read.parquet(f"{out}/gate")
    failed = gate.where(~F.col("passed")).limit(1).count()
    status = 1 if failed else 0
    spark.createDataFrame([(status,)], "exit_status int").write.mode("overwrite").json(f"{out}/outcome")
    return gate, status


def health_check_gate(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The gate rows of every 'lines' site, after writing the job's output."""
    gate, _ = run_health_check_gate(spark, source_dir, output_dir)
    return gate


# The gate rows the job returns, as SQL over the raw exports.
HEALTH_CHECK_GATE_SQL = GATE_ROWS_SQL


def main(argv: list[str] | None = None) -> int:
    """``python -m menulytics.plans.health_gate SOURCE_DIR [OUTPUT_DIR]``:
    run the gate and exit 0 when every site passes, 1 otherwise."""
    import sys

    from pyspark.sql import SparkSession

    args = sys.argv[1:] if argv is None else argv
    if not args:
        print("usage: health_gate SOURCE_DIR [OUTPUT_DIR]", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("health_check_gate").getOrCreate()
    gate, status = run_health_check_gate(spark, args[0], args[1] if len(args) > 1 else None)
    for row in gate.orderBy("site_id").collect():
        print(f"site {row.site_id}: score {row.overall_score:.1f} {row.level} {'passed' if row.passed else 'FAILED'}")
    return status


if __name__ == "__main__":
    raise SystemExit(main())
