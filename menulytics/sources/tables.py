"""The chain's export tables with fixed schemas.

Reading with an explicit schema enforces the types of every export, lets the
Parquet reader prune columns and push filters down, and never infers a
schema from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DATE, _B = T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS = {
    "sites": _schema(("site_id", _L), ("site_code", _S), ("site_name", _S), ("concept", _S), ("area", _S),
                     ("seats", _I), ("feed", _S), ("opened_on", _DATE), ("closed_on", _DATE)),
    "menu_items": _schema(("site_id", _L), ("item_id", _L), ("item_name", _S), ("category", _S),
                          ("sell_price", _S), ("cost_per_unit", _S), ("exported_at", _TS)),
    "order_lines": _schema(("site_id", _L), ("order_id", _L), ("line_no", _I), ("order_datetime", _S),
                           ("item_id", _L), ("item_name", _S), ("qty", _S), ("staff_id", _L),
                           ("line_note", _S), ("ingested_at", _TS)),
    "waste_logs": _schema(("site_id", _L), ("logged_at", _TS), ("item_name", _S), ("waste_qty", _S),
                          ("reason", _S), ("logged_by", _L)),
    "staff_roster": _schema(("staff_id", _L), ("site_id", _L), ("staff_name", _S), ("role", _S),
                            ("hourly_rate", _D), ("hired_on", _DATE)),
    "bookings": _schema(("booking_id", _L), ("site_id", _L), ("booking_datetime", _TS), ("covers", _I),
                        ("source", _S), ("status", _S), ("day_of_week", _S), ("updated_at", _TS)),
    "pos_exports": _schema(("site_id", _L), ("export_file", _S), ("order_id", _S), ("customer_id", _S),
                           ("category", _S), ("item", _S), ("price", _S), ("quantity", _S),
                           ("order_total", _S), ("order_date", _S), ("payment_method", _S)),
    "item_labels": _schema(("site_id", _L), ("item_name", _S), ("tags", T.ArrayType(_S)),
                           ("expected_quadrant", _S), ("is_opportunity", _B), ("is_risk", _B),
                           ("archetype_role", _S)),
}

TABLES = tuple(SCHEMAS)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One export table from ``source_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))
