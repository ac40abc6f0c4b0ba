"""Booking messages merged as a stream into one current row per booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menulytics.operators import cleaning
from menulytics.operators.cleaning import INGEST_BOOKINGS_SQL
from menulytics.plans.outputs import output_folder
from menulytics.sources.tables import SCHEMAS
from menulytics.streaming.upserts import current_versions, file_stream, run_change_log

BOOKING_COLUMNS = ("site_id", "booking_datetime", "covers", "source", "status", "updated_at")


def ingest_bookings(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert booking messages by ``booking_id``, the latest ``updated_at``
    winning, and return the current bookings with normalised status and the
    weekday of the reserved slot."""
    out = output_folder(spark, "ingest_bookings", output_dir, source_dir)
    stream = file_stream(spark, source_dir, "bookings", SCHEMAS["bookings"], max_files_per_trigger)
    run_change_log(stream.select("booking_id", *BOOKING_COLUMNS), out)
    return cleaning.booking_state(current_versions(spark, out, ("booking_id",), "updated_at", BOOKING_COLUMNS))


# The batch definition the stream converges to.
INGEST_BOOKINGS_STREAM_SQL = INGEST_BOOKINGS_SQL
