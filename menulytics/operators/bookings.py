"""Booking patterns by weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulytics.functions.dates import weekday_number
from menulytics.operators.cleaning import INGEST_BOOKINGS_SQL

NO_SHOW_STATES = ("No-show", "Cancelled")


def booking_summary(current: DataFrame) -> DataFrame:
    """Per site and weekday of the reserved slot: bookings, covers, no-shows
    with cancellations, covers per booking and the no-show rate in percent."""
    dated = current.where(F.col("booking_datetime").isNotNull())
    df = dated.groupBy("site_id", "day_of_week", weekday_number("booking_datetime").alias("weekday_no")).agg(
        F.count(F.lit(1)).alias("booking_count"),
        F.sum(F.coalesce(F.col("covers").cast("long"), F.lit(0))).alias("total_covers"),
        F.count_if(F.col("status").isin(*NO_SHOW_STATES)).alias("no_show_count"))
    return df.select("site_id", "day_of_week", "weekday_no", "booking_count", "total_covers", "no_show_count",
                     (F.col("total_covers") / F.col("booking_count")).alias("avg_covers_per_booking"),
                     (F.col("no_show_count") / F.col("booking_count") * F.lit(100.0)).alias("no_show_rate_pct"))


def seat_utilization(current: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site, weekday and hour: covers booked on an average and on the busiest
    date, alone and as shares of the site's seats.

    The average runs over the site's dates of that weekday with a booking at any
    hour, so quiet hours count on busy days.  Covers are first summed per date and
    hour, and dates are counted from those sums."""
    kept = current.where(F.col("booking_datetime").isNotNull() & ~F.coalesce(F.col("status").isin(*NO_SHOW_STATES), F.lit(False)))
    hourly = kept.groupBy("site_id", "day_of_week", F.to_date("booking_datetime").alias("date"), F.hour("booking_datetime").alias("hour")).agg(
        F.sum(F.coalesce(F.col("covers").cast("long"), F.lit(0))).alias("covers"))
    dates = hourly.groupBy("site_id", "day_of_week").agg(F.count_distinct("date").alias("dates"))
    df = (hourly.groupBy("site_id", "day_of_week", "hour").agg(F.sum("covers").alias("covers"), F.max("covers").alias("peak_covers"))
          .join(dates, ["site_id", "day_of_week"]).join(sites.select("site_id", "seats"), "site_id", "left"))
    average, share = F.col("covers") / F.col("dates"), lambda covers: F.when(F.col("seats") > 0, covers / F.col("seats"))
    return df.select("site_id", "day_of_week", "hour", average.alias("avg_covers"), "peak_covers",
                     share(average).alias("avg_seat_share"), share(F.col("peak_covers")).alias("peak_seat_share"))


# ---------------------------------------------------------------- reference SQL

SEAT_UTILIZATION_SQL = f"""
WITH kept AS (
  SELECT site_id, day_of_week, CAST(booking_datetime AS DATE) AS date, CAST(hour(booking_datetime) AS INTEGER) AS hour,
         coalesce(covers, 0) AS covers
  FROM ({INGEST_BOOKINGS_SQL}) WHERE booking_datetime IS NOT NULL AND coalesce(status, '') NOT IN ('No-show', 'Cancelled')),
dates AS (SELECT site_id, day_of_week, count(DISTINCT date) AS n FROM kept GROUP BY ALL),
hours AS (SELECT site_id, day_of_week, hour, sum(covers) AS covers, max(covers) AS peak
          FROM (SELECT site_id, day_of_week, date, hour, sum(covers) AS covers FROM kept GROUP BY ALL) GROUP BY ALL)
SELECT h.site_id, h.day_of_week, h.hour, h.covers / d.n AS avg_covers, CAST(h.peak AS BIGINT) AS peak_covers,
       CASE WHEN s.seats > 0 THEN h.covers / d.n / s.seats END AS avg_seat_share, CASE WHEN s.seats > 0 THEN h.peak / s.seats END AS peak_seat_share
FROM hours h JOIN dates d ON d.site_id = h.site_id AND d.day_of_week = h.day_of_week LEFT JOIN sites s ON s.site_id = h.site_id"""

BOOKING_SUMMARY_SQL = f"""
WITH current AS ({INGEST_BOOKINGS_SQL})
SELECT site_id, day_of_week, CAST(isodow(booking_datetime) AS INTEGER) AS weekday_no, count(*) AS booking_count,
       CAST(sum(coalesce(covers, 0)) AS BIGINT) AS total_covers,
       count(*) FILTER (WHERE status IN ('No-show', 'Cancelled')) AS no_show_count,
       sum(coalesce(covers, 0)) / count(*) AS avg_covers_per_booking,
       count(*) FILTER (WHERE status IN ('No-show', 'Cancelled')) / count(*) * 100 AS no_show_rate_pct
FROM current WHERE booking_datetime IS NOT NULL GROUP BY ALL"""
