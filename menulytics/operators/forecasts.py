"""Forecasts of the units each menu item will sell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def demand_forecast(clean_lines: DataFrame, menu: DataFrame, days: int = 28, least_days: int = 35, weight: float = 1.0) -> DataFrame:
    """Daily units of every menu item for the ``days`` after its site's last
    order date, and for the last ``days`` up to it as a test.

    The lines are read several times; lines already summed per item and date
    give the same forecasts for less work.

    A forecast is the item's mean on that weekday, drawn towards its mean over all
    days as if ``weight`` more such weekdays had brought that: a few quiet weeks
    then say less than many.  Dates without a sale count as 0.  Test dates are
    forecast from the dates before them only.  Sites whose last order date lies
    under ``least_days`` after their first have no rows."""
    lines = clean_lines.withColumn("sale_date", F.to_date("order_ts"))
    spans = (lines.groupBy("site_id").agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
             .where(F.date_diff("last", "first") >= least_days).withColumn("known", F.date_sub("last", days)))
    daily = lines.where("matched").groupBy("site_id", "item_name", "sale_date").agg(F.sum("qty").alias("actual_units"))
    weekdays = (daily.join(spans, "site_id").groupBy("site_id", "item_name", F.dayofweek("sale_date").alias("weekday"))
                .agg(F.sum(F.when(F.col("sale_date") <= F.col("known"), F.col("actual_units"))).alias("units_known"),
                     F.sum("actual_units").alias("units_all")))
    items = weekdays.groupBy("site_id", "item_name").agg(F.sum("units_known").alias("item_known"), F.sum("units_all").alias("item_all"))
    dates = F.explode(F.sequence(F.date_add("known", 1), F.date_add("last", days))).alias("sale_date")
    rows = (menu.select("site_id", "item_name").join(spans, "site_id").join(items, ["site_id", "item_name"], "left")
            .select("*", dates).withColumn("weekday", F.dayofweek("sale_date"))
            .join(weekdays, ["site_id", "item_name", "weekday"], "left").join(daily, ["site_id", "item_name", "sale_date"], "left"))
    is_test = F.col("sale_date") <= F.col("last")
    learned = lambda name: F.coalesce(F.when(is_test, F.col(f"{name}_known")).otherwise(F.col(f"{name}_all")), F.lit(0))
    n_days = F.date_diff(F.when(is_test, F.col("known")).otherwise(F.col("last")), "first") + 1
    n_weekdays = F.floor((n_days - 1 - F.pmod(F.col("weekday") - F.dayofweek("first"), F.lit(7))) / 7) + 1
    forecast = (learned("units") + weight * learned("item") / n_days) / (n_weekdays + weight)
    return rows.select("site_id", "item_name", "sale_date", is_test.alias("is_test"),
                       F.when(is_test, F.coalesce("actual_units", F.lit(0))).alias("actual_units"), forecast.alias("forecast_units"))
