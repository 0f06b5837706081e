"""Top-down forecast of daily demand per category.

A single category's daily sales are too noisy to estimate trend or weekly seasonality. Both are fitted to total demand
instead, and the forecast is allocated by each category's recent share. The full history is used, with exponentially
decaying weights.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions.times import utc
from tallylake.operators.frames import union_all
from tallylake.retail.reports import DAYS_PER_WEEK
from tallylake.retail.sales import SalesTables
from tallylake.storage import materialize

TREND_HALF_LIFE_DAYS = 180
SHARE_HALF_LIFE_DAYS = 90
BASELINE_WEEKS = 8
OUTLIER_RATIO = 2


def forecast_demand(lines: DataFrame, start: date, horizon: int = 28) -> DataFrame:
    """Forecast units per category for ``horizon`` days from ``start``. All sales ``lines`` must precede ``start``."""
    daily = lines.groupBy(
        "category_id", F.datediff("sales_date", F.lit(start)).alias("day")
    ).agg(F.zeroifnull(F.sum("units")).alias("units"))
    daily = materialize(daily, "daily_demand")
    weighted_units = F.sum(_decay_weight(SHARE_HALF_LIFE_DAYS) * F.col("units"))
    share = F.try_divide("recent_units", daily.select(weighted_units).scalar())
    return (
        daily.groupBy("category_id")
        .agg(weighted_units.alias("recent_units"))
        .select(
            "category_id",
            share.alias("share"),
            _forecast_total_units(daily, horizon).scalar().alias("shop"),
        )
        .select("category_id", "share", F.posexplode("shop").alias("day", "shop_units"))
        .select(
            "category_id",
            F.date_add(F.lit(start), F.col("day")).alias("forecast_date"),
            F.greatest(F.col("share") * F.col("shop_units"), F.lit(0.0)).alias(
                "forecast_units"
            ),
        )
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, *, start: date = date(2025, 5, 1)
) -> DataFrame:
    """Forecast each category's daily units sold for the four weeks from ``start``."""
    tables = SalesTables.read(spark, data_dir)
    history = replace(
        tables,
        orders=tables.orders.filter(
            F.col("order_date") < utc(start.year, start.month, start.day)
        ),
    )
    return forecast_demand(history.sold_lines("category_id"), start)


def _decay_weight(half_life: int) -> Column:
    return F.pow(F.lit(2.0), F.col("day") / half_life)


def _replace_outlier_days(totals: DataFrame) -> DataFrame:
    """Replace outliers, such as spikes and closures, with the weekday's median over the same baseline period."""
    weekday_window = Window.partitionBy(
        F.pmod("day", DAYS_PER_WEEK),
        F.floor(F.col("day") / (BASELINE_WEEKS * DAYS_PER_WEEK)),
    )
    median_units = F.median("units").over(weekday_window)
    is_outlier = ~F.try_divide("units", median_units).between(
        1 / OUTLIER_RATIO, OUTLIER_RATIO
    )
    return totals.withColumn(
        "units", F.when(is_outlier, median_units).otherwise(F.col("units"))
    )


def _forecast_total_units(daily: DataFrame, horizon: int) -> DataFrame:
    """Forecast total daily units as a single array: a weighted linear trend times a day-of-week seasonal factor."""
    date_spine = daily.agg(F.min("day").alias("first")).select(
        F.explode(F.sequence("first", F.lit(-1))).alias("day")
    )
    totals = (
        union_all([daily, date_spine])
        .groupBy("day")
        .agg(F.zeroifnull(F.sum("units")).alias("units"))
    )
    totals = _replace_outlier_days(totals)
    weight = _decay_weight(TREND_HALF_LIFE_DAYS)
    day = F.col("day").cast("double")
    units = F.col("units")

    def mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(weight * value), F.sum(F.when(value.isNotNull(), weight))
        )

    weekday_means = [
        mean(F.when(F.pmod(day, DAYS_PER_WEEK) == weekday, units))
        for weekday in range(DAYS_PER_WEEK)
    ]
    model_params = totals.agg(
        mean(day).alias("centre"),
        mean(units).alias("level"),
        # The extra variance term shrinks the slope when the history is much shorter than the forecast horizon.
        (
            (mean(day * units) - mean(day) * mean(units))
            / (mean(day * day) - mean(day) ** 2 + horizon**2)
        ).alias("slope"),
        F.array(*weekday_means).alias("weekday_means"),
    )

    def predict_units(offset: Column) -> Column:
        seasonal_factor = F.coalesce(
            F.try_divide(F.get("weekday_means", offset % DAYS_PER_WEEK), "level"),
            F.lit(1.0),
        )
        return (
            F.col("level") + F.col("slope") * (offset - F.col("centre"))
        ) * seasonal_factor

    return model_params.select(
        F.transform(F.sequence(F.lit(0), F.lit(horizon - 1)), predict_units)
    )
