"""Forecasts of daily attributed events."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
)

from touchline.functions.times import utc_date
from touchline.operators.attribution import REPORT_KEY
from touchline.session import materialize

# Half-life of the exponential decay weights used to estimate a series' level.
_HALF_LIFE_DAYS = 14


def forecast_attributions(
    attributions: DataFrame,
    start_date: datetime.date,
    history_weeks: int = 4,
    horizon_days: int = 7,
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` counts for each day of the horizon, beginning at ``start_date``.

    A forecast is the series' recent level times a weekday factor. Most series are too sparse to
    estimate their own weekly seasonality, so the factors are pooled across all series. Series
    with no attributions in the history window are omitted.
    """
    history_days = 7 * history_weeks
    offset, actual = col("offset"), col("actual")
    daily_counts = materialize(
        attributions.groupBy(
            *REPORT_KEY,
            datediff(utc_date("event_timestamp"), lit(start_date)).alias("offset")
        )
        .agg(count("*").alias("actual"))
        .filter(offset.between(-history_days, horizon_days - 1))
    )
    weekday_totals = dict(
        daily_counts.filter(offset < 0).groupBy(pmod(offset, 7)).sum("actual").collect()
    )
    weekday_factor = lit(
        [weekday_totals.get(weekday, 0) + 1.0 for weekday in range(7)]
    )[pmod(offset, 7)]

    series_window = Window.partitionBy(*REPORT_KEY)
    weight = when(offset < 0, F.pow(2.0, offset / _HALF_LIFE_DAYS))
    level = F.sum(weight * actual).over(series_window) / F.sum(
        weight * weekday_factor
    ).over(series_window)
    return (
        daily_counts.groupBy(*REPORT_KEY)
        .agg(
            map_from_entries(collect_list(struct(offset, actual))).alias("days"),
            F.min(offset).alias("first"),
        )
        .filter("first < 0")
        .withColumn(
            "offset", explode(sequence(lit(-history_days), lit(horizon_days - 1)))
        )
        .withColumn("actual", coalesce(try_element_at("days", offset), lit(0)))
        .withColumn("forecast", level * weekday_factor)
        .filter(offset >= 0)
        .select(
            *REPORT_KEY,
            date_add(lit(start_date), offset).alias("day"),
            actual,
            "forecast"
        )
    )
