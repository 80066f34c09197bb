"""Queries that run each model on the tables in a data directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.times import utc_midnight_seconds
from touchline.models import (
    affinity,
    forecast,
    lift,
    markov,
    response,
    segments,
    touch_rates,
)
from touchline.operators.queries import effective_attribution
from touchline.sources.tables import read_creatives, read_events, read_logs

# Predictive models are trained on data before this UTC date and evaluated on data on or after it.
DEFAULT_CUTOFF = datetime.date(2025, 4, 7)


def markov_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in purchase probability when each creative is removed."""
    return markov.removal_effects(*read_logs(spark, data_dir))


def fitted_creative_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each creative's purchases per impression."""
    return touch_rates.fit_creative_rates(*read_logs(spark, data_dir))


def learned_touch_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each purchase's credit across its impressions using fitted creative, position and recency effects."""
    return touch_rates.learned_touch_credit(
        *read_logs(spark, data_dir), read_creatives(spark, data_dir)
    )


def incremental_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of each advertiser's attributed purchases would not have happened without the ads."""
    return lift.incremental_lift(*read_logs(spark, data_dir))


def click_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the click probability of each impression at or after the cutoff."""
    return response.predict_clicks(
        *read_logs(spark, data_dir), utc_midnight_seconds(cutoff)
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each known user-advertiser pair's purchase probability for the week after the cutoff."""
    return response.purchase_propensity(
        *read_logs(spark, data_dir), utc_midnight_seconds(cutoff)
    )


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six segments by activity."""
    return segments.segment_users(*read_logs(spark, data_dir))


def advertiser_affinity(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend the five new advertisers that each user is most likely to engage with."""
    return affinity.suggest_advertisers(
        read_events(spark, data_dir), utc_midnight_seconds(cutoff)
    )


def attribution_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return forecast and actual attributed event counts for the seven days starting at the cutoff."""
    return forecast.forecast_attributions(
        effective_attribution(spark, data_dir), cutoff
    )
