"""Entry points that run each report on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import (
    audits,
    billing,
    conversion,
    credit,
    identity,
    orders,
    performance,
    planning,
    quality,
    reach,
    sketches,
)
from touchline.operators.queries import effective_attribution
from touchline.session import new_shared_path
from touchline.sources.tables import (
    read_advertisers,
    read_creatives,
    read_events,
    read_impressions,
    read_logs,
    read_table,
)


def attribution_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events by outcome: attributed, or the reason they were not."""
    return audits.count_event_outcomes(*read_logs(spark, data_dir))


def lookback_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both attribution reports for lookback windows from one hour to 30 days."""
    return audits.lookback_sensitivity(effective_attribution(spark, data_dir))


def dedupe_range_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and attributed clicks for deduplication windows from none to one hour."""
    return audits.dedupe_range_sensitivity(*read_logs(spark, data_dir))


def reports_as_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both attribution reports as of the end of each delivery week."""
    logs = read_logs(spark, data_dir)
    return audits.reports_as_of(*logs, audits.get_delivery_sundays(*logs))


def attribution_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attributed events and users by advertiser, event type and week, with all subtotals."""
    return performance.rollup(effective_attribution(spark, data_dir))


def creative_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each advertiser's creatives by attribution performance."""
    return performance.creative_performance(*read_logs(spark, data_dir))


def campaign_cost_per_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's media spend per attributed purchase."""
    return performance.campaign_cost_per_purchase(
        *read_logs(spark, data_dir),
        read_creatives(spark, data_dir),
        read_advertisers(spark, data_dir)
    )


def attribution_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the lag from impression to attributed event."""
    return performance.lag_percentiles(effective_attribution(spark, data_dir))


def click_or_view_through_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each purchase as click-through, view-through or organic."""
    return performance.click_or_view_through(
        *read_logs(spark, data_dir), read_advertisers(spark, data_dir)
    )


def cross_advertiser_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by the advertiser whose ad the buyer saw last."""
    return performance.cross_advertiser_last_touch(*read_logs(spark, data_dir))


def post_purchase_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report impressions served within a week after the user's purchase."""
    return performance.post_purchase_impressions(*read_logs(spark, data_dir))


def purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the impressions that led to each purchase."""
    return credit.purchase_journeys(*read_logs(spark, data_dir))


def multi_touch_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each creative's purchase credit under four attribution models."""
    return credit.multi_touch_credit(*read_logs(spark, data_dir))


def time_decay_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each creative's purchase credit under time-decay attribution."""
    return credit.time_decay_credit(*read_logs(spark, data_dir))


def top_channel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advertiser's ten most common channel sequences before a purchase."""
    return credit.top_channel_paths(
        *read_logs(spark, data_dir), read_creatives(spark, data_dir)
    )


def shapley_channel_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's Shapley share of its advertiser's purchase rate."""
    return credit.shapley_channel_credit(
        *read_logs(spark, data_dir), read_creatives(spark, data_dir)
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each funnel stage: impression, click, visit and purchase."""
    return conversion.funnel(*read_logs(spark, data_dir))


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of users who have not yet purchased, by days since their first impression."""
    return conversion.time_to_first_purchase(*read_logs(spark, data_dir))


def frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase probability by number of exposures."""
    return conversion.frequency_response(*read_logs(spark, data_dir))


def exposure_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly activity for user cohorts defined by week of first exposure."""
    return conversion.exposure_cohorts(*read_logs(spark, data_dir))


def rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each advertiser's exact daily, seven-day and cumulative reach."""
    return reach.rolling_reach(read_impressions(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of shared users for each advertiser pair."""
    return reach.audience_overlap(read_impressions(spark, data_dir))


def frequency_cap_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose impressions in 24 hours exceed the advertiser's frequency cap."""
    return reach.frequency_cap_breaches(
        read_impressions(spark, data_dir), read_advertisers(spark, data_dir)
    )


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per feed and delivery day."""
    return quality.feed_profile(
        *read_logs(spark, data_dir),
        read_advertisers(spark, data_dir),
        read_creatives(spark, data_dir)
    )


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event ids and classify them by cause."""
    return quality.event_id_conflicts(read_events(spark, data_dir))


def suspicious_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose clicks look automated."""
    return quality.suspicious_clickers(*read_logs(spark, data_dir))


def event_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drops and spikes in each advertiser's daily event volume."""
    return quality.volume_anomalies(read_events(spark, data_dir))


def approx_count_of_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the attributed users report using fixed memory per output row."""
    return sketches.estimate_users(effective_attribution(spark, data_dir))


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily audience sketches and estimate weekly and overall reach from them."""
    path = new_shared_path(spark, "audience-summaries")
    sketches.daily_audience_summaries(read_impressions(spark, data_dir)).write.parquet(
        path
    )
    return sketches.rollup_reach(spark.read.parquet(path))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag from impression to attributed event, across advertisers."""
    return sketches.estimate_lag_quantiles(effective_attribution(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shared and combined reach for each advertiser pair."""
    return sketches.estimate_overlap(read_impressions(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with at least 0.1% of all impressions, such as crawlers and placeholder ids."""
    return sketches.find_heavy_hitters(read_impressions(spark, data_dir))


def sampled_attribution_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run attribution on a deterministic 10% sample of users."""
    return sketches.sampled_preview(*read_logs(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each linked browser or device id to a person."""
    return identity.resolve_persons(read_table(spark, data_dir, "user_links"))


def cross_device_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both attribution reports per person rather than per device."""
    return identity.cross_device_reports(
        *read_logs(spark, data_dir), identity_clusters(spark, data_dir)
    )


def report_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many days it takes for all of a day's attributions to be delivered."""
    return billing.report_maturity(*read_logs(spark, data_dir))


def reports_net_of_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both attribution reports with and without suspected bots."""
    return billing.net_reports(
        effective_attribution(spark, data_dir), suspicious_clickers(spark, data_dir)
    )


def new_and_repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each advertiser's attributed purchases into first-time and repeat purchases."""
    return billing.new_and_repeat_purchases(*read_logs(spark, data_dir))


def daypart_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report performance by hour of week in the advertiser's time zone, for ad scheduling."""
    return planning.daypart_performance(
        *read_logs(spark, data_dir), read_advertisers(spark, data_dir)
    )


def frequency_cap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions saved and attributions at risk under daily frequency caps from 1 to 20."""
    return planning.frequency_cap_sensitivity(*read_logs(spark, data_dir))


def exclusive_channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users an advertiser reaches exclusively through each channel."""
    return planning.exclusive_channel_reach(
        read_impressions(spark, data_dir), read_creatives(spark, data_dir)
    )


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report untracked orders and tracked purchases with no matching order, per advertiser and day."""
    ad_orders = read_table(spark, data_dir, "ad_orders")
    return orders.reconcile_orders(
        read_events(spark, data_dir), ad_orders, new_shared_path(spark, "discrepancies")
    )


def return_on_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the order value of each campaign's attributed purchases with its media spend."""
    ad_orders = read_table(spark, data_dir, "ad_orders")
    return orders.return_on_ad_spend(
        *read_logs(spark, data_dir), ad_orders, read_creatives(spark, data_dir)
    )
