"""Reconcile advertiser orders with tracked purchases and compute return on ad spend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, try_divide

from touchline.functions.times import utc_date
from touchline.operators.attribution import attribute_to_creatives
from touchline.operators.logs import (
    CREATIVE_KEY,
    LONG_TIMESTAMP_EXPR,
    USER_ADVERTISER_KEY,
    PURCHASE,
    complete_rows,
    filter_event_type,
)
from touchline.operators.skew import skew_aware_join

# Join keys for matching orders to purchases. Rows with a null in any key never match.
_ORDER_JOIN_KEYS = [*USER_ADVERTISER_KEY, "timestamp"]


def reconcile_orders(
    events: DataFrame, orders: DataFrame, discrepancy_path: str
) -> DataFrame:
    """Count total and unmatched orders and purchases per advertiser and UTC day, including null groups.

    Each ``untracked_order`` and ``unbacked_purchase`` is written to a new Parquet table at ``discrepancy_path``.
    """
    distinct_purchases = (
        filter_event_type(events, PURCHASE)
        .selectExpr(*USER_ADVERTISER_KEY, LONG_TIMESTAMP_EXPR)
        .distinct()
    )
    distinct_orders = orders.selectExpr(
        *USER_ADVERTISER_KEY, LONG_TIMESTAMP_EXPR, "order_id", "value_cents"
    ).distinct()
    unmatched_orders = skew_aware_join(
        distinct_orders, distinct_purchases, _ORDER_JOIN_KEYS, "anti", sampled=orders
    )
    unmatched_purchases = distinct_purchases.join(
        orders.select(*_ORDER_JOIN_KEYS).distinct(), _ORDER_JOIN_KEYS, "anti"
    )

    def union_with_kind(**dfs_by_kind: DataFrame) -> DataFrame:
        first_df, second_df = (
            df.withColumn("kind", lit(kind)) for kind, df in dfs_by_kind.items()
        )
        return first_df.unionByName(second_df, allowMissingColumns=True)

    discrepancies = union_with_kind(
        untracked_order=unmatched_orders, unbacked_purchase=unmatched_purchases
    )
    discrepancies.write.parquet(discrepancy_path)
    return (
        union_with_kind(order=distinct_orders, purchase=distinct_purchases)
        .unionByName(
            events.sparkSession.read.schema(discrepancies.schema).parquet(
                discrepancy_path
            )
        )
        .groupBy("advertiser_id", utc_date("timestamp").alias("day"))
        .agg(
            expr("count_if(kind = 'order') AS orders"),
            expr("count_if(kind = 'purchase') AS purchases"),
            expr("count_if(kind = 'untracked_order') AS untracked_orders"),
            expr("count_if(kind = 'unbacked_purchase') AS unbacked_purchases"),
            expr(
                "coalesce(sum(value_cents) FILTER (WHERE kind = 'order'), 0) AS order_cents"
            ),
            expr(
                "coalesce(sum(value_cents) FILTER (WHERE kind = 'untracked_order'), 0) AS untracked_cents"
            ),
        )
    )


def return_on_ad_spend(
    events: DataFrame, impressions: DataFrame, orders: DataFrame, creatives: DataFrame
) -> DataFrame:
    """Compute each campaign's attributed purchases, order revenue, media spend and ``roas``.

    Orders are pre-aggregated per second before joining to attributions, so the join is one-to-one.
    """
    order_totals = (
        complete_rows(orders, "order_id", "value_cents")
        .distinct()
        .groupBy(*USER_ADVERTISER_KEY, col("timestamp").alias("event_timestamp"))
        .agg(count("*").alias("orders"), F.sum("value_cents").alias("revenue_cents"))
    )
    attributions = attribute_to_creatives(
        filter_event_type(events, PURCHASE), impressions
    )
    attributions = attributions.join(
        order_totals, [*USER_ADVERTISER_KEY, "event_timestamp"], "left"
    ).withColumn("purchases", lit(1))
    distinct_impressions = (
        complete_rows(impressions, "creative_id")
        .distinct()
        .withColumn("impressions", lit(1))
    )
    metric_aggs = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("purchases", "orders", "revenue_cents")
    ]
    return (
        attributions.unionByName(distinct_impressions, allowMissingColumns=True)
        .groupBy(*CREATIVE_KEY)
        .agg(*metric_aggs, F.sum("impressions").alias("impressions"))
        .join(
            creatives.select("creative_id", "campaign_id", "cpm_cents"),
            "creative_id",
            "left",
        )
        .groupBy("advertiser_id", "campaign_id")
        .agg(
            *metric_aggs,
            expr("sum(impressions * coalesce(cpm_cents, 0)) / 1000 AS spend_cents")
        )
        .withColumn("roas", try_divide("revenue_cents", "spend_cents"))
    )
