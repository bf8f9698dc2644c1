"""Machine learning jobs on the order lines and the change log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.functions.clock import epoch_ms, epoch_ms_to_timestamp
from rowtide.models import deletion, demand, recommendations, segments, volume
from rowtide.session import truncate_lineage
from rowtide.sources.archive import Archive


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchase frequency, quantity and monetary value."""
    return segments.segment_customers(Archive(spark, data_dir).export())


def product_recommendations(
    spark: SparkSession, data_dir: str, training_cutoff: str = "2024-05-01"
) -> DataFrame:
    """Recommend ten products per customer, training on purchases before the cutoff date."""
    purchases = recommendations.filter_purchases(Archive(spark, data_dir).export())
    training_df = purchases.filter(col("day") < date.fromisoformat(training_cutoff))
    return recommendations.recommend(training_df)


def demand_forecast(
    spark: SparkSession, data_dir: str, first_week: str = "2024-04-22"
) -> DataFrame:
    """Forecast four weeks of demand per product from a given Monday, alongside actual demand."""
    return demand.forecast_demand(
        Archive(spark, data_dir).export(), date.fromisoformat(first_week)
    )


def line_deletion_model(
    spark: SparkSession,
    data_dir: str,
    score_from: str = "2024-05-01",
    score_until: str = "2024-05-25",
) -> DataFrame:
    """Predict the probability of deletion within a week for order lines inserted in a period."""
    examples = truncate_lineage(
        deletion.build_labeled_examples(Archive(spark, data_dir).envelopes())
    )
    inserted_ms = col("inserted_ms")
    start_ms = epoch_ms(score_from)
    # Avoid label leakage: train only on lines whose outcome was known before the scoring period.
    training_df = examples.filter(inserted_ms < start_ms - deletion.HORIZON_MS)
    scoring_df = examples.filter(
        (inserted_ms >= start_ms) & (inserted_ms < epoch_ms(score_until))
    )
    probability = (
        deletion.DeletionModel.fit(training_df).probability().alias("probability")
    )
    return scoring_df.select(
        "id",
        epoch_ms_to_timestamp(inserted_ms).alias("inserted_at"),
        "deleted",
        probability,
    )


def change_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hourly change volume against its baseline, flagging outages and bulk operations."""
    return volume.flag_anomalous_hours(
        volume.hourly_volume(Archive(spark, data_dir).envelopes())
    )
