"""Customer segmentation using k-means on order count, units purchased and spend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, lit, log1p

from rowtide.functions.columns import all_not_null
from rowtide.functions.money import total_value
from rowtide.session import cached, truncate_lineage

_MEASURES = ("orders", "units", "spend")


def compute_customer_measures(order_lines: DataFrame) -> DataFrame:
    """Aggregate purchase lines into distinct order count, units and spend per customer."""
    purchases = order_lines.filter(
        all_not_null("customerno", "transactionno")
        & (col("quantity") > 0)
        & (col("price") >= 0)
    )
    return purchases.groupBy("customerno").agg(
        count_distinct("transactionno").alias("orders"),
        F.sum("quantity").alias("units"),
        total_value().alias("spend"),
    )


def segment_customers(
    order_lines: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each customer's measures and ``segment`` from the lowest-cost k-means run.

    The measures are heavy-tailed, so they are log-transformed and standardized before clustering.
    """
    customers = truncate_lineage(compute_customer_measures(order_lines))
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    log_features = customers.withColumn(
        "logs", array_to_vector(array(*map(log1p, _MEASURES)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    with cached(scaler.fit(log_features).transform(log_features)) as scaled_features:
        kmeans = KMeans(k=num_segments, predictionCol="segment", maxIter=100, tol=0.01)
        models = (kmeans.setSeed(seed).fit(scaled_features) for seed in range(num_runs))
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_features).select(*customers.columns, "segment")
