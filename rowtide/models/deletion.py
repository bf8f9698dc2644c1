"""Predict early deletion of order lines using logistic regression on insert-time features."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    desc,
    exp,
    lit,
    log1p,
    nanvl,
    struct,
    zeroifnull,
)

from rowtide.functions.clock import DAY_MS, order_day, utc_day
from rowtide.layers import silver
from rowtide.operators.joins import skew_lookup_join

HORIZON_MS = 7 * DAY_MS


def build_labeled_examples(
    envelopes: DataFrame, horizon_ms: int = HORIZON_MS
) -> DataFrame:
    """Return each id's first insert, labeled by whether it was ``deleted`` within the horizon."""
    changes = silver.keyed_changes(envelopes)
    inserted_ms = col("source_ts_ms").alias("inserted_ms")
    insert = struct(inserted_ms, "date", "price", "quantity", "customerno", "country")
    inserts = (
        changes.filter(col("op") == "c").groupBy("id").agg(F.min(insert).alias("first"))
    )
    inserts = inserts.select("id", "first.*")
    deletes = changes.filter(silver.ORDER.is_delete()).select("id", "source_ts_ms")
    within_horizon = (col("source_ts_ms") - col("inserted_ms")).between(0, horizon_ms)
    deleted_ids = (
        skew_lookup_join(deletes, inserts, "id")
        .filter(within_horizon)
        .select("id")
        .distinct()
    )
    labeled = inserts.join(deleted_ids.withColumn("deleted", lit(True)), "id", "left")
    return labeled.fillna({"deleted": False})


def _build_features(home_country: str | None) -> dict[str, Column]:
    days_since_order = datediff(utc_day("inserted_ms"), order_day())
    features = {
        "log_price": log1p(F.abs("price")),
        "log_quantity": log1p(F.abs(col("quantity").cast("double"))),
        "is_return": col("quantity") < 0,
        "is_guest": col("customerno").isNull(),
        "is_domestic": col("country") == home_country,
        "added_to_older_order": days_since_order > 0,
        "date_unreadable": days_since_order.isNull(),
    }
    return {
        name: nanvl(zeroifnull(value.cast("double")), lit(0.0))
        for name, value in features.items()
    }


@dataclass(frozen=True)
class DeletionModel:
    """A fitted logistic regression model with weights keyed by feature name."""

    home_country: str | None
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> "DeletionModel":
        """Fit the model on labeled examples. With empty input, it always predicts 0.5."""
        top_country = (
            examples.groupBy("country")
            .count()
            .orderBy(desc("count"), "country")
            .first()
        )
        if top_country is None:
            return cls(None, 0.0, {})
        features = _build_features(top_country.country)
        training_data = examples.select(
            array_to_vector(array(*features.values())).alias("features"),
            col("deleted").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.001, tol=1e-4).fit(training_data)
        weights = dict(zip(features, model.coefficients.toArray().tolist()))
        return cls(top_country.country, model.intercept, weights)

    def probability(self) -> Column:
        """Return the deletion probability as a column expression that also works on streams."""
        features = _build_features(self.home_country)
        terms = (weight * features[name] for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))
