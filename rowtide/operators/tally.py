"""Collect row count metrics during a write, without an extra pass over the data."""

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

# Maps metric names to integer SQL aggregates, e.g. ``{"guests": "count_if(customerno IS NULL)"}``.
MetricExpressions = Mapping[str, str]


class ObservedMetrics:
    """Metrics collected by an ``Observation`` while an action runs on ``rows``.

    They are exact if there is no downstream shuffle, because Spark counts each result task once.
    """

    def __init__(self, rows: DataFrame, measures: MetricExpressions):
        self._source = rows
        self._names = list(measures)
        self._values = expr(f"array({', '.join(measures.values())}) AS measured")
        self._observation = Observation()
        self.rows = rows.observe(self._observation, self._values)

    def result(self) -> dict[str, int]:
        """Return the metric values by name. Call this after the action has finished."""
        try:
            observed = self._observation.get
        except Py4JJavaError:
            # Spark prunes a stage with no output rows along with its metrics, so recompute them.
            observed = self._source.agg(self._values).first()
        return dict(zip(self._names, observed["measured"]))
