"""Named row-level data quality rules for dropping, quarantining and counting invalid rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from rowtide.functions.columns import concat_matching_names
from rowtide.operators.tally import MetricExpressions


@dataclass(frozen=True)
class Rule:
    """A SQL predicate that must be true for every row matching ``applies_to``."""

    name: str
    expects: str
    applies_to: str = "true"

    @property
    def satisfied_sql(self) -> str:
        """A SQL predicate that is true for passing or exempt rows, and false or null otherwise."""
        return f"(({self.expects}) OR ({self.applies_to}) IS NOT TRUE)"

    @property
    def fails_sql(self) -> str:
        """The SQL expression for ``fails``."""
        return f"{self.satisfied_sql} IS NOT TRUE"

    def fails(self) -> Column:
        """Return a boolean column that is true for failing rows. A null expectation is a failure."""
        return expr(self.fails_sql)


@dataclass(frozen=True)
class QualityGate:
    """A set of data quality rules that must all pass for a row to be valid."""

    rules: tuple[Rule, ...]

    @property
    def satisfied_sql(self) -> str:
        """A SQL predicate that is true if a row passes every rule, and false or null otherwise."""
        return " AND ".join(rule.satisfied_sql for rule in self.rules) or "true"

    def passes(self) -> Column:
        """Return a boolean column that is true for rows that pass every rule."""
        return expr(f"({self.satisfied_sql}) IS TRUE")

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter a table or stream to its valid rows. Simple rules are pushed down to the scan."""
        return df.filter(self.satisfied_sql)

    def quarantine(self, df: DataFrame) -> DataFrame:
        """Return the invalid rows, with the names of the rules they fail in ``failed_rules``."""
        failed_rules = concat_matching_names(
            {rule.name: rule.fails() for rule in self.rules}
        )
        return df.filter(~self.passes()).withColumn("failed_rules", failed_rules)

    def report(self, df: DataFrame, *group_by: str) -> DataFrame:
        """Count the ``checked`` and ``failed`` rows for each ``rule`` in a single pass."""
        rule_counts = [
            struct(
                lit(rule.name).alias("rule"),
                expr(f"count_if({rule.applies_to}) AS checked"),
                expr(f"count_if({rule.fails_sql}) AS failed"),
            )
            for rule in self.rules
        ]
        totals = df.groupBy(*group_by).agg(array(*rule_counts).alias("results"))
        return totals.select(*group_by, inline("results"))

    def measures(self, among: str = "true") -> MetricExpressions:
        """Build metric expressions counting rows ``read``, rows ``dropped`` and failures per rule.

        All counts except ``read`` are limited to rows matching the SQL predicate ``among``.
        """
        failure_predicates = {"dropped": f"({self.satisfied_sql}) IS NOT TRUE"}
        failure_predicates |= {rule.name: rule.fails_sql for rule in self.rules}
        counts = {
            name: f"count_if(({among}) AND {predicate})"
            for name, predicate in failure_predicates.items()
        }
        return {"read": "count(*)", **counts}
