"""Data quality rules applied between bronze and silver."""

from rowtide.operators.expectations import QualityGate, Rule
from rowtide.schemas import OPERATIONS, ROW_FIELDS

# Guest orders have no customer number, so it is the only nullable field.
REQUIRED_FIELDS = tuple(name for name in ROW_FIELDS if name != "customerno")

_NOT_A_DELETE = "op IS DISTINCT FROM 'd'"


def _not_null(field: str, applies_to: str = "true") -> Rule:
    return Rule(f"valid_{field}", f"{field} IS NOT NULL", applies_to)


KNOWN_OP = Rule("known_op", f"op IN {tuple(OPERATIONS)}")
HAS_TIME = Rule("has_time", "source_ts_ms IS NOT NULL")

# The eight not-null rules, applied to every row.
COMPLETE_ROW_GATE = QualityGate(tuple(_not_null(field) for field in REQUIRED_FIELDS))

# The same rules as the pipeline applies them: deletes often carry only the key, so only need an id.
REQUIRED_FIELDS_GATE = QualityGate(
    tuple(
        _not_null(name, "true" if name == "id" else _NOT_A_DELETE)
        for name in REQUIRED_FIELDS
    )
)

# Rules a record must pass to be merged into silver.
VALID_CHANGE_GATE = QualityGate((*REQUIRED_FIELDS_GATE.rules, KNOWN_OP, HAS_TIME))

# Rules a record must pass to appear in its row's change history, regardless of its values.
KEYED_CHANGE_GATE = QualityGate((_not_null("id"), KNOWN_OP, HAS_TIME))

# Rules for after-only mode, where deletes are not exempt and any other op is treated as an upsert.
AFTER_ONLY_CHANGE_GATE = QualityGate((*COMPLETE_ROW_GATE.rules, HAS_TIME))


def silver_gate(after_only: bool = False) -> QualityGate:
    """Return the quality gate to apply before merging into silver."""
    return AFTER_ONLY_CHANGE_GATE if after_only else VALID_CHANGE_GATE
