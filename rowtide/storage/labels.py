"""Encoding of partition values as folder names.

Spark's partition folder names do not distinguish empty strings from null and have no limit on
length or character set. The exact value is therefore stored in the data files, and each value is
encoded as a short, unique ASCII label.
"""

from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    replace,
    sha2,
    url_encode,
    when,
)

# Partition label for a table's internal rows, such as a replica's tombstones.
HIDDEN_LABEL = "~hidden"

_NULL = "~null"
_EMPTY = "~empty"
_SHORTENED = "~sha"
_MAX_LENGTH = 160


def encode_label(value: Column) -> Column:
    """URL-encode a value with ``~`` as the escape character, or hash it if it is too long."""
    value = value.cast("string")
    label = url_encode(value)
    for char, escape in (("%", "~"), ("+", "~20"), ("*", "~2A")):
        label = replace(label, lit(char), lit(escape))
    return (
        when(value.isNull(), _NULL)
        .when(value == "", _EMPTY)
        .when(3 * octet_length(value) <= _MAX_LENGTH, label)
        .otherwise(concat(lit(_SHORTENED), sha2(value, 256)))
    )


def is_hashed_label(label: str) -> bool:
    """Return whether the label is a hash, so its value must be read from the data files."""
    return label.startswith(_SHORTENED)


def decode_label(label: str) -> str | None:
    """Decode an unhashed label to its partition value."""
    return {_NULL: None, _EMPTY: ""}.get(label, unquote(label.replace("~", "%")))
