"""Column expressions used by the operators: composite keys and text renderers."""

from keyjoin.functions.keys import (
    KEY,
    check_columns,
    key_fingerprint,
    normalized_part,
    text_key,
    tuple_key,
)
from keyjoin.functions.render import (
    bracketed,
    csv_record,
    java_trim,
    quoted_join,
)

__all__ = [
    "KEY",
    "bracketed",
    "check_columns",
    "csv_record",
    "java_trim",
    "key_fingerprint",
    "normalized_part",
    "quoted_join",
    "text_key",
    "tuple_key",
]
