"""Column expressions: identifier extraction, key typing and time parsing.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from eventrecon.functions.messages import (
    field_value,
    key_class,
    na_to_null,
    typed_key,
    with_id_fields,
)
from eventrecon.functions.times import iso_to_utc

__all__ = [
    "field_value",
    "key_class",
    "na_to_null",
    "typed_key",
    "with_id_fields",
    "iso_to_utc",
]
