"""Time text to UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time, 'T' or space separated, optional fraction and zone.
_ISO_TIME = (
    r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*$"
)


def iso_to_utc(text: Column | str) -> Column:
    """Instant of ISO-8601 text; 'Z' and offsets are applied, no zone means UTC.

    Relies on the session time zone being UTC (see ``eventrecon.session``).
    Text that is not a date and time gives null.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp"))
