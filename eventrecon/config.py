"""Run parameters and shared constants."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

UTC = dt.timezone.utc

# Text values that mean "no value" in identifier fields and CSV pages:
# the empty string and the usual NA spellings.
NA_WORDS = ("", "null", "None", "NA", "nan", "N/A")

# Identifier fields carried by install-check log messages, in report order.
ID_FIELDS = ("payment_account_id", "user_id", "unified_id", "device_id")

DEFAULT_PHRASE = "install_create_vector_check"
DEFAULT_EVENT = "install_create"
DEFAULT_KEY = "payment_account_id"

# Labels of the matched report.
BOTH = "both"
LEFT_ONLY = "left_only"
RIGHT_ONLY = "right_only"


def utc(*args: int) -> dt.datetime:
    """A timezone-aware UTC datetime, so Spark literals never depend on the JVM zone."""
    return dt.datetime(*args, tzinfo=UTC)


@dataclass(frozen=True)
class ReconcileParams:
    """One reconciliation run.

    The log window is ``[as_of - hours, as_of]`` with both ends included.  The
    warehouse side keeps rows whose ``date`` is on or after ``since_date``
    (by default the UTC date of the window start), of event type ``event``,
    with a positive key, and no older than the earliest log row of the window.
    ``streams`` holds stream ids; ``max_rows`` optionally keeps only the newest
    rows of the window.
    """

    as_of: dt.datetime
    hours: int = 24
    streams: tuple[str, ...] = ()
    phrase: str = DEFAULT_PHRASE
    event: str = DEFAULT_EVENT
    key: str = DEFAULT_KEY
    node: str | None = None
    max_rows: int | None = None
    since_date: dt.date | None = None
    fields: tuple[str, ...] = field(default=ID_FIELDS)

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            object.__setattr__(self, "as_of", self.as_of.replace(tzinfo=UTC))
        if self.hours < 0:
            raise ValueError("hours must not be negative")
        if self.max_rows is not None and self.max_rows < 0:
            raise ValueError("max_rows must not be negative")
        object.__setattr__(self, "streams", tuple(self.streams))

    @property
    def window_start(self) -> dt.datetime:
        return self.as_of - dt.timedelta(hours=self.hours)

    @property
    def date_bound(self) -> dt.date:
        """First warehouse ``date`` that is read: the UTC date of the window start."""
        if self.since_date is not None:
            return self.since_date
        return self.window_start.astimezone(UTC).date()

    def with_(self, **changes) -> "ReconcileParams":
        return replace(self, **changes)
