"""Calendar-day and numeric coercions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_calendar_date(value: Column | str, fmt: str | None = None) -> Column:
    """Calendar day of a timestamp as stored (no zone shift), or of ISO / formatted text.

    A ``TIMESTAMP_NTZ`` is cut to its wall-clock day, so 23:59:59.999999 stays on its day.
    Text that does not parse fails the job under ANSI mode.
    """
    c = F.col(value) if isinstance(value, str) else value
    return F.to_date(c, fmt) if fmt else F.to_date(c)


def to_double(value: Column | str) -> Column:
    """Coerce to a 64-bit float; a non-number fails the job under ANSI mode."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("double")
