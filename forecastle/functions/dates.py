"""Date expressions: vendor bar dates and weekday arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted bar date layouts: ISO date, optionally with a midnight time, or eight digits. The
# patterns end at the end of the text; '$' would also allow a line break there. There is no year 0.
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"
COMPACT_DATE_PATTERN = r"^(?!0000)[0-9]{8}\z"

# A Monday, used as day zero of the business-day count.
_MONDAY_EPOCH = "1970-01-05"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_bar_date(c: str | Column) -> Column:
    """Read a vendor bar date: ``YYYY-MM-DD`` (optionally `` 00:00:00``) or ``YYYYMMDD``.

    Text is not trimmed. Anything else, and impossible dates such as ``0000-00-00`` or
    ``2024-02-30``, gives NULL.
    """
    c = _col(c)
    # A cast reads dates many times faster than a format does.
    dashed = F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"), F.substring(c, 7, 2))
    return F.when(c.rlike(ISO_DATE_PATTERN), F.substring(c, 1, 10).try_cast("date")).when(
        c.rlike(COMPACT_DATE_PATTERN), dashed.try_cast("date")
    )


def is_weekday(c: str | Column) -> Column:
    """True for Monday to Friday."""
    return ~F.dayofweek(_col(c)).isin(1, 7)


def business_day_index(c: str | Column) -> Column:
    """Number of weekdays from a fixed Monday, so consecutive weekdays differ by one.

    Friday to the next Monday is one step. A Saturday or Sunday maps to the index of the
    following Monday.
    """
    days = F.datediff(_col(c), F.lit(_MONDAY_EPOCH).cast("date"))
    return (F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))).cast("long")
