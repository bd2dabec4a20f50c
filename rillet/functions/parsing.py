"""Strict parsing of exported text into typed values.

Exports hold the same value in many spellings. These expressions accept exactly the
documented form and give null for anything else instead of guessing; none of them
raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign followed by decimal digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# month/day/four-digit year, month and day with one or two digits.
US_DATE_TEXT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
# month/day/year hh:mm:ss AM|PM on a 12-hour clock.
US_TIMESTAMP_12H_TEXT = (
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2}) (AM|PM)\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_as_null(c: Column | str) -> Column:
    """The text itself, or null when it is the empty string."""
    return F.nullif(_col(c), F.lit(""))


def strict_int(c: Column | str) -> Column:
    """32-bit integer from text that is an optional sign and digits, else null.

    ``'07'`` gives 7; ``'3.0'``, ``' 3'``, ``'NA'`` and values outside 32 bits give null.
    """
    text = _col(c)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def strict_bool(c: Column | str) -> Column:
    """True or false from ``'true'``/``'false'`` in any letter case, else null."""
    lowered = F.lower(_col(c))
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def _parse_utc(text: Column, layout: str) -> Column:
    """Parse ``text`` laid out as ``layout`` as a UTC wall-clock instant, else null.

    An explicit ``+0000`` offset is appended, so the session time zone plays no part;
    impossible dates and times give null.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{layout} Z"))


def us_date(c: Column | str) -> Column:
    """Midnight UTC of a real calendar date written ``M/d/yyyy``, else null."""
    text = _col(c)
    return F.when(text.rlike(US_DATE_TEXT), _parse_utc(text, "M/d/yyyy"))


def us_timestamp_12h(c: Column | str) -> Column:
    """Wall-clock second of ``M/d/yyyy hh:mm:ss AM`` text, read as UTC; else null.

    Hours run 1 to 12; 12 AM is midnight and 12 PM is noon. Trailing text, other
    layouts and impossible dates or times give null. The regular expression pins the
    layout exactly; one parse then checks the calendar and builds the instant.
    """
    text = _col(c)
    return F.when(text.rlike(US_TIMESTAMP_12H_TEXT), _parse_utc(text, "M/d/yyyy h:mm:ss a"))
