"""Text to instants, dates and wall-clock times, as native Spark expressions.

Source systems export times as text in several forms. Parsing accepts exactly
two families and turns everything else into null:

* ISO 8601: ``yyyy-MM-dd`` then ``T`` or a space, ``HH:mm:ss``, an optional
  fraction and an optional ``Z`` or ``+HH:MM``/``-HH:MM`` offset. Text without
  an offset is UTC.
* ``MM/dd/yyyy HH:mm``, month first, always UTC.

Impossible dates or times (``2024-13-45 25:61:00``) and padded text give null.
Each accepted form is rewritten to ISO text carrying an explicit offset and
then cast, so results never depend on the session time zone. Fractions keep
microseconds; finer digits are cut.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
ISO_OFFSET_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"
US_MINUTE = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})\z"

ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """Parse time text to a TIMESTAMP instant; unparseable text gives null."""
    s = _col(c)
    # Only longer text can hold a fraction of more than six digits.
    cut = F.when(F.length(s) > 26, F.regexp_replace(s, r"(\.\d{6})\d+", "$1")).otherwise(s)
    iso_text = F.when(s.rlike(ISO_OFFSET_SUFFIX), cut).otherwise(F.concat(cut, F.lit("Z")))
    us_text = F.concat(
        F.regexp_extract(s, US_MINUTE, 3), F.lit("-"),
        F.regexp_extract(s, US_MINUTE, 1), F.lit("-"),
        F.regexp_extract(s, US_MINUTE, 2), F.lit(" "),
        F.regexp_extract(s, US_MINUTE, 4), F.lit(":"),
        F.regexp_extract(s, US_MINUTE, 5), F.lit(":00Z"),
    )
    text = F.when(s.rlike(ISO_INSTANT), iso_text).when(s.rlike(US_MINUTE), us_text)
    return text.try_cast("timestamp")


def is_unparseable_instant(c: Column | str) -> Column:
    """True for non-null text that :func:`parse_instant` cannot read."""
    s = _col(c)
    return s.isNotNull() & parse_instant(s).isNull()


def parse_calendar_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` or ``M/d/yyyy`` naming a real calendar date; else null."""
    s = _col(c)
    us_text = F.concat(
        F.regexp_extract(s, US_DATE, 3), F.lit("-"),
        F.lpad(F.regexp_extract(s, US_DATE, 1), 2, "0"), F.lit("-"),
        F.lpad(F.regexp_extract(s, US_DATE, 2), 2, "0"),
    )
    text = F.when(s.rlike(ISO_DATE), s).when(s.rlike(US_DATE), us_text)
    return text.try_cast("date")


def is_unparseable_date(c: Column | str) -> Column:
    s = _col(c)
    return s.isNotNull() & parse_calendar_date(s).isNull()


def to_wall_clock(instant: Column | str, zone: Column | str) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of an instant in a zone.

    ``zone`` must already be a name Spark accepts (see
    :func:`ledgerlint.functions.zones.with_safe_zone`); a null zone gives null.
    The instant is first rendered in UTC, which is why every entry point pins
    the session time zone to UTC.
    """
    return F.convert_timezone(F.lit("UTC"), _col(zone), _col(instant).cast("timestamp_ntz"))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date or wall-clock time."""
    return F.trunc(F.to_date(_col(c)), "month")
