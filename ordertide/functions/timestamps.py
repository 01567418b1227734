"""Time expressions: strict UTC parsing and the text forms the jobs write."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: date, space or 'T', time, optional fraction, optional 'Z' or +HH:MM offset.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"


_OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"


def utc_instant(text: Column) -> Column:
    """Any timestamp text Spark reads, as an instant; text without an offset counts as UTC."""
    return F.try_to_timestamp(F.when(text.rlike(_OFFSET_PATTERN), text).otherwise(F.concat(text, F.lit("Z"))))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse timestamp text as UTC; any other text (junk, epoch digits) gives null, never an error.

    Text without an offset is read as UTC whatever the session time zone (a 'Z' is
    added before parsing); text with an offset is converted to UTC.
    """
    return F.when(text.rlike(TIMESTAMP_TEXT_PATTERN), utc_instant(text))


def _utc_wall_clock(ts: Column) -> Column:
    """Shift an instant so that formatting it in the session time zone shows its UTC time."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def run_time(now: Column | None = None) -> Column:
    """The run's clock reading: one value for the whole query, or a pinned one."""
    return now if now is not None else F.current_timestamp()


def iso_utc_text(ts: Column) -> Column:
    """ISO 8601 text of a UTC instant, with microseconds and a 'Z' suffix."""
    return F.date_format(_utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def plain_datetime_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus '.ffffff' only when the fraction is not zero."""
    wall = _utc_wall_clock(ts)
    whole = F.date_format(wall, "yyyy-MM-dd HH:mm:ss")
    fraction = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.when(ts.isNull(), None).when(
        fraction == 0, whole).otherwise(F.concat(whole, F.lit("."), F.date_format(wall, "SSSSSS")))


def utc_day(ts: Column) -> Column:
    """The UTC date of an instant."""
    return F.to_date(_utc_wall_clock(ts))


def utc_month(ts: Column) -> Column:
    """The first moment of an instant's UTC month."""
    wall = _utc_wall_clock(ts)
    return F.make_timestamp(F.year(wall), F.month(wall), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed seconds from ``earlier`` to ``later``, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
