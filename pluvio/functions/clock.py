"""Wall-clock arithmetic that does not depend on the session time zone.

Readings carry local wall-clock times without a zone (``timestamp_ntz``).
Several Spark functions quietly route such values through the session zone
(``date_trunc`` returns a zoned timestamp and moves 02:30 to 03:00 on a spring
clock change; ``timestamp_diff`` and casts to ``timestamp`` shift as well).
The helpers below only use operations that are zone-free on ``timestamp_ntz``:
``hour``/``minute``/``cast('date')``, adding day-time intervals, and
``make_timestamp(..., 'UTC')``.  Anchors (``as_of``, bucket origins) are
resolved once on the Python side and enter plans as literals, so Catalyst
folds them and pushes the resulting bounds into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time of day as stored by the service: HH:mm:ss with an optional fraction of
# one to six digits, hour 00-23, minute and second 00-59.  It ends with \z, as
# $ would also match before a final line end.
TIME_OF_DAY_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(\.[0-9]{1,6})?\z"

MINUTES_PER_DAY = 1440


def parse_wall_clock(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Parse a zone-less wall-clock timestamp given as text or datetime.

    ``"now"`` is the current wall clock in UTC and ``"now@Europe/Warsaw"`` the
    current wall clock of that zone; either is read once, when the plan is built.
    """
    if isinstance(value, str) and value.strip().lower().startswith("now"):
        _, _, zone = value.strip().partition("@")
        return dt.datetime.now(ZoneInfo(zone or "UTC")).replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            raise ValueError("wall-clock values carry no zone")
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip().replace("T", " "))


def parse_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def format_wall_clock(value: dt.datetime) -> str:
    text = value.strftime("%Y-%m-%d %H:%M:%S")
    if value.microsecond:
        text += f".{value.microsecond:06d}"
    return text


def ntz_lit(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal (string cast: no zone is involved)."""
    return F.lit(format_wall_clock(parse_wall_clock(value))).cast("timestamp_ntz")


def date_lit(value: str | dt.date) -> Column:
    return F.lit(parse_date(value).isoformat()).cast("date")


def truncate(value: dt.datetime, unit: str) -> dt.datetime:
    """Truncate a wall-clock datetime to 'minute', 'hour' or 'day'."""
    if unit == "minute":
        return value.replace(second=0, microsecond=0)
    if unit == "hour":
        return value.replace(minute=0, second=0, microsecond=0)
    if unit == "day":
        return value.replace(hour=0, minute=0, second=0, microsecond=0)
    raise ValueError(f"unknown unit {unit!r}")


def minute_of_day(value: dt.datetime) -> int:
    return value.hour * 60 + value.minute


def minute_label(minutes: int) -> str:
    """Label of a minute of the day as HH:mm:ss (wrapping at midnight)."""
    minutes %= MINUTES_PER_DAY
    return f"{minutes // 60:02d}:{minutes % 60:02d}:00"


def minutes_since(ts: Column, origin: dt.datetime) -> Column:
    """Whole minutes from ``origin`` (a whole minute) to ``ts`` truncated to the minute.

    Built from the calendar day and the hour and minute fields, all zone-free
    on ``timestamp_ntz``; the seconds of ``ts`` are dropped, which is the
    truncation to the minute.
    """
    days = F.datediff(ts.cast("date"), date_lit(origin.date()))
    return days * F.lit(MINUTES_PER_DAY) + F.hour(ts) * 60 + F.minute(ts) - F.lit(minute_of_day(origin))


def add_minutes(ts: Column, minutes: Column | int) -> Column:
    """``ts + minutes`` on ``timestamp_ntz`` (interval arithmetic, zone-free)."""
    m = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), m.cast("int"))


def wall_label(ts: Column) -> Column:
    """HH:mm:ss of a ``timestamp_ntz`` (seconds without fraction)."""
    return F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts))


def truncate_hour(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` column to the hour without zone effects."""
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def truncate_minute(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` column to the minute without zone effects."""
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts), F.minute(ts))


def valid_time(time: Column) -> Column:
    """True when a stored time of day is a valid HH:mm:ss[.ffffff]."""
    return F.coalesce(time.rlike(TIME_OF_DAY_PATTERN), F.lit(False))


def time_of_day_minutes(time: Column) -> Column:
    """Minute of the day of a stored time text; NULL when absent or invalid.

    One regular-expression match validates the text; the fixed-width hour and
    minute fields are then read with ``substring``.
    """
    minutes = F.substring(time, 1, 2).try_cast("int") * 60 + F.substring(time, 4, 2).try_cast("int")
    return F.when(valid_time(time), minutes)


def time_of_day_seconds(time: Column) -> Column:
    """Seconds since midnight of a stored time text, with its fraction, as decimal(11,6)."""
    seconds = F.substring(time, 7, 9).try_cast("decimal(8,6)")
    total = (time_of_day_minutes(time) * 60).cast("decimal(11,6)") + seconds
    return F.when(valid_time(time), total.cast("decimal(11,6)"))


def time_label(ts: Column) -> Column:
    """Time of day of a ``timestamp_ntz`` as HH:mm:ss plus the fraction without trailing zeros."""
    return F.substring_index(ts.cast("string"), " ", -1)


def wall_as_utc_instant(ts: Column) -> Column:
    """Read a ``timestamp_ntz`` as a UTC instant (``timestamp``), independent of the session zone."""
    return F.make_timestamp(
        F.year(ts),
        F.month(ts),
        F.dayofmonth(ts),
        F.hour(ts),
        F.minute(ts),
        F.date_part(F.lit("SECOND"), ts),
        F.lit("UTC"),
    )


def ntz_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock value, counted as if in UTC."""
    return F.unix_micros(wall_as_utc_instant(ts))


def instant_to_utc_wall(instant: Column) -> Column:
    """The UTC wall clock of an instant, as ``timestamp_ntz`` (session-zone independent)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def to_wall_clock(instant: Column, zone: Column | str) -> Column:
    """Local wall clock of an instant in an IANA zone, following its clock changes."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), z, instant_to_utc_wall(instant))


def _iso_text(ts: Column) -> Column:
    """yyyy-MM-ddTHH:mm:ss of a ``timestamp_ntz``, plus six fraction digits when the fraction is not zero.

    Spark's string cast drops trailing zeros of the fraction; the digits are
    padded back so the text spells the microseconds as they were sent.
    """
    text = ts.cast("string")
    padded = F.concat(F.substring_index(text, ".", 1), F.lit("."), F.rpad(F.substring_index(text, ".", -1), 6, "0"))
    return F.regexp_replace(F.when(text.contains("."), padded).otherwise(text), " ", "T")


def iso_instant_text(instant: Column) -> Column:
    """ISO-8601 text of an instant in UTC, ending in Z, with its microseconds when not zero."""
    return F.concat(_iso_text(instant_to_utc_wall(instant)), F.lit("Z"))


def iso_wall_text(ts: Column) -> Column:
    """ISO-8601 text of a wall-clock value without a zone suffix, with its microseconds when not zero."""
    return _iso_text(ts)


def micros_to_ntz(micros: Column) -> Column:
    """The wall-clock value that :func:`ntz_micros` counts as ``micros``."""
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def to_instant(ts: Column, zone: Column | str) -> Column:
    """The instant of a wall-clock value in an IANA zone.

    A time that a clock change repeats means its first pass; one that it skips is
    read with the offset before the change.
    """
    z = F.lit(zone) if isinstance(zone, str) else zone
    return wall_as_utc_instant(F.convert_timezone(z, F.lit("UTC"), ts))
