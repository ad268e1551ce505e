"""Arithmetic on epoch milliseconds.

Device clocks can report any 64-bit value, so nothing here overflows. Days are UTC days found by integer
division, so no result depends on the time zone of the session or of the machine.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60 * MS_PER_SECOND
MS_PER_DAY = 24 * 60 * MS_PER_MINUTE

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1


def saturating_add(instant: Column | str, delta_ms: int) -> Column:
    """``instant + delta_ms``, stopping at the ends of the 64-bit range. Null stays null."""
    instant = _as_column(instant)
    if delta_ms >= 0:
        return F.when(instant > _LONG_MAX - delta_ms, _LONG_MAX).otherwise(
            instant + delta_ms
        )
    return F.when(instant < _LONG_MIN - delta_ms, _LONG_MIN).otherwise(
        instant + delta_ms
    )


def saturating_elapsed(earlier: Column | str, later: Column | str) -> Column:
    """``later - earlier``, stopping at the end of the 64-bit range. Null if either is null."""
    earlier = _as_column(earlier)
    later = _as_column(later)
    return F.when(
        earlier <= later, F.coalesce(F.try_subtract(later, earlier), F.lit(_LONG_MAX))
    )


def utc_date(instant: Column | str = "timestamp") -> Column:
    """The UTC day of an instant. Instants outside the years 1 to 9999 fall on the nearest day inside."""
    instant = _as_column(instant)
    first_day = _epoch_day(date.min)
    first_ms = F.lit(first_day * MS_PER_DAY)
    last_ms = F.lit(_epoch_day(date.max) * MS_PER_DAY)
    # Counted from the first day, time is never negative, so the division rounds down.
    days = F.call_function(
        "div",
        F.least(F.greatest(instant, first_ms), last_ms) - first_ms,
        F.lit(MS_PER_DAY),
    )
    return F.when(
        instant.isNotNull(), F.date_from_unix_date((days + first_day).cast("int"))
    )


def midnight_ms(day: Column | date) -> Column:
    """The first instant of a UTC day."""
    number = F.lit(_epoch_day(day)) if isinstance(day, date) else F.unix_date(day)
    return number.cast("long") * MS_PER_DAY


def days_between(first: Column, last: Column) -> Column:
    """The array of days from ``first`` to ``last``, both included."""
    return F.transform(
        F.sequence(F.unix_date(first), F.unix_date(last)), F.date_from_unix_date
    )


def lookup_by_day(numbers: Mapping[date, int], day: Column) -> Column:
    """Look up a number for each row's day; null for other days."""
    pairs = (
        F.lit(value)
        for key, number in numbers.items()
        for value in (_epoch_day(key), number)
    )
    return F.create_map(*pairs).cast("map<int, bigint>")[F.unix_date(day)]


def lag_days() -> Column:
    """Days from a row's event day to its ``arrival_date``; negative if the device's clock runs ahead."""
    return F.datediff("arrival_date", utc_date())


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _epoch_day(day: date) -> int:
    return (day - date(1970, 1, 1)).days
