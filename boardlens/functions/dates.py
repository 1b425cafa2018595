"""Day arithmetic on wall-clock times.

Four different notions of "days" are used and they must not be mixed up:

* ``whole_days``: whole 24-hour periods between two times, truncated
  (1 Jan 18:00 to 3 Jan 09:00 is 1).
* ``calendar_day_diff``: difference of calendar dates (the same pair gives 2).
* ``floor_days``: floor of the fractional difference (negative values round
  down, so 18 hours before midnight is -1).
* ``fractional_days``: the exact difference as a double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return (micros_between(start, end) / F.lit(MICROS_PER_DAY)).cast("bigint")


def calendar_day_diff(end, start) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def micros_between(start, end) -> Column:
    """Microseconds between two wall-clock times, whatever the session's time zone."""
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("bigint")


def fractional_days(start, end) -> Column:
    """Exact days from ``start`` to ``end`` as a double; may be negative."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_DAY))


def floor_days(start, end) -> Column:
    """Floor of the fractional days from ``start`` to ``end``."""
    diff = micros_between(start, end)
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("bigint")


def midnight(date_col) -> Column:
    """The wall-clock midnight that starts a date."""
    return F.to_timestamp_ntz(_col(date_col))


def finished_late(finished_at, due_date) -> Column:
    """1 when the finish date falls after the due date, 0 when not, NULL if unknown."""
    return (F.to_date(_col(finished_at)) > _col(due_date)).cast("int")


def delay_days(finished_at, due_date) -> Column:
    """Calendar days from the due date to the finish date; negative when early."""
    return F.datediff(F.to_date(_col(finished_at)), _col(due_date))
