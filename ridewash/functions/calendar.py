"""Calendar labels and trip durations over wall-clock (``timestamp_ntz``) times.

Every expression works on zone-less timestamps, so no daylight-saving shift
ever applies and results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridewash.schema import DURATION_TYPE

# Weekday labels, Sunday first, as the reports print them.
WEEKDAY_LABELS = ("SUN", "MON", "TUES", "WED", "THURS", "FRI", "SAT")
# Month labels, January first.
MONTH_LABELS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_label(ts) -> Column:
    """SUN..SAT of the timestamp's date; NULL for NULL."""
    return F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), F.dayofweek(_col(ts)))


def month_label(ts) -> Column:
    """JAN..DEC of the timestamp's date; NULL for NULL."""
    return F.element_at(F.array(*[F.lit(x) for x in MONTH_LABELS]), F.month(_col(ts)))


def elapsed_micros(start, end) -> Column:
    """``end - start`` in microseconds, dates included."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def clock_micros(start, end) -> Column:
    """``end - start`` in microseconds between the times of day, dates ignored."""
    days = F.datediff(_col(end), _col(start))
    return elapsed_micros(start, end) - days * F.lit(MICROS_PER_DAY)


def micros_to_minutes(d) -> Column:
    """Microseconds to minutes, rounded half away from zero to 2 places.

    Rounds in exact integer arithmetic (hundredths of a minute are 600,000
    microseconds) and only then scales to ``decimal(15,2)``.
    """
    d = _col(d)
    away = d + F.when(d < 0, F.lit(-300_000)).otherwise(F.lit(300_000))
    hundredths = F.call_function("div", away, F.lit(600_000))
    return (hundredths.cast("decimal(17,0)") * F.lit(0.01).cast("decimal(2,2)")).cast(DURATION_TYPE)


def _sql_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_duration(start: str, end: str, basis: str) -> str:
    start, end = _sql_ident(start), _sql_ident(end)
    d = f"timestampdiff(MICROSECOND, {start}, {end})"
    if basis == "clock":
        d = f"({d} - datediff({end}, {start}) * {MICROS_PER_DAY})"
    hundredths = f"({d} + IF({d} < 0, -300000, 300000)) div 600000"
    return f"CAST(CAST({hundredths} AS DECIMAL(17,0)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(15,2))"


def duration_minutes(start, end, basis: str = "clock") -> Column:
    """Trip duration in minutes as ``decimal(15,2)``.

    ``basis="clock"`` compares the times of day only (dates ignored), so a
    trip from 23:50 to 00:10 gives -1420.00; ``basis="elapsed"`` uses the
    real elapsed time.  NULL when either end is NULL.  Given column names,
    the expression is built from one SQL string (one call into the JVM).
    """
    if basis not in ("clock", "elapsed"):
        raise ValueError(f"unknown duration basis {basis!r}")
    if isinstance(start, str) and isinstance(end, str):
        return F.expr(_sql_duration(start, end, basis))
    if basis == "clock":
        d = clock_micros(start, end)
    elif basis == "elapsed":
        d = elapsed_micros(start, end)
    else:
        raise ValueError(f"unknown duration basis {basis!r}")
    return micros_to_minutes(d)
