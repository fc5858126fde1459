"""Column expressions shared by the loads and reports.

All are built from Spark's own functions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A race's local start time as sent: two-digit hours, minutes and seconds.
CLOCK_TIME = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})$"
# A lap or session time as sent: minutes, two-digit seconds, three-digit milliseconds.
LAP_TIME = r"^([0-9]+):([0-9]{2})\.([0-9]{3})$"


def _group(text: Column, pattern: str, index: int, type_name: str) -> Column:
    return F.regexp_extract(text, pattern, index).try_cast(type_name)


def full_name(first: Column, last: Column) -> Column:
    """``first last`` with one space; NULL when either part is NULL (unlike concat_ws)."""
    return F.concat(first, F.lit(" "), last)


def base_name(path: Column) -> Column:
    """The last segment of a file path or URI."""
    return F.regexp_extract(path, r"([^/\\]*)$", 1)


def race_timestamp(date: Column, time: Column) -> Column:
    """A race's date and ``HH:mm:ss`` start time as one UTC timestamp.

    NULL when the time is ``\\N``, NULL or not a valid clock time; bad text
    never fails the job (ANSI ``to_timestamp`` would).  The zone is fixed to
    UTC so the result does not depend on the session's time zone.
    """
    hour, minute, second = (_group(time, CLOCK_TIME, i, "int") for i in (1, 2, 3))
    valid = time.rlike(CLOCK_TIME) & date.isNotNull()
    stamp = F.try_make_timestamp(
        F.year(date), F.month(date), F.dayofmonth(date), hour, minute, second, F.lit("UTC")
    )
    return F.when(valid, stamp)


def lap_time_ms(text: Column) -> Column:
    """``m:ss.SSS`` as whole milliseconds (BIGINT); NULL for ``\\N`` or any other text."""
    minutes, seconds, millis = (_group(text, LAP_TIME, i, "bigint") for i in (1, 2, 3))
    return F.when(text.rlike(LAP_TIME), minutes * 60000 + seconds * 1000 + millis)


def era_neutral_points(position: Column) -> Column:
    """Score a top-ten finish the same in every era: 10 for a win down to 1 for tenth."""
    return (F.lit(11) - position).cast("int")


def truncate_to_int(value: Column) -> Column:
    """Whole part of a number, toward zero (8.9 and -8.9 give 8 and -8)."""
    return value.cast("int")
