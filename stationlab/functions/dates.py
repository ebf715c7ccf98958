"""Timestamp text of station readings.

``DATE`` is written ``yyyy-MM-ddTHH:mm:ss`` in the station's local standard time. It is
used as written: no zone conversion, and a month is its first seven characters. A
value of any other form fails the job rather than being dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Lower-case English day names, Monday first (the order of Spark's weekday()).
DAY_NAMES = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def observed_at(c: Column | str = "DATE") -> Column:
    """DATE parsed strictly as a zone-less timestamp; any other form raises."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.to_timestamp_ntz(c, F.lit(DATE_FORMAT))).otherwise(
        _refused(c)).cast("timestamp_ntz")


def _refused(c: Column) -> Column:
    return F.raise_error(F.concat(F.lit("DATE is not yyyy-MM-ddTHH:mm:ss: "), F.coalesce(c, F.lit("NULL"))))


def checked_date(c: Column | str = "DATE") -> Column:
    """The DATE text itself, after checking it is a valid yyyy-MM-ddTHH:mm:ss timestamp.

    An impossible date fails with ANSI mode off too, where Spark alone would read it as NULL.
    """
    c = _col(c)
    return F.when(observed_at(c).isNotNull(), c).otherwise(_refused(c).cast("string"))


def month_key(c: Column | str = "DATE") -> Column:
    """'yyyy-MM' of a strictly checked DATE, taken as written."""
    return F.substring(checked_date(c), 1, 7)


def year_of(c: Column | str = "DATE") -> Column:
    """The first four characters of DATE as an integer (NULL when they are not digits)."""
    return F.substring(_col(c), 1, 4).try_cast("int")


def day_name(ts: Column | str) -> Column:
    """Lower-case English day name of a timestamp, taken as written (no zone shift)."""
    d = F.to_date(_col(ts))
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.weekday(d) + 1)


def is_weekend(ts: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(F.to_date(_col(ts))) >= 5
