"""Time conversions: RFC 3339 text, epoch milliseconds, UTC days, durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ripple.functions.text import _col


def epoch_millis(rfc3339: Column | str) -> Column:
    """RFC 3339 time with offset (``2024-01-01T11:00:00.250+01:00``) to epoch ms.

    Fractions beyond milliseconds are truncated; unparsable text gives NULL.
    """
    return F.unix_millis(F.try_to_timestamp(_col(rfc3339)))


def utc_date(millis: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time, as a date."""
    return F.date_from_unix_date(F.floor(_col(millis) / 86_400_000).cast("int"))


def utc_day(millis: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time as ``yyyy-MM-dd`` text."""
    return F.date_format(utc_date(millis), "yyyy-MM-dd")


def duration_seconds(iso: Column | str) -> Column:
    """ISO-8601 duration of days, hours, minutes and seconds to whole seconds.

    ``PT4M13S`` gives 253, ``P1DT2H3M4S`` 93784 and ``PT1.9S`` 1 (fractions are
    dropped).  A missing duration gives 0.
    """
    d = F.coalesce(_col(iso), F.lit(""))

    def part(pattern: str) -> Column:
        return F.coalesce(F.regexp_extract(d, pattern, 1).try_cast("bigint"), F.lit(0))

    days = part(r"^P(?:[^T]*?)(\d+)D")
    hours = part(r"T(?:.*?)(\d+)H")
    minutes = part(r"T(?:.*?)(\d+)M")
    seconds = part(r"T(?:.*?)(\d+)(?:[.,]\d+)?S")
    return (days * 86400 + hours * 3600 + minutes * 60 + seconds).cast("bigint")
