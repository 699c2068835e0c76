"""Calendar and time-zone expressions.

Timestamps are instants (Spark ``TIMESTAMP``).  Business days are calendar
days in a zone such as Europe/Paris.  ``from_utc_timestamp`` and
``to_utc_timestamp`` do not depend on the session zone, and neither does the
``unix_date``/``unix_micros`` arithmetic used here, so local days stay right
whatever the session zone is.  Text parsing goes through ``try_to_timestamp``,
which reads wall time in the session zone; entry points pin it to UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_day(ts, zone: str) -> Column:
    """Calendar day (DATE) of an instant in ``zone``."""
    wall = F.unix_micros(F.from_utc_timestamp(_col(ts), zone))
    return F.date_from_unix_date(F.floor(wall / F.lit(MICROS_PER_DAY)).cast("int"))


def local_midnight(day, zone: str) -> Column:
    """Instant of 00:00 local time on ``day`` (a DATE column or a date)."""
    d = F.lit(day) if isinstance(day, dt.date) else _col(day)
    wall = F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))
    return F.to_utc_timestamp(wall, zone)


def day_offset(day, run_day: dt.date) -> Column:
    """Whole calendar days from ``run_day`` to ``day``."""
    return F.datediff(_col(day), F.lit(run_day))


def parse_local_timestamp(text, fmt: str, zone: str, default=None) -> Column:
    """Wall-clock text in ``zone`` to an instant; bad text gives ``default``.

    Requires a UTC session zone (see :func:`stocksense.session.use_utc`).
    """
    parsed = F.to_utc_timestamp(F.try_to_timestamp(_col(text), F.lit(fmt)), zone)
    return parsed if default is None else F.coalesce(parsed, default)


def parse_yyyymmdd_midnight(text, zone: str) -> Column:
    """``yyyyMMdd`` text to local midnight in ``zone``; invalid text is null."""
    t = _col(text)
    d = F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))
    return local_midnight(d, zone)


def yyyymmdd(day: dt.date) -> str:
    return day.strftime("%Y%m%d")


ORDER_TS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})$"


def parse_order_timestamp(text, zone: str) -> Column:
    """Order-stream timestamp text to an instant.

    The text must read ``yyyy-MM-dd``, ``T`` or a space, ``HH:mm:ss.SSS`` and an
    offset (``Z`` or ``+HH:MM``).  Only its first 19 characters count, read as
    wall time in ``zone``; the offset and the milliseconds are ignored.  Any
    other shape, or an impossible date, gives null.
    """
    t = _col(text)
    wall = F.regexp_replace(F.substring(t, 1, 19), "T", " ")
    parsed = F.to_utc_timestamp(F.try_to_timestamp(wall, F.lit("yyyy-MM-dd HH:mm:ss")), zone)
    return F.when(t.rlike(ORDER_TS_SHAPE), parsed)


def utc_now() -> dt.datetime:
    """Current instant as a naive UTC datetime (the form Spark timestamps take here)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def monday_on_or_before(day) -> Column:
    """The Monday of the ISO week holding ``day``."""
    return F.date_trunc("week", _col(day)).cast("date")
