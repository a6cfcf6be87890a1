"""Report date ranges and local-time column helpers.

Reports are asked for whole local days. A range from day ``first`` to day ``last`` covers the epoch
milliseconds from 00:00:00.000 of ``first`` to 23:59:59.000 of ``last`` inclusive, in a given time
zone. The last 999 ms of the final day fall outside by convention; ``full_last_second=True`` closes
that gap. Bounds are computed once on the driver and enter plans as literals, so Catalyst pushes
them into the Parquet scan of the raw millisecond column.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def as_date(value: date | datetime | str | None, name: str = "date") -> date | None:
    """Accept a date, a datetime (its date is used) or an ISO ``YYYY-MM-DD`` string."""
    if value is None or value == "":
        return None
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    if isinstance(value, str):
        try:
            return date.fromisoformat(value.strip())
        except ValueError as exc:
            raise ValueError(f"{name} must be an ISO date, got {value!r}") from exc
    raise TypeError(f"{name} must be a date or ISO string, got {type(value).__name__}")


def as_month(value: date | datetime | str | None, name: str = "month") -> date | None:
    """Accept a month as a date (any day of it) or a ``YYYY-MM`` / ``YYYY-MM-DD`` string."""
    if isinstance(value, str) and len(value.strip()) == 7:
        value = value.strip() + "-01"
    d = as_date(value, name)
    return None if d is None else d.replace(day=1)


def check_zone(tz: str) -> str:
    try:
        ZoneInfo(tz)
    except Exception as exc:
        raise ValueError(f"unknown time zone {tz!r}") from exc
    return tz


def local_midnight_ms(day: date, tz: str) -> int:
    """Epoch ms of 00:00:00.000 local time on ``day`` in zone ``tz``."""
    return int(datetime.combine(day, time(0), ZoneInfo(tz)).timestamp() * MS_PER_SECOND)


def local_datetime_ms(moment: datetime, tz: str) -> int:
    """Epoch ms of a datetime; a naive datetime is read as local time in ``tz``."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=ZoneInfo(tz))
    return int(moment.timestamp() * MS_PER_SECOND)


def local_date_of(moment: datetime, tz: str) -> date:
    if moment.tzinfo is None:
        return moment.date()
    return moment.astimezone(ZoneInfo(tz)).date()


@dataclass(frozen=True)
class DayRange:
    """Inclusive range of local dates ``first``..``last`` in zone ``tz``.

    A missing bound makes the range empty: reports over it return no rows, never all rows.
    """

    first: date | None
    last: date | None
    tz: str = "UTC"
    full_last_second: bool = False

    @classmethod
    def of(cls, d1, d2, tz: str = "UTC", full_last_second: bool = False) -> DayRange:
        return cls(as_date(d1, "d1"), as_date(d2, "d2"), check_zone(tz), bool(full_last_second))

    @property
    def is_empty(self) -> bool:
        return self.first is None or self.last is None or self.first > self.last

    @property
    def lo(self) -> int | None:
        """00:00:00.000 of the first day, epoch ms."""
        if self.first is None:
            return None
        return local_midnight_ms(self.first, self.tz)

    @property
    def hi(self) -> int | None:
        """23:59:59.000 (or .999 with ``full_last_second``) of the last day, epoch ms."""
        if self.last is None:
            return None
        end = local_midnight_ms(self.last + timedelta(days=1), self.tz)
        return end - 1 if self.full_last_second else end - MS_PER_SECOND

    @property
    def end_exclusive(self) -> int | None:
        """00:00:00.000 of the day after the last day, epoch ms (whole-day series)."""
        if self.last is None:
            return None
        return local_midnight_ms(self.last + timedelta(days=1), self.tz)

    def contains(self, ms: Column | str) -> Column:
        """Inclusive ``lo <= ms <= hi`` test; constant false when a bound is missing."""
        if self.is_empty:
            return F.lit(False)
        return _col(ms).between(F.lit(self.lo), F.lit(self.hi))

    def covers_whole_days(self, ms: Column | str) -> Column:
        """``ms`` falls on one of the range's local days, midnight to midnight."""
        if self.is_empty:
            return F.lit(False)
        m = _col(ms)
        return (m >= F.lit(self.lo)) & (m < F.lit(self.end_exclusive))

    def days(self) -> list[date]:
        if self.is_empty:
            return []
        return [self.first + timedelta(days=i) for i in range((self.last - self.first).days + 1)]

    def sql_params(self) -> dict:
        """Literal values for the range placeholders of the SQL cross-checks."""
        return {
            "lo": "NULL" if self.lo is None else self.lo,
            "hi": "NULL" if self.hi is None else self.hi,
            "end_ex": "NULL" if self.end_exclusive is None else self.end_exclusive,
            "tz": self.tz,
            "d1": "NULL" if self.first is None else f"DATE '{self.first.isoformat()}'",
            "d2": "NULL" if self.last is None else f"DATE '{self.last.isoformat()}'",
        }


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_wall_ms(ms: Column | str, tz: str) -> Column:
    """Epoch ms shifted by the zone offset, so that UTC arithmetic on it gives local wall time.

    ``from_utc_timestamp`` applies the zone's rules (including daylight saving) and
    ``unix_millis`` reads the result back without consulting the session time zone.
    """
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(_col(ms)), F.lit(tz)))


def local_date(ms: Column | str, tz: str) -> Column:
    """Local calendar date of an epoch-ms column in zone ``tz``."""
    return F.date_from_unix_date(F.floor(local_wall_ms(ms, tz) / F.lit(MS_PER_DAY)).cast("int"))


def local_hour(ms: Column | str, tz: str) -> Column:
    """Local hour 0..23 of an epoch-ms column."""
    return F.floor(F.pmod(local_wall_ms(ms, tz), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def local_month(ms: Column | str, tz: str) -> Column:
    """First day of the local calendar month of an epoch-ms column."""
    return F.trunc(local_date(ms, tz), "month")


def iso_weekday(d: Column) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return (F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)) + F.lit(1)).cast("int")


def week_monday(d: Column) -> Column:
    """Monday of the week holding date ``d``."""
    return F.date_sub(d, iso_weekday(d) - F.lit(1))
