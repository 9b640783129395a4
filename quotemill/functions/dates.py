"""Calendar arithmetic, in Python and on columns. None of it depends on the session's time zone."""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    dayofmonth,
    explode,
    format_string,
    inline,
    isnotnull,
    lit,
    month,
    pmod,
    regexp_replace,
    sequence,
    struct,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
    year,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# The provider writes the day of a request as DD-MM-YYYY.
_REQUEST_DATE = r"\A([0-9]{2})-([0-9]{2})-((?!0000)[0-9]{4})\z"


def utc_today() -> date:
    return datetime.now(UTC).date()


def parse_instant(text: str) -> datetime:
    """An ISO time, which is read as UTC if it names no zone."""
    return _ensure_timezone(datetime.fromisoformat(text))


def report_day(logical_date: date) -> date:
    """The day that the run of `logical_date` loads: the one before, which is complete by then."""
    return logical_date - timedelta(days=1)


def days_between(first: date, last: date) -> list[date]:
    """The days from `first` to `last`, both included."""
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def shifted_days(days: Iterable[date], offsets: Sequence[int]) -> list[date]:
    """The distinct days that lie one of `offsets` from one of `days`, as far as the calendar reaches."""
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return [
        date.fromordinal(ordinal)
        for ordinal in sorted(ordinals)
        if 1 <= ordinal <= date.max.toordinal()
    ]


def date_literal(day: date) -> Column:
    """`day` as a column. A plain literal passes through Java's old calendar, which lacks ten days of 1582."""
    return lit(day.isoformat()).cast("date")


def explode_date_range(first: Column | date, last: Column | date) -> Column:
    """Generate one row per day from `first` to `last`, both included; none if `last` is earlier."""
    first, last = lit(first), lit(last)
    return explode(when(first <= last, sequence(first, last)))


def utc_date(instant: Column | str) -> Column:
    """The day on which `instant` falls in UTC."""
    micros = unix_micros(instant)
    whole_days = (micros - pmod(micros, lit(MICROS_PER_DAY))) / MICROS_PER_DAY
    return date_from_unix_date(whole_days.cast("int"))


def utc_midnight(day: Column) -> Column:
    """The instant at which `day` begins in UTC."""
    return timestamp_micros(unix_date(day).cast("long") * MICROS_PER_DAY)


def hours_since(day: Column | str, moment: datetime) -> Column:
    """Hours from 00:00 UTC on `day` to `moment`, which is read as UTC if it names no zone."""
    micros = (_ensure_timezone(moment) - datetime.fromtimestamp(0, UTC)) // timedelta(
        microseconds=1
    )
    return (
        lit(micros) - unix_date(day).cast("long") * MICROS_PER_DAY
    ) / MICROS_PER_HOUR


def format_request_date(day: Column | str) -> Column:
    """`day` written DD-MM-YYYY, as a request to the provider names it."""
    parts = (dayofmonth(day), month(day), year(day))
    return when(isnotnull(day), format_string("%02d-%02d-%04d", *parts))


def parse_request_date(text: Column) -> Column:
    """The date written exactly DD-MM-YYYY; null for any other text and for days that do not exist."""
    iso_text = regexp_replace(text, _REQUEST_DATE, "$3-$2-$1")
    return when(text.rlike(_REQUEST_DATE), iso_text.try_cast("date"))


def explode_periods(day: str, *periods: str) -> Column:
    """Generate (`period`, `period_start`) for each of 'day', 'week' (from Monday) and 'month' asked for."""
    starts = {
        period: col(day) if period == "day" else trunc(day, period)
        for period in periods
    }
    pairs = [
        struct(lit(p).alias("period"), start.alias("period_start"))
        for p, start in starts.items()
    ]
    return inline(array(*pairs))


def _ensure_timezone(moment: datetime) -> datetime:
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)
