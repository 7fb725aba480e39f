"""Date and time helpers for timezone-naive timestamps (`timestamp_ntz`).

Several built-in functions, such as `date_trunc` and `timestamp_add`, can convert through the
session time zone. These expressions do not, so daylight saving time never shifts a timestamp.
"""

import calendar
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class Period:
    """The half-open time interval [`start`, `end`), with no upper bound if `end` is None."""

    start: datetime
    end: datetime | None = None

    @classmethod
    def of_days(
        cls,
        start_date: date | None = None,
        end_date: date | None = None,
        run_time: datetime | None = None,
    ) -> "Period":
        """Create a period from an inclusive date range, defaulting to year-to-date at `run_time`."""
        run_date = (run_time or datetime.now()).date()
        start = start_of_day(start_date or date(run_date.year, 1, 1))
        last_day_start = start_of_day(end_date or run_date)
        if start > last_day_start:
            raise ValueError(
                f"start {start.date()} is after end {last_day_start.date()}"
            )
        return cls(start, last_day_start + timedelta(days=1))

    @classmethod
    def of_year(cls, year: int) -> "Period":
        """Create a period covering one calendar year."""
        return cls(datetime(year, 1, 1), datetime(year + 1, 1, 1))


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of `day`."""
    return datetime.combine(day, time.min)


def months_before(timestamp: datetime, months: int) -> datetime:
    """Subtract calendar months, preserving the time and clamping the day to the end of the month."""
    year, month = divmod(timestamp.year * 12 + timestamp.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return timestamp.replace(
        year=year, month=month + 1, day=min(timestamp.day, last_day)
    )


def moment(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def minus_months(timestamp: Column, months: Column) -> Column:
    """Subtract calendar months from a timestamp column, with the semantics of `months_before`."""
    return timestamp - F.make_ym_interval(F.lit(0), months)


def month_number(timestamp: Column | str) -> Column:
    """Return the months since January of year 0. Differences count month boundaries crossed."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_name(month: Column | str) -> Column:
    """Return the full English name for a month number from 1 to 12."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(15)), "MMMM")


def month_label(year: Column | str, month: Column | str) -> Column:
    """Format a year and month as yyyy-MM, for example '2013-07'."""
    return F.format_string("%04d-%02d", year, month)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    day_start = timestamp.cast("date").cast("timestamp_ntz")
    return day_start + F.make_dt_interval(F.lit(0), F.hour(timestamp))


def epoch_ms(timestamp: Column) -> Column:
    """Return whole milliseconds since the Unix epoch."""
    return F.floor((timestamp - moment(EPOCH)).cast("decimal(18,6)") * 1000).cast(
        "long"
    )


def from_epoch_hours(hours: Column) -> Column:
    """Convert hours since the Unix epoch to a timestamp."""
    return moment(EPOCH) + F.make_dt_interval(F.lit(0), hours.cast("int"))
