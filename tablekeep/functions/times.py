"""Date and time arithmetic on `timestamp_ntz` values, independent of the session time zone.

`date_trunc`, `unix_timestamp` and `timestamp_diff` first convert these values to the session time
zone, which shifts times in a daylight saving gap. These expressions use wall-clock time only.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: datetime) -> Column:
    """Return `value` as a `timestamp_ntz` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_utc_ntz(ts: Column) -> Column:
    """Convert a time-zone-aware `timestamp` to a `timestamp_ntz` in UTC."""
    since_epoch = F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(ts)
    return timestamp_literal(datetime(1970, 1, 1)) + since_epoch


def to_whole_seconds(ts: Column) -> Column:
    """Return whole seconds since 0001-01-01. The offset is positive, so truncation rounds down."""
    return (ts.cast("timestamp_ntz") - timestamp_literal(datetime.min)).cast("long")


def from_whole_seconds(seconds: Column) -> Column:
    """Convert seconds since 0001-01-01 to a `timestamp_ntz`; the inverse of `to_whole_seconds`."""
    return timestamp_literal(datetime.min) + seconds.cast("interval second")


def seconds_between(start_ts: Column, end_ts: Column) -> Column:
    """Return the elapsed time from `start_ts` to `end_ts` in fractional seconds."""
    return (end_ts.cast("timestamp_ntz") - start_ts.cast("timestamp_ntz")).cast(
        "decimal(20,6)"
    )


def at_hour(day: Column, hour: Column | int = 0) -> Column:
    """Return the timestamp at the start of `hour` on `day`."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hour))


def day_of(ts: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return (F.col(ts) if isinstance(ts, str) else ts).cast("date")


def truncate_to_hour(ts: Column) -> Column:
    """Truncate `ts` to the start of its hour."""
    return at_hour(day_of(ts), F.hour(ts))


def week_start(ts: Column | str) -> Column:
    """Return the Monday on or before the date of `ts`."""
    return F.date_sub(day_of(ts), F.weekday(day_of(ts)))


def is_weekend(day: Column | str) -> Column:
    """Return whether `day` is a Saturday or a Sunday."""
    return F.weekday(day) >= 5


def parse_bound_date(bound: Column) -> Column:
    """The date with which an interval bound begins, or null if it begins with none."""
    return F.regexp_extract(bound, r"\A\d{4}-\d{2}-\d{2}", 0).try_cast("date")
