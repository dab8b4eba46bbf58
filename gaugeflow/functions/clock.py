"""Epoch time arithmetic and timestamp formatting, independent of the session time zone.

Sensors can report any 64-bit value as a time. Arithmetic returns null on overflow, so a single
out-of-range reading cannot fail a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone used to name the sensor network's hourly reports and archive directories.
NETWORK_TIMEZONE = "Asia/Shanghai"


def shift_time(time: Column | str, amount: int) -> Column:
    return F.try_add(time, F.lit(amount).cast("bigint"))


def floor_to(time: Column | str, step: int, offset: int = 0) -> Column:
    """Round down to `offset` plus a multiple of `step`. Also handles negative times."""
    return F.try_subtract(time, F.pmod(shift_time(time, -offset), F.lit(step)))


def watermark_ms(max_event_time_s: Column | str, delay_s: int) -> Column:
    """Return the watermark: the last millisecond before `max_event_time_s - delay_s`."""
    return shift_time(
        F.try_multiply(shift_time(max_event_time_s, -delay_s), F.lit(1000)), -1
    )


def format_day(timestamp: Column | str, timezone: str) -> Column:
    """Format a timestamp as `yyyy-MM-dd` in `timezone`."""
    return F.substring_index(_format_local_time(timestamp, timezone), " ", 1)


def format_hour(timestamp: Column | str, timezone: str = NETWORK_TIMEZONE) -> Column:
    """Format a timestamp as `yyyy-MM-dd--HH` in `timezone`."""
    day_and_hour = F.substring_index(_format_local_time(timestamp, timezone), ":", 1)
    return F.replace(day_and_hour, F.lit(" "), F.lit("--"))


def format_timestamp(timestamp: Column | str, timezone: str = "UTC") -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss.SSS` in `timezone`."""
    millis = F.lpad(
        F.pmod(F.unix_millis(timestamp), F.lit(1000)).cast("string"), 3, "0"
    )
    return F.concat(_format_local_time(timestamp, timezone), F.lit("."), millis)


def _format_local_time(timestamp: Column | str, timezone: str) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss` in `timezone`. `date_format` would use the session's zone."""
    seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, timezone))
    return F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    ).cast("string")
