"""Date and timestamp expressions in the shop's local wall-clock time.

Timestamps have no time zone. Functions such as `to_timestamp`, `date_trunc` and `timestampdiff` are avoided
because they convert through the session time zone, shifting values that fall in a daylight-saving gap.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the format yyyy-MM-dd H:mm.
_INVOICE_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}\z"
_SATURDAY = 5

UNDATED_PARTITION = "undated"


def parse_invoice_time(text: Column) -> Column:
    """Parse a yyyy-MM-dd H:mm timestamp, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_INVOICE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def time_literal(text: str | None) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.lit(text).cast("timestamp_ntz")


def invoice_day() -> Column:
    """Return `invoice_date` cast to a date."""
    return F.col("invoice_date").cast("date")


def invoice_month() -> Column:
    """Return `invoice_date` truncated to the first day of the month."""
    return F.trunc(invoice_day(), "month")


def month_partition() -> Column:
    """Return the month partition value as yyyy-MM, or `UNDATED_PARTITION` if `invoice_date` is null."""
    return F.coalesce(
        invoice_day().cast("string").substr(1, 7), F.lit(UNDATED_PARTITION)
    )


def is_weekend(day: Column) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return F.weekday(day) >= _SATURDAY


def is_one_of_days(column: str, epoch_days: Collection[int]) -> Column:
    """Check whether a date column is in `epoch_days` (days since 1970). Unlike `isin`, this needs one JVM call."""
    date_literals = ", ".join(f"date_from_unix_date({day})" for day in epoch_days)
    return F.expr(f"`{column}` IN ({date_literals})") if epoch_days else F.lit(False)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock time from `start` to `end` in whole seconds."""
    return (end - start).cast("bigint")


def clock_seconds(timestamp: Column) -> Column:
    """Return the seconds since a fixed midnight epoch that precedes all invoice timestamps."""
    return seconds_between(time_literal("0000-12-31 00:00:00"), timestamp)


def time_slot(timestamp: Column, bucket_minutes: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return F.floor(clock_seconds(timestamp) / (bucket_minutes * 60))
