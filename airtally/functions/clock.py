"""Event time as integer seconds, minutes and days since the Unix epoch (1970-01-01 UTC).

Timelines are computed on these integers and converted to timestamps and dates only for output,
so results are independent of the session time zone.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 1440
HOURS_PER_DAY = 24

_EPOCH = datetime.date(1970, 1, 1)

# The only accepted timestamp format is yyyy-MM-dd HH:mm:ss.
_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-[01]\d-[0-3]\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
)
_EPOCH_MILLIS_PATTERN = r"^\d{1,18}\z"


def event_epoch_seconds() -> Column:
    """Parse ``eventdate`` and ``eventtime`` into epoch seconds, or null if invalid."""
    text = F.concat("eventdate", F.lit(" "), "eventtime")
    since_epoch = text.try_cast("timestamp_ntz") - F.lit(str(_EPOCH)).cast(
        "timestamp_ntz"
    )
    return F.when(text.rlike(_TIMESTAMP_PATTERN), since_epoch.cast("long"))


def has_valid_time() -> Column:
    """Return whether the event has a valid timestamp."""
    return event_epoch_seconds().isNotNull()


def indexed_epoch_millis() -> Column:
    """Parse the collector's ``indextime`` as epoch milliseconds, or null if not all digits."""
    indextime = F.col("indextime")
    return F.when(indextime.rlike(_EPOCH_MILLIS_PATTERN), indextime.try_cast("long"))


def period_index(epoch_time: Column | str, period_length: int) -> Column:
    """Return the index of the ``period_length``-unit time bucket containing ``epoch_time``."""
    return F.floor(_to_column(epoch_time) / period_length)


def epoch_minute_to_timestamp(minute: Column | str) -> Column:
    """Convert an epoch minute to the timestamp at which it starts."""
    return F.timestamp_seconds(_to_column(minute) * SECONDS_PER_MINUTE)


def epoch_day_to_date_col(day: Column | str = "day") -> Column:
    """Convert an epoch day column to a date column."""
    return F.date_from_unix_date(_to_column(day).cast("int"))


def date_to_epoch_day(date: datetime.date) -> int:
    """Convert a date to an epoch day."""
    return (date - _EPOCH).days


def epoch_day_to_date(day: int) -> datetime.date:
    """Convert an epoch day to a date."""
    return _EPOCH + datetime.timedelta(days=day)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
