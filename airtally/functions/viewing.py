"""Event codes and the rules for crediting viewing time to spans of a device's timeline."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.functions.clock import MINUTES_PER_DAY

# Set-top box event codes: standby, power on, channel change, volume key, no signal.
STANDBY = "SSTAND"
WAKE = "SWAKE"
CHANNEL_CHANGE = "SCHANGE"
VOLUME = "SVOL"
NO_SIGNAL = "SNOSIG"

# Maximum interval between events from a powered-on set-top box.
HEARTBEAT_MINUTES = 10


@dataclass(frozen=True)
class CountingRules:
    """The two counting rules that differ between published metrics and warehouse metrics."""

    empty_name_is_channel: bool
    earns_without_code: bool


PUBLISHED_RULES = CountingRules(empty_name_is_channel=True, earns_without_code=True)
WAREHOUSE_RULES = CountingRules(empty_name_is_channel=False, earns_without_code=False)


def is_standby() -> Column:
    """Return whether ``code`` exactly matches the standby code. False for a null code."""
    return F.col("code").eqNullSafe(STANDBY)


def has_mac() -> Column:
    """Return whether the row has a MAC address. Only identified devices count as viewers."""
    return F.col("mac").isNotNull()


def has_channel(rules: CountingRules = PUBLISHED_RULES) -> Column:
    """Return whether ``channel`` is a valid channel name under ``rules``."""
    not_null = F.col("channel").isNotNull()
    return (
        not_null if rules.empty_name_is_channel else not_null & (F.col("channel") != "")
    )


def span_minutes() -> Column:
    """Return the length of a span in minutes."""
    return F.col("end_minute") - F.col("start_minute")


def earned_minutes(
    rules: CountingRules = PUBLISHED_RULES, minutes: Column | None = None
) -> Column:
    """Return the viewing minutes credited to a span, or to ``minutes`` minutes with the same code.

    This is the closed form of the duration rule: a standby minute is credited with the time since
    the previous minute, and any other with the time until the next. On a gap-filled timeline that
    is always one, except where the adjacent minute is missing: in a device's first minute if it is
    standby, and in its last minute if it is not.
    """
    lacks_neighbour = F.when(is_standby(), F.col("is_first")).otherwise(
        F.col("is_last")
    )
    earned = (span_minutes() if minutes is None else minutes) - lacks_neighbour.cast(
        "long"
    )
    if rules.earns_without_code:
        return earned
    return F.when(F.col("code").isNull(), 0).otherwise(earned)


def is_first_span_of_day() -> Column:
    """Return whether a span, already split at midnight, is the viewer's first of the day.

    Timelines have no gaps, so exactly one span matches per viewer and day. Summing the matches
    gives the number of daily viewers without a distinct count.
    """
    return has_mac() & (
        F.col("is_first") | (F.col("start_minute") % MINUTES_PER_DAY == 0)
    )
