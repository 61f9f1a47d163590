"""Column expressions with the programme's exact semantics.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text that starts a reward type inside an event payload, and the pattern that reads it.
REWARD_TYPE_PATTERN = r'"reward_type":"([^"]+)"'


def _epoch_ntz() -> Column:
    """The Unix epoch as a zoneless timestamp, for time-zone-free conversions."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def col_or_name(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_exactly(c, value: str) -> Column:
    """True when the column equals value exactly; NULL compares as false, never NULL."""
    return F.coalesce(col_or_name(c) == F.lit(value), F.lit(False))


def count_where(cond: Column) -> Column:
    """Number of rows where cond is true; 0 over no rows (NULL counts as not true)."""
    return F.count(F.when(cond, F.lit(1)))


def share_where(cond: Column) -> Column:
    """Fraction of rows where cond is true; NULL counts as not true and stays in the denominator."""
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


def ratio(num, den) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(col_or_name(num).cast("double"), col_or_name(den).cast("double"))


def money_sum(c) -> Column:
    """Exact sum of an amount in cents, as double; NULLs ignored, NULL if all are NULL."""
    cents = F.round(col_or_name(c) * F.lit(100)).cast("long")
    return (F.sum(cents).cast("decimal(38,0)") / F.lit(100)).cast("double")


def utc_wall_clock(instant) -> Column:
    """An instant (timestamp with zone) as its UTC wall-clock time, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_or_name(instant)), _epoch_ntz())


def utc_date(instant) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(instant))


def _micros_of_day(t: Column) -> Column:
    seconds = F.extract(F.lit("SECOND"), t)
    return (F.hour(t).cast("long") * F.lit(3_600_000_000) + F.minute(t).cast("long")
            * F.lit(60_000_000) + (seconds * F.lit(1_000_000)).cast("long"))


def micros_between(start, end) -> Column:
    """end - start in microseconds, both zoneless timestamps.

    Built from calendar days and time-of-day fields, which are the same in every zone;
    timestamp_diff would first place both values in the session zone and be off by the
    daylight-saving shift when they straddle one.
    """
    s, e = col_or_name(start), col_or_name(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("long")
    return days * F.lit(MICROS_PER_DAY) + _micros_of_day(e) - _micros_of_day(s)


def hours_between(start, end) -> Column:
    """end - start in fractional hours."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def days_between(start, end) -> Column:
    """end - start in fractional days."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_DAY))


def hour_boundaries_between(start, end) -> Column:
    """Clock-hour boundaries crossed from start to end (negative if end is earlier).

    24 times the calendar days between the two dates plus the difference of their hours, so
    00:59 to 01:00 two days later is 49 although only 48 hours and a minute elapse.
    """
    s, e = col_or_name(start), col_or_name(end)
    return F.datediff(F.to_date(e), F.to_date(s)) * F.lit(24) + F.hour(e) - F.hour(s)


def reward_type_from_payload(payload) -> Column:
    """Reward type written as "reward_type":"..." in a text payload.

    '' when the payload does not contain that exact text, NULL when the payload is NULL.
    """
    return F.regexp_extract(col_or_name(payload), REWARD_TYPE_PATTERN, 1)


def reward_key(referral_id, user_id, reward_type) -> Column:
    """Lower-case hex MD5 of 'referral|user|type' (type '' if NULL); NULL if either id is NULL."""
    return F.md5(F.concat(
        col_or_name(referral_id).cast("string"), F.lit("|"),
        col_or_name(user_id).cast("string"), F.lit("|"),
        F.coalesce(col_or_name(reward_type), F.lit(""))))


def monday_of(d) -> Column:
    """The Monday on or before a date (dayofweek is 1 for Sunday, 2 for Monday)."""
    return F.date_sub(col_or_name(d), (F.dayofweek(col_or_name(d)) + F.lit(5)) % F.lit(7))


def normalized_email(c) -> Column:
    """E-mail trimmed and lower-cased, for matching addresses that differ in case or padding."""
    return F.lower(F.trim(col_or_name(c)))


def ntz_literal(value) -> Column:
    """A zoneless timestamp literal from a datetime, date or 'YYYY-MM-DD[ HH:MM:SS]' text.

    Built from text, so neither the Python process's nor the session's time zone shifts it.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if hasattr(value, "isoformat"):
        value = value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")
