"""Lenient reading of report times written as ``yyyy-MM-dd HH:mm:ss`` text.

The feed's report time is read the way a lenient date parser reads a prefix:
optional blanks, three dash-separated numbers, one space, then three
colon-separated numbers each after optional blanks; anything after the
seconds is ignored. Out-of-range clock fields roll over, so ``24:10:00`` is
ten past midnight. The hour and minute come from the numbers, while the
report *day* is the raw text before the first space, never normalised:
``2024-3-5`` and ``2024-03-05`` are different days.

A record whose time cannot be read is kept with null day, minute and slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A clock number: ASCII digits, leading zeros allowed, value at most 2147483647.
# Short ones match at the first alternative.
_CLOCK_NUMBER = (
    "(?:[0-9]{1,9}|0*(?:[0-9]{1,9}|1[0-9]{9}|20[0-9]{8}|21[0-3][0-9]{7}|214[0-6][0-9]{6}"
    "|2147[0-3][0-9]{5}|21474[0-7][0-9]{4}|214748[0-2][0-9]{3}|2147483[0-5][0-9]{2}"
    "|21474836[0-3][0-9]|214748364[0-7]))(?![0-9])"
)
# A readable report time, clock numbers in range; group 1 is the clock
# ``h:m:s``, possibly with blanks after each colon.
VALID_TIME_PATTERN = (
    r"^[ \t]*[0-9]+-[ \t]*[0-9]+-[ \t]*[0-9]+ "
    rf"[ \t]*({_CLOCK_NUMBER}:[ \t]*{_CLOCK_NUMBER}:[ \t]*{_CLOCK_NUMBER})"
)
# A day text that can be a calendar date.
ISO_DAY_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

SECONDS_PER_DAY = 86400
INT_MAX = 2147483647
# Width of a report slot in minutes, and how far slots are shifted early.
SLOT_MINUTES = 5
SLOT_SHIFT = 1


def with_clock(df: DataFrame, ts_col: str) -> DataFrame:
    """Add time_valid, day, second_of_day, minute_of_day and slot read from ``ts_col``.

    ``time_valid`` is true when the text is a readable time whose clock
    numbers are at most 2147483647; the other columns are null otherwise.
    The steps are separate projections so that each is evaluated once per
    row, not once per column that uses it.
    """
    ts = F.col(ts_col)
    # The pattern is matched once; casts pass over the blanks before a number.
    staged = df.withColumn("_clock", F.regexp_extract(ts, VALID_TIME_PATTERN, 1))
    staged = staged.withColumn("time_valid", F.coalesce(F.col("_clock") != "", F.lit(False)))
    h, m, s = (F.substring_index(F.substring_index("_clock", ":", i), ":", -1).try_cast("long") for i in (1, 2, 3))
    staged = staged.withColumn("_h", h).withColumn("_m", m).withColumn("_s", s)
    second_of_day = F.when(
        F.col("time_valid"),
        F.pmod(F.col("_h") * 3600 + F.col("_m") * 60 + F.col("_s"), F.lit(SECONDS_PER_DAY)),
    ).cast("int")
    staged = staged.withColumn("second_of_day", second_of_day)
    minute_of_day = F.floor(F.col("second_of_day") / 60).cast("int")
    return (
        staged.withColumn("day", F.when(F.col("time_valid"), F.substring_index(ts, " ", 1)))
        .withColumn("minute_of_day", minute_of_day)
        .withColumn("slot", slot_of_minute(F.col("minute_of_day")))
        .drop("_clock", "_h", "_m", "_s")
    )


def slot_of_minute(minute_of_day: Column) -> Column:
    """Five-minute slot of a minute of day, shifted one minute early.

    Slot 0 is 00:00-00:03, slot 1 is 00:04-00:08 and 23:59 alone is slot 288,
    so a day has 289 slots.
    """
    return F.floor((minute_of_day + SLOT_SHIFT) / SLOT_MINUTES).cast("int")


def calendar_day(day: Column) -> Column:
    """The day text as a date when it is a real ``yyyy-MM-dd`` date, else null."""
    # Of texts of this form a cast reads the same dates as a date format, in a fraction of the time.
    return F.when(day.rlike(ISO_DAY_PATTERN), day.try_cast("date"))


def event_time(date: Column, second_of_day: Column) -> Column:
    """Timestamp without zone: ``date`` plus ``second_of_day`` seconds."""
    return F.make_timestamp_ntz(
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        F.floor(second_of_day / 3600),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, two timestamps without zone.

    Computed from calendar days and seconds of day, so the result never
    depends on the session time zone (a zone's daylight-saving gap would
    otherwise move wall-clock times that fall inside it).
    """

    def second_of_day(ts: Column) -> Column:
        return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts))

    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return days * 86400 + (second_of_day(end) - second_of_day(start)).cast("long")
