"""Column expressions shared by the jobs.

All helpers return ``Column`` objects built from Spark's own functions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
# Characters trimmed from both ends of start-time text.
WHITE_SPACE = " \t\n\r\f\u000b"

# Accepted start-time text: a date, an optional time of day with optional
# seconds and up to six fraction digits, and an optional zone that is dropped.
START_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(?:Z|[+-]\d{2}:\d{2})?)?$"
)


def _start_time_shapes() -> list[str]:
    """All texts START_TIME_PATTERN accepts, with each digit written as 9."""
    date = "9999-99-99"
    clocks = ["99:99", "99:99:99"] + ["99:99:99." + "9" * k for k in range(1, 7)]
    zones = ["", "Z", "+99:99", "-99:99"]
    return [date] + [date + sep + c + z for sep in ("T", " ") for c in clocks for z in zones]


START_TIME_SHAPES = _start_time_shapes()


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_start_time(text: str | Column) -> Column:
    """Lenient parse of start-time text into a wall-clock ``timestamp_ntz``.

    Text that does not have the accepted shape, or names a date or time that
    does not exist, gives NULL. The zone suffix is dropped and the written
    wall clock kept. One regular expression checks the shape; the cast checks
    the calendar and drops the zone.
    """
    t = F.trim(col_of(text), F.lit(WHITE_SPACE))
    # Every digit becomes "9"; the text has an accepted shape iff the result is one
    # of START_TIME_SHAPES (the same test as START_TIME_PATTERN, as a hash lookup).
    ok = F.translate(t, "0123456789", "9999999999").isin(START_TIME_SHAPES)
    # The cast needs seconds: "...THH:MM" (then end, Z or an offset) gets ":00".
    no_seconds = (F.length(t) > 10) & (F.substring(t, 17, 1) != F.lit(":"))
    text_with_seconds = F.when(
        no_seconds, F.concat(F.substring(t, 1, 16), F.lit(":00"), F.substring(t, 17, 1_000))
    ).otherwise(t)
    return F.when(ok, text_with_seconds.try_cast("timestamp_ntz"))


def strict_start_time(text: str | Column) -> Column:
    """Like :func:`parse_start_time`, but raises on non-NULL text that does not parse."""
    raw = col_of(text)
    parsed = parse_start_time(raw)
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable start time: "), raw)),
    ).otherwise(parsed)


def micros_between(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, floored over elapsed microseconds.

    23:00 to 01:00 the next day is 0 days; one hour backwards is -1 day.
    """
    d = micros_between(start, end)
    u = F.lit(MICROS_PER_DAY)
    return ((d - F.pmod(d, u)) / u).cast("bigint")


def nan_to_null(c: str | Column) -> Column:
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def finite(c: str | Column) -> Column:
    """True when the double is neither NULL, NaN nor infinite."""
    x = col_of(c)
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf")))
    )


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` as a double, or 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_or_null(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def attach_row(df, one_row, columns=None):
    """Add the columns of a one-row frame to every row of ``df`` as values.

    The row is a single scalar subquery (computed once, then used as a
    constant), not a join: nothing is paired or shuffled.
    """
    cols = list(columns or one_row.columns)
    value = one_row.select(F.struct(*[F.col(f"`{c}`") for c in cols]).alias("_row")).scalar()
    return df.withColumns({c: value.getField(c) for c in cols})
