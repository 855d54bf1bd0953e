"""Column expressions for raw text, clock times and calendar arithmetic.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnLike) -> Column:
    """Trim surrounding spaces; blank text becomes null."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def clean_text(c: ColumnLike) -> Column:
    """Trim surrounding spaces and carriage returns; blank text becomes null."""
    return F.nullif(F.trim(_col(c), F.lit(" \r")), F.lit(""))


# A decimal number, with the spaces and carriage returns around it that `clean_text` would trim, or one line end after it.
DECIMAL_NUMBER = r"^[ \r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?(\r?\n)?[ \r]*\z"


def parse_number(c: ColumnLike, type_name: str) -> Column:
    """Parse text as `type_name`; text that is not a decimal number gives null.

    The cast ignores white space at both ends, so the text is not trimmed
    before: for a wide table that took longer than all else.
    """
    text = _col(c)
    return F.when(text.rlike(DECIMAL_NUMBER), text).try_cast(type_name)


def flight_date(year: ColumnLike, month: ColumnLike, day: ColumnLike) -> Column:
    """Calendar date from numeric parts; an impossible date gives null."""
    zero = F.lit(0)
    return F.to_date(F.try_make_timestamp_ntz(_col(year), _col(month), _col(day), zero, zero, zero))


def clock_minutes(hhmm: ColumnLike) -> Column:
    """Minutes after midnight of an HHmm clock value (2400 gives 1440)."""
    c = _col(hhmm)
    return (c.cast("int") / 100).cast("int") * 60 + c.cast("int") % 100


def timestamp_at(day: ColumnLike, hhmm: ColumnLike) -> Column:
    """Local timestamp of an HHmm clock value on `day`; 2400 rolls to the next day's 00:00."""
    return F.timestamp_add("MINUTE", clock_minutes(hhmm), _col(day).cast("timestamp_ntz"))


def time_key(hhmm: ColumnLike) -> Column:
    """Clock-dimension key of an HHmm value: 2400 gives 0, null or invalid gives -1."""
    c = _col(hhmm).cast("int")
    valid = (c >= 0) & (c <= 2359) & (c % 100 < 60)
    return (
        F.when(c.isNull(), F.lit(-1))
        .when(c == 2400, F.lit(0))
        .when(valid, c)
        .otherwise(F.lit(-1))
        .cast("smallint")
    )


def time_key_of(ts: ColumnLike) -> Column:
    """Clock-dimension key (hour*100 + minute) of a timestamp."""
    t = _col(ts)
    return (F.hour(t) * 100 + F.minute(t)).cast("smallint")


def age_band(year_manufactured: ColumnLike, as_of_year: int = 2015) -> Column:
    """Aircraft age band: under 5 '<5', 5 to 15 '5-15', over 15 '>15', no year 'Unknown'."""
    age = F.lit(as_of_year) - _col(year_manufactured)
    return (
        F.when(_col(year_manufactured).isNull(), F.lit("Unknown"))
        .when(age < 5, F.lit("<5"))
        .when(age <= 15, F.lit("5-15"))
        .otherwise(F.lit(">15"))
    )


def local_timestamp(value) -> Column:
    """A timestamp_ntz literal of a naive local datetime, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
