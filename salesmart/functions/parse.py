"""Column expressions that read the feed's text cells.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import MISDECODED_BOM, NULL_TOKENS, REAL_BOM, WORK_DECIMAL

_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_INTEGRAL = r"^([+-]?[0-9]+)(\.0*)?\z"
_MDY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_24 = r"^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?\z"
_TIME_12 = r"^([0-9]{1,2}):([0-9]{2}) (AM|PM)\z"

# Exact type used to compare measure cells by value.
COMPARE_DECIMAL = T.DecimalType(38, 18)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_missing(col: Column | str) -> Column:
    """True when a cell is null or exactly one of the null tokens."""
    c = _c(col)
    return c.isNull() | c.isin(NULL_TOKENS)


def null_if_token(col: Column | str) -> Column:
    """The cell, or null when it is a null token."""
    c = _c(col)
    return F.when(~is_missing(c), c)


def strip_bom(col: Column | str) -> Column:
    """Remove every mis-decoded byte-order mark and one leading real one."""
    c = F.replace(_c(col), F.lit(MISDECODED_BOM), F.lit(""))
    return F.regexp_replace(c, "^" + REAL_BOM, "")


def parse_plain_decimal(col: Column | str, dtype: T.DecimalType = WORK_DECIMAL) -> Column:
    """A plain-notation decimal (optional sign, no exponent, no grouping),
    surrounding spaces ignored; null when the text is anything else."""
    t = F.trim(_c(col))
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast(dtype))


def parse_quantity(col: Column | str) -> Column:
    """An integer in int range; a zero fraction such as ``7.0`` is accepted."""
    t = F.trim(_c(col))
    return F.when(t.rlike(_INTEGRAL), F.regexp_extract(t, _INTEGRAL, 1).try_cast("int"))


def round_to_store(value: Column, precision: int, scale: int) -> Column:
    """Round a decimal half away from zero to ``scale`` places and fit it in
    ``decimal(precision, scale)``; null when it does not fit."""
    return F.round(value, scale).try_cast(T.DecimalType(precision, scale))


def parse_date(col: Column | str) -> Column:
    """Month/day/year with one- or two-digit month and day and a four-digit
    year; null unless it names a real calendar date."""
    c = _c(col)
    return F.when(c.rlike(_MDY), F.try_to_date(c, "M/d/yyyy"))


def parse_date_flexible(col: Column | str) -> Column:
    """Month/day/year first, then ``yyyy-MM-dd``."""
    c = _c(col)
    return F.coalesce(parse_date(c), F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd")))


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def parse_time(col: Column | str) -> Column:
    """24-hour ``H:mm`` / ``H:mm:ss`` or 12-hour ``h:mm AM|PM`` as ``HH:mm:ss``.

    Two anchored pattern tests pick the form; the fields then come from a
    plain split, which is much cheaper than regex group extraction."""
    c = _c(col)
    parts = F.split(c, ":")
    hour = parts.getItem(0).try_cast("int")
    minute = F.substring(F.try_element_at(parts, F.lit(2)), 1, 2).try_cast("int")
    second = F.coalesce(F.try_element_at(parts, F.lit(3)).try_cast("int"), F.lit(0))
    ok24 = c.rlike(_TIME_24) & (hour <= 23) & (minute <= 59) & (second <= 59)
    ok12 = c.rlike(_TIME_12) & (hour >= 1) & (hour <= 12) & (minute <= 59)
    hour12 = (hour % 12) + F.when(F.endswith(c, F.lit("PM")), 12).otherwise(0)
    return (
        F.when(ok24, F.concat_ws(":", _two(hour), _two(minute), _two(second)))
        .when(ok12, F.concat_ws(":", _two(hour12), _two(minute), F.lit("00")))
    )


def measure_compare_key(col: Column | str) -> tuple[Column, Column]:
    """Two grouping keys that make measure cells equal by decimal value when
    they parse and by exact text otherwise."""
    c = _c(col)
    v = parse_plain_decimal(c, COMPARE_DECIMAL)
    return v, F.when(v.isNull(), c)
