"""Conversions from raw extract text to typed values, and UTC time helpers.

Every helper here is independent of the session time zone: instants are
built and taken apart in UTC through microsecond arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# 'YYYY-MM-DD HH:MM:SS[.ffffff]' with a space or 'T', and an optional offset.
TIMESTAMP_PATTERN = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})"
                     r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:?[0-9]{2})?$")

MICROS_PER_DAY = 86_400_000_000


def numeric_text(text: Column) -> Column:
    """The text trimmed of spaces when it is a plain decimal number, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t)


def to_whole_number(text: Column, dtype: str = "int") -> Column:
    """Whole number from text: spaces and a fraction allowed, rounded half away from zero.

    Text that is not a plain number, or does not fit ``dtype``, gives NULL.
    """
    num = numeric_text(text).try_cast("decimal(38,10)")
    return F.round(num, 0).try_cast(dtype)


def to_decimal(text: Column, precision: int = 10, scale: int = 0) -> Column:
    """decimal(precision, scale) from text, rounded half away from zero; else NULL."""
    num = numeric_text(text).try_cast("decimal(38,18)")
    return F.round(num, scale).try_cast(f"decimal({precision},{scale})")


def to_double(text: Column) -> Column:
    """Double from plain decimal text; words such as 'nan' or 'inf' give NULL."""
    return numeric_text(text).try_cast("double")


def parse_utc_timestamp(text: Column) -> Column:
    """Instant from 'YYYY-MM-DD HH:MM:SS[.ffffff]' (space or T), optional offset.

    Text without an offset is taken as UTC; impossible dates and any other
    form give NULL.
    """
    # Once the text matches, the first nineteen characters sit at fixed places;
    # what follows is an optional fraction ('.' and digits) then an optional offset.
    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    ok = text.rlike(TIMESTAMP_PATTERN)
    rest = F.substring(text, 20, 32)
    off = F.regexp_replace(rest, r"^[.0-9]*", "")
    frac = rest.substr(F.lit(1), F.length(rest) - F.length(off))
    secs = F.concat(F.substring(text, 18, 2), frac).try_cast("decimal(16,6)")
    local = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                 secs, F.lit("UTC"))
    digits = F.translate(off, "Z+-:", "")
    minutes = F.when((off == "") | (off == "Z"), F.lit(0)).otherwise(
        (F.substring(digits, 1, 2).try_cast("int") * 60 + F.substring(digits, 3, 2).try_cast("int"))
        * F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1)))
    utc = F.timestamp_micros(F.unix_micros(local) - minutes.cast("bigint") * F.lit(60_000_000))
    return F.when(ok, utc)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def time_of_day(ts: Column) -> Column:
    """UTC time of day of an instant as 'HH:MM:SS.ffffff'."""
    m = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    h = F.floor(m / F.lit(3_600_000_000))
    mi = F.floor(m / F.lit(60_000_000)) % 60
    s = F.floor(m / F.lit(1_000_000)) % 60
    us = m % 1_000_000
    return F.when(ts.isNotNull(), F.format_string("%02d:%02d:%02d.%06d", h.cast("int"), mi.cast("int"),
                                                  s.cast("int"), us.cast("int")))


def date_in_path(path: Column) -> Column:
    """The YYYY-MM-DD date written inside a file path, or NULL."""
    text = F.regexp_extract(path, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))
