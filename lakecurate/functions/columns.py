"""Column expressions shared by the operators.

All are built from Spark built-ins, so they stay inside whole-stage code
generation and never ship rows to Python.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A phone in the registry's standard shape: two-digit area code in
# parentheses, five digits, a hyphen, four digits, e.g. "(11)91234-5678".
# ASCII digits only, nothing before or after; ``\z`` (not ``$``) so that a
# trailing newline fails.
PHONE_PATTERN = r"^\([0-9]{2}\)[0-9]{5}-[0-9]{4}\z"

# Days per year used for ages: floor(days / 365.25), not calendar age.
DAYS_PER_YEAR = 365.25

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_shape(c: str | Column, pattern: str = PHONE_PATTERN) -> Column:
    """True when the whole value matches ``pattern``; NULL stays NULL."""
    return col(c).rlike(pattern)


def keep_if_shaped(c: str | Column, pattern: str = PHONE_PATTERN) -> Column:
    """The value when it matches ``pattern``, else NULL.  Never repairs."""
    return F.when(has_shape(c, pattern), col(c))


def date_lit(day: dt.date) -> Column:
    return F.lit(day).cast("date")


def age_in_years(birth: str | Column, as_of: dt.date) -> Column:
    """floor(days from ``birth`` to ``as_of`` / 365.25) as bigint.

    2001-03-01 to 2019-03-01 gives 17; a future birth gives a negative age;
    NULL birth gives NULL.
    """
    days = F.datediff(date_lit(as_of), col(birth)).cast("double")
    return F.floor(days / F.lit(DAYS_PER_YEAR)).cast("bigint")


def name_key(c: str | Column) -> Column:
    """Upper-case, trimmed, inner white space collapsed: a matching key for names."""
    collapsed = F.regexp_replace(col(c), r"\s+", " ")
    return F.upper(F.regexp_replace(collapsed, r"^ | $", ""))


def trimmed_upper(c: str | Column) -> Column:
    """Leading and trailing white space removed, then upper-cased."""
    return F.upper(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


def utc_instant(at: dt.datetime) -> Column:
    """A timestamp literal for a naive-UTC ``datetime``, independent of the session zone."""
    epoch = dt.datetime(1970, 1, 1)
    micros = (at - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding the timestamp."""
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(F.floor(micros / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def yyyymmdd(day: str | Column) -> Column:
    return F.date_format(col(day), "yyyyMMdd")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in (fractional) seconds."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(1_000_000.0)


def _without_marks() -> tuple[str, str]:
    """Accented Latin letters and their base letters, in step; the combining marks have no partner, so they go."""
    letters = {chr(c): unicodedata.normalize("NFD", chr(c)) for c in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))}
    accented = {letter: parts[0] for letter, parts in letters.items() if len(parts) > 1 and parts[0].isascii()}
    return "".join(accented) + "".join(map(chr, range(0x300, 0x370))), "".join(accented.values())


def without_accents(c: str | Column) -> Column:
    """Latin letters without their accents and cedillas: ``São`` becomes ``Sao``."""
    return F.translate(col(c), *_without_marks())


def phone_from_digits(c: str | Column) -> Column:
    """A phone in the standard shape, read by its digits alone however it is spelled.

    Full-width digits count, and so does a number led by the country code 55.
    NULL unless eleven digits remain.
    """
    digits = F.regexp_replace(F.translate(col(c), "０１２３４５６７８９", "0123456789"), "[^0-9]", "")
    national = F.regexp_replace(digits, r"^55([0-9]{11})\z", "$1")
    shaped = F.regexp_replace(national, r"^([0-9]{2})([0-9]{5})([0-9]{4})\z", "($1)$2-$3")
    return keep_if_shaped(shaped)
