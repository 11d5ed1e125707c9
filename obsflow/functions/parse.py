"""Parsing and formatting of observation text.

Both parsers are strict and never throw: text that is not exactly in the
expected form becomes null, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_FORMAT = "dd/MM/yyyy"

# Exactly two-digit day, two-digit month and four-digit year other than 0000,
# with nothing before or after (\z, unlike $, also rejects a final newline).
_DAY_FIRST_SHAPE = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"

# A signed decimal (digits with an optional point, optionally an exponent),
# or NaN, Inf or Infinity in any letter case, with optional white space around it.
_NUMBER_SHAPE = (
    r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*$"
)

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_first_date(text: Column | str) -> Column:
    """``dd/MM/yyyy`` text to a date; null unless the text is exactly that and the day exists.

    Once the shape is checked, the parts are rearranged as ISO ``yyyy-MM-dd``
    and cast, which Spark parses faster than a pattern and which gives null
    for a day that does not exist (31/04, 29/02 of a common year).
    """
    text = _col(text)
    iso = F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"), F.substring(text, 1, 2))
    return F.when(text.rlike(_DAY_FIRST_SHAPE), iso.try_cast("date"))


def parse_value(text: Column | str) -> Column:
    """Decimal text with a point to a double; anything else null.

    Inf and Infinity in any letter case, with or without a sign, give that
    infinity.  NaN in any letter case gives NaN; with a sign only ``NaN`` itself does.
    """
    text = _col(text)
    return F.when(text.rlike(_NUMBER_SHAPE), text.try_cast("double"))


def format_day_first(date: Column | str) -> Column:
    """A date as zero-padded ``dd/MM/yyyy`` text."""
    return F.date_format(_col(date), DAY_FIRST_FORMAT)


def is_finite(value: Column | str) -> Column:
    """True for a number other than NaN and the infinities; null for null.

    Spark orders NaN above infinity, so one comparison rejects both and the
    value expression is referenced once.
    """
    return F.abs(_col(value)) < F.lit(float("inf"))


def is_valid_observation(obs_date: Column | str, value: Column | str) -> Column:
    """A usable observation: a date and a finite value."""
    return _col(obs_date).isNotNull() & is_finite(value)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))
