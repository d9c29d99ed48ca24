"""Typed readings of text cells; anything unreadable becomes null, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundrecon.functions.text import _col, normalize_text

_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_id(c) -> Column:
    """A whole number typed as ``123`` or ``123.0`` (padding allowed) as bigint, else null."""
    t = normalize_text(c)
    return F.when(t.rlike(_WHOLE_NUMBER), F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))


def parse_money(c) -> Column:
    """A plain decimal number rounded to cents, else null (``1,000,000`` is not a number)."""
    t = normalize_text(c)
    return F.when(t.rlike(_NUMBER), t.try_cast("decimal(18,2)"))


def parse_amount(c) -> Column:
    """Like :func:`parse_money` but junk and null count as 0."""
    return F.coalesce(parse_money(c), F.lit(0).cast("decimal(18,2)"))


def parse_date(c) -> Column:
    """``yyyy-MM-dd`` or ``M/d/yyyy`` (one or two digit month and day) as a date, else null."""
    t = normalize_text(c)
    return (
        F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(_US_DATE), F.try_to_date(t, "M/d/yyyy"))
    )


def latest_of(*dates) -> Column:
    """The latest non-null date of several; null if all are null."""
    return F.greatest(*[_col(d) for d in dates])


def format_date(c) -> Column:
    """Month/day/year text for reports; ``''`` for null."""
    return F.coalesce(F.date_format(_col(c), "MM/dd/yyyy"), F.lit(""))
