"""Text cleaning and flag reading for hand-typed sheet cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII controls, next-line and every separator
# (no-break, ideographic, line and paragraph spaces).  ``trim`` only removes
# the ASCII space, so padding typed in a spreadsheet needs this class.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_EDGE_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# Spellings of a false and a true flag, compared after trimming and lower-casing.
FALSE_WORDS = ["false", "0", "0.0", "no", "n"]
TRUE_WORDS = ["true", "1", "1.0", "yes", "y"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c, lower: bool = False) -> Column:
    """Cast to text and strip surrounding Unicode white space; optionally lower-case."""
    out = F.regexp_replace(_col(c).cast("string"), _EDGE_WHITESPACE, "")
    return F.lower(out) if lower else out


def is_blank(c) -> Column:
    """True when the cell is null or empty after trimming."""
    t = normalize_text(c)
    return t.isNull() | (t == "")


def is_false(c) -> Column:
    """True when a flag cell reads as false; null or other text gives false."""
    return F.coalesce(normalize_text(c, lower=True).isin(FALSE_WORDS), F.lit(False))


def flag_reading(c) -> Column:
    """How a flag cell is read: ``blank``, ``false``, ``true`` or ``other``."""
    t = normalize_text(c, lower=True)
    return (
        F.when(t.isNull() | (t == ""), F.lit("blank"))
        .when(t.isin(FALSE_WORDS), F.lit("false"))
        .when(t.isin(TRUE_WORDS), F.lit("true"))
        .otherwise(F.lit("other"))
    )


def blank_account(c) -> Column:
    """Null and the texts ``nan`` and ``None`` become ``''``; other values are trimmed."""
    t = normalize_text(c)
    return F.when(t.isNull() | t.isin("nan", "None"), F.lit("")).otherwise(t)
