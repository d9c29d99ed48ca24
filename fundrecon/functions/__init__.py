"""Column expressions shared by the operators (all JVM-side built-ins)."""

from fundrecon.functions.parse import (
    format_date,
    latest_of,
    parse_amount,
    parse_date,
    parse_id,
    parse_money,
)
from fundrecon.functions.text import (
    FALSE_WORDS,
    TRUE_WORDS,
    blank_account,
    flag_reading,
    is_blank,
    is_false,
    normalize_text,
)

__all__ = [
    "FALSE_WORDS",
    "TRUE_WORDS",
    "blank_account",
    "flag_reading",
    "format_date",
    "is_blank",
    "is_false",
    "latest_of",
    "normalize_text",
    "parse_amount",
    "parse_date",
    "parse_id",
    "parse_money",
]
