"""Column -> Column expressions shared by every job.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from panelkit.functions.numeric import (
    non_finite_to_null,
    rate_per_capita,
    round_half_even,
    safe_ratio,
    unguarded_ratio,
)
from panelkit.functions.parse import is_number, parse_date, parse_number
from panelkit.functions.text import (
    NULL_TOKENS,
    WHITESPACE_CLASS,
    normalize_header_name,
    null_tokens_to_null,
    trim_text,
)

__all__ = [
    "NULL_TOKENS",
    "WHITESPACE_CLASS",
    "is_number",
    "non_finite_to_null",
    "normalize_header_name",
    "null_tokens_to_null",
    "parse_date",
    "parse_number",
    "rate_per_capita",
    "round_half_even",
    "safe_ratio",
    "trim_text",
    "unguarded_ratio",
]
