"""Column expressions shared by the operators."""

from authlens.functions.lines import (
    clean_line,
    integer_time,
    is_incomplete,
    line_tokens,
    token,
)
from authlens.functions.keys import access_key, pair_label
from authlens.functions.windows import tumbling_start

__all__ = [
    "access_key",
    "clean_line",
    "integer_time",
    "is_incomplete",
    "line_tokens",
    "pair_label",
    "token",
    "tumbling_start",
]
