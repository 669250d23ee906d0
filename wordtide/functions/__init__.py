"""Column-level building blocks: tokenizer, line tests and time arithmetic."""

from wordtide.functions.text import (
    DEFAULT_EXCLUDED_LINE,
    SEPARATORS,
    code_points,
    has_non_separator_space,
    is_blank,
    is_not_blank,
    is_not_line,
    words,
)
from wordtide.functions.time import epoch_millis, floor_time, utc_date, whole_seconds_between

__all__ = [
    "DEFAULT_EXCLUDED_LINE",
    "SEPARATORS",
    "code_points",
    "epoch_millis",
    "floor_time",
    "has_non_separator_space",
    "is_blank",
    "is_not_blank",
    "is_not_line",
    "utc_date",
    "whole_seconds_between",
    "words",
]
