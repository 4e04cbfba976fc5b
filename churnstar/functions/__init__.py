"""Column expressions built only from Spark's native functions, so they stay in
whole-stage code generation."""

from churnstar.functions.calendar import (
    date_key, day_name, is_weekend, month_name, us_week,
)
from churnstar.functions.text import (
    UNICODE_SPACE, first_char, gender_code, one_is_true, parse_number,
    probability_text, strip_text, yes_is_true,
)

__all__ = [
    "UNICODE_SPACE", "date_key", "day_name", "first_char", "gender_code", "is_weekend",
    "month_name", "one_is_true", "parse_number", "probability_text", "strip_text",
    "us_week", "yes_is_true",
]
