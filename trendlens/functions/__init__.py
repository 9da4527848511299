"""Column expressions shared by every job."""

from trendlens.functions.text import (
    CLEAN_PATTERN,
    MAX_BODY_CHARS,
    clean_body,
    clean_title,
    format_weight,
    parse_publication_date,
    remove_stop_words,
    tokenize,
    trimmed_clean_body,
)
from trendlens.functions.dates import (
    midnight_utc,
    month_start,
    parse_bound,
    utc_date,
    utc_day_start,
)

__all__ = [
    "CLEAN_PATTERN",
    "MAX_BODY_CHARS",
    "clean_body",
    "clean_title",
    "format_weight",
    "midnight_utc",
    "month_start",
    "parse_bound",
    "parse_publication_date",
    "remove_stop_words",
    "tokenize",
    "trimmed_clean_body",
    "utc_date",
    "utc_day_start",
]
