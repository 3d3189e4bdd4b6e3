"""Column expressions shared by the jobs."""

from shopwright.functions.columns import (
    ACCEPTED_STATUSES,
    HIGH_VALUE_THRESHOLD,
    ISO_TIMESTAMP_PATTERN,
    bounded_string,
    cast_money,
    classify_page_type,
    completed_sum,
    flag_high_value,
    money_sum,
    month_start,
    normalize_lower,
    normalize_upper,
    open_end,
    parse_timestamp,
    ratio_half_away,
    surrogate_key,
    timestamp_text_failed,
    trim_spaces,
    unknown_member_key,
    url_path,
    url_query_param,
    versioned_key_text,
)

__all__ = [
    "ACCEPTED_STATUSES",
    "HIGH_VALUE_THRESHOLD",
    "ISO_TIMESTAMP_PATTERN",
    "bounded_string",
    "cast_money",
    "classify_page_type",
    "completed_sum",
    "flag_high_value",
    "money_sum",
    "month_start",
    "normalize_lower",
    "normalize_upper",
    "open_end",
    "parse_timestamp",
    "ratio_half_away",
    "surrogate_key",
    "timestamp_text_failed",
    "trim_spaces",
    "unknown_member_key",
    "url_path",
    "url_query_param",
    "versioned_key_text",
]
