"""Column expressions used by the cleansing, staging and mart jobs.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 timestamp text: a date, optionally 'T' or a space and a time with an
# optional fraction, optionally 'Z' or a +hh:mm / -hh:mm offset.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_ZONE_AT_END = r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"

# Surrogate key of the "unknown customer" member: MD5 of the text UNKNOWN.
UNKNOWN_MEMBER_TEXT = "UNKNOWN"

# End of an open-ended Type 2 interval.
OPEN_END_TIMESTAMP = "9999-12-31 23:59:59"

# Order statuses accepted by the staging check, in this order.
ACCEPTED_STATUSES = ["COMPLETED", "PENDING", "CANCELLED", "REFUNDED"]

# Orders of at least this amount are flagged as high value.
HIGH_VALUE_THRESHOLD = 100.0

# Page classification: the first URL substring found decides the page type;
# URLs containing none of them are 'browse'. Matching is case-sensitive.
PAGE_TYPE_RULES = [
    ("checkout", "conversion"),
    ("cart", "cart"),
    ("product", "product_view"),
]
DEFAULT_PAGE_TYPE = "browse"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """ISO-8601 text to a UTC ``timestamp_ntz``; any other text gives NULL.

    Offsets (``Z``, ``+02:00``) are converted to UTC, a bare date means midnight,
    impossible dates such as 2025-02-30 give NULL. The session time zone must be
    UTC (see ``config.prepare_session``).
    """
    text = _c(c)
    # The cast reads a zone only after seconds, so a missing time or second is filled in.
    timed = F.regexp_replace(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})" + _ZONE_AT_END, "$1T00:00:00$2")
    full = F.regexp_replace(timed, r"([T ][0-9]{2}:[0-9]{2})" + _ZONE_AT_END, "$1:00$2")
    return F.when(
        text.rlike(ISO_TIMESTAMP_PATTERN), F.try_to_timestamp(full)
    ).cast("timestamp_ntz")


def timestamp_text_failed(c: Column | str) -> Column:
    """True when the text is present but does not parse as a timestamp."""
    text = _c(c)
    return text.isNotNull() & parse_timestamp(text).isNull()


def classify_page_type(url: Column | str) -> Column:
    """Funnel page type of a URL: conversion, cart, product_view or browse."""
    u = _c(url)
    expr = None
    for needle, label in PAGE_TYPE_RULES:
        expr = (F.when if expr is None else expr.when)(u.contains(needle), F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_PAGE_TYPE))


def flag_high_value(amount: Column | str, threshold: float = HIGH_VALUE_THRESHOLD) -> Column:
    """True when the amount is at least the threshold; NULL amounts are not flagged."""
    return F.coalesce(_c(amount) >= F.lit(threshold), F.lit(False))


def bounded_string(c: Column | str, length: int) -> Column:
    """Keep the first ``length`` characters, as a VARCHAR(n) cast does."""
    return F.substring(_c(c), 1, length)


def trim_spaces(c: Column | str) -> Column:
    """Strip spaces (not tabs) at both ends."""
    return F.trim(_c(c))


def normalize_upper(c: Column | str) -> Column:
    return F.upper(trim_spaces(c))


def normalize_lower(c: Column | str) -> Column:
    return F.lower(trim_spaces(c))


def cast_money(c: Column | str) -> Column:
    """Double to decimal(10,2), rounded half away from zero; NaN becomes NULL.

    Magnitudes of 10^8 or more raise an error, as the warehouse type would.
    """
    x = _c(c)
    return F.when(~F.isnan(x), x.cast("decimal(10,2)"))


def versioned_key_text(key: Column | str, ts: Column | str) -> Column:
    """``<key>_<timestamp text>``; NULL parts add nothing."""
    return F.concat_ws("", _c(key), F.lit("_"), _c(ts).cast("string"))


def surrogate_key(c: Column | str) -> Column:
    """Lower-case hex MD5 of the text; NULL stays NULL."""
    return F.md5(_c(c))


def unknown_member_key() -> Column:
    return F.md5(F.lit(UNKNOWN_MEMBER_TEXT))


def open_end() -> Column:
    return F.lit(OPEN_END_TIMESTAMP).cast("timestamp_ntz")


def cents(c: Column | str) -> Column:
    """An amount with two decimal places as whole cents (exact)."""
    return (_c(c) * F.lit(100)).cast("long")


def ratio_half_away(num: Column, den: Column, scale_num: int = 1) -> Column:
    """round(num * scale_num / den, 2) computed exactly with integers.

    ``num`` and ``den`` are whole numbers (cents or counts); the result is a
    decimal(20,2) rounded half away from zero, NULL when ``den`` is 0 or NULL.
    Integer arithmetic avoids the double rounding of a decimal quotient.
    """
    n = num.cast("decimal(38,0)") * F.lit(scale_num * 100)
    d = den.cast("decimal(38,0)")
    x = F.abs(n) * 2 + F.abs(d)
    y = F.abs(d) * 2
    q = ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, (q * sign / F.lit(100)).cast("decimal(20,2)"))


def money_sum(c: Column | str) -> Column:
    """Sum of decimal(10,2) amounts as decimal(20,2)."""
    return F.sum(_c(c)).cast("decimal(20,2)")


def completed_sum(amount: Column | str, status: Column | str = "status") -> Column:
    """Sum of amounts whose status is exactly COMPLETED; 0.00 when none."""
    return F.coalesce(
        F.sum(F.when(_c(status) == F.lit("COMPLETED"), _c(amount))),
        F.lit(0),
    ).cast("decimal(20,2)")


def month_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "month")


def url_path(url: Column | str) -> Column:
    """The URL up to, not including, the first '?'."""
    return F.substring_index(_c(url), "?", 1)


def url_query_param(url: Column | str, name: str) -> Column:
    """Value of ``name=`` in the query string (ending at '&' or the end); NULL if absent."""
    u = _c(url)
    query = F.when(F.instr(u, "?") > 0, F.substring(u, F.instr(u, "?") + 1, 1 << 30))
    return F.regexp_extract_all(
        F.concat(F.lit("&"), query), F.lit(f"&{name}=([^&]*)"), 1
    ).getItem(0)


def date_partition_path(d: Column | str) -> Column:
    """``year=YYYY/month=MM/day=DD`` of a date, zero-padded."""
    x = _c(d)
    return F.concat(
        F.lit("year="), F.date_format(x, "yyyy"),
        F.lit("/month="), F.date_format(x, "MM"),
        F.lit("/day="), F.date_format(x, "dd"),
    )
