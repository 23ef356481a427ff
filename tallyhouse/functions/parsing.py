"""Strict parsers for amounts, dates and flags stored as strings. Malformed values become null."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    nullif,
    regexp_extract,
    regexp_substr,
    rint,
    translate,
    try_element_at,
    try_to_date,
    when,
)

MONEY_TYPE = "decimal(18,2)"
DECIMAL_TYPE = "decimal(24,12)"
DECIMAL_SCALE = 12

_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_YEAR = "(?!0000)[0-9]{4}"


def match_or_null(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    return regexp_substr(text, lit(rf"\A(?:{pattern})\z"))


def parse_amount(text: Column | str) -> Column:
    """Parse an accounting-format amount as a decimal: `$4,000 ` is 4000.00 and `($1,000.50)` is -1000.50."""
    return _normalize_amount(text).cast(MONEY_TYPE)


def parse_hundredths(text: Column | str) -> Column:
    """Parse an accounting-format amount as integer hundredths. At 14 digits or fewer, the double cast is safe."""
    return rint(_normalize_amount(text).cast("double") * 100).cast("bigint")


def _normalize_amount(text: Column | str) -> Column:
    return match_or_null(
        translate(text, "()$, ", "-"), r"-?[0-9]{1,12}(?:\.[0-9]{1,2})?"
    )


def parse_decimal(text: Column | str) -> Column:
    """Parse a spreadsheet cell as a decimal; `-` and `#DIV/0!` become null."""
    return match_or_null(
        translate(text, "$,", ""), r"-?[0-9]{1,12}(?:\.[0-9]{1,12})?"
    ).cast(DECIMAL_TYPE)


def parse_week_end(label: Column | str) -> Column:
    """The date that ends a label like `Jul 16 2023 - Jul 22 2023`."""
    end_date_text = regexp_extract(
        label, rf"\A[^-]*- *({_MONTH} [0-9]{{1,2}} {_YEAR}) *\z", 1
    )
    return try_to_date(nullif(end_date_text, lit("")), "MMM d yyyy")


def parse_timestamp(column: str) -> Column:
    """Parse a string in the exact format `yyyy-MM-dd HH:mm:ss` as a timestamp without time zone."""
    text = col(column)
    return when(
        text.rlike(rf"\A{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def flag_is_set(text: Column | str) -> Column:
    """Return whether a manually entered flag equals one (`1`, ` 1`, `1.0`). The result is never null."""
    return match_or_null(text, r" *0*1(?:\.0*)? *").isNotNull()


def recode(value: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in `mapping`, leaving all others unchanged."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(lookup_value(value, mapping), value)


def lookup_value(key: Column | str, mapping: Mapping) -> Column:
    """Look up `key` in a small literal mapping, returning null if it is missing."""
    if not mapping:
        return lit(None)
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), key
    )
