"""Number formatting for reports. Null inputs return null."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, when


def format_fixed(number: Column, digits: int) -> Column:
    """Format with exactly `digits` decimal places and no thousands separators or exponent."""
    return number.cast(f"decimal(38,{digits})").cast("string")


def format_signed(number: Column, digits: int) -> Column:
    """Format a change like `format_fixed`, adding a plus sign when it is strictly positive."""
    return concat(when(number > 0, "+").otherwise(""), format_fixed(number, digits))


def format_trimmed(number: Column) -> Column:
    """Format with up to two decimal places, trimming trailing zeros: `81`, `1204.5`."""
    return regexp_replace(format_fixed(number, 2), r"\.00$|0$", "")


def format_percentage(number: Column) -> Column:
    """Format with one or two decimal places and a percent sign: `50.0%`, `54.55%`."""
    return concat(regexp_replace(format_fixed(number, 2), "0$", ""), lit("%"))


def dollars(number: Column) -> Column:
    """Format like `format_trimmed`, with a leading dollar sign: `$625`."""
    return concat(lit("$"), format_trimmed(number))
