"""CSV grammar shared by the readers that parse raw text themselves.

As in Spark's own reader, a quote opens a value only at the start of a field, so `a 65" screen` is plain text.
A record ends at LF, CRLF or CR outside a quoted value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r\n?|\n|\z)"
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:{_FIELD_PATTERN}[,\r\n])*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_QUOTED_FIELD_PATTERN = rf'\A"{_QUOTED_CONTENT_PATTERN}"\z'


def split_records(text: Column) -> Column:
    """Split text into records, including empty ones. An unclosed quote raises instead of consuming the rest."""
    records = regexp_extract_all(text, lit(_RECORD_PATTERN), 1)
    return when(
        ends_inside_quotes(text), raise_error("a CSV file has an unclosed quote")
    ).otherwise(records)


def split_fields(record: Column) -> Column:
    """Split a record into values, converting empty fields to null and unquoting fully quoted fields."""
    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1),
        _parse_field,
    )


def ends_inside_quotes(text: Column) -> Column:
    """Return whether text that starts at a record boundary ends inside a quoted value."""
    return text.contains('"') & text.rlike(_UNCLOSED_QUOTE_PATTERN)


def _parse_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.rlike(_QUOTED_FIELD_PATTERN), unquoted
    ).when(field != "", field)
