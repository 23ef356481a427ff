"""CSV readers with support for explicit schemas, legacy encodings and row order."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    octet_length,
    replace,
    struct,
    translate,
    try_url_decode,
    when,
)
from pyspark.sql.types import StringType, StructType

from tallyhouse.operators.ordering import number_runs
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import SCHEMAS, read_parquet

UTF_8 = "utf-8"
LATIN_1 = "iso-8859-1"
WINDOWS_1252 = "windows-1252"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Setting any non-default null marker stops Spark from also reading `""` as null.
CSV_OPTIONS = {"escape": '"', "nullValue": "\0null\0"}

# Spark does not support Windows-1252. It differs from Latin-1 only in this range, where five bytes are unassigned.
_HIGH_BYTES = bytes(
    code for code in range(0x80, 0xA0) if bytes([code]).decode(WINDOWS_1252, "ignore")
)


def build_csv_reader(
    spark: SparkSession,
    *,
    header: bool = True,
    encoding: str = UTF_8,
    multiline: bool = False,
) -> DataFrameReader:
    """Build an RFC 4180 reader that parses an empty field as null and `""` as an empty string.

    With `multiline`, quoted values may contain line breaks, but each file is read by a single task, so large
    inputs should be split across many files.
    """
    return spark.read.format("csv").options(
        header=header, encoding=encoding, multiLine=multiline, **CSV_OPTIONS
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    header: bool = True,
    encoding: str = UTF_8,
    multiline: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Read a CSV file or folder, mapping columns by position. Values that fail to parse become null."""
    is_windows_1252 = encoding.lower() == WINDOWS_1252
    reader = build_csv_reader(
        spark,
        header=header,
        encoding=LATIN_1 if is_windows_1252 else encoding,
        multiline=multiline,
    )
    df = reader.csv(path, schema, lineSep=line_end)
    if not is_windows_1252:
        return df
    string_columns = [
        field.name for field in df.schema if field.dataType == StringType()
    ]
    return df.withColumns(
        {name: _latin1_to_windows1252(col(name)) for name in string_columns}
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    *,
    time_format: str = TIME_FORMAT,
    multiline: bool = False,
) -> DataFrame:
    """Recursively read CSV files with headers, inferring the schema at the cost of an extra scan."""
    reader = build_csv_reader(spark, multiline=multiline)
    return reader.load(
        path, inferSchema=True, timestampFormat=time_format, recursiveFileLookup=True
    )


def read_ordered_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    numbered: bool = False,
    constants: Mapping[str, object] | None = None,
    skip_lines: int = 1,
    needs_order: bool = True,
    encoding: str = UTF_8,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files whose row order matters; the first column of `schema` is the row number.

    Raw source files lack that column and any `constants`. Their rows are numbered from 1 in file name order,
    skipping the first `skip_lines` non-empty lines of each file. `numbered` files already contain every
    column; if they have title lines above the header, all lines without a row number are dropped.

    Numbering materializes the rows once. `needs_order=False` skips it and sets every row number to 0,
    provided `skip_lines` is at most 1.
    """
    ordinal_field, *fields = full_schema = StructType.fromDDL(schema)
    if numbered:
        # Spark infers the line separator from a file's first line break, which may be quoted if there is no header.
        read_options = (
            {"header": True}
            if skip_lines
            else {"header": False, "line_end": "\n" if multiline else None}
        )
        df = read_csv(
            spark,
            path,
            full_schema,
            encoding=encoding,
            multiline=multiline,
            **read_options,
        )
        return df.filter(isnotnull(ordinal_field.name)) if skip_lines > 1 else df
    constants = {
        name: lit(value).cast(full_schema[name].dataType)
        for name, value in (constants or {}).items()
    }
    file_schema = StructType([field for field in fields if field.name not in constants])
    if not needs_order and skip_lines <= 1:
        df = read_csv(
            spark,
            path,
            file_schema,
            header=bool(skip_lines),
            encoding=encoding,
            multiline=multiline,
        )
        return df.withColumns(
            {**constants, ordinal_field.name: lit(0).cast(ordinal_field.dataType)}
        ).select(*full_schema.names)
    df = read_csv(
        spark, path, file_schema, header=False, encoding=encoding, multiline=multiline
    )
    return (
        number_lines(df, ordinal_field.name, skip_lines)
        .withColumns(constants)
        .select(*full_schema.names)
    )


def number_lines(scan_df: DataFrame, name: str, skip_lines: int) -> DataFrame:
    """Number the rows of a file scan from 1 in file name order, skipping each file's first `skip_lines` rows."""
    split = struct("_metadata.file_path", "_metadata.file_block_start")
    return number_runs(
        scan_df,
        split,
        name,
        skip=when(split.file_block_start == 0, skip_lines).otherwise(0),
    )


def read_lookup(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a manually maintained lookup table from CSV with a header, or Parquet if the path ends in `.parquet`.

    CSV files have no `ordinal` column. If the schema needs one, the rows are numbered and then materialized
    so that joins get an accurate size estimate.
    """
    if path.endswith(".parquet"):
        return read_parquet(spark, path, name)
    if not SCHEMAS[name].startswith("ordinal"):
        return read_csv(spark, path, SCHEMAS[name], multiline=True)
    return materialize(
        read_ordered_csv(spark, path, SCHEMAS[name], multiline=True), name
    )


def file_name(encoded_name: Column | str) -> Column:
    """Decode `_metadata.file_name` to the original file name.

    The name is decoded twice: Spark reports it percent-encoded, and the name on disk may itself use percent
    escapes for illegal characters, or for a leading `_` or `.`, which would hide the file from Spark.
    """

    def percent_decode(text: Column | str) -> Column:
        return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

    return percent_decode(percent_decode(encoded_name))


def _latin1_to_windows1252(text: Column) -> Column:
    translated = translate(
        text, _HIGH_BYTES.decode(LATIN_1), _HIGH_BYTES.decode(WINDOWS_1252)
    )
    return when(octet_length(text) > length(text), translated).otherwise(text)
