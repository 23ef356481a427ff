"""Per-community forum dumps: headed CSV files named `<Community>_comments.csv` or `_submissions.csv`."""

import io
import sys

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    greatest,
    min_by,
    regexp_replace,
    split,
    substring_index,
)

from tallyhouse.operators.joins import lookup
from tallyhouse.sources import folders
from tallyhouse.sources.csv_files import LATIN_1, build_csv_reader, file_name
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import create_local_df

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DUMP_TYPES = ("comments", "submissions")
TIME_COLUMN = "utc_datetime_str"
COLUMNS = ("author", "subreddit", "subreddit_id", TIME_COLUMN)

_FILE_DISCOVERY_OPTIONS = {
    "pathGlobFilter": "*{_,%5F}{" + ",".join(DUMP_TYPES) + "}.csv",
    "recursiveFileLookup": True,
}


def read_dumps(
    spark: SparkSession,
    folder: str,
    *,
    encoding: str = LATIN_1,
    multiline: bool = False,
) -> DataFrame:
    """Read the posts of all dumps under `folder`, adding `file_name` and a per-file `has_time` flag.

    Dumps differ in their columns and column order, but Spark maps CSV columns by position. Tasks therefore
    read each file's header first, and a single CSV scan then selects fields by their header position. Empty
    and unrelated files yield no rows. A large dump may be split across subfolders under the same file name.
    """
    positions_df = materialize(
        _read_column_positions(spark, folder), "dump-headers"
    ).filter(f"{COLUMNS[0]}_at > 0")
    num_fields = (
        positions_df.agg(F.max(greatest(*(f"{name}_at" for name in COLUMNS)))).first()[
            0
        ]
        or 1
    )
    field_names = [f"field_{index}" for index in range(num_fields)]
    reader = build_csv_reader(spark, encoding=encoding, multiline=multiline)
    raw_df = reader.load(
        folder,
        schema=", ".join(f"{name} string" for name in field_names),
        **_FILE_DISCOVERY_OPTIONS,
    )
    fields_df = raw_df.select(
        col("_metadata.file_path").alias("path"), array(*field_names).alias("fields")
    )
    return lookup(fields_df, positions_df, ["path"]).selectExpr(
        "file_name",
        f"{TIME_COLUMN}_at > 0 as has_time",
        *(f"get(fields, int({name}_at) - 1) as {name}" for name in COLUMNS),
    )


def list_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_name` of every dump under `folder`. Uses the file listing, so empty files are included."""
    paths = spark.read.text(folder, **_FILE_DISCOVERY_OPTIONS).inputFiles()
    paths_df = create_local_df(spark, [{"path": path} for path in paths], "path string")
    return paths_df.select(
        file_name(substring_index("path", "/", -1)).alias("file_name")
    )


def compute_listing_digest(spark: SparkSession, folder: str) -> str:
    """Return a digest that changes when a dump is added, removed, moved or rewritten. Reads only file metadata."""
    digest_expr = "count(*) || ' files ' || hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    return (
        spark.read.load(folder, "binaryFile", **_FILE_DISCOVERY_OPTIONS)
        .selectExpr(digest_expr)
        .first()[0]
    )


def _read_column_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 1-based header position of each of `COLUMNS` per file, or 0 if the column is missing."""
    # Stripping quotes and non-ASCII characters also removes any byte order mark.
    column_names = split(regexp_replace("header", r'"|[^ -~]', ""), ",")
    return _read_header_lines(spark, folder).select(
        "path",
        file_name("file_name").alias("file_name"),
        *(array_position(column_names, name).alias(f"{name}_at") for name in COLUMNS),
    )


def _read_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's header with Arrow, since Spark's readers cannot stop after one line.

    Falls back to a Spark text scan if Arrow cannot access the file system.
    """
    file_columns = ("_metadata.file_path as path", "_metadata.file_name")
    if _arrow_reaches(folders.qualify_path(spark, folder)):
        files_df = spark.read.load(
            folder, "binaryFile", **_FILE_DISCOVERY_OPTIONS
        ).selectExpr(*file_columns)
        files_df = files_df.coalesce(spark.sparkContext.defaultParallelism)
        return files_df.withColumn(
            "header", arrow_udf(_read_first_lines, "string")("path")
        )
    lines_df = spark.read.text(folder, **_FILE_DISCOVERY_OPTIONS).filter(
        "_metadata.file_block_start = 0 and trim(value) != ''"
    )
    indexed_df = lines_df.selectExpr(
        *file_columns, "value", "monotonically_increasing_id() as place"
    )
    return indexed_df.groupBy("path", "file_name").agg(
        min_by("value", "place").alias("header")
    )


def _arrow_reaches(uri: str) -> bool:
    try:
        filesystem, path = fs.FileSystem.from_uri(uri)
        return filesystem.get_file_info(path).type != fs.FileType.NotFound
    except (OSError, ValueError, ImportError):
        return False


def _read_first_lines(uris: pa.Array) -> pa.Array:
    def read_first_line(uri: str) -> str:
        filesystem, path = fs.FileSystem.from_uri(uri)
        with io.TextIOWrapper(filesystem.open_input_stream(path), LATIN_1) as lines:
            return next((line for line in lines if line.strip()), "")

    return pa.array(map(read_first_line, uris.to_pylist()), pa.string())
