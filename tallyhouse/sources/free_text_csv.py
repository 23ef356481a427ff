"""Splittable reader for UTF-8 CSV files of any size with a header and multiline quoted values.

Spark cannot split such a file, because a split may begin inside a quoted value. This reader scans each split as
plain lines and tracks both possible quote states until they agree on a record boundary, usually at the first line
with a quoted value. From there, records are reassembled within the split. The few remaining lines at the split
boundaries form valid CSV when taken in file order, and are reassembled the same way after a small shuffle.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    expr,
    from_csv,
    inline,
    lit,
    posexplode,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type

from tallyhouse.sources.csv_files import CSV_OPTIONS
from tallyhouse.sources.csv_grammar import ends_inside_quotes, split_records
from tallyhouse.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_ROWS = 4096


def read_free_text_csv(
    spark: SparkSession, path: str, schema: str, line_end: str = "\n"
) -> DataFrame:
    """Read a CSV file or folder in a single scan, using the same grammar regardless of file size.

    Records may end in LF, CRLF or CR. Files are split at `line_end`, so pass CR for large CR-only files.
    """
    line = col("value")
    lines_df = spark.read.text(path, lineSep=line_end).select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        lit(0).cast("long").alias("place"),
        expr("_metadata.file_block_start = 0 as may_be_header"),
        line.cast("binary").alias("text"),
        ends_inside_quotes(line).alias("opens"),
        (~line.contains('"') | ends_inside_quotes(concat(lit('"'), line))).alias(
            "stays_open"
        ),
    )
    reassembled_df = materialize(_reassemble_records(lines_df, line_end), "csv-records")
    boundary_df = (
        reassembled_df.where("opens is not null")
        .repartition("file")
        .sortWithinPartitions("file", "split", "place")
    )
    complete_df = reassembled_df.where("opens is null").union(
        _reassemble_records(boundary_df.withColumn("split", expr("0L")), line_end)
    )
    records = array_remove(split_records(col("text").cast("string")), "")
    return (
        complete_df.select(
            "may_be_header", posexplode(records).alias("number", "record")
        )
        .where("not (may_be_header and number = 0)")
        .select(inline(array(from_csv("record", schema, CSV_OPTIONS))))
    )


def _reassemble_records(lines_df: DataFrame, line_end: str) -> DataFrame:
    arrow_type = to_arrow_type(lines_df.schema.toNullable())

    def reassemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_batches = (
            [column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns]
            for batch in batches
        )
        splits = groupby(
            (row for batch in column_batches for row in zip(*batch)), itemgetter(0, 1)
        )
        rows = (
            (*key, *row)
            for key, lines in splits
            for row in _reassemble_split_records(lines, key[1] == 0, line_end.encode())
        )
        for chunk in batched(rows, _BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    return lines_df.mapInArrow(reassemble_partition, lines_df.schema.toNullable())


def _reassemble_split_records(
    lines: Iterable[tuple], is_aligned: bool, line_end: bytes
) -> Iterator[tuple]:
    """Yield complete records with null quote flags, and unmerged lines whose record may cross a split boundary."""
    quote_states = {False} if is_aligned else {False, True}
    buffer, has_content = [], False
    for line_index, (
        _,
        _,
        _,
        may_be_header,
        text,
        opens_quote,
        quote_stays_open,
    ) in enumerate(lines):
        buffer.append(
            (
                line_index,
                may_be_header and not has_content,
                text,
                opens_quote,
                quote_stays_open,
            )
        )
        has_content = has_content or bool(text.strip(b"\r\n"))
        quote_states = {
            quote_stays_open if in_quotes else opens_quote for in_quotes in quote_states
        }
        if True not in quote_states:
            yield from (
                [
                    (
                        *buffer[0][:2],
                        line_end.join(line[2] for line in buffer),
                        None,
                        None,
                    )
                ]
                if is_aligned
                else buffer
            )
            buffer, is_aligned = [], True
    yield from buffer
