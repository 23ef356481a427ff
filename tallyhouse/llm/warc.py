"""Write pages to WARC archives and read them back, reassembling segmented records.

I/O goes through Spark's built-in readers and writers, so archives can be on any storage backend and retried tasks
leave no partial files.
"""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_set,
    concat_ws,
    expr,
    get,
    length,
    lit,
    regexp_extract_all,
    rtrim,
    sha2,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.names import unique_column_name
from tallyhouse.llm.batches import BATCH_BYTES, byte_slices
from tallyhouse.llm.expressions import null_to_empty
from tallyhouse.llm.warc_format import (
    BLANK_LINE,
    PAGE_ID_FIELD,
    gzip_member,
    http_payload,
    build_page_records,
    consume_records,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources import folders
from tallyhouse.sources.scratch import materialize, release


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    segment_bytes: int = 2**14,
    chunk_bytes: int = 2**12,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to `.warc.gz` files in a new folder.

    The payload is the UTF-8 html, transfer-encoded in chunks of `chunk_bytes`. Blocks larger than `segment_bytes`
    are split across continuation records. Identical payloads of at least `min_revisit_bytes` are deduplicated: the
    smallest page id gets the response record and the rest get revisit records. Each record is a separate gzip member.

    A null html becomes an empty payload. A null or empty url is written as `about:blank`, and spaces and control
    characters in urls are percent-encoded. Rows with a null id are written as responses and never revisited.
    Duplicate rows are written again with the same record id. Other columns are ignored.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def encode_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in byte_slices(batch["payload"]):
                # Strip each member's trailing zero byte; the text writer restores it as the line separator.
                members = [
                    gzip_member(record).removesuffix(b"\0")
                    for page in batch[row_slice].to_pylist()
                    for record in build_page_records(
                        page, date, segment_bytes, chunk_bytes
                    )
                ]
                yield pa.record_batch({"member": pa.array(members, pa.binary())})

    url, payload = (null_to_empty(name).cast("binary") for name in ("url", "html"))
    payloads = pages.select(
        F.col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    revisits = _find_revisits(payloads.filter(length("payload") >= min_revisit_bytes))
    members = payloads.join(revisits, ["page_id", "digest"], "left").mapInArrow(
        encode_pages, "member binary"
    )
    members.select(F.col("member").cast("string")).write.text(
        folder, compression="none", lineSep="\0"
    )
    release(revisits)
    for name in folders.list_names(pages.sparkSession, folder):
        if name.endswith(".txt"):
            folders.move(
                pages.sparkSession,
                f"{folder}/{name}",
                f"{folder}/{name.removesuffix('.txt')}.warc.gz",
            )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read and reassemble the WARC records in a folder, replacing `block` with `payload`.

    The payload is the de-chunked body for HTTP messages and the raw block for other records. It is null for
    revisits (see `resolve_revisits`) and for records with a `problem`, which is either `bad framing` or one of
    the errors reported by `read_segments` and `reassemble_segments`.
    """

    @arrow_udf("binary")
    def http_payloads(messages: pa.Array) -> pa.Array:
        bodies = [
            http_payload(message or b"")
            for message in messages.to_numpy(zero_copy_only=False)
        ]
        return pa.array(bodies, pa.binary())

    records = reassemble_segments(materialize(read_segments(spark, folder), "segments"))
    has_payload = expr("problem is null and not record_type <=> 'revisit'")
    is_http = has_payload & null_to_empty("content_type").rlike("(?i)^application/http")
    decoded = records.withColumn("body", http_payloads(when(is_http, F.col("block"))))
    return decoded.withColumns(
        {
            "payload": when(is_http, F.col("body")).when(has_payload, F.col("block")),
            "problem": when(is_http & F.col("body").isNull(), "bad framing").otherwise(
                F.col("problem")
            ),
        }
    ).drop("block", "body")


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's `.warc.gz` and `.warc` files into one row per raw record, with header fields and `block`.

    Each compressed file is streamed by a single task regardless of size; uncompressed files are loaded whole.
    Corrupt records are flagged in `problem` as `truncated`, `no length`, or `not a record` for unparseable bytes.
    """
    path = F.col("_metadata.file_path").alias("path")
    compressed = spark.read.text(
        folder, lineSep=BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc")
    fragments = compressed.select(path, F.col("value").cast("binary")).union(
        uncompressed.select(path, "content")
    )
    raw_records = fragments.mapInArrow(
        _frame_records, "header binary, block binary, problem string"
    )
    return raw_records.select(
        _header_field("WARC-Record-ID").alias("record_id"),
        _header_field("WARC-Type").alias("record_type"),
        _header_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        _header_field("WARC-Target-URI").alias("url"),
        _header_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        _header_field("Content-Type").alias("content_type"),
        _header_field("WARC-Payload-Digest").alias("stated_digest"),
        _header_field("WARC-Refers-To").alias("original_id"),
        _header_field("WARC-Segment-Origin-ID").alias("origin_id"),
        _header_field("WARC-Segment-Number").try_cast("int").alias("segment"),
        _header_field("WARC-Segment-Total-Length")
        .try_cast("long")
        .alias("total_length"),
        "block",
        "problem",
    )


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each first segment with its continuations, across files, and add `n_segments`.

    Only segmented records are shuffled, and continuations are deduplicated. `problem` is `missing segment`
    unless segment numbers run from 1 to a final segment without gaps or conflicts, and `wrong total length` if
    the combined block length differs from the total declared by the final segment. Orphaned continuations produce
    a single `missing segment` row under their origin id.
    """
    is_continuation = F.col("record_type").eqNullSafe("continuation")
    # Unlike binary values, strings can be concatenated in one pass, and the casts preserve the bytes.
    block_string = F.col("block").cast("string")
    continuations = (
        segments.filter(is_continuation)
        .groupBy(coalesce("origin_id", "record_id").alias("record_id"))
        .agg(
            sort_array(
                collect_set(struct("segment", block_string.alias("block")))
            ).alias("rest"),
            F.max("total_length").alias("stated_length"),
        )
    )
    is_complete = expr(
        "stated_length is not null and segment <=> 1 and rest.segment <=> sequence(2, n_segments)"
    )
    reassembled = (
        segments.filter(~is_continuation & F.col("segment").isNotNull())
        .join(continuations, "record_id", "full")
        .withColumn("block", concat_ws("", block_string, "rest.block").cast("binary"))
        .withColumn(
            "n_segments",
            expr("int(segment is not null) + coalesce(array_size(rest), 0)"),
        )
        .withColumn(
            "problem",
            when(F.col("problem").isNotNull(), F.col("problem"))
            .when(~is_complete, "missing segment")
            .when(length("block") != F.col("stated_length"), "wrong total length"),
        )
        .drop("rest", "stated_length")
    )
    unsegmented = segments.filter(
        ~is_continuation & F.col("segment").isNull()
    ).withColumn("n_segments", lit(1))
    return unsegmented.unionByName(reassembled).drop(
        "origin_id", "segment", "total_length"
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's `columns` from its original record, and add the original's page id as `refers_to`.

    If the original is missing or corrupt, `problem` is set to `missing original`. The join handles skew, since a
    large share of all records may refer to the same original.
    """
    records = materialize(records, "records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    original_col = unique_column_name(records, "original")
    revisits = records.filter(is_revisit)
    originals = (
        records.filter(~is_revisit & F.col("problem").isNull())
        .select(
            F.col("record_id").alias("original_id"),
            struct("page_id", *columns).alias(original_col),
        )
        .join(revisits.select("original_id").distinct(), "original_id", "left_semi")
        .dropDuplicates(["original_id"])
    )
    updates = {name: F.col(original_col)[name] for name in columns} | {
        "refers_to": F.col(original_col)["page_id"]
    }
    updates["problem"] = coalesce(
        "problem", when(F.col(original_col).isNull(), "missing original")
    )
    resolved = (
        skew_join(revisits, originals, "original_id", "left")
        .withColumns(updates)
        .drop(original_col)
    )
    return (
        records.filter(~is_revisit)
        .withColumn("refers_to", lit(None).cast("long"))
        .unionByName(resolved)
    )


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Return each duplicate page's `page_id` and `digest`, with the smallest page id for that digest as `refers_to`."""
    digests = materialize(
        payloads.select("page_id", "digest").dropna(subset=["page_id"]), "digests"
    )
    id_ranges = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last_id")
    )
    originals = id_ranges.filter("refers_to < last_id").drop("last_id")
    revisits = materialize(
        skew_join(digests, originals, "digest")
        .filter("page_id > refers_to")
        .distinct(),
        "revisits",
    )
    release(digests)
    return revisits


def _header_field(name: str) -> Column:
    values = regexp_extract_all(
        F.col("header").cast("string"), lit(rf"\n(?i:{name}):[ \t]*([^\r\n]*)")
    )
    return rtrim(get(values, 0))


def _frame_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split files into records. Each file arrives as an ordered sequence of fragments delimited by blank lines."""
    rows = (
        row
        for batch in batches
        for row in zip(*(col.to_numpy(zero_copy_only=False) for col in batch.columns))
    )
    for _, fragments in groupby(rows, itemgetter(0)):
        buffer = bytearray(next(fragments)[1])
        flush_threshold = BATCH_BYTES
        for _, fragment in fragments:
            buffer += BLANK_LINE
            buffer += fragment
            if len(buffer) >= flush_threshold:
                yield _record_batch(buffer, is_end=False)
                flush_threshold = len(buffer) + BATCH_BYTES
        yield _record_batch(buffer, is_end=True)


def _record_batch(buffer: bytearray, is_end: bool) -> pa.RecordBatch:
    struct_type = pa.struct(
        {"header": pa.binary(), "block": pa.binary(), "problem": pa.string()}
    )
    return pa.RecordBatch.from_struct_array(
        pa.array(list(consume_records(buffer, is_end)), struct_type)
    )
