"""Tests for reading and writing WARC files. All archives, including the corrupt ones, are synthetic."""

import gzip
import zlib

from tallyhouse.llm import queries, sql, warc
from tallyhouse.llm.warc_format import gzip_member
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_corpus_df, with_colliding_columns

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"5;note=1\r\nhello\r\nA\r\n\r\n\r\n world\r\n0\r\nExpires: never\r\n\r\n"
)


def record(kind, name, block, **fields):
    extra_headers = [
        f"warc-{field.replace('_', '-')}:  {value}" for field, value in fields.items()
    ]
    headers = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {name}",
        "Content-Type: application/http",
        *extra_headers,
    ]
    return (
        "\r\n".join([*headers, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def segments(name, total=len(CHUNKED_RESPONSE)):
    """Split the response into 12 segments so that numeric and lexicographic segment order differ."""
    blocks = [CHUNKED_RESPONSE[start : start + 8] for start in range(0, 88, 8)]
    middle = [
        record(
            "continuation",
            f"{name}{n}",
            block,
            segment_origin_id=name,
            segment_number=n,
        )
        for n, block in enumerate(blocks[1:], 2)
    ]
    last_fields = {
        "segment_origin_id": name,
        "segment_number": 12,
        "segment_total_length": total,
    }
    last = record("continuation", "z", CHUNKED_RESPONSE[88:], **last_fields)
    return [record("response", name, blocks[0], segment_number=1), *middle, last]


def test_query_matches_sql(spark, corpus, no_broadcast):
    assert_matches_sql(
        queries.archived_pages(spark, corpus), sql.ARCHIVED_PAGES, corpus
    )


def test_pages_round_trip_with_small_segments_chunks_and_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "BATCH_BYTES", 300)
    texts = [text and text[:500] for text in EDGE_CASE_TEXTS] + [
        "\r\n" * n for n in range(1, 60)
    ]
    pages = [(n, "http://a.example/a b", text) for n, text in enumerate(texts * 2)]
    pages += [(None, None, "語" * 200), (900, None, "y" * 200)] * 2
    output_dir = f"{tmp_path}/warc"
    warc.write_warc(
        with_colliding_columns(create_corpus_df(spark, pages, "pages"), "payload"),
        output_dir,
        segment_bytes=61,
        chunk_bytes=17,
    )
    rows = (
        warc.resolve_revisits(warc.read_warc(spark, output_dir))
        .select("page_id", "url", "payload", "problem")
        .collect()
    )
    expected_urls = {
        None: "about:blank",
        "http://a.example/a b": "http://a.example/a%20b",
    }
    assert_same_rows(
        rows,
        [
            (page_id, expected_urls[url], (text or "").encode(), None)
            for page_id, url, text in pages
        ],
    )


def test_each_record_is_a_standard_gzip_member(spark, tmp_path):
    pages = create_corpus_df(
        spark,
        [(1, "http://a.example", "x" * 150), (2, "http://b.example", "x" * 150)],
        "pages",
    )
    warc.write_warc(pages, f"{tmp_path}/warc", segment_bytes=200)
    record_types = []
    for remaining in (path.read_bytes() for path in tmp_path.glob("warc/*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            remaining = decompressor.unused_data
            assert (
                decompressor.eof
                and version == "WARC/1.1"
                and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            )
            record_types.append(fields["WARC-Type"])
    assert sorted(record_types) == ["continuation", "response", "revisit"]


def test_large_gzip_member_ends_with_zero_byte():
    member = gzip_member(b"x" * 2**24)
    assert member.endswith(b"\0") and len(gzip.decompress(member)) == 2**24


def test_reassembles_third_party_archives_across_files_and_reports_corruption(
    spark, tmp_path
):
    records = [
        *segments("whole"),
        segments("whole")[3],
        *segments("miscounted", total=5),
        *segments("headless")[1:],
        *segments("endless")[:-1],
        segments("lonely")[0],
        *segments("gappy")[::11],
        record(
            "response",
            "plain",
            b"HTTP/1.0 200 OK\r\n\r\n" + record("response", "inner", b""),
        ),
        record("response", "torn", CHUNKED_HEADERS + b"9\r\nshort\r\n"),
        record("revisit", "again", b"", refers_to="whole"),
        record("revisit", "orphan", b"", refers_to="torn"),
    ][::-1]
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(b"stray bytes" + b"".join(records[::2]))
    )
    (tmp_path / "b.warc").write_bytes(
        b"".join(records[1::2]) + record("response", "cut", CHUNKED_RESPONSE)[:-20]
    )
    result_df = warc.resolve_revisits(warc.read_warc(spark, str(tmp_path))).select(
        "record_id", "payload", "problem"
    )
    problems = dict.fromkeys(
        ["headless", "endless", "lonely", "gappy"], "missing segment"
    ) | {
        "miscounted": "wrong total length",
        "torn": "bad framing",
        "orphan": "missing original",
        "cut": "truncated",
        None: "not a record",
    }
    payloads = dict.fromkeys(["whole", "again"], b"hello\r\n\r\n world") | {
        "plain": record("response", "inner", b"")
    }
    expected = [
        (record_id, payloads.get(record_id), problems.get(record_id))
        for record_id in [*problems, *payloads]
    ]
    assert_same_rows(result_df.collect(), expected)
