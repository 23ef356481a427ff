from datetime import date
from itertools import product

import pytest

from tallyhouse.sources import dumps
from tallyhouse.sources.csv_files import (
    WINDOWS_1252,
    read_csv,
    read_lookup,
    read_ordered_csv,
)
from tallyhouse.sources.dumps import list_dumps, read_dumps
from tallyhouse.sources.free_text_csv import read_free_text_csv
from tallyhouse.sources.sheets import read_sheets
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.helpers import assert_same_rows, get_physical_plan


def test_every_windows_1252_character_is_decoded(spark, tmp_path):
    text = bytes(range(0x80, 0x100)).decode(WINDOWS_1252, "ignore")
    (tmp_path / "a.csv").write_text(
        f"text,n\r\n{text},1\r\nplain,oops\r\n", WINDOWS_1252
    )
    df = read_csv(spark, str(tmp_path), "text string, n int", encoding=WINDOWS_1252)
    assert df.collect() == [(text, 1), ("plain", None)]


def test_rows_are_numbered_in_file_order_across_files_and_splits(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", "2000")
    for name, values in {
        "b.csv": range(11, 3001),
        "a.csv": range(1, 11),
        "aa.csv": [],
    }.items():
        (tmp_path / name).write_text(
            "A title\nvalue\n" + "".join(f"{value}\n" for value in values)
        )
    schema = "position bigint, day date, value int"
    day = date(2023, 1, 1)
    df = read_ordered_csv(
        spark,
        str(tmp_path),
        schema,
        constants={"day": day},
        skip_lines=2,
        encoding=WINDOWS_1252,
    )
    assert sorted(df.collect()) == [(value, day, value) for value in range(1, 3001)]


def test_numbered_files_preserve_source_positions(spark, tmp_path):
    (tmp_path / "a.csv").write_text("A title\nposition,value\n7,x\n3,y\n")
    df = read_ordered_csv(
        spark,
        str(tmp_path),
        "position bigint, value string",
        numbered=True,
        skip_lines=2,
    )
    assert df.collect() == [(7, "x"), (3, "y")]


def test_row_with_malformed_position_is_not_skipped_as_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("position,value\n7,x\noops,y\n")
    df = read_ordered_csv(
        spark, str(tmp_path), "position bigint, value string", numbered=True
    )
    assert df.collect() == [(7, "x"), (None, "y")]


def test_lookup_preserves_blank_entries_in_order(spark, tmp_path):
    (tmp_path / "list.csv").write_text('a,b\n"two\nlines",""\n,\nlast,x\n')
    df = read_lookup(spark, str(tmp_path / "list.csv"), "gazetteer").select(
        "ordinal", "subreddit", "place_name"
    )
    assert sorted(df.collect()) == [
        (1, "two\nlines", ""),
        (2, None, None),
        (3, "last", "x"),
    ]


@pytest.mark.parametrize("split_bytes", ["3000", "1g"])
def test_multiline_records_are_reassembled_across_splits(
    spark, tmp_path, set_conf, split_bytes
):
    set_conf("spark.sql.files.maxPartitionBytes", split_bytes)

    def quote_field(text):
        return "" if text is None else '"' + text.replace('"', '""') + '"'

    texts = [*EDGE_CASE_STRINGS, None, "\n\n", '"\n"', "行业", "a long value\n" * 300]
    records = [(row_id, *pair) for row_id, pair in enumerate(product(texts, texts))]
    for name, line_end, chunk in (
        ("a.csv", "\n", records[:100]),
        ("b.csv", "\r\n", records[100:]),
    ):
        lines = [
            "n,a,b",
            *(f"{row_id},{quote_field(a)},{quote_field(b)}" for row_id, a, b in chunk),
            "",
            "",
        ]
        (tmp_path / name).write_bytes(line_end.join(lines).encode())
    df = read_free_text_csv(spark, str(tmp_path), "n int, a string, b string")
    assert sorted(df.collect()) == records


@pytest.mark.parametrize(
    ("line_end", "split_at"), [("\n", "\n"), ("\r\n", "\n"), ("\r", "\n"), ("\r", "\r")]
)
def test_unescaped_quote_handling_matches_spark_csv_reader(
    spark, tmp_path, set_conf, line_end, split_at
):
    set_conf("spark.sql.files.maxPartitionBytes", "300")
    fields = [
        "plain",
        'a 65" screen',
        '55" or 65"',
        '"one, ""two"""',
        '"' + "a line, and\n" * 30 + '"',
        '""',
        "",
    ]
    records = [
        "n,a,b",
        *(f"{row_id},{a},{b}" for row_id, (a, b) in enumerate(product(fields, fields))),
    ]
    (tmp_path / "a.csv").write_bytes(line_end.join(records).encode())
    reader_args = spark, str(tmp_path), "n int, a string, b string"
    rows = sorted(read_free_text_csv(*reader_args, split_at).collect())
    assert len(rows) == 49 and rows == read_csv(*reader_args, multiline=True).collect()


def test_unclosed_quote_raises_instead_of_dropping_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,a\n1,"never closed\n2,next\n')
    with pytest.raises(Exception, match="unclosed quote"):
        read_free_text_csv(spark, str(tmp_path), "n int, a string").collect()


def test_unescaped_quote_in_sheet_does_not_drop_rows(spark, tmp_path):
    (tmp_path / "1_summary.csv").write_bytes(
        b'TVs 55" and up\n\nBrand,65"\rA,1\r\n"B" sets,2\nC,3\n'
    )
    cells = [row.cells for row in sorted(read_sheets(spark, str(tmp_path)).collect())]
    assert cells == [
        ['TVs 55" and up'],
        [None],
        ["Brand", '65"'],
        ["A", "1"],
        ['"B" sets', "2"],
        ["C", "3"],
    ]


def test_sheets_preserve_blank_and_ragged_rows(spark, tmp_path):
    (tmp_path / "12_500+.csv").write_bytes(
        'Title\r\n\r\n,"$1,200","say ""hi""\nagain","",\r\n行业'.encode("utf-8-sig")
    )
    (tmp_path / "12_by size_2.csv").write_text("," * 5000 + "end\n")
    (tmp_path / "readme.csv").write_text("not a sheet")
    expected = [
        (12, "500+", 1, ["Title"]),
        (12, "500+", 2, [None]),
        (12, "500+", 3, [None, "$1,200", 'say "hi"\nagain', "", None]),
        (12, "500+", 4, ["行业"]),
        (12, "by size_2", 1, [None] * 5000 + ["end"]),
    ]
    assert_same_rows(read_sheets(spark, str(tmp_path)).collect(), expected)


@pytest.mark.parametrize("needs_scan", [False, True])
def test_dumps_are_read_by_column_name(
    spark, tmp_path, set_conf, monkeypatch, needs_scan
):
    if needs_scan:
        monkeypatch.setattr(dumps, "_arrow_reaches", lambda uri: False)
    set_conf("spark.sql.files.maxPartitionBytes", "500")
    # The accounts are synthetic test data.
    files = {
        "New_Town_comments.csv": "utc_datetime_str,score,subreddit,author,subreddit_id\n"
        + "then,1,a,author,t5\n" * 99,
        "New_Town_submissions.csv": '"author","subreddit","subreddit_id"\nzoé,b,\n',
        "Quiet_comments.csv": "author,subreddit,subreddit_id\n",
        "Empty_comments.csv": "",
        "New_Town_comments.csv.bak": "author,subreddit,subreddit_id\nstray,a,t5\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content, "latin-1")
    expected = [("New_Town_comments.csv", True, "author", "a", "t5", "then")] * 99
    expected += [("New_Town_submissions.csv", False, "zoé", "b", None, None)]
    assert_same_rows(read_dumps(spark, str(tmp_path)).collect(), expected)
    assert {row.file_name for row in list_dumps(spark, str(tmp_path)).collect()} == set(
        list(files)[:-1]
    )
    assert (
        "FileScan text"
        in get_physical_plan(dumps._read_column_positions(spark, str(tmp_path)))
    ) == needs_scan
