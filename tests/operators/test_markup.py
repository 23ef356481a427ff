import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.operators.markup import BlockReader, Layout, Selector, extract_blocks
from tallyhouse.sources.tables import create_local_df
from tests import html_tree

FIELDS = {
    "all": None,
    "name": Selector("span", "name"),
    "note": Selector("div", "note"),
}
LAYOUT = Layout(Selector("li", "tile"), FIELDS)

# Synthetic fragments for generating deliberately malformed HTML.
HTML_FRAGMENTS = [
    *(
        '<li class="tile">',
        "<LI id=1 class='big tile'>",
        '<li class="tile-ad">',
        "<li>",
        "</li>",
        "</LI >",
    ),
    *(
        '<span class="name">',
        "<span title='a>b' class=name>",
        '<span class="name"/>',
        "<span>",
        "</span>",
    ),
    *(
        '<div class="note">',
        '<div data-class="note">',
        "<div class=note/>",
        "<div>",
        "</div>",
        "<ul>",
        "</ul>",
    ),
    *(
        "<br>",
        "</br>",
        "<img src=x>",
        "<p>",
        "</p>",
        "<!DOCTYPE html>",
        '<!-- <li class="tile"> -->',
    ),
    *(
        "<script>'<li class=\"tile\"></div>'</script>",
        "<style>li>span{}</style>",
        "<script-like>",
    ),
    *("text", " ", "\n", "&amp;", "&#36;", "&nbsp;", "1 < 2", "é"),
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_block_reader_matches_standard_parser(html):
    expected = [
        {
            "all": tile.text().strip(),
            "name": tile.field("span", "name"),
            "note": tile.field("div", "note"),
        }
        for tile in html_tree.parse(html).find_all("li", "tile")
    ]
    assert [
        {name: block.get(name) for name in LAYOUT.fields}
        for block in BlockReader(LAYOUT).read(html)
    ] == expected


@pytest.mark.parametrize(
    "junk", ["<a", "<a b='", "<!--", "<script>", "<div>", "<div></b>", "<"]
)
def test_parses_repeated_malformed_markup_in_linear_time(junk):
    start_time = time.perf_counter()
    blocks = BlockReader(LAYOUT).read(
        '<li class="tile"><span class="name">A</span></li>' + junk * 200_000
    )
    assert blocks == [{"all": "A", "name": "A"}]
    assert time.perf_counter() - start_time < 10


def test_extract_blocks_tolerates_undecodable_pages(spark):
    # Synthetic pages with invalid UTF-8 or an oversized character reference.
    pages = [
        {"site": "x", "raw": b'<li class="tile">' + payload}
        for payload in (b"\xff\xfe", b"&#" + b"9" * 5000)
    ]
    pages_df = create_local_df(spark, pages, "site string, raw binary").selectExpr(
        "site", "string(raw) as html"
    )
    assert extract_blocks(pages_df, {"x": LAYOUT}, by="site").count() == 2


def test_extract_blocks_selects_layout_by_site(spark):
    html = '<li class="tile"><span class="name">A</span></li><li class="tile"></li><p class="a b">B</p>'
    pages = [{"site": site, "html": html} for site in ("x", "y", "unknown")] + [
        {"site": "x"}
    ]
    layouts = {
        "x": LAYOUT,
        "y": Layout(Selector("p", "a b", exact=True), {"name": None}),
    }
    blocks_df = extract_blocks(
        create_local_df(spark, pages, "site string, html string"), layouts, by="site"
    )
    names = sorted(blocks_df.select("site", "block_pos", "name").collect())
    assert names == [("x", 1, "A"), ("x", 2, None), ("y", 1, "B")]
