"""Parse stored HTML pages into one row per repeated block, such as a product tile.

Retail pages contain nested tiles, unclosed tags and HTML-like text in scripts. Finding where an element ends
therefore requires a stack of open tags, which rules out `xpath` or a regular expression alone. The Python code
on the executors only extracts raw text; all further parsing is left to Spark.
"""

import re
import sys
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches up to the first `>` outside a quoted value. The first two alternatives are fast paths for common tags.
_TAG_REST = r"""[^>=]*+(?:>|="[^"]*+">|(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+>?)"""
# Splitting on this yields alternating text and tags, with None for comments, scripts, styles and declarations.
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (?i:script(?=[\s/>]){_TAG_REST}.*?(?:</script\s*>|\Z))
            | (?i:style(?=[\s/>]){_TAG_REST}.*?(?:</style\s*>|\Z))
            | (/?[a-zA-Z]{_TAG_REST})
            | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_TAG_NAME = re.compile(r"/?([^\s/>]+)")
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Selector(NamedTuple):
    """Matches elements by tag name and a single CSS class, or by the full class list if `exact` is set."""

    tag: str
    classes: str
    exact: bool = False

    def accepts(self, tag: str, classes: list[str]) -> bool:
        return tag == self.tag and (
            self.classes.split() == classes if self.exact else self.classes in classes
        )


class Layout(NamedTuple):
    """Selectors for a repeated block and its named text fields. A field set to None selects the block itself."""

    block: Selector
    fields: Mapping[str, Selector | None]


def extract_blocks(
    pages: DataFrame, layouts: Mapping[str, Layout], by: str
) -> DataFrame:
    """Extract one row per block from each page's `html`, using the layout named in the page's `by` column.

    Each row has the page's other columns, a 1-based `block_pos` and, for each field, the trimmed text of
    the first matching element in the block, or null. No shuffle is required.
    """
    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    field_names = list(
        dict.fromkeys(name for layout in layouts.values() for name in layout.fields)
    )
    block_fields = [
        StructField("block_pos", IntegerType()),
        *(StructField(name, StringType()) for name in field_names),
    ]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {key: BlockReader(layout) for key, layout in layouts.items()}
        for batch in batches:
            page_indices, positions, blocks = [], [], []
            for page_index, (key, html) in enumerate(
                zip(batch[by].to_pylist(), batch["html"])
            ):
                page_blocks = readers[key].read(
                    str(html.as_buffer(), "utf-8", "replace")
                )
                page_indices += [page_index] * len(page_blocks)
                positions += range(1, len(page_blocks) + 1)
                blocks += page_blocks
            result = batch.drop_columns(["html"]).take(
                pa.array(page_indices, pa.int32())
            )
            result = result.append_column("block_pos", pa.array(positions, pa.int32()))
            for name in field_names:
                result = result.append_column(
                    name, pa.array([block.get(name) for block in blocks], pa.string())
                )
            yield result

    valid_pages = pages.filter(col(by).isin(*layouts) & col("html").isNotNull())
    return valid_pages.mapInArrow(
        parse_batches, StructType([*passthrough_fields, *block_fields])
    )


class BlockReader:
    """Extracts the blocks matching a layout from individual HTML pages."""

    def __init__(self, layout: Layout):
        self.layout = layout
        self._selectors = {layout.block, *filter(None, layout.fields.values())}
        # Cache parsed tags, since pages from the same site reuse a small set of them.
        self._describe_cached = lru_cache(maxsize=4096)(self._describe)

    def read(self, html: str) -> list[dict[str, str]]:
        tokens = _MARKUP.split(html)
        text_nodes = tokens[::2]
        starts, ends = self._locate(tokens[1::2])
        field_starts = [
            (name, selector and starts[selector])
            for name, selector in self.layout.fields.items()
        ]
        blocks = []
        for block_pos in starts[self.layout.block]:
            record = {}
            for name, candidates in field_starts:
                start = (
                    block_pos
                    if candidates is None
                    else _first_between(candidates, block_pos, ends[block_pos])
                )
                if start is not None:
                    record[name] = "".join(
                        map(_decode_entities, text_nodes[start + 1 : ends[start] + 1])
                    ).strip()
            blocks.append(record)
        return blocks

    def _locate(
        self, tags: list[str | None]
    ) -> tuple[dict[Selector, list[int]], dict[int, int]]:
        """Return the start tag positions for each selector, and a mapping from start to end position.

        An end tag closes the innermost open element of the same name and any unclosed elements inside it.
        """
        starts = {selector: [] for selector in self._selectors}
        ends = {}
        tag_stack = []
        match_stack = []
        open_counts = defaultdict(int)
        for position, (name, opens, closes, selectors) in enumerate(
            map(self._describe_cached, tags)
        ):
            if opens:
                for selector in selectors:
                    starts[selector].append(position)
                    match_stack.append((len(tag_stack), position))
                tag_stack.append(name)
                open_counts[name] += 1
            if closes and open_counts[name]:
                while (innermost := tag_stack.pop()) != name:
                    open_counts[innermost] -= 1
                open_counts[name] -= 1
                while match_stack and match_stack[-1][0] >= len(tag_stack):
                    ends[match_stack.pop()[1]] = position
        ends.update((start, len(tags)) for _, start in match_stack)
        return starts, ends

    def _describe(self, tag: str | None) -> tuple[str, bool, bool, list[Selector]]:
        """Parse a tag into (name, opens an element, closes an element, matching selectors)."""
        if tag is None or not tag.endswith(">"):
            return "", False, False, []
        name_match = _TAG_NAME.match(tag)
        name = name_match[1].lower()
        if tag.startswith("/"):
            return name, False, True, []
        classes, end = [], name_match.end()
        for attribute in _ATTRIBUTE.finditer(tag, end):
            end = attribute.end()
            if attribute[1].lower() == "class":
                classes = _decode_entities(
                    attribute[2] or attribute[3] or attribute[4] or ""
                ).split()
        is_empty = name in _VOID_TAGS or tag[end:].endswith("/>")
        return (
            name,
            True,
            is_empty,
            [
                selector
                for selector in self._selectors
                if selector.accepts(name, classes)
            ],
        )


def _decode_entities(text: str) -> str:
    """Decode HTML entities, returning the text unchanged if a numeric entity is too long for Python to parse."""
    try:
        return unescape(text) if "&" in text else text
    except ValueError:
        return text


def _first_between(positions: list[int], after: int, before: int) -> int | None:
    index = bisect_right(positions, after)
    return (
        positions[index]
        if index < len(positions) and positions[index] < before
        else None
    )
