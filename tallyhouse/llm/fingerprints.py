"""Merkle tree fingerprints over text paragraphs and sections, using only built-in Spark functions.

Paragraphs are delimited by line feeds. Sections use content-defined chunking: a section ends after an empty
paragraph, and after one in eight of the others, selected by hash. Texts without blank lines therefore still have
sections, and inserting a paragraph leaves all other sections unchanged. Each node is the SHA-256 of a one-letter
level prefix and its content, so equal roots imply equal texts. Paragraphs also store a 64-bit code per sentence,
so similarity can be measured even between versions of a single-paragraph text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_position,
    array_union,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    shiftleft,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.expressions import let, split_lines

# Match through the next sentence-ending punctuation. Long runs are split so the length fits in `_LENGTH_BITS`.
# Matching non-ASCII punctuation would make the pattern ten times slower.
_SENTENCE = "[^.!?]{1,200}[.!?]{0,50}|[.!?]{1,50}"
_LENGTH_BITS = 8


def add_fingerprints(
    docs: DataFrame, text_col: str = "text", tree_col: str = "tree"
) -> DataFrame:
    """Add a column with the Merkle tree of each full text, without a shuffle.

    A tree has a `root` and `sections`. A section has a `hash`, the zero-based index of its `first` paragraph,
    and `paragraphs`, each with a `hash`, `n_chars` and the codes of its `sentences`.

    Null text is treated as empty text: one empty paragraph. Trees are built per row, in time linear in the
    text length. Other columns pass through; an existing `tree_col` is overwritten.
    """
    paragraphs = transform(split_lines(text_col), _build_paragraph_node)
    return docs.withColumn(tree_col, let(let(paragraphs, _build_sections), _root))


def fingerprint_similarity(tree: Column, other: Column) -> Column:
    """Return the fraction of two texts' characters that are in shared sentences, counting repeated sentences once.

    Only equal roots score 1: texts that differ only in order or repetition score just below it.
    """
    codes = _sentence_codes(tree)
    other_codes = _sentence_codes(other)
    n_union = _total_length(array_union(codes, other_codes))
    score = let(
        _total_length(array_intersect(codes, other_codes)),
        lambda shared: 2 * shared / (shared + n_union + 1),
    )
    return when(tree["root"] == other["root"], 1.0).otherwise(score)


def first_changed_paragraph(tree: Column, other: Column) -> Column:
    """Return the index of the first differing paragraph in a single tree descent, or null if the roots are equal."""

    def find_in_section(index: Column) -> Column:
        section = get(tree["sections"], index)
        other_section = get(other["sections"], index)
        offset = _first_difference(section["paragraphs"], other_section["paragraphs"])
        return coalesce(
            section["first"] + offset, section["first"], other_section["first"]
        )

    return when(
        tree["root"] != other["root"],
        let(_first_difference(tree["sections"], other["sections"]), find_in_section),
    )


def locate_edits(
    before: DataFrame, after: DataFrame, id_col: str = "doc_id", tree_col: str = "tree"
) -> DataFrame:
    """Return the paragraphs removed or added between two fingerprinted versions of a corpus.

    Trees are compared level by level, expanding only subtrees that are missing from the other version. A paragraph
    is therefore an edit if it is absent from the other version's unmatched sections. Each row has the id, `change`
    (`removed` or `added`), and the paragraph's `section`, index and `n_chars` in its own version.

    If a document exists in only one version, all its paragraphs are edits. Rows with a null id are dropped, and
    rows that share an id are deduplicated and compared together.
    """
    removed, added = (
        version.select(
            col(id_col).alias("id"), lit(change).alias("change"), f"{tree_col}.*"
        )
        for version, change in ((before, "removed"), (after, "added"))
    )
    roots = (
        removed.union(added)
        .dropna(subset=["id"])
        .distinct()
        .repartition("id")
        .withColumnRenamed("root", "hash")
    )
    sections = _filter_unmatched(roots).selectExpr(
        "id", "change", "posexplode(sections) as (section, node)"
    )
    paragraphs = (
        _filter_unmatched(sections.select("id", "change", "section", "node.*"))
        .selectExpr(
            "id",
            "change",
            "section",
            "first",
            "posexplode(paragraphs) as (place, node)",
        )
        .selectExpr(
            "id",
            "change",
            "section",
            "first + place as paragraph",
            "node.hash",
            "node.n_chars",
        )
    )
    return _filter_unmatched(paragraphs).select(
        col("id").alias(id_col), "change", "section", "paragraph", "n_chars"
    )


def _filter_unmatched(nodes: DataFrame) -> DataFrame:
    is_unmatched = "min(change) over (partition by id, hash) = max(change) over (partition by id, hash)"
    return nodes.withColumn("one_sided", expr(is_unmatched)).filter("one_sided")


def _node_hash(level: str, content: Column) -> Column:
    return sha2(concat_ws("", lit(level), content), 256)


def _sentence_code(sentence: Column) -> Column:
    """Pack the hash (high bits) and length into a long: set functions are fast on numbers but quadratic on structs."""
    return shiftleft(xxhash64(sentence), _LENGTH_BITS).bitwiseOR(
        length(sentence).cast("long")
    )


def _build_paragraph_node(text: Column) -> Column:
    codes = transform(regexp_extract_all(text, lit(_SENTENCE), 0), _sentence_code)
    return struct(
        _node_hash("P", text).alias("hash"),
        length(text).alias("n_chars"),
        codes.alias("sentences"),
    )


def _build_sections(paragraphs: Column) -> Column:
    def is_section_end(index: Column) -> Column:
        paragraph = paragraphs[index]
        return (
            (index == size(paragraphs) - 1)
            | (paragraph["n_chars"] == 0)
            | (paragraph["hash"] < "2")
        )

    def build_section(first: Column, last: Column) -> Column:
        return let(
            transform(sequence(first, last), lambda index: paragraphs[index]),
            lambda children: struct(
                _node_hash("S", children["hash"]).alias("hash"),
                first.alias("first"),
                children.alias("paragraphs"),
            ),
        )

    def split_after(ends: Column) -> Column:
        return transform(
            ends,
            lambda last, i: build_section(coalesce(get(ends, i - 1) + 1, lit(0)), last),
        )

    return let(
        F.filter(sequence(lit(0), size(paragraphs) - 1), is_section_end), split_after
    )


def _root(sections: Column) -> Column:
    return struct(
        _node_hash("D", sections["hash"]).alias("root"), sections.alias("sections")
    )


def _first_difference(nodes: Column, other_nodes: Column) -> Column:
    are_equal = zip_with(
        nodes["hash"], other_nodes["hash"], lambda left, right: left.eqNullSafe(right)
    )
    return (array_position(are_equal, False) - 1).cast("int")


def _sentence_codes(tree: Column) -> Column:
    return flatten(flatten(tree["sections"]["paragraphs"])["sentences"])


def _total_length(codes: Column) -> Column:
    return aggregate(
        codes,
        lit(0).cast("long"),
        lambda total, code: total + code.bitwiseAND(2**_LENGTH_BITS - 1),
    )
