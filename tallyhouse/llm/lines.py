"""Remove boilerplate lines shared by many documents, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.names import unique_column_name
from tallyhouse.llm.expressions import (
    WHITESPACE,
    lower_ascii,
    let,
    split_lines,
    hash128,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.rows import filter_without_pushdown
from tallyhouse.sources.scratch import materialize, release


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 5,
    min_chars: int = 40,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_counts: bool = True,
) -> DataFrame:
    """Remove common lines from each text. If `with_counts`, add `n_lines` (before removal) and `n_dropped`.

    Each line is normalized to a key by trimming ASCII whitespace and lowercasing A-Z. A key is common if it has
    at least `min_chars` code points and appears in at least `min_documents` documents. Only the document with
    the largest id retains such a line, with all its occurrences. Other lines keep their order and content.

    Only hashes and positions are shuffled to find common lines. Lines are deduplicated per document before
    being counted per key, and hot keys are salted, so a line can safely appear in every document.

    A null or empty text counts as one empty line and is left unchanged. Rows that share an id count as one
    document but are cleaned independently. Rows with a null id are not counted and lose all common lines. Other
    columns pass through; existing columns with the same names as the added ones are overwritten.
    """
    row_key_col = unique_column_name(docs, "row")
    dropped_col = unique_column_name(docs, "dropped")
    keyed = docs.withColumn(
        row_key_col,
        struct(col(id_col).alias("id"), xxhash64(text_col).alias("version")),
    )
    lines = materialize(
        _hashed_lines(keyed, col(row_key_col), col(text_col), min_chars), "lines"
    )
    to_drop = materialize(
        _dropped_positions(lines, min_documents).toDF(row_key_col, dropped_col),
        "dropped-lines",
    )
    release(lines)

    positions = col(dropped_col)
    updates = {
        text_col: when(positions.isNull(), col(text_col)).otherwise(
            _remove_lines_at(col(text_col), positions)
        )
    }
    if with_counts:
        updates["n_lines"] = size(split_lines(text_col)).cast("long")
        updates["n_dropped"] = coalesce(array_size(positions), lit(0)).cast("long")
    return (
        keyed.join(to_drop, row_key_col, "left")
        .withColumns(updates)
        .drop(row_key_col, dropped_col)
    )


def _hashed_lines(
    docs: DataFrame, row_key: Column, text: Column, min_chars: int
) -> DataFrame:
    lines = docs.select(row_key.alias("row"), text.alias("text"))
    lines = lines.select(
        "row", posexplode(split_lines("text")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(WHITESPACE)))
    long_lines = filter_without_pushdown(trimmed, length("line") >= min_chars)
    normalized = long_lines.withColumn("line", lower_ascii(col("line")))
    return normalized.select("row", "position", hash128("line").alias("key"))


def _dropped_positions(lines: DataFrame, min_documents: int) -> DataFrame:
    common_keys = (
        lines.groupBy("key")
        .agg(
            count_distinct("row.id").alias("n_documents"),
            F.max("row.id").alias("keeper"),
        )
        .filter(col("n_documents") >= min_documents)
    )
    dropped_lines = skew_join(lines, common_keys, "key").filter("not row.id <=> keeper")
    return dropped_lines.groupBy("row").agg(collect_set("position"))


def _remove_lines_at(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return let(split_lines(text), join_remaining_lines)
