from tallyhouse.llm import queries, sql
from tallyhouse.llm.lines import drop_common_lines
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    FOOTER,
    assert_colliding_columns_preserved,
    create_corpus_df,
    with_colliding_columns,
)


def test_query_matches_sql(spark, corpus):
    assert_matches_sql(
        queries.common_line_removal(spark, corpus), sql.COMMON_LINE_REMOVAL, corpus
    )


def test_drop_common_lines_returns_expected_text_and_counts(spark, no_broadcast):
    cases = [
        (1, "top\n Café\t\nab\n\nend", "top\nab\n\nend", 5, 1),
        (2, "CAFé\r\nab\ncafé", "ab", 3, 2),
        (3, "CAFÉ\nab\n café", "CAFÉ\nab\n café", 3, 0),
        (4, "café\ncafé", "café\ncafé", 2, 0),
        (0, "café", "", 1, 1),
        (0, "café", "", 1, 1),
        (0, "pair\ncafé\n", "pair\n", 3, 1),
        (5, "pair\npair", "pair\npair", 2, 0),
        (None, "pair\ncafé", "pair", 2, 1),
        (None, None, None, 1, 0),
    ]
    docs = with_colliding_columns(
        create_corpus_df(spark, [case[:2] for case in cases]), "n_lines"
    )
    rows = drop_common_lines(docs, min_documents=3, min_chars=4).collect()
    actual = [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows]
    assert_same_rows(actual, [(doc_id, *expected) for doc_id, _, *expected in cases])
    assert_colliding_columns_preserved(rows)


def test_handles_line_shared_by_all_documents_and_heavily_repeated_in_one(
    spark, no_broadcast
):
    docs = spark.range(5000).selectExpr(
        "id doc_id", f"repeat('{FOOTER}\n', if(id = 0, 100000, 1)) || id as text"
    )
    cleaned = drop_common_lines(docs)
    assert cleaned.filter("text != string(doc_id)").select(
        "doc_id", "n_dropped"
    ).collect() == [(4999, 0)]
