from collections import Counter

import corpus_pipeline
from tallyhouse.llm.queries import read_documents
from tallyhouse.sources.scratch import materialize
from tests.llm.corpus import (
    FOOTER,
    assert_colliding_columns_preserved,
    create_corpus_df,
    generate_prose,
    with_colliding_columns,
    write_corpus,
)


def test_each_stage_processes_previous_stage_output(spark, odd_corpus):
    null_id_docs = create_corpus_df(
        spark, [(None, generate_prose(50, "nameless")), (None, None)] * 2
    )
    docs = with_colliding_columns(
        read_documents(spark, odd_corpus).union(null_id_docs),
        "n_lines",
        "score",
        "size",
    )
    input_dtypes = docs.dtypes
    snapshots = [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, odd_corpus), name)
        snapshots.append(docs.collect())
    raw, identified, cleaned, deduplicated, mixed, pieces = snapshots

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert (
        count_ids(row for row in raw if row.lang)
        <= count_ids(identified)
        < count_ids(raw)
    )
    assert all(any(map(str.isalpha, row.text)) for row in identified)
    assert count_ids(cleaned) == count_ids(identified) and all(
        row.n_chars == len(row.text) for row in cleaned
    )
    assert sum(FOOTER.lower() in row.text.lower() for row in cleaned) == 1
    long_doc_ids = [
        {row.doc_id for row in rows if row.n_chars > 100_000}
        for rows in (cleaned, deduplicated)
    ]
    assert (
        len(long_doc_ids[0]) == 2
        and long_doc_ids[1] == {min(long_doc_ids[0])}
        and set(count_ids(deduplicated).values()) == {1}
    )
    assert count_ids(row for row in raw if row.lang in ("de", "ja")) <= count_ids(
        deduplicated
    )
    # One source has most of the words, so every source gets a complete epoch.
    assert set(mixed) == set(deduplicated) and set(count_ids(mixed).values()) == {1, 2}
    assert count_ids(row for row in pieces if row.piece == 0) == count_ids(mixed)
    assert_colliding_columns_preserved(mixed)


def test_empty_corpus_yields_no_pieces(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_publish_writes_corpus_and_sequences(spark, tmp_path):
    docs = [
        {
            "doc_id": n,
            "text": generate_prose(100, n % 10),
            "lang": "en",
            "source": "web",
        }
        for n in range(20)
    ]
    corpus_pipeline.publish(
        spark, write_corpus(tmp_path, documents=docs), f"{tmp_path}/out"
    )
    corpus, sequences = (
        spark.read.parquet(f"{tmp_path}/out/{name}").collect()
        for name in ("corpus", "sequences")
    )
    assert len(corpus) == 15 and {row.doc_id for row in corpus} == set(range(10))
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == sorted(
        row.doc_id for row in corpus
    )
    assert all(len(row.ids) == 4 * row.n_tokens for row in sequences)
