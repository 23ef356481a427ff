from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import queries, sql
from tallyhouse.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    create_corpus_df,
    read_rows,
    with_colliding_columns,
)


def compute_expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    budget, capped = 1.5 * sum(sizes.values()), {}
    while True:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        budget, capped = budget - sum(newly_capped.values()), capped | newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def test_plan_matches_per_source_cumulative_sum_in_key_order(spark, corpus):
    rows = queries.source_mix(spark, corpus).collect()
    assert_same_rows(
        (row[:3] for row in rows), run_sql(sql.DOCUMENT_AND_SOURCE_SIZES, corpus)[1]
    )
    source_by_id = {
        doc["doc_id"]: doc["source"] for doc in read_rows(corpus, "documents")
    }
    rows_by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.log_key):
        rows_by_source[source_by_id[row.doc_id]].append(row)
    targets = compute_expected_targets(
        {
            source: source_rows[0].source_size
            for source, source_rows in rows_by_source.items()
        }
    )
    for source, source_rows in rows_by_source.items():
        epochs, remaining = divmod(targets[source], source_rows[0].source_size)
        for row in source_rows:
            assert row.target == pytest.approx(targets[source])
            assert row.taken == row.size * (epochs + (row.size / 2 <= remaining))
            remaining -= row.size
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )


def test_small_sample_is_proportional_to_quality(spark):
    docs = spark.range(40_000).selectExpr(
        "id doc_id", "'one' source", "array(1, 3, 0, double('nan'))[id % 4] quality"
    )
    plan = plan_mix(
        docs, MixConfig({"one": 1}, volume=0.025), size=lit(10), quality=col("quality")
    )
    counts = Counter(row.doc_id % 4 for row in plan.filter("taken > 0").collect())
    assert (
        counts.total() == counts[0] + counts[1] == 1000
        and 2.4 < counts[1] / counts[0] < 3.5
    )


def test_mix_repeats_rows_as_planned_regardless_of_join_strategy_and_partitioning(
    spark, odd_corpus, set_conf
):
    docs = queries.read_documents(spark, odd_corpus)
    planned_repeats = Counter(
        {
            row.doc_id: row.repeats
            for row in plan_mix(docs, queries.TRAINING_MIX).collect()
        }
    )
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    colliding_df = with_colliding_columns(docs.repartition(3), "size")
    mixed_df = mix_sources(colliding_df, queries.TRAINING_MIX)
    rows = mixed_df.collect()
    assert (
        mixed_df.columns == colliding_df.columns
        and Counter(row.doc_id for row in rows) == planned_repeats
    )
    assert set(planned_repeats.values()) == {0, 1, 2}
    assert_colliding_columns_preserved(rows)


def test_explicit_weights_handle_null_unlisted_and_empty_sources(spark):
    rows = [(None, "a b", None, None)] * 2 + [
        (1, "a b c d", None, "unnamed"),
        (2, None, None, "wordless"),
    ]
    plan = plan_mix(
        create_corpus_df(spark, rows),
        MixConfig({None: 1, "wordless": 5}, volume=9, max_epochs=3),
    ).drop("log_key")
    assert_same_rows(
        plan.collect(),
        [(None, 2, 4, 12.0, 6, 3)] * 2 + [(1, 4, 4, 0.0, 0, 0), (2, 0, 0, 0.0, 0, 0)],
    )
