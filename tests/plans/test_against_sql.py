"""Check that queries expressible in plain SQL match their reference SQL on typical, edge-case and empty tables."""

import pytest

from tallyhouse.cli import QUERIES
from tallyhouse.plans.forum import sql as forum_sql
from tests.helpers import assert_matches_sql


def test_cascades_match_sql_when_all_threads_are_treated_as_deep(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.ancestry.SHALLOW_DEPTH", 0)
    assert_matches_sql(
        QUERIES["news_reply_cascades"](spark, awkward_dir),
        forum_sql.NEWS_REPLY_CASCADES,
        awkward_dir,
    )
