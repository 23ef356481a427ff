"""Manually maintained lookup table mapping communities to places. Duplicates resolve to the first entry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lower

from tallyhouse.functions.parsing import flag_is_set
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import keep_first, union_all

PLACE_COLUMNS = ("place_name", "state_name")


def listed_communities(gazetteer: DataFrame) -> DataFrame:
    """Return one row per listed community with its `vote_status` and, if the status is 'votes', its place.

    The place comes from the community's first city or district entry. The status is 'not_local' if there is
    no such entry, and 'no_place' if that entry is missing a place or state name.
    """
    first_local_expr = (
        "min(if(is_local, struct(ordinal, place_name, state_name), null))"
    )
    status = """case when first_local is null then 'not_local'
                     when first_local.place_name != 'null' and first_local.state_name != 'null' then 'votes'
                     else 'no_place' end"""
    return (
        _normalize_entries(gazetteer)
        .dropna(subset=["community"])
        .groupBy("community")
        .agg(
            expr("count_if(is_local) as n_local_rows"),
            expr(f"{first_local_expr} as first_local"),
            expr("bool_or(is_state) as is_state_level"),
        )
        .selectExpr(
            "community",
            "n_local_rows",
            f"{status} as vote_status",
            *(
                f"if(vote_status = 'votes', first_local.{name}, null) as {name}"
                for name in PLACE_COLUMNS
            ),
            "is_state_level",
        )
    )


def voting_communities(gazetteer: DataFrame) -> DataFrame:
    """Return the place and state of each community included in the location vote."""
    return (
        listed_communities(gazetteer)
        .filter("vote_status = 'votes'")
        .select("community", *PLACE_COLUMNS)
    )


def state_communities(gazetteer: DataFrame) -> DataFrame:
    """Return the state-level `community` for each `state_name` that has one."""
    state_entries = (
        _normalize_entries(gazetteer)
        .filter("is_state")
        .select("state_name", "ordinal", "community")
    )
    return (
        keep_first(state_entries, ["state_name"], ["ordinal"]).drop("ordinal").dropna()
    )


def community_places(counts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the author count, post count, vote status and place of each community with posts."""
    totals = counts.groupBy("community").agg(
        count("*").alias("n_authors"), F.sum("n_posts").alias("n_posts")
    )
    enriched = lookup(totals, listed_communities(gazetteer), ["community"], "left")
    return enriched.fillna(
        {"n_local_rows": 0, "vote_status": "not_local", "is_state_level": False}
    )


def skipped_communities(
    dump_files: DataFrame, counts: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Return communities excluded from the vote, with the reason: 'empty', 'unlisted', 'not_local' or 'no_place'."""
    combined = union_all(
        [dump_files.select("community"), counts.select("community", "n_posts")]
    )
    totals = combined.groupBy("community").agg(
        expr("coalesce(sum(n_posts), 0) as n_posts")
    )
    reason = "if(n_posts = 0, 'empty', coalesce(vote_status, 'unlisted'))"
    return (
        lookup(totals, listed_communities(gazetteer), ["community"], "left")
        .selectExpr("community", f"{reason} as reason", "n_posts")
        .filter("reason != 'votes'")
    )


def _normalize_entries(gazetteer: DataFrame) -> DataFrame:
    return gazetteer.select(
        "ordinal",
        lower("subreddit").alias("community"),
        lower("place_name").alias("place_name"),
        "state_name",
        (flag_is_set("is_city") | flag_is_set("is_district")).alias("is_local"),
        flag_is_set("is_state").alias("is_state"),
    )
