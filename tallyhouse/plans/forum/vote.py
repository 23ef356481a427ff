"""Infer each author's home location by majority vote: the place whose communities they post in most.

An author's top places by post count are the candidates. A single candidate has status 'sole'. A tie is
'intra-state' if any two candidates share a state. Otherwise it is resolved by the author's posts in the
candidates' state-level communities ('tie-broken'), or remains 'out-of-state' if there are no such posts.

`activity` is any DataFrame with `community`, `author` and `n_posts`; a community-author pair may span many rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when

from tallyhouse.operators.joins import fits_broadcast, find_hot_keys, lookup, skew_join
from tallyhouse.operators.rows import union_all
from tallyhouse.plans.forum.activity import post_counts
from tallyhouse.plans.forum.gazetteer import (
    PLACE_COLUMNS,
    listed_communities,
    state_communities,
    voting_communities,
)
from tallyhouse.sources.scratch import materialize, release

RESOLVED_STATUSES = ("sole", "tie-broken")
TIED_STATUSES = ("intra-state", "out-of-state")
NO_VOTE = "no-vote"

_AUTHOR_WINDOW = "over (partition by author)"
_AUTHOR_STATE_WINDOW = "over (partition by author, state_name)"


def rank_author_places(activity: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return one row per author and place posted in, with `status` set for winners and unresolved ties.

    After aggregation, the gazetteer's row count bounds every window partition, even for bot accounts.
    All windows share a single shuffle by author.
    """
    return _break_ties(_classify_ties(_count_votes(activity, gazetteer)))


def _count_votes(activity: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Count each author's posts per place (`n_posts`) and in that place's state-level community (`state_posts`).

    State-level posts are included as rows with a null place, so votes and tie-break counts take one pass.
    """
    community_locations = union_all(
        [voting_communities(gazetteer), state_communities(gazetteer)]
    )
    # Pre-aggregate before a salted join, which would send all of a bot's identical rows to one task.
    counts = activity if fits_broadcast(community_locations) else post_counts(activity)
    return (
        lookup(
            counts.select("community", "author", "n_posts"),
            community_locations,
            ["community"],
        )
        .groupBy("author", *PLACE_COLUMNS)
        .agg(F.sum("n_posts").alias("n_posts"))
        .repartition("author")
        .selectExpr(
            "*",
            f"max(if(place_name is null, n_posts, 0)) {_AUTHOR_STATE_WINDOW} as state_posts",
        )
        .filter("place_name is not null")
    )


def _classify_ties(votes: DataFrame) -> DataFrame:
    """Flag each author's candidates and record the tie type, if any, in `moves`."""
    tie_type_expr = f"case when max(n_in_state) {_AUTHOR_WINDOW} > 1 then 'intra-state' when n_tied > 1 then 'out-of-state' end"
    return (
        votes.selectExpr(
            "*", f"n_posts = max(n_posts) {_AUTHOR_WINDOW} as is_candidate"
        )
        .selectExpr(
            "*",
            f"sum(n_posts) {_AUTHOR_WINDOW} as local_posts",
            f"count_if(is_candidate) {_AUTHOR_WINDOW} as n_tied",
            f"count_if(is_candidate) {_AUTHOR_STATE_WINDOW} as n_in_state",
        )
        .selectExpr("*", f"{tie_type_expr} as moves")
    )


def _break_ties(votes: DataFrame) -> DataFrame:
    """Flag the candidate with the most state-level posts in an out-of-state tie as `chosen`, and set `status`."""
    sort_key = "struct(-state_posts as rank, place_name, state_name)"
    is_eligible = "is_candidate and moves = 'out-of-state' and state_posts > 0"
    status_expr = """case when not is_candidate then null
                     when moves is null then 'sole'
                     when chosen then 'tie-broken'
                     when best_claim is null then moves end"""
    return (
        votes.selectExpr(
            "*",
            f"min(if({is_eligible}, {sort_key}, null)) {_AUTHOR_WINDOW} as best_claim",
        )
        .selectExpr("*", f"best_claim <=> {sort_key} as chosen")
        .selectExpr("*", f"{status_expr} as status")
    )


def get_initial_candidates(activity: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return each author's candidates before tie-breaking, with the tie type in `moves`."""
    candidates = rank_author_places(activity, gazetteer).filter("is_candidate")
    return candidates.select(
        "author", *PLACE_COLUMNS, "n_posts", "n_tied", "local_posts", "moves"
    )


def locate_authors(activity: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return one row per resolved author, and one row per candidate for authors who remain tied."""
    return (
        rank_author_places(activity, gazetteer)
        .filter("status is not null")
        .select("author", *PLACE_COLUMNS, "n_posts", "status")
    )


def get_author_states(activity: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the `state_name` of each resolved author."""
    return (
        rank_author_places(activity, gazetteer)
        .filter(col("status").isin(*RESOLVED_STATUSES))
        .select("author", "state_name")
    )


def get_tie_evidence(activity: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return each candidate in an out-of-state tie, with its state-level post count and `chosen` flag."""
    tied_candidates = rank_author_places(activity, gazetteer).filter(
        "is_candidate and moves = 'out-of-state'"
    )
    evidence = tied_candidates.select("author", *PLACE_COLUMNS, "state_posts", "chosen")
    return lookup(
        evidence, state_communities(gazetteer), ["state_name"], "left"
    ).selectExpr(
        "author",
        *PLACE_COLUMNS,
        "community as state_community",
        "state_posts",
        "chosen",
    )


def summarize_resolution(activity: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Count authors and their total posts for each of the five statuses. `activity` is read twice."""
    statuses = locate_authors(activity, gazetteer).select("author", "status").distinct()
    totals = activity.groupBy("author").agg(F.sum("n_posts").alias("n_posts"))
    authors = totals.join(statuses, "author", "left").fillna({"status": NO_VOTE})
    status_placeholders = activity.sparkSession.sql(
        "select explode(?) as status", [[*RESOLVED_STATUSES, *TIED_STATUSES, NO_VOTE]]
    )
    return (
        union_all([authors, status_placeholders])
        .groupBy("status")
        .agg(
            expr("count(author) as n_authors"),
            expr("coalesce(sum(n_posts), 0) as n_posts"),
        )
        .selectExpr(
            "*", "try_divide(n_authors, sum(n_authors) over ()) * 100 as author_pct"
        )
    )


def place_residents(activity: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Count posters and residents per place, and compute the residents' share of its posts."""
    is_resident = col("status").isin(*RESOLVED_STATUSES)
    return (
        rank_author_places(activity, gazetteer)
        .groupBy(*PLACE_COLUMNS)
        .agg(
            count("*").alias("n_posters"),
            F.sum("n_posts").alias("n_posts"),
            count_if(is_resident).alias("n_residents"),
            F.sum(when(is_resident, col("n_posts")).otherwise(0)).alias(
                "resident_posts"
            ),
            count_if(col("status").isin(*TIED_STATUSES)).alias("n_tied"),
        )
        .selectExpr("*", "resident_posts / n_posts * 100 as resident_pct")
    )


def validate_vote(counts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Measure how often a vote on later, held-out posts confirms resolved locations, by `status` and `n_posts`.

    `counts` flags the holdout period with `is_later` and is read twice. `confirmed_pct` excludes residents
    who are absent from the holdout vote or remain tied in it.
    """
    home_locations = locate_authors(counts.filter("not is_later"), gazetteer).filter(
        col("status").isin(*RESOLVED_STATUSES)
    )
    location_expr = F.max(
        when(col("status").isin(*RESOLVED_STATUSES), struct(*PLACE_COLUMNS))
    ).alias("later")
    holdout_locations = (
        locate_authors(counts.filter("is_later"), gazetteer)
        .groupBy("author")
        .agg(location_expr, expr("true voted"))
    )
    outcome_expr = """case when voted is null then 'absent'
                      when later is null then 'tied'
                      when later.state_name != state_name then 'other_state'
                      when later.place_name != place_name then 'same_state'
                      else 'same_place' end"""
    outcomes = ("absent", "tied", "same_place", "same_state", "other_state")
    outcome_counts = (
        expr(f"count_if(outcome = '{outcome}') as n_{outcome}") for outcome in outcomes
    )
    return (
        home_locations.join(holdout_locations, "author", "left")
        .withColumn("outcome", expr(outcome_expr))
        .groupBy("status", "n_posts")
        .agg(expr("count(*) as n_authors"), *outcome_counts)
        .selectExpr(
            "*",
            "try_divide(n_same_place, n_authors - n_absent - n_tied) * 100 as confirmed_pct",
        )
    )


def propagate_state_labels(counts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Propagate state labels to unresolved authors through communities not listed in the gazetteer.

    Resolved authors are the seeds (`round_no` 0). Each round labels unlisted communities by majority vote
    of their labeled authors, then labels unlabeled authors by majority of their posts in those communities,
    until no new author is labeled. A majority is strictly more than half, and assigned labels never change.

    `counts` has one row per community and author and should be cheap to re-read. Each row is an edge that
    votes once, when either endpoint is first labeled, and is then dropped, so the edge set shrinks each pass.
    """
    listed = listed_communities(gazetteer).select("community")
    propagation = _PropagationState(
        lookup(
            counts.select("community", "author", "n_posts"),
            listed,
            ["community"],
            "left_anti",
        )
    )
    labeled_by_round = [materialize(get_author_states(counts, gazetteer), "residents")]
    while not labeled_by_round[-1].isEmpty():
        labeled_communities = propagation.cast_votes(
            labeled_by_round[-1], "author", "community", "1L"
        )
        labeled_by_round.append(
            materialize(
                propagation.cast_votes(
                    labeled_communities, "community", "author", "n_posts"
                ),
                "placed",
            )
        )
    author_states = union_all(
        authors.withColumn("round_no", lit(round_no))
        for round_no, authors in enumerate(labeled_by_round)
    )
    return counts.select("author").distinct().join(author_states, "author", "left")


class _PropagationState:
    """Track the `edges` between unlabeled authors and communities, and the running vote `tallies` for both."""

    def __init__(self, edges: DataFrame):
        self.edges = edges
        self.tallies = {"author": [], "community": []}
        self._hot = {key: find_hot_keys(edges, key) for key in self.tallies}
        self._stored = {}

    def cast_votes(
        self, frontier: DataFrame, source_key: str, target_key: str, weight_expr: str
    ) -> DataFrame:
        """Send votes from the newly labeled `frontier` to its neighbors; return those with a majority state."""
        edges = self._replace(
            "edges",
            skew_join(self.edges, frontier, source_key, "left", self._hot[source_key]),
        )
        self.edges = edges.filter("state_name is null").drop("state_name")
        votes = edges.filter("state_name is not null").selectExpr(
            target_key, "state_name", f"{weight_expr} as votes"
        )
        target_window = f"over (partition by {target_key})"
        vote_counts = self._replace(
            target_key,
            union_all([*self.tallies[target_key], votes])
            .groupBy(target_key, "state_name")
            .agg(F.sum("votes").alias("votes"))
            .selectExpr(
                "*",
                f"max(votes) {target_window} as most",
                f"sum(votes) {target_window} as total",
            ),
        )
        self.tallies[target_key] = [
            vote_counts.filter("2 * most <= total").select(*votes.columns)
        ]
        return vote_counts.filter("2 * votes > total").select(target_key, "state_name")

    def _replace(self, name: str, df: DataFrame) -> DataFrame:
        previous, self._stored[name] = self._stored.get(name), materialize(df, name)
        if previous is not None:
            release(previous)
        return self._stored[name]
