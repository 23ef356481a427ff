"""Reply cascade metrics for comments that link to news ("sharers").

Joining every sharer to all its descendants would be quadratic in a deep thread. Instead, replies are aggregated
by author at their nearest sharer ancestor, and the sharer tree is decomposed into paths. Each partial aggregate
is propagated once to each of its few ancestor paths, and cumulative sums along a path give the totals.

If parent references form a cycle, the edges between its sharers are removed so that each becomes a tree root.
Each of them is an ancestor of all the cycle's trees, so their totals are derived from the per-tree totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnotnull,
    lit,
    substr,
    when,
)

from tallyhouse.operators.ancestry import (
    ancestor_paths,
    find_loops,
    nearest_marked_ancestors,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.rows import union_all
from tallyhouse.plans.forum.activity import author_or_null
from tallyhouse.plans.forum.links import news_shares
from tallyhouse.sources.scratch import materialize

# A `parent_id` with this prefix refers to a comment; any other refers to a submission.
COMMENT_PREFIX = "t1_"


def reply_cascades(comments: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute reply counts, maximum reply depth and distinct repliers for each comment with a news link."""
    nodes = materialize(_build_comment_tree(comments, sites), "comment-tree")
    reply_stats = materialize(_replies_by_nearest_sharer(nodes), "branches")
    sharers = nodes.filter("is_marked").select("node", "has_low_link")
    edges = reply_stats.filter("sharer is not null")
    cycles = find_loops(_replies_to_links(edges))
    cycle_sharers = cycles.selectExpr("node as sharer", "loop")
    tree_edges = edges.join(cycle_sharers, "sharer", "left_anti")
    paths, entry_points = ancestor_paths(
        sharers.select("node").join(_replies_to_links(tree_edges), "node", "left")
    )
    path_replies = (
        skew_join(
            reply_stats.filter("sharer is null").unionByName(tree_edges),
            entry_points,
            "node",
        )
        .withColumns(
            {
                "n_direct": expr("if(steps = 0, n_direct, 0)"),
                "depth": expr("steps + depth"),
            }
        )
        .select("path", "height", "author", "n_direct", "n_replies", "depth")
    )
    totals = _aggregate_along_paths(sharers.join(paths, "node"), path_replies)
    if cycles.isEmpty():
        return totals
    totals = materialize(totals, "tree-totals")
    members = cycles.withColumnRenamed("node", "comment_id")
    replies = skew_join(
        path_replies, paths.join(cycles, "node").select("path", "loop"), "path"
    )
    cycle_totals = _aggregate_over_loops(
        totals.join(members, "comment_id"), edges.join(cycle_sharers, "sharer"), replies
    )
    return totals.join(members, "comment_id", "left_anti").unionByName(cycle_totals)


def _replies_to_links(replies: DataFrame) -> DataFrame:
    return replies.selectExpr("sharer as node", "node as ancestor", "depth as steps")


def _aggregate_over_loops(
    member_totals: DataFrame, edges: DataFrame, replies: DataFrame
) -> DataFrame:
    """Combine per-tree totals into cycle-wide totals for each cycle member, excluding the member itself.

    `edges` holds the replies between cycle members, and `replies` holds all replies in their trees.
    """
    authors = (
        union_all([edges, replies])
        .dropna(subset=["author"])
        .groupBy("loop", "author")
        .agg(expr("if(sum(n_replies) = 1, max(sharer), null) as only_comment"))
    )
    self_author_counts = authors.selectExpr(
        "only_comment as comment_id", "1 as n_own_authors"
    ).dropna()
    member_replies = edges.filter("sharer != node").selectExpr(
        "node as comment_id", "n_direct as n_direct_members"
    )
    cycle_window = "over (partition by loop)"
    ordered_spec = "partition by loop order by steps"
    forward_depth = f"max(steps + max_depth) over ({ordered_spec} desc)"
    wraparound_depth = f"max(steps + max_depth) over ({ordered_spec} rows between unbounded preceding and 1 preceding)"
    return (
        member_totals.join(member_replies, "comment_id", "left")
        .join(self_author_counts, "comment_id", "left")
        .join(
            authors.groupBy("loop").agg(count("*").alias("n_authors")), "loop", "left"
        )
        .fillna(0)
        .selectExpr(
            "comment_id",
            "has_low_link",
            "n_direct + n_direct_members as n_direct",
            f"sum(n_descendants + 1) {cycle_window} - 1 as n_descendants",
            f"int(greatest({forward_depth}, max(steps) {cycle_window} + {wraparound_depth}) - steps) as max_depth",
            "n_authors - n_own_authors as n_repliers",
        )
    )


def _aggregate_along_paths(sharers: DataFrame, replies: DataFrame) -> DataFrame:
    """Accumulate the replies at or below each sharer on its path. Authors are counted once, at their lowest height."""
    first_seen = (
        replies.dropna(subset=["author"])
        .groupBy("path", "author")
        .agg(F.min("height").alias("height"))
    )
    cumulative_window = "over (partition by path order by height)"
    return (
        union_all([sharers, replies, first_seen.withColumn("is_new_author", lit(True))])
        .groupBy("path", "height")
        .agg(
            *(F.max(name).alias(name) for name in ("node", "has_low_link", "depth")),
            *(F.sum(name).alias(name) for name in ("n_direct", "n_replies")),
            count("is_new_author").alias("n_new_authors"),
        )
        .selectExpr(
            "node as comment_id",
            "has_low_link",
            "coalesce(n_direct, 0) as n_direct",
            f"coalesce(sum(n_replies) {cumulative_window}, 0) as n_descendants",
            f"coalesce(height + max(depth - height) {cumulative_window}, 0) as max_depth",
            f"sum(n_new_authors) {cumulative_window} as n_repliers",
        )
    )


def _build_comment_tree(comments: DataFrame, sites: DataFrame) -> DataFrame:
    """Deduplicate comments into `node` and `parent` rows, setting `is_marked` on those with a news link."""
    shares = (
        news_shares(comments, sites)
        .groupBy("comment_id")
        .agg(bool_or("is_low").alias("has_low_link"))
    )
    is_reply = col("parent_id").startswith(COMMENT_PREFIX)
    parent = when(is_reply, substr("parent_id", lit(len(COMMENT_PREFIX) + 1)))
    return (
        comments.select(
            "comment_id", parent.alias("parent"), author_or_null().alias("author")
        )
        .dropDuplicates(["comment_id"])
        .join(shares, "comment_id", "left")
        .withColumn("is_marked", isnotnull("has_low_link"))
        .withColumnRenamed("comment_id", "node")
    )


def _replies_by_nearest_sharer(nodes: DataFrame) -> DataFrame:
    """Aggregate replies by nearest sharer ancestor (`node`) and author.

    Replies that are themselves sharers get separate rows, identified by `sharer`. These are the edges between sharers.
    """
    return (
        nearest_marked_ancestors(nodes)
        .join(nodes, "node")
        .groupBy(
            col("ancestor").alias("node"),
            "author",
            expr("if(is_marked, node, null) as sharer"),
        )
        .agg(
            expr("count(*) as n_replies"),
            expr("count_if(steps = 1) as n_direct"),
            expr("max(steps) as depth"),
        )
    )
