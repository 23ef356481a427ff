"""Clean forum dump records and count posts per author and community."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    substring,
    when,
    xxhash64,
)

from tallyhouse.functions.parsing import parse_timestamp
from tallyhouse.operators.rows import filter_without_pushdown, modes_by
from tallyhouse.sources.dumps import DUMP_TYPES

# Only posts created before this time are counted.
CUTOFF = datetime(2020, 11, 4)
DELETED = "[deleted]"
DROP_REASONS = ("no_author", "other_community", "bad_time", "after_cutoff")

# 2 ** 13 HyperLogLog registers give a standard error of about 1.15%.
_SKETCH_BITS = 13


def author_or_null() -> Column:
    """Return `author`, or null if the account is unknown or deleted."""
    return nullif("author", lit(DELETED))


def with_community(df: DataFrame, lowercase: bool = True) -> DataFrame:
    """Parse `kind` and `community` (lowercased by default) from `file_name`. Both are null for unrecognized files."""
    cases = " ".join(
        f"when endswith(file_name, '_{kind}.csv') then '{kind}'" for kind in DUMP_TYPES
    )
    community = expr(
        "left(file_name, length(file_name) - length(kind) - length('_.csv'))"
    )
    return df.selectExpr("*", f"case {cases} end as kind").withColumn(
        "community", _normalize_case(community, lowercase)
    )


def _normalize_case(name: Column, lowercase: bool) -> Column:
    return lower(name) if lowercase else name


def classify_posts(
    posts: DataFrame, cutoff: datetime = CUTOFF, lowercase: bool = True
) -> DataFrame:
    """Add `kind`, `community` and `outcome`: 'kept', the first matching drop reason, or 'stray' (unrecognized file)."""
    is_before_cutoff = parse_timestamp("utc_datetime_str") < lit(
        cutoff.isoformat()
    ).cast("timestamp_ntz")
    cutoff_outcome = get(lit(["after_cutoff", "kept"]), is_before_cutoff.cast("int"))
    outcome = (
        when(isnull("kind"), "stray")
        .when(author_or_null().isNull(), "no_author")
        .when(
            ~_normalize_case(col("subreddit"), lowercase).eqNullSafe(col("community")),
            "other_community",
        )
        .when(col("has_time"), coalesce(cutoff_outcome, lit("bad_time")))
        .otherwise("kept")
    )
    return with_community(posts, lowercase).withColumn("outcome", outcome)


def clean_posts(
    posts: DataFrame, cutoff: datetime = CUTOFF, lowercase: bool = True
) -> DataFrame:
    """Return posts that have a known author, match their dump's community and predate the cutoff.

    Dumps without a timestamp column skip the cutoff check. `n_posts` is 1, so the rows can be used as counts.
    If `lowercase` is false, a post's community is matched against the file name case-sensitively.
    """
    valid_posts = filter_without_pushdown(
        classify_posts(posts, cutoff, lowercase), "outcome = 'kept'"
    )
    return valid_posts.selectExpr(
        "community", "author", "1L as n_posts", "subreddit_id"
    )


def post_counts(valid_posts: DataFrame) -> DataFrame:
    """Sum `n_posts` per community and author."""
    return valid_posts.groupBy("community", "author").agg(
        F.sum("n_posts").alias("n_posts")
    )


def counts_around_cutoff(posts: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Count posts per community, author and `is_later`, which flags posts made at or after the cutoff."""
    eligible_posts = filter_without_pushdown(
        classify_posts(posts, cutoff), "outcome in ('kept', 'after_cutoff')"
    )
    is_later = expr("outcome = 'after_cutoff' as is_later")
    return eligible_posts.groupBy("community", "author", is_later).agg(
        count("*").alias("n_posts")
    )


def author_activity(valid_posts: DataFrame) -> DataFrame:
    """Return `n_posts` and the most frequent `subreddit_id` (lowest on ties) per community and author."""
    modal_id = "min(nvl2(subreddit_id, struct(-n_posts as rank, subreddit_id), null)).subreddit_id"
    return (
        valid_posts.groupBy("community", "author", "subreddit_id")
        .agg(F.sum("n_posts").alias("n_posts"))
        .groupBy("community", "author")
        .agg(F.sum("n_posts").alias("n_posts"), expr(f"{modal_id} as subreddit_id"))
    )


def conflicting_ids(valid_posts: DataFrame) -> DataFrame:
    """Return authors with multiple `subreddit_id` values in one community, along with the most frequent IDs."""
    conflicts = modes_by(valid_posts, ["community", "author"], "subreddit_id").filter(
        "n_values > 1"
    )
    return conflicts.withColumnsRenamed({"n_values": "n_ids", "modes": "modal_ids"})


def dump_audit(posts: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Count each dump file's kept posts, and its dropped posts by reason."""
    count_exprs = (
        expr(f"count_if(outcome = '{outcome}') as n_{outcome}")
        for outcome in (*DROP_REASONS, "kept")
    )
    posts_by_file = classify_posts(posts, cutoff).groupBy(
        "file_name", "kind", "community"
    )
    return posts_by_file.agg(count("*").alias("n_rows"), *count_exprs).fillna(
        {"kind": "stray"}
    )


def approx_authors(posts: DataFrame) -> DataFrame:
    """Count posts and approximate distinct authors per community and month, with subtotals and a grand total.

    The dumps are scanned once to build an HLL sketch per community and month. Coarser grains merge those sketches.
    """
    has_valid_timestamp = parse_timestamp("utc_datetime_str").isNotNull()
    month = when(
        has_valid_timestamp, substring("utc_datetime_str", 1, len("yyyy-MM"))
    ).otherwise("unknown")
    grain = get(
        lit(["community_month", "community", "month", "total"]),
        grouping_id().cast("int"),
    )
    return (
        posts.filter(isnotnull("subreddit") & author_or_null().isNotNull())
        .groupBy(lower("subreddit").alias("community"), month.alias("post_month"))
        .agg(
            count("*").alias("n_posts"),
            hll_sketch_agg(xxhash64("author"), _SKETCH_BITS).alias("sketch"),
        )
        .cube("community", "post_month")
        .agg(
            grain.alias("grain"),
            F.sum("n_posts").alias("n_posts"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_authors"),
        )
        .select("grain", "community", "post_month", "n_posts", "approx_authors")
        .fillna("all")
    )
