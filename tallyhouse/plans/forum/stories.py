"""Origin, reach and propagation speed of shared news stories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, struct

from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.forum.activity import author_or_null
from tallyhouse.plans.forum.links import news_links
from tallyhouse.sources.scratch import materialize

_URL_WINDOW = "over (partition by url)"
_URL_RUNNING_WINDOW = "over (partition by url order by elapsed_s)"


def compute_story_spread(comments: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each news URL's earliest comment, its reach, and two durations in whole seconds from that comment.

    `crossover_s` is the time to reach a second community, and `half_s` the time to reach half of its shares.
    Shares are pre-aggregated by second and by community before windowing, to tolerate heavy skew on one URL.
    """
    links = news_links(
        comments, sites, "author", "subreddit", "created_utc"
    ).dropDuplicates(["comment_id", "url"])
    columns = (
        "url",
        "site_domain",
        "is_low",
        "comment_id",
        "author",
        "lower(subreddit) as community",
        "created_utc",
    )
    shares = materialize(links.selectExpr(*columns), "shares")
    stories = materialize(
        shares.groupBy("url", "site_domain", "is_low").agg(
            F.min(struct("created_utc", "comment_id", "author", "community")).alias(
                "origin"
            ),
            count("*").alias("n_shares"),
            count_distinct(author_or_null()).alias("n_authors"),
        ),
        "stories",
    )
    share_delays = skew_join(
        shares, stories.selectExpr("url", "origin.created_utc as began"), "url"
    ).selectExpr(
        "url", "community", "(created_utc - began) div interval 1 second as elapsed_s"
    )
    half_share_times = (
        share_delays.groupBy("url", "elapsed_s")
        .agg(count("*").alias("n"))
        .selectExpr(
            "*",
            f"2 * sum(n) {_URL_RUNNING_WINDOW} >= sum(n) {_URL_WINDOW} as is_past_half",
        )
        .groupBy("url")
        .agg(expr("min(if(is_past_half, elapsed_s, null)) as half_s"))
    )
    community_reach = (
        share_delays.dropna(subset=["community"])
        .groupBy("url", "community")
        .agg(F.min("elapsed_s").alias("elapsed_s"))
        .selectExpr("*", f"row_number() {_URL_RUNNING_WINDOW} as reached")
        .groupBy("url")
        .agg(
            expr("count(*) as n_communities"),
            expr("min(if(reached = 2, elapsed_s, null)) as crossover_s"),
        )
    )
    return (
        stories.join(half_share_times, "url")
        .join(community_reach, "url", "left")
        .selectExpr(
            "url",
            "site_domain",
            "is_low",
            *(
                f"origin.{name} as origin_{name}"
                for name in ("comment_id", "author", "community")
            ),
            "origin.created_utc as origin_time",
            "n_shares",
            "n_authors",
            "coalesce(n_communities, 0) as n_communities",
            "crossover_s",
            "half_s",
        )
    )
