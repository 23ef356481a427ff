"""News-sharing metrics by community, author, state and term."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    count,
    count_distinct,
    explode,
    expr,
    first,
    greatest,
    lower,
    zeroifnull,
)

from tallyhouse.functions.urls import distinct_terms
from tallyhouse.operators.proportions import two_proportion_ztest
from tallyhouse.plans.forum.activity import author_or_null
from tallyhouse.plans.forum.links import (
    LEANINGS,
    locate_links,
    news_shares,
    site_attributes,
)
from tallyhouse.sources.scratch import materialize


def top_domains(comments: DataFrame, sites: DataFrame) -> DataFrame:
    """Rank each community's news domains by link count. The number of listed domains bounds each window partition."""
    return (
        news_shares(
            comments.dropna(subset=["subreddit"]), sites, "subreddit", "author", "score"
        )
        .groupBy(lower("subreddit").alias("community"), "site_domain")
        .agg(
            F.sum("n_links").alias("n_links"),
            count("*").alias("n_comments"),
            count_distinct(author_or_null()).alias("n_authors"),
            F.sum(zeroifnull("score")).alias("total_score"),
        )
        .selectExpr(
            "*",
            "n_links / sum(n_links) over (partition by community) * 100 as link_pct",
            "rank() over (partition by community order by n_links desc) as domain_rank",
        )
    )


def author_profiles(comments: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each author's news link counts (total, low-credibility, by leaning), domain count and top leaning."""
    top_leaning_exprs = ", ".join(
        f"if(n_{leaning} = most, '{leaning}', null)" for leaning in LEANINGS
    )
    return (
        news_shares(comments.filter(author_or_null().isNotNull()), sites, "author")
        .groupBy("author")
        .agg(
            expr("sum(n_links) as n_links"),
            expr("sum(if(is_low, n_links, 0)) as n_low"),
            expr("count(distinct site_domain) as n_domains"),
            *(
                expr(f"sum(if(is_{leaning}, n_links, 0)) as n_{leaning}")
                for leaning in LEANINGS
            ),
        )
        .withColumn("most", greatest(*(f"n_{leaning}" for leaning in LEANINGS)))
        .withColumn("leaders", expr(f"array_compact(array({top_leaning_exprs}))"))
        .withColumn(
            "leaning",
            expr("if(most = 0, null, if(size(leaders) = 1, leaders[0], 'tied'))"),
        )
        .drop("most", "leaders")
    )


def sharing_by_state(residents: DataFrame, profiles: DataFrame) -> DataFrame:
    """Z-test the proportion of news sharers who post low-credibility links in each state against all other states."""
    state_counts = (
        residents.join(profiles, "author", "left")
        .groupBy("state_name")
        .agg(
            expr("count(*) as n_residents"),
            expr("coalesce(sum(n_links), 0) as n_links"),
            expr("coalesce(sum(n_low), 0) as n_low"),
            expr("count_if(n_low > 0) as x1"),
            expr("count(n_links) as n1"),
        )
        .selectExpr("*", "sum(x1) over () - x1 as x2", "sum(n1) over () - n1 as n2")
    )
    return two_proportion_ztest(state_counts).select(*state_counts.columns, "z")


def key_terms(comments: DataFrame, sites: DataFrame) -> DataFrame:
    """Z-test each term's document frequency in comments with a low-credibility link against other news comments.

    An empty-string sentinel term is appended to every comment, so the same aggregation yields the cohort sizes.
    """
    comment_links = locate_links(
        comments.select("comment_id", "body"), site_attributes(sites)
    )
    term_counts = materialize(
        comment_links.groupBy("comment_id")
        .agg(bool_or("is_low").alias("is_low"), first("body").alias("body"))
        .select(
            "is_low", explode(array_append(distinct_terms("body"), "")).alias("term")
        )
        .groupBy("term")
        .agg(expr("count_if(is_low) as x1"), expr("count_if(not is_low) as x2")),
        "terms",
    )
    n1, n2 = term_counts.filter("term = ''").select("x1", "x2").first() or (0, 0)
    ztest_input = term_counts.filter("term != ''").selectExpr(
        "term", "x1", f"{n1}L as n1", "x2", f"{n2}L as n2"
    )
    return two_proportion_ztest(ztest_input).select(*ztest_input.columns, "z")
