"""Extract URLs from forum comments and match them to news sites.

Duplicate comments are identical in every column. They are deduplicated after URL extraction, so
comment bodies are not shuffled. A news link is a URL whose domain exactly matches a listed site; it is
low-credibility (`is_low`) if any entry for that domain has low credibility.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    size,
)

from tallyhouse.functions.urls import extract_urls, normalize_domain, url_domain
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import filter_without_pushdown

LEANINGS = ("left", "center", "right")

_SKETCH_GROUPS = 512


def locate_links(
    comments: DataFrame, sites: DataFrame, normalize: bool = False
) -> DataFrame:
    """Return one row per comment row, URL and matching site entry, without deduplication.

    With `normalize`, domains are normalized before the join, so the `near_miss_domains` also match.
    """
    comment_columns = [name for name in comments.columns if name != "created_utc"]
    links = _explode_urls(_with_urls(comments).select(*comment_columns, "urls"))
    if normalize:
        links, sites = (
            df.withColumn("site_domain", normalize_domain("site_domain"))
            for df in (links, sites)
        )
    return lookup(links, sites, ["site_domain"]).select(
        *comment_columns, "url_pos", "url", *sites.columns
    )


def comment_urls(comments: DataFrame) -> DataFrame:
    """Return one row per URL in each distinct comment, with `url_pos`, `site_domain` and the comment's metadata."""
    return _explode_urls(
        _with_urls(comments).drop("body").dropDuplicates(["comment_id"])
    )


def site_attributes(sites: DataFrame) -> DataFrame:
    """Return one row per listed domain, with each flag (`is_low`, `is_left`, etc.) true if any entry matches."""
    leaning_flags = (
        expr(f"any(leaning <=> '{leaning}') as is_{leaning}") for leaning in LEANINGS
    )
    return sites.groupBy("site_domain").agg(
        expr("any(credibility <=> 'low') as is_low"), *leaning_flags
    )


def news_links(comments: DataFrame, sites: DataFrame, *columns: str) -> DataFrame:
    """Return one row per comment row and news link, with site attributes and `columns`. Duplicates are kept."""
    urls = _explode_urls(_with_urls(comments).select("comment_id", *columns, "urls"))
    return lookup(urls, site_attributes(sites), ["site_domain"])


def news_shares(comments: DataFrame, sites: DataFrame, *columns: str) -> DataFrame:
    """Return one row per distinct comment and linked news domain, with `n_links`, site attributes and `columns`.

    Non-news links are filtered out before the single shuffle, which also deduplicates comments.
    """
    links = news_links(comments, sites, *columns).drop("url")
    n_links = size(collect_set("url_pos")).cast("long")
    return links.groupBy(*links.drop("url_pos").columns).agg(n_links.alias("n_links"))


def near_miss_domains(comments: DataFrame, sites: DataFrame) -> DataFrame:
    """Find unlisted domains that differ from a listed one only by case, port, punctuation or `www.`."""
    unlisted_domains = (
        lookup(
            comment_urls(comments).select("comment_id", "site_domain"),
            sites.select("site_domain"),
            ["site_domain"],
            "left_anti",
        )
        .groupBy("site_domain")
        .agg(
            count("*").alias("n_links"),
            count_distinct("comment_id").alias("n_comments"),
        )
        .withColumn("normal_domain", normalize_domain("site_domain"))
    )
    listed_domains = sites.groupBy(
        normalize_domain("site_domain").alias("normal_domain")
    ).agg(F.min("site_domain").alias("listed_domain"))
    return lookup(
        filter_without_pushdown(unlisted_domains, "normal_domain is not null"),
        listed_domains,
        ["normal_domain"],
    ).select("site_domain", "normal_domain", "listed_domain", "n_links", "n_comments")


def approx_top_urls(comments: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find, in one pass, every URL with at least `min_share` of all links, and none below half that share.

    Each task builds a frequent-items sketch, with a count error of at most `min_share / 4` of all
    links. Sketches are merged in two stages so that no single task receives all of them.
    """
    max_items_tracked = round(16 / min_share)
    top_k = round(2 / min_share)
    estimate_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    return (
        _with_urls(comments)
        .selectExpr(
            "explode(urls) as url",
            f"spark_partition_id() % {_SKETCH_GROUPS} as task_group",
        )
        .groupBy("task_group")
        .agg(
            expr(f"approx_top_k_accumulate(url, {max_items_tracked}) as sketch"),
            expr("count(*) as n_links"),
        )
        # Without a grouping key, a task with no input would emit an empty sketch, which Spark cannot serialize.
        .groupBy(lit("all"))
        .agg(expr(f"{estimate_expr} as top"), expr("sum(n_links) as total_links"))
        .selectExpr("inline(top) as (url, approx_links)", "total_links")
        .filter(f"approx_links >= {0.75 * min_share} * total_links")
    )


def _with_urls(comments: DataFrame) -> DataFrame:
    return comments.filter(col("body").contains("://")).withColumn(
        "urls", extract_urls("body")
    )


def _explode_urls(comments: DataFrame) -> DataFrame:
    urls = comments.selectExpr("*", "posexplode(urls) as (url_pos, url)").drop("urls")
    return urls.withColumns(
        {"url_pos": col("url_pos") + 1, "site_domain": url_domain("url")}
    )
