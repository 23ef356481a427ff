"""Streaming aggregation of author location statistics and news link counts from forum files.

The number of authors and comments is unbounded and late data is always accepted, so no watermark could bound
a state store. These streams keep their state in the stored tables instead.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, sort_array, struct

from tallyhouse.operators.joins import lookup
from tallyhouse.plans.forum.activity import CUTOFF, clean_posts
from tallyhouse.plans.forum.gazetteer import PLACE_COLUMNS, voting_communities
from tallyhouse.plans.forum.links import news_shares
from tallyhouse.sources.csv_files import read_lookup
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.outputs import write_table
from tallyhouse.sources.stored_table import PartitionedTable
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming.runner import run_stream

_AUTHOR_STATS_SCHEMA = (
    "author string, local_posts bigint, n_places bigint, top_posts bigint, n_tied bigint, place_name string, "
    "state_name string, places array<struct<n_posts bigint, place_name string, state_name string>>"
)
_SHARE_SCHEMA = "comment_id string, site_domain string, n_links bigint, score bigint, link_date date"
_COUNT_SCHEMA = "link_date date, site_domain string, n_links bigint, n_comments bigint, total_score bigint, link_month date"


def stream_location_vote(
    spark: SparkSession,
    inbox: str,
    gazetteer: str,
    table: str,
    *,
    cutoff: datetime = CUTOFF,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> KeyedTable:
    """Update each author's top place by post count as dump files arrive in `inbox`. Ties leave the place null.

    Each author's row stores their post counts per place, in an array bounded by the size of the gazetteer.
    """
    stats_table = KeyedTable(spark, table, _AUTHOR_STATS_SCHEMA, ["author"])
    posts_df = clean_posts(
        stream_table(spark, inbox, "community_posts", files_per_batch), cutoff
    )
    votes_df = lookup(
        posts_df,
        voting_communities(read_lookup(spark, gazetteer, "gazetteer")),
        ["community"],
    )

    def upsert_author_stats(batch_df: DataFrame, batch_id: int) -> None:
        new_votes_df = write_table(_sum_votes(batch_df), table, "incoming").read()
        existing_votes_df = stats_table.read(only=new_votes_df).selectExpr(
            "author", "inline(places)"
        )
        stats_table.upsert(
            [batch_id],
            _aggregate_author_stats(existing_votes_df.unionByName(new_votes_df)),
        )

    run_stream(votes_df.writeStream.foreachBatch(upsert_author_stats), table, every)
    return stats_table


def _sum_votes(votes_df: DataFrame) -> DataFrame:
    return votes_df.groupBy("author", *PLACE_COLUMNS).agg(
        F.sum("n_posts").alias("n_posts")
    )


def _aggregate_author_stats(votes_df: DataFrame) -> DataFrame:
    return (
        _sum_votes(votes_df.repartition("author"))
        .groupBy("author")
        .agg(
            F.sum("n_posts").alias("local_posts"),
            count("*").alias("n_places"),
            F.max("n_posts").alias("top_posts"),
            sort_array(
                collect_list(struct("n_posts", *PLACE_COLUMNS)), asc=False
            ).alias("places"),
        )
        .selectExpr(
            "*", "size(filter(places, place -> place.n_posts = top_posts)) as n_tied"
        )
        .selectExpr(
            "*",
            *(
                f"if(n_tied = 1, places[0].{name}, null) as {name}"
                for name in PLACE_COLUMNS
            ),
        )
    )


def stream_news_link_counts(
    spark: SparkSession,
    inbox: str,
    sites: str,
    table: str,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> PartitionedTable:
    """Incrementally update daily link counts per news site, deduplicating comments across batches.

    A second table, `<table>/shares`, is partitioned by day and tracks the comments already counted. A batch is
    added to it only after its counts are committed, so a retry after a crash does not skip uncounted comments.
    """
    counts_table = PartitionedTable(spark, table, _COUNT_SCHEMA, "link_month")
    shares_table = PartitionedTable(
        spark, f"{table}/shares", _SHARE_SCHEMA, "link_date"
    )
    sites_df = read_lookup(spark, sites, "news_sites")
    dedup_keys = ["comment_id", "site_domain"]

    def merge_link_counts(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.selectExpr("*", "date(created_utc) as link_date")
        shares_df = write_table(
            news_shares(dated_df, sites_df, "link_date", "score"),
            shares_table.folder,
            "incoming",
        ).read()
        new_shares_df = shares_table.unseen(shares_df, dedup_keys).selectExpr(
            "*",
            "1L as n_comments",
            "coalesce(score, 0) as total_score",
            "trunc(link_date, 'month') as link_month",
        )
        counts_table.merge(
            [batch_id],
            _sum_links(new_shares_df),
            lambda existing_df, changes_df: _sum_links(
                existing_df.unionByName(changes_df)
            ),
        )
        shares_table.insert_unseen([batch_id], shares_df, dedup_keys)

    comments_df = stream_table(spark, inbox, "forum_comments", files_per_batch)
    writer = comments_df.select(
        "comment_id", "body", "score", "created_utc"
    ).writeStream
    run_stream(writer.foreachBatch(merge_link_counts), table, every)
    return counts_table


def _sum_links(df: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_links", "n_comments", "total_score")
    )
    return df.groupBy("link_month", "link_date", "site_domain").agg(*sum_exprs)
