"""File-to-file entry points for the forum research workload."""

import json
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.operators.rows import repartition_for_write
from tallyhouse.plans.forum import activity, links, stories, vote
from tallyhouse.plans.forum.activity import CUTOFF
from tallyhouse.plans.forum.gazetteer import skipped_communities
from tallyhouse.sources import folders
from tallyhouse.sources.csv_files import LATIN_1, read_lookup
from tallyhouse.sources.dumps import list_dumps, compute_listing_digest, read_dumps
from tallyhouse.sources.free_text_csv import read_free_text_csv
from tallyhouse.sources.outputs import Output, write_keyed, write_table
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stored_table import PartitionedTable
from tallyhouse.sources.tables import SCHEMAS, read_parquet

_COUNTS_METADATA_FILE = "_counted.json"


def publish_author_activity(
    spark: SparkSession,
    dumps: str,
    output: str,
    *,
    cutoff: datetime = CUTOFF,
    fold_case: bool = True,
    encoding: str = LATIN_1,
    multiline: bool = False,
) -> Output:
    """Read a directory of dumps and publish post counts per author as one CSV output per community.

    The output is fully overwritten, so rerunning after an interruption does not double-count.
    """
    posts = read_dumps(spark, dumps, encoding=encoding, multiline=multiline)
    counts = activity.author_activity(activity.clean_posts(posts, cutoff, fold_case))
    return write_keyed(
        repartition_for_write(counts, "community"),
        output,
        "author_activity",
        ["community"],
    )


def publish_author_locations(
    spark: SparkSession,
    dumps: str,
    gazetteer: str,
    output: str,
    *,
    cutoff: datetime = CUTOFF,
    fold_case: bool = True,
    recount: bool = False,
    encoding: str = LATIN_1,
    multiline: bool = False,
) -> Output:
    """Infer author locations by majority vote and publish resolved and tied authors as two CSV outputs.

    Post counts are saved with a fingerprint of the settings and the dumps' paths, sizes and modification times.
    Later runs reuse the counts unless the fingerprint changes or `recount` is set, so restarting or rerunning
    with a corrected gazetteer is cheap. Communities excluded from the vote are also reported.
    """
    counts_path = f"{output}/post_counts"
    fingerprint = json.dumps(
        [
            compute_listing_digest(spark, dumps),
            cutoff.isoformat(),
            fold_case,
            encoding,
            multiline,
        ]
    )
    is_cached = folders.exists(spark, f"{counts_path}/{_COUNTS_METADATA_FILE}")
    if (
        recount
        or not is_cached
        or folders.read_metadata_file(spark, counts_path, _COUNTS_METADATA_FILE)
        != fingerprint
    ):
        posts = read_dumps(spark, dumps, encoding=encoding, multiline=multiline)
        write_table(
            activity.post_counts(activity.clean_posts(posts, cutoff, fold_case)),
            output,
            "post_counts",
        )
        folders.write_note(spark, counts_path, _COUNTS_METADATA_FILE, fingerprint)
    counts = spark.read.parquet(counts_path)
    gazetteer_df = read_lookup(spark, gazetteer, "gazetteer")

    dump_files = activity.with_community(list_dumps(spark, dumps))
    write_table(
        skipped_communities(dump_files, counts, gazetteer_df),
        output,
        "skipped_communities",
        "csv",
    )
    outcome = when(col("status").isin(*vote.RESOLVED_STATUSES), "resolved").otherwise(
        "tied"
    )
    author_locations = vote.locate_authors(counts, gazetteer_df).withColumn(
        "outcome", outcome
    )
    return write_keyed(author_locations, output, "author_locations", ["outcome"])


def publish_vote_validation(
    spark: SparkSession,
    dumps: str,
    gazetteer: str,
    output: str,
    *,
    cutoff: datetime = CUTOFF,
    encoding: str = LATIN_1,
    multiline: bool = False,
) -> Output:
    """Publish how often posts after the cutoff confirm the home locations inferred from posts before it."""
    posts = read_dumps(spark, dumps, encoding=encoding, multiline=multiline)
    counts = materialize(activity.counts_around_cutoff(posts, cutoff), "post-counts")
    summary = vote.validate_vote(counts, read_lookup(spark, gazetteer, "gazetteer"))
    return write_table(summary, output, "vote_validation", "csv")


def publish_news_links(
    spark: SparkSession,
    comments: str,
    sites: str,
    output: str,
    *,
    normalize: bool = False,
) -> Output:
    """Read CSV comment files and a site list, and publish every link to a listed news site."""
    df = read_free_text_csv(spark, comments, SCHEMAS["forum_comments"])
    news_links = links.locate_links(
        df, read_lookup(spark, sites, "news_sites"), normalize
    )
    return write_table(news_links, output, "news_links")


def publish_story_spread(
    spark: SparkSession, comments: str, sites: str, output: str
) -> Output:
    """Read a Parquet comments table and a site list, and publish the origin and spread of each shared news story."""
    df = read_parquet(spark, comments, "forum_comments")
    return write_table(
        stories.compute_story_spread(df, read_lookup(spark, sites, "news_sites")),
        output,
        "news_stories",
    )


def merge_comment_extracts(
    spark: SparkSession, extracts: str, table: str
) -> PartitionedTable:
    """Merge overlapping comment extracts into a date-partitioned table, deduplicating on `comment_id`.

    Each file or directory in `extracts` is one Parquet extract. Duplicates of a comment have the same date,
    so each extract is checked only against the partitions it covers.
    """
    archive = PartitionedTable(
        spark, table, f"{SCHEMAS['forum_comments']}, created_date date", "created_date"
    )
    for extract_name in folders.list_names(spark, extracts):
        if extract_name not in archive.applied and not extract_name.startswith(
            ("_", ".")
        ):
            comments = read_parquet(
                spark, f"{extracts}/{extract_name}", "forum_comments"
            )
            comments_with_date = comments.withColumn(
                "created_date", col("created_utc").cast("date")
            )
            archive.insert_unseen([extract_name], comments_with_date, ["comment_id"])
    return archive
