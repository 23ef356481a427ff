"""Forum analysis queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.forum import (
    activity,
    cascades,
    gazetteer,
    jobs,
    links,
    news,
    vote,
)
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.tables import read_table, table_path


def _read_clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.clean_posts(read_table(spark, data_dir, "community_posts"))


def _materialize_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        activity.post_counts(_read_clean_posts(spark, data_dir)), "post-counts"
    )


def _read_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gazetteer")


def _read_comments_and_sites(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "forum_comments"), read_table(
        spark, data_dir, "news_sites"
    )


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per author and community before the cutoff."""
    return activity.author_activity(_read_clean_posts(spark, data_dir))


def community_dump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept and dropped posts per dump file, broken down by drop reason."""
    return activity.dump_audit(read_table(spark, data_dir, "community_posts"))


def community_id_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors whose posts in one community have conflicting community IDs."""
    return activity.conflicting_ids(_read_clean_posts(spark, data_dir))


def approx_community_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author counts per community and month, with totals."""
    return activity.approx_authors(read_table(spark, data_dir, "community_posts"))


def community_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each community to its place, or to the reason it is excluded from the location vote."""
    return gazetteer.community_places(
        activity.post_counts(_read_clean_posts(spark, data_dir)),
        _read_gazetteer(spark, data_dir),
    )


def location_first_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's top places by post count, before tie-breaking."""
    return vote.get_initial_candidates(
        _read_clean_posts(spark, data_dir), _read_gazetteer(spark, data_dir)
    )


def author_location_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each author's home location by majority vote."""
    return vote.locate_authors(
        _read_clean_posts(spark, data_dir), _read_gazetteer(spark, data_dir)
    )


def location_tie_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state-level post counts used in each tie-break."""
    return vote.get_tie_evidence(
        _read_clean_posts(spark, data_dir), _read_gazetteer(spark, data_dir)
    )


def location_resolution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authors whose location is resolved, tied or unknown after the vote."""
    return vote.summarize_resolution(
        _materialize_post_counts(spark, data_dir), _read_gazetteer(spark, data_dir)
    )


def location_vote_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often posts after the cutoff confirm an author's location, by vote status and post count."""
    counts = activity.counts_around_cutoff(
        read_table(spark, data_dir, "community_posts")
    )
    return vote.validate_vote(
        materialize(counts, "post-counts"), _read_gazetteer(spark, data_dir)
    )


def place_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's resident count and the residents' share of its posts."""
    return vote.place_residents(
        _read_clean_posts(spark, data_dir), _read_gazetteer(spark, data_dir)
    )


def state_vote_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's state after label propagation through unlisted communities."""
    return vote.propagate_state_labels(
        _materialize_post_counts(spark, data_dir), _read_gazetteer(spark, data_dir)
    )


def comment_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every URL and its domain from each comment."""
    urls = links.comment_urls(read_table(spark, data_dir, "forum_comments"))
    return urls.select(
        "comment_id", "url_pos", "url", "site_domain", "author", "subreddit"
    )


def approx_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently shared URLs, with approximate counts."""
    return links.approx_top_urls(read_table(spark, data_dir, "forum_comments"))


def news_link_locator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every link to a listed news site, with its comment and site attributes."""
    return links.locate_links(*_read_comments_and_sites(spark, data_dir))


def near_miss_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find news domain variants that exact matching misses."""
    return links.near_miss_domains(*_read_comments_and_sites(spark, data_dir))


def community_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each community's news domains by link count."""
    return news.top_domains(*_read_comments_and_sites(spark, data_dir))


def author_news_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's news sharing by credibility and leaning."""
    return news.author_profiles(*_read_comments_and_sites(spark, data_dir))


def news_sharing_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each state's news sharers are more likely than other states' to link to low-credibility sites."""
    residents = vote.get_author_states(
        _read_clean_posts(spark, data_dir), _read_gazetteer(spark, data_dir)
    )
    return news.sharing_by_state(residents, author_news_profile(spark, data_dir))


def low_credibility_key_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score terms by their association with comments linking to low-credibility news."""
    return news.key_terms(*_read_comments_and_sites(spark, data_dir))


def news_reply_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size and depth of the reply tree under each comment with a news link."""
    return cascades.reply_cascades(*_read_comments_and_sites(spark, data_dir))


def news_story_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each news story's origin and spread metrics to a new scratch folder and read them back."""
    comments_path, sites_path = (
        table_path(data_dir, name) for name in ("forum_comments", "news_sites")
    )
    return jobs.publish_story_spread(
        spark, comments_path, sites_path, create_scratch_folder(spark, "stories")
    ).read()
