"""Tests for the forum queries and jobs. All accounts, posts and comments are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import count

import pytest
from pyspark.sql.functions import explode, lit

from tallyhouse.plans.forum import activity, jobs, links, queries, sql, vote
from tallyhouse.plans.forum.cascades import reply_cascades
from tallyhouse.sources import folders
from tallyhouse.sources.tables import create_local_df
from tests.awkward_tables import read_records, write_parquet, write_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    read_csv_records,
    run_sql,
    stopping_at,
    create_table_df,
)

# Cities a and b are in state X and city c is in state Y; x and y are the state-level communities.
GAZETTEER = [
    {"subreddit": "a", "place_name": "a", "state_name": "X", "is_city": "1"},
    {"subreddit": "b", "place_name": "b", "state_name": "X", "is_city": "1"},
    {"subreddit": "c", "place_name": "c", "state_name": "Y", "is_city": "1"},
    {"subreddit": "X", "state_name": "X", "is_state": "1"},
    {"subreddit": "Y", "state_name": "Y", "is_state": "1"},
]


@pytest.fixture
def gazetteer(spark):
    return create_table_df(
        spark,
        "gazetteer",
        ({**entry, "ordinal": ordinal} for ordinal, entry in enumerate(GAZETTEER)),
    )


def create_post_counts_df(spark, post_counts):
    records = [
        {"author": author, "community": community, "n_posts": n}
        for author, counts in post_counts.items()
        for community, n in counts.items()
    ]
    return create_local_df(
        spark, records, "community string, author string, n_posts bigint"
    )


def test_locate_authors_returns_expected_statuses_and_places(spark, gazetteer):
    post_counts = {
        "clear": {"a": 5, "c": 2},
        "within": {"a": 3, "b": 3},
        "broken": {"a": 2, "c": 2, "x": 1, "y": 4},
        "between": {"a": 2, "c": 2},
        "three": {"a": 1, "b": 1, "c": 1, "y": 9},
        "level": {"a": 2, "c": 2, "x": 3, "y": 3},
        "nowhere": {"x": 4},
    }
    locations_df = vote.locate_authors(
        create_post_counts_df(spark, post_counts), gazetteer
    ).select("author", "status", "place_name")
    expected = [
        ("clear", "sole", "a"),
        ("within", "intra-state", "ab"),
        ("broken", "tie-broken", "c"),
        ("between", "out-of-state", "ac"),
        ("three", "intra-state", "abc"),
        ("level", "tie-broken", "a"),
    ]
    assert_same_rows(
        locations_df.collect(),
        [
            (author, status, place)
            for author, status, places in expected
            for place in places
        ],
    )


def propagate_labels_in_python(post_counts, gazetteer_communities, seed_labels):
    def get_majority_labels(votes):
        vote_counts = defaultdict(Counter)
        for key, state, weight in votes:
            vote_counts[key][state] += weight
        return {
            key: state
            for key, counts in vote_counts.items()
            for state, n in counts.items()
            if 2 * n > counts.total()
        }

    edges = [edge for edge in post_counts if edge[0] not in gazetteer_communities]
    author_labels, community_labels = {
        author: (state, 0) for author, state in seed_labels
    }, {}
    for iteration in count(1):
        community_labels |= get_majority_labels(
            (c, author_labels[a][0], 1)
            for c, a, _ in edges
            if a in author_labels and c not in community_labels
        )
        new_labels = get_majority_labels(
            (a, community_labels[c], n)
            for c, a, n in edges
            if c in community_labels and a not in author_labels
        )
        if not new_labels:
            return [
                (author, *author_labels.get(author, (None, None)))
                for author in {edge[1] for edge in post_counts}
            ]
        author_labels |= {
            author: (state, iteration) for author, state in new_labels.items()
        }


def test_label_propagation_matches_python_reference(spark, data_dir):
    post_counts, gazetteer_rows, seed_labels = (
        run_sql(statement, data_dir)[1]
        for statement in (
            f"SELECT community, author, n_posts FROM ({sql.AUTHOR_ACTIVITY})",
            "SELECT lower(subreddit) FROM gazetteer",
            f"SELECT author, state_name FROM ({sql.AUTHOR_LOCATION_VOTE}) WHERE status IN ('sole', 'tie-broken')",
        )
    )
    expected = propagate_labels_in_python(
        post_counts, {row[0] for row in gazetteer_rows}, seed_labels
    )
    assert_same_rows(queries.state_vote_spread(spark, data_dir).collect(), expected)


def test_labels_propagate_along_chain_and_resolve_earlier_ties(spark, gazetteer):
    post_counts = {
        "north": {"a": 1, "h0": 1, "split": 1},
        "south": {"c": 1, "split": 50, "south only": 1},
        **{f"link{n}": {f"h{n}": 1, f"h{n + 1}": 1} for n in range(4)},
        "last": {"h4": 1, "split": 1},
        "torn": {"h0": 2, "south only": 2, "split": 1},
        "alone": {"far": 1},
    }
    labels = collect_by_key(
        vote.propagate_state_labels(
            create_post_counts_df(spark, post_counts), gazetteer
        ),
        "author",
    )
    assert [labels[author][1:] for author in ("south", "last", "torn", "alone")] == [
        ("Y", 0),
        ("X", 5),
        ("X", 6),
        (None, None),
    ]


def test_propagation_retains_edges_and_vote_counts_only_for_unlabeled_keys(spark):
    post_counts = {
        "north": {"won": 1, "split": 1},
        "south": {"split": 1},
        "new": {"far": 1},
    }
    propagation = vote._PropagationState(create_post_counts_df(spark, post_counts))
    seeds_df = spark.createDataFrame(
        [("north", "X"), ("south", "Y")], "author string, state_name string"
    )
    assert propagation.cast_votes(seeds_df, "author", "community", "1L").collect() == [
        ("won", "X")
    ]
    assert propagation.edges.select("author", "community").collect() == [("new", "far")]
    assert sorted(propagation.tallies["community"][0].collect()) == [
        ("split", "X", 1),
        ("split", "Y", 1),
    ]


def test_approx_author_counts_are_close_to_exact_counts(spark, data_dir):
    estimates = collect_by_key(
        queries.approx_community_authors(spark, data_dir),
        "grain",
        "community",
        "post_month",
        "n_posts",
    )
    exact_counts = {
        row[:4]: row[4] for row in run_sql(sql.EXACT_COMMUNITY_AUTHORS, data_dir)[1]
    }
    assert {key: row.approx_authors for key, row in estimates.items()} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_approx_authors_deduplicates_across_large_communities(spark):
    posts_df = spark.range(400_000).selectExpr(
        "string(id % 150000) author",
        "string(id div 100000) subreddit",
        "'' utc_datetime_str",
    )
    all_months_df = activity.approx_authors(posts_df).filter("post_month = 'all'")
    estimates = dict(all_months_df.select("community", "approx_authors").collect())
    assert estimates == pytest.approx(
        {**dict.fromkeys("0123", 100_000), "all": 150_000}, rel=0.05
    )


def assert_top_urls_match(actual_df, exact_counts):
    total = sum(exact_counts.values())
    estimates = collect_by_key(actual_df, "url")
    assert {url for url, n in exact_counts.items() if n >= 0.002 * total} <= set(
        estimates
    )
    for url, row in estimates.items():
        assert (
            row.total_links == total
            and abs(row.approx_links - exact_counts[url])
            <= 0.001 * total
            <= exact_counts[url]
        )


def test_approx_top_urls_are_within_error_bounds(spark, data_dir):
    assert_top_urls_match(
        queries.approx_top_urls(spark, data_dir),
        dict(run_sql(sql.URL_COUNTS, data_dir)[1]),
    )


def test_approx_top_urls_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(
    spark, set_conf
):
    set_conf("spark.sql.adaptive.enabled", "false")
    page_expr = "case when id % 3 = 0 then -1 when id % 300 = 1 then -2 when id % 1200 = 2 then -3 else id end"
    comments_df = spark.range(240_000, numPartitions=5).selectExpr(
        f"'http://a.example/' || {page_expr} as body"
    )
    assert_top_urls_match(
        links.approx_top_urls(comments_df),
        Counter(row.body for row in comments_df.collect()),
    )


def test_cascades_handle_deep_chain_and_high_fanout_parent(spark):
    comments_df = spark.range(3000).selectExpr(
        "string(id) comment_id",
        "'t1_' || if(id < 2000, id - 1, 0) parent_id",
        "string(id % 7) author",
        "if(id in (0, 1500), 'http://a.example', 'a reply') body",
    )
    cascades_df = reply_cascades(
        comments_df,
        create_table_df(spark, "news_sites", [{"site_domain": "a.example"}]),
    )
    assert sorted(cascades_df.collect()) == [
        ("0", False, 1001, 2999, 1999, 7),
        ("1500", False, 1, 499, 499, 7),
    ]


def test_cascades_avoid_quadratic_expansion_on_long_chains_and_cycles(spark):
    length, cycle_sizes = 100_000, (0, 2, 100_000)
    comments_df = spark.range(length).withColumn(
        "loop", explode(lit(list(cycle_sizes)))
    )
    comments_df = comments_df.selectExpr(
        "loop || '/' || id comment_id",
        "'t1_' || loop || '/' || (if(id = 0, loop, id) - 1) parent_id",
        "string(id % 60000) author",
        "'http://a.example' body",
    )
    expected = set()
    for cycle_size in cycle_sizes:
        expected |= {
            (f"{cycle_size}/{length - 1 - n}", False, min(n, 1), n, n, min(n, 60_000))
            for n in range(length - cycle_size)
        }
        for n in range(cycle_size):
            n_direct, depth = (
                (1, length - 1) if cycle_size == length else (1 + n, length - 1 - n)
            )
            # Authors 40,000 and above have only one comment, and a comment never counts as a reply to itself.
            expected.add(
                (
                    f"{cycle_size}/{n}",
                    False,
                    n_direct,
                    length - 1,
                    depth,
                    60_000 - (40_000 <= n < 60_000),
                )
            )
    cascades_df = reply_cascades(
        comments_df,
        create_table_df(spark, "news_sites", [{"site_domain": "a.example"}]),
    )
    assert set(cascades_df.collect()) == expected


def test_cascades_match_sql_on_random_cyclic_graph(spark, tmp_path):
    rng = random.Random(5)
    comments = [
        {
            "comment_id": str(n),
            "parent_id": f"t1_{n // 25 * 25 + rng.randrange(25)}",
            "author": rng.choice([None, "[deleted]", *"abcdefghijklmno"]),
            "body": rng.choice(["http://a.example", "a reply"]),
        }
        for n in range(500)
    ]
    input_dir = write_tables(
        tmp_path,
        {"forum_comments": comments, "news_sites": [{"site_domain": "a.example"}]},
    )
    assert_matches_sql(
        queries.news_reply_cascades(spark, input_dir),
        sql.NEWS_REPLY_CASCADES,
        input_dir,
    )


@pytest.fixture
def dumps(tmp_path):
    header = "author,subreddit,subreddit_id,utc_datetime_str\n"
    files = {
        "New_Town_comments.csv": header
        + "zoé,new_town,t5,2020-11-03 23:59:59\nzoé,new_town,t5,2020-11-04 00:00:00\n",
        "new_town_submissions.csv": "author,subreddit,subreddit_id\nzoé,NEW_TOWN,t5\nkim,new_town,t5\nkim,other,t5\n",
        "Port_comments.csv": header
        + "kim,port,t6,2020-01-01 00:00:00\n[deleted],port,t6,2020-01-01 00:00:00\n",
        "Knitting_comments.csv": header + "kim,knitting,t7,2020-01-01 00:00:00\n",
        "Lost_comments.csv": header + "kim,lost,t8,2020-01-01 00:00:00\n",
        "Quiet_comments.csv": "",
    }
    (tmp_path / "dumps").mkdir()
    for name, content in files.items():
        (tmp_path / "dumps" / name).write_text(content, "latin-1")
    return tmp_path / "dumps"


def test_activity_job_partitions_by_community_and_preserves_input_files(
    spark, dumps, tmp_path
):
    def publish_and_read(**options):
        jobs.publish_author_activity(spark, str(dumps), str(tmp_path), **options)
        records = read_csv_records(tmp_path / "author_activity/by_community=new_town")
        return sorted((record["author"], record["n_posts"]) for record in records)

    assert publish_and_read() == [("kim", "1"), ("zoé", "2")]
    assert publish_and_read(cutoff=datetime(2021, 1, 1)) == [("kim", "1"), ("zoé", "3")]
    assert publish_and_read(fold_case=False) == [("kim", "1")]
    assert len(list(dumps.iterdir())) == 6


def test_location_job_recomputes_counts_when_dumps_change(spark, dumps, tmp_path):
    (tmp_path / "gazetteer.csv").write_text("header\nquiet,Quiet,X,1,,\n")
    job_args = (spark, str(dumps), str(tmp_path / "gazetteer.csv"), str(tmp_path))
    assert jobs.publish_author_locations(*job_args).read().isEmpty()
    (dumps / "Quiet_comments.csv").write_text("author,subreddit\nana,quiet\n")
    assert [
        row.author for row in jobs.publish_author_locations(*job_args).read().collect()
    ] == ["ana"]


def test_validation_job_applies_cutoff_and_overwrites_summary(spark, dumps, tmp_path):
    (tmp_path / "gazetteer.csv").write_text("header\nnew_town,New Town,X,1,,\n")
    job_args = (spark, str(dumps), str(tmp_path / "gazetteer.csv"), str(tmp_path))
    summary_df = jobs.publish_vote_validation(*job_args).read()
    assert sorted(summary_df.collect()) == [
        ("sole", 1, 1, 1, 0, 0, 0, 0, None),
        ("sole", 2, 1, 0, 0, 1, 0, 0, 100),
    ]
    summary_df = jobs.publish_vote_validation(
        *job_args, cutoff=datetime(2021, 1, 1)
    ).read()
    assert sorted(summary_df.select("n_posts", "n_absent").collect()) == [
        (1, 1),
        (3, 1),
    ]


def test_location_job_reuses_counts_after_restart(spark, dumps, tmp_path, monkeypatch):
    entries = [
        "header",
        "new_town,New Town,X,1,,",
        "new_town,Ignored,Y,1,,",
        "port,Port,Y,0,1,0",
        "lost,null,Y,1,,",
    ]
    (tmp_path / "gazetteer.csv").write_text("\n".join(entries))
    job_args = (spark, str(dumps), str(tmp_path / "gazetteer.csv"), str(tmp_path))
    with stopping_at(jobs, "write_keyed"):
        jobs.publish_author_locations(*job_args)
    monkeypatch.setattr(jobs, "read_dumps", None)
    jobs.publish_author_locations(*job_args)

    def read_output(name, *columns):
        return sorted(
            tuple(record[column] for column in columns)
            for record in read_csv_records(tmp_path / name)
        )

    assert read_output(
        "author_locations/by_outcome=resolved", "author", "place_name"
    ) == [("zoé", "new town")]
    assert read_output("author_locations/by_outcome=tied", "author", "place_name") == [
        ("kim", "new town"),
        ("kim", "port"),
    ]
    skipped = read_output("skipped_communities", "community", "reason")
    assert skipped == [
        ("knitting", "unlisted"),
        ("lost", "no_place"),
        ("quiet", "empty"),
    ]


def test_extracts_links_from_quoted_multiline_bodies(spark, tmp_path):
    quoted_body = '"said ""so"",\nat http://a.example/x"'
    (tmp_path / "comments.csv").write_text(
        f"header\nc1,,,,{quoted_body},3,,,2022-11-01 10:00:00\n"
    )
    (tmp_path / "sites.csv").write_text("header\na.example,A,left,low\n")
    for _ in range(2):
        output = jobs.publish_news_links(
            spark, f"{tmp_path}/comments.csv", f"{tmp_path}/sites.csv", str(tmp_path)
        )
    [link] = output.read().collect()
    assert (link.body, link.score, link.site_name) == (
        'said "so",\nat http://a.example/x',
        3,
        "A",
    )


def test_normalization_matches_domain_variants(spark):
    comments_df = create_table_df(
        spark,
        "forum_comments",
        [{"body": "http://WWW.A.example:80/x and http://blog.a.example"}],
    )
    sites_df = create_table_df(spark, "news_sites", [{"site_domain": "a.example "}])
    assert links.locate_links(comments_df, sites_df).isEmpty()
    assert [
        row.url_pos
        for row in links.locate_links(comments_df, sites_df, normalize=True).collect()
    ] == [1]


def test_merge_deduplicates_comments_across_overlapping_extracts(
    spark, awkward_dir, tmp_path
):
    comments = read_records(awkward_dir, "forum_comments")
    archive_dir = str(tmp_path / "archive")
    for name, records in {
        "c": comments[:80],
        "b": comments[50:140],
        "a": comments[120:],
    }.items():
        write_parquet(tmp_path / f"extracts/{name}.parquet", "forum_comments", records)
    with stopping_at(folders, "overwrite_note", call=2):
        jobs.merge_comment_extracts(spark, f"{tmp_path}/extracts", archive_dir)
    archive = jobs.merge_comment_extracts(spark, f"{tmp_path}/extracts", archive_dir)
    assert_matches_sql(archive.read(), sql.DISTINCT_COMMENTS, awkward_dir)
    assert (
        tmp_path / f"archive/rows/created_date={comments[0]['created_utc'].date()}"
    ).is_dir()
