"""DuckDB SQL equivalents of the forum queries, run against the raw tables."""

from tallyhouse.plans.sql_fragments import with_ztest

_POSTS = """(
SELECT *, nullif(regexp_extract(file_name, '_(comments|submissions)[.]csv$', 1), '') AS kind,
       lower(left(file_name, length(file_name) - length(kind) - 5)) AS community,
       if(regexp_full_match(utc_datetime_str, '[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}'),
          try_strptime(utc_datetime_str, '%Y-%m-%d %H:%M:%S'), NULL) AS posted,
       CASE WHEN kind IS NULL THEN 'stray'
            WHEN author IS NULL OR author = '[deleted]' THEN 'no_author'
            WHEN lower(subreddit) IS DISTINCT FROM community THEN 'other_community'
            WHEN has_time AND posted IS NULL THEN 'bad_time'
            WHEN has_time AND posted >= '2020-11-04' THEN 'after_cutoff'
            ELSE 'kept' END AS outcome
FROM community_posts)"""

_OUTCOMES = ("no_author", "other_community", "bad_time", "after_cutoff", "kept")
COMMUNITY_DUMP_AUDIT = f"""
SELECT file_name, coalesce(kind, 'stray') AS kind, community, count(*) AS n_rows,
       {", ".join(f"count(*) FILTER (outcome = '{outcome}') AS n_{outcome}" for outcome in _OUTCOMES)}
FROM {_POSTS} GROUP BY ALL"""

_SUBREDDIT_ID_COUNTS = f"""(
SELECT community, author, subreddit_id, count(*) AS n FROM {_POSTS} WHERE outcome = 'kept' GROUP BY ALL)"""

AUTHOR_ACTIVITY = f"""
SELECT community, author, sum(n)::BIGINT AS n_posts,
       first(subreddit_id ORDER BY subreddit_id IS NULL, n DESC, subreddit_id) AS subreddit_id
FROM {_SUBREDDIT_ID_COUNTS} GROUP BY community, author"""

COMMUNITY_ID_MODES = f"""
SELECT community, author, count(*) AS n_ids, max(n) AS top_count,
       list(subreddit_id ORDER BY subreddit_id) FILTER (n = most) AS modal_ids
FROM (SELECT *, max(n) OVER (PARTITION BY community, author) AS most FROM {_SUBREDDIT_ID_COUNTS} WHERE subreddit_id IS NOT NULL)
GROUP BY ALL HAVING count(*) > 1"""

EXACT_COMMUNITY_AUTHORS = f"""
SELECT ['community_month', 'community', 'month', 'total'][grouping(name, month) + 1] AS grain,
       coalesce(name, 'all') AS community, coalesce(month, 'all') AS post_month,
       count(*) AS n_posts, count(DISTINCT author) AS n_authors
FROM (SELECT author, lower(subreddit) AS name, coalesce(strftime(posted, '%Y-%m'), 'unknown') AS month
      FROM {_POSTS} WHERE subreddit IS NOT NULL AND author != '[deleted]')
GROUP BY CUBE (name, month) HAVING count(*) > 0"""


def _is_set(flag: str) -> str:
    return f"coalesce(try_cast(regexp_extract(trim({flag}), '^[0-9.]+$') AS DOUBLE) = 1, false)"


_GAZETTEER_ENTRIES = f"""(
SELECT ordinal, lower(subreddit) AS community, lower(place_name) AS place_name, state_name,
       {_is_set("is_city")} OR {_is_set("is_district")} AS is_local, {_is_set("is_state")} AS is_state
FROM gazetteer)"""

COMMUNITY_PLACES = f"""
SELECT community, n_authors, n_posts, coalesce(n_local_rows, 0) AS n_local_rows,
       CASE WHEN n_local_rows IS NULL THEN 'not_local' WHEN has_place THEN 'votes' ELSE 'no_place' END AS vote_status,
       if(has_place, place_name, NULL) AS place_name, if(has_place, state_name, NULL) AS state_name,
       coalesce(community IN (SELECT community FROM {_GAZETTEER_ENTRIES} WHERE is_state), false) AS is_state_level
FROM (SELECT community, count(*) AS n_authors, sum(n_posts)::BIGINT AS n_posts FROM ({AUTHOR_ACTIVITY}) GROUP BY ALL)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY community) AS n_local_rows,
                  place_name != 'null' AND state_name != 'null' AS has_place
           FROM {_GAZETTEER_ENTRIES} WHERE is_local
           QUALIFY ordinal = min(ordinal) OVER (PARTITION BY community)) USING (community)"""

_PLACE_POSTS = f"""(
SELECT author, place_name, state_name, sum(activity.n_posts)::BIGINT AS n_posts
FROM ({AUTHOR_ACTIVITY}) activity JOIN ({COMMUNITY_PLACES}) USING (community)
WHERE vote_status = 'votes' GROUP BY ALL)"""

LOCATION_FIRST_VOTE = f"""
SELECT author, place_name, state_name, n_posts, count(*) OVER own AS n_tied, local_posts,
       CASE WHEN count(*) OVER own = 1 THEN NULL
            WHEN count(DISTINCT state_name) OVER own < count(*) OVER own THEN 'intra-state'
            ELSE 'out-of-state' END AS moves
FROM (SELECT *, (sum(n_posts) OVER (PARTITION BY author))::BIGINT AS local_posts FROM {_PLACE_POSTS}
      QUALIFY n_posts = max(n_posts) OVER (PARTITION BY author))
WINDOW own AS (PARTITION BY author)"""

LOCATION_TIE_EVIDENCE = f"""
SELECT *, state_posts > 0
          AND row_number() OVER (PARTITION BY author ORDER BY state_posts DESC, place_name, state_name) = 1 AS chosen
FROM (SELECT author, place_name, state_name, community AS state_community, coalesce(activity.n_posts, 0) AS state_posts
      FROM ({LOCATION_FIRST_VOTE})
      LEFT JOIN (SELECT state_name, first(community ORDER BY ordinal) AS community
                 FROM {_GAZETTEER_ENTRIES} WHERE is_state GROUP BY state_name) USING (state_name)
      LEFT JOIN ({AUTHOR_ACTIVITY}) activity USING (author, community)
      WHERE moves = 'out-of-state')"""

AUTHOR_LOCATION_VOTE = f"""
SELECT author, place_name, state_name, n_posts, if(chosen, 'tie-broken', coalesce(moves, 'sole')) AS status
FROM ({LOCATION_FIRST_VOTE}) LEFT JOIN ({LOCATION_TIE_EVIDENCE}) USING (author, place_name, state_name)
QUALIFY chosen OR NOT coalesce(bool_or(chosen) OVER (PARTITION BY author), false)"""

LOCATION_RESOLUTION_SUMMARY = f"""
WITH authors AS (
    SELECT author, n_posts, coalesce(status, 'no-vote') AS status
    FROM (SELECT author, sum(n_posts) AS n_posts FROM ({AUTHOR_ACTIVITY}) GROUP BY author)
    LEFT JOIN (SELECT DISTINCT author, status FROM ({AUTHOR_LOCATION_VOTE})) USING (author))
SELECT status, count(author) AS n_authors, coalesce(sum(n_posts), 0)::BIGINT AS n_posts,
       count(author) / nullif(sum(count(author)) OVER (), 0) * 100 AS author_pct
FROM (SELECT unnest(['sole', 'tie-broken', 'intra-state', 'out-of-state', 'no-vote']) AS status)
LEFT JOIN authors USING (status) GROUP BY status"""

PLACE_RESIDENTS = f"""
SELECT *, resident_posts / n_posts * 100 AS resident_pct
FROM (SELECT place_name, state_name, count(*) AS n_posters, sum(n_posts)::BIGINT AS n_posts,
             count(*) FILTER (status IN ('sole', 'tie-broken')) AS n_residents,
             sum(if(status IN ('sole', 'tie-broken'), n_posts, 0))::BIGINT AS resident_posts,
             count(*) FILTER (status LIKE '%state') AS n_tied
      FROM {_PLACE_POSTS} LEFT JOIN ({AUTHOR_LOCATION_VOTE}) USING (author, place_name, state_name, n_posts)
      GROUP BY place_name, state_name)"""

LEADING_PLACES = f"""
SELECT author, local_posts, n_places, n_posts AS top_posts, n_tied,
       if(n_tied = 1, min(place_name), NULL) AS place_name, if(n_tied = 1, min(state_name), NULL) AS state_name
FROM ({LOCATION_FIRST_VOTE})
JOIN (SELECT author, count(*) AS n_places FROM {_PLACE_POSTS} GROUP BY author) USING (author)
GROUP BY author, local_posts, n_places, n_posts, n_tied"""

_URL = "'https?://[!$-_a-z]+'"
_COMMENTS = "(SELECT DISTINCT * FROM forum_comments)"


def _extract_urls(comments: str) -> str:
    return f"""(
    SELECT *, split_part(split_part(substr(url, strpos(url, '://') + 3), '/', 1), '?', 1) AS site_domain
    FROM (SELECT *, generate_subscripts(urls, 1)::INTEGER AS url_pos, translate(unnest(urls), '[]()', '') AS url
          FROM (SELECT *, regexp_extract_all(body, {_URL}) AS urls FROM {comments})))"""


_NEWS_LINKS = f"""(
SELECT * FROM {_extract_urls(_COMMENTS)}
JOIN (SELECT site_domain, list_contains(list(coalesce(credibility, '')), 'low') AS is_low, list(leaning) AS leanings
      FROM news_sites GROUP BY site_domain) USING (site_domain))"""

COMMENT_URLS = f"SELECT comment_id, url_pos, url, site_domain, author, subreddit FROM {_extract_urls(_COMMENTS)}"

URL_COUNTS = f"SELECT url, count(*) AS n_links FROM {_extract_urls('forum_comments')} GROUP BY url"

NEWS_LINK_LOCATOR = f"""
SELECT comment_id, parent_id, author, author_fullname, body, score, subreddit, subreddit_id, url_pos, url,
       site_domain, site_name, leaning, credibility
FROM {_extract_urls("forum_comments")} JOIN news_sites USING (site_domain)"""

_NORMALIZED_DOMAIN = "regexp_replace(regexp_replace(rtrim(lower(trim(site_domain, ' ')), '.,;:!'), ':[0-9]+$', ''), '^www[.]', '')"
NEAR_MISS_DOMAINS = f"""
SELECT site_domain, normal_domain, listed_domain, count(*) AS n_links, count(DISTINCT comment_id) AS n_comments
FROM (SELECT *, {_NORMALIZED_DOMAIN} AS normal_domain FROM {_extract_urls(_COMMENTS)} ANTI JOIN news_sites USING (site_domain))
JOIN (SELECT {_NORMALIZED_DOMAIN} AS normal_domain, min(site_domain) AS listed_domain FROM news_sites GROUP BY ALL)
     USING (normal_domain)
WHERE normal_domain != '' GROUP BY ALL"""

_SHARES = f"""(
SELECT comment_id, site_domain, author, subreddit, score, created_utc, count(*) AS n FROM {_NEWS_LINKS} GROUP BY ALL)"""

COMMUNITY_TOP_DOMAINS = f"""
SELECT *, n_links / sum(n_links) OVER (PARTITION BY community) * 100 AS link_pct,
       (rank() OVER (PARTITION BY community ORDER BY n_links DESC))::INTEGER AS domain_rank
FROM (SELECT lower(subreddit) AS community, site_domain, sum(n)::BIGINT AS n_links, count(*) AS n_comments,
             count(DISTINCT nullif(author, '[deleted]')) AS n_authors, coalesce(sum(score), 0)::BIGINT AS total_score
      FROM {_SHARES} WHERE subreddit IS NOT NULL GROUP BY ALL)"""

DAILY_NEWS_LINKS = f"""
SELECT created_utc::DATE AS link_date, site_domain, sum(n)::BIGINT AS n_links, count(*) AS n_comments,
       coalesce(sum(score), 0)::BIGINT AS total_score
FROM {_SHARES} GROUP BY ALL"""

AUTHOR_NEWS_PROFILE = f"""
SELECT *, CASE WHEN n_left > greatest(n_center, n_right) THEN 'left'
               WHEN n_center > greatest(n_left, n_right) THEN 'center'
               WHEN n_right > greatest(n_left, n_center) THEN 'right'
               WHEN n_left + n_center + n_right > 0 THEN 'tied' END AS leaning
FROM (SELECT author, count(*) AS n_links, count(*) FILTER (is_low) AS n_low, count(DISTINCT site_domain) AS n_domains,
             count(*) FILTER (list_contains(leanings, 'left')) AS n_left,
             count(*) FILTER (list_contains(leanings, 'center')) AS n_center,
             count(*) FILTER (list_contains(leanings, 'right')) AS n_right
      FROM {_NEWS_LINKS} WHERE author != '[deleted]' GROUP BY author)"""

_STATE_COUNTS = f"""
SELECT *, (sum(x1) OVER () - x1)::BIGINT AS x2, (sum(n1) OVER () - n1)::BIGINT AS n2
FROM (SELECT state_name, count(DISTINCT author) AS n_residents, count(url) AS n_links,
             count(*) FILTER (is_low) AS n_low, count(DISTINCT author) FILTER (is_low) AS x1,
             count(DISTINCT author) FILTER (url IS NOT NULL) AS n1
      FROM ({AUTHOR_LOCATION_VOTE}) LEFT JOIN {_NEWS_LINKS} USING (author)
      WHERE status IN ('sole', 'tie-broken') GROUP BY state_name)"""
NEWS_SHARING_BY_STATE = f"""
SELECT state_name, n_residents, n_links, n_low, x1, n1, x2, n2, z FROM ({with_ztest(_STATE_COUNTS)})"""

_TERM_COUNTS = f"""
WITH cohorts AS (SELECT comment_id, body, bool_or(is_low) AS is_low FROM {_NEWS_LINKS} GROUP BY ALL)
SELECT lower(term) AS term, count(DISTINCT comment_id) FILTER (is_low) AS x1,
       (SELECT count(*) FROM cohorts WHERE is_low) AS n1, count(DISTINCT comment_id) FILTER (NOT is_low) AS x2,
       (SELECT count(*) FROM cohorts WHERE NOT is_low) AS n2
FROM (SELECT *, unnest(regexp_extract_all(regexp_replace(body, {_URL}, ' ', 'g'), '[A-Za-z]+')) AS term FROM cohorts)
GROUP BY lower(term)"""
LOW_CREDIBILITY_KEY_TERMS = (
    f"SELECT term, x1, n1, x2, n2, z FROM ({with_ztest(_TERM_COUNTS)})"
)

NEWS_REPLY_CASCADES = f"""
WITH RECURSIVE replies AS (SELECT DISTINCT comment_id, parent_id, author FROM forum_comments),
cascade(root, has_low_link, member, author, depth) AS (
    SELECT comment_id, bool_or(is_low), comment_id, NULL::VARCHAR, 0 FROM {_NEWS_LINKS} GROUP BY comment_id
    UNION ALL
    SELECT root, has_low_link, comment_id, replies.author, depth + 1
    FROM cascade JOIN replies ON parent_id = 't1_' || member WHERE comment_id != root)
SELECT root AS comment_id, has_low_link, count(*) FILTER (depth = 1) AS n_direct, count(*) - 1 AS n_descendants,
       max(depth) AS max_depth, count(DISTINCT nullif(author, '[deleted]')) AS n_repliers
FROM cascade GROUP BY ALL"""

DISTINCT_COMMENTS = f"SELECT *, created_utc::DATE AS created_date FROM {_COMMENTS}"


_LATER_VOTE = AUTHOR_LOCATION_VOTE.replace(
    "WHERE outcome = 'kept'", "WHERE outcome = 'after_cutoff'"
)
LOCATION_VOTE_VALIDATION = f"""
WITH later AS (
    SELECT author, bool_or(status LIKE '%state') AS is_tied, min(place_name) AS place, min(state_name) AS state
    FROM ({_LATER_VOTE}) GROUP BY author)
SELECT status, n_posts, count(*) AS n_authors, count(*) FILTER (is_tied IS NULL) AS n_absent,
       count(*) FILTER (is_tied) AS n_tied,
       count(*) FILTER (NOT is_tied AND state = state_name AND place = place_name) AS n_same_place,
       count(*) FILTER (NOT is_tied AND state = state_name AND place != place_name) AS n_same_state,
       count(*) FILTER (NOT is_tied AND state != state_name) AS n_other_state,
       n_same_place / nullif(n_same_place + n_same_state + n_other_state, 0) * 100 AS confirmed_pct
FROM ({AUTHOR_LOCATION_VOTE}) LEFT JOIN later USING (author)
WHERE status IN ('sole', 'tie-broken') GROUP BY status, n_posts"""

NEWS_STORY_SPREAD = f"""
WITH shares AS (
    SELECT *, row_number() OVER story AS place, count(*) OVER (PARTITION BY url) AS n,
           (epoch_us(created_utc) - epoch_us(first(created_utc) OVER story)) // 1000000 AS elapsed,
           first(community IGNORE NULLS) OVER story AS first_community
    FROM (SELECT DISTINCT url, site_domain, is_low, comment_id, author, lower(subreddit) AS community, created_utc
          FROM {_NEWS_LINKS})
    WINDOW story AS (PARTITION BY url ORDER BY created_utc, comment_id))
SELECT url, site_domain, is_low, min(comment_id) FILTER (place = 1) AS origin_comment_id,
       min(author) FILTER (place = 1) AS origin_author, min(community) FILTER (place = 1) AS origin_community,
       min(created_utc) AS origin_time, count(*) AS n_shares, count(DISTINCT nullif(author, '[deleted]')) AS n_authors,
       count(DISTINCT community) AS n_communities, min(elapsed) FILTER (community != first_community) AS crossover_s,
       min(elapsed) FILTER (place = (n + 1) // 2) AS half_s
FROM shares GROUP BY url, site_domain, is_low"""
