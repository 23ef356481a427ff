from tallyhouse.functions import urls
from tests.helpers import assert_maps


def test_extract_urls_does_not_normalize_matches(spark):
    cases = {
        "see [this](https://news.example/a) http://b.example": [
            "https://news.example/a",
            "http://b.example",
        ],
        "https://news.example/a#top": ["https://news.example/a"],
        "read https://news.example.": ["https://news.example."],
        "[http://a.example/x](http://a.example/x)": [
            "http://a.example/xhttp://a.example/x"
        ],
        "HTTP://a.example": [],
        None: [],
    }
    assert_maps(spark, urls.extract_urls("value"), cases)


def test_extract_urls_does_not_truncate_long_url_at_end_of_long_text(spark):
    url = "http://a.example/" + "x" * 200_000
    assert_maps(spark, urls.extract_urls("value"), {"word " * 50_000 + url: [url]})


def test_url_domain_preserves_case_port_and_www_prefix(spark):
    cases = {
        "http://WWW.news.example:80/x": "WWW.news.example:80",
        "http://a.example?q": "a.example",
        "http:///": "",
    }
    assert_maps(spark, urls.url_domain("value"), cases)


def test_normalizes_domains(spark):
    cases = {
        " WWW.News.example:80.,": "news.example",
        "www.www.a.example": "www.a.example",
        "..": None,
    }
    assert_maps(spark, urls.normalize_domain("value"), cases)


def test_distinct_terms_extracts_ascii_words_outside_urls(spark):
    cases = {
        "Fake, FAKE newsé4uhttp://a.example/x#top": ["fake", "news", "u", "top"],
        "123": [],
    }
    assert_maps(spark, urls.distinct_terms("value"), cases)
