"""URL and domain extraction from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    transform,
    trim,
)

# `$-_` is a character range: digits, uppercase letters and most punctuation, but not `#`, `~` or `"`.
URL_PATTERN = "https?://[!$-_a-z]+"


def extract_urls(text: Column | str) -> Column:
    """Extract all URLs in order, keeping duplicates and stripping Markdown link brackets."""
    urls = regexp_extract_all(coalesce(text, lit("")), lit(URL_PATTERN), 0)
    return transform(urls, lambda url: regexp_replace(url, r"[\[\]()]", ""))


def url_domain(url: Column | str) -> Column:
    """Extract the authority of a URL, preserving case, port and `www.`."""
    return regexp_extract(url, "://([^/?]*)", 1)


def normalize_domain(domain: Column | str) -> Column:
    """Lowercase a domain and strip trailing punctuation, port and leading `www.`. An empty result becomes null."""
    trimmed = rtrim(lower(trim(domain)), lit(".,;:!"))
    return nullif(regexp_replace(trimmed, r"\Awww\.|:[0-9]+\z", ""), lit(""))


def distinct_terms(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase terms of ASCII letters, ignoring URLs."""
    words = lower(regexp_replace(text, f"{URL_PATTERN}|[^A-Za-z ]+", " "))
    return array_remove(array_distinct(split(words, " ")), "")
