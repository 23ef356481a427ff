"""Small test corpora that cover edge cases. All texts, pages and vectors are synthetic."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "utf8",
            "lang": "utf8",
            "source": "utf8",
            "n_chars": "int64",
        }
    ),
    "pages": pa.schema({"page_id": "int64", "url": "utf8", "html": "utf8"}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}
SYLLABLES = {
    "en": "the ing wh sh ly ed ou th",
    "de": "sch ung keit ä ü ein tz ge",
    "ja": "の は を です ます から",
}
FOOTER = "All rights reserved by the Made-Up Press of Nowhere"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\x0b\f\r\n ",
    "12 345 !?",
    "a",
    " leading and trailing  ",
    "One TWO three",
    "one\ttwo\nthree ",
    "É é İ ß ǅ K",
    "no break   wide　   next\u0085 line",
    "漢字かな交じり文 😀👩‍👩‍👧 ▁marker▁ ▁",
    "before <|endoftext|> after<|endoftext|><s> </s>",
    "nul\0byte\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n",
    "x" * 20_000,
]
# Column names that the operators use internally and that may collide with a caller's columns.
COLLIDING_COLUMNS = "id row key line draw lane wave found run start count copy cutoff dropped version place _salt a.b".split()


def generate_prose(n_words: int, seed: object, lang: str = "en") -> str:
    """Generate text from synthetic words, averaging about a dozen words per line."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[lang].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice(" " * 12 + "\n") for word in words).strip()


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(20)}"
    return " ".join(words)


def make_edge_case_documents() -> list[dict]:
    """Build documents with each edge-case text twice, exact and near duplicates, boilerplate and two very long texts."""
    texts = [(text, None) for text in EDGE_CASE_TEXTS * 2]
    texts += [
        (generate_prose(20 + 7 * n, n, lang), lang)
        for n in range(20)
        for lang in SYLLABLES
    ]
    texts += [
        (
            f"{generate_prose(30, -n)}\n{' ' * n}{FOOTER.upper() if n % 2 else FOOTER}\r",
            "en",
        )
        for n in range(1, 8)
    ]
    texts += [
        (apply_random_edits(generate_prose(200, "family"), n % 7, n), "en")
        for n in range(30)
    ]
    texts += [
        (apply_random_edits(generate_prose(30_000, "long"), n, n), "en")
        for n in (0, 40)
    ]
    ids = [
        -(2**63),
        2**63 - 1,
        2**53 + 1,
        *random.Random(0).sample(range(-500, 500), len(texts) - 3),
    ]
    sources = ["hot", "hot", "hot", "Z", "a", "é", "", None]
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "source": sources[n % 8],
            "n_chars": len(text or ""),
        }
        for n, (doc_id, (text, lang)) in enumerate(zip(reversed(ids), texts))
    ]


def make_edge_case_pages() -> list[dict]:
    """Build pages with each edge-case text twice and duplicate payloads on both sides of the 100-byte boundary."""
    bodies = [*EDGE_CASE_TEXTS, "é" * 50, "x" * 99, "語" * 30_000] * 2 + [
        "<p>the same page again</p>" * 9
    ] * 20
    urls = [None, "", "http://a.example/x y\r\nWARC-Type: revisit", "http://é.example/"]
    return [
        {"page_id": 30 - n, "url": urls[n % 4], "html": html}
        for n, html in enumerate(bodies)
    ]


def make_edge_case_vectors() -> list[dict]:
    """Build invalid vectors, duplicates across labels, and a chain of similar vectors with dissimilar endpoints."""
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
        [1.0, float("-inf")],
    ]
    labelled_vectors = [(vector, 1) for vector in invalid_vectors * 2]
    labelled_vectors += [([3.0, 4.0], label) for label in (1, 1, 2, None, None)] + [
        ([3e30, 4e30], 1),
        ([3.0, 4.0, 0.0], 1),
    ]
    labelled_vectors += [([np.cos(0.15 * n), np.sin(0.15 * n)], 3) for n in range(20)]
    return [
        {"vec_id": n * 17 % 43 - 5, "embedding": v, "label": label}
        for n, (v, label) in enumerate(labelled_vectors)
    ]


def write_corpus(data_dir: Path, **tables: list[dict]) -> str:
    """Write all three corpus tables to `data_dir`. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_texts(data_dir: str) -> dict[int, str]:
    """Return document texts keyed by ID, replacing nulls with empty strings."""
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(data_dir, "documents")
    }


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def create_corpus_df(spark: SparkSession, rows, name: str = "documents") -> DataFrame:
    """Create a DataFrame from tuples of a corpus table's leading columns. The remaining columns are null."""
    records = [dict(zip(SCHEMAS[name].names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMAS[name]))


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def assert_colliding_columns_preserved(rows) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS
    )
