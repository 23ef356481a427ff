"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the table directory. All but the last preserve
the schema of `documents`, including extra columns, and every stage returns an empty table for empty input.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm import jaccard, language, lines, mixing, packing
from tallyhouse.llm.queries import (
    TRAINING_MIX,
    TRAINING_TOKENIZER,
    fit_language_model,
    read_documents,
    sequence_layout,
)
from tallyhouse.llm.tokens import tokenizer_file
from tallyhouse.session import build_session
from tallyhouse.sources.outputs import write_table
from tallyhouse.sources.scratch import materialize, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a low language ID score, using a model fitted on the corpus's own labels.

    Texts that are null or have no letters are dropped. Only the text is checked, so other nulls and duplicates remain.
    """
    return language.filter_by_language_score(docs, fit_language_model(docs))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute `n_chars`. All rows are kept, even if their text becomes empty."""
    cleaned = lines.drop_common_lines(docs, with_counts=False)
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the smallest id in each near-duplicate cluster. Texts without words are kept."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target weight. Texts without words are dropped."""
    return mixing.mix_sources(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document pieces into sequences, each with a token id checksum. Duplicate rows are packed separately."""
    return sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def prepare_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages before packing. Each result is materialized as Parquet and released once the next is written."""
    docs = read_documents(spark, sf_dir)
    materialized = []
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(*materialized)
        materialized = [docs]
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents` and return one row per packed piece."""
    _, pack = STAGES[-1]
    return pack(spark, prepare_documents(spark, sf_dir), sf_dir)


def publish(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Write the prepared documents to `corpus` and their packed token ids to `sequences`."""
    corpus = write_table(prepare_documents(spark, sf_dir), output, "corpus").read()
    packed = packing.pack_pieces(
        packing.tokenize_into_pieces(corpus, tokenizer_file(TRAINING_TOKENIZER))
    )
    write_table(packing.assemble_sequences(packed), output, "sequences")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=publish.__doc__)
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output")
    arguments = parser.parse_args()
    publish(build_session(), arguments.tables, arguments.output)
