"""Run the corpus operators with production settings on a directory of `documents`, `pages` and `embeddings` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, sha2, xxhash64

from tallyhouse.llm import (
    embeddings,
    jaccard,
    language,
    lines,
    mixing,
    packing,
    sharding,
    tokens,
    warc,
)
from tallyhouse.llm.expressions import null_to_empty
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.tables import table_path

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_MIX = mixing.MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
CONTEXT_TOKENS = 4096
N_SHARDS = 24
RECORD_OVERHEAD_BYTES = 8


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked `held_out` are excluded from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(docs.filter("not held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    return mixing.plan_mix(read_documents(spark, data_dir), TRAINING_MIX)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's payload size and digest."""
    warc_dir = f"{create_scratch_folder(spark, 'archives')}/warc"
    warc.write_warc(spark.read.parquet(table_path(data_dir, "pages")), warc_dir)
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = warc.read_warc(spark, warc_dir).withColumns(payload_cols)
    records = records.select(
        "record_id", "record_type", "original_id", "page_id", "problem", *payload_cols
    )
    resolved = warc.resolve_revisits(records, list(payload_cols))
    return resolved.select(
        "page_id", *payload_cols, "record_type", "refers_to", "problem"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its duplicate group, and whether to keep it."""
    return embeddings.near_duplicate_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate and return each document's total and dropped line counts and its cleaned text's digest."""
    cleaned = lines.drop_common_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate group and link count."""
    return jaccard.near_duplicate_texts(read_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size. `slot` is the document's position within its shard."""
    text = null_to_empty("text")
    records = materialize(
        read_documents(spark, data_dir).select(
            "doc_id",
            (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
            crc32(text).alias("text_crc32"),
            xxhash64(text).alias("text_hash"),
        ),
        "records",
    )
    slot_map_dir = create_scratch_folder(spark, "slot-maps")
    sharding.rebalance(
        sharding.SlotMap.blank("text_hash"), records, col("size"), N_SHARDS
    ).save(spark, slot_map_dir)
    slot_map = sharding.SlotMap.load(spark, slot_map_dir)
    return sharding.number_within_shards(
        sharding.assign_shards(records, slot_map), slot_map
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "position as slot",
        "cast(null as int) as grown_shard",
        "virtual_slot",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    return sequence_layout(read_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    docs = docs.withColumn("n_bytes", octet_length(null_to_empty("text")).cast("long"))
    counts = tokens.count_tokens(docs, tokens.tokenizer_file(COUNTING_TOKENIZER))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def fit_language_model(labelled_docs: DataFrame) -> language.LanguageModel:
    return language.fit_languages(
        labelled_docs, language.read_pieces(tokens.tokenizer_file(LANGUAGE_VOCABULARY))
    )


def sequence_layout(docs: DataFrame) -> DataFrame:
    pieces = packing.tokenize_into_pieces(
        docs, tokens.tokenizer_file(TRAINING_TOKENIZER)
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
