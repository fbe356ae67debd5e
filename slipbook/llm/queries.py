"""Queries that run each operator on a full table in a data directory, with production settings.

The tables are `documents` (doc_id, text), `benchmark` (item_id, text), `labels` (doc_id, toxic) and
`pages` (page_id, url, html), each stored as `{data_dir}/{table}.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.llm.corpus import read_corpus_table, text_or_empty
from slipbook.llm.decontamination import find_leaks
from slipbook.llm.extraction import extract_main_text
from slipbook.llm.packing import pack_documents
from slipbook.llm.quality import score_quality
from slipbook.llm.repeats import remove_repeated_bytes
from slipbook.llm.sharding import assign_shards
from slipbook.llm.simhash import find_near_duplicate_groups
from slipbook.llm.token_counts import count_tokens, load_piece_scores
from slipbook.llm.token_shards import write_token_shards
from slipbook.llm.tokenizer import BytePairEncoder
from slipbook.llm.toxicity import score_toxicity, train_toxicity_model
from slipbook.scratch import new_scratch_path

NUM_SHARDS = 16
NUM_FOLDS = 5


def training_order(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shuffled binary token shards and return the sequence index.

    `output_dir` defaults to a new directory under `spark.checkpoint.dir`.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    shard_dir = output_dir or new_scratch_path(spark, "token-shards")
    return write_token_shards(docs, BytePairEncoder(spark), shard_dir)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    return pack_with_checksums(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack `docs` with the default tokenizer, parsing special tokens, and add a CRC-32 of `ids`."""
    pieces = pack_documents(
        docs, BytePairEncoder(docs.sparkSession, parse_special=True)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document deduplication statistics for repeated passages of 200 bytes or more."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using the default vocabulary's unigram model."""
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"), load_piece_scores()
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains 80% or more of the item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, quality probability and filter flags."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scores = score_quality(read_corpus_table(spark, data_dir, "documents"))
    return scores.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, and include a checksum of each text."""
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", checksum
    )
    return assign_shards(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% `held_out` split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    scores = score_toxicity(docs, train_toxicity_model(docs, train_labels))
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0
