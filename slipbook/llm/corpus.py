"""Table reader and column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slipbook.sources.tables import table_path

KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `data_dir` with its stored schema."""
    return spark.read.parquet(table_path(data_dir, table))


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def document_key(docs: DataFrame) -> Column:
    """Build a key for joining results back to `docs`, even when ids are null or duplicated."""
    text_hash = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    return F.struct(docs["doc_id"], text_hash).cast(KEY_TYPE)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark would otherwise re-evaluate it for every array element in a lambda that references it.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def word_ngrams(words: Column, n: int) -> Column:
    """Return space-joined word n-grams, or an empty array if there are fewer than `n` words.

    Words must not contain whitespace. A single regex is twice as fast as array slicing.
    """
    ngram_pattern = " (?=(" + " ".join([r"\S++"] * n) + "))"
    return F.regexp_extract_all(
        F.concat(F.lit(" "), F.array_join(words, " ")), F.lit(ngram_pattern)
    )
