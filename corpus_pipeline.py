"""Turns raw documents into packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage's output is written as Parquet and read back as the next stage's input. All stages but
the last preserve the schema of `documents`, and empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from slipbook.llm.corpus import read_corpus_table
from slipbook.llm.decontamination import drop_contaminated
from slipbook.llm.quality import drop_low_quality
from slipbook.llm.queries import pack_with_checksums
from slipbook.llm.repeats import deduplicate_substrings
from slipbook.llm.simhash import drop_near_duplicates
from slipbook.scratch import new_scratch_path
from slipbook.session import build_session
from slipbook.sinks.tables import VersionedTable


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate each SimHash group to one row with the smallest id, even if that row repeats."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicated 200-byte substrings and drop documents left empty."""
    return deduplicate_substrings(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the shingles of any `benchmark` item."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def pack_into_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a sequence."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply `STAGES` to the `documents` table and return the packed chunks.

    Each stage is committed under its name in `output_dir`, which defaults to a new directory under
    `spark.checkpoint.dir`. Reusing the directory of an interrupted run skips its completed stages.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        table = VersionedTable(spark, f"{output_dir}/{name}")
        docs = (
            table.read()
            if table.exists()
            else table.commit(stage(spark, docs, data_dir))
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="folder for the result of each stage")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
