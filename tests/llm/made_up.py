"""Documents that are made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "key _key Spans part bytes start count copies fingerprint node component item words lines "
    "votes kept n_words stream ids end score label text_hash shingle"
).split()

_SYLLABLES = "ba co de fi gu ha je ki lo mu na pe ri so tu va xé zo an er".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words, up to four sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def make_edge_case_rows() -> list[Row]:
    """Build rows with nulls, empty/blank text, duplicate rows/ids, rare Unicode and a long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (None, None),
        (None, generate_text(1, 60)),
        (4, generate_text(2, 70)),
        (4, generate_text(2, 70)),
        (5, generate_text(3, 20)),
        (5, generate_text(4, 20)),
        (6, "One"),
        (7, "TWO  Words"),
        (-8, "İß É 漢字 😀 é a b c\x1cd\x00 <|endoftext|> it's 12345   x\n\n y"),
        (2**62, generate_text(5, 70_000)),
    ]


def documents(spark: SparkSession, rows: list[Row], partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from `rows`, with all `COLLIDING_COLUMNS` added."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(
        partitions
    )
    return docs.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("extra")))
