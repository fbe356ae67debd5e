"""Tests for benchmark contamination detection against a brute-force, all-pairs comparison."""

import random
from fractions import Fraction

import pytest
import regex

from slipbook.llm.decontamination import drop_contaminated, find_leaks
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import documents, make_edge_case_rows, generate_text


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def shingles(text: str | None) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_contamination_brute_force(rows, items, threshold: str) -> list[tuple]:
    shingles_by_doc = {row: shingles(row[1]) for row in set(rows)}
    shingles_by_item = {item: shingles(item[1]) for item in set(items)}
    return [
        (
            row[0],
            item[0],
            len(item_shingles),
            len(item_shingles & doc_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for row, doc_shingles in shingles_by_doc.items()
        for item, item_shingles in shingles_by_item.items()
        if item_shingles
        and len(item_shingles & doc_shingles)
        >= Fraction(threshold) * len(item_shingles)
    ]


@pytest.mark.parametrize(
    ("threshold", "max_broadcast_bytes"), [("0.8", 1 << 25), ("0.8", 0), ("0.3", 0)]
)
def test_finds_all_leaks_across_item_sizes(spark, threshold, max_broadcast_bytes):
    rng = random.Random(0)
    items = [
        (i, generate_text(100 + i, n_words))
        for i, n_words in enumerate([5, 6, 9, 14, 20, 37, 68, 69, 400])
    ]
    rows = make_edge_case_rows()
    for doc_id in range(100, 300):
        words = rng.choice(items)[1].split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.6, 1.1))])
        prefix = generate_text(doc_id + 1000, 100)
        suffix = generate_text(doc_id + 2000, 30)
        rows.append((doc_id, f"{prefix} {excerpt.upper()}, {suffix}"))
    items += [
        (50, None),
        (51, ""),
        (52, "one"),
        (None, items[3][1]),
        items[4],
        (4, generate_text(2, 70)),
    ]
    leaks = find_leaks(
        documents(spark, rows),
        benchmark(spark, items),
        min_containment=float(threshold),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert_same_rows(
        leaks.collect(), find_contamination_brute_force(rows, items, threshold)
    )


def test_drops_only_contaminated_rows(spark):
    item = generate_text(50, 30)
    rows = make_edge_case_rows() + [
        (5, item),
        (None, f"{generate_text(51, 50_000)}\n{item}"),
    ]
    docs = documents(spark, rows)
    clean_docs = drop_contaminated(docs, benchmark(spark, [(1, item)]))
    assert clean_docs.dtypes == docs.dtypes
    assert_same_rows(
        collect_sorted_rows(clean_docs.select("doc_id", "text")), make_edge_case_rows()
    )


@pytest.mark.parametrize(
    "rows, items", [([], [(1, generate_text(1, 9))]), ([(1, generate_text(1, 9))], [])]
)
def test_empty_tables(spark, rows, items):
    assert find_leaks(documents(spark, rows), benchmark(spark, items)).count() == 0
