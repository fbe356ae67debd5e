"""Compare generic operators with brute-force results, forcing their large-data code paths."""

import random
from itertools import accumulate, groupby, product

import pytest
from pyspark.sql import functions as F

from slipbook.operators import joins, ordering
from slipbook.operators.components import connected_components
from slipbook.operators.similarity import build_one_edit_edges, edit_distance_join
from slipbook.operators.temporal import find_first_event_in_window
from tests.compare import assert_same_rows


@pytest.fixture
def many_slices(monkeypatch, configure):
    """Treat groups of over ten rows as large and stop AQE from coalescing the small partitions."""
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 10)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def make_string_df(spark, column_name: str, values):
    return spark.createDataFrame(
        [(value,) for value in values], f"{column_name} string"
    )


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def find_reference_components(edges) -> set[frozenset]:
    components = set()
    for edge in (frozenset(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = {component for component in components if component & edge}
        components = components - overlapping | {edge.union(*overlapping)}
    return components


def generate_misspellings(rng: random.Random, count: int) -> list[str]:
    """Generate strings a few edits apart, with lengths near chunk boundaries."""
    texts = set()
    for length in rng.choices([0, 2, 5, 31, 32, 33, 64, 70], k=count):
        chars = list(("abcé🏠 " * 12)[:length])
        for _ in range(rng.randint(0, 3)):
            position = rng.choice([0, 1, 30, 31, 32, length])
            chars[position : position + rng.randint(0, 1)] = rng.choice(["", "a", "🏠"])
        texts.add("".join(chars))
    return sorted(texts)


@pytest.mark.parametrize("grouped", [True, False])
def test_rank_with_ties_across_partitions(spark, many_slices, grouped):
    rng = random.Random(0)
    groups = rng.choices(["big", "also big", None, "small"], [60, 25, 14, 1], k=400)
    keys = rng.choices([None, 1, 2, 3, 4], [2, 1, 12, 1, 3], k=400)
    rows = list(zip(range(400), groups, keys))

    def precedes(other, row):
        return (not grouped or other[1] == row[1]) and (other[2] or 0) < (row[2] or 0)

    df = spark.createDataFrame(rows, "id int, g string, k int")
    ranked = ordering.with_rank(df, "rank", ["g"] if grouped else [], ["k"])
    expected = [(*row, 1 + sum(precedes(other, row) for other in rows)) for row in rows]
    assert_same_rows(ranked.collect(), expected)


@pytest.mark.parametrize(
    ("operator", "combine"),
    [(ordering.with_running_sums, sum), (ordering.with_running_minima, min)],
)
def test_running_aggregates_across_partitions(spark, many_slices, operator, combine):
    rng = random.Random(1)
    groups = sorted(rng.choices("abcd", [50, 1, 30, 8], k=300))
    rows = [
        (g, n, rng.choice([None, rng.randint(-n, 99)])) for n, g in enumerate(groups)
    ]
    expected = []
    for _, group_rows in groupby(reversed(rows), key=lambda row: row[0]):
        for prefix in accumulate([row] for row in group_rows):
            values = [row[2] for row in prefix if row[2] is not None]
            expected.append((*prefix[-1], combine(values) if values else None))
    df = spark.createDataFrame(rows, "g string, n int, value long")
    result = operator(df, {"so_far": F.col("value")}, ["g"], [F.desc("n")])
    assert_same_rows(result.collect(), expected)


def test_lower_medians(spark, many_slices):
    groups = {
        "odd": [5, 1, 3],
        "even": [4, 1, 2, 3],
        "tied": [7, 7, 7, 1],
        "big": list(range(100)),
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    medians = ordering.compute_lower_medians(
        spark.createDataFrame(rows, "g string, v int"), "v", ["g"]
    )
    assert_same_rows(
        medians.collect(), [("odd", 3), ("even", 2), ("tied", 7), ("big", 49)]
    )


def test_join_on_substring(spark):
    words = ["".join(chars) for n in range(1, 5) for chars in product("a%🏠", repeat=n)]
    texts = [*words, "", None, "aa"]
    substrings = [*words[::3], "a" * 9, None]
    joined = joins.join_on_substring(
        make_string_df(spark, "text", texts),
        F.col("text"),
        make_string_df(spark, "part", substrings),
        F.col("part"),
    )
    pairs = product(substrings, texts)
    expected = [(part, text) for part, text in pairs if part and part in (text or "")]
    assert_same_rows(joined.collect(), expected)


def test_connected_components_of_chains_stars_and_self_loops(spark):
    rng = random.Random(2)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(150)]
    edges += [("hub", f"spoke{n}") for n in range(80)] + [
        ("alone", "alone"),
        ("hub", "spoke1"),
    ]
    edges += [(str(rng.randrange(90)), str(rng.randrange(90))) for _ in range(50)]
    graph = spark.createDataFrame(edges, "a string, b string")
    labels = connected_components(graph)
    components = labels.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, find_reference_components(edges))
    )


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    texts = generate_misspellings(random.Random(3), 120)
    edges = build_one_edit_edges(
        make_string_df(spark, "text", texts).withColumn("node", F.col("text"))
    ).collect()
    expected_edges = [
        (a, b) for a, b in product(texts, texts) if a < b and levenshtein(a, b) <= 1
    ]
    assert find_reference_components(edges) == find_reference_components(expected_edges)


@pytest.mark.parametrize("limit", [1, 2])
def test_edit_distance_join_finds_all_pairs_within_limit(spark, limit):
    probes = generate_misspellings(random.Random(4), 60)
    texts = generate_misspellings(random.Random(5), 90)
    join_inputs = make_string_df(spark, "probe", probes), make_string_df(
        spark, "text", texts
    )
    result = edit_distance_join(*join_inputs, limit)
    distances = [
        (probe, text, levenshtein(probe, text))
        for probe, text in product(probes, texts)
    ]
    assert_same_rows(result.collect(), [pair for pair in distances if pair[2] <= limit])


@pytest.mark.parametrize("max_direct_starts", [3, 1000])
def test_find_first_event_in_window(spark, many_slices, max_direct_starts):
    rng = random.Random(6)
    keys = rng.choices(["busy", "also busy", "quiet"], [30, 10, 1], k=260)
    rows = [(key, seq, rng.randrange(60)) for seq, key in enumerate(keys)]
    windows = [(*row, row[2] + rng.choice([0, 5, 40])) for row in rows[::2]]
    windows += [("no events", 1000 + n, 0, 99) for n in range(5)]
    events = rows[1::2] + rows[::10]
    expected = []
    for key, seq, since, until in windows:
        if matches := [
            s
            for k, s, time in events
            if k == key and s > seq and since <= time <= until
        ]:
            expected.append((seq, min(matches)))
    result = find_first_event_in_window(
        spark.createDataFrame(windows, "key string, seq long, since int, until int"),
        spark.createDataFrame(events, "key string, seq long, time int"),
        max_direct_starts,
    )
    assert_same_rows(result.collect(), expected)
