"""Tests comparing the generic operators with brute-force Python reference implementations."""

from __future__ import annotations

import math
import random
import re
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from tallylake.functions.times import utc
from tallylake.operators.asof import as_of_join
from tallylake.operators.baskets import Baskets
from tallylake.operators.graph import ancestors, connected_components
from tallylake.operators.profile import column_profile
from tallylake.operators.quantiles import order_statistics, with_median
from tallylake.operators.ranking import with_row_number
from tallylake.operators.sequences import longest_gaps, merge_sessions, number_gaps
from tallylake.operators.sketches import find_frequent_items
from tallylake.operators.skew import HOT_KEY_ROWS_SETTING
from tests.support import assert_same_rows, make_df, collect_sorted_rows, settings

START = utc(2025, 1, 1)


@pytest.fixture
def chance():
    return random.Random(3)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def compute_shortest_distances(source, adjacency):
    distances, frontier = {source: 0}, {source}
    while frontier:
        depth = max(distances.values()) + 1
        frontier = {
            neighbour for node in frontier for neighbour in adjacency.get(node, ())
        } - set(distances)
        distances |= dict.fromkeys(frontier, depth)
    return distances


@pytest.mark.parametrize(
    "hot_key_rows", [1, 150, 10_000], ids=["all hot", "one hot", "none hot"]
)
def test_as_of_join_matches_reference(spark, chance, hot_key_rows):
    def sample_key_and_timestamp():
        ts = START + timedelta(hours=6 * chance.randrange(40))
        return chance.choice([1, 1, 1, 2, 3, None]), (
            None if chance.random() < 0.05 else ts
        )

    events = [(*sample_key_and_timestamp(), chance.randint(-5, 9)) for _ in range(120)]
    probes = [sample_key_and_timestamp() for _ in range(300)]
    probes += [
        (4, START),
        (1, START - timedelta(days=9)),
        (1, START + timedelta(days=99)),
    ]
    expected = []
    for key, ts in probes:
        prior_events = [
            event
            for event in events
            if key and ts and event[0] == key and event[1] and event[1] <= ts
        ]
        total = sum(event[2] for event in prior_events) if prior_events else None
        expected.append(
            (key, ts, max((event[1] for event in prior_events), default=None), total)
        )
    probes_df = make_df(spark, "key int, asked timestamp", probes)
    events_df = make_df(spark, "key int, logged timestamp, change int", events)
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        assert_same_rows(
            collect_sorted_rows(
                as_of_join(probes_df, events_df, ["key"], "asked", "logged", "change")
            ),
            expected,
        )


def test_order_statistics_and_medians_are_exact(spark, chance):
    values = {
        "spread": [chance.gauss(0, 100) for _ in range(5000)],
        "tied": [float(chance.randrange(3)) for _ in range(501)],
        "two": [1.0, 2.0],
        "one": [-math.inf],
    }
    pairs = [(key, value) for key, group in values.items() for value in (*group, None)]
    df = make_df(spark, "key string, value double", pairs)
    extremes = order_statistics(df, ["key"], "value", lambda count: [F.lit(1), count])
    expected = [
        (key, index, agg_fn(group))
        for key, group in values.items()
        for index, agg_fn in enumerate([min, max])
    ]
    assert_same_rows(collect_sorted_rows(extremes), expected)
    medians = {key: statistics.median(group) for key, group in values.items()}
    with_medians = with_median(df, ["key"], F.col("value"), "median")
    assert_same_rows(
        collect_sorted_rows(with_medians),
        [(key, value, medians[key]) for key, value in pairs],
    )


def test_row_numbers_are_consecutive_across_partitions(spark, chance):
    pairs = [
        (chance.choice("aaaabc"), value) for value in chance.sample(range(10_000), 2000)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered = with_row_number(
            make_df(spark, "key string, value int", pairs),
            ["key"],
            [F.desc("value")],
            "place",
        )
    expected = [
        (key, value, row_number)
        for key, values in group_by_key(pairs).items()
        for row_number, value in enumerate(sorted(values, reverse=True), start=1)
    ]
    assert_same_rows(collect_sorted_rows(numbered), expected)


def test_longest_gaps(spark, chance):
    offset_seconds = {
        "busy": [chance.uniform(0, 400_000) for _ in range(500)],
        "over midnight": [86_399.9, 86_401.1],
        "tied": [5, 5],
        "within a second": [5.1, 5.9],
        "lone": [7],
    }
    timestamps = {
        key: sorted(START + timedelta(seconds=value) for value in values)
        for key, values in offset_seconds.items()
    }
    df = make_df(
        spark,
        "key string, at timestamp",
        [(key, ts) for key, values in timestamps.items() for ts in values],
    )
    expected = {
        key: max(
            ((curr - prev) // timedelta(seconds=1) for prev, curr in pairwise(values)),
            default=None,
        )
        for key, values in timestamps.items()
    }
    assert dict(collect_sorted_rows(longest_gaps(df, "key", "at"))) == expected


def test_number_gaps(spark, chance):
    sequences = [
        chance.sample(range(-300, 900), 1000),
        list(range(60, 260)),
        [63, 128],
        [63, 64],
        [5],
        [0, 2**62],
    ]
    df = make_df(
        spark,
        "key int, n bigint",
        [(key, n) for key, numbers in enumerate(sequences) for n in numbers],
    )
    expected = []
    for key, numbers in enumerate(sequences):
        gap_sizes = [
            curr - prev - 1
            for prev, curr in pairwise(sorted(numbers))
            if curr - prev > 1
        ]
        expected.append(
            (key, min(numbers), max(numbers), sum(gap_sizes), len(gap_sizes))
        )
    assert collect_sorted_rows(number_gaps(df, "key", "n")) == expected


def test_merging_partial_sessions_matches_full_sessionization(spark, chance):
    events = [
        (chance.choice("ab"), START + timedelta(seconds=100 * chance.randrange(900)))
        for _ in range(700)
    ]
    expected = []
    for key, ts in sorted(events):
        if (
            expected
            and expected[-1][0] == key
            and ts - expected[-1][2] <= timedelta(seconds=300)
        ):
            expected[-1] = (key, expected[-1][1], ts, expected[-1][3] + 1)
        else:
            expected.append((key, ts, ts, 1))

    def sessionize(batch):
        schema = "key string, start timestamp, end timestamp, events bigint"
        return merge_sessions(
            make_df(spark, schema, [(key, ts, ts, 1) for key, ts in batch]), "key", 300
        )

    assert collect_sorted_rows(sessionize(events)) == expected
    assert (
        collect_sorted_rows(
            merge_sessions(
                sessionize(events[:500]).union(sessionize(events[500:])), "key", 300
            )
        )
        == expected
    )


def test_ancestors_in_deep_chain_with_cycles_and_shortcuts(spark, chance):
    edges = [(node, node + 1) for node in range(40)] + [
        (5, 20),
        (7, 7),
        (40, 30),
        (1, 2),
    ]
    edges += [(chance.randrange(50, 80), chance.randrange(50, 80)) for _ in range(40)]
    parents = group_by_key(edges)
    expected = [
        (node, *entry)
        for node in parents
        for entry in compute_shortest_distances(node, parents).items()
        if entry[1]
    ]
    assert_same_rows(
        collect_sorted_rows(
            ancestors(make_df(spark, "node bigint, parent bigint", [*edges, (3, None)]))
        ),
        expected,
    )


def test_connected_components_of_long_chains_stars_and_random_edges(spark, chance):
    shuffled_chain = list(pairwise(chance.sample(range(150), 150)))
    star = [(999, leaf) for leaf in range(200, 400)]
    random_edges = [
        (chance.randrange(400, 600), chance.randrange(400, 600)) for _ in range(130)
    ]
    edges = [
        *shuffled_chain,
        *pairwise(range(700, 760)),
        *star,
        *random_edges,
        (900, 900),
    ]
    neighbours = group_by_key([*edges, *[(dst, src) for src, dst in edges]])
    component_ids = {
        node: min(compute_shortest_distances(node, neighbours)) for node in neighbours
    }
    actual = connected_components(make_df(spark, "node bigint, other bigint", edges))
    assert collect_sorted_rows(actual) == sorted(
        (node, component_id)
        for node, component_id in component_ids.items()
        if node != component_id
    )


@pytest.mark.parametrize(
    ("tile_size", "hot_key_rows"),
    [(4, 5), (256, 10_000)],
    ids=["wide baskets", "narrow baskets"],
)
def test_basket_metrics_match_reference(spark, chance, tile_size, hot_key_rows):
    sizes = [60, 45, 40, 30, 12, 9, 7, 5] + [chance.randint(1, 4) for _ in range(120)]
    lines = [
        (basket, chance.randrange(70))
        for basket, size in enumerate(sizes)
        for _ in range(size)
    ]
    lines += [(500, 77)] * 9
    itemsets = [sorted(set(items)) for items in group_by_key(lines).values()]
    support = Counter(item for items in itemsets for item in items)
    pair_counts = Counter(pair for items in itemsets for pair in combinations(items, 2))
    weights = Counter(pair for items in itemsets for pair in permutations(items, 2))
    neighbours = group_by_key(weights)
    weighted_degree = {
        item: sum(weights[item, other] for other in others)
        for item, others in neighbours.items()
    }
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(5):
        scores = {
            item: 0.15 / len(scores)
            + 0.85
            * sum(
                scores[other] * weights[other, item] / weighted_degree[other]
                for other in others
            )
            for item, others in neighbours.items()
        }

    df = make_df(spark, "cart bigint, good bigint", [*lines, (None, 1), (1, None)])
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        baskets = Baskets(df, "cart", "good", tile_size)
        assert baskets.count() == len(itemsets)
        for min_support in (1, 3):
            expected_pairs = [
                (a, b, n, support[a], support[b])
                for (a, b), n in pair_counts.items()
                if n >= min_support
            ]
            assert_same_rows(
                collect_sorted_rows(baskets.frequent_pairs(min_support)), expected_pairs
            )
        assert dict(collect_sorted_rows(baskets.neighbour_counts())) == {
            item: len(others) for item, others in neighbours.items()
        }
        assert_same_rows(collect_sorted_rows(baskets.pagerank(5)), scores.items())


def test_large_basket_is_not_exploded_into_pairs(spark):
    size = 100_000
    large_basket = spark.range(size).select(
        F.lit(0).cast("bigint").alias("cart"), F.col("id").alias("good")
    )
    small_baskets = make_df(
        spark, "cart bigint, good bigint", [(1, 5), (1, 6), (2, 5), (2, 6), (2, -1)]
    )
    baskets = Baskets(large_basket.union(small_baskets), "cart", "good")
    assert collect_sorted_rows(baskets.frequent_pairs(3)) == [(5, 6, 3, 3, 3)]
    degree_histogram = collect_sorted_rows(
        baskets.neighbour_counts().groupBy("neighbours").count()
    )
    assert degree_histogram == [(2, 1), (size - 1, size - 2), (size, 2)]


def test_large_overlapping_baskets_are_not_exploded_into_pairs(spark):
    size = 100_000
    item_ranges = {0: (0, size), 1: (0, size), 2: (size // 2, 2 * size)}
    basket_dfs = [
        spark.range(*bounds).select(F.lit(basket).cast("bigint").alias("cart"), "id")
        for basket, bounds in item_ranges.items()
    ]
    baskets = Baskets(
        basket_dfs[0].union(basket_dfs[1]).union(basket_dfs[2]), "cart", "id"
    )
    degree_histogram = collect_sorted_rows(
        baskets.neighbour_counts().groupBy("neighbours").count()
    )
    assert degree_histogram == [
        (size - 1, size // 2),
        (3 * size // 2 - 1, size),
        (2 * size - 1, size // 2),
    ]


def test_pagerank_iterations_shuffle_fewer_rows_than_basket_count(spark, capsys):
    size = 100_000
    ring = spark.range(size).selectExpr(
        "id AS cart", f"explode(array(id, (id + 1) % {size})) AS good"
    )
    scores = Baskets(ring, "cart", "good").pagerank(3)
    assert_same_rows(
        [(item, score * size) for item, score in scores.collect()],
        [(item, 1.0) for item in range(size)],
    )
    scores.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) < size / 2


def test_pagerank_handles_single_pair_and_no_pairs(spark):
    df = make_df(spark, "cart int, good int", [(1, -7), (1, 1), (1, 1), (2, 3)])
    for iterations in (0, 2):
        scores = Baskets(df, "cart", "good").pagerank(iterations)
        assert scores.dtypes == [("item", "int"), ("score", "double")]
        assert_same_rows(collect_sorted_rows(scores), [(-7, 0.5), (1, 0.5)])
    assert (
        collect_sorted_rows(Baskets(df.filter("cart = 2"), "cart", "good").pagerank(2))
        == []
    )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    total, row_id = 400_000, F.col("id")
    value_col = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id % 600 < 5, -2)
        .when(row_id % 600 < 8, -3)
        .otherwise(row_id)
    )
    df = (
        spark.range(total)
        .select(value_col.alias("value"))
        .union(make_df(spark, "value bigint", [(None,)] * 5000))
    )
    exact = dict(collect_sorted_rows(df.filter("value < 0").groupBy("value").count()))
    assert exact[-2] >= 0.005 * total and exact[-3] < 0.004 * total
    frequent_items = collect_sorted_rows(
        find_frequent_items(df, "value", share=0.005, tolerance=0.001)
    )
    assert [(value, reported_total) for value, _, reported_total in frequent_items] == [
        (-2, total),
        (-1, total),
    ]
    assert all(
        abs(estimate - exact[value]) <= 0.0005 * total
        for value, estimate, _ in frequent_items
    )
    assert (
        find_frequent_items(df.filter("value IS NULL"), "value", 0.005, 0.001).count()
        == 0
    )


def test_column_profile_distinguishes_empty_string_from_null_and_includes_empty_tables(
    spark,
):
    df = make_df(
        spark,
        "word string, size double",
        [("", 0.0), (None, -0.0), ("a", math.nan), ("A", math.nan)],
    )
    profile = collect_sorted_rows(
        column_profile({"full": df, "empty": df.select("word").limit(0)})
    )
    counts = [row[:5] for row in profile]
    assert counts == [
        ("empty", "word", 0, 0, 0),
        ("full", "size", 4, 0, 2),
        ("full", "word", 4, 1, 3),
    ]
