"""Compare the generic operators with brute-force results on both the small-table and hot-key code paths."""

import random
from decimal import Decimal
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df, tuples
from tillwright.operators.graphs import connected_components, resolve_chains
from tillwright.operators.id_ranges import build_id_range_filter
from tillwright.operators.numbering import (
    highest_id,
    add_row_numbers,
    rank_with_running_total,
)
from tillwright.operators.ranking import (
    greatest_per_group,
    least_per_group,
    top_per_group,
)
from tillwright.operators.sets import find_new_rows
from tillwright.operators.skew import can_broadcast, find_hot_keys, lookup_join
from tillwright.operators.timeline import Timeline


def generate_skewed_rows(num_rows=300):
    """Generate rows where about a third have the key "hot" and a sixth have a null key."""
    rng = random.Random(0)
    keys = ["hot"] * 40 + [None] * 20 + [f"k{i}" for i in range(60)]
    return [
        (rng.choice(keys), position, rng.choice([None, None, None, 1, -2, 7]))
        for position in range(num_rows)
    ]


SKEWED_SCHEMA = "key string, place bigint, value int"


def test_ranking_returns_whole_rows_and_sorts_nulls_lowest(spark):
    df = create_df(
        spark,
        SKEWED_SCHEMA,
        [("a", 1, None), ("a", None, 5), ("b", None, 6), (None, 2, 7)],
    )
    assert_rows_equal(
        greatest_per_group(df, ["key"], ["place"]),
        [("a", 1, None), ("b", None, 6), (None, 2, 7)],
    )
    assert_rows_equal(
        least_per_group(df, ["key"], ["place"]),
        [("a", None, 5), ("b", None, 6), (None, 2, 7)],
    )
    top_df = top_per_group(df, ["key"], [F.desc("value")], 1)
    assert_rows_equal(top_df.select("value", "position"), [(5, 1), (6, 1), (7, 1)])


def test_hot_keys_are_detected_only_above_threshold(spark, crowded):
    rows = (
        [("hot", position, 0) for position in range(30)]
        + [(None, position, 0) for position in range(7)]
        + [("cold", 0, 0)]
    )
    assert not find_hot_keys(create_df(spark, SKEWED_SCHEMA, rows), ["key"])
    hot_keys = find_hot_keys(create_df(crowded, SKEWED_SCHEMA, rows), ["key"])
    assert list(hot_keys.tasks.values()) == [5, 2]


def test_only_tables_within_the_threshold_are_broadcast(spark, crowded):
    assert can_broadcast(spark.range(1000))
    assert not can_broadcast(spark.range(10**9))
    assert not can_broadcast(crowded.range(1))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(either_session, how):
    df = create_df(either_session, SKEWED_SCHEMA, generate_skewed_rows())
    lookup_df = create_df(
        either_session,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("none", 5)],
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, "key", how), tuples(df.join(lookup_df, "key", how))
    )


def test_lookup_join_distributes_hot_key_across_partitions(crowded):
    df = create_df(
        crowded, SKEWED_SCHEMA, [("hot", position, 0) for position in range(600)]
    )
    joined_df = lookup_join(df, create_df(crowded, "key string", [("hot",)]), "key")
    assert (
        max(
            size
            for _, size in tuples(joined_df.groupBy(F.spark_partition_id()).count())
        )
        < 300
    )


def test_find_new_rows_avoids_shuffling_large_table_for_few_candidates(spark, capsys):
    new_rows_df = find_new_rows(spark.range(5_000_000), spark.range(-2, 3), ["id"])
    new_rows_df.explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out
    assert_rows_equal(new_rows_df, [(-2,), (-1,)])


def test_timeline_matches_sequential_loop(either_session):
    rows = generate_skewed_rows()
    last_values = {}
    totals = {}
    expected = []
    for key, position, value in rows:
        expected.append(
            (key, position, value, last_values.get(key), totals.get(key, 0))
        )
        totals[key] = totals.get(key, 0) + (last_values.get(key) or 0)
        last_values[key] = last_values.get(key) if value is None else value
    timeline = Timeline.of(
        create_df(either_session, SKEWED_SCHEMA, rows), ["key"], ["place"]
    )
    result = timeline.look_back(last={"seen": F.col("value")}).look_back(
        total={"sum": F.col("seen")}
    )
    assert_rows_equal(result.rows, expected)


@pytest.mark.parametrize("size", [0, 1, 200])
def test_row_numbers_are_consecutive_in_code_point_order(either_session, size):
    names = ["\U0001f34e", "～", "Z", "a", "á", "", *map(str, range(194))][:size]
    numbered_df = add_row_numbers(
        create_df(either_session, "name string", zip(names)),
        ["name"],
        "id",
        after=2**40,
    )
    assert_rows_equal(
        numbered_df,
        [
            (name, row_number)
            for row_number, name in enumerate(sorted(names), 2**40 + 1)
        ],
    )


def test_running_totals_are_exact(either_session):
    amounts = sorted(
        (Decimal(cents) / 100 for cents in range(-5000, 9000, 97)), reverse=True
    )
    df = create_df(either_session, "amount decimal(10,2)", zip(amounts))
    ranked_df = rank_with_running_total(df, [F.desc("amount")], "amount")
    assert_rows_equal(
        ranked_df, zip(amounts, range(1, len(amounts) + 1), accumulate(amounts))
    )


@pytest.mark.parametrize("n_blocks", [0, 1, 100, 5000])
def test_id_range_filter_covers_all_ids_and_excludes_largest_gap(spark, n_blocks):
    ids_df = create_df(
        spark, "id bigint", zip([None, -(2**63), *range(0, n_blocks << 20, 1 << 20)])
    )
    range_filter = build_id_range_filter(ids_df, "id")
    assert ids_df.filter(range_filter).count() == n_blocks + 1
    assert spark.range(-9, -1).filter(range_filter).isEmpty() == (n_blocks < 5000)


def test_highest_id(spark):
    assert highest_id(spark.range(0)) == 0
    assert highest_id(spark.range(-9, -2), spark.range(0)) == -3
    assert highest_id(spark.range(9), at_least=5) == 8
    assert highest_id(spark.range(-9, -2), at_least=-1) == -1


def test_resolves_long_and_merging_chains(either_session):
    chain = [
        (node, node + 1 if node < 59 else None, f"v{node}" if node < 50 else None)
        for node in range(60)
    ]
    merging_nodes = [(100 + node, 40, None) for node in range(20)]
    resolved_df = resolve_chains(
        create_df(
            either_session,
            "node bigint, next bigint, value string",
            chain + merging_nodes,
        )
    )
    expected = [(node, "v49" if node < 50 else None, 60 - node) for node in range(60)]
    assert_rows_equal(
        resolved_df, expected + [(100 + node, "v49", 21) for node in range(20)]
    )


def test_connected_components_of_long_path_star_and_cycle(either_session):
    path = list(range(150))
    star = list(range(200, 260))
    cycle = [300, 301, 302]
    edges = [
        *pairwise(path),
        *((star[0], leaf) for leaf in star),
        *pairwise([*cycle, 300]),
    ]
    nodes_by_component = {}
    for node, component in tuples(
        connected_components(create_df(either_session, "a bigint, b bigint", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [path, star, cycle]
