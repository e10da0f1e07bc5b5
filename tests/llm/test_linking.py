"""Tests for union-find and for similarity grouping that avoids enumerating all pairs in a bucket."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hangarcast.llm.linking import (
    PairVerifier,
    PairPrefilter,
    jaccard_at_least,
    find_similar_groups,
)
from hangarcast.llm.union_find import connected_components
from hangarcast.sources.workspace import Scratch
from tests.llm.samples import brute_force_components, table


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = list(zip(path, path[1:])) + [(299, leaf) for leaf in range(200, 299)]
    edges += [(rng.randrange(-90, 0), rng.randrange(-90, 0)) for _ in range(70)] + [
        (500, 500),
        (501, None),
    ]
    with Scratch(spark, "test") as scratch:
        actual = connected_components(
            table(spark, edges * 2, "a long, b long"), scratch
        ).collect()
    valid_edges = {
        frozenset(edge) for edge in edges if edge[0] != edge[1] and None not in edge
    }
    expected = brute_force_components(
        set().union(*valid_edges), lambda a, b: frozenset((a, b)) in valid_edges
    )
    assert sorted(map(tuple, actual)) == sorted(expected.items())


def test_groups_match_brute_force_with_small_blocks(spark):
    rng = random.Random(2)
    # 1-D points: two dense clusters and a sparse chain, nearly all in the same buckets.
    positions = [
        rng.choice((0, 1000)) + rng.randint(0, 4) for _ in range(60)
    ] + rng.sample(range(100, 400), 70)
    items = {
        i: (position, [rng.randint(0, 1), rng.randint(2, 9)])
        for i, position in enumerate(positions)
    }
    items_df = table(
        spark,
        [(i, *item) for i, item in items.items()],
        "id long, content long, bands array<long>",
    )
    verifier = PairVerifier(
        lambda ids_df: ids_df.join(items_df.drop("bands"), "id"),
        lambda a, b: F.abs(a - b) <= 5,
    )
    with Scratch(spark, "test") as scratch:
        actual = dict(
            find_similar_groups(items_df, verifier, scratch, block_items=8).collect()
        )

    def is_linked(a, b):
        return abs(items[a][0] - items[b][0]) <= 5 and not set(items[a][1]).isdisjoint(
            items[b][1]
        )

    assert {i: actual.get(i, i) for i in items} == brute_force_components(
        items, is_linked
    )


def test_items_without_prefilter_candidates_are_not_unpacked_in_tiles(spark):
    items = [(i, position, [0]) for i, position in enumerate([10, 12, 500, 700, 900])]
    items_df = table(spark, items, "id long, content long, bands array<long>")

    def is_near(a, b):
        return F.abs(a - b) <= 5

    def unpack_spy(df):
        if "outline" in df.columns:
            unpacked_ids.update(row.id for row in df.collect())
        return df

    unpacked_ids = set()
    prefilter = PairPrefilter(
        lambda df: df.select("id", col("content").alias("outline")), is_near
    )
    verifier = PairVerifier(
        lambda ids_df: ids_df.join(items_df.drop("bands"), "id"),
        is_near,
        unpack_spy,
        prefilter,
    )
    with Scratch(spark, "test") as scratch:
        assert dict(find_similar_groups(items_df, verifier, scratch).collect()) == {
            0: 0,
            1: 0,
        }
    assert unpacked_ids == {0, 1}


@pytest.mark.parametrize("is_misled", [False, True])
def test_unpacking_scales_linearly_for_multi_block_cluster(spark, is_misled):
    # 1-D points. The last is the leader; those at 8 and 10 link to it transitively,
    # and those at 16 are prefilter false positives.
    positions = [16] * 20 + [8, 10] * 20 + [3, 4, 5] * 30 + [0]
    items = [(i, position, [0]) for i, position in enumerate(positions)]
    items_df = table(spark, items, "id long, content long, bands array<long>")

    def unpack_spy(df):
        unpacked_counts.append(df.count())
        return df

    unpacked_counts = []
    prefilter = PairPrefilter(
        outline=lambda df: df.select("id", col("content").alias("outline")),
        allows=lambda a, b: F.abs(a - b) <= 12,
        distance=lambda a, b: -F.abs(a - b) if is_misled else F.abs(a - b),
    )
    verifier = PairVerifier(
        lambda ids_df: ids_df.join(items_df, "id"),
        lambda a, b: F.abs(a - b) <= 5,
        unpack_spy,
        prefilter,
    )
    with Scratch(spark, "test") as scratch:
        actual = dict(
            find_similar_groups(items_df, verifier, scratch, block_items=8).collect()
        )
    assert actual == brute_force_components(
        range(len(positions)), lambda a, b: abs(positions[a] - positions[b]) <= 5
    )
    assert sum(unpacked_counts) <= 3 * len(positions)


def test_jaccard_threshold_is_inclusive(spark):
    pairs = [
        (list(range(17)), list(range(20))),
        (list(range(1, 18)), list(range(21))),
        ([1], [1]),
        ([1], [2]),
    ]
    pairs_df = table(spark, pairs, "a array<int>, b array<int>")
    result_df = pairs_df.select(jaccard_at_least(pairs_df.a, pairs_df.b, 0.85))
    assert [row[0] for row in result_df.collect()] == [True, False, True, False]
