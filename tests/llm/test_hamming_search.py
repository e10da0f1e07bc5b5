"""Test Hamming top-k search against a brute-force reference implementation."""

import random

import numpy as np
import pytest

from hangarcast.llm import jobs
from hangarcast.llm.hamming_search import (
    MultiIndex,
    find_nearest_codes,
    binary_quantize,
)
from tests.compare import sorted_rows
from tests.llm.samples import table

CODES_SCHEMA = "id long, code binary"


def brute_force_top_k(
    codes: dict[int, int], queries: dict[int, int], k: int
) -> list[tuple]:
    def find_nearest(query_code: int) -> list[tuple[int, int]]:
        return sorted(
            ((query_code ^ row_code).bit_count(), row_id)
            for row_id, row_code in codes.items()
        )[:k]

    return [
        (query_id, rank, row_id, distance)
        for query_id, query_code in sorted(queries.items())
        for rank, (distance, row_id) in enumerate(find_nearest(query_code), start=1)
    ]


def test_sample_embedding_search_matches_brute_force(spark, corpus_dir):
    vectors = jobs.read_table(spark, corpus_dir, "embeddings").collect()
    codes = {
        row.vec_id: sum((x > 0) << bit for bit, x in enumerate(row.embedding))
        for row in vectors
    }
    queries = {vec_id: code for vec_id, code in codes.items() if vec_id % 100 == 0}
    assert sorted_rows(jobs.nearest_embeddings(spark, corpus_dir)) == brute_force_top_k(
        codes, queries, 10
    )


@pytest.mark.parametrize("width", [1, 8, 17])
def test_search_is_exact_with_ties_and_skew_across_shards_and_blocks(spark, width):
    rng = random.Random(width)
    codes = {
        row_id: 5 if row_id % 3 == 0 else rng.getrandbits(8 * width)
        for row_id in rng.sample(range(-900, 900), 900)
    }
    queries = dict(list(codes.items())[:30]) | {1000: 2 ** (8 * width) - 1}
    codes_df, queries_df = (
        table(
            spark,
            [(i, c.to_bytes(width)) for i, c in codes_by_id.items()],
            CODES_SCHEMA,
        )
        for codes_by_id in (codes, queries)
    )
    assert sorted_rows(
        find_nearest_codes(codes_df, queries_df, 7, shard_rows=100, block_queries=10)
    ) == brute_force_top_k(codes, queries, 7)


def test_search_stops_once_radius_covers_top_k(monkeypatch):
    codes = np.random.default_rng(1).integers(0, 256, (5000, 8), np.uint8)
    steps = []
    original_improved = MultiIndex._improved
    monkeypatch.setattr(
        MultiIndex,
        "_improved",
        lambda *args: steps.append(args[3]) or original_improved(*args),
    )
    indices, distances = MultiIndex(codes).search(
        codes[42:43] ^ np.uint8([1, 0, 0, 8, 0, 0, 0, 0]), 1
    )
    assert (indices.item(), distances.item(), steps) == (42, 2, [0, 1, 2])


def test_handles_null_empty_and_duplicate_inputs(spark):
    vectors = [
        *[(1, [1.0, -1.0])] * 2,
        (2, None),
        (3, []),
        (None, [1.0]),
        (4, [None, float("nan")] + [1.0] * 8),
    ]
    codes_df = table(spark, vectors, "id long, distance array<double>").withColumn(
        "code", binary_quantize("distance")
    )
    assert sorted_rows(find_nearest_codes(codes_df, codes_df, 5)) == [
        (1, 1, 1, 0),
        (1, 2, 4, 9),
        (4, 1, 4, 0),
        (4, 2, 1, 9),
    ]
    empty_df = table(spark, [], CODES_SCHEMA)
    assert (
        find_nearest_codes(empty_df, codes_df).isEmpty()
        and find_nearest_codes(codes_df, empty_df).isEmpty()
    )
