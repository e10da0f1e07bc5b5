"""Tests for near-duplicate document grouping against a brute-force pairwise reference."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from hangarcast.llm import jobs
from hangarcast.llm.near_dedup import (
    MinHash,
    drop_near_duplicates,
    near_duplicates,
    sketch,
)
from tests.compare import sorted_rows
from tests.llm.samples import (
    replace_random_words,
    random_text,
    meets_jaccard_threshold,
    brute_force_components,
    table,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_near_dedup(docs: dict[int, str], threshold_pct: int) -> list[tuple]:
    shingle_sets = {
        doc_id: set(map(hash, shingles(text))) for doc_id, text in docs.items()
    }
    roots = brute_force_components(
        shingle_sets,
        lambda a, b: meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], threshold_pct
        ),
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def test_sample_corpus_matches_brute_force(spark, corpus_dir, corpus):
    expected = brute_force_near_dedup(
        {doc_id: row.text for doc_id, row in corpus.items()}, 85
    )
    assert sorted_rows(jobs.near_duplicate_groups(spark, corpus_dir)) == expected


def test_large_cluster_near_threshold_and_long_chain_match_brute_force(spark):
    docs = {
        doc_id: replace_random_words(random_text(140, "base"), 1 + doc_id % 4, doc_id)
        for doc_id in range(400)
    } | {400: random_text(140, "base")}
    text = random_text(200, "chain")
    for doc_id in range(1030, 1000, -1):
        docs[doc_id] = text = replace_random_words(text, 3, doc_id)
    assert sorted_rows(
        near_duplicates(table(spark, docs.items()), MinHash(0.85))
    ) == brute_force_near_dedup(docs, 85)


EDGE_CASE_ROWS = [
    (1, None, 0),
    (2, "", 0),
    (3, " \t\n", 0),
    (4, "Two WORDS", 0),
    (5, "two\x0bwords ", None),
    (6, "two\xa0words", 0),
    (7, "É a b c d e", 0),
    (8, "é a b c d e", 0),
    (8, "é a b c d e", 0),
    (None, "two words", 0),
    (9, random_text(200_000, "long"), 0),
    (10, replace_random_words(random_text(200_000, "long"), 500, 1), 0),
]


def test_edge_case_rows(spark):
    assert sorted_rows(
        near_duplicates(
            table(spark, EDGE_CASE_ROWS, "doc_id long, text string, digest int")
        )
    ) == [
        (None, 1, None, True),
        *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 2, 7, True),
        *[(8, 2, 8, True)] * 2,
        (9, 199_996, 9, True),
        (10, 199_996, 9, False),
    ]


def test_drop_preserves_columns_and_deduplicates_identical_rows(spark):
    deduplicated_df = drop_near_duplicates(
        table(spark, EDGE_CASE_ROWS[:-2], "doc_id long, text string, kept int")
    )
    assert sorted_rows(deduplicated_df) == [
        EDGE_CASE_ROWS[i] for i in (9, 0, 1, 2, 3, 5, 6, 7)
    ]


def test_empty_input(spark):
    assert near_duplicates(table(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "minhash",
    [MinHash(bits=1), MinHash(bits=2), MinHash(bands=20, band_rows=5, bits=4)],
)
def test_packed_signatures_give_unbiased_jaccard_estimates(spark, minhash):
    pairs = [
        (
            random_text(150, pair_id),
            replace_random_words(random_text(150, pair_id), pair_id % 3 * 12, pair_id),
        )
        for pair_id in range(240)
    ]
    signatures = [
        sketch(col_name, minhash, "signature")["signature"].alias(col_name)
        for col_name in "ab"
    ]
    signatures_df = table(spark, pairs, "a string, b string").select(*signatures)
    estimates = np.array(
        [
            row[0]
            for row in signatures_df.select(
                minhash.estimate(col("a"), col("b"))
            ).collect()
        ]
    )
    errors = estimates - [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.07
