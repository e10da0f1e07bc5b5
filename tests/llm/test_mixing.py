"""Tests for source mixing: per-source targets, sampled word counts and interleaving order."""

from collections import Counter

import pytest

from hangarcast.llm import jobs
from hangarcast.llm.mixing import Recipe, mix_sources, mixed_documents
from tests.compare import sorted_rows
from tests.llm.samples import random_text, table

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, cap each source at twice its size, and redistribute the excess."""
    targets, uncapped_sources = {}, set(sizes)
    while True:
        words_per_weight = (budget * sum(sizes.values()) - sum(targets.values())) / (
            sum(weights[s] for s in uncapped_sources) or 1
        )
        capped_sources = {
            source
            for source in uncapped_sources
            if words_per_weight * weights[source] > 2 * sizes[source]
        }
        if not capped_sources:
            return targets | {
                source: words_per_weight * weights[source]
                for source in uncapped_sources
            }
        targets |= {source: 2 * sizes[source] for source in capped_sources}
        uncapped_sources -= capped_sources


def test_sample_corpus_matches_reference_targets(spark, corpus_dir, corpus):
    rows = jobs.source_mix(spark, corpus_dir).collect()
    word_counts = {
        doc_id: len(row.text.encode().split()) for doc_id, row in corpus.items()
    }
    assert {row.doc_id: row.size for row in rows} == word_counts
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}, 1.5
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            0 <= row.taken <= 2 * row.size
            and abs(sampled_words[row.source] - row.target) <= 0.5
        )


def test_blocks_are_full_and_interleaved_by_weight(spark):
    docs_df = table(
        spark,
        [
            (doc_id, "abc"[doc_id % 3], random_text(5 + doc_id % 40, doc_id))
            for doc_id in range(600)
        ],
        DOCUMENTS_SCHEMA,
    )
    recipe = Recipe((5, 2, 1), budget=0.8, max_epochs=2, block_words=16)
    segments_df = mix_sources(docs_df, recipe).pieces.drop("row")
    assert sorted_rows(segments_df) == sorted_rows(
        mix_sources(docs_df.repartition(5), recipe).pieces.drop("row")
    )

    words_by_slot = Counter()
    source_by_slot = {}
    word_offsets = Counter()
    for segment in segments_df.orderBy("slot", "slot_offset").collect():
        assert source_by_slot.setdefault(segment.slot, segment.source) == segment.source
        assert (segment.slot_offset, segment.first_word) == (
            words_by_slot[segment.slot],
            word_offsets[segment.id, segment.epoch],
        )
        words_by_slot[segment.slot] += segment.words
        word_offsets[segment.id, segment.epoch] += segment.words
    assert (
        max(words_by_slot.values()) == 16
        and sum(num_words < 16 for num_words in words_by_slot.values()) <= 3
    )

    running_counts = Counter()
    for count, source in enumerate(source_by_slot.values(), start=1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - count * weight / 8) < 4
            for name, weight in zip("abc", (5, 2, 1))
        )


def test_edge_case_rows(spark):
    rows = [
        *[(1, "B", "a b")] * 2,
        (2, "a", None),
        (3, "a", " "),
        (None, "é", "x " * 50_000),
        (4, None, "c d"),
    ]
    docs_df = table(
        spark, [(*row, -1) for row in rows], f"{DOCUMENTS_SCHEMA}, size int"
    )
    # Sources B, a, é and null have weights 5, 2, 1 and 5; all but é are capped at twice their size.
    assert sorted_rows(mix_sources(docs_df, jobs.TRAINING_RECIPE).usage()) == [
        (None, "é", 50_000, 50_000, 74_997.0, 74_997),
        *[(1, "B", 2, 4, 8.0, 4)] * 2,
        (2, "a", 0, 0, 0.0, 0),
        (3, "a", 0, 0, 0.0, 0),
        (4, None, 2, 2, 4.0, 4),
    ]


def test_weights_table_filters_and_resamples_whole_documents(spark):
    sources = ("web", "books", "spam", None)
    docs_df = table(
        spark,
        [
            (doc_id, sources[doc_id % 4], random_text(10, doc_id))
            for doc_id in range(40)
        ],
        DOCUMENTS_SCHEMA,
    )
    weights_df = table(
        spark,
        [("web", 1.0), ("books", 6.0), (None, 1.0)],
        "source string, weight double",
    )
    mixed_df = mixed_documents(docs_df, Recipe(weights_df, budget=0.75, max_epochs=2))
    assert Counter(row.source for row in mixed_df.collect()) == {
        "books": 20,
        "web": 5,
        None: 5,
    }
    assert set(sorted_rows(mixed_df)) <= set(sorted_rows(docs_df))


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]], ids=["no rows", "no words"])
def test_input_without_words_produces_empty_mix(spark, rows):
    mix = mix_sources(table(spark, rows, DOCUMENTS_SCHEMA), jobs.TRAINING_RECIPE)
    assert mix.pieces.isEmpty() and sorted_rows(mix.usage()) == [
        (1, "a", 0, 0, 0.0, 0)
    ] * len(rows)
