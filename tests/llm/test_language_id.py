"""Tests for Kneser-Ney probabilities and language identification on held-out documents."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit, when

from hangarcast.llm import jobs
from hangarcast.llm.kneser_ney import CharacterModel, character_grams
from hangarcast.llm.language_id import fit_languages, identify_languages
from tests.compare import assert_results_equal, sorted_rows
from tests.llm.samples import random_text, table

TRAINING_TEXT = "the cat sat on the mat and then the rat ran at the cat"


def extract_ngrams(text: str) -> np.ndarray:
    return character_grams(pa.array([text]))[0]


@pytest.fixture(scope="module")
def character_model():
    return CharacterModel.from_counts(
        *np.unique(extract_ngrams(TRAINING_TEXT), return_counts=True)
    )


def test_probabilities_match_reference_implementation(character_model):
    def padded_ngrams(text: str) -> list[str]:
        return [f"^^^{text} "[start : start + 4] for start in range(len(text) + 1)]

    counts = {4: Counter(padded_ngrams(TRAINING_TEXT))}
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        context_counts = {
            other: count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        }
        lower_order_prob = probability(ngram[1:])
        return (
            (
                max(context_counts.get(ngram, 0) - 0.75, 0)
                + 0.75 * len(context_counts) * lower_order_prob
            )
            / sum(context_counts.values())
            if context_counts
            else lower_order_prob
        )

    expected = [probability(ngram) for ngram in padded_ngrams("then a cät ran")]
    assert 2 ** -character_model.bits(
        extract_ngrams("  THEN, a 1 cÄt\nran!")
    ) == pytest.approx(expected)


@pytest.mark.parametrize("context", ["the", "at ", "xyz"])
def test_probabilities_sum_to_one(character_model, context):
    ngrams = extract_ngrams(f"a{context}a")[-2] >> 16 << 16 | np.arange(
        2**16, dtype=np.uint64
    )
    assert np.sum(2 ** -character_model.bits(ngrams)) == pytest.approx(1)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus_dir, corpus, tmp_path
):
    predictions_df = jobs.document_languages(spark, corpus_dir)
    held_out = predictions_df.filter("held_out").collect()
    assert (
        len(held_out) > 150
        and np.mean([row.lang_pred == corpus[row.doc_id].lang for row in held_out])
        >= 0.97
    )
    assert np.mean([row.rejected for row in held_out]) <= 0.01

    docs_df = jobs.read_table(spark, corpus_dir, "documents")
    masked_df = docs_df.withColumn(
        "lang", when(jobs.in_fold(0, 5), "xx").otherwise(col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted_rows(jobs.document_languages(spark, str(tmp_path))) == sorted_rows(
        predictions_df
    )


@pytest.fixture(scope="module")
def without_spanish(spark, corpus_dir):
    return fit_languages(
        jobs.read_table(spark, corpus_dir, "documents").filter("lang <> 'es'")
    )


def test_rejects_unseen_language(spark, corpus_dir, without_spanish):
    predictions_df = identify_languages(
        jobs.read_table(spark, corpus_dir, "documents"), without_spanish
    )
    rejection_rates = dict(
        predictions_df.groupBy(col("lang") == "es")
        .agg(avg(col("rejected").cast("int")))
        .collect()
    )
    assert rejection_rates[True] >= 0.9 and rejection_rates[False] <= 0.02


def test_edge_case_rows(spark, corpus, without_spanish):
    german = next(
        row.text for row in corpus.values() if row.lang == "de" and row.n_chars > 2000
    )
    texts = [
        None,
        "",
        "12 + 3 ́",
        random_text(50, "gibberish"),
        "Привет, мир",
        german,
        german,
        german * 1000,
    ]
    docs_df = table(
        spark,
        [(None, text, 0) for text in texts],
        "doc_id long, text string, score int",
    )
    rows = identify_languages(docs_df, without_spanish).drop("text", "doc_id").collect()
    assert [tuple(row) for row in rows[:3]] == [(0.0, "und", None, True)] * 3
    assert all(
        row.rejected and row.lang_pred in without_spanish.languages for row in rows[3:5]
    )
    assert (
        all(row.lang_pred == "de" and 0.9 < row.score <= 1 for row in rows[5:])
        and rows[5] == rows[6]
    )
    assert identify_languages(table(spark, []), without_spanish).isEmpty()


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], "und"),
        ([(None, TRAINING_TEXT), ("en", None)], "und"),
        ([("b", TRAINING_TEXT), ("a", TRAINING_TEXT)], "a"),
    ],
)
def test_handles_missing_training_data_and_ties(spark, training, expected):
    models = fit_languages(table(spark, training, "lang string, text string"))
    row = identify_languages(table(spark, [(1, "the cat sat")]), models).first()
    assert (row.lang_pred, row.rejected) == (expected, expected == "und")


def test_join_fallback_matches_broadcast_models(spark, small_fleet):
    schema = "doc_id long, lang string, text string"
    # Synthetic data: rare letters and gibberish. The Hangul letters set an n-gram's most significant bit.
    rare_chars_df = table(
        spark,
        [(-1, "en", "þorn 한국어 문장 𝒜"), (-2, "ko", "한국어 문장 하나 한국어")],
        schema,
    )
    edge_case_texts = [
        None,
        "",
        "12 + 3",
        random_text(50, "gibberish"),
        "Привет",
        "þ 한국어",
        TRAINING_TEXT,
        TRAINING_TEXT,
    ]
    docs_df = (
        jobs.read_table(spark, small_fleet, "documents")
        .select(*rare_chars_df.columns)
        .union(rare_chars_df)
    )
    docs_df = docs_df.union(
        table(spark, [(None, None, text) for text in edge_case_texts], schema)
    )
    docs_df = docs_df.withColumns(
        {name: lit(0) for name in ("key", "row", "bits", "score")}
    )

    broadcast_models = fit_languages(docs_df)
    join_models = fit_languages(docs_df, max_grams=50)
    assert join_models.languages == broadcast_models.languages
    assert join_models.usual_bits == pytest.approx(
        broadcast_models.usual_bits, rel=1e-9
    )
    assert (join_models.intercept, join_models.slope) == pytest.approx(
        (broadcast_models.intercept, broadcast_models.slope), rel=1e-9
    )
    assert_results_equal(
        identify_languages(docs_df, join_models),
        identify_languages(docs_df, broadcast_models),
    )


def test_breaks_ties_with_no_broadcast_ngrams(spark):
    models = fit_languages(
        table(
            spark,
            [("b", TRAINING_TEXT), ("a", TRAINING_TEXT)],
            "lang string, text string",
        ),
        max_grams=0,
    )
    row = identify_languages(table(spark, [(1, "the cat sat")]), models).first()
    assert (row.lang_pred, row.rejected) == ("a", False)
    assert identify_languages(table(spark, []), models).isEmpty()
