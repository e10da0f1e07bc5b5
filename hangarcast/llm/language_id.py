"""Language identification: predict the language whose character n-gram model gives a text the lowest cross-entropy."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from hangarcast.llm import ragged
from hangarcast.llm.batches import (
    record,
    sliced_udf,
    iter_slices,
    text_or_empty,
    with_struct_fields,
)
from hangarcast.llm.kneser_ney import CharacterModel, ModelTables, character_grams
from hangarcast.llm.optimize import fit_calibration, sigmoid
from hangarcast.operators.joins import lookup_join
from hangarcast.sources.workspace import Scratch, stage_as_parquet

UNDETERMINED = "und"
# Models with up to this many n-grams in total are broadcast with the tasks. Larger ones are joined as tables.
MAX_BROADCAST_NGRAMS = 2_000_000

# One of this many folds is held out of training to calibrate rejection.
CALIBRATION_FOLDS = 10
# Pseudo-observations (excess entropy in bits, is correct language, count) that regularize calibration on small samples.
CALIBRATION_PRIOR = [(0.0, True, 10), (6.0, False, 10)]


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models and their baseline cross-entropies (`usual_bits`), in bits per symbol.

    A text's excess entropy is its cross-entropy under a model minus that baseline. The log odds that it is in the
    model's language are `intercept + slope * excess`. Above `max_grams` n-grams in total, models are stored as tables.
    """

    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...] | ModelTables
    usual_bits: np.ndarray
    intercept: float = 0.0
    slope: float = 0.0
    max_grams: int = MAX_BROADCAST_NGRAMS

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per symbol by text and language, and each text's symbol count. Requires in-memory models."""
        ngrams, offsets = character_grams(texts)
        encoded = pa.array(ngrams).dictionary_encode()
        lengths = np.diff(offsets)
        distinct = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        totals = [
            ragged.segment_sums(model.bits(distinct).take(indices), offsets)
            for model in self.models
        ]
        return np.column_stack(totals) / np.maximum(lengths, 1)[:, None], lengths


def fit_languages(
    docs: DataFrame,
    max_grams: int = MAX_BROADCAST_NGRAMS,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModels:
    """Train one n-gram model per language on all texts with a non-null language label.

    The models are not pruned. `max_grams` only limits how many n-grams are broadcast to each task: larger models are
    stored as tables in the shared folder and joined, with the same results up to rounding.

    Rejection is calibrated on a 10% holdout, using models trained on the other 90%. A held-out text's excess entropy
    under its own model is a known-language example, and its excess under the best other model an unknown-language one.
    """
    labelled = docs.select(
        col(language_column).cast("string"), text_or_empty(text_column)
    ).toDF("lang", "text")
    # Split by text hash so that duplicates land in the same fold.
    is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    labelled = labelled.filter(col("lang").isNotNull()).withColumn(
        "kept_out", is_holdout
    )

    with Scratch(docs.sparkSession, "character-grams") as scratch:
        counts = scratch.stage(_aggregate_ngram_counts(labelled))
        if counts.count() > max_grams:
            calibration_models = _build_table_backed_models(
                counts, "kept_in", max_grams, scratch.stage
            )
            final_models = _build_table_backed_models(
                counts,
                "count",
                max_grams,
                lambda df: stage_as_parquet(df, "language-models"),
            )
        else:
            collected = counts.toArrow()
            calibration_models, final_models = _models(collected, "kept_in"), _models(
                collected, "count"
            )
        histogram = _excess_entropy_histogram(
            labelled.filter("kept_out"), calibration_models
        )
    excess, is_correct, text_counts = zip(*CALIBRATION_PRIOR, *histogram)
    intercept, slope = fit_calibration(
        np.array(excess), np.array(is_correct), np.array(text_counts, float)
    )
    return replace(final_models, intercept=intercept, slope=slope)


def identify_languages(
    docs: DataFrame,
    models: LanguageModels,
    min_confidence: float = 0.1,
    text_column: str = "text",
) -> DataFrame:
    """Add four prediction columns, replacing any with the same names. They depend only on the text.

    `lang_pred` is the language with the lowest `cross_entropy`, with ties broken by code point order. `rejected` is
    true when the calibrated probability of a correct prediction is below `min_confidence`, as for gibberish or a
    language unseen in training. `score` is that probability times the language's normalized likelihood.
    Null texts, texts without letters, and all texts if there are no models, are rejected as "und" with score 0.
    """
    languages = models.languages
    baseline_bits = models.usual_bits
    intercept = models.intercept
    slope = models.slope

    def predict_language(
        entropies: np.ndarray, lengths: np.ndarray, texts: pa.Array
    ) -> pa.Array:
        best_index = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        confidence = sigmoid(
            intercept + slope * (min_entropy - baseline_bits[best_index])
        )
        posterior = 1 / np.exp2(
            (min_entropy[:, None] - entropies) * lengths[:, None]
        ).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return record(
            lang_pred=pa.array([UNDETERMINED, *languages]).take(
                (best_index + 1) * has_letter
            ),
            cross_entropy=pa.array(min_entropy, mask=~has_letter),
            score=confidence * posterior * has_letter,
            rejected=(confidence < min_confidence) | ~has_letter,
        )

    if not models.languages:
        return with_struct_fields(docs, _undetermined_result())
    schema = "lang_pred string, cross_entropy double, score double, rejected boolean"
    return _with_entropy_metrics(docs, models, predict_language, schema, text_column)


def _with_entropy_metrics(
    docs: DataFrame,
    models: LanguageModels,
    metric_fn: Callable[..., pa.Array],
    schema: str,
    *columns: str,
) -> DataFrame:
    """Add the fields of `metric_fn(cross-entropies, symbol counts, *columns)`. The first column must be the text."""

    def score_from_texts(*values: pa.Array) -> pa.Array:
        return metric_fn(*models.cross_entropies(values[0]), *values)

    def score_from_totals(*values: pa.Array) -> pa.Array:
        *values, bits, symbols = values
        totals = bits.flatten().to_numpy().reshape(len(bits), -1)
        lengths = symbols.to_numpy()
        return metric_fn(totals / np.maximum(lengths, 1)[:, None], lengths, *values)

    if not isinstance(models.models, ModelTables):
        return with_struct_fields(
            docs, sliced_udf(score_from_texts, schema)(*map(text_or_empty, columns))
        )
    text = text_or_empty(columns[0])
    join_key = unhex(sha2(text, 256)).alias("key")
    totals = _compute_total_bits(docs.select(join_key, text.alias("text")), models)
    joined = lookup_join(
        docs.select(join_key, struct("*").alias("row")), totals, ["key"]
    )
    values = [text_or_empty(f"row.{column}") for column in columns]
    return with_struct_fields(
        joined,
        sliced_udf(score_from_totals, schema)(*values, "bits", "symbols"),
        packed_row="row",
    )


def _compute_total_bits(texts: DataFrame, models: LanguageModels) -> DataFrame:
    """Return the total `bits` per language and the number of `symbols` for each `key`, using table-backed models.

    Scores for the texts' most frequent n-grams are broadcast with the tasks, which keeps most occurrences out of the
    shuffle. The remaining n-grams are looked up with a join.
    """
    num_languages = len(models.languages)
    with Scratch(texts.sparkSession, "gram-bits") as scratch:
        ngram_bits = scratch.stage(_compute_ngram_bits(texts, models))
        frequent = (
            ngram_bits.orderBy(desc("count"), "gram")
            .limit(models.max_grams // num_languages)
            .toArrow()
            .sort_by("gram")
        )
        broadcast_ngrams = frequent["gram"].to_numpy()
        # Append a sentinel row of zeros for the n-grams that are looked up by the join.
        broadcast_bits = np.append(
            pc.list_flatten(frequent["bits"]).to_numpy(), np.zeros(num_languages)
        ).reshape(-1, num_languages)

        def compute_partial_totals(values: pa.Array) -> pa.Array:
            ngrams, offsets = character_grams(values)
            encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
            indices = ragged.find_sorted_indices(
                broadcast_ngrams, encoded.dictionary.to_numpy()
            ).take(encoded.indices.to_numpy())
            sums = np.column_stack(
                [
                    ragged.segment_sums(column.take(indices), offsets)
                    for column in broadcast_bits.T
                ]
            )
            return record(
                bits=ragged.as_lists(
                    sums.ravel(), num_languages * np.arange(len(offsets))
                ),
                symbols=np.diff(offsets),
                rest=ragged.as_lists(
                    *ragged.keep(
                        ngrams.view(np.int64), offsets, indices == len(broadcast_ngrams)
                    )
                ),
            )

        partial_col = sliced_udf(
            compute_partial_totals, "bits array<double>, symbols long, rest array<long>"
        )("text").alias("part")
        partials = scratch.stage(
            texts.select("key", partial_col)
            .dropDuplicates(["key"])
            .select("key", "part.*")
        )
        joined_bits = lookup_join(
            partials.select("key", explode("rest").alias("gram")), ngram_bits, ["gram"]
        )
        terms = partials.drop("rest").unionByName(
            joined_bits.select("key", "bits"), allowMissingColumns=True
        )
        sums = array(*(F.sum(col("bits")[i]) for i in range(num_languages)))
        return stage_as_parquet(
            terms.groupBy("key").agg(
                sums.alias("bits"), F.sum("symbols").alias("symbols")
            ),
            "text-bits",
        )


def _compute_ngram_bits(texts: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each distinct `gram` in the texts with its `count` and its `bits` per language."""
    unlabelled = texts.select(
        lit(UNDETERMINED).alias("lang"), "text", lit(False).alias("kept_out")
    )
    languages = posexplode(lit(list(models.languages))).alias("place", "lang")
    scored = models.models.with_bits(
        _aggregate_ngram_counts(unlabelled).select("gram", "count", languages)
    )
    sorted_scores = sort_array(collect_list(struct("place", "bits")))
    return scored.groupBy("gram", "count").agg(sorted_scores["bits"].alias("bits"))


def _undetermined_result() -> Column:
    values = {
        "lang_pred": UNDETERMINED,
        "cross_entropy": lit(None).cast("double"),
        "score": 0.0,
        "rejected": True,
    }
    return struct(*(lit(value).alias(name) for name, value in values.items()))


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in (
            pa.table(batch)
            .group_by(["lang", "kept_out"], use_threads=False)
            .aggregate([])
            .to_pylist()
        ):
            in_group = pc.and_(
                pc.equal(batch["lang"], group["lang"]),
                pc.equal(batch["kept_out"], group["kept_out"]),
            )
            texts = batch["text"].filter(in_group)
            for row_slice in iter_slices(texts):
                ngrams, counts = pc.value_counts(
                    character_grams(texts[row_slice])[0].view(np.int64)
                ).flatten()
                labels = {
                    name: pa.repeat(value, len(ngrams)) for name, value in group.items()
                }
                yield pa.record_batch(labels | {"gram": ngrams, "count": counts})


def _aggregate_ngram_counts(labelled: DataFrame) -> DataFrame:
    """Count occurrences per `lang` and `gram`, both in all texts (`count`) and excluding the holdout (`kept_in`)."""
    partial_counts = labelled.mapInArrow(
        _count_batch_ngrams, "lang string, kept_out boolean, gram long, count long"
    )
    train_count = F.sum(when(col("kept_out"), 0).otherwise(col("count"))).alias(
        "kept_in"
    )
    return partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count"), train_count
    )


def _models(counts: pa.Table, count_column: str) -> LanguageModels:
    counts = counts.filter(pc.greater(counts[count_column], 0))
    languages = sorted(counts["lang"].unique().to_pylist())
    models = []
    baseline_bits = []
    for language in languages:
        language_counts = counts.filter(pc.equal(counts["lang"], language))
        ngrams = language_counts["gram"].to_numpy().view(np.uint64)
        frequencies = language_counts[count_column].to_numpy()
        models.append(CharacterModel.from_counts(ngrams, frequencies))
        baseline_bits.append(np.average(models[-1].bits(ngrams), weights=frequencies))
    return LanguageModels(tuple(languages), tuple(models), np.array(baseline_bits))


def _build_table_backed_models(
    counts: DataFrame,
    count_column: str,
    max_grams: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> LanguageModels:
    counts = counts.select("lang", "gram", col(count_column).alias("count")).filter(
        col("count") > 0
    )
    tables = ModelTables.from_counts(counts, materialize)
    mean_bits = F.sum(col("bits") * col("count")) / F.sum("count")
    baseline_bits = dict(
        tables.with_bits(counts).groupBy("lang").agg(mean_bits).collect()
    )
    languages = tuple(sorted(baseline_bits))
    return LanguageModels(
        languages,
        tables,
        np.array([baseline_bits[name] for name in languages]),
        max_grams=max_grams,
    )


def _excess_entropy_histogram(
    holdout: DataFrame, models: LanguageModels
) -> list[tuple[float, bool, int]]:
    """Return a histogram of excess entropy under the correct model and the best incorrect one, in 0.01-bit bins."""
    if not models.languages:
        return []
    known_languages = models.languages
    baseline_bits = models.usual_bits

    def compute_excess(
        entropies: np.ndarray, lengths: np.ndarray, _: pa.Array, labels: pa.Array
    ) -> pa.Array:
        label_indices = (
            pc.index_in(labels, pa.array(known_languages, labels.type))
            .fill_null(-1)
            .to_numpy()
        )
        is_correct = np.arange(len(known_languages)) == label_indices[:, None]

        def get_best_model_excess(model_mask: np.ndarray) -> pa.Array:
            masked = np.where(model_mask, entropies, np.inf)
            excess = masked.min(axis=1) - baseline_bits[masked.argmin(axis=1)]
            return pa.array(excess, mask=np.isinf(excess) | (lengths == 0))

        return record(
            right=get_best_model_excess(is_correct),
            wrong=get_best_model_excess(~is_correct),
        )

    scored = _with_entropy_metrics(
        holdout, models, compute_excess, "right double, wrong double", "text", "lang"
    )
    outcomes = scored.selectExpr(
        "stack(2, `right`, true, wrong, false) AS (bits, is_right)"
    ).dropna()
    return sorted(
        map(tuple, outcomes.groupBy(F.round("bits", 2), "is_right").count().collect())
    )
