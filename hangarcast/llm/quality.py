"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, posexplode, xxhash64

from hangarcast.llm import ragged
from hangarcast.llm.batches import record, sliced_udf, text_or_empty, with_struct_fields
from hangarcast.llm.chain_crf import ChainCrf
from hangarcast.llm.line_features import FEATURES, Lines, extract_line_features
from hangarcast.llm.optimize import fit_calibration, fit_logistic, sigmoid

# Minimum confidence for a per-line prediction to override the document's label.
LABEL_OVERRIDE_CONFIDENCE = 0.8


@dataclass(frozen=True)
class QualityModel:
    """Feature scaling, the line-level CRF, and calibration from the fraction of good text to log odds of label 1."""

    centre: np.ndarray
    spread: np.ndarray
    field: ChainCrf
    intercept: float
    slope: float


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 100_000,
    penalty: float = 10.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train a quality model on documents labelled 1 (good) or 0 (bad), ignoring other labels and null ids.

    Training samples at most `max_documents` documents and `max_lines` lines by id hash. An id with both labels is
    treated as bad. Labels are per document, so each line inherits its document's label unless it is confidently
    classified as the other class: a clean footer on a low-quality page is still a good line. With no labelled lines,
    the model scores every text 0.5.
    """
    texts = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    doc_labels = labels.select(
        col(id_column).alias("id"), col(label_column).try_cast("int").alias("label")
    )
    lines, is_good = _sample_training_lines(texts, doc_labels, max_documents, max_lines)

    mean = lines.features.mean(axis=0) if is_good.size else np.zeros(len(FEATURES))
    scale = (
        np.maximum(lines.features.std(axis=0), 0.05)
        if is_good.size
        else np.ones(len(FEATURES))
    )
    features = lines.with_neighbours(mean, scale)
    line_labels = _infer_line_labels(
        features[:, : 1 + len(FEATURES)], lines, is_good, penalty
    )
    crf = ChainCrf.fit(features, lines.bounds, line_labels, penalty)
    good_share = lines.weighted_mean(crf.marginals(features, lines.bounds))
    return QualityModel(
        mean, scale, crf, *fit_calibration(good_share, is_good, np.ones(len(is_good)))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the columns `line_scores`, `good_share` and `score`, which depend only on the text.

    `line_scores` holds the probability that each non-blank line is good, and `good_share` is their length-weighted
    mean. `score` is the calibrated probability of label 1. Null or blank texts have no lines and a `good_share` of 0.
    Duplicate rows get identical scores.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        line_scores = model.field.marginals(
            lines.with_neighbours(model.centre, model.spread), lines.bounds
        ).clip(0, 1)
        good_share = lines.weighted_mean(line_scores)
        doc_scores = sigmoid(model.intercept + model.slope * good_share)
        return record(
            line_scores=ragged.as_lists(line_scores, lines.bounds),
            good_share=good_share,
            score=doc_scores,
        )

    score_udf = sliced_udf(
        score_batch,
        "line_scores array<double>, good_share double, score double",
        size=2**19,
    )
    return with_struct_fields(docs, score_udf(text_or_empty(text_column)))


def _sample_training_lines(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> tuple[Lines, np.ndarray]:
    """Return the lines of the sampled documents and a boolean label per document (true if good)."""
    labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    sampled_labels = (
        labels.join(texts, "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_documents)
    )
    sample = texts.join(broadcast(sampled_labels), "id").select(
        xxhash64("id", "text").alias("draw"), "label", "text"
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        features = ragged.as_lists(
            lines.features.ravel(), np.arange(len(lines.lengths) + 1) * len(FEATURES)
        )
        return ragged.as_lists(
            record(length=lines.lengths, features=features), lines.bounds
        )

    features_udf = sliced_udf(
        extract_features, "array<struct<length: long, features: array<double>>>"
    )
    sample = sample.dropDuplicates(["draw"]).select(
        "draw", "label", features_udf("text").alias("lines")
    )
    exploded = sample.select(
        "draw", "label", posexplode("lines").alias("number", "line")
    )
    table = (
        exploded.select("draw", "number", "label", "line.*")
        .orderBy("draw", "number")
        .limit(max_lines)
        .toArrow()
    )

    doc_starts = np.flatnonzero(table["number"].to_numpy() == 0)
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    lines = Lines(
        features, table["length"].to_numpy(), np.append(doc_starts, table.num_rows)
    )
    return lines, table["label"].to_numpy()[doc_starts] == 1


def _infer_line_labels(
    line_features: np.ndarray, lines: Lines, is_good: np.ndarray, penalty: float
) -> np.ndarray:
    weak_labels = is_good[ragged.segment_ids(lines.bounds)].astype(np.int64)
    # Upweight long lines, which are more informative about the document's label, then balance the two classes.
    weights = np.sqrt(lines.lengths)
    weights = (
        weights
        * len(weights)
        / (2 * np.bincount(weak_labels, weights, minlength=2)[weak_labels])
    )
    p_good = sigmoid(
        line_features @ fit_logistic(line_features, weak_labels, weights, penalty)
    )
    return np.where(
        np.maximum(p_good, 1 - p_good) >= LABEL_OVERRIDE_CONFIDENCE,
        p_good > 0.5,
        weak_labels,
    )
