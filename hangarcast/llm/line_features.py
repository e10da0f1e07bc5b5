"""Structural line features for the quality classifier, independent of language and topic."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hangarcast.llm import ragged

LOWER, UPPER, DIGIT, SPACE, SENTENCE_END, PUNCTUATION, SYMBOL = range(7)

FEATURES = (
    "length",
    "lower_share",
    "upper_share",
    "digit_share",
    "space_share",
    "sentence_end_share",
    "punctuation_share",
    "symbol_share",
    "doubled_mark_share",
    "starts_upper",
    "ends_sentence",
    "word_length",
    "distinct_word_share",
    "stutter_share",
    "distinct_phrase_share",
    "repeats_a_line",
)


@dataclass(frozen=True)
class Lines:
    """Features of the non-blank lines in a batch of texts. Text i spans the lines `bounds[i]:bounds[i + 1]`."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def with_neighbours(self, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
        """Return an intercept, standardised features of the current, previous and next line, and first/last flags."""
        scaled = (self.features - mean) / scale
        text_ids = ragged.segment_ids(self.bounds)
        indices = np.arange(len(self.lengths))
        is_first = indices == self.bounds[text_ids]
        is_last = indices == self.bounds[text_ids + 1] - 1
        lag = np.roll(scaled, 1, axis=0) * ~is_first[:, None]
        lead = np.roll(scaled, -1, axis=0) * ~is_last[:, None]
        return np.column_stack(
            [np.ones(len(scaled)), scaled, lag, lead, is_first, is_last]
        )

    def weighted_mean(self, values: np.ndarray) -> np.ndarray:
        """Return each text's mean of per-line values, weighted by line length, or 0 if it has no lines."""
        return ragged.segment_sums(values * self.lengths, self.bounds) / np.maximum(
            ragged.segment_sums(self.lengths, self.bounds), 1
        )


def extract_line_features(texts: pa.Array) -> Lines:
    """Compute `FEATURES` for every non-blank line."""
    lines, is_duplicate, line_counts = [], [], []
    for text in texts.to_pylist():
        text_lines, first_seen = [
            line for line in map(str.strip, text.split("\n")) if line
        ], {}
        is_duplicate += [
            first_seen.setdefault(line, i) != i for i, line in enumerate(text_lines)
        ]
        lines += text_lines
        line_counts.append(len(text_lines))
    code_points, offsets = ragged.code_points(lines)
    lengths = np.diff(offsets)
    # The length feature saturates so that it can't dominate the other features of a very long line.
    columns = [
        lengths / (lengths + 40),
        *_character_features(code_points, offsets),
        *_word_features(lines, lengths),
        is_duplicate,
    ]
    return Lines(
        np.column_stack(columns), lengths, ragged.lengths_to_offsets(line_counts)
    )


def _character_class(character: str) -> int:
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    if character.isdigit():
        return DIGIT
    if character.isspace():
        return SPACE
    return (
        SENTENCE_END
        if character in ".!?。"
        else PUNCTUATION if character in ",;:'\"()-’“”，、" else SYMBOL
    )


def _character_features(
    code_points: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    classes = ragged.map_characters(code_points, _character_class, np.uint8)
    lengths = np.diff(offsets)
    class_counts = np.bincount(
        ragged.segment_ids(offsets) * 7 + classes, minlength=7 * len(lengths)
    ).reshape(-1, 7)
    is_repeated_mark = (code_points == np.roll(code_points, 1)) & (
        classes >= SENTENCE_END
    )
    is_repeated_mark[offsets[:-1]] = False
    boundary_flags = [
        classes[offsets[:-1]] == UPPER,
        classes[offsets[1:] - 1] == SENTENCE_END,
    ]
    return [
        *(class_counts.T / lengths),
        ragged.segment_sums(is_repeated_mark, offsets) / lengths,
        *boundary_flags,
    ]


def _word_features(lines: list[str], lengths: np.ndarray) -> list[np.ndarray]:
    words, offsets = ragged.word_hashes(pa.array(lines, pa.large_string()))
    word_counts = np.diff(offsets)
    positions = np.arange(len(words)) - offsets[ragged.segment_ids(offsets)]
    previous = np.roll(words, 1) * (positions > 0)
    second_previous = np.roll(words, 2) * (positions > 1)
    trigrams = ragged.mix64(ragged.mix64(second_previous) + previous) + words

    def distinct_ratio(values: np.ndarray) -> np.ndarray:
        return np.diff(ragged.sorted_distinct(values, offsets)[1]) / word_counts

    adjacent_repeat_ratio = (
        ragged.segment_sums(words == previous, offsets) / word_counts
    )
    return [
        np.log(lengths / word_counts),
        distinct_ratio(words),
        adjacent_repeat_ratio,
        distinct_ratio(trigrams),
    ]
