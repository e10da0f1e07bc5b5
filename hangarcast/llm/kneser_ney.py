"""Character language models with interpolated Kneser-Ney smoothing, backed by sorted hash arrays or DataFrames.

An n-gram is packed into an integer with 16 bits per symbol, with the last symbol in the lowest bits. A symbol is a
lowercase letter, a `GAP` separator that replaces a run of non-letters, or the `PADDING` before the start of a text.
"""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log2, shiftrightunsigned

from hangarcast.llm import ragged
from hangarcast.operators.joins import lookup_join

ORDER, SYMBOL_BITS = 4, 16
PADDING, GAP = 0, 1
DISCOUNT = 0.75


def _char_to_symbol(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return GAP
    code_point = ord(character.lower()[0])
    # Letters outside the Basic Multilingual Plane are hashed into the 2,048 UTF-16 surrogate code points.
    return code_point if code_point < 2**SYMBOL_BITS else 0xD800 + code_point % 2048


def character_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol, with per-text offsets. Texts end with a `GAP` but don't start with one."""
    code_points, offsets = ragged.code_points(
        [f"{' ' * (ORDER - 1)}{text} " for text in texts.to_pylist()]
    )
    symbols = ragged.map_characters(code_points, _char_to_symbol, np.uint16)
    symbols[offsets[:-1, None] + np.arange(ORDER - 1)] = PADDING
    symbols, offsets = ragged.keep(
        symbols, offsets, (symbols != GAP) | (np.roll(symbols, 1) > GAP)
    )
    ngrams = (
        np.column_stack([np.roll(symbols, lag) for lag in range(ORDER)])
        .astype("<u2", copy=False)
        .view("<u8")
    )
    return ragged.keep(ngrams.ravel(), offsets, symbols != PADDING)


def _suffixes(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64(2 ** (SYMBOL_BITS * order) - 1)


@dataclass(frozen=True)
class _HashArray:
    """Lookup table keyed by n-gram hash. `values` has one extra trailing entry, the default for missing n-grams."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray, missing: float) -> "_HashArray":
        hashes = ragged.mix64(ngrams)
        sort_indices = np.argsort(hashes)
        return cls(hashes[sort_indices], np.append(values[sort_indices], missing))

    def __getitem__(self, ngrams: np.ndarray) -> np.ndarray:
        return self.values[
            ragged.find_sorted_indices(self.hashes, ragged.mix64(ngrams))
        ]


@dataclass(frozen=True)
class CharacterModel:
    """In-memory model with discounted n-gram probabilities and context backoff weights for each order, from 1 up."""

    levels: tuple[tuple[_HashArray, _HashArray], ...]

    @classmethod
    def from_counts(
        cls, ngrams: np.ndarray, counts: np.ndarray, discount: float = DISCOUNT
    ) -> "CharacterModel":
        """Build the model from the distinct highest-order n-grams and their counts."""
        levels = []
        for order in range(ORDER, 0, -1):
            contexts, context_idx, followers = np.unique(
                ngrams >> SYMBOL_BITS, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, counts)
            discounted_probs = _HashArray.of(
                ngrams, (counts - discount) / totals[context_idx], missing=0.0
            )
            levels.append(
                (
                    discounted_probs,
                    _HashArray.of(contexts, discount * followers / totals, missing=1.0),
                )
            )
            # Lower orders use continuation counts: the number of distinct symbols that precede each n-gram.
            ngrams, counts = np.unique(_suffixes(ngrams, order - 1), return_counts=True)
        return cls(tuple(reversed(levels)))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last symbol given its context."""
        probability = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for order, (discounted_probs, backoff_weights) in enumerate(
            self.levels, start=1
        ):
            suffixes = _suffixes(ngrams, order)
            probability = (
                discounted_probs[suffixes]
                + backoff_weights[suffixes >> SYMBOL_BITS] * probability
            )
        return -np.log2(probability)


def _suffix(ngram_column: str, order: int) -> Column:
    # Spark longs are signed, so the full 64-bit mask is -1.
    return col(ngram_column).bitwiseAND(
        -1 if order == ORDER else 2 ** (SYMBOL_BITS * order) - 1
    )


@dataclass(frozen=True)
class ModelTables:
    """DataFrame-backed equivalent of one `CharacterModel` per `lang`, for models of any size.

    `levels` holds the n-gram counts and context counts for each order, from 1 up.
    """

    levels: tuple[tuple[DataFrame, DataFrame], ...]

    @classmethod
    def from_counts(
        cls, counts: DataFrame, stage: Callable[[DataFrame], DataFrame]
    ) -> "ModelTables":
        """Build the models from the `count` per `lang` and highest-order `gram`. `stage` materializes each table."""
        levels = []
        ngrams = counts.select(
            "lang", col("gram").alias("suffix"), col("count").alias("seen")
        )
        context = shiftrightunsigned("suffix", SYMBOL_BITS).alias("context")
        for order in range(ORDER, 0, -1):
            ngrams = stage(ngrams)
            contexts = ngrams.groupBy("lang", context).agg(
                F.sum("seen").alias("total"), count("*").alias("followers")
            )
            levels.append((ngrams, stage(contexts)))
            ngrams = ngrams.groupBy(
                "lang", _suffix("suffix", order - 1).alias("suffix")
            ).agg(count("*").alias("seen"))
        return cls(tuple(reversed(levels)))

    def with_bits(self, df: DataFrame) -> DataFrame:
        """Add a `bits` column: the negative log2 probability of each row's `gram` under the model for its `lang`."""
        columns = df.columns
        df = df.withColumn("probability", lit(2.0**-SYMBOL_BITS))
        discounted_prob = coalesce((col("seen") - DISCOUNT) / col("total"), lit(0.0))
        backoff_weight = coalesce(DISCOUNT * col("followers") / col("total"), lit(1.0))
        for order, (ngrams, contexts) in enumerate(self.levels, start=1):
            suffix = _suffix("gram", order)
            df = df.withColumns(
                {"suffix": suffix, "context": shiftrightunsigned(suffix, SYMBOL_BITS)}
            )
            df = lookup_join(
                lookup_join(df, ngrams, ["lang", "suffix"], "left"),
                contexts,
                ["lang", "context"],
                "left",
            )
            df = df.select(
                *columns,
                (discounted_prob + backoff_weight * col("probability")).alias(
                    "probability"
                ),
            )
        return df.select(*columns, (-log2("probability")).alias("bits"))
