"""Near-duplicate document detection using b-bit MinHash (Li and König, 2010)."""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    first,
    min_by,
    struct,
    when,
    xxhash64,
)

from hangarcast.llm import ragged
from hangarcast.llm.batches import record, sliced_udf, text_or_empty
from hangarcast.llm.linking import PairVerifier, jaccard_at_least, find_similar_groups
from hangarcast.sources.workspace import Scratch, stage_as_parquet


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document becomes a set of 64-bit hashes of its shingles
    of `shingle_words` words; a shorter document forms a single shingle. Two documents are near duplicates if their
    Jaccard similarity is at least `threshold`.

    A pair is a candidate if it matches in any of `bands` bands of `band_rows` MinHash values. The defaults miss 6 in
    100,000 pairs at similarity 0.8 and 3 in 10 million at 0.85. The lowest `bits` bits of each value are packed into a
    signature. Candidates whose estimated similarity is more than `margin` standard errors below the threshold are
    rejected, and the rest are verified against the full shingle sets.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    bits: int = 2
    margin: float = 6.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 < self.bits <= 16:
            raise ValueError("threshold must lie in (0, 1] and bits in [1, 16]")
        if min(self.shingle_words, self.bands, self.band_rows) < 1:
            raise ValueError("shingle_words, bands and band_rows must be positive")

    @property
    def minima(self) -> int:
        return self.bands * self.band_rows

    @property
    def plane_words(self) -> int:
        """Number of 64-bit words in each of a signature's `bits` planes. Plane i holds bit i of every MinHash value."""
        return math.ceil(self.minima / 64)

    def estimate(self, a: Column, b: Column) -> Column:
        """Estimate Jaccard similarity from two signatures, correcting for collisions in the low bits."""
        mismatch_counts = []
        for word_index in range(self.plane_words):
            indices = range(word_index, self.bits * self.plane_words, self.plane_words)
            mismatch_counts.append(
                bit_count(
                    reduce(Column.bitwiseOR, (a[i].bitwiseXOR(b[i]) for i in indices))
                )
            )
        return 1 - sum(mismatch_counts) / (self.minima * (1 - 2.0**-self.bits))

    @property
    def lowest_estimate(self) -> float:
        p_no_collision = 1 - 2.0**-self.bits
        p_mismatch = (1 - self.threshold) * p_no_collision
        return (
            self.threshold
            - self.margin
            * math.sqrt(p_mismatch * (1 - p_mismatch) / self.minima)
            / p_no_collision
        )


def near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (its connected component's minimum id) and `kept` (ids equal).

    Null or blank texts have no shingles and match nothing. Rows with a null id also match nothing: they get a null
    component and are kept. Rows that share an id are treated as one document, with the matches of all their texts.
    """
    texts = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )

    def attach_content(candidates: DataFrame) -> DataFrame:
        joined = (
            candidates.join(texts, "id")
            .withColumn("version", xxhash64("text"))
            .dropDuplicates(["id", "version"])
        )
        return joined.select(
            *candidates.columns,
            sketch("text", minhash, "signature", "shingles").alias("content"),
        )

    def is_similar(a: Column, b: Column) -> Column:
        passes_prefilter = (
            minhash.estimate(a["signature"], b["signature"]) >= minhash.lowest_estimate
        )
        return passes_prefilter & jaccard_at_least(
            a["shingles"], b["shingles"], minhash.threshold
        )

    with Scratch(docs.sparkSession, "near-dedup") as scratch:
        sketches = texts.select(
            "id",
            sketch("text", minhash, "n_shingles", "digest", "bands").alias("sketch"),
        )
        sketches = scratch.stage(sketches.select("id", "sketch.*"))
        is_matchable = col("id").isNotNull() & (col("n_shingles") > 0)
        # Deduplicate identical shingle sets so that each enters the similarity search only once.
        by_digest = sketches.filter(is_matchable).groupBy("digest")
        representatives = scratch.stage(
            by_digest.agg(F.min("id").alias("first"), first("bands").alias("bands"))
        )
        band_hashes = representatives.select(col("first").alias("id"), "bands")
        components = find_similar_groups(
            band_hashes, PairVerifier(attach_content, is_similar), scratch
        ).toDF("first", "component")

        roots = representatives.join(components, "first", "left").select(
            "digest", coalesce("component", "first").alias("root")
        )
        component_id = when(is_matchable, col("root")).otherwise(col("id"))
        result = sketches.join(roots, "digest", "left").select(
            col("id").alias(id_column),
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )
        return stage_as_parquet(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `near_duplicates` keeps, with all their columns and one row per non-null id."""
    kept_ids = (
        near_duplicates(docs, minhash, id_column, text_column)
        .filter("kept")
        .select(col(id_column).alias("id"))
    )
    docs_with_id = docs.filter(col(id_column).isNotNull())
    representative = min_by(struct("*"), xxhash64(text_column))
    unique_docs = docs_with_id.groupBy(col(id_column).alias("id")).agg(
        representative.alias("row")
    )
    return (
        unique_docs.join(kept_ids, "id", "left_semi")
        .select("row.*")
        .union(docs.filter(col(id_column).isNull()))
    )


SKETCH_FIELDS = {
    "n_shingles": "long",
    "shingles": "array<long>",
    "digest": "binary",
    "bands": "array<long>",
    "signature": "array<long>",
}


def sketch(text: str | Column, minhash: MinHash, *fields: str) -> Column:
    """Return a struct of the requested `SKETCH_FIELDS` for non-null text. `digest` hashes the whole shingle set."""
    schema = ", ".join(f"{name} {SKETCH_FIELDS[name]}" for name in fields)
    return sliced_udf(
        partial(_compute_sketches, minhash=minhash, fields=fields), schema
    )(text)


def _compute_sketches(
    texts: pa.Array, minhash: MinHash, fields: tuple[str, ...]
) -> pa.Array:
    shingles, offsets = _shingle_sets(texts, minhash.shingle_words)
    min_hashes = _minhash_signatures(shingles, offsets, minhash)

    band_hashes = np.tile(
        np.arange(minhash.bands, dtype=np.uint64) << 32, (len(texts), 1)
    )
    for row in range(minhash.band_rows):
        band_hashes = ragged.mix64(
            band_hashes + min_hashes[:, row :: minhash.band_rows]
        )

    padded = np.pad(min_hashes, ((0, 0), (0, -minhash.minima % 64)))
    signatures = np.hstack(
        [np.packbits(padded >> bit & 1, axis=1) for bit in range(minhash.bits)]
    )

    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    columns = {
        "n_shingles": np.diff(offsets),
        "shingles": ragged.as_lists(shingles.view(np.int64), offsets),
        "digest": pa.array(digests, pa.binary()),
        "bands": _rows_as_lists(band_hashes),
        "signature": _rows_as_lists(signatures),
    }
    return record(**{name: columns[name] for name in fields})


def _rows_as_lists(matrix: np.ndarray) -> pa.Array:
    packed = np.ascontiguousarray(matrix).view(np.int64)
    return ragged.as_lists(packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1])


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, offsets = ragged.word_hashes(pc.ascii_lower(texts))
    doc_indices = ragged.segment_ids(offsets)
    positions = np.arange(len(word_hashes))
    words_left = offsets[doc_indices + 1] - positions
    shingles = np.zeros_like(word_hashes)
    padded = np.pad(word_hashes, (0, shingle_words))
    for shift in range(shingle_words):
        shingles = ragged.mix64(
            shingles + padded[shift : shift + len(word_hashes)] * (shift < words_left)
        )
    return ragged.sorted_distinct(
        *ragged.keep(
            shingles,
            offsets,
            (words_left >= shingle_words) | (positions == offsets[doc_indices]),
        )
    )


def _minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, minhash: MinHash
) -> np.ndarray:
    """Return one row of MinHash values per shingle set, with zeros for empty sets."""
    hash_params = ragged.mix64(
        np.arange(1, 2 * minhash.minima + 1, dtype=np.uint64)
        + (minhash.seed % 2**32 << 32)
    )
    values = shingles.astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    min_hashes = np.zeros((len(offsets) - 1, minhash.minima), np.uint32)
    for i, (multiplier, increment) in enumerate(
        hash_params.astype(np.uint32).reshape(-1, 2)
    ):
        min_hashes[non_empty, i] = np.minimum.reduceat(
            values * (multiplier | 1) + increment, offsets[non_empty]
        )
    return min_hashes
