"""Document fingerprinting using I-Match (Chowdhury et al., 2002) with randomised lexicons (Kołcz et al., 2004).

The lexicon contains the terms with mid-range inverse document frequency (IDF). A text's fingerprint is the hash of its
sorted, distinct lexicon terms, followed by one such hash for each of several random subsets of the lexicon. An edit
only changes the hashes of subsets that contain an added or removed term.
"""

import math
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    col,
    collect_list,
    explode,
    lit,
    log,
    md5,
    size,
    split,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from hangarcast.llm import ragged
from hangarcast.llm.batches import (
    record,
    sliced_udf,
    iter_slices,
    text_or_empty,
    with_struct_fields,
)
from hangarcast.operators.joins import lookup_join
from hangarcast.sources.workspace import stage_as_parquet

TERM_SEPARATORS = ragged.ASCII_SPACE + string.punctuation.encode()
# Lexicons with up to this many terms (8 bytes each) are shipped in the UDF closure. Larger ones are joined instead.
MAX_BROADCAST_TERMS = 4_000_000


@dataclass(frozen=True)
class IMatch:
    """I-Match parameters for term selection and subset sampling.

    Text is lowercased and split into terms on ASCII whitespace and punctuation. The lexicon keeps terms whose IDF,
    ln(documents / documents with the term), is in `[min_idf, max_idf]`: by default, a document frequency between 1 in 5
    and 1 in 10,000. Subset i (1-based) samples each term with probability `decay ** i`, so the first subsets tolerate a
    single changed word and the last ones tolerate changes to most of a long text. For a text with fewer than
    `min_terms` lexicon terms, every hash falls back to using all of its terms. This keeps unrelated short texts from
    colliding on the first hash, and keeps near duplicates similar even when there are so many that their terms are too
    frequent for the lexicon.
    """

    min_idf: float = math.log(5)
    max_idf: float = math.log(10_000)
    subsets: int = 96
    decay: float = 0.9
    min_terms: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.min_idf > self.max_idf or not 0 < self.decay < 1 or self.subsets < 0:
            raise ValueError(
                "the band must not be empty, decay must lie in (0, 1) and subsets must not be negative"
            )

    def likeness(self, a: str | Column, b: str | Column) -> Column:
        """Estimate the Jaccard similarity of the selected terms from two fingerprints; equal fingerprints score 1.

        A subset matches if it contains a shared term and no term unique to either text. As the subsets shrink
        geometrically, the expected number of matches is log(1 - similarity) / log(decay), regardless of text length.
        """
        a, b = (col(column) if isinstance(column, str) else column for column in (a, b))
        match_count = size(
            array_intersect(array_remove(split(a, "-"), ""), split(b, "-"))
        )
        return when(a == b, 1.0).otherwise(1 - F.pow(lit(self.decay), match_count))


def build_lexicon(
    docs: DataFrame, imatch: IMatch = IMatch(), text_column: str = "text"
) -> DataFrame:
    """Build the lexicon as a `term` column of 64-bit hashes. Null, empty and duplicate texts count as documents."""
    texts = docs.select(text_or_empty(text_column).alias("text"))
    counts = texts.mapInArrow(_count_terms, "term long, documents long").groupBy("term")
    idf = log(lit(docs.count()) / F.sum("documents"))
    lexicon = counts.agg(idf.alias("idf")).filter(
        col("idf").between(imatch.min_idf, imatch.max_idf)
    )
    return stage_as_parquet(lexicon.select("term"), "lexicon")


def with_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    imatch: IMatch = IMatch(),
    columns: Mapping[str, str] | None = None,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add a fingerprint for each text column, replacing columns of the same name. Equal texts get equal fingerprints.

    `columns` maps each text column to its output column and defaults to `{"text": "fingerprint"}`. A fingerprint is a
    "-"-separated list of hex hashes: 128 bits for the full lexicon, then 32 bits per subset, or an empty string if the
    text has no terms in that subset. Null text is treated as empty.
    """
    columns = columns or {"text": "fingerprint"}
    if lexicon.count() > max_broadcast_terms:
        for text_column, name in columns.items():
            docs = _fingerprint_via_join(
                docs, lexicon, imatch, text_or_empty(text_column), name
            )
        return docs
    terms = np.sort(lexicon.toArrow()["term"].to_numpy().view(np.uint64))

    def fingerprint(*texts: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(texts).dictionary_encode()
        fingerprints = _compute_fingerprints(encoded.dictionary, terms, imatch).take(
            encoded.indices
        )
        n = len(texts[0])
        return record(
            **{
                name: fingerprints.slice(i * n, n)
                for i, name in enumerate(columns.values())
            }
        )

    schema = StructType([StructField(name, StringType()) for name in columns.values()])
    return with_struct_fields(
        docs, sliced_udf(fingerprint, schema)(*map(text_or_empty, columns))
    )


def _fingerprint_via_join(
    docs: DataFrame, lexicon: DataFrame, imatch: IMatch, text: Column, name: str
) -> DataFrame:
    """Semi-join each distinct text's terms against the lexicon, then fingerprint it using the matched terms."""

    def extract_terms(texts: pa.Array) -> pa.Array:
        terms, offsets = _distinct_terms(texts)
        return ragged.as_lists(terms.view(np.int64), offsets)

    def fingerprint(texts: pa.Array, matched_terms: pa.Array) -> pa.Array:
        return _compute_fingerprints(
            texts, np.unique(matched_terms.flatten().to_numpy().view(np.uint64)), imatch
        )

    join_key = unhex(md5(text)).alias("key")
    deduped = docs.select(join_key, text.alias("text")).dropDuplicates(["key"])
    tokenized = deduped.select(
        "key", sliced_udf(extract_terms, "array<long>")("text").alias("terms")
    )
    matched = tokenized.select("key", explode("terms").alias("term")).join(
        lexicon, "term", "left_semi"
    )
    deduped = deduped.join(
        matched.groupBy("key").agg(collect_list("term").alias("terms")), "key", "left"
    )
    fingerprints = deduped.select(
        "key", sliced_udf(fingerprint, "string")("text", "terms").alias("print")
    )
    joined = lookup_join(
        docs.select(join_key, struct("*").alias("row")), fingerprints, ["key"]
    )
    return with_struct_fields(
        joined, struct(col("print").alias(name)), packed_row="row"
    )


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return ragged.sorted_distinct(
        *ragged.word_hashes(pc.utf8_lower(texts), TERM_SEPARATORS)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = np.concatenate(
            [
                _distinct_terms(batch["text"][rows])[0]
                for rows in iter_slices(batch["text"])
            ]
        )
        yield pa.record_batch(
            pc.value_counts(terms.view(np.int64)).flatten(), ["term", "documents"]
        )


def _compute_fingerprints(
    texts: pa.Array, lexicon: np.ndarray, imatch: IMatch
) -> pa.Array:
    terms, offsets = _distinct_terms(texts)
    encoded = pa.array(terms).dictionary_encode()
    unique_terms = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    in_lexicon = (ragged.find_sorted_indices(lexicon, unique_terms) < len(lexicon))[
        indices
    ]

    below_min_terms = ragged.segment_sums(in_lexicon, offsets) < imatch.min_terms
    is_selected = in_lexicon | below_min_terms[ragged.segment_ids(offsets)]
    data, spans = _pack_terms(*ragged.keep(terms, offsets, is_selected))
    hashes = [[xxhash.xxh3_128_hexdigest(data[start:end]) for start, end in spans]]

    indices, offsets = ragged.keep(indices, offsets, is_selected)
    for subset in range(1, imatch.subsets + 1):
        salt = xxhash.xxh3_64_intdigest(f"{imatch.seed} {subset}".encode())
        in_subset = ragged.mix64(unique_terms ^ np.uint64(salt)) < int(
            imatch.decay**subset * 2**64
        )
        subset_indices, subset_offsets = ragged.keep(
            indices, offsets, in_subset.take(indices)
        )
        data, spans = _pack_terms(unique_terms.take(subset_indices), subset_offsets)
        hashes.append(
            [
                xxhash.xxh32_hexdigest(data[start:end], subset) if start < end else ""
                for start, end in spans
            ]
        )
    return pa.array(map("-".join, zip(*hashes)), pa.string())


def _pack_terms(
    terms: np.ndarray, offsets: np.ndarray
) -> tuple[bytes, Iterator[tuple[int, int]]]:
    return terms.astype("<u8", copy=False).tobytes(), pairwise((8 * offsets).tolist())
