"""Exact nearest-neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

import math
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from hangarcast.llm import ragged
from hangarcast.llm.batches import sliced_udf

# Maximum number of candidate segments a task compares per batch, regardless of skew in the codes.
MAX_COMPARISONS = 2**23


def binary_quantize(vector: str | Column) -> Column:
    """Quantize a vector to one bit per component, set if it is positive. Null or empty vectors return null."""

    def pack_sign_bits(vectors: pa.Array) -> pa.Array:
        signs = (
            pc.greater(vectors.flatten(), 0)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        offsets = ragged.lengths_to_offsets(
            vectors.value_lengths().fill_null(0)
        ).tolist()
        codes = [
            np.packbits(signs[start:end]).tobytes() or None
            for start, end in pairwise(offsets)
        ]
        return pa.array(codes, pa.binary())

    return sliced_udf(pack_sign_bits, "binary")(vector)


def find_nearest_codes(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "id",
    code_column: str = "code",
    shard_rows: int = 2**18,
    block_queries: int = 2**16,
) -> DataFrame:
    """Find the `k` nearest corpus rows for each query by Hamming distance.

    Returns `query_id`, `rank` (1-based), `neighbour_id` and `distance`. Ties are broken by the smaller id, and a query
    that is also in the corpus matches itself. Ids must be integers. In both inputs, rows with a null id or a null or
    empty code are dropped, duplicates are removed, and short codes are zero-padded. If the corpus has fewer than `k`
    rows, all of them are returned for each query.

    The corpus is hash-partitioned into shards of at most roughly `shard_rows` rows, and the queries into blocks of
    roughly `block_queries`. The hash includes the id so that identical codes don't cause skew. Each task indexes one
    shard and searches it for one query block; these sizes don't affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def prepare_codes(df: DataFrame) -> tuple[DataFrame, int, int]:
        df = df.select(
            col(id_column).cast("long").alias("id"), col(code_column).alias("code")
        )
        df = df.filter(col("id").isNotNull() & (length("code") > 0))
        return (
            df.distinct(),
            *df.agg(F.count("*"), zeroifnull(F.max(length("code")))).first(),
        )

    corpus, corpus_count, corpus_width = prepare_codes(corpus)
    queries, query_count, query_width = prepare_codes(queries)
    blocks = max(math.ceil(query_count / block_queries), 1)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    shards = max(math.ceil(corpus_count / shard_rows), math.ceil(parallelism / blocks))

    def bucket(
        df: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ):
        df = df.withColumn(
            bucket_column, pmod(xxhash64("id", "code"), lit(num_buckets)).cast("int")
        )
        replica_ids = explode(sequence(lit(0), lit(num_replicas - 1)))
        return df.withColumn(replica_column, replica_ids).groupBy("shard", "block")

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, k, max(corpus_width, query_width))

    groups = bucket(corpus, "shard", shards, "block", blocks).cogroup(
        bucket(queries, "block", blocks, "shard", shards)
    )
    matches = groups.applyInArrow(
        search, "query_id long, query_code binary, neighbour_id long, distance int"
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query_code").orderBy("distance", "neighbour_id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), "neighbour_id", "distance"
    ).filter(col("rank") <= k)


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, width: int
) -> pa.Table:
    shard = shard.sort_by("id")
    codes = _to_code_matrix(shard, width)
    candidate_indices = _first_k_indices_per_code(codes, k)
    indices, distances = MultiIndex(codes[candidate_indices]).search(
        _to_code_matrix(query_block, width), k
    )
    repeated_queries = query_block.take(
        np.repeat(np.arange(query_block.num_rows), indices.shape[1])
    )
    return pa.table(
        {
            "query_id": repeated_queries["id"],
            "query_code": repeated_queries["code"],
            "neighbour_id": shard["id"].take(candidate_indices[indices.ravel()]),
            "distance": distances.ravel().astype(np.int32),
        }
    )


def _to_code_matrix(table: pa.Table, width: int) -> np.ndarray:
    padded = b"".join(code.ljust(width, b"\0") for code in table["code"].to_pylist())
    return np.frombuffer(padded, np.uint8).reshape(-1, width)


def _first_k_indices_per_code(codes: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the first `k` rows per code; later duplicates can never rank in the top `k`."""
    code_ids = np.unique(codes, axis=0, return_inverse=True)[1].ravel()
    order = np.argsort(code_ids, kind="stable")
    return np.sort(
        order[
            np.arange(len(order)) - np.searchsorted(code_ids[order], code_ids[order])
            < k
        ]
    )


class MultiIndex:
    """Index that splits codes into m segments of about log2(rows) bits, with one value-to-rows table per segment.

    Search step s probes table s mod m for values that differ from the query's segment in exactly s div m bits. Any row
    not found in steps 0 to s has a distance greater than s, because each step implies one more differing bit in one
    segment. The search for a query can therefore stop once its k-th best distance is at most s.
    """

    def __init__(self, codes: np.ndarray) -> None:
        num_bits = 8 * codes.shape[1]
        self._cuts = np.linspace(
            0, num_bits, math.ceil(num_bits / max(len(codes).bit_length(), 4)) + 1
        ).astype(int)
        self._segments = self._cut(codes)
        self._tables = [
            (
                np.argsort(values, kind="stable"),
                ragged.lengths_to_offsets(np.bincount(values, minlength=2**width)),
            )
            for values, width in zip(self._segments.T, np.diff(self._cuts))
        ]

    def search(self, codes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of each code's `k` nearest rows, ordered by distance and then index."""
        n_rows, m = self._segments.shape
        query_segments = self._cut(codes)
        # Encode each neighbour as distance * n_rows + index, so a single integer sort gives the result order.
        top_k = np.full((len(codes), min(k, n_rows)), np.iinfo(np.int64).max)
        pending = np.arange(len(codes) if n_rows else 0)
        for step in count():
            if not len(pending):
                return top_k % max(n_rows, 1), top_k // max(n_rows, 1)
            radius, segment = divmod(step, m)
            flip_masks = np.flatnonzero(
                np.bitwise_count(np.arange(len(self._tables[segment][1]) - 1)) == radius
            )
            batch_size = max(MAX_COMPARISONS // (n_rows * m), 1)
            for batch in np.array_split(pending, math.ceil(len(pending) / batch_size)):
                top_k[batch] = self._improved(
                    top_k[batch], query_segments[batch], step, flip_masks
                )
            pending = pending[top_k[pending, -1] // n_rows > step]

    def _improved(
        self,
        top_k: np.ndarray,
        query_segments: np.ndarray,
        step: int,
        flip_masks: np.ndarray,
    ) -> np.ndarray:
        n_rows, m = self._segments.shape
        probes = query_segments[:, step % m, None] ^ flip_masks
        row_idx, offsets = ragged.take(*self._tables[step % m], probes.ravel())
        query_idx = ragged.segment_ids(offsets) // max(len(flip_masks), 1)
        distances = np.bitwise_count(
            self._segments[row_idx] ^ query_segments[query_idx]
        ).astype(np.int32)
        sort_keys = distances.sum(axis=1, dtype=np.int64) * n_rows + row_idx
        # To avoid duplicates, accept a row only in the first step that finds it.
        is_new = (
            (distances * m + np.arange(m, dtype=np.int32)).min(axis=1) == step
        ) & (sort_keys < top_k[query_idx, -1])

        query_idx = np.append(
            np.repeat(np.arange(len(top_k)), top_k.shape[1]), query_idx[is_new]
        )
        sort_keys = np.append(top_k, sort_keys[is_new])
        order = np.lexsort((sort_keys, query_idx))
        query_starts = np.searchsorted(query_idx[order], np.arange(len(top_k)))
        return sort_keys[order][query_starts[:, None] + np.arange(top_k.shape[1])]

    def _cut(self, codes: np.ndarray) -> np.ndarray:
        segments = np.zeros((len(codes), len(self._cuts) - 1), np.int32)
        for i, (start, end) in enumerate(pairwise(self._cuts.tolist())):
            for bit in range(start, end):
                segments[:, i] = segments[:, i] << 1 | codes[:, bit // 8] >> bit % 8 & 1
        return segments
