"""BPE encoding and decoding that match the `tokenizers` library given the same tokenizer file."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hangarcast.llm import ragged
from hangarcast.llm.batches import limit_arrow_batch_size, sliced_udf, text_or_empty
from hangarcast.llm.merge_tree import merge_words
from hangarcast.llm.vocabulary import Vocabulary

# Merges run once per distinct word in a batch. Larger batches save work, but use about 30x their size in memory.
BATCH_BYTES = 2**22


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Encode `text_column` as token ids in `ids_column`, replacing any existing column of that name.

    No tokens are added, and there is no truncation or padding. Special tokens that appear in the text map to their
    ids. A null or empty text produces an empty array, and encoding is deterministic.
    """
    limit_arrow_batch_size(docs.sparkSession, BATCH_BYTES)
    encode_udf = sliced_udf(
        partial(encode_texts, vocabulary=vocabulary), "array<int>", 2 * BATCH_BYTES
    )
    return docs.withColumn(ids_column, encode_udf(text_or_empty(text_column)))


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Decode `ids_column`, including special tokens, into `text_column`, replacing any existing column of that name.

    A null or empty array gives an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    limit_arrow_batch_size(df.sparkSession, BATCH_BYTES)
    decode_udf = sliced_udf(partial(decode_ids, vocabulary=vocabulary), "string")
    return df.withColumn(text_column, decode_udf(col(ids_column)))


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Split texts into chunks, pre-tokenize the distinct chunks, encode the distinct words and reassemble the ids."""
    data, text_offsets = ragged.to_byte_array(texts)
    chunk_offsets = _chunk_bounds(data, text_offsets)
    chunks = ragged.as_binary(data, chunk_offsets).dictionary_encode()
    distinct_chunks = chunks.dictionary.cast(pa.large_string()).to_numpy(
        zero_copy_only=False
    )
    words, word_indices, chunk_word_offsets = _pretokenize_chunks(
        distinct_chunks, vocabulary
    )

    ids, word_token_offsets = ragged.take(
        *_encode_words(words, vocabulary), word_indices
    )
    ids, chunk_token_offsets = ragged.take(
        ids, word_token_offsets[chunk_word_offsets], chunks.indices.to_numpy()
    )
    return ragged.as_lists(
        ids, chunk_token_offsets[np.searchsorted(chunk_offsets, text_offsets)]
    )


def decode_ids(lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    offsets = ragged.lengths_to_offsets(lists.value_lengths().fill_null(0))
    is_known = np.pad(vocabulary.pieces.is_valid().to_numpy(zero_copy_only=False), 1)
    ids, offsets = ragged.keep(ids, offsets, is_known.take(ids + 1, mode="clip"))
    joined = pc.binary_join(
        ragged.as_lists(vocabulary.pieces.take(ids), offsets), vocabulary.separator
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def _chunk_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return chunk offsets: text boundaries and each space not preceded by whitespace. No word spans two chunks."""
    spaces = np.flatnonzero(data == 32)
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    may_follow_space = (prev1 <= 32) | (prev1 >= 0x80) & (
        (prev2 == 0xC2) | (prev3 >= 0xE1) & (prev3 <= 0xE3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~may_follow_space]] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _pretokenize_chunks(
    chunks: np.ndarray, vocabulary: Vocabulary
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the distinct words, flattened word indices and per-chunk offsets. Special tokens are indexed first."""
    special_tokens = list(vocabulary.special_ids)
    special_pattern = (
        "|".join(map(regex.escape, sorted(special_tokens, key=len, reverse=True)))
        or "(?!)"
    )
    split_on_special_tokens = regex.compile(f"({special_pattern})").split
    find_words = vocabulary.splitter.words
    word_to_index, word_indices, offsets = {}, [], [0]
    for chunk in chunks:
        for i, part in enumerate(split_on_special_tokens(chunk)):
            if i % 2:
                word_indices.append(special_tokens.index(part))
                continue
            for word in find_words(part):
                word_indices.append(
                    word_to_index.setdefault(
                        word, len(special_tokens) + len(word_to_index)
                    )
                )
        offsets.append(len(word_indices))
    return list(word_to_index), np.array(word_indices, np.int64), np.array(offsets)


def _encode_words(
    words: list[str], vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened token ids and offsets for the special tokens followed by `words`."""
    data, offsets = ragged.to_byte_array(pa.array(words, pa.large_string()))
    is_word_end = np.zeros(len(data), np.uint8)
    is_word_end[offsets[1:] - 1] = 1
    ids, offsets = merge_words(
        vocabulary.byte_ids[is_word_end, data], offsets, vocabulary.merges
    )
    special_ids = np.array(list(vocabulary.special_ids.values()), np.int64)
    return np.append(special_ids, ids).astype(np.int32), np.append(
        np.arange(len(special_ids)), len(special_ids) + offsets
    )
