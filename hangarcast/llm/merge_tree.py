"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i of a word's tree stores `rank * width + i` for the pair starting at symbol i, and each internal node stores the
minimum of its children. The root therefore identifies the leftmost pair with the lowest rank. A merge updates three
leaves and their paths to the root, so a word of n symbols takes O(n log n).
"""

from dataclasses import dataclass

import numpy as np

from hangarcast.llm import ragged

REMOVED_SYMBOL = -1
# For batches with fewer words than this, vectorization overhead outweighs the speedup.
SMALL_BATCH_WORDS = 24
# Budget for the total number of leaves across all trees held in memory at once.
MAX_LEAVES = 2**17


@dataclass(frozen=True)
class Merges:
    """BPE merge table. `pairs` holds sorted `left << 32 | right` keys and `results` the merged symbols by rank.

    `ranks` is aligned with `pairs` and ends with a sentinel for unknown pairs: the first unused rank.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> "Merges":
        """Build the table from (left, right, result) rules, highest priority first."""
        rank_by_pair = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        pairs = sorted(rank_by_pair)
        ranks = [*map(rank_by_pair.get, pairs), len(rules)]
        return cls(
            np.array(pairs, np.int64),
            np.array(ranks),
            np.array([result for *_, result in rules], np.int64),
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.ranks[ragged.find_sorted_indices(self.pairs, left << 32 | right)]


def merge_words(
    symbols: np.ndarray, offsets: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges within each word until no mergeable pair remains."""
    symbols = symbols.astype(np.int64)
    lengths = np.diff(offsets)
    depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
    rank_by_pair = {}
    for depth in np.unique(depths[depths > 0]).tolist():
        width = 2**depth
        word_ids = np.flatnonzero(depths == depth)
        for batch in np.array_split(
            word_ids, min(len(word_ids), len(word_ids) * width // MAX_LEAVES + 1)
        ):
            # An extra column of REMOVED_SYMBOL acts as the end-of-word sentinel.
            mask = np.arange(width + 1) < lengths[batch, None]
            indices = (offsets[batch, None] + np.arange(width + 1))[mask]
            padded_words = np.full(mask.shape, REMOVED_SYMBOL)
            padded_words[mask] = symbols[indices]
            if len(batch) >= SMALL_BATCH_WORDS:
                _merge_vectorized(padded_words, merges)
            else:
                rank_by_pair = rank_by_pair or dict(
                    zip(merges.pairs.tolist(), merges.ranks.tolist())
                )
                padded_words = np.array(
                    [
                        _merge_word(word, rank_by_pair, merges.results)
                        for word in padded_words.tolist()
                    ]
                )
            symbols[indices] = padded_words[mask]
    return ragged.keep(symbols, offsets, symbols != REMOVED_SYMBOL)


def _merge_word(
    word: list[int], rank_by_pair: dict[int, int], merged_symbols: np.ndarray
) -> list[int]:
    width = len(word) - 1
    sentinel_rank = len(merged_symbols)
    next_pos = list(range(1, width + 2))
    prev_pos = [0, *range(width)]

    def leaf_value(pos: int) -> int:
        return (
            rank_by_pair.get(word[pos] << 32 | word[next_pos[pos]], sentinel_rank)
            * width
            + pos
        )

    tree = [0] * width + [leaf_value(pos) for pos in range(width)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] < sentinel_rank * width:
        rank, left = divmod(tree[1], width)
        right = next_pos[left]
        word[left], word[right] = int(merged_symbols[rank]), REMOVED_SYMBOL
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for pos in (right, left, prev_pos[left]):
            node = width + pos
            tree[node] = leaf_value(pos)
            while node := node // 2:
                tree[node] = min(tree[2 * node], tree[2 * node + 1])
    return word


def _merge_vectorized(padded_words: np.ndarray, merges: Merges) -> None:
    """Vectorized, in-place `_merge_word` over all rows. Each iteration applies one merge to every unfinished word."""
    n_words = len(padded_words)
    width = padded_words.shape[1] - 1
    trees = np.zeros((n_words, 2 * width), np.int64)
    trees[:, width:] = merges.rank(
        padded_words[:, :-1], padded_words[:, 1:]
    ) * width + np.arange(width)
    levels = [width >> shift for shift in range(1, width.bit_length())]
    for level in levels:
        children = trees[:, 2 * level : 4 * level]
        trees[:, level : 2 * level] = np.minimum(children[:, 0::2], children[:, 1::2])

    symbols = padded_words.reshape(-1)
    nodes = trees.reshape(-1)
    next_pos = np.arange(padded_words.size) + 1
    prev_pos = np.arange(padded_words.size) - 1
    prev_pos[:: width + 1] += 1
    active_rows = np.arange(n_words)
    while len(
        active_rows := active_rows[trees[active_rows, 1] < len(merges.results) * width]
    ):
        word_start = active_rows * (width + 1)
        tree_start = active_rows * 2 * width
        rank, left = np.divmod(nodes[tree_start + 1], width)
        left += word_start
        right = next_pos[left]
        symbols[left], symbols[right] = merges.results[rank], REMOVED_SYMBOL
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for pos in (right, left, prev_pos[left]):
            node = width + pos - word_start
            subtree_min = (
                merges.rank(symbols[pos], symbols[next_pos[pos]]) * width
                + pos
                - word_start
            )
            nodes[tree_start + node] = subtree_min
            for _ in levels:
                subtree_min = np.minimum(subtree_min, nodes[tree_start + (node ^ 1)])
                node >>= 1
                nodes[tree_start + node] = subtree_min
