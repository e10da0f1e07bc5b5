"""Test data builders and reference implementations of the operators. All text is synthetic."""

import random
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hangarcast.sources.tables import create_local_dataframe


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return create_local_dataframe(
        spark, [dict(zip(struct_type.names, row)) for row in rows], struct_type
    ).coalesce(2)


def words(
    count: int, seed: Hashable, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(n_words: int, seed: Hashable) -> str:
    return " ".join(words(n_words, seed))


def replace_random_words(text: str, n_edits: int, seed: Hashable) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index, word in zip(
        random.Random(str(seed)).sample(range(len(tokens)), n_edits),
        words(n_edits, (seed, "edit")),
    ):
        tokens[index] = word
    return " ".join(tokens)


def brute_force_components(nodes: Iterable, has_edge: Callable[..., bool]) -> dict:
    """Map each node to its connected component, using union-find over all pairs."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in combinations(parent, 2):
        if find(a) != find(b) and has_edge(a, b):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {node: find(node) for node in parent}


def meets_jaccard_threshold(a: set, b: set, threshold_percent: int) -> bool:
    if not a or 100 * min(len(a), len(b)) < threshold_percent * max(len(a), len(b)):
        return False
    intersection_size = len(a & b)
    return 100 * intersection_size >= threshold_percent * (
        len(a) + len(b) - intersection_size
    )
