"""Corpus-wide removal of exact and near-duplicate lines, using only built-in Spark functions."""

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_repeat,
    array_size,
    bit_count,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    encode,
    explode,
    explode_outer,
    first,
    flatten,
    greatest,
    least,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    map_from_entries,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from hangarcast.llm.batches import with_struct_fields
from hangarcast.llm.linking import (
    PairVerifier,
    PairPrefilter,
    cluster_candidates,
    find_candidates,
    jaccard_at_least,
)
from hangarcast.operators.joins import lookup_join, prefilter_by_bitmap
from hangarcast.session import preferring
from hangarcast.sources.workspace import Scratch, stage_as_parquet

SHINGLES_PER_ROW = 20

# Number of parts in a line's bitmap, and of 64-bit words per part. Both must be powers of two.
BITMAP_PARTS, WORDS_PER_PART = 8, 4

_OPTIONS = {
    # Use a shuffled hash join when the smaller side fits in a task, to avoid sorting the lines and bands.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Every shingle looks up its (line, bin) key, and a task has more keys than the fast hash map holds by default.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    # Update all minima for a shingle in one generated method instead of one call per aggregate.
    "spark.sql.codegen.aggregate.splitAggregateFunc.enabled": "false",
    # The intermediate tables hold mostly hashes, which don't benefit from dictionary encoding.
    "parquet.enable.dictionary": "false",
}
_UNCOMPRESSED = {"spark.sql.parquet.compression.codec": "none"}


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash parameters for near-duplicate lines.

    A line's shingles are its substrings of `shingle_chars` characters, or the whole line if it is shorter; characters
    outside the Basic Multilingual Plane count as two. Lines match if their Jaccard similarity is at least `threshold`.

    Shingles are hashed into `bins`, and each bin takes its minimum under each of the `permutations`. That gives
    `bins * permutations` minima for the cost of `permutations`. Each permutation yields two LSH bands, each from half
    of the bins. With the defaults, recall is 99.8% at similarity 0.8 (99% for lines of a few words) and nearly 100%
    at 0.85 and above. More bins reduce false positives in a very large corpus, but require more permutations.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bins: int = 8
    permutations: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_chars < 1:
            raise ValueError(
                "threshold must lie in (0, 1] and shingle_chars must be positive"
            )
        if self.bins.bit_count() != 1 or not 0 < self.permutations < self.bins:
            raise ValueError(
                "bins must be a power of two, and permutations a smaller positive number"
            )


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate lines, keeping the first of each cluster by document id and then line number.

    Every row is returned, with its remaining lines as text and with `n_lines` and `n_removed`, which replace columns of
    those names. Lines are split on line feeds and compared without normalization. Blank lines are always kept, and a
    null text stays null and has no lines. Null ids sort last. Rows with the same id and text count as one document and
    get the same result; different texts with the same id are ordered by their hash.
    """
    doc_key = struct(
        col(id_column).isNull().alias("unnamed"),
        col(id_column).alias("name"),
        xxhash64(text_column).alias("text"),
    )
    lines = docs.select(
        doc_key.alias("document"), split(text_column, "\n").alias("lines")
    )
    lines = lines.select("document", posexplode("lines").alias("number", "line"))

    with Scratch(docs.sparkSession, "line-dedup") as scratch, preferring(
        docs.sparkSession, _OPTIONS
    ):
        removals = stage_as_parquet(
            _find_lines_to_remove(lines.filter(~_is_blank()), similarity, scratch),
            "removed-lines",
        )

    joined = docs.select(doc_key.alias("document"), struct("*").alias("row")).join(
        removals, "document", "left"
    )
    removed_indices = coalesce("removed", array().cast("array<int>"))
    joined = joined.select(
        "row",
        removed_indices.alias("removed"),
        split(col("row")[text_column], "\n").alias("lines"),
    )
    kept_indices = array_except(sequence(lit(0), array_size("lines") - 1), "removed")
    kept_lines = when(size("removed") == 0, col("lines")).otherwise(
        transform(kept_indices, lambda i: col("lines")[i])
    )
    result = struct(
        array_join(kept_lines, "\n").alias(text_column),
        zeroifnull(array_size("lines")).cast("long").alias("n_lines"),
        size("removed").cast("long").alias("n_removed"),
    )
    # The explode blocks predicate pushdown: a later filter on the text would otherwise re-split it for every line.
    return with_struct_fields(joined, explode(array(result)), packed_row="row")


def _is_blank() -> Column:
    return ltrim("line", lit(" \t\r\x0b\x0c")) == ""


def _find_lines_to_remove(
    lines: DataFrame, similarity: LineSimilarity, scratch: Scratch
) -> DataFrame:
    """Return each `document` that has lines to remove, with the set of their line numbers in `removed`."""
    position = struct("document", "number").alias("place")
    lines = lines.select(
        position, xxhash64("line").alias("id"), col("line").alias("content")
    )
    distinct_lines = lines.groupBy("id").agg(
        first("content").alias("content"), (count("*") > 1).alias("repeated")
    )
    with preferring(
        lines.sparkSession, _small_partition_options(lines.sparkSession) | _UNCOMPRESSED
    ):
        signatures = scratch.stage(compute_line_bands(distinct_lines, similarity))
    candidates = scratch.stage(find_candidates(signatures, scratch))

    # A line that occurs once and shares no band is always kept, so it can skip the remaining steps.
    possible_duplicates = candidates.select("id").union(
        signatures.filter("repeated").select("id")
    )
    # A second hash guards against id collisions without shuffling the line text.
    lines = scratch.stage(
        prefilter_by_bitmap(lines, possible_duplicates, ["id"]).withColumn(
            "check", F.hash("content")
        )
    )
    contents = prefilter_by_bitmap(lines.select("id", "content"), candidates, ["id"])
    verifier = PairVerifier(
        attach=lambda items: contents.join(items, "id").distinct(),
        unpack=lambda df: _as_shingle_sets(df, similarity),
        similar=lambda a, b: jaccard_at_least(a, b, similarity.threshold),
        screen=build_bitmap_prefilter(similarity),
    )
    return _find_duplicate_line_numbers(
        lines, cluster_candidates(candidates, verifier, scratch)
    )


def _small_partition_options(spark: SparkSession) -> dict[str, str]:
    """Return Spark options that limit the groups per task in a stage where each shuffled byte explodes into a row."""
    num_partitions = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }


def _hashed_shingles(
    lines: DataFrame, similarity: LineSimilarity, chunk_size: int
) -> tuple[DataFrame, list[Column]]:
    """Return one row per chunk of `chunk_size` shingles of `content`, and expressions for their 64-bit hashes.

    Exploding into rows stays within whole-stage codegen, whereas `transform` would interpret its lambda per character.
    """
    # Use two bytes per character, since taking a substring of UTF-8 would scan the line from its start.
    lines = lines.withColumn("content", encode(make_valid_utf8("content"), "UTF-16LE"))
    shingle_bytes = 2 * similarity.shingle_chars
    lines = lines.withColumn(
        "last", greatest(length("content") - shingle_bytes + 1, lit(1))
    )
    chunks = lines.withColumn(
        "start", explode(sequence(lit(1), "last", lit(2 * chunk_size)))
    )
    starts = [
        col("start"),
        *(least(col("start") + 2 * step, "last") for step in range(1, chunk_size)),
    ]
    return chunks, [
        xxhash64(substring("content", start, shingle_bytes)) for start in starts
    ]


def _as_shingle_sets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Replace the line in `content` with its set of shingle hashes."""
    chunks, hashes = _hashed_shingles(lines, similarity, SHINGLES_PER_ROW)
    group_columns = lines.drop("content", "outline").columns
    # The sketch in `outline` is larger than a chunk's hashes, so keep it only on each line's first chunk.
    sketch_columns = [name for name in lines.columns if name == "outline"]
    sketch_exprs = (
        when(col("start") == 1, col(name)).alias(name) for name in sketch_columns
    )
    chunks = chunks.select(
        *group_columns, *sketch_exprs, array(*hashes).alias("hashes")
    )
    content = array_distinct(flatten(collect_list("hashes"))).alias("content")
    return chunks.groupBy(*group_columns).agg(
        content, *(first(name, ignorenulls=True).alias(name) for name in sketch_columns)
    )


def build_bitmap_prefilter(similarity: LineSimilarity) -> PairPrefilter:
    """Build a prefilter that prunes line pairs using XOR bitmaps, where each distinct shingle's hash toggles one bit.

    Shared shingles cancel out, so each differing bit implies a shingle that only one line has. The Hamming distance is
    therefore a lower bound on the size of the symmetric difference, and there are no false negatives.
    With OR instead of XOR, shared shingles would mask differences and let many pairs in a near-duplicate cluster pass.
    """

    def build_sketches(lines: DataFrame) -> DataFrame:
        shingle_sets = _as_shingle_sets(
            lines.select("id", "content").repartition("id"), similarity
        )
        part = shiftright("hash", 6).bitwiseAND(BITMAP_PARTS - 1)
        word = shiftright("hash", 32).bitwiseAND(WORDS_PER_PART - 1)
        bit = col("hash").bitwiseAND(63).cast("int")
        words = (
            bit_xor(call_function("shiftleft", (word == n).cast("long"), bit))
            for n in range(WORDS_PER_PART)
        )
        parts = shingle_sets.select(
            "id", explode_outer("content").alias("hash")
        ).groupBy("id", part.alias("part"))
        parts = parts.agg(count("*").alias("shingles"), array(*words).alias("words"))
        words_by_part = map_from_entries(collect_list(struct("part", "words")))
        per_line = parts.groupBy("id").agg(
            F.sum("shingles").alias("shingles"), words_by_part.alias("parts")
        )
        empty_part = array_repeat(lit(0).cast("long"), WORDS_PER_PART)
        bitmap = concat(
            *(coalesce(col("parts")[i], empty_part) for i in range(BITMAP_PARTS))
        )
        return per_line.select(
            "id", struct("shingles", bitmap.alias("bitmap")).alias("outline")
        )

    def hamming_distance(a: Column, b: Column) -> Column:
        bit_counts = zip_with(
            a["bitmap"], b["bitmap"], lambda x, y: bit_count(x.bitwiseXOR(y))
        )
        return aggregate(bit_counts, lit(0), lambda acc, x: acc + x)

    def may_match(a: Column, b: Column) -> Column:
        # `jaccard_at_least` approximates the threshold as a fraction, which may be off by up to 1e-6.
        min_similarity = max(similarity.threshold - 1e-6, 0)
        max_distance = (a["shingles"] + b["shingles"]) * (
            (1 - min_similarity) / (1 + min_similarity)
        )
        return (F.abs(a["shingles"] - b["shingles"]) <= max_distance) & (
            hamming_distance(a, b) <= max_distance
        )

    return PairPrefilter(build_sketches, may_match, hamming_distance)


def compute_line_bands(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Replace `content` with its LSH `bands`. No shingles are shuffled if the lines are partitioned by `id`."""
    group_columns = lines.drop("content").columns
    shingles, (shingle_hash,) = _hashed_shingles(lines, similarity, 1)
    hashed = shingles.select(*group_columns, shingle_hash.alias("hash"))

    rng = random.Random(similarity.seed)
    rotation = 56 // similarity.permutations
    min_hashes, bands = [], []
    for i in range(similarity.permutations):
        # Rotate different bits into the high positions for each permutation so that the orderings are independent.
        rotated = shiftleft("hash", rotation * i).bitwiseOR(
            shiftrightunsigned("hash", 64 - rotation * i)
        )
        min_hashes.append(
            F.min(rotated.bitwiseXOR(rng.getrandbits(63))).alias(f"least_{i}")
        )
        parity = bit_count(col("bin").bitwiseAND(i + 1)).bitwiseAND(1)
        bands += [
            bit_xor(when(parity == half, xxhash64(f"least_{i}")).otherwise(0))
            for half in (0, 1)
        ]

    bins = hashed.groupBy(
        *group_columns, col("hash").bitwiseAND(similarity.bins - 1).alias("bin")
    ).agg(*min_hashes)
    # A half with no shingles yields 0, which is dropped. Dropping nulls instead would disable codegen for this step.
    return bins.groupBy(*group_columns).agg(
        array_remove(array(*bands), 0).alias("bands")
    )


def _find_duplicate_line_numbers(lines: DataFrame, components: DataFrame) -> DataFrame:
    """Return each `document` with, in `removed`, the numbers of its lines that equal or cluster with an earlier one."""
    grouped = lines.join(components, "id", "left").select(
        "place",
        coalesce("component", "id").alias("group"),
        when(col("component").isNull(), col("check")).otherwise(0).alias("check"),
    )
    first_occurrences = grouped.groupBy("group", "check").agg(
        F.min("place").alias("first"), count("*").alias("members")
    )
    duplicates = lookup_join(
        grouped, first_occurrences.filter(col("members") > 1), ["group", "check"]
    )
    duplicates = duplicates.filter(col("place") != col("first"))
    return duplicates.groupBy("place.document").agg(
        collect_set("place.number").alias("removed")
    )
