"""Cluster similar items from MinHash LSH bands without enumerating all pairs in a bucket.

Two items are candidates if they share a band, and are linked if they pass verification. The resulting groups are
identical to those from verifying every candidate pair, but most comparisons are skipped:

1. Each item is compared with one leader, the highest-degree item in its buckets. This links a cluster of
   near-duplicates of any size with one comparison per member.
2. Buckets that still span several groups are resolved exactly. Items are hashed into blocks of bounded size, and a
   task takes a tile (a pair of blocks) and compares its candidate pairs that are in different groups.

An item in a large cluster appears in many tiles. With a `PairPrefilter`, tiles initially hold only sketches, and an
item is unpacked once for all its tiles, only if one of its pairs passes. Before that, an item that didn't match its
leader is compared with a representative (`deputy`), the nearest item in one block of the cluster, so that a single
link avoids comparing it with all the other members.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hangarcast.llm.union_find import connected_components
from hangarcast.operators.joins import lookup_join, prefilter_by_bitmap
from hangarcast.sources.workspace import Scratch

ITEMS_PER_BLOCK = 256


@dataclass(frozen=True)
class PairPrefilter:
    """A cheap filter on candidate pairs that has no false negatives.

    `outline` reduces rows with `id` and `content` to one row per `id` with a sketch in `outline`. `allows` tests two
    sketches. `distance` ranks the pairs that pass, most likely match first, and affects only performance.
    """

    outline: Callable[[DataFrame], DataFrame]
    allows: Callable[[Column, Column], Column]
    distance: Callable[[Column, Column], Column] = lambda a, b: lit(0)


@dataclass(frozen=True)
class PairVerifier:
    """Callbacks for verifying a candidate pair.

    `attach` adds the `content` column to rows with an `id`. `unpack` expands the content into the values that `similar`
    compares, which may be much larger.
    """

    attach: Callable[[DataFrame], DataFrame]
    similar: Callable[[Column, Column], Column]
    unpack: Callable[[DataFrame], DataFrame] = lambda df: df
    screen: PairPrefilter | None = None


def jaccard_at_least(a: Column, b: Column, threshold: float) -> Column:
    """Test whether two duplicate-free arrays have Jaccard similarity of at least `threshold`, in integer arithmetic."""
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    size_a = size(a).cast("long")
    size_b = size(b).cast("long")
    passes_size_filter = (
        least(size_a, size_b) * denominator >= greatest(size_a, size_b) * numerator
    )
    # Similar sets have a small difference, which is far cheaper to build than their intersection.
    intersection_size = size_a - size(array_except(a, b))
    return passes_size_filter & (
        intersection_size * (denominator + numerator) >= (size_a + size_b) * numerator
    )


def find_similar_groups(
    signatures: DataFrame,
    verifier: PairVerifier,
    scratch: Scratch,
    block_items: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return `id` and `component` (the smallest id in its group) for each linked item in `signatures` (`id`, `bands`).

    The result is valid for the lifetime of `scratch` and does not depend on `block_items`.
    """
    return cluster_candidates(
        find_candidates(signatures, scratch), verifier, scratch, block_items
    )


def cluster_candidates(
    candidates: DataFrame,
    verifier: PairVerifier,
    scratch: Scratch,
    block_items: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Cluster the output of `find_candidates`. See `find_similar_groups` for the result."""
    items = scratch.stage(verifier.attach(candidates))
    leader_links = scratch.stage(_link_to_leaders(items, verifier, block_items))
    assignments = scratch.stage(
        _assign_groups_and_blocks(items, leader_links, block_items, scratch)
    )
    tiles = scratch.stage(_find_unresolved_tiles(assignments, scratch))
    if verifier.screen:
        links = _find_links_with_prefilter(
            tiles, items, assignments, verifier, block_items, scratch
        )
    else:
        contents = items.join(assignments.select("id", "group"), "id")
        left, right = (
            verifier.unpack(side.join(contents, "id").repartition("tile"))
            for side in _explode_tile_sides(tiles)
        )
        links = _find_links_in_tiles(left, right, verifier, _is_unresolved_pair())
    return connected_components(leader_links.union(links), scratch)


def find_candidates(signatures: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each item that shares a bucket: its `id`, its shared `buckets`, and the `leader` to compare it with."""
    entries = signatures.select("id", explode("bands").alias("bucket"))
    shared_buckets = scratch.stage(
        entries.groupBy("bucket").count().filter(col("count") > 1)
    )
    members = scratch.stage(
        prefilter_by_bitmap(entries, shared_buckets, ["bucket"]).join(
            shared_buckets, "bucket"
        )
    )
    with_degree = members.withColumn(
        "degree", F.sum("count").over(Window.partitionBy("id"))
    )
    bucket_leaders = with_degree.groupBy("bucket").agg(
        F.max(struct("degree", "id")).alias("head")
    )
    by_item = lookup_join(members, bucket_leaders, ["bucket"]).groupBy("id")
    return by_item.agg(
        collect_list("bucket").alias("buckets"), F.max("head")["id"].alias("leader")
    )


def _assign_blocks(df: DataFrame, key_column: str, block_items: int) -> DataFrame:
    """Add `pool_size`, the row count per key, and `block`, a salted key covering up to roughly `block_items` rows."""
    with_sizes = lookup_join(
        df, df.groupBy(key_column).agg(count("*").alias("pool_size")), [key_column]
    )
    num_blocks = ceil(col("pool_size") / block_items)
    return with_sizes.withColumn(
        "block", xxhash64(key_column, pmod(xxhash64("id"), num_blocks))
    )


def _join_within_tiles(
    left: DataFrame, right: DataFrame, condition: Column
) -> DataFrame:
    """Join `left` and `right` on `tile` and keep the pairs that satisfy `condition`."""
    return (
        left.alias("left")
        .join(right.alias("right").hint("merge"), "tile")
        .filter(condition)
    )


def _pair_columns(column: str) -> tuple[Column, Column]:
    return col(f"left.{column}"), col(f"right.{column}")


def _link_to_leaders(
    items: DataFrame, verifier: PairVerifier, block_items: int
) -> DataFrame:
    """Return verified links from items `a` to their leaders `b`. A leader is replicated once per block of followers."""
    followers = _assign_blocks(
        items.filter(col("id") != col("leader")), "leader", block_items
    )
    followers = followers.withColumnRenamed("block", "tile")
    leaders = (
        followers.select("tile", col("leader").alias("id")).distinct().join(items, "id")
    )
    sides = (
        side.select("tile", "id", "content").repartition("tile")
        for side in (followers, leaders)
    )
    matches = _join_within_tiles(
        *map(verifier.unpack, sides), verifier.similar(*_pair_columns("content"))
    )
    return matches.select(*_pair_columns("id")).toDF("a", "b").distinct()


def _assign_groups_and_blocks(
    items: DataFrame, leader_links: DataFrame, block_items: int, scratch: Scratch
) -> DataFrame:
    """Assign each item a provisional `group` from the leader links, along with its `group_size` and a `block`.

    Large groups get dedicated blocks; all other items are blocked by leader.
    """
    grouped = (
        items.select("id", "leader", "buckets")
        .distinct()
        .join(leader_links.toDF("id", "parent"), "id", "left")
    )
    grouped = grouped.join(leader_links.toDF("parent", "grandparent"), "parent", "left")
    grouped = grouped.select(
        "id",
        "leader",
        "buckets",
        coalesce("grandparent", "parent", "id").alias("group"),
    )
    with_sizes = lookup_join(
        grouped, grouped.groupBy("group").agg(count("*").alias("group_size")), ["group"]
    )
    is_large = col("group_size") >= block_items
    blocking_key = xxhash64(
        is_large, when(is_large, col("group")).otherwise(col("leader"))
    )
    return _assign_blocks(
        scratch.stage(with_sizes.withColumn("pool", blocking_key)), "pool", block_items
    )


def _find_unresolved_tiles(assignments: DataFrame, scratch: Scratch) -> DataFrame:
    """Return a `tile`, with its `left` and `right` ids, for each pair of blocks that share a multi-group bucket."""
    cells = scratch.stage(
        assignments.withColumn("bucket", explode("buckets"))
        .groupBy("bucket", "block")
        .agg(
            collect_list("id").alias("ids"),
            when(F.min("group") == F.max("group"), F.min("group")).alias("sole_group"),
            F.max("group_size").alias("group_size"),
            when(F.min("leader") == F.max("leader"), F.min("leader")).alias(
                "sole_leader"
            ),
        )
    )
    # Every cross-group pair has an item outside the bucket's largest group, so skip pairs of cells within that group.
    largest_groups = cells.groupBy("bucket").agg(
        F.max(struct("group_size", "sole_group"))["sole_group"].alias("largest")
    )
    outside_largest = lookup_join(cells, largest_groups, ["bucket"]).filter(
        _may_differ("sole_group", "largest")
    )
    cell = struct("block", "ids", "sole_group")
    already_compared = (
        size("ids") - zeroifnull(array_contains("ids", col("sole_leader")).cast("int"))
    ) <= 1
    pairs = outside_largest.select(
        "bucket", cell.alias("one"), already_compared.alias("is_compared")
    )
    pairs = pairs.join(cells.select("bucket", cell.alias("other")), "bucket").filter(
        _may_differ("one.sole_group", "other.sole_group")
        & ~(col("is_compared") & (col("one.block") == col("other.block")))
    )
    pairs = pairs.select(
        least("one", "other").alias("left"), greatest("one", "other").alias("right")
    )
    tile = xxhash64("left.block", "right.block")
    is_one_block = col("left.block") == col("right.block")
    return pairs.groupBy(tile.alias("tile"), is_one_block.alias("is_one_block")).agg(
        *(
            array_distinct(flatten(collect_list(f"{side}.ids"))).alias(side)
            for side in ("left", "right")
        )
    )


def _may_differ(a: str, b: str) -> Column:
    return coalesce(col(a) != col(b), lit(True))


def _explode_tile_sides(tiles: DataFrame) -> list[DataFrame]:
    return [
        tiles.select("tile", "is_one_block", explode(side).alias("id"))
        for side in ("left", "right")
    ]


def _is_unchecked_pair() -> Column:
    """Test whether `left` and `right` share a bucket and neither is the other's leader."""
    return (
        (col("left.leader") != col("right.id"))
        & (col("right.leader") != col("left.id"))
        & arrays_overlap(*_pair_columns("buckets"))
    )


def _is_unresolved_pair() -> Column:
    is_ordered = ~col("left.is_one_block") | (col("left.id") < col("right.id"))
    return is_ordered & (col("left.group") != col("right.group")) & _is_unchecked_pair()


def _find_links_in_tiles(
    left: DataFrame, right: DataFrame, verifier: PairVerifier, is_unresolved: Column
) -> DataFrame:
    """Return verified links between groups, given the unpacked sides of the tiles."""
    matches = _join_within_tiles(
        left, right, is_unresolved & verifier.similar(*_pair_columns("content"))
    )
    return matches.select(*_pair_columns("group")).toDF("a", "b").distinct()


def _find_links_with_prefilter(
    tiles: DataFrame,
    items: DataFrame,
    assignments: DataFrame,
    verifier: PairVerifier,
    block_items: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the links that resolve `tiles`. The cost of unpacking an item is independent of its number of tiles."""
    item_ids = tiles.select(explode(concat("left", "right")).alias("id")).distinct()
    contents = scratch.stage(items.select("id", "content").join(item_ids, "id"))
    sketches = scratch.stage(assignments.join(verifier.screen.outline(contents), "id"))
    representative_links = _link_to_representatives(
        sketches, contents, verifier, block_items, scratch
    )
    sketches = sketches.join(
        representative_links.toDF("group", "larger"), "group", "left"
    )
    sketches = sketches.select(
        "id", "leader", "buckets", coalesce("larger", "group").alias("group"), "outline"
    )

    is_unresolved = _is_unresolved_pair() & verifier.screen.allows(
        *_pair_columns("outline")
    )
    left, right = _filter_paired_rows(tiles, sketches, is_unresolved, scratch)
    to_unpack = sketches.join(left.union(right).select("id").distinct(), "id").join(
        contents, "id"
    )
    unpacked = scratch.stage(verifier.unpack(to_unpack.repartition("id")))
    # Tile size is bounded. Repartition explicitly so that Spark's skew join handling doesn't split both sides.
    left, right = (
        side.join(unpacked, "id").repartition("tile") for side in (left, right)
    )
    return representative_links.union(
        _find_links_in_tiles(left, right, verifier, is_unresolved)
    )


def _link_to_representatives(
    sketches: DataFrame,
    contents: DataFrame,
    verifier: PairVerifier,
    block_items: int,
    scratch: Scratch,
) -> DataFrame:
    """Return links from small groups `a` to larger groups `b`, verifying at most one pair per small group."""
    representatives = scratch.stage(
        _select_representatives(sketches, verifier.screen, block_items)
    )
    if representatives.isEmpty():
        return representatives.select("a", "b")
    items = contents.join(
        representatives.select("id", col("deputy").alias("leader")), "id", "left"
    )
    verified_ids = _link_to_leaders(items, verifier, block_items).select(
        col("a").alias("id")
    )
    return scratch.stage(representatives.join(verified_ids, "id").select("a", "b"))


def _select_representatives(
    sketches: DataFrame, prefilter: PairPrefilter, block_items: int
) -> DataFrame:
    """For each small group `a`, select the best pair of a member `id` and a `deputy` in a larger group `b`.

    When a leader's followers span several blocks, they all probe the same block, taken from their largest group.
    """
    blocks = sketches.groupBy("leader", "block").agg(F.max("group_size").alias("size"))
    target_blocks = blocks.groupBy("leader").agg(
        F.max(struct("size", "block")).alias("panel"), count("*").alias("blocks")
    )
    block_pairs = blocks.filter(col("size") < block_items).join(
        target_blocks.filter(col("blocks") > 1), "leader"
    )
    left, right = (
        block_pairs.select(col("block").alias("tile"), block).join(sketches, "block")
        for block in ("block", "panel.block")
    )
    is_right_larger = struct("left.group_size", "left.group") < struct(
        "right.group_size", "right.group"
    )
    pairs = _join_within_tiles(
        left,
        right,
        is_right_larger
        & _is_unchecked_pair()
        & prefilter.allows(*_pair_columns("outline")),
    )
    pair = struct(
        "left.id", col("right.id").alias("deputy"), col("right.group").alias("b")
    )
    sort_key = struct(
        -col("right.group_size"), prefilter.distance(*_pair_columns("outline")), pair
    )
    return (
        pairs.groupBy(col("left.group").alias("a"))
        .agg(min_by(pair, sort_key).alias("pair"))
        .select("a", "pair.*")
    )


def _filter_paired_rows(
    tiles: DataFrame, sketches: DataFrame, is_unresolved: Column, scratch: Scratch
) -> list[DataFrame]:
    """Filter each side to the rows that have an unresolved pair in their `tile`. Only those need unpacking."""
    left, right = (side.join(sketches, "id") for side in _explode_tile_sides(tiles))
    join_condition = (col("left.tile") == col("right.tile")) & is_unresolved
    output_columns = ["tile", "is_one_block", "id"]
    left = scratch.stage(
        left.alias("left").join(
            right.alias("right").hint("merge"), join_condition, "left_semi"
        )
    )
    right = right.alias("right").join(
        left.alias("left").hint("merge"), join_condition, "left_semi"
    )
    return [left.select(output_columns), scratch.stage(right.select(output_columns))]
