"""Mix sources to target weights, interleaved so that any contiguous range approximates those weights.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count. The mix is a sequence
of slots, one per block. Slot i is assigned to the source whose cumulative weight interval contains the i-th van der
Corput point, and a source's n-th slot holds its n-th block. Neither a source's documents nor the list of sources is
ever collected into a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hangarcast.operators.ordered import with_row_number, with_running_totals
from hangarcast.sources.workspace import stage_as_parquet


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    `weights` is either a DataFrame (`source`, `weight`) or a sequence cycled over the sources in code point order,
    nulls last. Sources without a positive weight contribute nothing. The total word budget is `budget` times the corpus
    size, and each source is capped at `max_epochs` times its own size.
    """

    weights: DataFrame | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1 or self.block_words < 1:
            raise ValueError(
                "budget must not be negative, and max_epochs and block_words must be positive"
            )


@dataclass(frozen=True)
class Mix:
    """The DataFrames that describe a planned mix.

    `documents` has `row` (a unique id for each input row), `id`, `source` and `size`.
    `sources` has `source`, `source_size`, `weight` and `target`; each contributes its target, rounded to whole words.
    `pieces` is the schedule: each row places `words` words of document `row` (with its `id` and `size`), starting at
    `first_word`, at word offset `slot_offset` of `slot` for the given `epoch`. Slot numbers are not contiguous.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `id`, `source`, `size`, `source_size`, `target` and words `taken` over all epochs."""
        words_taken = self.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
        joined = _join_sources(self.documents, self.sources).join(
            words_taken, "row", "left"
        )
        return joined.select(
            "id",
            "source",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        )


def word_count(text: str | Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def mix_sources(
    docs: DataFrame,
    recipe: Recipe,
    id_column: str | Column = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> Mix:
    """Plan the mix. The plan is deterministic for the given rows and recipe, regardless of partitioning.

    A null source is treated like any other. Null or blank texts have size 0 and are never sampled. Every row counts as
    a document, including duplicate rows and duplicate or null ids. Input with no rows or words gives an empty schedule.
    """
    doc_sizes = docs.select(
        monotonically_increasing_id(), id_column, source_column, word_count(text_column)
    )
    documents = stage_as_parquet(
        doc_sizes.toDF("row", "id", "source", "size"), "document-sizes"
    )
    source_sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stage_as_parquet(
        _with_blocks(
            _with_targets(_with_weights(source_sizes, recipe), recipe), recipe
        ),
        "source-targets",
    )
    schedule = _split_documents_by_block(documents, sources, recipe).join(
        _assign_slots(sources), ["first_block", "block"]
    )
    return Mix(
        documents,
        sources.select("source", "source_size", "weight", "target"),
        schedule.select(
            "slot",
            "slot_offset",
            "source",
            "row",
            "id",
            "size",
            "epoch",
            "first_word",
            "words",
        ),
    )


def mixed_documents(
    docs: DataFrame,
    recipe: Recipe,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of `docs`, each repeated as many times as the mix samples it.

    Texts are never truncated: the document that crosses a source's target is included if at least half is sampled.
    Rows with the same id, source and text are all emitted as copies of one representative row.
    """
    join_key = struct(
        id_column, source_column, xxhash64(text_column).alias(text_column)
    )
    usage = (
        mix_sources(docs, recipe, join_key, source_column, text_column)
        .usage()
        .filter(col("taken") > 0)
    )
    copy_counts = usage.select(
        "id", F.round(col("taken") / col("size")).cast("int").alias("copies")
    )
    unique_docs = docs.select(
        join_key.alias("id"), struct("*").alias("row")
    ).dropDuplicates(["id"])
    return unique_docs.join(copy_counts, "id").select(
        inline(array_repeat("row", "copies"))
    )


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    sources = sources.withColumnRenamed("source", "listed")
    return df.join(sources, col("source").eqNullSafe(col("listed")), "left").drop(
        "listed"
    )


def _with_weights(source_sizes: DataFrame, recipe: Recipe) -> DataFrame:
    source_sizes = source_sizes.withColumn("all", lit(0))
    if isinstance(recipe.weights, DataFrame):
        weighted = _join_sources(
            source_sizes,
            recipe.weights.groupBy("source").agg(F.max("weight").alias("weight")),
        )
    else:
        weight_cycle = array(*(lit(float(weight)) for weight in recipe.weights))
        ranked = with_row_number(
            source_sizes, ["all"], [asc_nulls_last("source")], "rank"
        )
        weighted = ranked.withColumn(
            "weight",
            weight_cycle[((col("rank") - 1) % len(recipe.weights)).cast("int")],
        )
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    return weighted.select("all", "source", "source_size", weight.alias("weight"))


def _with_targets(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's limit (water-filling).

    Each target is min(limit, level * weight) for one common level. Sources saturate in order of limit / weight.
    Assuming that exactly the first i are saturated gives a lower bound on the level that is exact for the correct i,
    so the level is the maximum over all i.
    """
    limit = when(col("weight") > 0, col("source_size") * recipe.max_epochs).otherwise(0)
    saturation_order = [try_divide("limit", "weight"), "source"]
    sum_columns = ["limit", "weight", "source_size"]
    running_totals = with_running_totals(
        sources.withColumn("limit", limit), ["all"], saturation_order, sum_columns
    )
    remaining_budget = col("source_size_total") * float(recipe.budget) - col(
        "limit_before"
    )
    level = running_totals.agg(
        F.max(try_divide(remaining_budget, col("weight_total") - col("weight_before")))
    ).first()[0]
    target = least(col("limit").cast("double"), col("weight") * (level or 0.0))
    return running_totals.select(*sources.columns, target.alias("target"))


def _with_blocks(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """Add each source's word `quota`, its block count `blocks` and its cumulative block offset `first_block`."""
    sources = sources.withColumn("quota", F.round("target").cast("long"))
    sources = sources.withColumn(
        "blocks", expr(f"(quota + {recipe.block_words - 1}) div {recipe.block_words}")
    )
    running_totals = with_running_totals(
        sources, ["all"], [asc_nulls_last("source")], ["blocks"]
    )
    return running_totals.withColumnRenamed("blocks_before", "first_block").drop(
        "all", "blocks_total"
    )


def van_der_corput(index: Column, bits: int) -> Column:
    """Return the base-2 van der Corput point scaled by 2**bits, i.e. the bit-reversed index."""
    return sum(
        shiftleft(shiftright(index, bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Return each `slot` with its source's `first_block` and `block`, its zero-based rank within that source.

    The first 2**bits points are a permutation of range(2**bits), so each source gets exactly one slot per block.
    Slots whose point falls beyond the last source are unused.
    """
    block_ranges = sources.filter(col("blocks") > 0).select(
        "first_block", expr("first_block + blocks - 1 AS last_block")
    )
    n_sources, max_block = block_ranges.agg(
        count("*"), zeroifnull(F.max("last_block"))
    ).first()
    bits = max(max_block.bit_length(), 1)
    # Turn the range join into an equi-join on bins narrow enough to hold about one source each.
    bin_width = max(max_block // max(n_sources, 4096), 1)
    source_bins = block_ranges.withColumn(
        "cell",
        expr(
            f"explode(sequence(first_block div {bin_width}, last_block div {bin_width}))"
        ),
    )

    points = (
        sources.sparkSession.range(2**bits)
        .toDF("slot")
        .withColumn("point", van_der_corput(col("slot"), bits))
    )
    matches = points.withColumn("cell", expr(f"point div {bin_width}")).join(
        source_bins, "cell"
    )
    matches = matches.filter(
        col("point").between(col("first_block"), col("last_block"))
    ).select("first_block", "slot")
    return with_row_number(matches, ["first_block"], ["slot"], "rank").selectExpr(
        "first_block", "rank - 1 AS block", "slot"
    )


def _split_documents_by_block(
    documents: DataFrame, sources: DataFrame, recipe: Recipe
) -> DataFrame:
    """Shuffle each source's documents and split them at block boundaries, up to the source's quota."""
    df = _join_sources(documents.filter(col("size") > 0), sources).filter(
        col("quota") > 0
    )
    df = df.withColumn(
        "epoch", expr("explode(sequence(0L, (quota - 1) div source_size))")
    )
    df = df.select("first_block", "source", "quota", "row", "id", "size", "epoch")
    df = df.withColumn("draw", xxhash64("id", "epoch", lit(recipe.seed)))
    doc_spans = with_running_totals(
        df, ["first_block"], ["epoch", "draw", "id", "size", "row"], ["size"]
    )

    start = col("size_before")
    end = least(col("size_before") + col("size"), "quota")
    doc_spans = doc_spans.filter(start < col("quota")).withColumn("end", end)
    block_words = recipe.block_words
    chunks = doc_spans.withColumn(
        "block",
        expr(
            f"explode(sequence(size_before div {block_words}, (`end` - 1) div {block_words}))"
        ),
    )
    block_start = col("block") * block_words
    chunk_start = greatest(start, block_start)
    return chunks.withColumns(
        {
            "slot_offset": chunk_start - block_start,
            "first_word": chunk_start - start,
            "words": least("end", block_start + block_words) - chunk_start,
        }
    )
