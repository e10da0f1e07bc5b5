"""Rule-based main text extraction and boilerplate removal for web pages (based on Pomikálek, 2011).

The first pass classifies each block independently by its length, stop word density and link density. The second pass
reclassifies the undecided blocks using the labels of their nearest decided neighbours.
"""

from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from hangarcast.llm.batches import record, sliced_udf, text_or_empty, with_struct_fields
from hangarcast.llm.html_blocks import Block, parse_blocks
from hangarcast.llm.stop_words import STOP_WORDS

GOOD = "good"
NEAR_GOOD = "near good"
SHORT = "short"
BAD = "bad"


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters; densities are fractions of a block's text or words."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.15
    high_stop_density: float = 0.25
    max_link_density: float = 0.33
    max_article_link_density: float = 0.66
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), html_column: str = "html"
) -> DataFrame:
    """Add or replace the columns `text` (the page's good blocks, separated by blank lines) and `n_chars`.

    Each row is processed in full and independently, so duplicate rows get identical results. Pages that are null,
    empty or have no main text produce an empty string.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        texts = [main_text(page, rules) for page in html_batch.to_pylist()]
        return record(
            text=pa.array(texts, pa.string()),
            n_chars=pa.array(map(len, texts), pa.int64()),
        )

    return with_struct_fields(
        pages,
        sliced_udf(extract_batch, "text string, n_chars long")(
            text_or_empty(html_column)
        ),
    )


def main_text(page: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single HTML page.

    Blocks marked up as boilerplate (menus, adverts, comments, etc.) are dropped regardless of content and don't count
    as neighbours. If an article is detected, blocks outside it are dropped and its boundaries count as good neighbours.
    """
    blocks = [block for block in parse_blocks(page) if not block.in_furniture]
    article = _find_article_by_markup(blocks) or _find_article_by_title(blocks, rules)
    if article:
        blocks, labels = article, [
            classify_block(block, rules, in_article=True) for block in article
        ]
    else:
        labels = _promote_fallback_blocks(
            blocks, [classify_block(block, rules) for block in blocks], rules
        )
    labels = reclassify_by_neighbours(
        labels,
        [block.heading is not None for block in blocks],
        GOOD if article else BAD,
    )
    return "\n\n".join(
        block.text for block, label in zip(blocks, labels) if label == GOOD
    )


def classify_block(block: Block, rules: BlockRules, in_article: bool = False) -> str:
    """Return a block's first-pass label. In an article, blocks with few stop words (code, tables) stay undecided."""
    if block.link_density > (
        rules.max_article_link_density if in_article else rules.max_link_density
    ):
        return SHORT if in_article and block.heading == "h1" else BAD
    if "©" in block.text and not in_article and len(block.text) < rules.long_length:
        return BAD
    if len(block.text) < rules.short_length:
        return SHORT
    words = block.text.lower().split()
    stop_density = sum(
        word.strip(".,;:!?") in rules.stop_words for word in words
    ) / len(words)
    if stop_density >= rules.high_stop_density and (
        in_article or len(block.text) >= rules.long_length
    ):
        return GOOD
    return (
        NEAR_GOOD
        if in_article or stop_density >= rules.low_stop_density or block.heading
        else _classify_non_prose(block)
    )


def _classify_non_prose(block: Block) -> str:
    """Classify a block with few stop words: sentences may be in another language; anything else is a keyword list."""
    return SHORT if block.text.endswith((".", "!", "?", "。")) else BAD


def reclassify_by_neighbours(
    labels: list[str], heading_flags: list[bool], boundary_label: str = BAD
) -> list[str]:
    """Run the second pass, using `boundary_label` for the missing neighbour of the first and last blocks.

    Near-good blocks are resolved first and need one good neighbour to become good. Short blocks then need two, or one
    inside an article. Short headings take the label of the next decided block.
    """
    labels = [
        (GOOD if GOOD in neighbours else BAD) if label == NEAR_GOOD else label
        for label, neighbours in zip(
            labels, _nearest_decided_labels(labels, boundary_label)
        )
    ]

    def resolve_short_label(prev_label: str, next_label: str, is_heading: bool) -> str:
        return next_label if is_heading or prev_label == next_label else boundary_label

    return [
        resolve_short_label(*neighbours, is_heading) if label == SHORT else label
        for label, is_heading, neighbours in zip(
            labels, heading_flags, _nearest_decided_labels(labels, boundary_label)
        )
    ]


def _nearest_decided_labels(
    labels: list[str], boundary_label: str
) -> list[tuple[str, str]]:
    def previous_decided(sequence) -> list[str]:
        return list(
            accumulate(
                sequence,
                lambda acc, label: label if label in (GOOD, BAD) else acc,
                initial=boundary_label,
            )
        )[:-1]

    return list(
        zip(previous_decided(labels), reversed(previous_decided(reversed(labels))))
    )


def _prose_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_density)


def _find_article_by_markup(blocks: list[Block]) -> list[Block]:
    """Return the blocks marked up as an article. To skip teasers, require half the prose or a title with some text."""
    article_blocks = [block for block in blocks if block.in_article]
    prose_ratio = sum(map(_prose_length, article_blocks)) / (
        sum(map(_prose_length, blocks)) or 1
    )
    has_title = any(block.heading == "h1" for block in article_blocks)
    if prose_ratio < (0.1 if has_title and len(article_blocks) > 1 else 0.5):
        return []
    preceding_title = [
        block
        for block in blocks
        if block.heading == "h1" and block.number == article_blocks[0].number - 1
    ]
    return article_blocks if has_title else preceding_title + article_blocks


def _find_article_by_title(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Return the blocks from the title to the end of the generic container that holds the article's paragraphs.

    The container must hold at least a third of the prose after the title, and no matching sibling may continue it.
    """
    title_index = next(
        (i for i, block in enumerate(blocks) if block.heading == "h1"), len(blocks)
    )
    prose = [
        block
        for block in blocks[title_index + 1 :]
        if classify_block(block, rules) in (GOOD, NEAR_GOOD)
    ]
    container = prose[0].container if prose else None
    if container is None or container.first_block > blocks[title_index].number + 1:
        return []
    trailing_prose = [block for block in prose if block.number >= container.end_block]
    signature = container.tag, container.attributes, container.container
    is_continued = any(
        c and (c.tag, c.attributes, c.container) == signature
        for c in (block.container for block in trailing_prose)
    )
    if is_continued or 3 * sum(map(_prose_length, trailing_prose)) > 2 * sum(
        map(_prose_length, prose)
    ):
        return []
    article_blocks = [
        block for block in blocks[title_index:] if block.number < container.end_block
    ]
    # A container that also holds menus is a page wrapper, not an article.
    is_page_wrapper = (
        sum(
            block.link_density > rules.max_article_link_density
            for block in article_blocks
        )
        > 2
    )
    return (
        []
        if is_page_wrapper or container.first_block < blocks[title_index].number - 2
        else article_blocks
    )


def _promote_fallback_blocks(
    blocks: list[Block], labels: list[str], rules: BlockRules
) -> list[str]:
    """If the page has no good blocks, promote the undecided blocks with at least `short_length` characters."""
    if GOOD in labels:
        return labels
    return [
        GOOD if label != BAD and len(block.text) >= rules.short_length else label
        for block, label in zip(blocks, labels)
    ]
