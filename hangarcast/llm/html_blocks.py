"""Single-pass parser that splits an HTML page into text blocks and tolerates malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Block-level elements, which delimit text blocks.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article center div main section td".split())
# Void elements (no content), raw text elements (content is not markup) and hidden elements (not rendered as text).
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
}
IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Tags and class, id or role keywords that identify boilerplate and article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus "
    "foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice overlay pager "
    "pagination paywall popup promo recommended related replies reply respond search share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_TAGS = frozenset(("article", "main"))
ARTICLE_WORDS = frozenset("article entry main post story".split())

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?P<raw>{'|'.join(RAW_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z))"
    rf"|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>?"
    rf"|<[!?/][^>]*>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"(?:^|[-_])(?:has|no|with|without|tag|category)[-_]")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Block:
    """A text block with its link density (fraction of text inside links) and features of the enclosing markup."""

    number: int
    text: str
    link_density: float
    heading: str | None
    in_article: bool = False
    in_furniture: bool = False
    container: "Element | None" = None


@dataclass(eq=False)
class Element:
    """An HTML element spanning the blocks from `first_block` (inclusive) to `end_block` (exclusive)."""

    tag: str
    attributes: str
    role: str | None
    first_block: int
    container: "Element | None"
    end_block: int = 0


def parse_blocks(page: str) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP.finditer(page):
        parser.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            parser.end(markup["tag"].lower())
        elif markup["tag"]:
            parser.start(markup["tag"].lower(), markup["attributes"])
    parser.add_text(page[position:])
    return parser.finish()


def _classify_element(tag: str, attributes: str, in_article: bool) -> str | None:
    """Classify an element by its own markup as "unshown" (hidden), "furniture" (boilerplate), "article" or None."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if tag in ("html", "body"):
        return None
    if (
        tag in HIDDEN_TAGS
        or "hidden" in attrs
        or _HIDING_STYLE.search(attrs.get("style", ""))
    ):
        return "unshown"
    if tag not in BLOCK_TAGS or tag in HEADING_TAGS:
        return None
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    words = {
        word.lower()
        for name in names
        if not _STATE_CLASS.search(name)
        for word in _NAME_WORD.findall(name)
    }
    boilerplate_markers = (words & BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_TAGS)
    is_article = tag in ARTICLE_TAGS or not words.isdisjoint(ARTICLE_WORDS)
    if in_article or is_article:
        boilerplate_markers.discard(
            "header"
        )  # An article's own header contains its title.
    return "furniture" if boilerplate_markers else "article" if is_article else None


class _BlockParser:
    """Accumulates text into blocks while tracking the stack of open elements."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.regions: list[Element] = []
        self.open: list[Element] = []
        self.tags, self.roles = Counter(), Counter()
        self.parts: list[str] = []
        self.link_chars = 0
        self.in_link = False
        self.after_break = False

    def add_text(self, text: str) -> None:
        if not text or self.roles["unshown"]:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        self.parts.append(text)
        self.after_break &= text.isspace()
        if self.in_link:
            self.link_chars += len(" ".join(text.split()))

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._line_break()
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag in BLOCK_TAGS:
            self._end_block()
            while self.open and tag in IMPLICITLY_CLOSED_BY.get(self.open[-1].tag, ()):
                self._close_innermost()
        if tag in VOID_TAGS or tag not in BLOCK_TAGS and attributes.endswith("/"):
            return
        role = _classify_element(tag, attributes, self.roles["article"] > 0)
        # Inline elements are tracked only to detect hidden text.
        if tag in BLOCK_TAGS or role or self.tags[tag]:
            self.open.append(
                Element(
                    tag, attributes.strip(), role, len(self.blocks), self._container()
                )
            )
            self.tags[tag] += 1
            self.roles[role] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag in BLOCK_TAGS:
            self._end_block()
        if self.tags[tag]:
            while self._close_innermost() != tag:
                pass

    def finish(self) -> list[Block]:
        self._end_block()
        while self.open:
            self._close_innermost()
        _mark_regions(self.blocks, self.regions)
        return self.blocks

    def _container(self) -> Element | None:
        """Return the innermost open container element (one that groups paragraphs), if any."""
        if not self.open:
            return None
        return (
            self.open[-1]
            if self.open[-1].tag in CONTAINER_TAGS
            else self.open[-1].container
        )

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace and two in a row as a paragraph break."""
        if self.after_break:
            self._end_block()
        self.parts.append(" ")
        self.after_break = True

    def _end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            tag = self.open[-1].tag if self.open else None
            heading = tag if tag in HEADING_TAGS else None
            link_density = self.link_chars / len(text)
            container = self.open[-1].container if self.open else None
            self.blocks.append(
                Block(
                    len(self.blocks), text, link_density, heading, container=container
                )
            )
        self.parts, self.link_chars = [], 0

    def _close_innermost(self) -> str:
        element = self.open.pop()
        element.end_block = len(self.blocks)
        self.tags[element.tag] -= 1
        self.roles[element.role] -= 1
        if element.role in ("furniture", "article"):
            self.regions.append(element)
        if element.role == "furniture" or element.tag in ("li", "td"):
            self.in_link = (
                False  # Stop an unclosed link from extending over the rest of the page.
            )
        return element.tag


def _mark_regions(blocks: list[Block], regions: list[Element]) -> None:
    """Flag the blocks that are inside boilerplate or article regions.

    A boilerplate region that contains the title and most of the non-link text is just a page wrapper and is ignored.
    """
    cum_chars, cum_h1 = [0.0], [0]
    for block in blocks:
        cum_chars.append(cum_chars[-1] + len(block.text) * (1 - block.link_density))
        cum_h1.append(cum_h1[-1] + (block.heading == "h1"))
    depth_deltas = {"furniture": Counter(), "article": Counter()}
    for element in regions:
        lo, hi = element.first_block, element.end_block
        is_wrapper = (
            cum_h1[hi] > cum_h1[lo]
            and hi - lo > 1
            and cum_chars[hi] - cum_chars[lo] > 0.7 * cum_chars[-1]
        )
        if element.role == "article" or not is_wrapper:
            depth_deltas[element.role][lo] += 1
            depth_deltas[element.role][hi] -= 1
    boilerplate_depth = article_depth = 0
    for i, block in enumerate(blocks):
        boilerplate_depth += depth_deltas["furniture"][i]
        article_depth += depth_deltas["article"][i]
        block.in_furniture, block.in_article = boilerplate_depth > 0, article_depth > 0
