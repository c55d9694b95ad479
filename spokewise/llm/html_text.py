"""Main text extraction from web pages using two-pass, rule-based block classification.

The first pass classifies each block independently by length, stop word density and link density.
The second labels the undecided blocks based on their nearest classified neighbors. The approach
is from Pomikálek, "Removing boilerplate and duplicate content from web corpora" (2011). Markup that
explicitly identifies part of the page as boilerplate or content is trusted.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum
from html.parser import HTMLParser
from string import digits
from typing import NamedTuple

from pyspark.sql import Column

from spokewise.llm.runtime import map_texts

SHORT_BLOCK_CHARS = 70
LONG_BLOCK_CHARS = 200
STOP_WORD_DENSITY_LOW = 0.1
STOP_WORD_DENSITY_HIGH = 0.2
MAX_LINK_DENSITY = 0.5

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he i in is it not of on or she that the
    their they this to was we were which will with you
    als auch auf aus bei das dem den der des die ein eine einer für im ist mit nach nicht sich sie
    sind und von wird zu
    au avec ce dans de du elle en est et il la le les mais ne nous par pas pour que qui sont sur un
    une
    al como con del el es las lo los más no para pero por se su una y""".split()
)
# HTML tags, grouped by how they affect text extraction.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section
    summary table td th tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "button iframe noscript script select style svg template textarea title".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())
# Tokens in class, id and role attributes that identify the parts of a page.
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus
    footer masthead modal navbar navigation newsletter notice pagination popup promo related replies
    reply respond share social sponsor sponsored subscribe""".split()
)
# Layout containers and forms are also boilerplate, unless they wrap the article.
LAYOUT_NAMES = frozenset("menu nav side sidebar widget".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())
# Confidence that a tag or role holds the main text. Elements matching CONTENT_NAMES have rank 1.
CONTENT_RANKS = {"main": 2, "article": 3}
# Comment section headings, in the same languages as the stop words.
COMMENTS_HEADING_PATTERN = re.compile(
    r"[\d ]*(?:(?:reader )?comments?|replies|leave a (?:comment|reply)|kommentare|commentaires"
    r"|comentarios)[\d ():]*",
    re.IGNORECASE,
)

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)-\S*|comments-(?:open|closed|enabled|disabled))"
)
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")

Label = Enum("Label", "GOOD LIKELY SHORT BAD")


class _Element(NamedTuple):
    """An open HTML element, with the state inherited from its ancestors.

    ``part`` is the number of the element that set its content rank, and ``frame`` is the number of
    the nearest layout container.
    """

    tag: str = ""
    block_tag: str = ""
    number: int = 0
    container: int = 0
    rank: int = 0
    part: int = 0
    frame: int = 0
    unshown: bool = False
    furniture: bool = False
    header: bool = False
    link: bool = False


@dataclass
class _Block:
    text: str
    link_chars: int
    element: _Element

    @property
    def is_furniture(self) -> bool:
        """Whether the block is boilerplate. This includes headers, except for article headings."""
        is_title = self.element.rank > 1 and self.element.block_tag in HEADING_TAGS
        return self.element.furniture or (self.element.header and not is_title)


def extract_main_text(html: Column | str) -> Column:
    """Extract each full page's main text: one block per line, in order, with whitespace collapsed.

    Returns an empty string for null or empty pages and pages without main text. Malformed HTML is
    parsed leniently and never raises. Each page is processed independently of other rows and
    columns, so there is no shuffle.
    """
    return map_texts(extract, html, "string")


def extract(html: str) -> str:
    blocks = _Segmenter().blocks_of(html)
    wrapper_id = max(
        {0} | _find_titled_containers(blocks, "frame"),
        key=_count_content_chars(blocks, "frame").__getitem__,
    )
    _mark_as_boilerplate(
        block for block in blocks if block.element.frame not in (0, wrapper_id)
    )
    rank, main_parts = _select_main_parts(blocks)
    _mark_as_boilerplate(
        block for block in blocks if block.element.part not in main_parts
    )
    if rank:
        blocks = [block for block in blocks if not block.is_furniture]
    labels = [_classify_block(block, in_content=rank > 0) for block in blocks]
    if Label.GOOD not in labels:
        labels = [Label.GOOD if label is Label.LIKELY else label for label in labels]
    keep_mask = _classify_by_context(blocks, labels, in_content=rank > 0)
    return "\n".join(
        block.text for block, keep in zip(blocks, keep_mask, strict=True) if keep
    )


def _mark_as_boilerplate(blocks: Iterable[_Block]) -> None:
    for block in blocks:
        block.element = block.element._replace(furniture=True)


def _count_content_chars(blocks: list[_Block], field: str) -> Counter:
    """Count characters outside links and boilerplate, grouped by the given element field."""
    char_counts = Counter()
    for block in blocks:
        if not block.is_furniture:
            char_counts[getattr(block.element, field)] += (
                len(block.text) - block.link_chars
            )
    return char_counts


def _find_titled_containers(blocks: list[_Block], field: str) -> set[int]:
    titles = (b for b in blocks if b.element.block_tag == "h1" and not b.is_furniture)
    return {getattr(title.element, field) for title in titles}


def _select_main_parts(blocks: list[_Block]) -> tuple[int, set[int]]:
    """Return the rank and numbers of the parts holding the main text, usually the highest ranked.

    Teasers and comments can also be marked up as articles. An article with a title and prose takes
    precedence over them, as does any such part with more text than all of them combined.
    """
    labeled_blocks = [
        (block, _classify_block(block, in_content=True)) for block in blocks
    ]
    candidates = [block for block, label in labeled_blocks if label is not Label.BAD]
    prose_parts = {
        b.element.part
        for b, label in labeled_blocks
        if label in (Label.GOOD, Label.LIKELY)
    }
    ranks = {block.element.part: block.element.rank for block in blocks}
    rank = max((block.element.rank for block in candidates), default=0)
    if titled_parts := _find_titled_containers(candidates, "part") & prose_parts:
        char_counts = _count_content_chars(candidates, "part")
        if articles := {
            part for part in titled_parts if ranks[part] == CONTENT_RANKS["article"]
        }:
            return rank, articles
        best_part = max(titled_parts, key=lambda part: (ranks[part], char_counts[part]))
        if char_counts[best_part] > _count_content_chars(candidates, "rank")[
            rank
        ] and rank not in _find_titled_containers(candidates, "rank"):
            rank = ranks[best_part]
    return rank, {part for part in ranks if ranks[part] == rank}


def _classify_block(block: _Block, in_content: bool) -> Label:
    """Classify a block independently of its neighbors (first pass).

    Inside marked content, text without stop words is assumed to be a table or another language.
    """
    length = len(block.text)
    mostly_links = (
        block.link_chars > MAX_LINK_DENSITY * length and block.element.block_tag != "h1"
    )
    has_non_link_prose = in_content and length - block.link_chars >= SHORT_BLOCK_CHARS
    if block.is_furniture or (mostly_links and not has_non_link_prose):
        return Label.BAD
    if "©" in block.text and length < LONG_BLOCK_CHARS and not in_content:
        return Label.BAD
    if length < SHORT_BLOCK_CHARS or block.element.block_tag in HEADING_TAGS:
        return Label.SHORT
    words = block.text.lower().split()
    stop_word_density = sum(map(STOP_WORDS.__contains__, words)) / len(words)
    if stop_word_density >= STOP_WORD_DENSITY_HIGH and (
        in_content or length >= LONG_BLOCK_CHARS
    ):
        return Label.GOOD
    return (
        Label.LIKELY
        if in_content or stop_word_density >= STOP_WORD_DENSITY_LOW
        else Label.BAD
    )


def _classify_by_context(
    blocks: list[_Block], labels: list[Label], in_content: bool
) -> list[bool]:
    """Resolve undecided labels from neighboring blocks and return a keep mask (second pass).

    The boundaries of marked content count as good neighbors.
    """

    def find_nearest_decided(
        order: range, undecided: set[Label]
    ) -> dict[int, int | None]:
        nearest, last = {}, None
        for i in order:
            nearest[i], last = last, last if labels[i] in undecided else i
        return nearest

    def is_good(i: int | None) -> bool:
        return in_content if i is None else labels[i] is Label.GOOD

    def can_inherit_label(i: int, good_index: int | None) -> bool:
        """Return whether block ``i`` can inherit the label of its good neighbor.

        Outside marked content, a short block must be that neighbor's heading or its sibling.
        """
        if in_content or labels[i] is Label.LIKELY:
            return True
        element = blocks[i].element
        is_preceding_heading = good_index > i and element.block_tag in HEADING_TAGS
        return (
            is_preceding_heading
            or 0 < element.container == blocks[good_index].element.container
        )

    indices = range(len(blocks))
    for label in (Label.LIKELY, Label.SHORT):
        neighbor_maps = [
            find_nearest_decided(order, {label, Label.SHORT})
            for order in (indices, indices[::-1])
        ]
        for i in (i for i in indices if labels[i] is label):
            keep = any(
                is_good(neighbors[i]) and can_inherit_label(i, neighbors[i])
                for neighbors in neighbor_maps
            )
            labels[i] = (
                Label.GOOD
                if keep or (in_content and label is Label.LIKELY)
                else Label.BAD
            )
    return [label is Label.GOOD for label in labels]


class _Segmenter(HTMLParser):
    """Splits a page into text blocks at block-level tags and double line breaks."""

    def blocks_of(self, html: str) -> list[_Block]:
        self.open, self.n_open, self.n_elements = [_Element()], Counter(), 0
        self.blocks, self.pieces, self.link_chars, self.after_break = [], [], 0, False
        self.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html))
        self.close()
        self._end_block()
        return self.blocks

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS or (tag == "br" and self.after_break):
            self._end_block()
        if tag == "br":
            self.pieces.append(" ")
            self.after_break = True
        enclosing_tag = self.open[-1].block_tag
        if tag in BLOCK_TAGS and (
            enclosing_tag == "p"
            or (enclosing_tag == tag and tag in IMPLICITLY_CLOSED_TAGS)
        ):
            self.handle_endtag(enclosing_tag)
        if tag not in VOID_TAGS and tag not in ("html", "body"):
            self.open.append(self._element(tag, dict(attrs)))
            self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self.n_open[tag] and closed_tag != tag:
            if self.open[-1].tag in BLOCK_TAGS:
                self._end_block()
            closed_tag = self.open.pop().tag
            self.n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unshown:
            self.pieces.append(data)
            self.link_chars += len(" ".join(data.split())) if self.open[-1].link else 0
            self.after_break = self.after_break and data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. Some Python versions would raise."""
        return self.parse_bogus_comment(i, report)

    def _end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            if self._opens_comments(text):
                self._set_aside_container()
            self.blocks.append(_Block(text, self.link_chars, self.open[-1]))
        self.pieces, self.link_chars, self.after_break = [], 0, False

    def _opens_comments(self, text: str) -> bool:
        """Return whether this is a comment section heading and the first block in its container."""
        current = self.open[-1]
        previous = self.blocks[-1].element if self.blocks else None
        is_first = previous is not None and previous.number < current.container
        is_subheading = current.block_tag in HEADING_TAGS and current.block_tag != "h1"
        return (
            is_first
            and is_subheading
            and bool(COMMENTS_HEADING_PATTERN.fullmatch(text))
        )

    def _set_aside_container(self) -> None:
        container, depth = self.open[-1].container, -1
        while self.open[depth].number >= container:
            self.open[depth] = self.open[depth]._replace(furniture=True)
            depth -= 1

    def _element(self, tag: str, attrs: dict) -> _Element:
        parent = self.open[-1]
        names = (
            _extract_name_tokens(tag, attrs)
            if attrs and parent.block_tag != "pre"
            else set()
        )
        is_boilerplate = tag in BOILERPLATE_TAGS or not names.isdisjoint(
            BOILERPLATE_NAMES
        )
        is_layout = tag == "form" or not names.isdisjoint(LAYOUT_NAMES)
        is_hidden = "hidden" in attrs or bool(
            _DISPLAY_NONE_PATTERN.search(attrs.get("style") or "")
        )
        is_ignored = parent.unshown or is_hidden or tag in IGNORED_TAGS
        if tag not in BLOCK_TAGS:
            in_link = parent.link or (tag == "a" and "href" in attrs)
            return parent._replace(
                tag=tag, unshown=is_ignored or is_boilerplate or is_layout, link=in_link
            )
        self.n_elements += 1
        role = attrs["role"] if attrs.get("role") in CONTENT_RANKS else tag
        rank = CONTENT_RANKS.get(role, int(not names.isdisjoint(CONTENT_NAMES)))
        element = _Element(
            tag=tag,
            block_tag=tag,
            number=self.n_elements,
            container=parent.number,
            rank=max(parent.rank, rank),
            part=(
                self.n_elements
                if rank > parent.rank or role == "article"
                else parent.part
            ),
            frame=self.n_elements if is_layout else parent.frame,
            unshown=is_ignored,
            furniture=parent.furniture or is_boilerplate,
            header=parent.header or tag == "header" or "header" in names,
            link=parent.link,
        )
        if role == "main":
            return element._replace(frame=0, furniture=False, header=False)
        return element


def _extract_name_tokens(tag: str, attrs: dict) -> set[str]:
    """Tokenize the class, id and role attributes. Skips heading ids, which only repeat the text."""
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    attr_text = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attrs.get(key) or "" for key in keys)
    )
    return {
        token.lower().rstrip(digits) for token in _NAME_TOKEN_PATTERN.findall(attr_text)
    }
