"""Extract the main content of an HTML page by scoring its element tree.

Each paragraph is scored by length and comma count, and the score is propagated to its ancestors
with decreasing weights. A container's score is discounted by its link density. The highest-scoring
container is kept, along with any siblings that score well or are plain paragraphs.

Pages are independent, so extraction takes one pass over the table with no shuffle. Time and memory
are linear in page size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmweld.llm.documents import map_batches, valid_utf8_text

# HTML tags grouped by their role in extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
PROSE_TAGS = PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure hgroup ol table ul".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | frozenset("article center details div fieldset hr main section td th tr".split())
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, where HTML makes end tags optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that identify adverts, other boilerplate and article content.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset("""
    alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog discussion disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup related replies reply share sharing sidebar social subscribe toolbar topbar widget
    """.split())
ARTICLE_WORDS = frozenset("article body content entry main post story".split())
# Boilerplate keywords that also appear on page-level wrapper elements.
WRAPPER_WORDS = frozenset("footer header menu nav sidebar widget".split())
# Words that form compounds with the keywords above, as in "commentlist" and "sitefooter".
LAYOUT_WORDS = frozenset("""
    area bar block bottom box container left links list page panel posts reader right section site slot text thread
    top user wrap wrapper
    """.split())
# Headings that introduce reader comments or related articles.
BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|replies|responses)(?: ?\(\d+\))?:?"
    r"|leave a (?:comment|reply):?|related (?:articles|posts|stories):?",
    re.IGNORECASE,
)

# Fraction of a paragraph's points propagated to its parent, grandparent and higher ancestors.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CHARACTERS_PER_POINT = 100
MAX_LENGTH_POINTS = 3
ARTICLE_POINTS = 25
MIN_ARTICLE_PARAGRAPHS = 2
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 5
MENU_LINK_DENSITY = 0.5

_KNOWN_WORDS = BOILERPLATE_WORDS | ARTICLE_WORDS | LAYOUT_WORDS
_MAX_WORD_LENGTH = max(map(len, _KNOWN_WORDS))
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` for each row of ``pages``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. A single ``<br>`` is whitespace; two in a row end a block.

    Null, empty and boilerplate-only pages produce empty text. There is no limit on page length or
    nesting depth, and missing end tags are inferred. Null and duplicate IDs and URLs pass through,
    other columns are ignored, and empty input produces empty output.
    """
    input_df = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        valid_utf8_text("html"),
    )
    return map_batches(
        input_df, _extract_text_batches, "page_id bigint, url string, text string"
    )


def main_text(html: str) -> str:
    page = _Page()
    # Browsers treat marked sections as comments; some parser versions raise on unknown ones.
    page.feed(html.replace("<![", "<! ["))
    page.close()
    _mark_wrappers(page.nodes, page.blocks)
    _mark_boilerplate(page.nodes, page.blocks)
    blocks = [block for block in page.blocks if not block.owner.is_furniture]
    if not blocks:
        return ""
    _score_nodes(page.nodes, blocks)
    _mark_content_nodes(page.nodes)
    return "\n".join(block.text for block in blocks if block.owner.is_kept)


@dataclass(eq=False)
class _Node:
    """A block-level element. Counts and lengths include all descendants."""

    tag: str
    parent: _Node | None
    names: frozenset[str] = frozenset()
    article: _Node | None = None
    in_content: bool = False
    has_title: bool = False
    paragraphs: int = 0
    holds_article: bool = False
    is_furniture: bool = False
    is_kept: bool = False
    length: int = 0
    link_length: int = 0
    points: float = 0

    @property
    def is_header(self) -> bool:
        return self.tag == "header" or "header" in self.names

    @property
    def is_marked(self) -> bool:
        return self.tag in BOILERPLATE_TAGS or not self.names.isdisjoint(
            BOILERPLATE_WORDS
        )

    @property
    def may_wrap(self) -> bool:
        return (
            self.tag == "form" or self.tag not in BOILERPLATE_TAGS
        ) and self.names & BOILERPLATE_WORDS <= WRAPPER_WORDS

    @property
    def is_content(self) -> bool:
        return self.tag in ARTICLE_WORDS or not self.names.isdisjoint(ARTICLE_WORDS)

    @property
    def link_density(self) -> float:
        return self.link_length / max(self.length, 1)

    @property
    def score(self) -> float:
        return self.points and (self.points + ARTICLE_POINTS * self.is_content) * (
            1 - self.link_density
        )


@dataclass
class _Block:
    """A run of text between two block-level tags."""

    owner: _Node
    text: str
    link_length: int


class _Page(HTMLParser):
    """Parser that collects nodes and text blocks in document order, so parents precede their children."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes, self.blocks = [_Node("", None)], []
        # Stack of open elements: (tag, node that owns its text, whether its text is ignored).
        self._open = [("", self.nodes[0], False)]
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_length = 0
        self._in_link = False
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        keywords = _element_keywords(tag, attributes)
        is_block = tag in BLOCK_TAGS or (
            "-" in tag and not keywords.isdisjoint(BOILERPLATE_WORDS)
        )
        if tag == "br" and not self._after_break:
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "br" or is_block:
            self._end_block()
            while (
                current_tag := self._open[-1][1].tag
            ) == "p" or current_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(current_tag)
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        _, node, is_ignored = self._open[-1]
        if is_block:
            node = _Node(tag, node, keywords)
            node.article = node if tag == "article" else node.parent.article
            node.in_content = node.is_content or node.parent.in_content
            self.nodes.append(node)
        is_inline_advert = not is_block and not keywords.isdisjoint(ADVERT_WORDS)
        self._in_link = "href" in attributes if tag == "a" else self._in_link
        self._open.append(
            (
                tag,
                node,
                is_ignored
                or tag in IGNORED_TAGS
                or is_inline_advert
                or _is_hidden(attributes),
            )
        )
        self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._depths[tag]:
            innermost_tag, owner, _ = self._open[-1]
            if innermost_tag == owner.tag:
                self._end_block()
            closed_tag = self._open.pop()[0]
            self._depths[closed_tag] -= 1
            self._in_link = self._in_link and closed_tag != "a"

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(data)
            self._link_length += len(" ".join(data.split())) if self._in_link else 0
            self._after_break = self._after_break and data.isspace()

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(_Block(self._open[-1][1], text, self._link_length))
        self._pieces, self._link_length, self._after_break = [], 0, False


def _element_keywords(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Extract keywords from an element's class, id, role and itemprop, and from a custom element's tag."""
    labels = [
        attributes[name]
        for name in ("class", "id", "role", "itemprop")
        if name in attributes
    ]
    if "-" in tag:
        labels.append(tag)
    if not labels:
        return frozenset()
    words = _NAME_WORD.findall(_MODIFIER_CLASS.sub("", " ".join(labels)))
    return frozenset(
        part for word in words for part in _split_compound_word(word.lower())
    )


def _split_compound_word(word: str) -> tuple[str, ...]:
    """Return the word, plus its parts if it is a compound of two known words."""
    for split_idx in range(2, min(len(word) - 1, _MAX_WORD_LENGTH + 1)):
        if word[:split_idx] in _KNOWN_WORDS and word[split_idx:] in _KNOWN_WORDS:
            return word, word[:split_idx], word[split_idx:]
    return (word,)


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _mark_wrappers(nodes: list[_Node], blocks: list[_Block]) -> None:
    """Mark elements that wrap the article so they are not treated as boilerplate, even if forms or misnamed."""
    for node in reversed(nodes[1:]):
        node.has_title |= node.tag == "h1"
        node.holds_article |= node.tag == "main" or (
            node.has_title and node.tag == "article"
        )
        node.holds_article |= (
            node.has_title
            and node.paragraphs >= MIN_ARTICLE_PARAGRAPHS
            and not node.is_header
        )
        node.parent.has_title |= node.has_title
        node.parent.holds_article |= node.holds_article
        node.parent.paragraphs += node.paragraphs + (node.tag == "p")
    if nodes[0].holds_article:
        return

    # With no usable title, fall back to a content element with far more text than lies outside all boilerplate.
    prose_lengths: Counter[_Node] = Counter()
    for block in blocks:
        prose_lengths[block.owner] += len(block.text) - block.link_length
    for node in reversed(nodes[1:]):
        prose_lengths[node.parent] += 0 if node.is_marked else prose_lengths[node]
    candidates = (node for node in nodes if node.is_content and not node.is_marked)
    path_to_root = [max(candidates, key=prose_lengths.__getitem__, default=nodes[0])]
    if (
        path_to_root[0].paragraphs < MIN_ARTICLE_PARAGRAPHS
        or SIBLING_SCORE_RATIO * prose_lengths[path_to_root[0]]
        <= prose_lengths[nodes[0]]
    ):
        return
    while path_to_root[-1].parent:
        path_to_root.append(path_to_root[-1].parent)
    if all(node.may_wrap for node in path_to_root):
        for node in path_to_root:
            node.holds_article = True


def _find_boilerplate_sections(nodes: list[_Node], blocks: list[_Block]) -> set[_Node]:
    """Return headings such as "3 comments" and their siblings up to the next heading of equal or higher rank.

    A heading within the content that is followed by a plain paragraph is treated as part of the article.
    """
    heading_blocks = (block for block in blocks if block.owner.tag in HEADING_TAGS)
    boilerplate_headings = {
        block.owner
        for block in heading_blocks
        if BOILERPLATE_HEADING.fullmatch(block.text)
    }
    section_nodes, rank_by_parent = set(), {}
    for node, next_node in zip(nodes[1:], [*nodes[2:], nodes[0]]):
        if node.tag in HEADING_TAGS and node.tag <= rank_by_parent.get(node.parent, ""):
            del rank_by_parent[node.parent]
        belongs_to_article = next_node.tag in PARAGRAPH_TAGS and (
            node.in_content or node.parent.has_title
        )
        if (
            node in boilerplate_headings
            and not node.has_title
            and not belongs_to_article
        ):
            rank_by_parent.setdefault(node.parent, node.tag)
        if node.parent in rank_by_parent:
            section_nodes.add(node)
    return section_nodes


def _mark_boilerplate(nodes: list[_Node], blocks: list[_Block]) -> None:
    """Mark menus, adverts, comments and other boilerplate, including their descendants."""
    section_nodes = _find_boilerplate_sections(nodes, blocks)
    for node in nodes[1:]:
        matches_boilerplate = node.is_marked or node in section_nodes
        node.is_furniture = node.parent.is_furniture or (
            matches_boilerplate and not node.holds_article
        )
        # Keep a heading in the article's own header, since it is the title.
        if node.tag in HEADING_TAGS and node.in_content and node.parent.is_header:
            node.is_furniture = node.parent.parent.is_furniture


def _score_nodes(nodes: list[_Node], blocks: list[_Block]) -> None:
    for block in blocks:
        block.owner.length += len(block.text)
        block.owner.link_length += block.link_length
    for node in reversed(nodes[1:]):
        node.parent.length += node.length
        node.parent.link_length += node.link_length

    for block in blocks:
        node = block.owner
        length = len(block.text)
        n_commas = sum(map(block.text.count, ",，、،"))
        points = (
            1 + n_commas + min(length / CHARACTERS_PER_POINT, MAX_LENGTH_POINTS)
        ) * (1 - node.link_density)
        # An element with a single text block and no content keyword also counts as a paragraph.
        if node.parent and (
            node.tag in PARAGRAPH_TAGS
            or (node.length == length and not node.is_content)
        ):
            node = node.parent
        for weight in ANCESTOR_WEIGHTS:
            if node is not None:
                node.points += weight * points
                node = node.parent


def _mark_content_nodes(nodes: list[_Node]) -> None:
    best = max(nodes, key=lambda node: node.score)
    if not best.score:
        return
    sibling_threshold = max(
        SIBLING_SCORE_RATIO * best.points * (1 - best.link_density), MIN_SIBLING_SCORE
    )
    # Move up the tree: a list, quotation or section may outscore its article, and a plain wrapper hides siblings.
    best = best.article or best
    while (
        best.parent
        and best.tag != "article"
        and (best.tag in PROSE_TAGS or best.parent.length == best.length)
    ):
        best = best.parent
    max_subtree_score = {node: node.score for node in nodes}
    for node in reversed(nodes[1:]):
        max_subtree_score[node.parent] = max(
            max_subtree_score[node.parent], max_subtree_score[node]
        )

    def should_keep_sibling(sibling: _Node) -> bool:
        # These tags explicitly delimit the article.
        if best.tag in ("article", "main") and sibling.tag != best.tag:
            return False
        is_same_kind = (sibling.tag, sibling.names) == (best.tag, best.names) and (
            best.names or best.tag == "section"
        )
        provides_title = sibling.has_title and not best.has_title
        return bool(
            sibling.tag in PROSE_TAGS
            or is_same_kind
            or provides_title
            or max_subtree_score[sibling] >= sibling_threshold
        )

    best.is_kept = True
    for node in nodes[1:]:
        is_menu = node.link_density > MENU_LINK_DENSITY
        if node.parent.is_kept:
            node.is_kept = (
                node.tag in PARAGRAPH_TAGS
                or node.tag in ("td", "th", "tr")
                or not is_menu
            )
        elif node.parent is best.parent and node is not best:
            node.is_kept = not is_menu and should_keep_sibling(node)


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array(
            [main_text(html.as_py()) for html in batch["html"]], pa.string()
        )
        yield batch.drop_columns("html").append_column("text", texts)
