"""Extract the main text of a web page by scoring its element tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with a decreasing
weight. A container's score is discounted by its link density. The best container is kept, along with any siblings
that look like a continuation of the same article. Boilerplate identified by tag or role, and reader comments
identified by heading or structure, are neither scored nor kept.

A form, or a container whose name suggests boilerplate, is a suspect element: its score is penalized and does not
propagate. If it contains the best container, it is only a wrapper and is treated like any other element. Otherwise it
is dropped, unless it looks like a section of the article.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tapehouse.llm.arrays import RaggedArray
from tapehouse.llm.furniture_names import BoilerplateLevel, classify_attributes
from tapehouse.llm.words import make_text_udf

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption address summary".split()
)
_PROSE_TAGS = _PARAGRAPH_TAGS | frozenset(
    "blockquote ul ol dl table figure hgroup".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "html body main article section div center details fieldset hr tr td th thead tbody tfoot "
    "nav menu header footer aside form dialog".split()
)
_CONTAINER_TAGS = _BLOCK_TAGS - _PARAGRAPH_TAGS
_INLINE_TAGS = frozenset(
    "a abbr b bdi big cite code data del dfn em font i kbd label mark q s small span strong sub sup time u var".split()
)
_TABLE_ROW_TAGS = frozenset("thead tbody tfoot tr th".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open tags it implicitly closes and the ancestor tags that bound the search for them.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "a": ({"a"}, set()),
}

# Tags and roles that are never part of an article.
_SKIPPED_TAGS = frozenset(
    "title script style template noscript svg canvas iframe object select textarea button".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search dialog alertdialog alert".split()
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"\W*(?:(?:\d+ |readers?'? )?(?:comments|kommentare|commentaires|comentarios)\W*\d*"
    r"|\d+ (?:comment|responses?|reply|replies)|leave a (?:comment|reply))\W*",
    re.IGNORECASE,
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_UNTERMINATED_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_WEIGHT = 3
_HEADLINE_WEIGHT = 1.5
_SIBLING_SCORE_RATIO = 0.2
_BOILERPLATE_PENALTY = 0.5
# A block up to this length may be a name, a date or a title; a longer one is prose.
_MAX_LABEL_CHARS = 40


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    names: str = ""
    depth: int = 0
    block: "_Element | None" = None
    article: "_Element | None" = None
    unread: bool = False
    furniture: bool = False
    doubt: BoilerplateLevel = BoilerplateLevel.NONE
    # An article's own header contains its headline and lead as well as bylines and buttons.
    in_header: bool = False
    # Inline text with a boilerplate name is kept only inside a paragraph or next to other text.
    is_label: bool = False
    first_block: int = 0
    end_block: int = 0
    n_articles: int = 0
    has_headline: bool = False
    has_form: bool = False
    titled: bool = False
    n_prose: int = 0
    n_chars: int = 0
    link_chars: int = 0
    n_links: int = 0
    points: float = 0.0
    kept: bool = False

    def holds(self, other: "_Element") -> bool:
        return (
            self.first_block <= other.first_block and other.end_block <= self.end_block
        )

    @property
    def n_blocks(self) -> int:
        return self.end_block - self.first_block

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.n_chars, 1)

    @property
    def score(self) -> float:
        weight = (_ARTICLE_WEIGHT if self.article else 1) * (
            _HEADLINE_WEIGHT if self.titled else 1
        )
        return self.points * (1 - self.link_density) * weight


@dataclass(frozen=True, slots=True)
class _Block:
    element: _Element
    text: str
    link_chars: int

    @property
    def is_heading(self) -> bool:
        return self.element.tag in _HEADING_TAGS

    @property
    def is_prose(self) -> bool:
        return (
            not self.is_heading and len(self.text) - self.link_chars > _MAX_LABEL_CHARS
        )

    @property
    def is_lead(self) -> bool:
        return self.text[-1] in ".!?" or (self.is_prose and self.element.tag == "p")


def _classify_element(
    tag: str, attributes: dict[str, str]
) -> tuple[BoilerplateLevel, bool]:
    """Return an element's boilerplate level and whether it is only a header.

    Headings are classified by class alone, because their ids are often derived from their text.
    """
    if tag == "h1" or tag in _TABLE_ROW_TAGS or not (attributes or tag == "form"):
        return BoilerplateLevel.NONE, tag == "header"
    level, keywords = classify_attributes(
        {"class": attributes.get("class", "")} if tag in _HEADING_TAGS else attributes
    )
    if tag == "td" and keywords <= {"header", "footer"}:
        return BoilerplateLevel.NONE, False
    is_header = keywords <= {"header"} and (tag == "header" or bool(keywords))
    return max(level, BoilerplateLevel.LAYOUT) if tag == "form" else level, is_header


class _Page(HTMLParser):
    """A parsed page: its elements, parents first, and its text blocks in document order, minus definite boilerplate."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "title", "textarea")

    def __init__(self, html: str):
        super().__init__()
        root = _Element("body")
        root.block = root
        self.elements, self._stack = [root], [root]
        self._open: dict[str, list[_Element]] = {}
        self._pieces: list[str] = []
        self._link_chars, self._only_labels = 0, True
        self.blocks: list[_Block] = []
        self.feed(_OVERLONG_CHARREF_PATTERN.sub("�", html))
        if not _UNTERMINATED_MARKUP_PATTERN.match(self.rawdata):
            self.close()
        self._end_block()
        for element in self._stack:
            element.end_block = len(self.blocks)
        for element in reversed(self.elements[1:]):
            element.parent.n_articles += (
                1 if element.article is element else element.n_articles
            )
            element.parent.has_headline |= element.has_headline
            element.parent.has_form |= element.has_form

    def keep_blocks(self, predicate: Callable[[_Block], bool]) -> None:
        """Keep only the blocks that satisfy ``predicate`` and reindex each element's block range."""
        keep_mask = list(map(predicate, self.blocks))
        new_indices = list(accumulate(keep_mask, initial=0))
        self.blocks = list(compress(self.blocks, keep_mask))
        for element in self.elements:
            element.first_block, element.end_block = (
                new_indices[element.first_block],
                new_indices[element.end_block],
            )

    def _end_block(self) -> None:
        if not self._only_labels and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                _Block(self._stack[-1].block, text, min(self._link_chars, len(text)))
            )
        self._pieces.clear()
        self._link_chars, self._only_labels = 0, True

    def _depth_of(self, tags) -> int:
        """Return the depth of the innermost open element with one of these tags, or 0 if there is none."""
        return max(
            (self._open[tag][-1].depth for tag in tags if self._open.get(tag)),
            default=0,
        )

    def _close(self, tags, within=()) -> None:
        depth = self._depth_of(tags)
        if depth > self._depth_of(within):
            while len(self._stack) > depth:
                if self._stack[-1].tag in _BLOCK_TAGS:
                    self._end_block()
                self._open[self._stack.pop().tag].pop().end_block = len(self.blocks)

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS and not self._stack[-1].unread:
            self._close(("p",))
            self._end_block()
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        parent = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        element = _Element(
            tag,
            parent,
            f"{attributes.get('class', '')} {attributes.get('id', '')}".strip(),
            len(self._stack),
        )
        is_article = tag in ("article", "main") or attributes.get("role") == "main"
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.article = element if is_article else parent.article
        element.unread = parent.unread or tag in _SKIPPED_TAGS
        self._judge(element, attributes)
        element.first_block = len(self.blocks)
        element.has_headline, element.has_form = (
            tag == "h1" and not element.furniture,
            tag == "form",
        )
        self.elements.append(element)
        self._stack.append(element)
        self._open.setdefault(tag, []).append(element)

    def _judge(self, element: _Element, attributes: dict[str, str]) -> None:
        tag, parent = element.tag, element.parent
        # Class names inside <pre> come from syntax highlighting, so they do not indicate boilerplate.
        level, is_header = (
            (BoilerplateLevel.NONE, False)
            if self._open.get("pre")
            else _classify_element(tag, attributes)
        )
        is_inline = tag in _INLINE_TAGS
        opens_header = (
            is_header
            and parent.article is not None
            and not is_inline
            and level in (BoilerplateLevel.NONE, BoilerplateLevel.NAMED)
        )
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
        )
        is_explicit_boilerplate = (
            tag in _BOILERPLATE_TAGS and not opens_header
        ) or attributes.get("role") in _BOILERPLATE_ROLES
        element.furniture = parent.furniture or is_hidden or is_explicit_boilerplate
        element.in_header = parent.in_header or opens_header
        element.doubt = BoilerplateLevel.NONE if is_inline or opens_header else level
        is_standalone = tag not in _BLOCK_TAGS and element.block.tag not in (
            *_PARAGRAPH_TAGS,
            "td",
            "th",
        )
        element.is_label = is_standalone and (
            parent.is_label or level is BoilerplateLevel.NAMED
        )

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS:
            self._close(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,))
        else:
            self._close(
                (tag,), within=() if tag == "a" else (self._stack[-1].block.tag,)
            )
        if tag in ("p", "br"):
            self._pieces.append(" ")

    def handle_data(self, data):
        element = self._stack[-1]
        if not (element.unread or element.furniture):
            self._pieces.append(data)
            self._only_labels &= element.is_label or data.isspace()
            if self._open.get("a") and (link_text := " ".join(data.split())):
                self._link_chars += len(link_text) + 1

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)


def _find_comment_sections(page: _Page, start: int) -> Iterator[tuple[int, int]]:
    """Yield block ranges from a heading such as "3 comments" to the next peer heading or the end of its container."""
    while start < len(page.blocks):
        block, end = page.blocks[start], start + 1
        is_short_subheading = (
            block.is_heading
            and block.element.tag != "h1"
            and len(block.text) <= _MAX_LABEL_CHARS
        )
        if is_short_subheading and _COMMENTS_HEADING_PATTERN.fullmatch(block.text):
            container = block.element
            while container.parent and container.n_blocks == 1:
                container = container.parent
            heading_level = (
                "h1" if container.first_block == start else block.element.tag
            )
            following = ((i, page.blocks[i]) for i in range(end, container.end_block))
            peer_indices = (
                i
                for i, other in following
                if other.is_heading and other.element.tag <= heading_level
            )
            end = next(peer_indices, max(container.end_block, end))
            yield start, end
        start = end


def _looks_like_comment(page: _Page, element: _Element) -> bool:
    """Return whether an element is structured like a comment: a name or date followed by text."""
    if element.tag not in ("div", "li", "article") or element.n_blocks < 2:
        return False
    first = page.blocks[element.first_block]
    return (
        not first.is_heading
        and len(first.text) <= _MAX_LABEL_CHARS
        and first.text[-1] not in ".!?"
    )


def _find_comment_threads(page: _Page, start: int) -> Iterator[tuple[int, int]]:
    """Yield the block ranges of containers outside the article that consist almost entirely of comments."""
    comment_counts = Counter()
    comment_block_counts = Counter()
    for element in page.elements[1:]:
        if element.parent.first_block >= start and _looks_like_comment(page, element):
            comment_counts[element.parent] += 1
            comment_block_counts[element.parent] += (
                element.end_block - element.first_block
            )
    prose_containers = {
        block.element.parent
        for block in page.blocks
        if block.is_prose and block.element.tag == "p"
    }
    for thread, count in comment_counts.items():
        in_article = thread.parent in prose_containers or (
            thread.article and thread.article.tag == "article"
        )
        if (
            count > 1
            and not in_article
            and comment_block_counts[thread] + 1
            >= thread.end_block - thread.first_block
        ):
            yield thread.first_block, thread.end_block


def _remove_comments(page: _Page) -> list[_Block]:
    """Return the blocks that are not reader comments. Comments must follow some prose, so a forum thread is kept."""
    start = next(
        (i + 1 for i, block in enumerate(page.blocks) if block.is_prose),
        len(page.blocks),
    )
    coverage_deltas = [0] * (len(page.blocks) + 1)
    for first, end in (
        *_find_comment_sections(page, start),
        *_find_comment_threads(page, start),
    ):
        coverage_deltas[first] += 1
        coverage_deltas[end] -= 1
    return [
        block
        for block, coverage in zip(page.blocks, accumulate(coverage_deltas))
        if not coverage
    ]


def _score_elements(page: _Page, blocks: list[_Block]) -> None:
    for element in page.elements:
        element.n_chars = element.link_chars = element.n_prose = 0
        element.points, element.titled, element.n_links = (
            0.0,
            False,
            int(element.tag == "a" and not element.furniture),
        )
    points_by_container = Counter()
    for block in blocks:
        element, text = block.element, block.text
        element.n_prose += block.is_prose
        element.n_chars += len(text)
        element.link_chars += block.link_chars
        container = (
            element.parent
            if element.tag in _PARAGRAPH_TAGS and not element.doubt
            else element
        )
        container.titled |= element.tag == "h1" and container.parent is not None
        points_by_container[container] += (
            min(len(text) / 25, 1)
            + min(len(text) / 100, 3)
            + sum(map(text.count, ",，、"))
        )
    for element in reversed(page.elements[1:]):
        if not element.doubt:
            parent = element.parent
            parent.n_chars += element.n_chars
            parent.link_chars += element.link_chars
            parent.n_links += element.n_links
            parent.n_prose += element.n_prose
    for ancestor, points in points_by_container.items():
        for weight in _ANCESTOR_WEIGHTS[: ancestor.depth + 1]:
            ancestor.points += points * weight
            if ancestor.doubt:
                break
            ancestor = ancestor.parent


def _penalty_factor(element: _Element, n_prose: int, has_other_story: bool) -> float:
    """Return the multiplier for scores inside a suspect element that contains ``n_prose`` prose blocks."""
    has_article_markup = element.article is element or element.n_articles == 1
    if element.doubt is not BoilerplateLevel.NAMED and not has_other_story:
        return _BOILERPLATE_PENALTY
    if element.has_headline and (n_prose > 1 or has_article_markup):
        return _BOILERPLATE_PENALTY
    return (
        _BOILERPLATE_PENALTY**2
        if has_article_markup and (n_prose > 1 or not has_other_story)
        else 0
    )


def _is_story_block(block: _Block) -> bool:
    """Return whether a block is body text, of any length, of a story that has article markup or a headline."""
    is_titled = any(
        element and element.titled for element in (block.element, block.element.parent)
    )
    return not block.is_heading and (is_titled or block.element.article is not None)


def _looks_like_section(page: _Page, element: _Element) -> bool:
    if element.tag in _HEADING_TAGS or element.tag == "td":
        return True
    is_titled = _first_block_tag(page, element) in _HEADING_TAGS
    is_text = (
        element.n_prose > 0 and element.link_density < 0.25 and not element.has_form
    )
    return is_text and (
        is_titled or element.tag == "section" or element.tag in _PROSE_TAGS
    )


def _find_suspect_elements(page: _Page) -> set[_Element]:
    """Return the elements suspected of being boilerplate, along with their descendants."""
    suspects = set()
    for element in page.elements:
        if element.doubt or element.parent in suspects:
            suspects.add(element)
    return suspects


def _resolve_suspect_elements(page: _Page) -> None:
    """Unflag the suspect elements that wrap the best container or are sections of its article, and drop the rest.

    A lone sentence, such as a copyright line, is also penalized, and is dropped if it is outside the winning wrapper.
    """
    _score_elements(page, page.blocks)
    suspects, content_root = _find_suspect_elements(page), page.elements[0]
    has_other_story = any(
        _is_story_block(block) for block in page.blocks if block.element not in suspects
    )
    lacks_clean_content = not has_other_story and content_root.n_prose <= 1
    prose_prefix_sums = list(
        accumulate((block.is_prose for block in page.blocks), initial=0)
    )
    weights = {None: _BOILERPLATE_PENALTY if lacks_clean_content else 1}
    for element in page.elements:
        n_prose = (
            prose_prefix_sums[element.end_block]
            - prose_prefix_sums[element.first_block]
        )
        weights[element] = min(
            weights[element.parent],
            _penalty_factor(element, n_prose, has_other_story) if element.doubt else 1,
        )

    def is_candidate(element: _Element) -> bool:
        """Return whether an element could be the article. A single suspect block is treated as a notice instead."""
        return element not in suspects or (
            element.n_prose > 0 and (element.article is element or element.n_blocks > 1)
        )

    candidates = filter(is_candidate, page.elements)
    node = max(candidates, key=lambda element: element.score * weights[element])
    story = node.article or (
        node.parent if node.tag == "section" or node.tag in _PROSE_TAGS else node
    )
    while node:
        content_root = (
            node
            if lacks_clean_content and node.doubt >= BoilerplateLevel.LAYOUT
            else content_root
        )
        node.doubt, node = BoilerplateLevel.NONE, node.parent
    for element in page.elements:
        if (
            element.doubt is BoilerplateLevel.TOPIC
            and story.holds(element)
            and _looks_like_section(page, element)
        ):
            element.doubt = BoilerplateLevel.NONE
    suspects = _find_suspect_elements(page)
    page.keep_blocks(
        lambda block: block.element not in suspects
        and (block.is_heading or content_root.holds(block.element))
    )


def _find_best_container(page: _Page) -> _Element:
    """Return the highest-scoring element, expanded to its enclosing article element or through plain wrappers."""
    best = max(page.elements, key=lambda element: element.score)
    best = best.article or best
    while (
        best.parent
        and not best.article
        and (best.tag in _PROSE_TAGS or best.parent.n_chars == best.n_chars)
    ):
        best = best.parent
    return best


def _first_block_tag(page: _Page, element: _Element) -> str | None:
    return (
        page.blocks[element.first_block].element.tag
        if element.end_block > element.first_block
        else None
    )


def _is_article_continuation(page: _Page, best: _Element, sibling: _Element) -> bool:
    """Return whether a sibling belongs to the best container's article, which starts at its headline."""
    if _first_block_tag(page, best) == "h1" and sibling.first_block < best.first_block:
        return False
    meets_threshold = sibling.score >= _SIBLING_SCORE_RATIO * best.score > 0
    first_tag = _first_block_tag(page, sibling)
    is_intro = first_tag == "h1" and sibling.end_block == best.first_block
    if best.article:
        return (
            meets_threshold
            and sibling.article is not None
            and (is_intro or first_tag not in _HEADING_TAGS)
        )
    has_same_markup = (sibling.tag, sibling.names) == (best.tag, best.names) and (
        best.names != "" or best.tag == "section"
    )
    return meets_threshold or (
        (has_same_markup or is_intro or sibling.tag in _PROSE_TAGS)
        and sibling.link_density < 0.25
    )


def _is_menu(element: _Element) -> bool:
    return (
        element.tag in _CONTAINER_TAGS
        and element.n_links > 1
        and element.link_density > 0.8
    )


def _select_article_blocks(page: _Page) -> list[_Block]:
    blocks = _remove_comments(page)
    _score_elements(page, blocks)
    best = _find_best_container(page)
    for element in page.elements:
        is_parent_kept = element.parent is not None and element.parent.kept
        is_selected = element is best or (
            element.parent is best.parent
            and _is_article_continuation(page, best, element)
        )
        element.kept = (is_parent_kept or is_selected) and not _is_menu(element)
    return [block for block in blocks if block.element.kept]


def _parse_page(html: str) -> _Page:
    page = _Page(html)
    page.keep_blocks(
        lambda block: not block.element.in_header or block.is_heading or block.is_lead
    )
    _resolve_suspect_elements(page)
    return page


def container_scores(html: str) -> dict[str, float]:
    """Return the score of each element that has a class or id, keyed by those names, for debugging extraction."""
    page = _parse_page(html)
    _score_elements(page, _remove_comments(page))
    return {element.names: element.score for element in page.elements if element.names}


def extract(html: str) -> str:
    """Extract a page's article text in document order, with character references decoded and whitespace collapsed."""
    return " ".join(block.text for block in _select_article_blocks(_parse_page(html)))


def main_text(html: Column | str) -> Column:
    """Extract the article text from an HTML column, tolerating malformed or deeply nested markup.

    The result is an empty string if there is no article or the HTML is null.
    """

    def extract_batch(pages: RaggedArray) -> pa.Array:
        return pa.array(
            [extract(pages[row].tobytes().decode()) for row in range(len(pages))],
            pa.string(),
        )

    return make_text_udf(extract_batch, "string")(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text`` for every row, including duplicate rows and null ids.

    Pages are never truncated, and other columns are ignored.
    """
    return pages.select("page_id", "url", main_text("html").alias("text"))
