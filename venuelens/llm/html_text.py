"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalized by its proportion of links. The container with the highest sum
of child densities holds the article. The minimum density on the path from that container to the body is the threshold
for including additional regions.

Density alone cannot distinguish article text from prose in adverts or comments. Elements identified as boilerplate by
tag, role, class or id therefore count towards their ancestors' statistics but are never selected or rendered.
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby, takewhile

import pyarrow as pa
from pyspark.sql import Column

from venuelens.llm.batches import text_udf, sanitize_text
from venuelens.session import register_module_by_value

register_module_by_value(__name__)

# HTML tags by category. All other tags are treated as inline.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_CONTAINER_TAGS = set("article body center div form main section td".split())
_EMPHASIS_TAGS = set("b big code em font i s small span strike strong tt u".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = set(
    "address blockquote caption dd details dl dt fieldset figcaption figure hr li ol p pre summary table th tr"
    " ul".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _CONTAINER_TAGS | _HEADING_TAGS | _TEXT_BLOCK_TAGS

# Open blocks that each start tag implicitly closes. Any block tag also closes paragraphs and headings.
_IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICIT_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in roles, class names and ids that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog footer header masthead menu nav navbar navigation newsletter notice pagination"
    " popup promo related search share sidebar social sponsor sponsored subscribe".split()
)
# Words after these modifiers describe what an element has or lacks rather than what it is, e.g. 'page-with-sidebar'.
_MODIFIER_WORDS = {"has", "no", "with", "without"}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits. Eight significant digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_BYTE_ORDER_MARK = "\ufeff"


def extract_main_text(html: Column | str) -> Column:
    """Extract each page's article text as blocks in document order, separated by blank lines. Requires no shuffle.

    Character references are decoded, and whitespace within a block, including line breaks, is collapsed to one space.
    Malformed and arbitrarily nested markup is supported. References outside the Unicode range become U+FFFD, and a
    leading byte order mark is stripped. Null pages and pages without an article return an empty string.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page) for page in pages.to_pylist()], pa.string()
        )

    return text_udf(lambda: extract_batch, "string")(sanitize_text(html))


def extract_page_text(html: str) -> str:
    """Extract the main text of a single page. See ``extract_main_text``."""
    parser = _TreeBuilder()
    parser.feed(
        _LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix(_BYTE_ORDER_MARK))
    )
    parser.close()
    _compute_density_stats(parser.elements)
    return "\n\n".join(
        block
        for region in _select_content_regions(parser.elements[0])
        for block in _blocks(region)
    )


@dataclass(eq=False, repr=False)
class _Element:
    """A DOM node with counts aggregated over its descendants. Tag and link counts also include the node itself."""

    tag: str
    parent: "_Element | None"
    furniture: bool = False
    heads_article: bool = False
    is_link: bool = False
    content: list = field(default_factory=list)
    characters: int = 0
    link_characters: int = 0
    tags: int = 1
    links: int = 0
    headline: bool = False
    density: float = 0.0
    density_sum: float = 0.0
    densest: "_Element | None" = None


class _TreeBuilder(HTMLParser):
    """HTML parser that collects visible elements in document order, starting with a synthetic body as the root."""

    def __init__(self):
        super().__init__()
        body = _Element("body", None)
        self.elements = [body]
        self._current = body
        self._blocks = [body]
        # _open maps each tag to the block stack depths recorded just after its open elements started.
        self._open, self._unseen = defaultdict(list), None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        # Hidden blocks can also be closed implicitly, but a block inside e.g. a button must not close anything outside it.
        while tag in _BLOCK_TAGS and (
            not self._unseen or self._current is self._blocks[-1]
        ):
            open_tag = self._blocks[-1].tag
            if (
                open_tag != "p"
                and open_tag not in _HEADING_TAGS
                and open_tag not in _IMPLICIT_END_TAGS.get(tag, ())
            ):
                break
            self.handle_endtag(open_tag)
        attributes = {name: value or "" for name, value in attrs}
        labels = _get_boilerplate_labels(tag, attributes)
        is_article_header = labels == {"header"} and bool(self._open["article"])
        element = _Element(
            tag,
            self._current,
            bool(labels),
            is_article_header,
            tag == "a" and "href" in attributes,
        )
        is_visible = not (
            self._unseen or tag in _INVISIBLE_TAGS or _is_hidden(attributes)
        )
        if is_visible:
            self._current.content.append(element)
            self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._current, self._unseen = element, (
                None if is_visible else self._unseen or element
            )
            if tag in _BLOCK_TAGS:
                self._blocks.append(element)
            self._open[tag].append(len(self._blocks))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its descendants.

        As in browsers, an emphasis end tag does not close a block, and an unmatched </br> or </p> still splits the text.
        """
        depths = self._open[tag]
        if tag in ("br", "p") and not depths:
            self.handle_starttag(tag, [])
        n_open = len(depths)
        if (
            n_open
            and depths[-1] < len(self._blocks)
            and tag in _EMPHASIS_TAGS
            and not self._unseen
        ):
            return
        while n_open and len(depths) == n_open:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag].pop()
            if closed is self._blocks[-1]:
                self._blocks.pop()
            if closed is self._unseen:
                self._unseen = None

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._current.content.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse '<![' as the start of a comment, as browsers do. The base method raises on most marked sections."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        """Discard any truncated trailing tag or comment and finish parsing."""
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()


def _get_boilerplate_labels(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return an element's boilerplate labels. Headings and links are skipped because their ids just repeat their text."""
    labels = {tag} if tag in _BOILERPLATE_TAGS or tag == "form" else set()
    if attributes and tag in _BLOCK_TAGS and tag not in _HEADING_TAGS:
        for name in " ".join(
            attributes.get(key, "") for key in ("class", "id", "role")
        ).split():
            words = takewhile(
                lambda word: word not in _MODIFIER_WORDS,
                map(str.lower, _NAME_WORD_PATTERN.findall(name)),
            )
            labels |= _BOILERPLATE_WORDS.intersection(words)
    return labels


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )


def _compute_density_stats(elements: list[_Element]) -> None:
    """Populate counts, densities, density sums and each subtree's container with the highest sum, bottom-up."""
    body = elements[0]
    direct_char_counts = [
        sum(len(item.strip()) for item in element.content if isinstance(item, str))
        for element in elements
    ]
    bottom_up = list(zip(reversed(elements), reversed(direct_char_counts), strict=True))
    for element, n_chars in bottom_up:
        element.characters += n_chars
        element.headline |= element.tag in ("h1", "main")
        if element.is_link:
            element.link_characters, element.links = (
                element.characters,
                element.links + 1,
            )
        if parent := element.parent:
            parent.characters += element.characters
            parent.link_characters += element.link_characters
            parent.tags += element.tags
            parent.links += element.links
            parent.headline |= element.headline
    for element, n_chars in bottom_up:
        element.density = _composite_text_density(
            element.characters,
            element.link_characters,
            element.tags - 1,
            element.links,
            body,
        )
        # Text directly inside a container counts as an additional child.
        element.density_sum += (
            _composite_text_density(n_chars, 0, 1, 0, body)
            if element.tag in _CONTAINER_TAGS
            else 0
        )
        if element.tag in _CONTAINER_TAGS and (
            not element.densest or element.density_sum > element.densest.density_sum
        ):
            element.densest = element
        element.furniture = (
            element.furniture
            and not _wraps_page(element, body)
            or _is_link_list(element)
        )
        if (parent := element.parent) and not element.furniture:
            parent.density_sum += element.density
            if element.densest and (
                not parent.densest
                or element.densest.density_sum >= parent.densest.density_sum
            ):
                parent.densest = element.densest


def _composite_text_density(
    n_chars: int, n_link_chars: int, n_tags: int, n_links: int, body: _Element
) -> float:
    """Compute composite text density. Zero counts are clamped to one when used in a divisor or logarithm base."""
    if not n_chars:
        return 0.0
    n_tags, n_links = max(n_tags, 1), max(n_links, 1)
    link_weight = n_chars / max(n_chars - n_link_chars, 1) * n_link_chars
    log_base = math.log(
        link_weight + max(body.link_characters, 1) / body.characters * n_chars + math.e
    )
    return (
        n_chars
        / n_tags
        * math.log(max(n_chars / max(n_link_chars, 1) * n_tags / n_links, 1), log_base)
    )


def _wraps_page(element: _Element, body: _Element) -> bool:
    """Check whether an element wraps the whole article, as forms and elements named e.g. 'with-sidebar' can."""
    if element.tag in ("article", "main"):
        return element.headline
    return (
        element.tag not in _BOILERPLATE_TAGS
        and element.headline
        and 2 * element.characters > body.characters
    )


def _is_link_list(element: _Element) -> bool:
    """Check whether an element is an unlabelled navigation menu, based on its link density."""
    is_mostly_links = (
        element.links > 2 and 5 * element.link_characters > 4 * element.characters
    )
    return (
        is_mostly_links
        and element.tag in ("div", "ol", "table", "td", "ul")
        and not element.headline
    )


def _select_content_regions(body: _Element) -> list[_Element]:
    """Return the subtrees selected as main content, in document order."""
    path = [body.densest]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(element.density for element in path)
    # Prefer the enclosing article, since the densest section may be only part of it.
    main = next((element for element in path if element.tag == "article"), path[0])
    main_containers = {
        main,
        main.parent,
        *(element for element in path if element.tag == "main"),
    }
    regions = []
    stack = [(body, False)]
    path_elements = set(path)
    while stack:
        element, is_near_main = stack.pop()
        is_near_main |= element in main_containers
        is_wrapper = element.densest not in (None, element) and element.tag not in (
            "article",
            "section",
        )
        if element is not main and (element in path_elements or is_wrapper):
            children = reversed(_group_children(element, body))
            stack += [
                (child, is_near_main)
                for child in children
                if not child.furniture and child.density >= threshold
            ]
        elif is_near_main or not _is_plain_container(element):
            regions.append(element)
    return regions


def _group_children(element: _Element, body: _Element) -> list[_Element]:
    """Return an element's children, wrapping each run of text nodes and inline elements in a synthetic paragraph."""
    children = []
    for is_inline, items in groupby(element.content, _is_inline):
        children += (
            [_make_paragraph(list(items), element, body)] if is_inline else items
        )
    return children


def _is_inline(item: _Element | str) -> bool:
    return isinstance(item, str) or item.tag not in _BLOCK_TAGS and not item.densest


def _make_paragraph(content: list, parent: _Element, body: _Element) -> _Element:
    n_chars = n_link_chars = n_tags = n_links = 0
    for item in content:
        if isinstance(item, str):
            n_chars += len(item.strip())
        else:
            n_chars = n_chars + item.characters
            n_link_chars = n_link_chars + item.link_characters
            n_tags = n_tags + item.tags
            n_links = n_links + item.links
    return _Element(
        "p",
        parent,
        content=content,
        density=_composite_text_density(n_chars, n_link_chars, n_tags, n_links, body),
    )


def _is_plain_container(element: _Element) -> bool:
    """Check for a layout container with no child tags. Away from the article, it is treated as an unlabelled footer."""
    return element.tag in ("center", "div", "td") and element.tags == 1


def _extract_headings(header: _Element) -> list[_Element]:
    """Return the headings in an article's header, excluding bylines, dates and buttons."""
    headings, stack = [], header.content[::-1]
    while stack:
        item = stack.pop()
        if isinstance(item, str) or item.furniture and not item.heads_article:
            continue
        if item.tag in _HEADING_TAGS:
            headings.append(item)
        else:
            stack += reversed(item.content)
    return headings


def _blocks(region: _Element) -> list[str]:
    blocks, stack = [[]], [region]
    while stack:
        item = stack.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            blocks[-1].append(item)
        elif item.furniture and item.heads_article:
            stack += [None, *reversed(_extract_headings(item))]
        elif item.tag in _BLOCK_TAGS:
            stack += [None] if item.furniture else [None, *reversed(item.content), None]
        else:
            stack += [" "] if item.tag == "br" else reversed(item.content)
    return [
        text for block in blocks if block and (text := " ".join("".join(block).split()))
    ]
