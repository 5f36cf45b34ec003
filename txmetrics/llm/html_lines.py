"""Convert HTML to text, with one line per block and blank lines at container boundaries."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate
from typing import NamedTuple

_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript template iframe".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address blockquote br caption dd dl dt figcaption figure hr li ol p pre summary tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    """article aside body center details dialog div footer form header main nav section table td th
    """.split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select svg".split())

# Keywords in a class, id or role attribute that mark an element as non-article content.
_COMMENT_KEYWORDS = frozenset(
    "comment comments commentlist discussion replies reply".split()
)
_HEADER_KEYWORDS = frozenset("header masthead".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs complementary
    consent contentinfo cookie cookies copyright footer menu modal nav navbar navigation newsletter
    notice pagination popup promo related share sidebar social sponsor sponsored subscribe toolbar
    """.split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>? |
    <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# A class like `has-sidebar` or `tag-social` says what an element has, not what it is.
_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integer strings with thousands of digits, and a code point needs at most seven.
_DECIMAL_CHAR_REF = re.compile("&#0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """A block's text, weighted by the number of characters that count as article content.

    `heading` is the heading tag, if the block is a heading. Lines have the same `nesting` hash if
    all their ancestor containers have the same tags and classes.
    """

    text: str = ""
    weight: int = 0
    is_link: bool = False
    heading: str = ""
    nesting: int = 0


class _TextNode(NamedTuple):
    """The text that follows a tag."""

    tag: str
    text: str = ""
    in_link: bool = False
    heading: str = ""
    nesting: int = 0


class _Element(NamedTuple):
    """A classified element and the half-open range [start, end) of text nodes it spans."""

    role: str
    start: int
    end: int


def extract_lines(html: str) -> list[Line]:
    """Extract a page's text lines, excluding scripts and elements marked up as boilerplate.

    No blank lines are inserted within an explicitly marked-up article. Its boundaries are treated
    like any container's and the text outside it is retained, so the main text may start before
    it, end after it or lie elsewhere.
    """
    nodes, elements = _parse(html)
    boilerplate_mask = _build_coverage_mask(
        _find_boilerplate(nodes, elements), len(nodes)
    )
    articles = _find_article_elements(nodes, elements, boilerplate_mask)
    article_mask = _build_coverage_mask(articles, len(nodes))

    lines = []
    block = []
    last_tag = ""
    n_blanks = 0
    in_article = False
    for i, node in enumerate(nodes):
        if article_mask[i] != article_mask[i - 1] or node.tag in _BLOCK_TAGS:
            if line := _build_line(block, trusted=article_mask[i - 1]):
                lines += [line] if in_article else [*[Line()] * n_blanks, line]
                last_tag = ""
                n_blanks = 0
                in_article = article_mask[i - 1]
            block = []
            in_article = in_article and article_mask[i]
            if not (boilerplate_mask[i] or boilerplate_mask[i - 1]):
                n_blanks += (
                    node.tag in _CONTAINER_TAGS or last_tag not in _PARAGRAPH_TAGS
                )
                last_tag = node.tag
        if node.text and not boilerplate_mask[i]:
            block.append(node)
    return lines


def _build_line(block: list[_TextNode], trusted: bool) -> Line | None:
    """Join a block's text nodes into a weighted line, or return None if there is no text.

    Unless `trusted` (inside a marked-up article), link-heavy blocks and stray `<` have no weight.
    """
    text = " ".join("".join(node.text for node in block).split())
    if not text:
        return None
    link_length = sum(len(node.text.strip()) for node in block if node.in_link)
    heading = block[0].heading
    nesting = block[0].nesting
    is_link = 2 * link_length > len(text) and heading != "h1"
    weight = 0 if is_link else len(text) - text.count("<")
    return Line(text, len(text) if trusted else weight, is_link, heading, nesting)


def _iter_tags(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (name, is_end_tag, attributes, following text) for each tag.

    Comments, declarations and the start of the page are yielded with an empty name.
    """
    name = ""
    is_end_tag = False
    attributes = ""
    position = 0
    while match := _MARKUP.search(html, position):
        yield name, is_end_tag, attributes, html[position : match.start()]
        name = (match[2] or "").lower()
        is_end_tag = bool(match[1])
        attributes = match[3] or ""
        position = match.end()
        if name in _RAW_TEXT_TAGS and not is_end_tag and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{name}[\s/>]", re.IGNORECASE).search(
                html, position
            )
            position = end_tag.start() if end_tag else len(html)
    yield name, is_end_tag, attributes, html[position:]


def _parse(html: str) -> tuple[list[_TextNode], list[_Element]]:
    """Parse HTML into text nodes and classified elements.

    Unclosed elements end with their parent, and unmatched end tags only break the line.
    """
    nodes = []
    elements = []
    stack = []
    depth = Counter()
    nesting_hashes, heading = [0], ""

    def close_element(name: str) -> None:
        while stack:
            tag, role, start = stack.pop()
            depth[tag] -= 1
            if tag in _CONTAINER_TAGS:
                nesting_hashes.pop()
            if role:
                elements.append(_Element(role, start, len(nodes)))
            if tag == name:
                return

    def open_element(name: str, canonical_tag: str, raw_attributes: str) -> None:
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attributes)
        }
        stack.append((canonical_tag, _classify_element(name, attributes), len(nodes)))
        depth[canonical_tag] += 1
        if name in _CONTAINER_TAGS:
            nesting_hashes.append(
                hash((nesting_hashes[-1], name, attributes.get("class")))
            )

    for name, is_end_tag, raw_attributes, text in _iter_tags(html):
        canonical_tag = "h1" if name in _HEADING_TAGS else name
        if is_end_tag:
            if depth[canonical_tag]:
                close_element(canonical_tag)
        elif name:
            if depth["p"] and name in _BLOCK_TAGS and name != "br":
                close_element("p")
            if name in _SIBLING_CLOSED_TAGS and stack and stack[-1][0] == name:
                close_element(name)
            if name not in _VOID_TAGS and not (
                name == "svg" and raw_attributes.endswith("/")
            ):
                open_element(name, canonical_tag, raw_attributes)
        if "&" in text:
            text = unescape(_DECIMAL_CHAR_REF.sub(r"&#\1", text))
        heading = (heading or name) if depth["h1"] else ""
        nodes.append(_TextNode(name, text, depth["a"] > 0, heading, nesting_hashes[-1]))
    close_element("")
    return [*nodes, _TextNode("body")], elements


def _classify_element(name: str, attributes: dict[str, str]) -> str:
    """Return an element's role based on its tag and attributes.

    `furniture` is always dropped. `suspect` and `header` are dropped unless they wrap the article,
    and `header` is also kept when inside it.
    """
    if name in ("html", "body"):
        return ""
    identifiers = " ".join(
        attributes[key] for key in ("class", "id", "role") if key in attributes
    )
    # A heading's id is derived from its text, so it may contain arbitrary words.
    identifiers = attributes.get("class", "") if name in _HEADING_TAGS else identifiers
    words = {
        word.lower() for word in _NAME_PART.findall(_MODIFIER.sub("", identifiers))
    }
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    if name == "main" or attributes.get("role") == "main":
        return "main"
    if (
        is_hidden
        or name in _BOILERPLATE_TAGS
        or (words & _COMMENT_KEYWORDS and name != "span")
    ):
        return "furniture"
    if name == "form" or words & _BOILERPLATE_KEYWORDS:
        return "suspect"
    if name == "header" or words & _HEADER_KEYWORDS:
        return "header"
    return "article" if name == "article" else ""


def _build_coverage_mask(elements: list[_Element], n_nodes: int) -> list[bool]:
    """Return a boolean mask of the text nodes that lie within any of the elements."""
    deltas = [0] * n_nodes
    for _, start, end in elements:
        deltas[start] += 1
        deltas[end] -= 1
    return [depth > 0 for depth in accumulate(deltas)]


def _find_boilerplate(
    nodes: list[_TextNode], elements: list[_Element]
) -> list[_Element]:
    content_mask = _build_coverage_mask(
        [x for x in elements if x.role in ("article", "main")], len(nodes)
    )
    text_offsets = [
        0,
        *accumulate(0 if node.in_link else len(node.text.strip()) for node in nodes),
    ]
    title_counts = [0, *accumulate(node.tag in ("h1", "article") for node in nodes)]
    main_counts = [0, *accumulate(node.tag == "main" for node in nodes)]

    def is_boilerplate(role: str, start: int, end: int) -> bool:
        if role == "furniture" or role in ("article", "main"):
            return role == "furniture"
        has_most_text = 2 * (text_offsets[end] - text_offsets[start]) > text_offsets[-1]
        wraps_article = main_counts[end] > main_counts[start] or (
            has_most_text and title_counts[end] > title_counts[start]
        )
        return not wraps_article and not (role == "header" and content_mask[start])

    return [element for element in elements if is_boilerplate(*element)]


def _find_article_elements(
    nodes: list[_TextNode], elements: list[_Element], boilerplate_mask: list[bool]
) -> list[_Element]:
    """Return the `article` elements, falling back to `main` if they are absent or only teasers."""
    text_lengths = (
        0 if is_boilerplate else len(node.text.strip())
        for node, is_boilerplate in zip(nodes, boilerplate_mask)
    )
    text_offsets = [0, *accumulate(text_lengths)]
    for role in ("article", "main"):
        candidates = [
            x
            for x in elements
            if x.role == role and text_offsets[x.end] > text_offsets[x.start]
        ]
        candidate_mask = _build_coverage_mask(candidates, len(nodes))
        has_title = any(
            node.tag == "h1"
            for node, in_candidate in zip(nodes, candidate_mask)
            if in_candidate
        )
        candidate_length = sum(
            text_offsets[x.end] - text_offsets[x.start] for x in candidates
        )
        if candidates and (
            role == "main" or has_title or 3 * candidate_length >= text_offsets[-1]
        ):
            return candidates
    return []
