"""Parses HTML into blocks of visible text and classifies each block from its markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple, Self

TEXT, HEADLINE, LINKS, FURNITURE = range(4)

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>])
        (?:[^<>]*+(?<=[\s"']/)> | .*?(?:</\1[^>]*>?|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(
    r"(?i)(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)"
)
# Python's int() raises ValueError on decimal strings with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{1000,};?")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = {
    *"blockquote caption dd dl dt figcaption figure li ol p pre ul".split(),
    *_HEADING_TAGS,
}
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = {
    *"address article body br center details div fieldset hr html main section summary".split(),
    *"table tbody td tfoot th thead tr".split(),
    *_PROSE_TAGS,
    *_BOILERPLATE_TAGS,
}
_INVISIBLE_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_ADVERT_NAMES = set("ad ads adsbygoogle advert advertisement adverts".split())
_BOILERPLATE_NAMES = _ADVERT_NAMES | set(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies copyright dialog disqus footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)


class Page(NamedTuple):
    """The text blocks of a page, in document order.

    Attributes:
        text: One line per block.
        roles: The role of each block: text, headline, mostly links, or boilerplate (``FURNITURE``).
        slots: The container id of each block. Blocks in the same container share an id.
        is_marked: Whether an ``<article>`` element delimits the main content.
    """

    text: str
    roles: list[int]
    slots: list[int]
    is_marked: bool


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: Self | None = None
    names: str = ""
    is_hidden: bool = False
    is_link: bool = False
    is_furniture: bool = False
    # The nearest block-level element, which may be this one.
    box: Self | None = None
    chars: int = 0
    blocks: int = 0
    cells: int = 0
    has_headline: bool = False
    has_landmark: bool = False
    is_prose: bool = False
    slot: int = 0


class _PageParser:
    """Stack-based HTML parser for a single page that tolerates unmatched and unclosed tags."""

    def __init__(self, markup: str) -> None:
        root = _Element("")
        root.box = root
        self.boxes, self.blocks = [root], []
        self._stack = [root]
        self._open = Counter()
        self._texts = []
        self._link_chars = 0
        position = 0
        for match in _TAG.finditer(markup):
            self._add_text(markup[position : match.start()])
            position = match.end()
            _, is_end_tag, tag, attributes = match.groups()
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(markup[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._stack[-1].is_hidden:
            self._texts.append(
                html.unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text))
            )
            if self._stack[-1].is_link:
                self._link_chars += len(self._texts[-1].strip())

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    (text, self._stack[-1].box, 2 * self._link_chars > len(text))
                )
            self._texts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag != "br" and self._stack[-1].box.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._end(self._stack[-1].box.tag)
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        values = {
            key.lower(): text.strip("\"'")
            for key, text in _ATTRIBUTE.findall(attributes)
        }
        parent = self._stack[-1]
        element = _Element(tag, parent.box, values.get("class", ""), box=parent.box)
        element.is_link = parent.is_link or tag == "a" and "href" in values
        element.is_hidden = (
            parent.is_hidden or tag in _INVISIBLE_TAGS or _is_hidden(values)
        )
        if tag in _BLOCK_TAGS:
            element.box = element
            element.is_furniture = tag in _BOILERPLATE_TAGS or _has_boilerplate_name(
                tag, values
            )
            self.boxes.append(element)
        elif not _ADVERT_NAMES.isdisjoint(element.names.lower().split()):
            element.is_hidden = True
        self._stack.append(element)
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open[tag] and (
            tag in _BLOCK_TAGS or tag == "a" or self._is_top_inline()
        ):
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _is_top_inline(self) -> bool:
        return self._stack[-1].tag not in _BLOCK_TAGS or self._stack[-1].is_hidden


def parse_page(markup: str) -> Page:
    """Extract visible text blocks, decoding character references and collapsing whitespace."""
    parser = _PageParser(markup)
    nodes, blocks = parser.boxes, parser.blocks
    _compute_element_stats(nodes, blocks)
    _assign_slots(nodes)
    article = _propagate_boilerplate(nodes)
    content_nodes = {article or nodes[0]}
    for node in nodes:
        if node.parent in content_nodes:
            content_nodes.add(node)

    def classify_block(node: _Element, is_link_heavy: bool) -> int:
        is_title = node.tag == "h1" and (article is not None or not node.is_furniture)
        if node not in content_nodes or node.is_furniture and not is_title:
            return FURNITURE
        return HEADLINE if is_title else LINKS if is_link_heavy else TEXT

    return Page(
        "\n".join(text for text, _, _ in blocks),
        [classify_block(node, is_link_heavy) for _, node, is_link_heavy in blocks],
        [node.slot for _, node, _ in blocks],
        article is not None and article.tag == "article",
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style", ""))
    )


def _has_boilerplate_name(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether the class, role or id contains a boilerplate keyword.

    For headings, "header" is ignored, and the id only counts if it consists entirely of boilerplate
    keywords, since it is often just a slug of the heading text.
    """
    if not attributes:
        return False
    tokens = _split_names(f"{attributes.get('class', '')} {attributes.get('role', '')}")
    id_tokens = _split_names(attributes.get("id", ""))
    if tag not in _HEADING_TAGS or id_tokens <= _BOILERPLATE_NAMES:
        tokens |= id_tokens
    if tag in _HEADING_TAGS:
        tokens.discard("header")
    return not tokens.isdisjoint(_BOILERPLATE_NAMES)


def _split_names(names: str) -> set[str]:
    return set(map(str.lower, _NAME_PART.findall(names)))


def _compute_element_stats(nodes: list[_Element], blocks: list[tuple]) -> None:
    """Aggregate character, block and cell counts over each element's subtree.

    Also flag subtrees that contain a headline or a landmark (the first h1, main or article).
    """
    for text, node, is_link_heavy in blocks:
        node.chars += 0 if is_link_heavy else len(text)
        node.blocks += 1
    for first_node in {node.tag: node for node in reversed(nodes)}.values():
        first_node.has_landmark = first_node.tag in ("h1", "main", "article")
    for node in reversed(nodes[1:]):
        node.has_headline |= node.tag == "h1"
        node.parent.chars += node.chars
        node.parent.blocks += node.blocks
        node.parent.cells += node.cells + (node.tag in ("td", "th"))
        node.parent.has_headline |= node.has_headline
        node.parent.has_landmark |= node.has_landmark


def _assign_slots(nodes: list[_Element]) -> None:
    """Assign each container a slot id, which its prose elements inherit.

    Data tables count as prose; layout tables do not. Siblings with the same tag share a slot if
    they are sections, have the same class, or each wrap a single block.
    """
    slot_ids: dict[tuple, int] = {}
    for index, node in enumerate(nodes[1:]):
        is_data_table = node.tag == "table" and node.blocks <= node.cells + 1
        node.is_prose = node.parent.is_prose or node.tag in _PROSE_TAGS or is_data_table
        can_merge = (
            node.names or node.tag == "section" or node.blocks == 1
        ) and not node.has_headline
        key = (node.parent.slot, node.tag, node.names, None if can_merge else index)
        node.slot = (
            node.parent.slot
            if node.is_prose
            else slot_ids.setdefault(key, len(slot_ids) + 1)
        )


def _propagate_boilerplate(nodes: list[_Element]) -> _Element | None:
    """Propagate the boilerplate flag to descendants and return the main content element, if any.

    An element that contains a landmark and most of the page's text is treated as a wrapper rather
    than boilerplate, regardless of its name. A nested article is treated as a user comment.
    """
    total_chars = content_chars = nodes[0].chars
    article_nodes = set()
    for node in nodes[1:]:
        is_wrapper = (
            node.tag in ("html", "body", "main")
            or node.tag == "article"
            and node.has_headline
        )
        if is_wrapper or node.has_landmark and 2 * node.chars > total_chars:
            node.is_furniture = False
        elif node.tag == "article" and node.parent in article_nodes:
            node.is_furniture = True
        if node.tag == "article" or node.parent in article_nodes:
            article_nodes.add(node)
        if node.is_furniture and not node.parent.is_furniture:
            content_chars -= node.chars
        node.is_furniture |= node.parent.is_furniture
    for tag in ("article", "main"):
        candidates = [
            node for node in nodes if node.tag == tag and not node.is_furniture
        ]
        best = max(
            candidates, key=lambda node: (node.has_headline, node.chars), default=None
        )
        if best and (
            best.has_headline or len(candidates) == 1 or 2 * best.chars >= content_chars
        ):
            return best
    return None
