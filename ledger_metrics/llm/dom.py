"""Parse HTML into a simplified DOM tree of block elements, with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

TEXT = "#text"
CONTENT = "content"

# HTML tag categories.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
PARAGRAPH_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split()
)
CONTROL_TAGS = frozenset(("button", "input", "select", "textarea"))

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in tags, classes, ids and roles, grouped by the page section they usually indicate.
HINT_WORDS = {
    CONTENT: "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination toolbar",
    "header": "banner head header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adsbygoogle adslot advert advertisement promo promoted sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "social": "follow share sharing social tags",
    "comments": "comment comments discussion disqus replies reply respond responses thread",
}
_HINT_BY_WORD = {
    word: hint for hint, words in HINT_WORDS.items() for word in words.split()
}
# Class names containing these words (e.g. has-sidebar) describe page state rather than a section.
STATE_WORDS = frozenset(
    "category closed enabled free has layout no open tag with without".split()
)

# Boilerplate phrases typical of notices, ads, forms and comment threads.
_BOILERPLATE_PHRASES = re.compile(
    r"©|\b(?:cookies?|privacy|subscribe|newsletter|sign (?:in|up)|log in|advertisement|sponsored"
    r"|share (?:this|on)|read more|related|comments?|reply|wrote|says)\b",
    re.IGNORECASE,
)
_BOILERPLATE_PHRASE_CHARS = 200


@dataclass(slots=True)
class Node:
    """A DOM element or text block.

    `names` holds an element's class, id and role values, and `hints` the page sections its markup
    suggests. Counts are aggregated over the node's subtree; `stock_blocks` counts short text
    blocks that contain a boilerplate phrase.
    """

    tag: str
    parent: int
    names: str = ""
    hints: frozenset[str] = frozenset()
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    controls: int = 0
    stock_blocks: int = 0
    blocks: int = 0


@dataclass(frozen=True)
class Page:
    """A parsed page: its title and its nodes in document order (parents before children)."""

    nodes: list[Node]
    title: str

    @classmethod
    def parse(cls, html: str) -> "Page":
        builder = _TreeBuilder()
        # HTMLParser fails on unknown marked sections, which browsers treat as comments,
        # and on character references with thousands of digits.
        builder.feed(
            re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", html).replace("<![", "<!-[")
        )
        builder.close()
        for node in reversed(builder.nodes[1:]):
            parent = builder.nodes[node.parent]
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.controls += node.controls
            parent.stock_blocks += node.stock_blocks
            parent.blocks += node.blocks
        return cls(builder.nodes, " ".join(builder.title.split()))


@dataclass(slots=True)
class _OpenElement:
    tag: str
    node: int
    is_unseen: bool
    is_link: bool


class _TreeBuilder(HTMLParser):
    """DOM tree builder that tolerates missing, unmatched and misnested end tags."""

    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", parent=0)]
        self.title = ""
        self._open = [_OpenElement("", 0, is_unseen=False, is_link=False)]
        self._open_tags = Counter()
        self._pieces, self._link_chars = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            tags_to_close = ("p", *IMPLIED_END_TAGS.get(tag, ()))
            while (open_tag := self.nodes[self._open[-1].node].tag) in tags_to_close:
                self.handle_endtag(open_tag)
        parent, attributes = self._open[-1], dict(attrs)
        self.nodes[parent.node].controls += tag in CONTROL_TAGS
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_text()
            return
        names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        node_index = parent.node
        hints = _extract_hints(f"{tag} {names}")
        if tag in BLOCK_TAGS or hints and self._is_between_paragraphs():
            self._end_text()
            node_index = self._add(tag, names=names, hints=hints)
        is_hidden = parent.is_unseen or tag in NON_TEXT_TAGS or _is_hidden(attributes)
        is_link = parent.is_link or tag == "a" and "href" in attributes
        self._open.append(_OpenElement(tag, node_index, is_hidden, is_link))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._end_text()
        while self._open_tags[tag]:
            if self._open[-1].node != self._open[-2].node:
                self._end_text()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data):
        element = self._open[-1]
        if element.tag == "title" and not self._open_tags["svg"]:
            self.title += data
        elif not element.is_unseen and (self._pieces or not data.isspace()):
            self._pieces.append(data)
            self._link_chars += len(data.strip()) * element.is_link

    def close(self):
        # Discard leftover input that starts like markup: it is a truncated tag or comment.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            super().close()
        self._end_text()

    def _is_between_paragraphs(self) -> bool:
        in_paragraph = self.nodes[self._open[-1].node].tag in PARAGRAPH_TAGS
        return not in_paragraph and not self._pieces

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            is_boilerplate = len(text) <= _BOILERPLATE_PHRASE_CHARS and bool(
                _BOILERPLATE_PHRASES.search(text)
            )
            counts = {
                "chars": len(text),
                "link_chars": min(self._link_chars, len(text)),
            }
            self._add(
                TEXT, text=text, blocks=1, stock_blocks=int(is_boilerplate), **counts
            )
        self._pieces, self._link_chars = [], 0

    def _add(self, tag: str, **node_fields) -> int:
        self.nodes.append(Node(tag, self._open[-1].node, **node_fields))
        return len(self.nodes) - 1


@lru_cache(maxsize=4096)
def _extract_hints(names: str) -> frozenset[str]:
    hints = set()
    for name in names.split():
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        if not words & STATE_WORDS:
            hints.update(_HINT_BY_WORD[word] for word in words if word in _HINT_BY_WORD)
    return frozenset(hints)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
