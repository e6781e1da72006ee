"""A lenient HTML parser that preserves a page's block structure and visible text."""

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# HTML tags grouped by their effect on text. All other tags are inline and produce no node.
PROSE_TAGS = {"p", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "li", "dt", "dd"}
CONTAINER_TAGS = {
    *(
        "address",
        "article",
        "aside",
        "caption",
        "center",
        "details",
        "dialog",
        "div",
        "dl",
    ),
    *(
        "fieldset",
        "figcaption",
        "figure",
        "footer",
        "form",
        "h1",
        "header",
        "hgroup",
        "legend",
    ),
    *(
        "main",
        "menu",
        "nav",
        "ol",
        "section",
        "summary",
        "table",
        "td",
        "th",
        "tr",
        "ul",
    ),
}
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
RAW_TEXT_TAGS = {"script", "style"}
INVISIBLE_TAGS = RAW_TEXT_TAGS | {
    *(
        "audio",
        "button",
        "canvas",
        "iframe",
        "noframes",
        "noscript",
        "object",
        "select",
        "svg",
    ),
    *("template", "textarea", "title", "video"),
}
# Optional end tags: start tag -> (tags it implicitly closes, scope tags that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
# Words that mark a class such as ``has-sidebar`` as a modifier rather than the element's role.
CLASS_MODIFIERS = {"has", "with", "without", "no", "enabled", "layout"}
TEXT_NODE_TAG = "#text"
# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
MAX_DEPTH = 100

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])\d{3,}\b")
WORD_BREAK_PATTERN = re.compile(r"[\W_]+|(?<=[a-z])(?=[A-Z]|\d\b)")
END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE) for tag in INVISIBLE_TAGS
}
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*+\d{8,};?|&#0{99,};?")


class TextBlock(NamedTuple):
    """A contiguous block of text, with its index in the page and the length of its link text."""

    place: int
    text: str
    linked: int
    is_heading: bool = False


@dataclass(eq=False)
class Node:
    """An element, or a text node (``TEXT_NODE_TAG``) holding any number of consecutive blocks."""

    tag: str
    classes: str = ""
    names: str = ""
    children: list["Node"] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.children))


def parse_html(page: str) -> Node:
    """Parse a page into a tree of elements with text. Tolerates malformed or truncated markup."""
    builder = _TreeBuilder()
    pos = 0
    unclosed_tags = set()
    while markup := MARKUP_PATTERN.search(page, pos):
        if markup.start() > pos:
            builder.add_text(page[pos : markup.start()])
        pos = markup.end()
        closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag not in INVISIBLE_TAGS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/") and tag not in unclosed_tags:
            end_match = END_TAG_PATTERNS[tag].search(page, pos)
            if end_match or tag in RAW_TEXT_TAGS:
                pos = end_match.end() if end_match else len(page)
            else:
                unclosed_tags.add(tag)
    builder.add_text(page[pos:])
    return builder.finish()


class _TreeBuilder:
    """Builds the node tree, tracking the stack of open elements and the current block's text."""

    def __init__(self) -> None:
        self._open = [Node("body")]
        self._pieces: list[str] = []
        self._linked = self._n_blocks = 0
        self._in_link = self._after_break = False

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
        self._pieces.append(text)
        self._linked += self._in_link * len(text)
        self._after_break &= text.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if self._open[-1].tag == "p" or self._open[-1].tag in HEADING_TAGS:
                self._close()
            if tag in IMPLIED_END_TAGS:
                self._close_nearest(*IMPLIED_END_TAGS[tag])
            if len(self._open) == MAX_DEPTH:
                self._close()
            self._open.append(
                _create_element(tag, attributes) if attributes else Node(tag)
            )
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close_nearest(HEADING_TAGS if tag in HEADING_TAGS else {tag})
        self._in_link &= tag != "a" and tag not in BLOCK_TAGS

    def finish(self) -> Node:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        return self._open[0]

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._add_blocks(
                [TextBlock(self._n_blocks, text, min(self._linked, len(text)))]
            )
            self._n_blocks += 1
        self._pieces, self._linked, self._after_break = [], 0, False

    def _add_blocks(self, blocks: list[TextBlock]) -> None:
        siblings = self._open[-1].children
        if not siblings or siblings[-1].tag != TEXT_NODE_TAG:
            siblings.append(Node(TEXT_NODE_TAG))
        siblings[-1].blocks += blocks

    def _close_nearest(self, tags: set[str], scope_tags: set[str] | tuple = ()) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in scope_tags:
                return
            if self._open[depth].tag in tags:
                while len(self._open) > depth:
                    self._close()
                return

    def _close(self) -> None:
        node = self._open.pop()
        is_text_only = len(node.children) == 1 and node.children[0].tag == TEXT_NODE_TAG
        if is_text_only and node.tag in HEADING_TAGS:
            [text_node] = node.children
            text_node.blocks = [
                block._replace(is_heading=True) for block in text_node.blocks
            ]
        if is_text_only and node.tag in PROSE_TAGS and not node.names:
            self._add_blocks(node.children[0].blocks)
        elif node.children:
            self._open[-1].children.append(node)


def _create_element(tag: str, attributes: str) -> Node:
    """Create a node with its classes, tokenising its class, id and role attributes into ``names``.

    Serial numbers, as in ``post-1234``, are stripped because they vary between pages.
    """
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    classes, *id_and_role = (
        SERIAL_NUMBER_PATTERN.sub("", attrs.get(name, ""))
        for name in ("class", "id", "role")
    )
    names = ["hidden"] * is_hidden
    for identifier in " ".join([classes, *id_and_role]).split():
        words = WORD_BREAK_PATTERN.sub(" ", identifier).lower().split()
        names += words if CLASS_MODIFIERS.isdisjoint(words) else ["".join(words)]
    return Node(tag, " ".join(classes.split()), " ".join(names))
