"""Splits an HTML page into blocks of visible text and records each block's position in the DOM."""

import html
import re
from collections import Counter
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <[!?][^>]*>?
      | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Numeric character references too long for Python to parse.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")
_NAME_PARTS_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements that are implicitly closed by the next start tag with the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg".split()
)
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising aside banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# Keywords that mark a header as part of the article, as in "post-header".
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# Prefixes of modifier classes such as "has-sidebar", which do not identify the element's role.
_MODIFIER_CLASS_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")


class Block(NamedTuple):
    """A run of text between block-level tags, with character references decoded and whitespace collapsed."""

    text: str
    # Space-separated tags seen since the previous block.
    tags: str
    # The number of enclosing boilerplate elements, such as menus; whether the block is inside the page's main
    # element; and the id of the enclosing article element, or 0.
    furniture: int
    in_main: bool
    article: int
    # The containing element's tag name, and a position key that is the same on all pages sharing a template.
    element: str
    slot: str
    link_share: float
    # The id of that element's parent within the page, and the parent's nesting depth.
    parent: int
    parent_depth: int
    # Depth of the lowest common ancestor of this block and the previous one.
    shared_depth: int


class _Element(NamedTuple):
    name: str
    token: str
    number: int
    # Depth of the nearest block-level element, which may be this one.
    block_depth: int
    in_link: bool
    furniture: int
    in_main: bool
    article: int


def blocks_of(page: str) -> list[Block]:
    """Parse a page into blocks, in order. Accepts any text: unmatched end tags are ignored, missing ones implied."""
    parser = _BlockParser()
    parts = _MARKUP_PATTERN.split(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", page))
    parser.add_text(parts[0])
    for is_end_tag, name, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if is_end_tag:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks the stack of open elements and collects text blocks while a page is parsed."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [
            _Element("", "", 0, 0, in_link=False, furniture=0, in_main=False, article=0)
        ]
        self._open_names: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags: list[str] = []
        self._elements = self._link_size = self._shared_depth = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        current = self._stack[-1]
        if current.furniture <= self._stack[current.block_depth].furniture:
            self._pieces.append(text := html.unescape(text))
            self._after_break = self._after_break and text.isspace()
            if current.in_link:
                self._link_size += len(text.strip())

    def open(self, name: str, attributes: str) -> None:
        if name == "br":
            # Two consecutive line breaks render as a blank line, so treat them as a paragraph boundary.
            if self._after_break:
                self.end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif name not in _INLINE_TAGS:
            self.end_block()
            if self._open_names["p"]:
                self.close("p")
        if name in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].name == name:
            self.close(name)
        parent = self._stack[-1]
        attr_values = (
            {
                key.lower(): "".join(value_groups)
                for key, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            if attributes
            else {}
        )
        token = ".".join([f"<{name}", *attr_values.get("class", "").split()])
        self._tags.append(token)
        if name not in _VOID_TAGS and not (name == "svg" and attributes.endswith("/")):
            self._elements += 1
            self._open_names[name] += 1
            is_main = "main" in (name, attr_values.get("role"))
            element = _Element(
                name,
                token,
                self._elements,
                block_depth=(
                    parent.block_depth if name in _INLINE_TAGS else len(self._stack)
                ),
                in_link=parent.in_link or "href" in attr_values,
                furniture=(
                    0
                    if is_main
                    else parent.furniture + _is_boilerplate(name, attr_values, parent)
                ),
                in_main=is_main or parent.in_main,
                article=self._elements if name == "article" else parent.article,
            )
            self._stack.append(element)

    def close(self, name: str) -> None:
        if name not in _INLINE_TAGS:
            self.end_block()
        while self._open_names[name]:
            if self._stack[-1].name not in _INLINE_TAGS:
                self.end_block()
            closed_name = self._stack.pop().name
            self._open_names[closed_name] -= 1
            if closed_name == name:
                break
        self._shared_depth = min(self._shared_depth, len(self._stack) - 1)
        self._tags.append(f"</{name}")

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            depth = self._stack[-1].block_depth
            element = self._stack[depth]
            parent = self._stack[max(depth - 1, 0)]
            self.blocks.append(
                Block(
                    text=text,
                    tags=" ".join(self._tags),
                    furniture=element.furniture,
                    in_main=element.in_main,
                    article=element.article,
                    element=element.name,
                    slot=f"{depth}{parent.token}{element.token}",
                    link_share=self._link_size / len(text),
                    parent=parent.number,
                    parent_depth=depth - 1,
                    shared_depth=self._shared_depth,
                )
            )
            self._tags, self._shared_depth = [], depth
        self._pieces, self._link_size = [], 0


def _is_boilerplate(name: str, attributes: dict[str, str], parent: _Element) -> bool:
    """Check whether an element's tag or attributes mark it as boilerplate rather than article content."""
    keywords = {name}
    if attributes and name not in ("html", "body"):
        if "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", ""):
            return True
        labels = " ".join(
            attributes.get(key, "") for key in ("class", "id", "role")
        ).split()
        label_text = " ".join(
            label for label in labels if not label.startswith(_MODIFIER_CLASS_PREFIXES)
        )
        keywords.update(
            part.lower() for part in _NAME_PARTS_PATTERN.findall(label_text)
        )
    is_site_header = (
        "header" in keywords
        and keywords.isdisjoint(_ARTICLE_KEYWORDS)
        and not (parent.in_main or parent.article)
    )
    return (
        is_site_header
        or name in _BOILERPLATE_TAGS
        or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
    )
