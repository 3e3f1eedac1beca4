"""Tokenize a web page into block-level tags and the text blocks between them.

A token is a hash that includes the DOM path, so the same tag or text under a different path gets a different token.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe|template)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)"""
    r"|[!?][^>]*(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|style|hidden", re.IGNORECASE)

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Text structure elements and page layout elements.
FLOW_TAGS = HEADING_TAGS | set(
    "p pre blockquote address ul ol li dl dt dd figure figcaption table caption tbody tr th".split()
)
LAYOUT_TAGS = set(
    "body main article section div td center details summary fieldset hgroup".split()
)
BOILERPLATE_TAGS = set("nav menu header footer aside form dialog".split())
WIDGET_TAGS = set("button select label svg canvas video audio object".split())
BLOCK_TAGS = FLOW_TAGS | LAYOUT_TAGS | BOILERPLATE_TAGS
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that a start tag implicitly closes, in addition to <p>.
TERMS, CELLS = {"dt", "dd"}, {"td", "th"}
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": TERMS,
    "dd": TERMS,
    "td": CELLS,
    "th": CELLS,
    "tr": CELLS | {"tr"},
}
# Boilerplate indicators in a class, id or role. Some match as substrings, others only as whole words.
BOILERPLATE_NAME_PATTERN = re.compile(
    r"advert|banner|breadcrumb|comment(?!ary)|consent|cookie|disqus|footer|masthead|menu|navbar|navigation|newsletter"
    r"|pagination|popup|promo|sidebar|signup|sponsor|toolbar|topbar|widget"
    r"|\b(?:ad|ads|adv|adbox|adslot|adsbygoogle|aside|complementary|contentinfo|copyright|dialog|foot|gdpr|header"
    r"|login|modal|nav|notice|recommended|related|replies|reply|respond|search|share|sharing|side|social|subscribe)\b"
)
# Words that describe a container's type or position rather than its content.
GENERIC_CONTAINER_WORDS = set(
    "a area article articles bar block body bottom box btn button buttons container content entry form global google "
    "holder icon icons inline inner item items leave left link links list main module outer page panel post posts "
    "primary reader right secondary section site slot stories text this thread tools top unit user wrap wrapper".split()
)
# Elements whose class or id describes the content itself, such as heading anchors and table row styles.
CONTENT_NAMED_TAGS = HEADING_TAGS | {"caption", "tbody", "tr", "th"}


def _hash_token(label: str, parent_token: int) -> int:
    """Hash a label to an even token that fits in a signed long. ``token + 1`` is reserved for the end tag."""
    return xxh3_64_intdigest(label.encode(), parent_token) >> 2 << 1


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element, with the ``token`` of its start tag.

    ``marked`` means its tag or an entire class, id or role identifies it as boilerplate. ``suspect`` needs only a
    partial match, as in ``sidebar-blue``, which may be a false positive, as in ``side-effects``.
    ``n_blocks`` and ``n_chars`` cover all text in its subtree. ``n_unnamed`` counts children without a class or id.
    """

    tag: str
    token: int
    parent: "Element | None" = None
    named: bool = False
    marked: bool = False
    suspect: bool = False
    n_blocks: int = 0
    n_chars: int = 0
    n_unnamed: int = 0

    def lineage(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(eq=False, slots=True)
class Block:
    """Text between two block-level tags, with entities decoded and whitespace collapsed."""

    text: str
    token: int
    element: Element
    link_chars: int


@dataclass
class Page:
    """A page's tokens, elements and blocks in document order. The first element is always a synthetic root."""

    tokens: list[int] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def names_furniture(name: str) -> bool:
    """Return whether a name or heading refers only to boilerplate, e.g. ``ad-slot`` or ``12 comments``."""
    keywords = [
        word
        for word in _normalize_name(name).split()
        if word not in GENERIC_CONTAINER_WORDS
    ]
    return bool(keywords) and all(map(BOILERPLATE_NAME_PATTERN.search, keywords))


def _normalize_name(name: str) -> str:
    return re.sub(r"[\W\d_]+|(?<=[a-z])(?=[A-Z])", " ", name).lower()


def _classify_element(
    tag: str, attributes: str, in_code: bool = False
) -> tuple[str, bool, bool]:
    """Return an element's first class, id or role with digits removed, and its ``marked`` and ``suspect`` flags."""
    values = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    candidates = [] if in_code or tag in CONTENT_NAMED_TAGS else names
    candidates = [
        name
        for name in candidates
        if not re.match("(?:has|with|no|tag|category)-", name)
    ]
    hints = [
        name
        for name in candidates
        if BOILERPLATE_NAME_PATTERN.search(_normalize_name(name))
    ]
    is_hidden = "hidden" in values or re.search(
        r"display\s*:\s*none", values.get("style", "")
    )
    # A section's id is usually derived from its title.
    is_suspect = tag not in ("article", "main") and any(
        tag != "section" or name != values.get("id") for name in hints
    )
    is_boilerplate = bool(is_hidden) or any(map(names_furniture, hints))
    return re.sub(r"\d+", "", names[0]) if names else "", is_boilerplate, is_suspect


class _PageBuilder:
    """Builds a ``Page``, tolerating missing or unmatched end tags like a browser. Nesting depth is unlimited."""

    def __init__(self) -> None:
        self.current = Element("root", 0)
        self.page = Page([0], [self.current])
        self.n_open = Counter()
        self.pieces = []
        self.link_chars = 0
        self.in_link = False
        self.in_code = False
        self.muting: list[str] = []
        self.muted_in: Element | None = None

    def add_text(self, text: str) -> None:
        if not self.muting:
            self.pieces.append(text := html.unescape(text))
            self.link_chars += len(text.strip()) * self.in_link

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.page.tokens.append(
                    token := _hash_token(text, self.current.token + 1)
                )
                self.page.blocks.append(
                    Block(text, token, self.current, min(self.link_chars, len(text)))
                )
                self.current.n_blocks += 1
                self.current.n_chars += len(text)
            self.pieces, self.link_chars = [], 0

    def inline_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        """Handle an inline tag. Only <br> and <hr> end the block. Text in widgets and boilerplate spans is skipped."""
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
            return
        if tag == "a":
            self.in_link = not is_end and "href" in attributes.lower()
        elif tag == "code":
            self.in_code = not is_end
        if is_end:
            if tag in self.muting[:1]:
                self.muting.pop()
        elif tag != "html" and not attributes.endswith("/"):
            if tag in self.muting[:1]:
                self.muting.append(tag)
            elif not self.muting:
                if (
                    tag in WIDGET_TAGS
                    or RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
                    and self.describe(tag, attributes)[1]
                ):
                    self.muting, self.muted_in = [tag], self.current

    def describe(self, tag: str, attributes: str) -> tuple[str, bool, bool]:
        """Classify an element. In code blocks, names like ``comment`` are syntax highlighting, not boilerplate."""
        return _classify_element(
            tag,
            attributes,
            self.n_open["pre"] > 0 or self.in_code and tag not in BLOCK_TAGS,
        )

    def close_current(self) -> None:
        closed, self.current = self.current, self.current.parent
        self.page.tokens.append(closed.token + 1)
        self.n_open[closed.tag] -= 1
        if closed is self.muted_in:
            self.muting.clear()
        if self.current:
            self.current.n_blocks += closed.n_blocks
            self.current.n_chars += closed.n_chars

    def close(self, tag: str) -> None:
        target_depth = self.n_open[tag] - 1
        while self.n_open[tag] > target_depth >= 0:
            self.close_current()

    def open(self, tag: str, attributes: str) -> None:
        while self.current.tag == "p" or self.current.tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self.close_current()
        parent = self.current
        should_classify = attributes and tag != "body"
        name, is_boilerplate, is_suspect = (
            self.describe(tag, attributes) if should_classify else ("", False, False)
        )
        # Unnamed layout elements are distinguished only by their position among siblings.
        parent.n_unnamed += (is_unnamed := not name and tag in ("div", "td"))
        token = _hash_token(
            f"{tag} {parent.n_unnamed if is_unnamed else name}", parent.token
        )
        self.current = Element(
            tag,
            token,
            parent,
            bool(name),
            is_boilerplate or tag in BOILERPLATE_TAGS or bool(self.muting),
            is_suspect,
        )
        self.n_open[tag] += 1
        self.page.tokens.append(token)
        self.page.elements.append(self.current)


def parse_page(source: str) -> Page:
    """Tokenize a full HTML page, skipping comments, scripts, styles and the title."""
    builder = _PageBuilder()
    parts = MARKUP_PATTERN.split(source)
    builder.add_text(parts[0].lstrip("\ufeff"))
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag and (tag := tag.lower()) in BLOCK_TAGS:
            builder.end_block()
            if slash:
                builder.close(tag)
            else:
                builder.open(tag, attributes)
        elif tag:
            builder.inline_tag(tag, bool(slash), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    while builder.current:
        builder.close_current()
    return builder.page
