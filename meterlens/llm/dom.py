"""Parse web pages into trees of block elements, and align them with simple tree matching (Yang, 1991)."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# (tag, first CSS class without digits, child shapes). Siblings with the same shape are deduplicated into one node.
Shape = tuple[str, str, tuple]

# Deeper elements are merged into their ancestor at this depth. Their text is preserved.
MAX_DEPTH = 64

# Block elements start a new block of text; void elements have no end tag.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li main nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object script select style svg "
    "template textarea title video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored subscribe".split()
)
# Modifier classes such as "has-sidebar" or "tag-cookies" do not indicate the element's own role.
_CLASS_MODIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class _Element:
    tag: str
    kind: str = ""
    parent: "_Element | None" = None
    depth: int = 0
    children: dict[Shape, int] = field(default_factory=dict)
    size: int = 1
    offset: int = 0

    def shape(self) -> Shape:
        return self.tag, self.kind, tuple(self.children)

    def close(self) -> None:
        self.offset = self.parent.children.setdefault(self.shape(), self.parent.size)
        if self.offset == self.parent.size:
            self.parent.size += self.size

    def number(self) -> int:
        """Return the pre-order index of this element's node in the page's shape."""
        return self.offset + self.parent.number() if self.parent else 0


@dataclass(slots=True)
class _OpenTag:
    """A parser stack entry. `element` receives its text; `furniture` is the tag marking it as boilerplate, if any."""

    tag: str
    element: _Element
    block_tag: str = ""
    furniture: str = ""
    is_link: bool = False


class _BlockParser(HTMLParser):
    # Treat `<![` as the start of a comment, as browsers do. The inherited method raises on unknown keywords.
    parse_marked_section = HTMLParser.parse_bogus_comment

    def __init__(self) -> None:
        super().__init__()
        self.stack = [_OpenTag("", _Element("body"))]
        self.n_open = Counter()
        self.blocks = []
        self.parts = []
        self.link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                current := self.stack[-1].block_tag
            ) == "p" or current in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(current)
        if tag == "br":
            self.parts.append(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent = self.stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        current = _OpenTag(
            tag,
            parent.element,
            parent.block_tag,
            is_link=parent.is_link or "href" in attributes,
        )
        # Some sites wrap the whole page in a form, so an article does not inherit a form's boilerplate status.
        inherited = (
            "" if (tag, parent.furniture) == ("article", "form") else parent.furniture
        )
        if tag != "main":
            can_override = inherited in ("", "form")
            current.furniture = (
                tag
                if can_override and self.declares_furniture(tag, attributes)
                else inherited
            )
        if tag in _BLOCK_TAGS:
            current.block_tag = tag
            if parent.element.depth < MAX_DEPTH and not (
                parent.furniture and current.furniture
            ):
                css_class = "-".join(
                    _NAME_PART_PATTERN.findall(
                        attributes.get("class", attributes.get("id", "")).split(" ")[0]
                    )
                )
                current.element = _Element(
                    tag, css_class, parent.element, parent.element.depth + 1
                )
                if current.furniture:
                    current.element.tag = "aside"
        self.stack.append(current)
        self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if self.n_open[tag]:
            while self.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].furniture:
            self.parts.append(data)
            self.link_chars += len(data) * self.stack[-1].is_link

    def declares_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        """Return whether the tag or its attributes mark the element as boilerplate.

        A header inside an article is kept because it holds the title. A nested article is a comment or teaser.
        """
        is_in_article = self.n_open["article"] > 0
        if tag in _BOILERPLATE_TAGS or tag == (
            "article" if is_in_article else "header"
        ):
            return True
        if not attributes:
            return False
        # Ignore a heading's id, which only repeats the heading text.
        names = [
            attributes.get("class", ""),
            "" if tag[1:].isdigit() else attributes.get("id", ""),
        ]
        tokens = {
            token.lower()
            for token in _NAME_PART_PATTERN.findall(
                _CLASS_MODIFIER_PATTERN.sub("", " ".join(names))
            )
        }
        return bool(
            tokens & _BOILERPLATE_KEYWORDS
            or ("header" in tokens and not is_in_article)
            or attributes.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )

    def pop(self) -> str:
        if self.stack[-1].element is not self.stack[-2].element:
            self.end_block()
            self.stack[-1].element.close()
        tag = self.stack.pop().tag
        self.n_open[tag] -= 1
        return tag

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append(
                    (self.stack[-1].element, text, min(self.link_chars, len(text)))
                )
            self.parts, self.link_chars = [], 0


def read_page(html: str) -> tuple[Shape, list[tuple[int, str, int]]]:
    """Parse a page into its shape and a (node index, text, link character count) tuple per text block.

    Elements that the markup identifies as boilerplate remain in the shape as empty `aside` nodes.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html))
    # Flush any buffered input as text, unless the page was truncated inside a tag or comment.
    if not parser.rawdata.startswith("<"):
        parser.close()
    while len(parser.stack) > 1:
        parser.pop()
    parser.end_block()
    blocks = [
        (element.number(), text, link_chars)
        for element, text, link_chars in parser.blocks
    ]
    return parser.stack[0].element.shape(), blocks


def iter_slot_paths(
    shape: Shape, template: Shape | None, path: str = "/"
) -> Iterator[str]:
    """Yield each node's slot path in pre-order. Aligned nodes get the same path on every page.

    Siblings with the same class are treated as repeats and share a slot. Any other node without a match in
    `template` is treated as optional and identified by its class.
    """
    yield path
    matches = dict(match_trees(shape, template)[1]) if template else {}
    matches = {i: j for i, j in matches.items() if shape[2][i][1] == template[2][j][1]}
    index_by_class = {
        (tag, css_class): j
        for j, (tag, css_class, _) in enumerate(template[2] if template else ())
        if css_class
    }
    for child_idx, child in enumerate(shape[2]):
        tag, css_class, _ = child
        match_idx = index_by_class.get((tag, css_class), matches.get(child_idx))
        template_child, slot_name = (
            (None, css_class)
            if match_idx is None
            else (template[2][match_idx], match_idx)
        )
        yield from iter_slot_paths(child, template_child, f"{path}{tag}:{slot_name}/")


def match_trees(left: Shape, right: Shape) -> tuple[int, tuple[tuple[int, int], ...]]:
    """Return the weight and child index pairs of the best matching that preserves order and ancestry.

    Nodes match if their tags are equal. A match has weight 1, or 2 if the classes are also equal.
    """
    if left[0] != right[0]:
        return 0, ()
    if left == right:
        return 2 + sum(match_trees(child, child)[0] for child in left[2]), tuple(
            enumerate(range(len(left[2])))
        )
    prev_row = [(0, ())] * (len(right[2]) + 1)
    for i, left_child in enumerate(left[2]):
        row = [prev_row[0]]
        for j, right_child in enumerate(right[2]):
            best = prev_row[j + 1] if prev_row[j + 1][0] >= row[j][0] else row[j]
            weight = prev_row[j][0] + match_trees(left_child, right_child)[0]
            row.append(
                (weight, (*prev_row[j][1], (i, j))) if weight > best[0] else best
            )
        prev_row = row
    return prev_row[-1][0] + 1 + (left[1] == right[1]), prev_row[-1][1]
