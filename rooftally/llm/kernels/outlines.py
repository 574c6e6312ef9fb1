"""Parse an HTML page into layout nodes and text blocks.

A node is a layout element. Its id is a hash of the site and its element path, so the same part of a template has the
same id on every page. Paragraphs, headings and similar elements do not get their own nodes: they contribute to the
style and text of the enclosing node.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

# _MARKUP matches a comment, an element whose content is never rendered as text, any other tag, or a declaration.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_NON_CONTENT_TAGS = (
    "script|style|title|textarea|noscript|template|iframe|select|button|svg"
)
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({_NON_CONTENT_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1(?=[\s>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names like "has-sidebar" or "tag-social" describe an element's context or topic, not the element itself.
_QUALIFIER = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_DIGITS = re.compile(r"\d+")
# Numbers this large are not valid code points, and Python raises when parsing an integer with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")

_LAYOUT_TAGS = frozenset(
    "article aside center details dialog div footer form header main menu nav section".split()
)
# Lists and tables are used for page layout, but count as text inside an article.
_LIST_TAGS = frozenset("dl ol table td th tr ul".split())
_TEXT_TAGS = frozenset(
    "address blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 li p pre summary".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_BLOCK_TAGS = _LAYOUT_TAGS | _LIST_TAGS | _TEXT_TAGS | _BREAK_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a tag, class, id or role that mark an element as boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog footer form header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe
    toolbar""".split()
)
_MAIN_CONTENT_WORDS = frozenset("article content entry main post story".split())
_PLAIN = "plain"
_FURNITURE = "furniture"
_MAIN = "main"

# Elements beyond these limits are merged into one node, which bounds the tree size without dropping text.
_MAX_DEPTH = 64
_MAX_SIBLINGS = 16
# Ignore digits in blocks up to this length, so template lines that differ only by a date or counter still match.
_TEMPLATE_LINE_CHARS = 200


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


@dataclass
class _Node:
    path: list[int]
    role: str
    style: list[str] = field(default_factory=list)
    siblings: dict[str, int] = field(default_factory=dict)


def _parse_names_and_visibility(attributes: str) -> tuple[str, bool]:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _INVISIBLE.search(values.get("style", ""))
    )
    return (
        " ".join(
            values[name]
            for name in ("class", "id", "role", "itemprop")
            if name in values
        ),
        not hidden,
    )


def _role(tag: str, names: str, parent_role: str) -> str:
    if tag == "main":
        return _MAIN
    words = (
        {tag, *map(str.lower, _NAME_WORD.findall(_QUALIFIER.sub("", names)))}
        if names
        else {tag}
    )
    if parent_role == _MAIN:
        # An article's header contains its title, so it is not boilerplate.
        words.discard("header")
    if parent_role == _FURNITURE or words & _BOILERPLATE_WORDS:
        return _FURNITURE
    return _MAIN if words & _MAIN_CONTENT_WORDS else parent_role


class _OutlineBuilder:
    def __init__(self, site: str):
        self.nodes = [_Node([_hash(site)], _PLAIN)]
        self.open = [("", self.nodes[0])]
        self.open_tags = Counter()
        self.blocks: list[tuple[_Node, str, int]] = []
        self.pending: list[str] = []
        self.in_link, self.link_chars = False, 0

    def add_text(self, text: str) -> None:
        self.pending.append(text := html.unescape(text))
        if self.in_link:
            self.link_chars += len(text)

    def end_block(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                self.blocks.append(
                    (self.open[-1][1], text, min(self.link_chars, len(text)))
                )
            self.pending, self.link_chars = [], 0

    def _pop(self) -> str:
        tag, _ = self.open.pop()
        self.open_tags[tag] -= 1
        self.in_link = False
        return tag

    def end(self, tag: str) -> None:
        while self.open_tags[tag] and self._pop() != tag:
            pass

    def start(self, tag: str, attributes: str) -> None:
        while self.open[-1][0] == "p" or self.open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        node = self.open[-1][1]
        if node.style[-1:] != [tag]:
            node.style.append(tag)
        names, visible = (
            _parse_names_and_visibility(attributes) if attributes else ("", True)
        )
        if (
            names
            or not visible
            or tag in _LAYOUT_TAGS
            or (tag in _LIST_TAGS and node.role == _PLAIN)
        ):
            role = _role(tag, names, node.role) if visible else _FURNITURE
            label = (
                f"{tag} {_DIGITS.sub('', names)} {role}"
                if len(node.path) < _MAX_DEPTH
                else role
            )
            node.siblings[label] = sibling_no = min(
                node.siblings.get(label, 0) + 1, _MAX_SIBLINGS
            )
            parent_path = node.path[:_MAX_DEPTH]
            node = _Node(
                [*parent_path, _hash(f"{label} {sibling_no}", parent_path[-1])], role
            )
            self.nodes.append(node)
        self.open.append((tag, node))
        self.open_tags[tag] += 1


def outline(site: str, page: str) -> dict:
    """Return the page's ``nodes``, ``blocks``, and a content ``fingerprint`` shared by duplicates on the same site."""
    builder = _OutlineBuilder(site)
    parts = [
        None,
        None,
        None,
        None,
        *_MARKUP.split(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", page)),
    ]
    for is_end, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if tag and (tag := tag.lower()) in _BLOCK_TAGS:
            builder.end_block()
            if is_end:
                builder.end(tag)
            elif tag not in _BREAK_TAGS:
                builder.start(tag, attributes)
        elif tag == "a":
            builder.in_link = not is_end and "href" in attributes.lower()
        if text:
            builder.add_text(text)
    builder.end_block()

    content_role = (
        _MAIN if any(node.role == _MAIN for node, _, _ in builder.blocks) else _PLAIN
    )
    blocks, content_features = [], []
    for node, text, link_chars in builder.blocks:
        feature = _hash(
            _DIGITS.sub("", text)
            if len(text) <= _TEMPLATE_LINE_CHARS and node.role != _MAIN
            else text
        )
        blocks.append((text, (node.path[-1], feature, len(text), link_chars)))
        if node.role == content_role:
            content_features.append(feature)
    nodes = {
        node.path[-1]: (
            node.path,
            "outside" if node.role == _PLAIN != content_role else node.role,
            _hash(str(node.style)),
        )
        for node in builder.nodes
    }
    return {
        "fingerprint": _hash(str(content_features), _hash(site)),
        "nodes": list(nodes.values()),
        "blocks": blocks,
    }
