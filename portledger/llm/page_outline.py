"""Parse an HTML page into an element tree with subtree hashes and extract its text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

from portledger.sources.html_tokens import parse_attributes, decode, has_content, tokens

# HTML elements that contain prose, and all elements that start a new text block.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dd dt td th tr pre blockquote caption figcaption".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside body br center details dialog div dl fieldset figure footer form header hgroup hr html
    legend main menu nav ol section summary table tbody tfoot thead title ul""".split()
)
# Tags, and keywords in a class, id or role, that indicate boilerplate around the main content.
BOILERPLATE_TAGS = frozenset(
    """aside button canvas dialog footer form header iframe menu nav noscript object select svg template textarea
    title""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup
    social sponsor sponsored subscribe toolbar topbar""".split()
)
# Words that only describe position, ownership or a wrapper, such as `reader` and `area` in `reader-comments-area`.
NEUTRAL_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons container content entry form icons inline inner
    item items left link links list main outer page panel post posts primary reader right secondary section site slot
    stories text thread top unit user widget wrap wrapper""".split()
)
# Boilerplate names that count as content inside these elements, e.g. a section's header or comments in source code.
_CONTENT_EXEMPTIONS = {
    **dict.fromkeys(("article", "main", "section"), frozenset({"header"})),
    **dict.fromkeys(("blockquote", "figure", "table"), frozenset({"header", "footer"})),
    **dict.fromkeys(("code", "pre"), BOILERPLATE_WORDS),
}
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Modifier classes such as `has-sidebar` or `tag-social` describe a property of the element, not what it is.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element. A block element's `digest` hashes its tag path and nested blocks, ignoring attributes.

    `slot` identifies its position in the layout by hashing its own tag and class and those of its block ancestors.

    `furniture` marks boilerplate identified by the tag or by a whole class, id or role, such as `share-buttons`.
    A name that only contains a boilerplate keyword, such as `share-price`, sets just `suspect`. `harmless` holds the
    tags and keywords that are exempt in this context, which can set `suspect` but not `furniture`.
    """

    tag: str
    parent: Element | None = field(default=None, repr=False)
    furniture: bool = False
    suspect: bool = False
    harmless: frozenset[str] = frozenset()
    landmark: str | None = None
    digest: int | None = None
    slot: int = 0


@dataclass
class Block:
    element: Element
    text: str
    is_link: bool


class OutlineParser:
    """Single-pass HTML parser that tolerates missing and unmatched end tags. Lists parents before their children."""

    def __init__(self, html: str):
        root = Element("")
        self.elements, self.blocks = [root], []
        self._open, self._open_tags = [root], Counter()
        # One frame per open block element: (element, path hash, texts and child digests collected so far).
        self._frames = [(root, 0, [])]
        self._muted = [False]
        self._texts = []
        self._unlinked = False
        for text, tag, is_end_tag, raw_attrs in tokens(html):
            if text and not self._muted[-1]:
                self._texts.append(decode(text))
                self._unlinked = (
                    self._unlinked
                    or not self._open_tags["a"]
                    and any(map(str.isalnum, self._texts[-1]))
                )
            if tag in BLOCK_TAGS and self._texts:
                self._end_block()
            if is_end_tag:
                while self._open_tags[tag] and self._close().tag != tag:
                    pass
            elif tag and has_content(tag, raw_attrs):
                self._start(tag, raw_attrs)
        self._end_block()
        while len(self._open) > 1:
            self._close()

    def _start(self, tag: str, raw_attrs: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._frames[-1][0].tag, ()):
            self._close()
        attrs = parse_attributes(raw_attrs) if raw_attrs else {}
        element = _create_element(tag, self._open[-1], attrs)
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        self._muted.append(
            tag not in BLOCK_TAGS and (element.furniture or self._muted[-1])
        )
        if tag in BLOCK_TAGS:
            parent_block, path_hash, _ = self._frames[-1]
            element.slot = (
                xxh3_64_intdigest(
                    f"{tag}.{attrs.get('class', '')}".encode(), seed=parent_block.slot
                )
                >> 1
            )
            self._frames.append(
                (element, xxh3_64_intdigest(tag.encode(), seed=path_hash), [])
            )

    def _close(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._muted.pop()
        if element.tag in BLOCK_TAGS:
            self._end_block()
            _, path_hash, contents = self._frames.pop()
            if contents:
                element.digest = (
                    xxh3_64_intdigest("\n".join(contents).encode(), seed=path_hash) >> 1
                )
                self._frames[-1][2].append(str(element.digest))
        return element

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            element, _, contents = self._frames[-1]
            self.blocks.append(
                Block(element, text, not self._unlinked and any(map(str.isalnum, text)))
            )
            contents.append(text)
        self._texts, self._unlinked = [], False


def _create_element(tag: str, parent: Element, attrs: dict[str, str]) -> Element:
    role = attrs["role"] if attrs.get("role") in ("article", "main") else tag
    exemptions = (
        parent.harmless | _CONTENT_EXEMPTIONS[role]
        if role in _CONTENT_EXEMPTIONS
        else parent.harmless
    )
    is_suspect = tag in BOILERPLATE_TAGS
    is_boilerplate = is_suspect and tag not in exemptions
    if attrs and tag not in ("html", "body"):
        is_boilerplate = (
            is_boilerplate
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
        )
        for attribute, words in _tokenize_attributes(attrs):
            if keywords := words & BOILERPLATE_WORDS:
                # A section or heading id is usually its title, which may contain a boilerplate keyword by coincidence.
                is_title = (
                    attribute == "id"
                    and tag not in ("div", "ol", "ul")
                    and "comments" not in keywords
                )
                is_boilerplate = (
                    is_boilerplate
                    or words - keywords <= NEUTRAL_WORDS
                    and not (keywords <= exemptions or is_title)
                )
                is_suspect = True
    return Element(
        tag,
        parent,
        is_boilerplate,
        is_suspect,
        exemptions,
        role if role in ("article", "main") else None,
    )


def _tokenize_attributes(attrs: dict[str, str]) -> Iterator[tuple[str, set[str]]]:
    """Yield the attribute name and the set of lowercase words for each class, id and role."""
    for attribute in ("class", "id", "role"):
        for name in (
            _MODIFIER_CLASS_PATTERN.sub("", attrs[attribute]).split()
            if attribute in attrs
            else ()
        ):
            yield attribute, set(map(str.lower, _NAME_WORD_PATTERN.findall(name)))
