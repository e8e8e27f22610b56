"""HTML tokenizer. Spark has no built-in HTML functions, so this runs in Python on the executors."""

import re
import sys
from collections.abc import Iterator
from html import unescape
from html.entities import html5

from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_BODY_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style)(?=[\s/>]){_TAG_BODY_PATTERN}.*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)
      | (?P<ends>/)?(?P<name>[a-z][^\s/>]*+)(?P<inside>{_TAG_BODY_PATTERN})>
      | [!?/][^>]*>?
      | [a-z].*
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# A trailing slash on an unquoted attribute value is part of the value and does not close the tag.
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
# A numeric reference this long is not a valid code point and can exceed Python's integer conversion limit.
_OVERSIZED_ENTITY = re.compile(r"&#[0-9]{4000,};?")
_CHAR_REFERENCE = re.compile(r"&(?:#\w+;?|([A-Za-z0-9]+[;=]?))", re.ASCII)


def tokens(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (undecoded preceding text, lowercase tag name, is end tag, raw attribute text) for each tag.

    Comments, scripts, styles, truncated tags and the end of the document are yielded as tags with an empty name.
    """
    position = 0
    for match in _MARKUP.finditer(html):
        _, closing_slash, name, raw_attributes = match.groups("")
        yield html[position : match.start()], name.lower(), bool(
            closing_slash
        ), raw_attributes
        position = match.end()
    yield html[position:], "", False, ""


def has_content(name: str, raw_attributes: str) -> bool:
    """Return whether a start tag can have content, meaning it is neither void nor self-closing."""
    return name not in VOID_TAGS and not (
        raw_attributes.endswith("/") and _SELF_CLOSING.search(raw_attributes)
    )


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Return a tag's decoded attribute values, keyed by lowercase name."""
    return {
        name.lower(): _decode_value("".join(value_groups))
        for name, *value_groups in _ATTRIBUTE.findall(raw_attributes)
    }


def decode(text: str) -> str:
    """Decode the HTML character references in `text`."""
    return unescape(_OVERSIZED_ENTITY.sub("�", text)) if "&" in text else text


def _decode_value(value: str) -> str:
    """Decode an attribute value.

    As in browsers, an entity name followed by `=`, a letter or a digit is not decoded, which preserves `&copy=2` in URLs.
    """
    return _CHAR_REFERENCE.sub(
        lambda match: (
            decode(match[0]) if match[1] is None or match[1] in html5 else match[0]
        ),
        value,
    )
