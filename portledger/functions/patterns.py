"""Name matching against user-supplied globs or regular expressions."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lower

from portledger.functions import ColumnOrName, column

# Metacharacters that occur in regular expressions but not in globs.
REGEX_MARKERS = ("^", "$", "(", ")", "+", "{", "}", ".", "|", "\\", "[:", "[=")

_GLOB_TOKEN = re.compile(
    r"\[(?P<negated>!?)(?P<members>(?<=!).[^\]]*|[^!][^\]]*)\]|.", re.DOTALL
)
_WILDCARDS = {"*": ".*", "?": "."}
_PLAIN_WORD = re.compile(r"[A-Za-z0-9_-]+")


def is_regex(pattern: str) -> bool:
    """Check whether `pattern` should be treated as a regular expression rather than a glob."""
    return any(marker in pattern for marker in REGEX_MARKERS)


def matches_regex(text: ColumnOrName, regex: str, ignore_case: bool = False) -> Column:
    """Check whether the Java regular expression matches anywhere in `text`."""
    return column(text).rlike(f"(?iu){regex}" if ignore_case else regex)


def matches_name(name: ColumnOrName, pattern: str) -> Column:
    """Match an unanchored regex or a glob. Globs are anchored only at the end, so `lab*` also matches `biolab-1`."""
    if is_regex(pattern):
        return matches_regex(name, pattern)
    return matches_regex(
        name, rf"(?s){_GLOB_TOKEN.sub(_glob_token_to_regex, pattern)}\z"
    )


def matches_device_name(name: ColumnOrName, pattern: str) -> Column:
    """Match like `matches_name`, but treat a plain word as a case-insensitive substring search."""
    if _PLAIN_WORD.fullmatch(pattern):
        return lower(name).contains(pattern.lower())
    return matches_name(name, pattern)


def _glob_token_to_regex(token: re.Match) -> str:
    if token["members"] is None:
        return _WILDCARDS.get(token[0]) or re.escape(token[0])
    char_class = "".join(
        char if char == "-" else re.escape(char) for char in token["members"]
    )
    return f"[{'^' if token['negated'] else ''}{char_class}]"
