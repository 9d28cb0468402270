"""Matching against SQL wildcard patterns stored in a column.

``%`` matches zero or more characters, ``_`` matches exactly one, and ``[abc]``, ``[a-c]`` and
``[^abc]`` are character classes. Everything else is literal, including backslashes, and an unclosed
bracket matches nothing. Spark's ``LIKE`` has no character classes and rejects unescaped
backslashes, so patterns are translated to regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockclock.functions.text import ColumnOrName

CHAR_CLASS_REGEX = r"\[[^\]]*\]"
NEVER_MATCH_REGEX = "(?!)"


def to_regex(pattern: ColumnOrName, wildcards: str = "%") -> Column:
    """Translate a wildcard pattern to a regular expression anchored at both ends.

    ``wildcards`` lists the characters that match any sequence. The segment between two of them has
    a fixed length, so matching its first occurrence is sufficient. Each segment becomes an atomic
    group, which prevents catastrophic backtracking in patterns with many wildcards.
    """

    def translate_token(token: Column) -> Column:
        return (
            F.when(token.isin(*wildcards), ")(?>.*?")
            .when(token == "_", ".")
            .when(token == "[", NEVER_MATCH_REGEX)
            .when(token.startswith("["), _char_class_to_regex(token))
            .otherwise(_escape_regex(token))
        )

    tokens = F.regexp_extract_all(
        pattern, F.lit(rf"(?s){CHAR_CLASS_REGEX}|[^{wildcards}_\[]+|."), 0
    )
    body = F.array_join(F.transform(tokens, translate_token), "")
    return F.concat(F.lit(r"(?s)\A(?>"), body, F.lit(r"\z)"))


def matches_regex(text: ColumnOrName, regex: ColumnOrName) -> Column:
    """Match like ``regexp_like``, but compile only once for consecutive rows with the same regex."""
    return F.regexp_instr(text, regex) > 0


def literal_prefix(pattern: ColumnOrName, wildcards: str = "%") -> Column:
    """Return the text before the first wildcard, which every match must start with."""
    return F.regexp_extract(pattern, rf"\A[^{wildcards}_\[]*", 0)


def replace_classes_with_wildcard(pattern: ColumnOrName) -> Column:
    """Replace each character class with ``_``; the result matches a superset of the original."""
    return F.regexp_replace(pattern, CHAR_CLASS_REGEX, "_")


def escape_wildcards(text: ColumnOrName) -> Column:
    """Escape wildcard characters so the resulting pattern matches the text literally."""
    return F.regexp_replace(text, r"[%*_\[]", "[$0]")


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _char_class_to_regex(token: Column) -> Column:
    """Convert a class to an alternation of ranges. Reversed ranges (``4-0``) match nothing."""

    def to_range_regex(member: Column) -> Column:
        low = F.substring(member, 1, 1)
        high = F.substring(member, -1, 1)
        return F.when(
            low <= high,
            F.format_string("|[%s-%s]", _escape_regex(low), _escape_regex(high)),
        )

    class_body = F.regexp_extract(token, r"(?s)\[\^?(.*)\]", 1)
    members = F.regexp_extract_all(class_body, F.lit("(?s).-.|."), 0)
    lookahead = F.when(token.startswith("[^"), "!").otherwise("=")
    alternatives = F.array_join(F.transform(members, to_range_regex), "")
    return F.format_string(f"(?%s{NEVER_MATCH_REGEX}%s).", lookahead, alternatives)
