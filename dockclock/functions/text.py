"""String comparison matching the source systems: case and trailing spaces are ignored."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text and trim trailing spaces. Accents and leading spaces are preserved."""
    return F.lower(F.rtrim(text))


def is_in_normalized(text: ColumnOrName, names: Iterable[str]) -> Column:
    """Check whether the text is in ``names`` after normalizing both; return null for null text."""
    return normalize_text(text).isin([name.rstrip(" ").lower() for name in names])


def is_not_in_normalized(text: ColumnOrName, names: Iterable[str]) -> Column:
    """Check whether the text is non-null and not in ``names`` after normalizing both."""
    return F.isnotnull(text) & ~is_in_normalized(text, names)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.isnull(text) | (F.rtrim(text) == "")


def coalesce_with_source(sources: Mapping[str, ColumnOrName]) -> tuple[Column, Column]:
    """Return the first non-null value among the named sources, and the name of its source."""
    names = [F.when(F.isnotnull(value), name) for name, value in sources.items()]
    return F.coalesce(*sources.values()), F.coalesce(*names)


def remove_substrings(text: ColumnOrName, *substrings: str) -> Column:
    """Remove all occurrences of each substring, in the order given."""
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return as_column(text)
