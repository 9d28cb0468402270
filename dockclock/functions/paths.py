"""Normalization of Windows paths and map names into canonical join keys for the logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockclock.config import DEFAULT_RULES, Rules
from dockclock.functions.text import (
    ColumnOrName,
    as_column,
    normalize_text,
    remove_substrings,
)

SEPARATOR = "\\"

# File suffixes of the three load map types, in removal order.
MAP_SUFFIXES = (".dtsx", ".tf.xml", ".map.xml")


def canonical_path(path: ColumnOrName, rules: Rules = DEFAULT_RULES) -> Column:
    """Normalize the path and replace each drive alias, at any position, with its share."""
    path = normalize_text(path)
    for alias, share in rules.path_aliases:
        path = F.replace(path, F.lit(alias.lower()), F.lit(share.lower()))
    return path


def join_path(folder: ColumnOrName, name: ColumnOrName) -> Column:
    """Join folder and name with a backslash; return null if either is null."""
    return F.concat(folder, F.lit(SEPARATOR), name)


def longer_name(source_name: ColumnOrName, name: ColumnOrName) -> Column:
    """Return the longer value (``name`` on ties), as loaders put the full path in either column."""
    source_is_longer = F.length(F.rtrim(source_name)) > F.length(F.rtrim(name))
    return F.when(source_is_longer, as_column(source_name)).otherwise(as_column(name))


def has_folder(path: ColumnOrName) -> Column:
    """Check whether the path includes a folder."""
    return F.contains(path, F.lit(SEPARATOR))


def basename(path: ColumnOrName) -> Column:
    """Return the text after the last backslash; a bare file name is returned unchanged."""
    return F.substring_index(path, SEPARATOR, -1)


def parent_folder(path: ColumnOrName) -> Column:
    """Return the text before the last backslash, or an empty string for a bare file name."""
    return F.left(path, F.length(path) - F.length(basename(path)) - 1)


def extension(path: ColumnOrName) -> Column:
    """Return the text after the basename's last dot, or an empty string if it has no dot."""
    name = basename(path)
    return F.when(name.contains("."), F.substring_index(name, ".", -1)).otherwise("")


def file_stem(path: ColumnOrName, file_ext: ColumnOrName) -> Column:
    """Return the basename without the catalog's extension, for matching against catalog patterns.

    A bare file name keeps its extension. A full path yields null if the extension is null.
    """
    stem = F.rtrim(F.replace(basename(path), F.concat(F.lit("."), file_ext)))
    return F.when(has_folder(path), stem).otherwise(as_column(path))


def strip_correction_markers(
    path: ColumnOrName, rules: Rules = DEFAULT_RULES
) -> Column:
    """Remove manual-correction markers from a normalized path to get the original file's path."""
    return remove_substrings(path, rules.fixed_suffix.lower())


def original_file_hash(rules: Rules = DEFAULT_RULES) -> Column:
    """Hash ``tenant`` and ``path`` so that a file and its manually corrected versions match."""
    return F.xxhash64("tenant", strip_correction_markers("path", rules))


def short_map_name(map_name: ColumnOrName) -> Column:
    """Return the normalized map name without its folder or suffix."""
    return remove_substrings(basename(normalize_text(map_name)), *MAP_SUFFIXES)


def map_key(map_name: ColumnOrName) -> Column:
    """Return the load-to-catalog join key: the short map name without trailing spaces."""
    return F.rtrim(short_map_name(map_name))


def logged_map_key(map_name: ColumnOrName) -> Column:
    """Return the catalog lookup key for a load's logged map name.

    A logged name with a folder keeps ``.map.xml``, so it usually matches no catalog entry. The
    published metrics depend on this; ``unknown_frequency_maps`` lists the affected loads.
    """
    path_key = F.rtrim(
        remove_substrings(basename(normalize_text(map_name)), *MAP_SUFFIXES[:-1])
    )
    return F.when(has_folder(map_name), path_key).otherwise(map_key(map_name))
