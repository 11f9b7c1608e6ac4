"""Helpers for file names, table names and glob patterns."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

NAMING_MODES = ("folder", "filename")


def base_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def top_level_entry(path: Column) -> Column:
    """Return the first segment of a relative path: the folder or file directly under the root."""
    return substring_index(path, "/", 1)


def extension(path: Column) -> Column:
    """Return the lowercase file extension without the dot, or '' if there is none."""
    return lower(regexp_extract(path, r"\.([^./]*)\z", 1))


def stem(path: Column) -> Column:
    """Return the file name without its last extension."""
    return regexp_replace(base_name(path), r"\.[^.]*\z", "")


def is_visible(path: Column) -> Column:
    """Return true if no segment of a relative path starts with '_' or '.'."""
    prefixed_path = concat(lit("/"), path)
    return ~(prefixed_path.contains("/_") | prefixed_path.contains("/."))


def validate_naming_mode(naming_mode: str) -> None:
    if naming_mode not in NAMING_MODES:
        raise ValueError(f"naming must be one of {NAMING_MODES}, not {naming_mode!r}")


def source_name(path: Column, naming_mode: str) -> Column:
    """Return the top-level folder or file stem from which a file's table name is derived."""
    validate_naming_mode(naming_mode)
    if naming_mode == "filename":
        return stem(path)
    return when(path.contains("/"), top_level_entry(path)).otherwise(stem(path))


def table_name(source: Column) -> Column:
    """Normalize ``source`` to lowercase alphanumeric segments joined by single underscores."""
    return btrim(regexp_replace(lower(source), r"[^\p{L}\p{N}]+", "_"), lit("_"))


def is_valid_table_name(name: str) -> bool:
    """Return whether the catalog accepts ``name`` as a table name."""
    return re.fullmatch(r"[a-z0-9_]+", name) is not None


def glob_literal(text: str) -> str:
    """Escape ``text`` so that a Hadoop glob matches it literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", text)


def any_case_glob(word: str) -> str:
    """Build a case-insensitive Hadoop glob for an ASCII word."""
    return "".join(f"[{letter}{letter.upper()}]" for letter in word.lower())
