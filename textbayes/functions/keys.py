"""Document keys: labels and names from file paths and from packed 'class:file' keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_segment(path: Column | str, index: int) -> Column:
    """The path's segment at a 1-based index of its '/' split (negative counts from the end)."""
    return F.try_element_at(F.split(_col(path), "/"), F.lit(index))


def path_label(path: Column | str) -> Column:
    """The class of a file: the name of its parent folder, exactly as written."""
    return path_segment(path, -2)


def path_name(path: Column | str) -> Column:
    """The file name: the last path segment, exactly as written."""
    return path_segment(path, -1)


def doc_key(label: Column | str, name: Column | str) -> Column:
    """'class:file', the key under which a document is packed."""
    return F.concat(_col(label), F.lit(":"), _col(name))


def key_label(key: Column | str) -> Column:
    """The text of a packed key before its first ':' (the whole key when it has none)."""
    return F.get(F.split(_col(key), ":", 2), 0)


def key_name(key: Column | str) -> Column:
    """The text after the first ':'; later ':' stay. A key without ':' is its own name."""
    key = _col(key)
    return F.coalesce(F.get(F.split(key, ":", 2), 1), key)
