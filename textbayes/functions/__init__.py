"""Column expressions shared by the operators. All are built-in Spark functions."""

from textbayes.functions.text import (
    WHITESPACE_TOKEN,
    legacy_text,
    lines_to_text,
    space_tokens,
    strip_final_line_break,
    text_lines,
    tokens,
    whitespace_tokens,
)
from textbayes.functions.keys import (
    doc_key,
    key_label,
    key_name,
    path_label,
    path_name,
    path_segment,
)
from textbayes.functions.hashing import hash_bucket

__all__ = [
    "WHITESPACE_TOKEN",
    "legacy_text",
    "lines_to_text",
    "space_tokens",
    "strip_final_line_break",
    "text_lines",
    "tokens",
    "whitespace_tokens",
    "doc_key",
    "key_label",
    "key_name",
    "path_label",
    "path_name",
    "path_segment",
    "hash_bucket",
]
