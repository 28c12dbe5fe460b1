"""Text expressions: joining a file's lines and splitting text into tokens.

Files in a corpus hold one word per line. They are turned into one space-joined text
per document, and that text is split into tokens when counting and scoring. Both steps
are plain column expressions so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, tab, LF, VT, FF and CR.
WHITESPACE_TOKEN = r"[^ \t\n\x0B\f\r]+"
# The marker the old packer appended after the last line.
LEGACY_TAIL = "null "

TOKENIZERS = ("whitespace", "space")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_line_breaks(raw: Column | str) -> Column:
    """Every CRLF and lone CR as LF (plain replacements, no regular expression)."""
    return F.replace(F.replace(_col(raw), F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))


def _drop_final_lf(text: Column) -> Column:
    return F.when(text.endswith("\n"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)


def strip_final_line_break(raw: Column | str) -> Column:
    """Remove one final CRLF, CR or LF."""
    raw = _col(raw)
    no_crlf = F.when(raw.endswith("\r\n"), F.substring(raw, F.lit(1), F.length(raw) - 2))
    no_cr_or_lf = F.when(raw.endswith("\r") | raw.endswith("\n"), F.substring(raw, F.lit(1), F.length(raw) - 1))
    return F.coalesce(no_crlf, no_cr_or_lf, raw)


def lines_to_text(raw: Column | str) -> Column:
    """Join a file's lines with single spaces.

    One final line break is dropped, then every other line break (CRLF, CR or LF) becomes
    one space. A blank line therefore leaves two adjacent spaces, and '' stays ''. Null
    stays null. Written with plain replacements so it stays cheap on long files.
    """
    return F.replace(_drop_final_lf(normalise_line_breaks(raw)), F.lit("\n"), F.lit(" "))


def text_lines(raw: Column | str) -> Column:
    """The lines of a file as an array; an empty file has no lines."""
    raw = _col(raw)
    return F.when(raw == "", F.array().cast("array<string>")).otherwise(
        F.split(_drop_final_lf(normalise_line_breaks(raw)), "\n", -1)
    )


def legacy_text(raw: Column | str) -> Column:
    """The text the old packer produced from a file.

    It lost the first line, followed every later line with one space and then appended
    'null '. A file with no lines gives ''. Kept to read and rebuild old containers.
    """
    raw = _col(raw)
    lines = text_lines(raw)
    n = F.size(lines)
    return (
        F.when(raw.isNull(), F.lit(None).cast("string"))
        .when(n == 0, F.lit(""))
        .when(n == 1, F.lit(LEGACY_TAIL))
        .otherwise(F.concat(F.array_join(F.slice(lines, 2, n - 1), " "), F.lit(" " + LEGACY_TAIL)))
    )


def whitespace_tokens(text: Column | str) -> Column:
    """Split on runs of whitespace; repeats and order are kept, nothing is normalised."""
    return F.regexp_extract_all(_col(text), F.lit(WHITESPACE_TOKEN), 0)


def space_tokens(text: Column | str) -> Column:
    """Split on every single space, dropping empty tokens at the end only.

    '' gives one empty token, text of spaces only gives none, ' a' gives ['', 'a'],
    'a  b' gives ['a', '', 'b'] and a tab stays inside its token.
    """
    text = _col(text)
    trimmed = F.rtrim(text)
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def tokens(text: Column | str, tokenizer: str = "whitespace") -> Column:
    """Tokens of a text under the named rule: 'whitespace' (default) or 'space'."""
    if tokenizer == "whitespace":
        return whitespace_tokens(text)
    if tokenizer == "space":
        return space_tokens(text)
    raise ValueError(f"unknown tokenizer {tokenizer!r}; expected one of {TOKENIZERS}")
