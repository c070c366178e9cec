"""CSV import dialect as Column expressions: delimiter, quote, escape, trailing delimiter.

A field is either quoted (``"..."`` with ``""`` for a quote inside) or unquoted (not
starting with the quote; a quote later in it is literal). A line that does not split
into such fields (an unclosed quote, text after a closing quote) is malformed.
With the trailing delimiter on, one final delimiter ends the line without adding a
field. Possessive quantifiers keep the regular expressions linear on long fields.

With an escape character, that character and a delimiter, quote or itself stand for the
latter, and with one of the letters n, r, t, b and f for a control character. Before any
other character it is an ordinary one, so a null string such as ``\\N`` stays readable.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ESCAPED_CONTROLS = {"n": "\n", "r": "\r", "t": "\t", "b": "\b", "f": "\f"}


def _token(delim: str, quote: str, escape: str | None) -> str:
    d, q = re.escape(delim), re.escape(quote)
    if escape is None:
        return f"(?:{q}(?:[^{q}]++|{q}{q})*+{q}|[^{d}{q}][^{d}]*+|)"
    e = re.escape(escape)
    return f"(?:{q}(?:[^{q}{e}]++|{e}(?s:.)|{q}{q})*+{q}|(?:[^{d}{q}{e}]|{e}(?s:.))(?:[^{d}{e}]++|{e}(?s:.))*+|)"


def split_csv(line: Column, delimiter: str = ",", quote: str = '"', trailing_delimiter: bool = True,
              escape: str | None = None) -> tuple[Column, Column]:
    """(raw cells as ``array<string>`` with quotes still on, whether the line is well formed)."""
    d = re.escape(delimiter)
    tok = _token(delimiter, quote, escape)
    if escape is None:
        body = F.regexp_replace(line, f"{d}\\z", "") if trailing_delimiter else line
        ok = body.rlike(f"\\A{tok}(?:{d}{tok})*+\\z")
        return F.regexp_extract_all(body, F.lit(f"(?<=\\A|{d})({tok})"), 1), ok
    # an escaped delimiter may stand before a cell, so each match goes on where the last one ended
    cells = F.regexp_extract_all(F.concat(F.lit(delimiter), line), F.lit(f"\\G{d}({tok})"), 1)
    if trailing_delimiter:
        ended = F.size(cells) > 1
        cells = F.when(ended & (F.element_at(cells, -1) == ""), F.slice(cells, 1, F.size(cells) - 1)).otherwise(cells)
    return cells, line.rlike(f"\\A{tok}(?:{d}{tok})*+\\z")


def unquote(cell: Column, quote: str = '"', escape: str | None = None, delimiter: str = ",") -> Column:
    """Cell text: a quoted cell loses its quotes and has doubled quotes and escapes undone."""
    inner = F.substring(cell, F.lit(2), F.length(cell) - 2)
    text = F.when(cell.startswith(quote) & (F.length(cell) >= 2),
                  F.replace(inner, F.lit(quote * 2), F.lit(quote))).otherwise(cell)
    return text if escape is None else F.when(text.contains(escape), _unescape(text, quote, escape, delimiter)).otherwise(text)


def _unescape(text: Column, quote: str, escape: str, delimiter: str) -> Column:
    def undo(part: Column) -> Column:
        for after, meant in (ESCAPED_CONTROLS | {quote: quote, delimiter: delimiter}).items():
            part = F.replace(part, F.lit(escape + after), F.lit(meant))
        return part

    # between escaped escape characters, each one left starts an escape of its own
    return F.array_join(F.transform(F.split(text, re.escape(escape * 2), -1), undo), escape)


def quote_csv(text: Column, quote: str = '"', escape: str | None = None) -> Column:
    """A quoted cell that ``unquote`` reads back; with an escape character it holds no line break."""
    if escape is None:
        return F.concat(F.lit(quote), F.replace(text, F.lit(quote), F.lit(quote * 2)), F.lit(quote))
    for char, written in {escape: escape, quote: quote, "\n": "n", "\r": "r"}.items():
        text = F.replace(text, F.lit(char), F.lit(escape + written))
    return F.concat(F.lit(quote), text, F.lit(quote))
