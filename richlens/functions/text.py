"""Word splitting and the text encodings used by the legacy report formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters other than these five separators:
# space, tab, line feed, carriage return and form feed.  Vertical tab and
# no-break space are word characters.
WORD_SEPARATORS = " \t\n\r\f"
WORD_PATTERN = r"[^ \t\n\r\f]+"

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
# The legacy reports write each such character as "_" and split fields at runs of them.
JAVA_SPACE = r"\s"
JAVA_SPACE_RUN = r"\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """The words of ``text`` in order, as an array; null text gives null."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)


def strip_quoted_commas(line: Column | str) -> Column:
    """Deletes commas inside double-quoted spans and keeps the quotes.

    The line is cut at every double quote; pieces after an odd number of
    quotes are inside a quoted span.  An unclosed quote runs to the line end.
    """
    pieces = F.split(_col(line), '"', -1)
    cleaned = F.transform(pieces, lambda p, i: F.when(i % 2 == 1, F.replace(p, F.lit(","), F.lit(""))).otherwise(p))
    return F.array_join(cleaned, '"')


def encode_spaces(text: Column | str) -> Column:
    """Writes each white-space character as ``_`` (runs are not collapsed)."""
    return F.regexp_replace(_col(text), JAVA_SPACE, "_")


def decode_spaces(text: Column | str) -> Column:
    """Turns every ``_`` back into a space, including underscores that were there before."""
    return F.translate(_col(text), "_", " ")


def drop_final_cr(line: Column | str) -> Column:
    """The line without one final carriage return (files with CRLF endings)."""
    return F.regexp_replace(_col(line), "\r\\z", "")


def split_whitespace(line: Column | str) -> Column:
    """Fields of a report line split at runs of white space.

    Trailing white space gives no field and a leading run gives an empty
    first field, as the legacy readers did.
    """
    trimmed_end = F.regexp_replace(_col(line), r"\s+\z", "")
    return F.split(trimmed_end, JAVA_SPACE_RUN, -1)
