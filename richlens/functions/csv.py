"""Splitting delimited text lines into fields, as column expressions.

Two splitters exist because the list files were read two ways:

* :func:`csv_fields` is quote aware: commas inside double quotes do not split,
  enclosing quotes are removed, doubled quotes inside become one, an unclosed
  quote runs to the line end, and empty fields are null.
* :func:`plain_fields` splits at every comma, ignoring quotes, and drops
  trailing empty fields.

Both are built from Spark's higher-order functions and run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_count(line: Column | str) -> Column:
    c = _col(line)
    return F.length(c) - F.length(F.replace(c, F.lit('"'), F.lit("")))


def has_unclosed_quote(line: Column | str) -> Column:
    """True when a double quote is still open at the end of the line."""
    return quote_count(line) % 2 == 1


def raw_csv_fields(line: Column | str) -> Column:
    """The fields of ``line`` split at commas outside double quotes, quotes kept.

    The line is cut at each quote.  Pieces with an even index lie outside
    quotes and their commas separate fields; pieces with an odd index lie inside
    quotes and are appended whole to the current field.  Each step only touches
    the last field, so the cost is linear in the number of fields and quotes.
    """
    pieces = F.transform(F.split(_col(line), '"', -1), lambda p, i: F.struct(i.alias("i"), p.alias("p")))

    def step(acc: Column, e: Column) -> Column:
        text = F.when(e["i"] > 0, F.concat(F.lit('"'), e["p"])).otherwise(e["p"])
        head = F.slice(acc, 1, F.size(acc) - 1)
        last = F.element_at(acc, -1)
        parts = F.split(text, ",", -1)
        outside = F.concat(head, F.array(F.concat(last, F.element_at(parts, 1))), F.slice(parts, 2, F.size(parts) - 1))
        inside = F.concat(head, F.array(F.concat(last, text)))
        return F.when(e["i"] % 2 == 0, outside).otherwise(inside)

    return F.aggregate(pieces, F.array(F.lit("")), step)


def unquote(field: Column) -> Column:
    """Removes enclosing quotes and turns doubled quotes into one; empty becomes null."""
    closed = (F.length(field) >= 2) & field.endswith('"') & (quote_count(field) % 2 == 0)
    inner = F.when(closed, F.substring(field, 2, F.length(field) - 2)).otherwise(F.substring(field, 2, 1 << 30))
    value = F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
    return F.nullif(value, F.lit(""))


def csv_fields(line: Column | str) -> Column:
    """Quote-aware fields of ``line`` with quotes removed and empty fields as null."""
    return F.transform(raw_csv_fields(line), unquote)


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a field array, null when the line is shorter."""
    return F.get(_col(fields), index)


def plain_fields(line: Column | str, sep: str = ",") -> Column:
    """Fields split at every ``sep``, quotes ignored, trailing empty fields dropped.

    A line that is empty or only separators gives one empty field.
    """
    trimmed = F.regexp_replace(_col(line), "(?:" + _regex_quote(sep) + ")+\\z", "")
    return F.split(trimmed, _regex_quote(sep), -1)


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in s)
