"""Text column expressions: the '$' field tokenizer, header names, empty-to-NULL and term lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field of a '$'-delimited line, always preceded by a '$' (the tokenizer prefixes one):
# a field opening with '"' closes at the first '"' followed by '$' or the end of the line,
# an opening quote with no such close takes the rest of the line, any other field runs to the
# next '$'. Group 1 is the raw field text, quotes included.
_FIELD_PATTERN = r'(?s)\$("(?:.*?)"(?=\$|\z)|".*\z|[^$]*)'


def drop_final_cr(line: Column) -> Column:
    """Remove one final carriage return (CRLF files)."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Split a line on '$' into an array of field strings, honouring the leading-quote rule.

    A field that opens with a quote and closes with one before a '$' (or the end of the line) loses
    both quotes and may hold '$'; a quote anywhere else is ordinary text. Lines without any quote
    take the plain split, which gives the same fields.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit("$"), line), F.lit(_FIELD_PATTERN), 1)
    unquoted = F.transform(
        tokens,
        lambda t: F.when(
            # Only the closed-quote branch can yield a token that opens and ends with a quote.
            t.startswith('"') & t.endswith('"') & (F.length(t) >= 2),
            F.substring(t, 2, 2**31 - 1).substr(F.lit(1), F.length(t) - 2),
        ).otherwise(t),
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, r"\$", -1))


def nullif_empty(c: Column) -> Column:
    """Empty text is NULL: published files write absent values as empty fields."""
    return F.when(c != "", c)


def field_at(fields: Column, pos0: Column | int) -> Column:
    """The 0-based field of a split line, NULL when the line is short or the field empty."""
    idx = pos0 if isinstance(pos0, Column) else F.lit(pos0)
    return nullif_empty(F.when((idx >= 0) & (idx < F.size(fields)), F.get(fields, idx)))


def clean_header_name(name: Column) -> Column:
    """A header name without a leading byte-order mark and outer spaces, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(name, "^﻿", "")))


def tidy_name(name: Column) -> Column:
    """A name in upper case without outer white space and with single spaces inside; NULL if nothing is left.
    White space is all that Unicode counts as such."""
    words = F.regexp_replace(name, r"\p{IsWhite_Space}+", " ")
    return nullif_empty(F.upper(F.btrim(words)))


def term_list(value: str) -> Column:
    """Aggregate over column ``value``: its non-NULL values sorted by code point, joined with '|',
    then upper-cased in full Unicode.

    Repeats stay (the list is a multiset); a group of only NULLs gives NULL, never ''. The values
    are collected with partial aggregation on the map side, so a report with many rows is combined
    before the shuffle; strings sort by their UTF-8 bytes, which is code-point order.
    """
    values = F.collect_list(F.col(value))
    return F.when(F.size(values) > 0, F.upper(F.array_join(F.array_sort(values), "|")))
