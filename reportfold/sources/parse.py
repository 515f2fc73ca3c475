"""Parsing landed report files into the layouts of the 14 report tables, and the product list.

Current-era files bind columns by each file's own header (layouts drift between releases: columns
come and go, change case, gain a byte-order mark or spaces, or appear under an older name).
Legacy-era files bind by position. Both split fields on '$' with the leading-quote rule of
:func:`reportfold.functions.text.split_fields`; missing trailing fields are NULL, extra fields are
ignored and empty fields are NULL. Values are never trimmed or re-cased.

Header binding stays in the JVM: each member's header is turned into one column position per
layout column in a small per-member table, which is broadcast (when bounded) and joined to the
lines; every line then reads its fields by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportfold.functions.text import clean_header_name, drop_final_cr, field_at, nullif_empty, split_fields
from reportfold.layouts import CURRENT, LEGACY, PRODUCT_COLUMNS, Layout, layout
from reportfold.operators.joins import bounded_broadcast
from reportfold.sources import archives

KEYS = ("archive", "member", "line_no")


def header_positions(header: Column, lay: Layout) -> list[Column]:
    """For each layout column (and each alias), its 1-based position among the header's names, 0 if absent."""
    names = F.transform(split_fields(header), clean_header_name)
    cols = list(lay.columns) + list(lay.aliases.values())
    return [F.array_position(names, F.lit(c)).alias(f"_pos_{c}") for c in cols]


def bind_by_header(rows: DataFrame, lay: Layout, keep=KEYS) -> DataFrame:
    """``keep`` columns, then the layout columns read from ``fields`` at each row's ``_pos_<column>``."""
    def value(c: str) -> Column:
        v = field_at(F.col("fields"), F.col(f"_pos_{c}") - 1)
        alias = lay.aliases.get(c)
        if alias:
            v = F.coalesce(v, field_at(F.col("fields"), F.col(f"_pos_{alias}") - 1))
        return v.alias(c)
    return rows.select(*keep, *[value(c) for c in lay.columns])


def bind_by_position(rows: DataFrame, lay: Layout, keep=KEYS) -> DataFrame:
    """``keep`` columns, then the layout columns read from ``fields`` by position."""
    return rows.select(*keep, *[field_at(F.col("fields"), i).alias(c) for i, c in enumerate(lay.columns)])


def current_member_positions(routed: DataFrame, entity: str) -> DataFrame:
    """archive, member and the header positions of the current-era members of ``entity``."""
    lay = layout(CURRENT, entity)
    m = routed.where((F.col("era") == CURRENT) & (F.col("entity") == entity))
    return m.select("archive", "member", *header_positions(F.col("header"), lay))


def parse_current(lines: DataFrame, entity: str, routed: DataFrame | None = None) -> DataFrame:
    """archive, member, line_no, then the current layout of ``entity``: one row per data line."""
    lay = layout(CURRENT, entity)
    routed = routed if routed is not None else archives.routed_members(lines)
    positions = bounded_broadcast(current_member_positions(routed, entity))
    # The broadcast join keeps only this entity's lines before copies are removed, so the
    # de-duplicating shuffle carries nothing else.
    data = (archives.distinct_lines(lines.where(F.col("line_no") > 1).join(positions, ["archive", "member"]))
            .withColumn("line", drop_final_cr(F.col("line"))).where(F.col("line") != "")
            .withColumn("fields", split_fields(F.col("line"))))
    return bind_by_header(data, lay)


def is_legacy_header(fields: Column) -> Column:
    return F.coalesce(F.lower(F.get(fields, 0)) == "isr", F.lit(False))


def parse_legacy(lines: DataFrame, entity: str, routed: DataFrame | None = None) -> DataFrame:
    """archive, member, line_no, then the legacy layout of ``entity``; header lines give no row."""
    lay = layout(LEGACY, entity)
    routed = routed if routed is not None else archives.routed_members(lines)
    m = bounded_broadcast(routed.where((F.col("era") == LEGACY) & (F.col("entity") == entity))
                          .select("archive", "member"))
    data = (archives.distinct_lines(lines.join(m, ["archive", "member"]))
            .withColumn("line", drop_final_cr(F.col("line"))).where(F.col("line") != "")
            .withColumn("fields", split_fields(F.col("line")))
            .where(~is_legacy_header(F.col("fields"))))
    return bind_by_position(data, lay)


def parse(lines: DataFrame, era: str, entity: str, routed: DataFrame | None = None) -> DataFrame:
    return (parse_current if era == CURRENT else parse_legacy)(lines, entity, routed)


def parse_products(lines: DataFrame) -> DataFrame:
    """archive, line_no and the 14 product columns of every products.txt, split on '~'.

    Quote characters are ordinary text here.
    """
    prod = (archives.distinct_lines(
                lines.where((archives.file_name(F.col("member")) == "products.txt") & (F.col("line_no") > 1)
                            & (F.col("line") != "")))
            .withColumn("fields", F.split(F.col("line"), "~", -1)))
    return prod.select("archive", "line_no",
                       *[nullif_empty(F.when(F.size("fields") > i, F.get(F.col("fields"), i))).alias(c)
                         for i, c in enumerate(PRODUCT_COLUMNS)])


def split_form_route(products: DataFrame) -> DataFrame:
    """Add drug_form, the text before the last ';' of dfroute, and route, the text after the first.

    Both are NULL when dfroute has no ';'; ';ORAL' has a real empty form.
    """
    has = F.col("dfroute").contains(";")
    return products.withColumns({
        "drug_form": F.when(has, F.regexp_extract("dfroute", r"(?s)^(.*);", 1)),
        "route": F.when(has, F.regexp_extract("dfroute", r"(?s);(.*)$", 1)),
    })


def product_form_route(products: DataFrame) -> DataFrame:
    """dfroute, drug_form, route for each distinct non-NULL dfroute."""
    forms = products.where(F.col("dfroute").isNotNull()).select("dfroute").distinct()
    return split_form_route(forms)
