"""Data-quality measures over the loaded report tables and over one de-duplication run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportfold.operators.joins import not_header


def _one_row_per_name(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def duplicate_report_rows(tables: dict[str, DataFrame], names: list[str]) -> DataFrame:
    """Per table: rows, distinct rows (NULL equal to NULL) and header lines loaded as data."""
    parts = []
    for name in names:
        df = tables[name]
        first = df.columns[0]
        header = F.coalesce(F.lower(F.col(first)) == first.lower(), F.lit(False))
        # Group identical rows first (partially aggregated, so repeats collapse before the shuffle),
        # then total the group counts.
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"), F.max(header.cast("int")).alias("_h"))
        parts.append(groups.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            F.coalesce(F.sum(F.col("_n") * F.col("_h")), F.lit(0)).cast("bigint").alias("header_rows"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows", "header_rows"))
    return _one_row_per_name(parts)


# (child table, parent table, key) pairs checked for rows whose report does not exist.
CHILD_TABLES = (
    ("drug", "demo", "primaryid"), ("reac", "demo", "primaryid"), ("outc", "demo", "primaryid"),
    ("drug_legacy", "demo_legacy", "isr"), ("reac_legacy", "demo_legacy", "isr"),
    ("outc_legacy", "demo_legacy", "isr"),
)


def orphan_child_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per child table: rows whose non-NULL key matches no parent key, and how many such keys."""
    parts = []
    for child_name, parent_name, key in CHILD_TABLES:
        child, parent = tables[child_name], tables[parent_name]
        if key == "isr":
            child, parent = not_header(child, "isr"), not_header(parent, "isr")
        parents = parent.where(F.col(key).isNotNull()).select(key).distinct()
        # Count per key first so a hot key is one row before the anti join.
        per_key = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        orphans = per_key.join(parents, key, "left_anti")
        parts.append(orphans.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.lit(1)).cast("bigint").alias("orphan_keys"),
        ).select(F.lit(child_name).alias("table_name"), "orphan_rows", "orphan_keys"))
    return _one_row_per_name(parts)


def dedup_summary(merged: DataFrame, imputed: DataFrame, latest: DataFrame, incomplete: DataFrame,
                  dropped: DataFrame, unique: DataFrame) -> DataFrame:
    """One row of counts describing a de-duplication run; unique_cases = cases - dropped."""
    def count_of(df: DataFrame, name: str, cond=None) -> DataFrame:
        sel = df if cond is None else df.where(cond)
        return sel.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(F.lit(name).alias("k"), "n")

    parts = [
        count_of(merged, "reports"),
        count_of(merged, "legacy_reports", F.col("database") == "LAERS"),
        imputed.where(F.col("imputed_field_name").isNotNull()).groupBy(F.col("imputed_field_name").alias("k"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .select(F.concat(F.lit("imputed_"), F.when(F.col("k") == "reporter_country", F.lit("country"))
                         .otherwise(F.col("k"))).alias("k"), "n"),
        count_of(latest, "cases"),
        count_of(incomplete, "incomplete"),
        count_of(dropped, "dropped"),
        count_of(unique, "unique_cases"),
        count_of(unique, "unique_legacy", F.col("isr").isNotNull()),
    ]
    names = ["reports", "legacy_reports", "imputed_event_dt", "imputed_age", "imputed_sex", "imputed_country",
             "cases", "incomplete", "dropped", "unique_cases", "unique_legacy"]
    stacked = _one_row_per_name(parts)
    return stacked.agg(*[F.coalesce(F.max(F.when(F.col("k") == n, F.col("n"))), F.lit(0)).cast("bigint").alias(n)
                         for n in names])
