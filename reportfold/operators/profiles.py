"""Report profiles: each report with its demographics, dates and drug and reaction lists.

A profile is what de-duplication compares. Current reports are keyed by ``primaryid`` and legacy
reports by ``isr``; the two eras merge into one schema in which a legacy report's country name has
become a two-letter code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportfold.functions.text import term_list
from reportfold.layouts import MERGED_COLUMNS
from reportfold.operators.joins import bounded_broadcast, left_join_on_key, not_header


def term_lists(rows: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """One row per non-NULL ``key``: the sorted, upper-cased, '|'-joined list of ``value``."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(term_list(value).alias(out))


def drug_lists(drug: DataFrame) -> DataFrame:
    """primaryid, drugname_list for current drug rows."""
    return term_lists(drug, "primaryid", "drugname", "drugname_list")


def reaction_lists(reac: DataFrame) -> DataFrame:
    """primaryid, reac_pt_list for current reaction rows."""
    return term_lists(reac, "primaryid", "pt", "reac_pt_list")


def drug_lists_legacy(drug_legacy: DataFrame) -> DataFrame:
    """isr, drugname_list for legacy drug rows; header lines loaded as data are ignored."""
    return term_lists(not_header(drug_legacy, "isr"), "isr", "drugname", "drugname_list")


def reaction_lists_legacy(reac_legacy: DataFrame) -> DataFrame:
    """isr, reac_pt_list for legacy reaction rows; header lines loaded as data are ignored."""
    return term_lists(not_header(reac_legacy, "isr"), "isr", "pt", "reac_pt_list")


def current_profiles(demo: DataFrame, drug: DataFrame, reac: DataFrame) -> DataFrame:
    """One row per demo row with its drug and reaction lists (NULL when the report has none).

    Lists are aggregated before the join so drugs are never multiplied by reactions.
    """
    base = demo.select("caseid", "caseversion", "i_f_code", "event_dt", "age", "sex",
                       "reporter_country", "primaryid", "fda_dt")
    out = left_join_on_key(base, [drug_lists(drug), reaction_lists(reac)], "primaryid")
    return out.select("caseid", "caseversion", "i_f_code", "event_dt", "age", "sex", "reporter_country",
                      "primaryid", "drugname_list", "reac_pt_list", "fda_dt")


def legacy_profiles(demo_legacy: DataFrame, drug_legacy: DataFrame, reac_legacy: DataFrame) -> DataFrame:
    """One row per legacy demo row (header lines dropped) with its drug and reaction lists."""
    base = not_header(demo_legacy, "isr").select(
        "case", "i_f_cod", "event_dt", "age", "gndr_cod", "reporter_country", "isr", "fda_dt")
    out = left_join_on_key(base, [drug_lists_legacy(drug_legacy), reaction_lists_legacy(reac_legacy)], "isr")
    return out.select("case", "i_f_cod", "event_dt", "age", "gndr_cod", "reporter_country", "isr",
                      "drugname_list", "reac_pt_list", "fda_dt")


def country_lookup(country_code: DataFrame) -> DataFrame:
    """(name_key, code): the lookup keyed by the upper-cased name, shipped whole when small."""
    return bounded_broadcast(country_code.select(
        F.upper("country_name").alias("name_key"), F.col("country_code").alias("code")))


def with_country_code(df: DataFrame, name_col: str, country_code: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the code whose name equals ``name_col`` ignoring letter case, NULL if none.

    Names are not trimmed, so a trailing space prevents a match.
    """
    lookup = country_lookup(country_code)
    return (df.join(lookup, F.upper(F.col(name_col)) == lookup["name_key"], "left")
            .drop("name_key").withColumnRenamed("code", out))


def standardize_legacy_country(demo_legacy: DataFrame, country_code: DataFrame) -> DataFrame:
    """Each distinct non-NULL legacy country name with its code (NULL when unmatched)."""
    names = (not_header(demo_legacy, "isr").where(F.col("reporter_country").isNotNull())
             .select("reporter_country").distinct())
    return with_country_code(names, "reporter_country", country_code, "country_code")


def unmatched_country_names(demo_legacy: DataFrame, country_code: DataFrame) -> DataFrame:
    """Legacy country names the lookup cannot map, with the number of reports carrying each."""
    counts = (not_header(demo_legacy, "isr").where(F.col("reporter_country").isNotNull())
              .groupBy("reporter_country").agg(F.count(F.lit(1)).alias("reports")))
    coded = with_country_code(counts, "reporter_country", country_code, "code")
    return coded.where(F.col("code").isNull()).select("reporter_country", "reports")


def harmonize_current(profiles: DataFrame) -> DataFrame:
    """Current profiles in the merged schema."""
    null = F.lit(None).cast("string")
    return profiles.select(
        F.lit("FAERS").alias("database"), "caseid", null.alias("isr"), "caseversion", "i_f_code",
        "event_dt", "age", "sex", "reporter_country", "primaryid", "drugname_list", "reac_pt_list",
        "fda_dt", null.alias("imputed_field_name"))


def harmonize_legacy(profiles: DataFrame, country_code: DataFrame) -> DataFrame:
    """Legacy profiles in the merged schema: the case id plus '0' stands in for a report id."""
    null = F.lit(None).cast("string")
    coded = with_country_code(profiles, "reporter_country", country_code, "country")
    return coded.select(
        F.lit("LAERS").alias("database"), F.col("case").alias("caseid"), "isr",
        F.lit("0").alias("caseversion"), F.col("i_f_cod").alias("i_f_code"), "event_dt", "age",
        F.col("gndr_cod").alias("sex"), F.col("country").alias("reporter_country"),
        F.concat(F.col("case"), F.lit("0")).alias("primaryid"), "drugname_list", "reac_pt_list",
        "fda_dt", null.alias("imputed_field_name"))


def merged_profiles(tables: dict[str, DataFrame], distinct: bool = True) -> DataFrame:
    """Current and legacy profiles in one schema; rows published twice appear once.

    ``distinct=False`` keeps repeats, for consumers whose result repeats cannot change (imputation
    donors are maxima and survivor selection is a top-1), saving a shuffle of every report.
    """
    current = harmonize_current(current_profiles(tables["demo"], tables["drug"], tables["reac"]))
    legacy = harmonize_legacy(
        legacy_profiles(tables["demo_legacy"], tables["drug_legacy"], tables["reac_legacy"]),
        tables["country_code"])
    merged = current.unionByName(legacy).select(*MERGED_COLUMNS)
    return merged.distinct() if distinct else merged
