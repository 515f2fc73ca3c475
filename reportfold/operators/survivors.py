"""Survivor selection: the latest report of each case, then one case per complete fingerprint.

Survivor order (all comparisons on text, by code point):
    primaryid DESC, database DESC, fda_dt DESC, i_f_code ASC, isr DESC
with NULL first in the descending keys and last in i_f_code. So report id '3009' outranks '30010'
(version 9 beats 10), a NULL fda_dt wins, a current id (case id plus version) beats a legacy one
(case id plus '0'), equal ids go to the legacy era, and among a case's legacy reports fda_dt, then
F before I, then isr decide. Remaining ties go to the row smallest in the other columns, so the
choice never depends on row order or partitioning.

Both selections are ``row_number() == 1`` over a window. Spark plans that as a partial top-1 on
the map side before the shuffle and a final top-1 after it, so a case or fingerprint holding a
third of all rows is cut to one row per task before it moves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportfold.layouts import FINGERPRINT_COLUMNS, PROFILE_COLUMNS


def survivor_order() -> list[Column]:
    return [
        F.col("primaryid").desc_nulls_first(),
        F.col("database").desc_nulls_first(),
        F.col("fda_dt").desc_nulls_first(),
        F.col("i_f_code").asc_nulls_last(),
        F.col("isr").desc_nulls_first(),
    ]


def _tie_breakers() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in FINGERPRINT_COLUMNS + ("caseversion",)]


def _first_per_group(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_report_per_case(imputed: DataFrame) -> DataFrame:
    """One row per caseid (all NULL-caseid rows form one group), in the 13 profile columns."""
    rows = imputed.select(*PROFILE_COLUMNS)
    return _first_per_group(rows, ["caseid"], survivor_order() + _tie_breakers())


def fingerprint_complete() -> Column:
    """The row has a case id and all six fingerprint columns set."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ("caseid",) + FINGERPRINT_COLUMNS])


def collapse_fingerprints(latest: DataFrame) -> DataFrame:
    """Among complete latest reports, the first of each fingerprint in survivor order.

    The fingerprint does not contain caseid, so this merges different cases that describe one
    event. Remaining ties go to the smaller caseid.
    """
    complete = latest.where(fingerprint_complete())
    return _first_per_group(complete, list(FINGERPRINT_COLUMNS),
                            survivor_order() + [F.col("caseid").asc()])


def incomplete_latest(latest: DataFrame) -> DataFrame:
    """Latest reports with a NULL caseid or a NULL fingerprint column; they are never merged."""
    return latest.where(~fingerprint_complete())


def report_keys(df: DataFrame) -> DataFrame:
    """caseid, primaryid, isr: primaryid is blanked for legacy reports, whose id is isr."""
    return df.select("caseid", F.when(F.col("isr").isNull(), F.col("primaryid")).alias("primaryid"), "isr")


def incomplete_cases(latest: DataFrame) -> DataFrame:
    return report_keys(incomplete_latest(latest))


def fingerprint_duplicate_cases(latest: DataFrame) -> DataFrame:
    """caseid, kept_caseid: each complete case dropped for sharing the fingerprint of a kept case."""
    kept = collapse_fingerprints(latest).select(*FINGERPRINT_COLUMNS, F.col("caseid").alias("kept_caseid"))
    complete = latest.where(fingerprint_complete()).select("caseid", *FINGERPRINT_COLUMNS)
    return (complete.join(kept, list(FINGERPRINT_COLUMNS), "inner")
            .where(F.col("caseid") != F.col("kept_caseid")).select("caseid", "kept_caseid"))


def surviving_profiles(latest: DataFrame) -> DataFrame:
    """The latest report of every surviving case: kept fingerprints plus all incomplete cases.

    The two parts are disjoint and each has one row per caseid, so no distinct is needed.
    """
    return collapse_fingerprints(latest).unionByName(incomplete_latest(latest))


def unique_cases(latest: DataFrame) -> DataFrame:
    """caseid, primaryid, isr of every surviving case."""
    return report_keys(surviving_profiles(latest))
