"""Cross-era tables of drugs, outcomes and other child rows, and their restriction to survivors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportfold.layouts import LAYOUTS
from reportfold.operators.joins import not_header


def cross_era(current: DataFrame, legacy: DataFrame, columns: list[str], renames: dict[str, str] | None = None,
              distinct: bool = True) -> DataFrame:
    """Union of a current and a legacy table matched by column name, NULL where a column is absent.

    Legacy header lines loaded as data are left out. ``renames`` maps legacy names to the combined
    ones (a legacy drug_seq is an indication's indi_drug_seq).
    """
    leg = not_header(legacy, "isr")
    for old, new in (renames or {}).items():
        leg = leg.withColumnRenamed(old, new)

    def conform(df: DataFrame) -> DataFrame:
        return df.select(*[(F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c)
                           for c in columns])

    out = conform(current).unionByName(conform(leg))
    return out.distinct() if distinct else out


def all_drug(drug: DataFrame, drug_legacy: DataFrame) -> DataFrame:
    """Drug rows of both eras in the 20 current columns plus isr, each distinct row once."""
    return cross_era(drug, drug_legacy, list(LAYOUTS["drug"].columns) + ["isr"])


def all_outc(outc: DataFrame, outc_legacy: DataFrame) -> DataFrame:
    """Outcome rows of both eras: primaryid, caseid, outc_cod, isr, each distinct row once."""
    return cross_era(outc, outc_legacy, list(LAYOUTS["outc"].columns) + ["isr"])


def surviving_rows(rows: DataFrame, survivors: DataFrame) -> DataFrame:
    """Distinct rows of a cross-era table whose report survives de-duplication.

    Current rows (isr NULL) match a survivor's primaryid, legacy rows its isr. Two semi joins on
    single keys replace one join on an OR condition, which Spark could only run as a nested loop. Rows
    of different eras are never equal, so each era drops its repeats where the join has put them.
    """
    pids = survivors.where(F.col("primaryid").isNotNull()).select("primaryid")
    isrs = survivors.where(F.col("isr").isNotNull()).select("isr")
    current = rows.where(F.col("isr").isNull()).join(pids, "primaryid", "left_semi")
    legacy = rows.where(F.col("isr").isNotNull()).join(isrs, "isr", "left_semi")
    return current.distinct().unionByName(legacy.distinct()).select(*rows.columns)


def surviving_distinct(current: DataFrame, legacy: DataFrame, columns: list[str], survivors: DataFrame,
                       renames: dict[str, str] | None = None) -> DataFrame:
    """Distinct cross-era rows of surviving reports; the semi joins run before repeats are removed, so
    rows of dropped reports never get there."""
    rows = cross_era(current, legacy, columns, renames, distinct=False)
    return surviving_rows(rows, survivors)
