"""The whole report database: every table that results from the loaded tables and the landed releases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportfold.layouts import LAYOUTS, LEGACY, REPORT_TABLES
from reportfold.operators import combine
from reportfold.operators.joins import not_header


def report_tables(loaded: dict[str, DataFrame], landed: dict[str, DataFrame], products: DataFrame,
                  unique_cases: DataFrame) -> dict[str, DataFrame]:
    """The tables of the database by name.

    ``loaded`` holds the report tables of earlier releases and country_code, ``landed`` all 14 tables of
    new ones. Equal rows are all kept; header lines of legacy files that were loaded as data are not.
    """
    made = {}
    for name, lay in LAYOUTS.items():
        made[name] = landed[name].select(*lay.columns)
        if name in REPORT_TABLES:
            old = not_header(loaded[name], "isr") if lay.era == LEGACY else loaded[name]
            made[name] = old.select(*lay.columns).unionByName(made[name])
    return made | {
        "nda": products,
        "country_code": loaded["country_code"],
        "all_drug": combine.all_drug(made["drug"], made["drug_legacy"]),
        "all_outc": combine.all_outc(made["outc"], made["outc_legacy"]),
        "unique_all_case": unique_cases,
    }


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, rows for each of ``tables``."""
    return reduce(DataFrame.unionByName, [table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
                                          for name, table in tables.items()])
