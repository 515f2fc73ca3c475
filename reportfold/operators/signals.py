"""Counts over de-duplicated reports: which reactions and outcomes come with which drugs.

The rows of one report meet once, by its id, and become one row with the report's different drugs, terms
or outcomes. All counts follow from those rows. They are summed in their tasks before they move, so a
drug or term named by a large share of all reports costs no task more than others do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportfold.session import store


def report_values(reports: DataFrame, key: str, values: dict[str, tuple[DataFrame, Column]]) -> DataFrame:
    """One row for each of ``reports`` (key) that occurs in a table of ``values``: for each name an array of
    the different values, NULLs left out, that the column gives in the rows of the report."""
    rows = [table.select(key, *[(column if own == name else F.lit(None).cast("string")).alias(own) for own in values])
            for name, (table, column) in values.items()]
    known = reports.select(key).where(F.col(key).isNotNull())
    return (reduce(DataFrame.unionByName, rows).join(known, key, "left_semi")
            .groupBy(key).agg(*[F.collect_set(name).alias(name) for name in values]))


def _both_eras(survivors: DataFrame, tables: dict[str, DataFrame], values: dict[str, tuple[str, Column]]) -> DataFrame:
    """The values of all surviving reports: current ones by primaryid, legacy ones by isr."""
    current = report_values(survivors.where("isr is null"), "primaryid", {n: (tables[t], c) for n, (t, c) in values.items()})
    legacy = report_values(survivors, "isr", {n: (tables[f"{t}_legacy"], c) for n, (t, c) in values.items()})
    return current.withColumnRenamed("primaryid", "report").withColumn("legacy", F.lit(False)).unionByName(
        legacy.withColumnRenamed("isr", "report").withColumn("legacy", F.lit(True)))


def drug_reaction_signals(tables: dict[str, DataFrame], survivors: DataFrame) -> DataFrame:
    """For each drug and reaction term named together: the reports with both, with the drug, with the term
    and in all, and the proportional reporting ratio: how much more often the term comes with the drug than
    without it. The ratio is NULL if the term never comes without the drug.

    ``tables`` holds drug, reac and their legacy twins, ``survivors`` caseid, primaryid and isr. Names are
    compared in upper case. Reports without a drug name or without a term do not count.
    """
    reports = store(_both_eras(survivors, tables, {"drugs": ("drug", F.upper("drugname")), "terms": ("reac", F.upper("pt"))})
                          .where((F.size("drugs") > 0) & (F.size("terms") > 0)).select("drugs", "terms"))
    count = F.count(F.lit(1))
    by_drug = reports.select(F.explode("drugs").alias("drugname")).groupBy("drugname").agg(count.alias("drug_reports"))
    by_term = reports.select(F.explode("terms").alias("pt")).groupBy("pt").agg(count.alias("reaction_reports"))
    total = reports.count()
    pairs = reports.select(F.explode("drugs").alias("drugname"), "terms").select("drugname", F.explode("terms").alias("pt"))
    counted = (pairs.groupBy("drugname", "pt").agg(count.alias("reports")).join(by_drug, "drugname").join(by_term, "pt")
               .withColumn("total_reports", F.lit(total).cast("bigint")))
    without = F.col("reaction_reports") - F.col("reports")
    ratio = (F.col("reports") / F.col("drug_reports")) / (without / (F.col("total_reports") - F.col("drug_reports")))
    return counted.select("drugname", "pt", "reports", "drug_reports", "reaction_reports", "total_reports",
                          F.when(without > 0, ratio).alias("prr"))


def drug_outcome_trends(tables: dict[str, DataFrame], profiles: DataFrame) -> DataFrame:
    """For each drug, year and outcome: the reports with them, and all with the drug in that year.

    ``tables`` holds drug, outc and their legacy twins, ``profiles`` the surviving report profiles. The year
    is that of fda_dt, NULL unless it begins with four digits. A report that stands for several cases
    counts in the year of each; one without an outcome counts under a NULL outcome.
    """
    year = F.when(F.col("fda_dt").rlike("^[0-9]{4}"), F.substring("fda_dt", 1, 4).cast("int"))
    legacy = F.col("isr").isNotNull()
    years = (profiles.select(F.when(legacy, F.col("isr")).otherwise(F.col("primaryid")).alias("report"), legacy.alias("legacy"), year.alias("year"))
             .where(F.col("report").isNotNull()).distinct())
    reports = _both_eras(profiles, tables, {"drugs": ("drug", F.upper("drugname")), "outcomes": ("outc", F.col("outc_cod"))}).where(F.size("drugs") > 0)
    entry = lambda code, is_total: F.named_struct(F.lit("outc_cod"), code, F.lit("is_total"), F.lit(is_total))
    none = F.lit(None).cast("string")
    found = F.transform(F.when(F.size("outcomes") > 0, F.col("outcomes")).otherwise(F.array(none)), lambda o: entry(o, False))
    counted = (reports.join(years, ["report", "legacy"])
               .select("year", F.explode("drugs").alias("drugname"), F.concat(found, F.array(entry(none, True))).alias("found"))
               .select("drugname", "year", F.explode("found").alias("o")).groupBy("drugname", "year", "o.outc_cod", "o.is_total")
               .agg(F.count(F.lit(1)).alias("reports")))
    # Each drug and year has one row for all its reports beside those of its outcomes.
    total = F.max(F.when(F.col("is_total"), F.col("reports"))).over(Window.partitionBy("drugname", "year"))
    return (counted.withColumn("drug_reports", total).where("not is_total")
            .select("drugname", "year", "outc_cod", "reports", "drug_reports"))


def product_reports(products: DataFrame, drug: DataFrame, drug_legacy: DataFrame, survivors: DataFrame) -> DataFrame:
    """For each application number and ingredient of ``products``: the surviving reports with a drug row of
    that application. Numbers are compared without leading zeros; applications that no report names have 0.
    """
    number = lambda c: F.regexp_replace(c, "^0+", "")
    wanted = products.where("appl_no is not null").select("appl_no", "ingredient").distinct().withColumn("number", number("appl_no"))
    rows = []
    for table, key in ((drug, "primaryid"), (drug_legacy, "isr")):
        known = (survivors.where("isr is null") if key == "primaryid" else survivors).select(key).where(F.col(key).isNotNull())
        rows.append(table.where("nda_num is not null").select(key, number("nda_num").alias("number")).join(known, key, "left_semi")
                    .select("number", F.col(key).alias("report"), F.lit(key).alias("era")))
    # Rows of other numbers go first, then repeats; what is left are single reports to count.
    named = rows[0].unionByName(rows[1]).join(wanted.select("number").distinct(), "number", "left_semi").distinct()
    counts = named.groupBy("number").agg(F.count(F.lit(1)).alias("reports"))
    return wanted.join(counts, "number", "left").select("appl_no", "ingredient", F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"))
