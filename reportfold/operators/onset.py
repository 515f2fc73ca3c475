"""How long after the start of a therapy the adverse event set in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def full_date(text: Column) -> Column:
    """The day that eight digits (YYYYMMDD) name; NULL for shorter dates and days that do not exist."""
    return F.when(text.rlike(r"\A[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))


def time_to_onset(periods: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """For each upper-cased drug name: the reports with an onset, and the median onset in days.

    The onset of a report and drug is the time from the earliest start of its therapy ``periods``
    (primaryid, isr, dsg_drug_seq, start_dt) to the report's earliest event date. There is none without
    both dates, or if the event came first. ``tables`` holds demo, drug and their legacy twins.

    Rows are cut to one per report and drug before drugs are compared, and medians come from counts of
    equal onsets, so a drug in a large share of all reports costs no task more than others.
    """
    onsets = []
    for key, suffix in (("primaryid", ""), ("isr", "_legacy")):
        own = periods.where("isr is null") if key == "primaryid" else periods
        starts = (own.select(key, F.col("dsg_drug_seq").alias("drug_seq"), full_date(F.col("start_dt")).alias("start"))
                  .where(F.col("start").isNotNull()).groupBy(key, "drug_seq").agg(F.min("start").alias("start")))
        events = (tables[f"demo{suffix}"].select(key, full_date(F.col("event_dt")).alias("event"))
                  .where(F.col("event").isNotNull()).groupBy(key).agg(F.min("event").alias("event")))
        names = tables[f"drug{suffix}"].select(key, "drug_seq", F.upper("drugname").alias("drugname")).where("drugname is not null")
        onsets.append(names.join(starts, [key, "drug_seq"]).groupBy(key, "drugname").agg(F.min("start").alias("start"))
                      .join(events, key).select("drugname", F.datediff("event", "start").alias("days")))
    return (reduce(DataFrame.unionByName, onsets).where("days >= 0").groupBy("drugname")
            .agg(F.count(F.lit(1)).alias("reports"), F.median("days").alias("median_days")))
