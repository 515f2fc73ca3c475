"""Imputation: fill a report's single missing demographic field from complete reports of its case.

A report is filled only when it has a case id, exactly one of the four demographic fields is NULL,
and a complete report of the same case agrees on the other three. The value offered is the largest
one in code-point text order among those complete reports (so age '9' beats '65'). Donors come from
the rows before filling: a filled row equals its donor on all five columns, so it could never offer
anything new, and the four fields can be filled in one pass.

The plan is skew-safe: donors are a partially aggregated group-by, and only the rows that miss one
field are shuffled to meet them; every other row passes through without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportfold.layouts import DEMOGRAPHIC_FIELDS, MERGED_COLUMNS
from reportfold.session import materialize

_KEY_COLUMNS = ("caseid",) + DEMOGRAPHIC_FIELDS


def _others(field: str) -> list[str]:
    return [f for f in DEMOGRAPHIC_FIELDS if f != field]


def is_complete(df_cols=_KEY_COLUMNS) -> Column:
    """All of caseid and the four demographic fields are set."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in df_cols])


def missing_field() -> Column:
    """The name of the one NULL demographic field of a row with a case id, else NULL."""
    nulls = [F.col(f).isNull().cast("int") for f in DEMOGRAPHIC_FIELDS]
    one_missing = F.col("caseid").isNotNull() & (reduce(lambda a, b: a + b, nulls) == 1)
    which = F.coalesce(*[F.when(F.col(f).isNull(), F.lit(f)) for f in DEMOGRAPHIC_FIELDS])
    return F.when(one_missing, which)


def _match_keys(field: Column | str) -> list[Column]:
    """k1, k2, k3: the three demographic values other than ``field``, in field order."""
    fcol = F.lit(field) if isinstance(field, str) else field
    keys = []
    for i in range(3):
        branches = None
        for f in DEMOGRAPHIC_FIELDS:
            others = _others(f)
            branch = F.when(fcol == f, F.col(others[i]))
            branches = branch if branches is None else branches.when(fcol == f, F.col(others[i]))
        keys.append(branches.alias(f"_k{i + 1}"))
    return keys


def imputation_donors(merged: DataFrame, fields=DEMOGRAPHIC_FIELDS) -> DataFrame:
    """Per field, case and other three values: the largest value complete rows offer.

    Columns: field, caseid, event_dt, age, sex, reporter_country (the field's own column NULL),
    default_value.
    """
    complete = merged.where(is_complete()).select(*_KEY_COLUMNS)
    offers = complete.select(
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f).alias("value"),
                     *[(F.lit(None).cast("string") if c == f else F.col(c)).alias(c) for c in DEMOGRAPHIC_FIELDS])
            for f in fields])).alias("o"),
        "caseid")
    return (offers.select("o.field", "caseid", *[f"o.{c}" for c in DEMOGRAPHIC_FIELDS], "o.value")
            .groupBy("field", *_KEY_COLUMNS).agg(F.max("value").alias("default_value")))


def _fill(df: DataFrame, fields) -> DataFrame:
    """Fill the single missing field of rows whose missing field is one of ``fields``.

    ``df`` holds the merged columns and may carry more; donors are taken from ``df`` itself.
    """
    donors = imputation_donors(df, fields).select(
        "field", "caseid", *_match_keys(F.col("field")), "default_value")
    tagged = df.withColumn("_missing", missing_field())
    needs = F.coalesce(F.col("_missing").isin(*fields), F.lit(False))
    candidates = tagged.where(needs).select("*", *_match_keys(F.col("_missing"))) \
        .withColumn("field", F.col("_missing"))
    joined = candidates.join(donors, ["field", "caseid", "_k1", "_k2", "_k3"], "left")
    got = F.col("default_value").isNotNull()

    def filled_col(c: str) -> Column:
        if c in DEMOGRAPHIC_FIELDS:
            return F.when(got & (F.col("_missing") == c), F.col("default_value")).otherwise(F.col(c)).alias(c)
        if c == "imputed_field_name":
            return F.when(got, F.col("_missing")).otherwise(F.col(c)).alias(c)
        return F.col(c)

    filled = joined.select(*[filled_col(c) for c in df.columns])
    untouched = tagged.where(~needs).select(*df.columns)
    return untouched.unionByName(filled)


def impute_demographics(merged: DataFrame) -> DataFrame:
    """All four fields considered at once, donors from the rows before filling."""
    return _fill(merged, DEMOGRAPHIC_FIELDS).select(*MERGED_COLUMNS)


def impute_field(merged: DataFrame, field: str) -> DataFrame:
    """Fill only ``field``; every other row is unchanged."""
    return _fill(merged, (field,)).select(*MERGED_COLUMNS)


def impute_until_stable(merged: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Fill event_dt, then age, then sex, then reporter_country, donors recomputed after each step,
    and repeat whole passes until a pass fills nothing.

    Each step ends in a reliable checkpoint (in the session's checkpoint folder): a step reads its
    input three times (donors, rows to fill, rows passed through), so chaining steps lazily would
    recompute the first input 3^4 times per pass. A lost executor recomputes at most one step. The
    result equals :func:`impute_demographics`; the loop is the direct check of that law.
    """
    current = merged.select(*MERGED_COLUMNS)
    if checkpoint:
        current = materialize(current)
    while True:
        step = current.withColumn("_was_filled", F.col("imputed_field_name").isNotNull())
        for f in DEMOGRAPHIC_FIELDS:
            step = _fill(step, (f,))
            if checkpoint:
                step = materialize(step)
        changed = step.where(F.col("imputed_field_name").isNotNull() & ~F.col("_was_filled")).limit(1).count()
        current = step.select(*MERGED_COLUMNS)
        if changed == 0:
            return current
