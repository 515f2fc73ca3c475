"""What changed between two versions of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``key``, ``change``, then every other column as ``old_<column>`` and ``new_<column>``, for each row
    that differs. ``key`` is unique in both tables.

    ``change`` is 'added', 'dropped' or 'replaced'. NULL equals NULL, in the key as in the other columns. A
    row is there or not by a mark of its own, so rows with nothing but NULLs are told from absent ones.
    """
    values = [c for c in old.columns if c != key]
    sides = [table.select(F.col(key).alias(f"{name}_key"), F.lit(True).alias(f"has_{name}"), *[F.col(c).alias(f"{name}_{c}") for c in values])
             for name, table in (("old", old), ("new", new))]
    both = sides[0].join(sides[1], F.col("old_key").eqNullSafe(F.col("new_key")), "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in values], F.lit(True))
    change = (F.when(F.col("has_old").isNull(), "added").when(F.col("has_new").isNull(), "dropped").when(~same, "replaced"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select(F.coalesce("old_key", "new_key").alias(key), "change",
                    *[f"old_{c}" for c in values], *[f"new_{c}" for c in values]))
