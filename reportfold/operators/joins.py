"""Join helpers that keep big joins skew-safe and broadcast only what is proven small."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup that is shipped whole to every task: at most this many rows and this many bytes
# of column values (text counted by its UTF-8 length, any other value as 8 bytes).
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> Column:
    """Aggregate: the summed size of the rows' values, an estimate of the broadcast table's size."""
    sizes = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if f.dataType.typeName() == "string"
             else F.lit(8) for f in df.schema.fields]
    return F.sum(reduce(lambda a, b: a + b, sizes, F.lit(0)).cast("long"))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows holding at most
    ``max_bytes`` of values, else unchanged.

    The check is one job that reads only up to ``max_rows + 1`` rows. Beyond either bound the join
    stays a shuffle join, which scales with the data instead of with one task's memory.
    """
    probe = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), estimated_bytes(df).alias("b")).first()
    if probe["n"] <= max_rows and (probe["b"] or 0) <= max_bytes:
        return F.broadcast(df)
    return df


def left_join_on_key(left: DataFrame, rights: list[DataFrame], key: str) -> DataFrame:
    """``left`` LEFT JOIN each of ``rights`` USING (key), NULL-key rows bypassing the shuffles.

    NULL keys never match, yet a shuffle join would send them all to one task. They take one
    separate branch with the right sides' columns set to NULL. Each right side must have one row
    per key (an aggregate), so the joins never multiply rows.
    """
    matched = left.where(F.col(key).isNotNull())
    extra = []
    for right in rights:
        matched = matched.join(right, key, "left")
        extra += [(c, right.schema[c].dataType) for c in right.columns if c != key]
    unmatched = left.where(F.col(key).isNull()).select(
        *left.columns, *[F.lit(None).cast(t).alias(c) for c, t in extra])
    return matched.select(*left.columns, *[c for c, _ in extra]).unionByName(unmatched)


def not_header(df: DataFrame, first_column: str) -> DataFrame:
    """Rows that are not a file's header line loaded as data (the value equals its column name)."""
    return df.where(F.coalesce(F.lower(F.col(first_column)) != first_column.lower(), F.lit(True)))
