"""Helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text handled at once in a Python task; longer single texts form a slice of their own.
SLICE_BYTES = 8 * 1024 * 1024


def utf8(column: str | Column) -> Column:
    """A text column as UTF-8 bytes, NULL as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``limit`` bytes of ``column``, or a single row."""
    for batch in batches:
        start, held = 0, 0
        for row, size in enumerate(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()):
            if held and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def with_columns(df: DataFrame, task, extra: str, *, text: str, limit: int = SLICE_BYTES) -> DataFrame:
    """``df`` plus the columns that ``task`` computes from the UTF-8 bytes of its ``text`` column.

    ``task`` turns a binary array of texts, NULL as the empty text, into one array for each added column.
    The other columns of ``df``, whatever their names, pass through beside it. Columns of ``df`` that have
    the name of a computed column are replaced.
    """
    added = df.sparkSession.createDataFrame([], extra).schema
    others = [c for c in df.columns if c not in added.names and c != text]
    # A struct without fields can't be sent, so it has one of its own.
    packed = df.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row"), F.col(f"`{text}`").alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "body", limit):
            body = part.column("body")
            made = task(pc.fill_null(body.cast(pa.binary()), b""))
            yield pa.RecordBatch.from_arrays([part.column("row"), body, *made.values()], ["row", "body", *made])
        pa.default_memory_pool().release_unused()  # the next tasks may be of another kind

    done = packed.mapInArrow(run, T.StructType([packed.schema["row"], packed.schema["body"], *added]))
    kept = [F.col("body").alias(text) if c == text else F.col(f"row.`{c}`") for c in df.columns if c not in added.names]
    return done.select(*kept, *[F.col(f"`{c}`") for c in added.names])
