"""Comma-separated copies of normalized tables: written without a header, read back by position.

Options are chosen so every value survives the round trip exactly: outer spaces are kept, quotes
are doubled rather than backslash-escaped, every non-NULL value is quoted, and NULL is an empty
unquoted field. As in the published files, an empty field is a missing value, so '' reads back as
NULL (parsed tables never hold ''). Records end in '\n' only, so a value holding a carriage return
stays inside its quotes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reportfold.layouts import LAYOUTS, Layout

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "header": "false",
}


def write_normalized_csv(df: DataFrame, lay: Layout, path: str, partition_by: str = "release") -> None:
    """Write the layout columns of ``df`` in layout order, one folder per ``partition_by`` value,
    replacing earlier output."""
    (df.select(partition_by, *lay.columns).write.mode("overwrite").partitionBy(partition_by)
     .options(**CSV_OPTIONS).csv(path))


def read_normalized_csv(spark: SparkSession, lay: Layout, path: str, partition_by: str = "release") -> DataFrame:
    """Read headerless comma-separated files by position into ``lay``, with the partition column."""
    schema = StructType(lay.schema.fields + [StructField(partition_by, StringType(), True)])
    opts = dict(CSV_OPTIONS)
    opts.pop("quoteAll")
    opts.pop("emptyValue")
    df = spark.read.schema(schema).options(**opts).option("mode", "PERMISSIVE").csv(path)
    return df.select(partition_by, *lay.columns)


def load_normalized_tables(spark: SparkSession, folders: dict[str, str]) -> dict[str, DataFrame]:
    """Tables of the layout registry written by :func:`write_normalized_csv`, each read back from its
    folder by position."""
    return {name: read_normalized_csv(spark, LAYOUTS[name], folder) for name, folder in folders.items()}


def as_one_table(tables: dict[str, DataFrame]) -> DataFrame:
    """era, entity, release and fields, the values of the layout's columns in order, for each row of ``tables``."""
    return reduce(DataFrame.unionByName, [
        table.select(F.lit(LAYOUTS[name].era).alias("era"), F.lit(LAYOUTS[name].entity).alias("entity"), "release",
                     F.array(*LAYOUTS[name].columns).alias("fields")) for name, table in tables.items()])
