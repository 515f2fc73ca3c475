"""Loading the report tables and lookups stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table; columns keep their published text values."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def read_country_codes(spark: SparkSession, path: str) -> DataFrame:
    """The country lookup from a quoted UTF-8 CSV file with a header (country_name, country_code).

    Read as text with no inference, so the code 'NA' stays a code and never becomes a missing value.
    """
    return (spark.read.option("header", "true").option("escape", '"').option("encoding", "UTF-8")
            .schema("country_name string, country_code string").csv(path))


def extend_country_codes(standard: DataFrame, aliases: DataFrame) -> DataFrame:
    """The standard names followed by extra names (former names, aliases) mapped to codes."""
    return standard.select("country_name", "country_code").unionByName(aliases.select("country_name", "country_code"))
