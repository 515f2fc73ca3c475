"""Landed release archives, as one row per physical text line of each member.

``lines`` has columns archive, member, line_no (1-based), line (without its newline) and
landed_at. An archive or member landed twice repeats its rows; rows equal in (archive, member,
line_no) are copies. Only small per-member summaries (names, headers) are ever gathered; the lines
themselves stay distributed.

Zip archives become such lines with :func:`reportfold.sources.zips.read_zips`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from reportfold.functions.text import drop_final_cr
from reportfold.layouts import CURRENT, ENTITIES, LEGACY, PRODUCT_FILES

LINE_SCHEMA = StructType([
    StructField("archive", StringType(), False),
    StructField("member", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("line", StringType(), False),
    StructField("landed_at", TimestampType(), False),
])

# Releases up to and including this quarter were published in the legacy layout.
LAST_LEGACY_RELEASE = "12Q3"


def file_name(member: Column) -> Column:
    """The part of a member path after the last '/' (the whole path if it has none)."""
    return F.substring_index(member, "/", -1)


def stem(name: Column) -> Column:
    """A file name without its last '.' and what follows."""
    return F.regexp_replace(name, r"\.[^.]*$", "")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (archive, member, line_no): copies from repeated landings collapse.

    The aggregation is partial, so a member landed many times shrinks before the shuffle.
    """
    return lines.dropDuplicates(["archive", "member", "line_no"])


def members(lines: DataFrame) -> DataFrame:
    """Distinct (archive, member, file_name, is_product_archive): a small table, one row per member."""
    names = lines.select("archive", "member").distinct().withColumn("file_name", file_name(F.col("member")))
    products = (names.groupBy("archive")
                .agg(F.max(F.col("file_name").isin(*PRODUCT_FILES)).alias("is_product_archive")))
    return names.join(products, "archive")


def kept_member(member: Column, is_product_archive: Column) -> Column:
    """Extraction keeps text files under an a-prefixed folder, and all of a product archive."""
    text_under_a = (F.lower(F.substring(member, 1, 1)) == "a") & member.contains("/") \
        & F.lower(member).endswith(".txt")
    return is_product_archive | text_under_a


def archive_members(lines: DataFrame) -> DataFrame:
    """archive, member, file_name, lines: kept members with their number of distinct lines."""
    kept = members(lines).where(kept_member(F.col("member"), F.col("is_product_archive")))
    counts = (lines.select("archive", "member", "line_no").distinct()
              .groupBy("archive", "member").agg(F.count(F.lit(1)).cast("bigint").alias("lines")))
    return kept.join(counts, ["archive", "member"]).select("archive", "member", "file_name", "lines")


def missing_product_members(lines: DataFrame) -> DataFrame:
    """archive, member: each required product file absent from a product archive."""
    m = members(lines).where("is_product_archive")
    present = m.groupBy("archive").agg(
        F.collect_set(F.when(F.col("file_name").isin(*PRODUCT_FILES), F.col("file_name"))).alias("present"))
    required = F.array(*[F.lit(f) for f in PRODUCT_FILES])
    return present.select("archive", F.explode(F.array_except(required, F.col("present"))).alias("member"))


def release_era(release: Column) -> Column:
    """'legacy' for releases up to the last legacy quarter (two-digit year, 'Q', quarter), else 'current'."""
    legacy = release.rlike(r"^[0-9]{2}Q[0-9]$") & (release <= LAST_LEGACY_RELEASE)
    return F.when(legacy, F.lit(LEGACY)).otherwise(F.lit(CURRENT))


def route_members(lines: DataFrame) -> DataFrame:
    """archive, member, era, entity, release, output_name, status for every kept report file.

    The entity is the lower-cased first four letters of the file name; the release the last four
    of its stem. Files naming no known entity (stat, deleted-case lists) are 'skipped' but listed.
    """
    m = members(lines).where(~F.col("is_product_archive")
                             & kept_member(F.col("member"), F.col("is_product_archive")))
    s = stem(F.col("file_name"))
    entity = F.lower(F.substring(F.col("file_name"), 1, 4))
    release = F.upper(F.substring(s, -4, 4))
    return m.select(
        "archive", "member", release_era(release).alias("era"), entity.alias("entity"),
        release.alias("release"), F.upper(s).alias("output_name"),
        F.when(entity.isin(*ENTITIES), F.lit("routed")).otherwise(F.lit("skipped")).alias("status"))


def skipped_members(lines: DataFrame) -> DataFrame:
    """archive, member, reason, lines: report files that the ingest skips, with their number of lines."""
    entity = F.col("entity")
    reason = (F.when(entity == "stat", "stat file").when(entity == "dele", "deleted-case list").otherwise("unknown entity"))
    skipped = route_members(lines).where(F.col("status") == "skipped").select("archive", "member", reason.alias("reason"))
    return skipped.join(archive_members(lines).select("archive", "member", "lines"), ["archive", "member"])


def member_headers(lines: DataFrame) -> DataFrame:
    """archive, member, header: each member's line 1 without a final carriage return."""
    return (lines.where(F.col("line_no") == 1)
            .groupBy("archive", "member").agg(F.min(drop_final_cr(F.col("line"))).alias("header")))


def routed_members(lines: DataFrame) -> DataFrame:
    """Routed members with their header line; small enough to ship to every task when bounded."""
    routes = route_members(lines).where(F.col("status") == "routed")
    return routes.join(member_headers(lines), ["archive", "member"], "left")


def header_layouts(lines: DataFrame) -> DataFrame:
    """era, entity, header, members: the distinct header lines of routed members."""
    return (routed_members(lines).where(F.col("header").isNotNull())
            .groupBy("era", "entity", "header").agg(F.count(F.lit(1)).cast("bigint").alias("members")))
