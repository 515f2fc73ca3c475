"""Ingest of landed release archives into the 14 report tables, and the product reference load.

``ingest_releases`` runs in three steps, each a plain Spark job:

1. a small member table: every kept member with its era, entity, release, status and header line
   (skipped members stay in it, so it reports what was skipped);
2. one pass over the lines: copies removed, lines joined to their member, split into fields, and
   staged as Parquet partitioned by era and entity;
3. per table, a partition-pruned read of the staged lines bound to the layout (by header or by
   position) and written partitioned by release, replacing earlier output.

The per-member audit (lines read, rows written, malformed rows) is computed from the staged lines.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reportfold.functions.text import drop_final_cr, split_fields
from reportfold.layouts import CURRENT, ENTITIES, LAYOUTS, LEGACY, PRODUCT_FILES, Layout, layout
from reportfold.operators.joins import bounded_broadcast
from reportfold.sources import archives, parse

# Lines of a member that are staged together.
STRETCH = 50_000

ERA_ENTITIES = [(era, entity) for era in (CURRENT, LEGACY) for entity in ENTITIES]


def table_name(era: str, entity: str) -> str:
    return entity if era == CURRENT else f"{entity}_legacy"


def member_table(lines: DataFrame) -> DataFrame:
    """Kept report members with era, entity, release, output_name, status and header."""
    return archives.route_members(lines).join(archives.member_headers(lines), ["archive", "member"], "left")


def stage_lines(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct non-empty lines of routed members with their fields and member information."""
    info = bounded_broadcast(members.where(F.col("status") == "routed")
                             .select("archive", "member", "era", "entity", "release", "header"))
    # A task gets whole stretches of a member, so it writes few files when tables are written apart. Copies
    # go before the lines get their header, which would move with each of them.
    stretch = ["archive", "member", "stretch"]
    routed = (lines.select("archive", "member", "line_no", "line").join(info.select("archive", "member"), ["archive", "member"], "left_semi")
              .withColumn("stretch", F.floor(F.col("line_no") / STRETCH)).repartition(*stretch))
    return (routed.dropDuplicates([*stretch, "line_no"]).join(info, ["archive", "member"])
            .withColumn("line", drop_final_cr(F.col("line"))).where(F.col("line") != "")
            .withColumn("fields", split_fields(F.col("line")))
            .select("era", "entity", "release", "archive", "member", "line_no", "line", "header", "fields"))


def write_staged(lines: DataFrame, members: DataFrame, path: str) -> DataFrame:
    """The staged lines written by era and entity, so that each table reads only its own."""
    staged = stage_lines(lines, members)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("era", "entity").parquet(path)
    return staged.sparkSession.read.schema(staged.schema).parquet(path)


def bind_staged(staged: DataFrame, members: DataFrame, lay: Layout) -> DataFrame:
    """Rows of one table from staged lines: keys, release, then the layout columns, after the layout's rule."""
    rows = _bound(staged, members, lay)
    return rows if lay.transform is None else lay.transform(rows).select(*rows.columns)


def _bound(staged: DataFrame, members: DataFrame, lay: Layout) -> DataFrame:
    era, entity = lay.era, lay.entity
    keep = parse.KEYS + ("release",)
    part = staged.where((F.col("era") == era) & (F.col("entity") == entity))
    if era == CURRENT:
        routed = members.where(F.col("status") == "routed")
        positions = bounded_broadcast(parse.current_member_positions(routed, entity))
        rows = part.where(F.col("line_no") > 1).join(positions, ["archive", "member"])
        return parse.bind_by_header(rows, lay, keep)
    rows = part.where(~parse.is_legacy_header(F.col("fields")))
    return parse.bind_by_position(rows, lay, keep)


def _layout_count(entity: Column) -> Column:
    counts = None
    for e in ENTITIES:
        n = len(layout(LEGACY, e).columns)
        counts = F.when(entity == e, F.lit(n)) if counts is None else counts.when(entity == e, F.lit(n))
    return counts


def ingest_audit(staged: DataFrame, members: DataFrame) -> DataFrame:
    """archive, member, rows_read, rows_written, rows_malformed for every routed member.

    rows_read counts the non-empty lines (a current file's header excluded); rows_written the rows
    the parse keeps (legacy header lines are not kept); rows_malformed the kept rows whose field
    count differs from the header's (current) or the layout's (legacy, not counting one empty
    field after a final '$').
    """
    current = F.col("era") == CURRENT
    data = staged.where(~(current & (F.col("line_no") == 1)))
    written = current | ~parse.is_legacy_header(F.col("fields"))
    n_fields = F.size("fields")
    # After an unclosed leading quote a final '$' is text, and no empty field follows it.
    legacy_n = n_fields - F.when(F.col("line").endswith("$") & (F.element_at("fields", -1) == ""), 1).otherwise(0)
    malformed = written & F.when(current, n_fields != F.size(split_fields(F.col("header"))))\
        .otherwise(legacy_n != _layout_count(F.col("entity")))
    counts = data.groupBy("archive", "member").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(written, 1)).alias("rows_written"),
        F.count(F.when(malformed, 1)).alias("rows_malformed"))
    # Every routed member has a row, also one that holds no data line.
    routed = members.where(F.col("status") == "routed").select("archive", "member")
    return routed.join(counts, ["archive", "member"], "left").select(
        "archive", "member", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                               for c in ("rows_read", "rows_written", "rows_malformed")])


def ingest_releases(lines: DataFrame, output: str, parallel_writes: int = 4, layouts: dict[str, Layout] = LAYOUTS) -> DataFrame:
    """Write the 14 report tables (partitioned by release), the member table and the audit below
    ``output``, replacing earlier output; return era, entity, members, rows per ingested table.
    Tables keep the archive, member and line_no of every row. ``layouts`` may carry cleaning rules.

    The tables are independent, so up to ``parallel_writes`` of them are written at once (Spark
    runs jobs submitted from several threads side by side on the same executors).
    """
    spark = lines.sparkSession
    member_table(lines).write.mode("overwrite").parquet(f"{output}/members")
    members = spark.read.parquet(f"{output}/members")
    staged = write_staged(lines, members, f"{output}/_staged")
    ingest_audit(staged, members).write.mode("overwrite").parquet(f"{output}/ingest_audit")
    audit = spark.read.parquet(f"{output}/ingest_audit")
    routed = members.where(F.col("status") == "routed")
    filled = routed.join(audit.where("rows_written > 0"), ["archive", "member"]).select("era", "entity").distinct()
    present = {(r["era"], r["entity"]) for r in filled.collect()}

    def write(era_entity):
        era, entity = era_entity
        table = bind_staged(staged, members, layouts[table_name(era, entity)]).write.mode("overwrite")
        # Without partitions an empty table keeps its columns.
        (table.partitionBy("release") if era_entity in present else table).parquet(f"{output}/{table_name(era, entity)}")

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        list(pool.map(write, ERA_ENTITIES))
    return ingest_summary(members, audit)


def ingest_summary(members: DataFrame, audit: DataFrame) -> DataFrame:
    """era, entity, members, rows per ingested table. The audit's rows_written are the rows each received."""
    routed = members.where(F.col("status") == "routed")
    return (routed.join(audit, ["archive", "member"]).groupBy("era", "entity")
            .agg(F.count(F.lit(1)).cast("bigint").alias("members"),
                 F.sum("rows_written").cast("bigint").alias("rows")))


def read_table(spark: SparkSession, folder: str, lay: Layout) -> DataFrame:
    """An ingested table: release, then the columns of its layout."""
    schema = StructType([*lay.schema.fields, StructField("release", StringType())])
    return spark.read.schema(schema).parquet(folder).select("release", *lay.columns)


def read_ingested(spark: SparkSession, output: str, era: str, entity: str) -> DataFrame:
    """An ingested table in its layout order (the release partition dropped)."""
    return read_table(spark, f"{output}/{table_name(era, entity)}", layout(era, entity)).drop("release")


def latest_product_archive(lines: DataFrame) -> str:
    """The product archive that landed last; raises when there is none or it is incomplete."""
    names = archives.file_name(F.col("member"))
    latest = (lines.where(names.isin(*PRODUCT_FILES)).groupBy("archive")
              .agg(F.max("landed_at").alias("landed")).orderBy(F.col("landed").desc(), F.col("archive"))
              .limit(1).collect())
    if not latest:
        raise ValueError("no product archive has landed")
    name = latest[0]["archive"]
    missing = [r["member"] for r in archives.missing_product_members(lines).where(F.col("archive") == name).collect()]
    if missing:
        raise ValueError(f"product archive {name} lacks {', '.join(sorted(missing))}")
    return name


def check_country_names(country_code: DataFrame) -> None:
    """Raise when two lookup names are equal once upper-cased: the lookup would multiply reports."""
    dup = country_code.groupBy(F.upper("country_name").alias("n")).count().where(F.col("count") > 1)
    first = dup.orderBy("n").limit(5).collect()
    if first:
        raise ValueError(f"{dup.count()} country names are equal to others once upper-cased, the first: "
                         + ", ".join(r["n"] for r in first))


def reference_products(lines: DataFrame, country_code: DataFrame) -> DataFrame:
    """The products of the latest product archive, with drug_form and route. Raises when no archive has
    landed, the latest is incomplete, or the country lookup is ambiguous."""
    name = latest_product_archive(lines)
    check_country_names(country_code)
    products = parse.split_form_route(parse.parse_products(lines).where(F.col("archive") == name))
    return products.drop("archive", "line_no")


def with_release(parsed: DataFrame, routes: DataFrame) -> DataFrame:
    """Parsed rows with the release of their member."""
    return parsed.join(bounded_broadcast(routes.select("archive", "member", "release")), ["archive", "member"])


# Report tables that landed releases extend before de-duplication, as (table, era, entity).
EXTENDED_TABLES = (("demo", CURRENT, "demo"), ("drug", CURRENT, "drug"), ("reac", CURRENT, "reac"),
                   ("demo_legacy", LEGACY, "demo"), ("drug_legacy", LEGACY, "drug"),
                   ("reac_legacy", LEGACY, "reac"))


def extend_report_tables(tables: dict[str, DataFrame], ingested: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Loaded report tables with the rows of landed releases appended (repeats kept)."""
    out = dict(tables)
    for name, era, entity in EXTENDED_TABLES:
        if name in ingested:
            cols = list(layout(era, entity).columns)
            out[name] = tables[name].select(*cols).unionByName(ingested[name].select(*cols))
    return out
