"""Streaming ingest of landed release archives, and an incrementally maintained unique-case list.

Archive lines arrive as a file stream (Parquet files of the ``lines`` layout). Each micro-batch:

1. stores its lines under ``<output>/landed/archive=<name>/batch=<id>`` (replaced if the batch is retried);
2. re-parses every archive the batch touched, from all lines of it that landed so far (copies and members
   delivered twice collapse), and replaces those archives' partitions of the 14 tables and of the
   member table (dynamic partition overwrite), so a retried or repeated delivery adds nothing. Lines of
   other archives are not read.

Progress lives in the stream checkpoint, so a stopped query resumes where it left off. Lines of old
releases that land late are simply parsed; nothing is dropped as late.

:class:`UniqueCaseMaintainer` keeps the de-duplicated case list current: after a batch it
recomputes only the cases whose reports the batch touched, and then the fingerprint groups those
cases left or joined, instead of rebuilding every case.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportfold.layouts import CURRENT, LEGACY, PROFILE_COLUMNS, layout
from reportfold.plans import dedup, ingest
from reportfold.operators import survivors
from reportfold.operators.joins import bounded_broadcast
from reportfold.session import store
from reportfold.sources.archives import LINE_SCHEMA
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Buckets of the case-keyed state tables: only the buckets a batch touches are rewritten.
STATE_BUCKETS = 64

# New line files of up to this size together (a single larger one too) are one micro-batch. A batch parses
# its archives anew from all their lines, so an archive that came in many small files must not be many batches.
BATCH_BYTES = 256 * 1024 * 1024

# Tables written at the same time.
PARALLEL_WRITES = 4


def _overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _overwrite_buckets(df: DataFrame, path: str, bucket: str) -> None:
    """Replace the buckets that ``df`` has rows of, each with one file."""
    _overwrite_partitions(df.repartition(bucket), path, bucket)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def landed_lines(spark: SparkSession, output: str, archives: list[str]) -> DataFrame:
    """All landed lines of some archives; the folders of others are left out of the scan."""
    schema = StructType([*LINE_SCHEMA.fields, StructField("batch", LongType())])
    landed = spark.read.schema(schema).parquet(f"{output}/landed")
    return landed.where(F.col("archive").isin(archives)).select(*LINE_SCHEMA.names)


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, output: str) -> list[str]:
    """Store one micro-batch of lines and re-parse the archives it touched; returns their names."""
    _overwrite_partitions(batch.withColumn("batch", F.lit(batch_id)), f"{output}/landed", "archive", "batch")
    touched = [r["archive"] for r in batch.select("archive").distinct().collect()]
    if not touched:
        return touched
    lines = landed_lines(spark, output, touched)
    members = store(ingest.member_table(lines))
    _overwrite_partitions(members, f"{output}/members", "archive")
    staged = ingest.write_staged(lines, members, f"{output}/_staged")

    def write(era_entity: tuple[str, str]) -> None:
        era, entity = era_entity
        rows = ingest.bind_staged(staged, members, layout(era, entity)).drop("line_no")
        _overwrite_partitions(rows, f"{output}/{ingest.table_name(era, entity)}", "release", "archive")

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        list(pool.map(write, ingest.ERA_ENTITIES))
    return touched


def read_streamed(spark: SparkSession, output: str, era: str, entity: str) -> DataFrame | None:
    """A streamed table in layout order with release, archive and member; None before any row."""
    path = f"{output}/{ingest.table_name(era, entity)}"
    if not _exists(spark, path):
        return None
    lay = layout(era, entity)
    schema = StructType([StructField("member", StringType())] + lay.schema.fields
                        + [StructField("release", StringType()), StructField("archive", StringType())])
    return spark.read.schema(schema).parquet(path).select("release", "archive", "member", *lay.columns)


def stream_summary(spark: SparkSession, output: str) -> DataFrame:
    """archive, members, rows for every report archive with routed members, from the written tables."""
    members = (spark.read.parquet(f"{output}/members").where(F.col("status") == "routed")
               .groupBy("archive").agg(F.count(F.lit(1)).cast("bigint").alias("members")))
    counts = [t.groupBy("archive").agg(F.count(F.lit(1)).alias("n"))
              for era, entity in ingest.ERA_ENTITIES
              if (t := read_streamed(spark, output, era, entity)) is not None]
    if not counts:
        return members.select("archive", "members", F.lit(0).cast("bigint").alias("rows"))
    rows = reduce(DataFrame.unionByName, counts).groupBy("archive").agg(F.sum("n").cast("bigint").alias("rows"))
    return (members.join(rows, "archive", "left")
            .select("archive", "members", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def ingest_stream(spark: SparkSession, source: str, output: str, checkpoint: str, batch_bytes: int = BATCH_BYTES,
                  on_batch=None):
    """Start the streaming ingest of the line files under ``source``; returns the running query. Every
    batch takes new files up to ``batch_bytes``, at least one.

    ``on_batch(batch_id, touched_archives)`` runs after each batch is ingested.
    """
    stream = (spark.readStream.schema(LINE_SCHEMA).option("maxBytesPerTrigger", batch_bytes)
              .parquet(source))

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = ingest_batch(spark, batch, batch_id, output)
        if on_batch is not None and touched:
            on_batch(batch_id, touched)

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_new_releases(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Run the streaming ingest over everything available, then summarize what was ingested."""
    ingest_stream(spark, source, output, checkpoint).awaitTermination()
    return stream_summary(spark, output)


# ---- incremental unique cases -----------------------------------------------------------------

def _bucket(col: str = "caseid"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(STATE_BUCKETS))


def _fp_bucket():
    return F.pmod(F.xxhash64(*[F.col(c) for c in survivors.FINGERPRINT_COLUMNS]), F.lit(STATE_BUCKETS))


def _buckets(df: DataFrame, col: str) -> list[int]:
    """The distinct bucket numbers in ``col`` (at most STATE_BUCKETS values reach the driver)."""
    return [r[col] for r in df.select(col).distinct().collect()]


def _placeholders(spark: SparkSession, like: DataFrame, bucket_col: str, buckets: list[int]) -> DataFrame:
    """One row per bucket with ``live`` false and every other column NULL.

    Dynamic partition overwrite replaces only partitions that receive rows, so a bucket left with
    no live row would keep its old files; the placeholder makes every rewritten bucket receive one.
    """
    marks = spark.createDataFrame([(b,) for b in buckets], f"{bucket_col} int")
    return marks.select(*[F.lit(False).alias(c) if c == "live"
                          else F.col(c) if c == bucket_col
                          else F.lit(None).cast(like.schema[c].dataType).alias(c)
                          for c in like.columns])


class UniqueCaseMaintainer:
    """Keeps three state tables current as streamed releases extend the loaded report tables:
    ``<state>/latest`` (latest report per case, in case-id buckets), ``<state>/fingerprints`` (the
    latest reports with a complete fingerprint, in fingerprint buckets) and ``<state>/unique`` (the
    unique cases, in case-id buckets).

    After a batch, the touched cases are those with a report (or a drug or reaction row of a report)
    in the re-parsed archives. Their latest reports are recomputed from all their rows (imputation
    and survivor order never look outside a case), then every fingerprint group that a touched case
    left or joined is re-collapsed. Each step reads only the buckets it needs: the case buckets of
    the touched cases and the fingerprint buckets of the touched groups; only those are rewritten.

    The tables are written unique, fingerprints, latest. A batch that fails between the writes is
    run again by the stream; it reads the same old latest reports (or, once those are written, finds
    the same groups), so the retried batch gives the same state.
    """

    def __init__(self, spark: SparkSession, base: dict[str, DataFrame], streamed: str, state: str):
        self.spark, self.base, self.streamed, self.state = spark, base, streamed, state

    def tables(self) -> dict[str, DataFrame]:
        ingested = {}
        for name, era, entity in ingest.EXTENDED_TABLES:
            t = read_streamed(self.spark, self.streamed, era, entity)
            if t is not None:
                ingested[name] = t
        return ingest.extend_report_tables(self.base, ingested)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.state}/{name}")

    def initialize(self) -> None:
        """State from the loaded tables alone (before any release is streamed)."""
        if _exists(self.spark, f"{self.state}/latest/_SUCCESS"):  # written last, once it is whole
            return
        latest = dedup.run(self.base, distinct_reports=False).latest
        unique = survivors.unique_cases(latest).withColumn("live", F.lit(True)).withColumn("bucket", _bucket())
        complete = latest.where(survivors.fingerprint_complete()).withColumn("live", F.lit(True)).withColumn("fp_bucket", _fp_bucket())
        for name, bucket, rows in (("unique", "bucket", unique), ("fingerprints", "fp_bucket", complete),
                                   ("latest", "bucket", latest.withColumn("bucket", _bucket()))):
            rows.repartition(bucket).write.mode("overwrite").partitionBy(bucket).parquet(f"{self.state}/{name}")

    def touched_cases(self, tables: dict[str, DataFrame], archives: list[str]) -> DataFrame:
        """Distinct caseids (NULL included) with a report touched by the re-parsed archives."""
        parts = []
        for era, key, case_col, demo_name in ((CURRENT, "primaryid", "caseid", "demo"),
                                              (LEGACY, "isr", "case", "demo_legacy")):
            keys = []
            for entity in ("demo", "drug", "reac"):
                t = read_streamed(self.spark, self.streamed, era, entity)
                if t is not None:
                    keys.append(t.where(F.col("archive").isin(archives)).select(key))
            if not keys:
                continue
            touched_keys = reduce(DataFrame.unionByName, keys).where(F.col(key).isNotNull()).distinct()
            demo = tables[demo_name]
            parts.append(demo.join(touched_keys, key, "left_semi").select(F.col(case_col).alias("caseid")))
            new_demo = read_streamed(self.spark, self.streamed, era, "demo")
            if new_demo is not None:
                parts.append(new_demo.where(F.col("archive").isin(archives)).select(F.col(case_col).alias("caseid")))
        if not parts:
            return self.spark.createDataFrame([], "caseid string")
        return reduce(DataFrame.unionByName, parts).distinct()

    @staticmethod
    def _restrict(tables: dict[str, DataFrame], cases: DataFrame) -> dict[str, DataFrame]:
        """Report tables restricted to the rows of ``cases`` (NULL caseid matches NULL)."""
        c = bounded_broadcast(cases.select(F.col("caseid").alias("_c")))
        demo = tables["demo"].join(c, tables["demo"]["caseid"].eqNullSafe(c["_c"]), "left_semi")
        demo_l = tables["demo_legacy"].join(c, tables["demo_legacy"]["case"].eqNullSafe(c["_c"]), "left_semi")
        pids = demo.select("primaryid").where(F.col("primaryid").isNotNull()).distinct()
        isrs = demo_l.select("isr").where(F.col("isr").isNotNull()).distinct()
        out = dict(tables)
        out["demo"], out["demo_legacy"] = demo, demo_l
        out["drug"] = tables["drug"].join(pids, "primaryid", "left_semi")
        out["reac"] = tables["reac"].join(pids, "primaryid", "left_semi")
        out["drug_legacy"] = tables["drug_legacy"].join(isrs, "isr", "left_semi")
        out["reac_legacy"] = tables["reac_legacy"].join(isrs, "isr", "left_semi")
        return out

    def update(self, archives: list[str]) -> None:
        spark, fp = self.spark, list(survivors.FINGERPRINT_COLUMNS)
        profile = list(PROFILE_COLUMNS)
        tables = self.tables()
        touched = store(self.touched_cases(tables, archives).withColumn("bucket", _bucket()))
        case_buckets = _buckets(touched, "bucket")
        t = bounded_broadcast(touched.select(F.col("caseid").alias("_t")))

        def is_touched(df: DataFrame, how: str) -> DataFrame:
            return df.join(t, df["caseid"].eqNullSafe(t["_t"]), how).drop("_t")

        recomputed = dedup.run(self._restrict(tables, touched.select("caseid")), distinct_reports=False).latest.select(*profile)

        # Latest reports: only the touched cases change, so only their case buckets are read.
        old_latest = self._read("latest").where(F.col("bucket").isin(case_buckets))
        old_touched = is_touched(old_latest, "left_semi").select(*profile)
        latest_new = store(is_touched(old_latest, "left_anti").select(*profile).unionByName(recomputed)
                           .withColumn("bucket", _bucket()))

        # Fingerprint groups a touched case left or joined, and their members after the batch: the
        # groups' buckets of the fingerprint state, touched cases replaced by their new reports.
        groups = store(old_touched.unionByName(recomputed).where(survivors.fingerprint_complete())
                       .select(*fp).distinct().withColumn("fp_bucket", _fp_bucket()))
        fp_buckets = _buckets(groups, "fp_bucket")
        old_fp = self._read("fingerprints").where(F.col("fp_bucket").isin(fp_buckets) & F.col("live"))
        fp_rows = (is_touched(old_fp, "left_anti").select(*profile)
                   .unionByName(recomputed.where(survivors.fingerprint_complete()))
                   .withColumn("live", F.lit(True)).withColumn("fp_bucket", _fp_bucket()))
        fp_new = store(fp_rows.unionByName(_placeholders(spark, fp_rows, "fp_bucket", fp_buckets)))
        members = fp_new.where(F.col("live")).join(bounded_broadcast(groups.drop("fp_bucket")), fp, "left_semi")
        regrouped = survivors.collapse_fingerprints(members.select(*profile))
        incomplete = survivors.incomplete_latest(recomputed)

        # Unique cases: every affected case is dropped from its bucket and re-added if it survives.
        affected = store(touched.select("caseid").unionByName(members.select("caseid")).distinct()
                         .withColumn("bucket", _bucket()))
        buckets = _buckets(affected, "bucket")
        a = bounded_broadcast(affected.select(F.col("caseid").alias("_a")))
        old_unique = self._read("unique").where(F.col("bucket").isin(buckets) & F.col("live"))
        unique_rest = old_unique.join(a, old_unique["caseid"].eqNullSafe(a["_a"]), "left_anti") \
            .select("caseid", "primaryid", "isr")
        unique_rows = (unique_rest.unionByName(survivors.report_keys(regrouped))
                       .unionByName(survivors.report_keys(incomplete))
                       .withColumn("live", F.lit(True)).withColumn("bucket", _bucket()))
        unique_new = store(unique_rows.unionByName(_placeholders(spark, unique_rows, "bucket", buckets)))

        _overwrite_buckets(unique_new, f"{self.state}/unique", "bucket")
        _overwrite_buckets(fp_new, f"{self.state}/fingerprints", "fp_bucket")
        _overwrite_buckets(latest_new, f"{self.state}/latest", "bucket")

    def unique(self) -> DataFrame:
        return self._read("unique").where(F.col("live")).select("caseid", "primaryid", "isr")


def streaming_unique_cases(spark: SparkSession, base: dict[str, DataFrame], source: str, output: str,
                           checkpoint: str) -> DataFrame:
    """Stream the line files under ``source`` and keep the unique-case list current after each batch."""
    maintainer = UniqueCaseMaintainer(spark, base, f"{output}/tables", f"{output}/state")
    maintainer.initialize()
    ingest_stream(spark, source, f"{output}/tables", checkpoint,
                  on_batch=lambda _id, archives: maintainer.update(archives)).awaitTermination()
    return maintainer.unique()
