"""Streaming ingest: batches, a stop and restart, and repeated deliveries give the batch result."""

from pyspark.sql import functions as F

from reportfold.plans import dedup, ingest
from reportfold.sources.tables import read_tables
from reportfold.streaming import releases


def _deliver(lines, folder, archives):
    for i, a in enumerate(archives):
        lines.where(F.col("archive") == a).coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp-{i}")


def _move_in(spark, src, dst, name):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs = jvm.org.apache.hadoop.fs.Path(src).getFileSystem(conf)
    for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(src)):
        if st.getPath().getName().endswith(".parquet"):
            fs.rename(st.getPath(), jvm.org.apache.hadoop.fs.Path(f"{dst}/{name}.parquet"))


def _files_read(df):
    return {r[0] for r in df.select(F.input_file_name()).distinct().collect()}


def test_stream_in_batches_with_restart_equals_batch_ingest(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    lines = spark.read.parquet(f"{root}/archive_lines.parquet")
    archives = sorted(r.archive for r in lines.select("archive").distinct().collect())
    staging, landing = f"{scratch}/staging", f"{scratch}/landing"
    _deliver(lines, staging, archives + archives[:1])  # the first archive is delivered twice
    import os
    os.makedirs(landing, exist_ok=True)
    base = read_tables(spark, root, "demo", "drug", "reac", "demo_legacy", "drug_legacy", "reac_legacy",
                       "country_code")
    maint = releases.UniqueCaseMaintainer(spark, base, f"{scratch}/out", f"{scratch}/state")
    maint.initialize()

    def run():
        q = releases.ingest_stream(spark, landing, f"{scratch}/out", f"{scratch}/ckpt",
                                   on_batch=lambda _i, a: maint.update(a))
        q.awaitTermination()

    half = len(archives) // 2
    for i in range(half):
        _move_in(spark, f"{staging}/tmp-{i}", landing, f"part-{i}")
    run()  # first run, then a stop
    for i in range(half, len(archives) + 1):
        _move_in(spark, f"{staging}/tmp-{i}", landing, f"part-{i}")
    run()  # resumed
    run()  # nothing new

    expected_dir = f"{scratch}/batch"
    summary = {(r.era, r.entity): r.rows for r in ingest.ingest_releases(lines, expected_dir).collect()}
    for era, entity in ingest.ERA_ENTITIES:
        streamed = releases.read_streamed(spark, f"{scratch}/out", era, entity)
        if (era, entity) not in summary:
            assert streamed is None or streamed.count() == 0
            continue
        cols = ["release"] + list(ingest.layout(era, entity).columns)
        batch = spark.read.parquet(f"{expected_dir}/{ingest.table_name(era, entity)}").select(*cols)
        assert sorted(map(tuple, streamed.select(*cols).collect()), key=str) == \
            sorted(map(tuple, batch.collect()), key=str)

    ingested = {name: ingest.read_ingested(spark, expected_dir, era, entity)
                for name, era, entity in ingest.EXTENDED_TABLES if (era, entity) in summary}
    want = {tuple(r) for r in dedup.run(ingest.extend_report_tables(base, ingested)).unique_cases.collect()}
    assert {tuple(r) for r in maint.unique().collect()} == want
    # A batch reads the landed lines of its own archives only.
    read = releases.landed_lines(spark, f"{scratch}/out", archives[:1])
    scan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in scan and "PartitionFilters: []" not in scan
    assert read.select("archive").distinct().count() == 1 and all(f"archive={archives[0]}/" in f for f in _files_read(read))
    per_archive = {r.archive: (r.members, r.rows) for r in releases.stream_summary(spark, f"{scratch}/out").collect()}
    assert sum(v[1] for v in per_archive.values()) == sum(summary.values())

    # A batch run again after all its writes (as a retried micro-batch is) changes nothing.
    maint.update(archives)
    assert {tuple(r) for r in maint.unique().collect()} == want
    assert maint.unique().count() == len(want)


def test_streamed_unique_cases_equal_the_batch_job_also_when_run_again(spark, data_dir):
    from reportfold import jobs

    expected = sorted(map(str, jobs.releases_to_unique_cases(spark, f"{data_dir}/odd").collect()))
    for _ in range(2):
        assert sorted(map(str, jobs.streaming_unique_cases(spark, f"{data_dir}/odd").collect())) == expected


def _small_files(spark, folder):
    """Eight line files of one archive, each with one report."""
    header = "primaryid$caseid$event_dt"
    for i in range(8):
        rows = [("a1.zip", "ascii/DEMO24Q1.txt", 1, header)] if i == 0 else []
        rows.append(("a1.zip", "ascii/DEMO24Q1.txt", i + 2, f"{i}1${i}$20240101"))
        (spark.createDataFrame(rows, "archive string, member string, line_no long, line string")
         .withColumn("landed_at", F.lit("2024-04-01").cast("timestamp")).coalesce(1).write.mode("append").parquet(folder))


def test_small_files_are_taken_in_together(spark, scratch):
    _small_files(spark, f"{scratch}/lines")
    batches = []
    releases.ingest_stream(spark, f"{scratch}/lines", f"{scratch}/out", f"{scratch}/ckpt",
                           on_batch=lambda i, archives: batches.append(archives)).awaitTermination()
    assert batches == [["a1.zip"]]
    assert [tuple(r) for r in releases.stream_summary(spark, f"{scratch}/out").collect()] == [("a1.zip", 1, 8)]


def test_each_state_bucket_is_one_file(spark, data_dir, scratch):
    import glob

    base = read_tables(spark, f"{data_dir}/odd", "demo", "drug", "reac", "demo_legacy", "drug_legacy", "reac_legacy", "country_code")
    releases.UniqueCaseMaintainer(spark, base, f"{scratch}/out", f"{scratch}/state").initialize()
    for table in ("unique", "fingerprints", "latest"):
        folders = glob.glob(f"{scratch}/state/{table}/*bucket=*")
        assert len(folders) > 1 and all(len(glob.glob(f"{f}/*.parquet")) == 1 for f in folders)
