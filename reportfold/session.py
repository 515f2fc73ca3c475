"""Session helpers: where jobs keep their written tables, and a session for local runs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must write (unique-case tables, ingested releases, streaming checkpoints) place their
    output below it unless given an explicit path, so every executor and a restarted driver see it.
    A session that runs in one process on this machine and names no folder gets a new one here.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.partition("[")[0] == "local":
        path = tempfile.mkdtemp(prefix="reportfold-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if not path:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; pass an output path or set it on the session")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once as a reliable checkpoint below the shared folder and read back.

    Used where several later steps read one intermediate table: each reads the stored rows instead
    of recomputing the table's scans and shuffles, and a lost executor recomputes nothing before it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet below the shared folder and read back.

    For large tables that several later steps read. Unlike the rows of :func:`materialize` the files are
    compressed, and a step reads only the columns it needs.
    """
    spark = df.sparkSession
    path = output_dir(spark, "stored", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's written tables below the shared folder."""
    return "/".join([shared_dir(spark), "reportfold", *[p.strip("/") for p in parts if p]])


def local_session(master: str = "local[*]", shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  app_name: str = "reportfold") -> SparkSession:
    """A session for running the jobs on one machine (tests, the command line)."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("REPORTFOLD_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not (spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()):
        spark.conf.set(CHECKPOINT_CONF, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
