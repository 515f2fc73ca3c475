"""Tables published under fixed names below one folder, replaced as a whole.

Every publication writes its tables to a folder of its own. Then one small catalog file appears, which
names the folder of every current table: readers see all tables of a publication or none. A result that
was opened before stays readable, since its files are not touched; :func:`remove_superseded` drops those
that the running application wrote and has replaced since.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CATALOG = "_catalog"
_written: dict[str, set[str]] = {}  # by database, the folders that this application wrote


def _hadoop(spark: SparkSession):
    return spark.sparkContext._jvm.org.apache.hadoop.fs


def _files(spark: SparkSession, path: str):
    """The file system of ``path`` and the path itself, as Hadoop objects."""
    place = _hadoop(spark).Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _editions(spark: SparkSession, database: str) -> list[int]:
    files, folder = _files(spark, f"{database}/{_CATALOG}")
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[:-5].isdigit())


def _catalog(spark: SparkSession, database: str, edition: int) -> dict[str, dict]:
    path = f"{database}/{_CATALOG}/{edition:08d}.json"
    return json.loads(spark.read.text(path, wholetext=True).first()[0])


def catalog(spark: SparkSession, database: str) -> dict[str, dict]:
    """``folder`` and ``inputs`` of every current table by name; empty if nothing was published."""
    editions = _editions(spark, database)
    return _catalog(spark, database, editions[-1]) if editions else {}


def announce(spark: SparkSession, database: str, folders: dict[str, str], inputs: str | None = None) -> None:
    """Make the tables written to ``folders`` by this application the current ones of their names, in one step.

    The new catalog is written beside its place and renamed. If another application took the place first,
    the attempt starts anew from its catalog, so no publication is lost.
    """
    hadoop, conf = _hadoop(spark), spark.sparkContext._jsc.hadoopConfiguration()
    _written.setdefault(database, set()).update(folders.values())
    made = {name: {"folder": folder, "inputs": inputs} for name, folder in folders.items()}
    for _ in range(100):
        editions = _editions(spark, database)
        known = _catalog(spark, database, editions[-1]) if editions else {}
        files, draft = _files(spark, f"{database}/{_CATALOG}/draft-{uuid.uuid4().hex}")
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(known | made, sort_keys=True).encode()))
        out.close()
        place = hadoop.Path(f"{database}/{_CATALOG}/{(editions[-1] if editions else 0) + 1:08d}.json")
        try:
            hadoop.FileContext.getFileContext(draft.toUri(), conf).rename(
                draft, place, spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0))
            return
        except Py4JJavaError:
            files.delete(draft, False)
            if not files.exists(place):
                raise
    raise RuntimeError(f"could not announce {', '.join(made)} in {database}: others keep publishing")


def publish(spark: SparkSession, database: str, tables: dict[str, DataFrame], inputs: str | None = None) -> dict[str, DataFrame]:
    """Write ``tables`` and make them the current ones of their names, all in one step; return them as written.

    Tables of other names stay current. If a table cannot be written, nothing changes for readers.
    ``inputs`` may name what the tables were made from, see :func:`current`.
    """
    folders = {name: f"{database}/{name}/{uuid.uuid4().hex}" for name in tables}
    for name, table in tables.items():
        table.write.parquet(folders[name])
    announce(spark, database, folders, inputs)
    return {name: spark.read.schema(table.schema).parquet(folders[name]) for name, table in tables.items()}


def current(spark: SparkSession, database: str, name: str, inputs: str | None = None) -> DataFrame | None:
    """The current table of a name. None if there is none, or if ``inputs`` is given and it was made from others."""
    found = catalog(spark, database).get(name)
    if found is None or inputs is not None and found["inputs"] != inputs:
        return None
    return spark.read.parquet(found["folder"])


def remove_superseded(spark: SparkSession, database: str) -> int:
    """Delete the replaced tables that this application wrote; results still open on them break. Returns
    how many. What other applications wrote is never deleted."""
    in_use = {t["folder"] for t in catalog(spark, database).values()}
    old = _written.get(database, set()) - in_use
    for folder in old:
        files, path = _files(spark, folder)
        files.delete(path, True)
    _written[database] = _written.get(database, set()) - old
    return len(old)


def input_version(tables: Iterable[DataFrame]) -> str:
    """A name for the present state of the files that ``tables`` are read from: their paths, sizes and
    times of change. No column is read."""
    parts = [t.select(F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")).distinct()
             for t in tables]
    files = parts[0]
    for part in parts[1:]:
        files = files.unionByName(part)
    state = files.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("file").cast("decimal(38,0)")).alias("h")).first()
    return f"{state['n']}-{state['h']}"
