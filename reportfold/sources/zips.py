"""Text lines of landed zip archives, spread over tasks by member.

A zip file does not split, but its members do: one pass reads the directories of the archives and hands
on each kept member as it is, compressed; the members then go to tasks of their own, which unpack them.
Lines stay bytes until all of a member is known, because its encoding shows only then.
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportfold.layouts import PRODUCT_FILES
from reportfold.operators.joins import bounded_broadcast
from reportfold.session import materialize

BLOCK = 1 << 16  # lines handed on at once
_HEADER = 30  # bytes before the name in a member's own header
_FAULTS = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, ValueError, RuntimeError, TypeError)
_MEMBER = pa.schema([("member", pa.string()), ("method", pa.int32()), ("crc", pa.int64()), ("size", pa.int64()), ("data", pa.binary())])


def _kept(names: set[str]) -> set[str]:
    """Text files in a folder that begins with "a", or all files of a product archive."""
    if not names.isdisjoint(PRODUCT_FILES):
        return names
    return {n for n in names if n[:1] in ("a", "A") and "/" in n and n.lower().endswith(".txt")}


def _members(content: bytes | None) -> list[dict]:
    """The kept members of an archive; one without a name if it is not readable. Encrypted or cut members
    have no data."""
    try:
        found = {i.filename: i for i in zipfile.ZipFile(io.BytesIO(content)).infolist() if not i.is_dir()}
    except _FAULTS:
        return [dict.fromkeys(_MEMBER.names)]
    made = []
    for name in sorted(_kept(set(found))):
        info = found[name]
        start = info.header_offset + _HEADER
        start += sum(int.from_bytes(content[start - n:start - n + 2], "little") for n in (4, 2))  # name and extra field
        data = content[start:start + info.compress_size]
        made.append({"member": name, "method": info.compress_type, "crc": info.CRC, "size": info.file_size,
                     "data": None if info.flag_bits & 1 or len(data) < info.compress_size else data})
    return made


def _line_blocks(member: dict):
    """(number of the first line, lines) of an unpacked member."""
    if member["data"] is None:
        raise zipfile.BadZipFile("no data")
    info = zipfile.ZipInfo(member["member"])
    info.compress_type, info.CRC, info.file_size, info.compress_size = member["method"], member["crc"], member["size"], len(member["data"])
    at = 1
    with zipfile.ZipExtFile(io.BytesIO(member["data"]), "r", info) as file:
        while lines := [x.removesuffix(b"\n") for x in islice(file, BLOCK)]:
            yield at, lines
            at += len(lines)


def read_zips(zips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of ``zips`` (archive, content, landed_at), and the ``archive, member`` that are not readable.

    Lines have archive, member, line_no, line, landed_at and encoding. Members that are valid UTF-8
    throughout are UTF-8, all others ISO-8859-1. A damaged member gives no lines and leaves the others
    alone; an archive that is no zip file is unreadable with a NULL member.
    """
    def unpack_directory(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                made = pa.RecordBatch.from_pylist(_members(batch.column("content")[row].as_py()), _MEMBER)
                same = [pa.repeat(batch.column(c)[row], made.num_rows) for c in ("archive", "landed_at")]
                yield pa.RecordBatch.from_arrays([*same, *made.columns], ["archive", "landed_at", *made.schema.names])

    def unpack_members(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                member = {c: batch.column(c)[row].as_py() for c in _MEMBER.names}

                def rows(numbers, lines):
                    same = [pa.repeat(batch.column(c)[row], len(lines)) for c in ("archive", "landed_at", "member")]
                    return pa.RecordBatch.from_arrays([*same, pa.array(numbers, pa.int64()), pa.array(lines, pa.binary())],
                                                      ["archive", "landed_at", "member", "line_no", "raw"])
                try:
                    for at, lines in _line_blocks(member):
                        yield rows(range(at, at + len(lines)), lines)
                except _FAULTS:
                    yield rows([None], [None])

    kept = zips.select("archive", "landed_at", "content")
    same = f"archive string, landed_at {kept.schema['landed_at'].dataType.simpleString()}, member string"
    members = kept.mapInArrow(unpack_directory, f"{same}, method int, crc bigint, size bigint, data binary")
    raw = materialize(members.repartition("archive", "member").mapInArrow(unpack_members, f"{same}, line_no bigint, raw binary"))
    state = raw.groupBy("archive", "member").agg(F.bool_or(F.col("line_no").isNull()).alias("damaged"),
                                                 F.bool_and(F.is_valid_utf8(F.col("raw").cast("string"))).alias("is_utf8"))
    read = raw.join(bounded_broadcast(state.where("not damaged").drop("damaged")), ["archive", "member"])
    return (read.select("archive", "member", "line_no",
                        F.when(F.col("is_utf8"), F.col("raw").cast("string")).otherwise(F.decode("raw", "ISO-8859-1")).alias("line"),
                        "landed_at", F.when(F.col("is_utf8"), "UTF-8").otherwise("ISO-8859-1").alias("encoding")),
            state.where("damaged").select("archive", "member"))


def landed_zips(spark: SparkSession, path: str) -> DataFrame:
    """The zip files below ``path`` as ``archive, content, landed_at``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.[zZ][iI][pP]").load(path)
    return files.select(F.substring_index("path", "/", -1).alias("archive"), "content", F.col("modificationTime").alias("landed_at"))
