"""Which 64-bit marks occur more than once in a corpus, with the keys that have them.

Tasks send their marks packed, as one row for each part of the index. A mark with several entries in
a task is known to be shared: all its entries go to parts that only pass them on, and one of them
speaks for the task where tasks are compared. So no part grows with the entries of a frequent mark.
Those that speak come first in their row, and ``passed`` counts them: they need not be given twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED = "part bigint, passed bigint, marks binary, keys binary"
KEY = np.dtype([("key", "int64")])


def _numbers(keys: np.ndarray) -> np.ndarray:
    return keys[keys.dtype.names[0]] if keys.dtype.names else keys


def pack(marks: np.ndarray, keys: np.ndarray, parts: int) -> pa.RecordBatch:
    """Entries (mark, key), each once, as rows of ``PACKED``. Keys are int64, or records that begin with one."""
    order = np.argsort(marks)
    marks, keys = marks[order], keys[order]
    again = np.concatenate([[False], marks[1:] == marks[:-1]])
    shared = again | np.concatenate([again[1:], [False]])
    speaks, alone = shared & ~again, ~shared
    place = np.concatenate([marks[speaks] % parts, marks[alone] % parts, parts + (marks[shared] + _numbers(keys)[shared]) % parts])
    passed = np.bincount(marks[speaks] % parts, minlength=2 * parts)
    marks, keys = (np.concatenate([x[speaks], x[alone], x[shared]]) for x in (marks, keys))
    order = np.argsort(place.astype(np.min_scalar_type(2 * parts)), kind="stable")  # small types sort faster
    used, starts = np.unique(place[order], return_index=True)
    packed = [[c.tobytes() for c in np.split(x[order], starts[1:])] for x in (marks, keys)]
    return pa.RecordBatch.from_pydict({"part": used, "passed": passed[used], "marks": pa.array(packed[0], pa.binary()), "keys": pa.array(packed[1], pa.binary())})


def _once(marks: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries without those that repeat the mark and the key of another. The others keep their order:
    near marks side by side take less room."""
    order = np.argsort(marks ^ (_numbers(keys) * 0x2545F4914F6CDD1D))
    mark, key = marks[order], _numbers(keys)[order]
    again = np.zeros(len(marks), bool)
    again[order[1:][(mark[1:] == mark[:-1]) & (key[1:] == key[:-1])]] = True
    return marks[~again], keys[~again]


def shared_entries(packed: DataFrame, parts: int, several_keys: bool, record: np.dtype = KEY) -> DataFrame:
    """(mark, key) of all marks that occur more than once; with ``several_keys``, under different keys.
    An entry may come twice; without ``several_keys``, as often as it occurs and more. Further fields of the keys' ``record``, integers, follow as columns."""
    def run(part, rows):
        marks, keys = (np.frombuffer(b"".join(rows[c].to_pylist()), kind) for c, kind in (("marks", "int64"), ("keys", record)))
        if part[0].as_py() < parts and len(marks):
            order = np.argsort(marks)
            marks, keys = marks[order], keys[order]
            again = np.concatenate([[False], marks[1:] == marks[:-1]])
            more = again & np.concatenate([[False], _numbers(keys)[1:] != _numbers(keys)[:-1]]) if several_keys else again
            mark_no = np.cumsum(~again) - 1
            several = np.bincount(mark_no, more)[mark_no] > 0
            if several_keys:
                sent = [np.arange(len(m) // 8) < n for m, n in zip(rows["marks"].to_pylist(), rows["passed"].to_pylist())]
                several &= ~np.concatenate(sent)[order]
            marks, keys = marks[several], keys[several]
        if several_keys:
            marks, keys = _once(marks, keys)
        return pa.table({"mark": marks} | {name: keys[name].astype("int64") for name in record.names})

    return packed.groupBy("part").applyInArrow(run, ", ".join(f"{name} bigint" for name in ("mark", *record.names)))
