"""Removing repeated passages: every byte inside a 100-byte string that occurs earlier in the corpus.

Equal strings have the same smallest 32-byte gram at the same place, so a string can only repeat where
its gram does. Texts are cut into segments, each with the strings that one gram stands for. Segments
of repeated grams meet in shards by gram; equal segments settle at once, and suffix arrays compare the
strings of those that differ. Where a gram is so frequent that its segments would crowd a shard, they
are taken apart and each string goes to a shard of its own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportfold.llm.batches import slices, utf8
from reportfold.llm.shared_marks import PACKED, pack, shared_entries
from reportfold.session import materialize
from reportfold.sources.tables import read_table

LENGTH = 100
GRAM = 32
PART_BYTES = 4 * 1024 * 1024  # of text handled at once; longer texts are cut between strings
ARRAY_BYTES = 2 * 1024 * 1024  # in one suffix array
PART_TEXTS = 4000  # texts for each part of the index and each shard
GRAM_SEGMENTS = 4000  # that meet by their gram; those of more frequent grams meet string by string
SHARD_STRINGS = 400_000  # single strings for each shard
SENT_GRAMS = 2_000_000  # frequent grams sent to all tasks; more meet the index in a shuffle

_FACTORS = np.random.default_rng(8).integers(1, 2 ** 63, 8, dtype="uint64") * np.uint64(2) + np.uint64(1)


def segments(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, last start and gram hash of every segment of texts laid end to end.

    ``ends`` has the end of each text; strings lie within one text."""
    grams = (data.astype("uint64") + np.uint64(1)) * _FACTORS[6]
    for i in range(5):  # hashes of 2, 4, ... 32 bytes
        grams = grams[:-(1 << i)] * _FACTORS[i] + grams[1 << i:]
        grams ^= grams >> np.uint64(29)
    grams *= _FACTORS[7]
    low = np.uint64((1 << 24) - 1)  # the smallest hash, and of equal ones the first
    least = grams & ~low | np.arange(len(grams), dtype="uint64")
    for i in range(6):
        least = np.minimum(least[:-(1 << i)], least[1 << i:])
    least = np.minimum(least[:-(LENGTH - GRAM + 1 - 64)], least[LENGTH - GRAM + 1 - 64:])
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    starts = np.flatnonzero(text[:len(least)] == text[LENGTH - 1:LENGTH - 1 + len(least)])
    at = (least[starts] & low).astype("int64")
    new = np.concatenate([[True], (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)])[:len(starts)]
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(starts)]])[:len(first)] - 1
    return starts[first], starts[last], grams[at[first]].view("int64")


def _laid_out(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Texts end to end, with the end, document and offset of each; long texts come in several parts
    that share LENGTH - 1 bytes, so that each string is in one of them."""
    for part in slices(batches, "utf8", PART_BYTES):
        part = part.take(pa.array(np.argsort(part.column("doc_id").to_numpy(), kind="stable")))
        ids, texts = part.column("doc_id").to_numpy(), part.column("utf8").to_pylist()
        if sum(map(len, texts)) >= LENGTH:
            step = PART_BYTES if len(texts) == 1 else sum(map(len, texts))
            for at in range(0, max(len(texts[0]) if len(texts) == 1 else 1, 1), step):
                own = [texts[0][at:at + step + LENGTH - 1]] if len(texts) == 1 else texts
                if sum(map(len, own)) >= LENGTH:
                    yield b"".join(own), np.cumsum([len(t) for t in own]), ids, np.full(len(ids), at), part


def _marks(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, ends, ids, _, _ in _laid_out(batches):
            first, _, marks = segments(np.frombuffer(data, "uint8"), ends)
            docs = ids[np.searchsorted(ends, first, "right")]
            if len(marks):
                yield pack(marks, docs, parts)
    return run


def _joined(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> dict[str, np.ndarray]:
    """Ranges with those of a document that touch made one."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])])[:len(doc)]
    first = np.flatnonzero(new)
    return {"doc_id": doc[first], "start": start[first], "end": np.maximum.reduceat(end, first) if len(first) else end}


def _first_of_equal(contents: list[bytes | None]) -> np.ndarray:
    """Whether each content is there for the first time; None never is."""
    seen, new = {None}, np.zeros(len(contents), bool)
    for i, c in enumerate(contents):
        if c not in seen:
            seen.add(c)
            new[i] = True
    return new


def _each_once(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts without the rows that repeat both id and text of another."""
    for part in parts:
        yield part.filter(pa.array(_first_of_equal(list(zip(part.column("doc_id").to_pylist(), part.column("utf8").to_pylist())))))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments with a repeated gram, or their single strings where the gram is frequent. Of equal ones
    in a slice the first goes on; the others are passages to remove, without content."""
    for data, ends, ids, offsets, part in _laid_out(_each_once(_whole(batches))):
        first, last, marks = segments(np.frombuffer(data, "uint8"), ends)
        wanted = np.unique(np.concatenate([m.values.to_numpy() for m in part.column("marks")]))
        hit = np.flatnonzero(np.isin(marks, wanted))
        text = np.searchsorted(ends, first[hit], "right")
        begins = np.concatenate([[0], ends[:-1]])[text] - offsets[text]
        doc, start, end = ids[text], first[hit] - begins, last[hit] + LENGTH - begins
        content = [data[a:b] for a, b in zip(first[hit].tolist(), (last[hit] + LENGTH).tolist())]
        new, mark = _first_of_equal(content), marks[hit]
        again = [(doc[~new], start[~new], end[~new])]
        frequent = np.unique(np.concatenate([m.values.to_numpy() for m in part.column("frequent")]))
        apart = np.flatnonzero(new & np.isin(mark, frequent))
        if len(apart):
            new[apart] = False
            strings = [content[i][at:at + LENGTH] for i in apart for at in range(len(content[i]) - LENGTH + 1)]
            sizes = end[apart] - start[apart] - LENGTH + 1
            within = np.arange(len(strings)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            hashes = np.frombuffer(b"".join(blake2b(c, digest_size=8).digest() for c in strings), "int64")
            content += strings
            new = np.concatenate([new, _first_of_equal(strings)])
            mark = np.concatenate([mark, hashes])
            doc, start = np.concatenate([doc, np.repeat(doc[apart], sizes)]), np.concatenate([start, np.repeat(start[apart], sizes) + within])
            end = np.concatenate([end, start[len(end):] + LENGTH])
            twice = np.flatnonzero(~new[len(hit):]) + len(hit)
            again.append((doc[twice], start[twice], end[twice]))
        again = _joined(*map(np.concatenate, zip(*again)))
        n = len(again["doc_id"])
        yield pa.RecordBatch.from_pydict({
            "mark": np.concatenate([mark[new], again["doc_id"]]).astype("int64"),
            "doc_id": np.concatenate([doc[new], again["doc_id"]]).astype("int64"),
            "start": np.concatenate([start[new], again["start"]]).astype("int64"),
            "end": np.concatenate([end[new], again["end"]]).astype("int64"),
            "content": pa.array([c for c, keep in zip(content, new) if keep] + [None] * n, pa.binary())})


def suffix_ranks(data: np.ndarray) -> np.ndarray:
    """For each suffix the place of the first suffix in order that has the same LENGTH bytes.

    Groups of suffixes that agree in some bytes are split by the rank of what follows; suffixes that
    are alone are done. Equal ranks mean a common prefix of at least LENGTH bytes. Bytes past the end
    count as zeros.
    """
    n = len(data)
    key = np.concatenate([data, np.zeros(8, "uint8")]).astype("uint64")
    for width in (1, 2, 4):
        key = key[:-width] << np.uint64(8 * width) | key[width:]
    key = key[:n]
    order = np.argsort(key, kind="stable")
    rank = np.empty(n, "int64")
    first = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    for ahead in (8, 16, 32, LENGTH - 64):
        tied = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
        follow = np.where(tied + ahead < n, rank[np.minimum(tied + ahead, n - 1)] + 1, 0)
        order = np.lexsort((follow, rank[tied]))
        tied, follow, group = tied[order], follow[order], rank[tied][order]
        new_group = np.concatenate([[True], group[1:] != group[:-1]])[:len(tied)]
        new = new_group | np.concatenate([[True], follow[1:] != follow[:-1]])[:len(tied)]
        places = np.arange(len(tied))
        within = np.maximum.accumulate(np.where(new, places, 0)) - np.maximum.accumulate(np.where(new_group, places, 0))
        rank[tied] = group + within
    return rank


def repeated_strings(contents: list[bytes]) -> list[np.ndarray]:
    """For each content, which of its strings of LENGTH bytes are in an earlier one or earlier in it.

    Suffix arrays of bounded size are built in turn; binary search finds the strings of each that the
    earlier ones hold."""
    made, known, at = [], np.empty(0, f"S{LENGTH}"), 0
    while at < len(contents):
        size, stop = 0, at
        while stop < len(contents) and (stop == at or size + len(contents[stop]) <= ARRAY_BYTES):
            size += len(contents[stop])
            stop += 1
        data = np.frombuffer(b"".join(contents[at:stop]), "uint8")
        bounds = np.cumsum([0, *map(len, contents[at:stop])])
        starts = np.concatenate([np.arange(a, b - LENGTH + 1) for a, b in zip(bounds, bounds[1:])])
        rank = suffix_ranks(data)[starts]
        values, first = np.unique(rank, return_index=True)
        repeated = np.ones(len(starts), bool)
        repeated[first] = False
        if stop < len(contents) or len(known):
            strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[starts[first]].copy().view(f"S{LENGTH}")[:, 0]
            place = np.searchsorted(known, strings)
            old = known[np.minimum(place, len(known) - 1)] == strings if len(known) else np.zeros(len(strings), bool)
            repeated[first[old]] = True
            known = np.sort(np.concatenate([known, strings[~old]]))
        made += np.split(repeated, np.cumsum(np.diff(bounds) - LENGTH + 1)[:-1])
        at = stop
    return made


def _compare(rows: pa.Table) -> pa.Table:
    """Ranges to remove among the segments of one shard."""
    order = np.lexsort((rows["start"].to_numpy(), rows["doc_id"].to_numpy()))
    rows = rows.take(pa.array(order))
    mark, doc, start, end = (rows[c].to_numpy() for c in ("mark", "doc_id", "start", "end"))
    content = rows["content"].to_pylist()
    # A row that was given twice has every segment twice, which is no repetition.
    once = np.flatnonzero(_first_of_equal(list(zip(doc.tolist(), start.tolist(), end.tolist(), content))))
    mark, doc, start, end, content = mark[once], doc[once], start[once], end[once], [content[i] for i in once]
    new = _first_of_equal(content)
    found = [(doc[~new], start[~new], end[~new])]
    values, number, count = np.unique(mark[new], return_inverse=True, return_counts=True)
    differ = np.flatnonzero(new)[count[number] > 1]
    for i, repeated in zip(differ, repeated_strings([content[i] for i in differ])):
        if repeated.any():
            at = start[i] + np.flatnonzero(repeated)
            found.append((np.full(len(at), doc[i]), at, at + LENGTH))
    return pa.table(_joined(*map(np.concatenate, zip(*found))))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _whole(batches):
        removed, spans, kept = [], [], []
        for text, ranges in zip(part.column("utf8").to_pylist(), part.column("ranges").to_pylist()):
            pieces, at, n = [], 0, 0
            for r in sorted(ranges or [], key=lambda r: r["start"]):
                if r["start"] > at or not (n or at):
                    n += 1
                    pieces.append(text[at:r["start"]])
                at = max(at, r["end"])
            pieces.append(text[at:])
            kept.append(b"".join(pieces))
            removed.append(len(text) - len(kept[-1]))
            spans.append(n)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _beside(texts: DataFrame, facts: DataFrame, how: str) -> DataFrame:
    """Texts joined with facts about them by doc_id; texts move compressed."""
    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = zstandard.ZstdCompressor(level=1).compress
        for part in slices(batches, "utf8"):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(map(small, part.column("utf8").to_pylist()), pa.binary())],
                                             ["doc_id", "utf8"])

    return texts.mapInArrow(squeeze, "doc_id bigint, utf8 binary").join(facts, "doc_id", how)


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches, some texts at a time, with their texts as they were."""
    plain = zstandard.ZstdDecompressor().decompress
    for part in slices(batches, "utf8", PART_BYTES // 4):
        texts = pa.array([plain(t) for t in part.column("utf8").to_pylist()], pa.binary())
        yield part.set_column(part.schema.get_field_index("utf8"), "utf8", texts)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for each row of ``docs`` (doc_id, text).

    ``kept`` has the bytes that are in no 100-byte string which also starts earlier: in a smaller
    doc_id, or before in the same text. It may cut characters, so it is binary. Strings never span
    texts. Rows with a NULL doc_id keep all; NULL texts are empty. Repeated rows count once, and each
    has the same result. If an id has different texts, what repeats between them is removed from all
    of them at the same places.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("utf8"))
    known = texts.where("doc_id is not null")
    parts = -(-docs.count() // PART_TEXTS) or 1
    entries = materialize(shared_entries(known.mapInArrow(_marks(parts), PACKED), parts, several_keys=False))
    # Later copies of a whole text go without a search.
    text = F.struct(F.xxhash64("utf8").alias("a"), F.xxhash64("utf8", F.lit(1)).alias("b"), F.octet_length("utf8").alias("size"))
    hashed = materialize(known.select("doc_id", text.alias("text")).where(F.col("text.size") >= LENGTH))
    first = hashed.groupBy("text").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = materialize(hashed.join(first, "text").where("doc_id != first").select(
        "doc_id", F.lit(0).cast("long").alias("start"), F.col("text.size").cast("long").alias("end")))
    frequent = materialize(entries.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > GRAM_SEGMENTS))
    n_frequent, n_segments = frequent.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    shards = max(parts, -(-n_segments * (LENGTH - GRAM + 1) // SHARD_STRINGS))
    flagged = entries.join(F.broadcast(frequent) if n_frequent <= SENT_GRAMS else frequent, "mark", "left")
    marks = flagged.groupBy(F.col("key").alias("doc_id")).agg(
        F.collect_set("mark").alias("marks"), F.collect_set(F.when(F.col("n").isNotNull(), F.col("mark"))).alias("frequent"))
    cut = _beside(known, marks.join(copies, "doc_id", "left_anti"), "inner").select("doc_id", "utf8", "marks", "frequent").mapInArrow(
        _cut, "mark bigint, doc_id bigint, start bigint, end bigint, content binary")
    ranges = materialize(cut.groupBy(F.pmod(F.xxhash64("mark"), F.lit(shards)).alias("shard")).applyInArrow(
        lambda rows: _compare(rows), "doc_id bigint, start bigint, end bigint"))
    by_doc = ranges.unionByName(copies).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return _beside(texts, by_doc, "left").select("doc_id", "utf8", "ranges").mapInArrow(
        _remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what remains."""
    cleaned = without_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
