"""What every filter of a corpus removes, in any order of the filters.

Four filters look at one text; the fifth drops repeats of an earlier text. Whether a text repeats is
settled by a counting Bloom sketch: tasks count the places that their texts' digests fall on, the
counts are merged, and a text with a place of its own has no equal. Only the others are grouped by
digest to find the smallest id of each text. Every document then is a mask of the filters it fails,
and counts by mask answer for all orders at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reportfold.llm.batches import slices, utf8
from reportfold.session import materialize
from reportfold.sources.tables import read_table

FILTERS = "ABCDE"
LEAST_WORDS = 100  # A: shorter texts go
DISTINCT_PERCENT = 80  # B: texts with a smaller share of distinct words go
CAPITAL_PERCENT = 10  # C: texts with a larger share of capitals go
SYMBOLS = b"#$%&*|"  # D: texts with any of these go
REPEAT = 1 << FILTERS.index("E")

PLACES = 4  # of a text in the sketch
COUNTERS_A_TEXT = 16
SEGMENT = 1 << 20  # counters that are merged together
MOST_SEGMENTS = 1 << 10  # bounds the merged sketch at 128 MB: one bit says if a counter passed 1
SEGMENT_TEXTS = 1 << 20  # texts whose places one task merges

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes of a character after its first
_SKETCH = "segment int, once binary, more binary"


def failed_filters(text: bytes) -> int:
    """Bit i is set if the text fails filter i of A to D. Words are parted by ASCII white space."""
    words = text.split()
    size = len(text.translate(None, _CONTINUED))
    return ((len(words) < LEAST_WORDS)
            | (100 * len(set(words)) < DISTINCT_PERCENT * len(words)) << 1
            | (100 * (len(text) - len(text.translate(None, _CAPITALS))) > CAPITAL_PERCENT * size) << 2
            | (len(text) != len(text.translate(None, SYMBOLS))) << 3)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "utf8"):
        texts = part.column("utf8").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("part"), pa.array([failed_filters(t) for t in texts], pa.int32()),
             pa.array([sha256(t).digest() for t in texts], pa.binary())], ["doc_id", "part", "mask", "digest"])


def _places(digests: pa.Array, segments: int) -> np.ndarray:
    """The counters of each digest, one row each."""
    numbers = np.frombuffer(b"".join(digests.to_pylist()), "uint64").reshape(-1, 4)[:, :PLACES]
    return (numbers % np.uint64(segments * SEGMENT)).astype("int64")


def _packed(counters: np.ndarray, several: np.ndarray) -> Iterator[dict]:
    """Counters with 1 or more than 1, as offsets within their segments."""
    segment = counters // SEGMENT
    starts = np.flatnonzero(np.diff(segment, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(counters)]):
        own, more = (counters[start:end] % SEGMENT).astype("int32"), several[start:end]
        yield {"segment": int(segment[start]), "once": own[~more].tobytes(), "more": own[more].tobytes()}


def _sketch(segments: int, shares: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = TaskContext.get().partitionId() % shares
        for batch in batches:
            # The places of one text are different counters, so equal places stem from different texts.
            places = np.sort(_places(batch.column("digest"), segments), axis=1)
            first = np.concatenate([np.ones((len(places), 1), bool), places[:, 1:] != places[:, :-1]], axis=1)
            counters, n = np.unique(places[first], return_counts=True)
            yield pa.RecordBatch.from_pylist([row | {"share": share} for row in _packed(counters, n > 1)], pa.schema(
                [("share", pa.int32()), ("segment", pa.int32()), ("once", pa.binary()), ("more", pa.binary())]))
    return run


def _merge(rows: pa.Table) -> pa.Table:
    """The rows of a segment as one. Counters stop at "more than 1", so a segment never outgrows its counters."""
    once, more = (np.frombuffer(b"".join(rows[c].to_pylist()), "int32") for c in ("once", "more"))
    n = np.minimum(np.bincount(once, minlength=SEGMENT), 2)
    n[more] = 2
    offsets = [np.flatnonzero(n == wanted).astype("int32").tobytes() for wanted in (1, 2)]
    return pa.table({"segment": rows["segment"][:1], "once": pa.array(offsets[:1], pa.binary()), "more": pa.array(offsets[1:], pa.binary())})


def possible_repeats(texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` (digest, ...) whose digest may occur again; all that do are among them.

    The sketch grows with the table up to MOST_SEGMENTS. Beyond that, more rows without an equal pass.
    """
    n = texts.count()
    segments = min(-(-n * COUNTERS_A_TEXT // SEGMENT) or 1, MOST_SEGMENTS)
    shares = -(-n // (segments * SEGMENT_TEXTS)) or 1
    found = texts.select("digest").mapInArrow(_sketch(segments, shares), f"share int, {_SKETCH}")
    found = found.groupBy("share", "segment").applyInArrow(_merge, _SKETCH).groupBy("segment").applyInArrow(_merge, _SKETCH)
    bits = np.zeros((segments, SEGMENT // 8), "uint8")
    for row in found.select("segment", "more").toLocalIterator():
        counters = np.zeros(SEGMENT, bool)
        counters[np.frombuffer(row["more"], "int32")] = True
        bits[row["segment"]] = np.packbits(counters)
    shared = texts.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _places(batch.column("digest"), segments)
            again = shared.value[places >> 3] >> (7 - (places & 7)).astype("uint8") & 1
            yield batch.filter(pa.array(again.all(axis=1)))

    return texts.mapInArrow(run, texts.schema)


def _repeat_counts(rows: DataFrame) -> DataFrame:
    """Counts of ``rows`` by part, mask and labels, with REPEAT in the mask of all but the smallest id of a
    text. Copies are counted in their tasks first, so a text in a third of all rows moves a few rows only."""
    by_id = rows.groupBy("digest", "doc_id", "part", "mask", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    groups = by_id.groupBy("digest", "part", "mask", "good", "toxic").agg(
        F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("least"))
    own = F.when(F.col("least.doc_id") == F.min("least.doc_id").over(Window.partitionBy("digest")), F.col("least.n")).otherwise(0)
    two = F.array(F.struct(F.col("mask").alias("mask"), F.col("own").alias("n")),
                  F.struct(F.col("mask").bitwiseOR(F.lit(REPEAT)).alias("mask"), (F.col("n") - F.col("own")).alias("n")))
    return groups.withColumn("own", own).select("part", "good", "toxic", F.explode(two).alias("c")).select("part", "good", "toxic", "c.*")


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, n, good, toxic``: documents by the set of filters they fail, and those among them
    labelled as good or toxic.

    ``docs`` has doc_id, text and part, ``labels`` doc_id, quality and toxic; other columns are ignored.
    A NULL text is empty and a NULL part the empty string. Rows count each; those that repeat an id with its
    text repeat no smaller id. Rows without an id have no label, repeat nothing and are repeated by nothing.
    If an id has several labels, each that is 1 holds.
    """
    judged = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("part", F.lit("")).alias("part"), utf8("text").alias("utf8"))
                         .mapInArrow(_judge, "doc_id bigint, part string, mask int, digest binary"))
    is_one = lambda c: F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(c)
    marked = (labels.where("doc_id is not null and (quality = 1 or toxic = 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(is_one("quality"), is_one("toxic")))
    repeated = materialize(possible_repeats(judged.where("doc_id is not null")))
    # A mask counts every row once, then moves the repeats among them to the mask with REPEAT.
    flags = lambda df: df.join(marked, "doc_id", "left").select(
        *df.columns, *[F.coalesce(c, F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    keys = ["part", "mask", "good", "toxic"]
    totals = flags(judged.drop("digest")).groupBy(keys).agg(F.count(F.lit(1)).alias("n"))
    again = _repeat_counts(flags(repeated)).where(F.col("mask") >= REPEAT).groupBy(keys).agg(F.sum("n").alias("n")).where("n > 0")
    moved = again.withColumn("mask", F.col("mask") - REPEAT).withColumn("n", -F.col("n"))
    summed = lambda c: F.sum(F.col("n") * F.col(c)).alias(c)
    return (totals.unionByName(again).unionByName(moved).groupBy("part", "mask")
            .agg(F.sum("n").alias("n"), summed("good"), summed("toxic")))


_STEPS = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
          "good_lost bigint, toxic_lost bigint, shapley bigint")


def _orders(rows: pa.Table) -> pa.Table:
    """All orders over the masks of one part, at most 32."""
    masks = rows["mask"].to_numpy()
    n, good, toxic = (np.bincount(masks, rows[c].to_numpy(), 1 << len(FILTERS)).astype("int64") for c in ("n", "good", "toxic"))
    fails = (np.arange(len(n))[:, None] >> np.arange(len(FILTERS)) & 1).astype(bool)
    made, shapley = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        left = np.ones(len(n), bool)
        for step, name in enumerate(order, 1):
            bit = FILTERS.index(name)
            here, before = left & fails[:, bit], ~left & fails[:, bit]
            left = left & ~here
            shapley[name] += int(n[here].sum())
            made.append({"part": rows["part"][0].as_py(), "filter_order": "".join(order), "step": step,
                         "kept": n[left].sum(), "removed": n[here].sum(), "redundant": n[before].sum(),
                         "unique_fails": n[1 << bit], "good_lost": good[here].sum(), "toxic_lost": toxic[here].sum()})
    return pa.Table.from_pylist([row | {"shapley": shapley[row["filter_order"][row["step"] - 1]]} for row in made], pa.schema(
        [("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()),
         *[(c, pa.int64()) for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")]]))


def filter_interactions(counts: DataFrame) -> DataFrame:
    """For each part, order of the filters and step in it: documents kept after the step, removed by it,
    failing its filter but gone before, failing no other filter, and good and toxic ones removed.
    ``shapley`` sums what the step's filter removes over all orders. ``counts`` is what mask_counts gives."""
    return counts.groupBy("part").applyInArrow(_orders, _STEPS)


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """How five filters act together on the documents of each language."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", F.col("lang").alias("part"))
    return filter_interactions(mask_counts(docs, read_table(spark, root, "labels")))
