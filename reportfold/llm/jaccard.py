"""Near-duplicate texts: all groups linked by the Jaccard similarity of their word shingles.

Two similar sets share a shingle among the first few of each in any common order. With shingles that
many texts have at the end of that order, few texts meet through a quoted passage. A common shingle
is indexed alone if it is rare; frequent ones are indexed as pairs, for which the prefix grows by one,
since a text whose first shared shingle is frequent shares a second one with every similar text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reportfold.llm.batches import slices, utf8
from reportfold.llm.components import TASK_LINKS, connected_components
from reportfold.llm.shared_marks import PACKED, pack, shared_entries
from reportfold.session import materialize, store
from reportfold.sources.tables import read_table

WORDS = 5
PERCENT = 75
FREQUENT = 10  # different texts that make a shingle frequent, as far as tasks see them
MOST_FREQUENT = 200_000  # shingles treated as frequent, those in the most texts
BUCKET_TEXTS = 4000  # texts for each part of the index
SKETCH_BITS = 2048
SLICE = 2 << 20  # bytes of text indexed or packed at once
SENT_KEYS = 1_000_000  # keys sent to all tasks; more are joined by a shuffle
ENTRY = np.dtype([("key", "int64"), ("size", "int32"), ("largest", "int32")])

_MIX = np.random.default_rng(5).integers(1, 2 ** 63, 64, dtype="uint64") * np.uint64(2) + np.uint64(1)


_PLACES = np.arange(18, dtype="uint64") * np.uint64(2 ** 64 // 18)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)


def shingles(text: bytes, words: int = WORDS) -> np.ndarray:
    """The sorted 64-bit hashes of a text's different shingles: runs of ``words`` words, or all words of
    a shorter text as one. Words are parted by ASCII white space, and A-Z equal a-z."""
    found = text.lower().split()
    if not found:
        return np.empty(0, "uint64")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), "uint64", len(found))
    n = min(words, len(hashes))
    total = np.full(len(hashes) - n + 1, n, "uint64")
    for i in range(n):
        total += hashes[i:len(hashes) - n + 1 + i] * _MIX[i]
    return np.unique(_mixed(total))


def set_key(found: np.ndarray) -> int:
    """A number for the set itself, equal for texts with equal shingles."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes()))))


def sketch(found: np.ndarray) -> bytes:
    """Whether an odd number of the set's hashes falls on each of SKETCH_BITS places. Where the sketches
    of two sets differ, so do the sets, at least once for each place."""
    return np.packbits(np.bincount((found & np.uint64(SKETCH_BITS - 1)).astype("int64"), minlength=SKETCH_BITS) & 1).tobytes()


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size and key of every text, and the shingles of several different texts of a slice."""
    for part in slices(batches, "utf8"):
        keys, sizes, sketches, known, tokens = [], [], [], set(), []
        for text in part.column("utf8").to_pylist():
            found = shingles(text)
            keys.append(set_key(found) if len(found) else None)
            sizes.append(len(found))
            sketches.append(sketch(found))
            if len(found):
                # Near copies of a text speak for it only once. They are told by triples of hashes: the
                # next ones after fixed places, which similar sets mostly share.
                least = found[np.searchsorted(found, _PLACES) % len(found)].reshape(6, 3)
                marks = {(i, *row) for i, row in enumerate(least.tolist())}
                if known.isdisjoint(marks):
                    tokens.append(found)
                known |= marks
        together = np.concatenate([*tokens, np.empty(0, "uint64")])
        tokens.clear()
        together.sort()
        often, again = np.unique(together[1:][together[1:] == together[:-1]], return_counts=True)
        yield pa.RecordBatch.from_pydict({
            "texts": [[{"doc_id": d, "n_shingles": n, "key": k, "sketch": s}
                       for d, n, k, s in zip(part.column("doc_id").to_pylist(), sizes, keys, sketches)]],
            "often": [[{"token": t, "n": n} for t, n in zip(often.view("int64").tolist(), (again + 1).tolist())]]},
            schema=pa.schema([
                ("texts", pa.list_(pa.struct([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("key", pa.int64()),
                                                ("sketch", pa.binary())]))),
                ("often", pa.list_(pa.struct([("token", pa.int64()), ("n", pa.int64())])))]))


def signatures(found: np.ndarray, frequent: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """What a set is indexed by: any two sets of the wanted similarity have an entry in common.

    With each entry comes the largest size of a set that may be similar if this entry holds the first
    shingles that both have: what precedes them in the common order is then in one set only."""
    prefix = len(found) - -(-len(found) * percent // 100) + 1
    common = np.zeros(len(found), bool)
    if len(frequent):
        common = frequent[np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)] == found
    rare = found[~common][:prefix]
    pairs = found[common][:prefix + 1 - len(rare)] if len(rare) < prefix else rare[:0]
    a, b = np.triu_indices(len(pairs), 1)
    left = len(found) - np.concatenate([np.arange(len(rare)), len(rare) + a])
    return np.concatenate([rare, _mixed(pairs[a] * _MIX[30] + pairs[b])]), left * (100 + percent) // percent - len(found)


def _index(frequent: np.ndarray, percent: int, parts: int):
    """Packed entries (signature, ENTRY) for each part of the index."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "utf8", SLICE):
            marks, entries, known = [], [], set()
            for text in part.column("utf8").to_pylist():
                found = shingles(text)
                if len(found) and (key := set_key(found)) not in known:
                    known.add(key)
                    own, largest = signatures(found, frequent, percent)
                    fits = largest * 100 >= len(found) * percent  # no smaller set is similar
                    marks.append(own[fits])
                    entries.append(np.empty(len(marks[-1]), ENTRY))
                    entries[-1]["key"], entries[-1]["size"], entries[-1]["largest"] = key, len(found), largest[fits]
            if marks:
                yield pack(np.concatenate(marks).view("int64"), np.concatenate(entries), parts)
    return run


def _packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The key of each text's set, and the text compressed: it takes a third of the room of its set."""
    small = zstandard.ZstdCompressor(level=3).compress
    for part in slices(batches, "utf8", SLICE):
        texts = part.column("utf8").to_pylist()
        yield pa.RecordBatch.from_pydict({"key": pa.array([set_key(shingles(t)) for t in texts], pa.int64()),
                                          "packed": pa.array(map(small, texts), pa.binary())})


def _verify(percent: int):
    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
            return False
        both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
        return 100 * both >= percent * (len(x) + len(y) - both)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            kept, key, y = np.zeros(batch.num_rows, bool), None, None
            b = batch.column("b").to_numpy()
            for i in np.argsort(b).tolist():  # pairs with one text in common use its set in turn
                if b[i] != key:
                    key, y = b[i], shingles(plain(batch.column("y")[i].as_buffer()))
                kept[i] = similar(shingles(plain(batch.column("x")[i].as_buffer())), y)
            yield batch.select(["a", "b"]).filter(pa.array(kept))
    return run


def _may_link(percent: int):
    """Pairs whose sketches leave room for the wanted similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "uint64").reshape(batch.num_rows, -1) for c in ("x", "y"))
            differ = np.bitwise_count(x ^ y).sum(axis=1, dtype="int64")
            possible = differ * (100 + percent) <= batch.column("size").to_numpy() * (100 - percent)
            yield batch.select(["a", "b"]).filter(pa.array(possible))
    return run


def _linked(pairs: DataFrame, classes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of keys whose sets are similar enough. Sketches rule most others out, so few
    texts are moved to make their whole sets again."""
    side = lambda key, value: classes.select(F.col("key").alias(key), F.col("sketch").alias(value), F.col("n_shingles").alias(f"n{value}"))
    near = (pairs.join(side("b", "y"), "b").join(side("a", "x"), "a")
            .where(100 * F.least("nx", "ny") >= percent * F.greatest("nx", "ny"))
            .select("a", "b", "x", "y", (F.col("nx") + F.col("ny")).alias("size")))
    near = materialize(near.mapInArrow(_may_link(percent), "a bigint, b bigint"))
    near = near.coalesce(-(-near.count() // TASK_LINKS) or 1)
    keys = near.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    ids = materialize(classes.join(keys, "key").select("doc_id"))
    ids = F.broadcast(ids) if ids.count() <= SENT_KEYS else ids
    packed = texts.join(ids, "doc_id", "left_semi").select("utf8").mapInArrow(_packed_texts, "key bigint, packed binary")
    packed = materialize(packed.groupBy("key").agg(F.first("packed").alias("packed")))
    both = (near.join(packed.select(F.col("key").alias("b"), F.col("packed").alias("y")), "b")
            .join(packed.select(F.col("key").alias("a"), F.col("packed").alias("x")), "a"))
    return materialize(both.select("a", "b", "x", "y").mapInArrow(_verify(percent), "a bigint, b bigint"))


def similar_texts(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (doc_id, text).

    Texts link when the intersection of their shingle sets is at least ``percent`` hundredths of the
    union; the component is the smallest doc_id that links reach. Texts without words, and rows with a
    NULL doc_id, link with nothing. Equal sets are one in the search, so repeated rows and copies cost
    nothing; of an id that repeats with different texts, each row keeps the component of its own text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("utf8"))
    parts = -(-docs.count() // BUCKET_TEXTS) or 1
    # Tasks that see many texts notice what is frequent, so small input partitions are read together.
    survey = materialize(texts.coalesce(parts).mapInArrow(
        _survey, "texts array<struct<doc_id:bigint,n_shingles:bigint,key:bigint,sketch:binary>>, often array<struct<token:bigint,n:bigint>>"))
    rows = survey.select(F.explode("texts").alias("t")).select("t.*")
    often = (survey.select(F.explode("often").alias("t")).groupBy("t.token").agg(F.sum("t.n").alias("n"))
             .where(F.col("n") >= FREQUENT).orderBy(F.desc("n"), "token").limit(MOST_FREQUENT).select("token").collect())
    frequent = np.sort(np.array([r["token"] for r in often], "int64").view("uint64"))

    texts = texts.where("doc_id is not null")
    index = texts.select("utf8").mapInArrow(_index(frequent, percent, parts), PACKED)
    entries = store(shared_entries(index, parts, several_keys=True, record=ENTRY))

    classes = materialize(rows.where("doc_id is not null and key is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))

    # First, each set is compared with the one that leads most of its signatures: the one with the
    # fewest shingles of its own, which is similar to most others of its group.
    same_mark = Window.partitionBy("mark")
    lead = F.max(F.struct((F.col("largest") - F.col("size")).alias("room"), "key", "size", "largest")).over(same_mark)
    votes = (entries.withColumn("lead", lead)
             .where("key != lead.key and size <= lead.largest and lead.size <= largest")
             .groupBy("key", F.col("lead.key").alias("b")).agg(F.count(F.lit(1)).alias("n")))
    first = votes.groupBy(F.col("key").alias("a")).agg(F.max_by("b", F.struct("n", "b")).alias("b"))
    links = _linked(first, classes, texts, percent)
    groups = connected_components(links)

    # Then, with every set that shares a signature and is not yet in its group. Entries move to their mark
    # once, and only marks of several groups are kept.
    placed = entries.join(groups, F.col("key") == F.col("node"), "left").select(
        "mark", "key", "size", "largest", F.coalesce("component", "key").alias("component")).repartition("mark")
    mixed = store(
        placed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("mark", "component")))
        .withColumns({"main": F.max(F.struct("n", "component")).over(same_mark)["component"], "least": F.min("size").over(same_mark),
                      "groups": F.min("component").over(same_mark) != F.max("component").over(same_mark)})
        .where("groups").drop("n", "groups"))
    other = mixed.select("mark", *[F.col(c).alias(f"b_{c}") for c in ("key", "size", "largest", "component")])
    rest = (mixed.where("component != main and largest >= least").join(other, "mark")
            .where("component != b_component and (b_component = main or key < b_key) and size <= b_largest and b_size <= largest")
            .select(F.least("key", "b_key").alias("a"), F.greatest("key", "b_key").alias("b")).distinct())
    links = links.unionByName(_linked(rest, classes, texts, percent))

    by_doc = (links.join(classes.select(F.col("key").alias("a"), F.col("doc_id").alias("x")), "a")
              .join(classes.select(F.col("key").alias("b"), F.col("doc_id").alias("y")), "b"))
    groups = connected_components(by_doc.select(F.col("x").alias("a"), F.col("y").alias("b")))
    named = classes.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "key", F.coalesce("component", "doc_id").alias("component_id"))
    linked = rows.where("doc_id is not null and key is not null").join(named, "key")
    alone = rows.where("doc_id is null or key is null").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return linked.select(columns).unionByName(alone.select(columns))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicate texts that every document belongs to."""
    return similar_texts(read_table(spark, root, "documents").select("doc_id", "text"))
