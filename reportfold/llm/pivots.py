"""Near-duplicate embeddings, found with a pivot-permutation index.

Each vector is described by its nearest reference vectors, the pivots, in order. Near vectors have
almost the same description, so only vectors in a common pivot's list that share enough pivots are
compared. The true cosine then decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportfold.llm.components import connected_components
from reportfold.llm.top_k import usable
from reportfold.session import materialize
from reportfold.sources.tables import read_table

N_PIVOTS = 256  # reference vectors, a sample of the data
NEAREST = 10  # pivots that describe a vector
SHARED = 1  # pivots that two vectors must share to be compared
BLOCK = 4096  # rows of a pivot list in one task; longer lists are compared block by block
TILE = 512


def _units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = flat.flatten().to_numpy(zero_copy_only=False).astype("float64").reshape(len(flat), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _links(x: np.ndarray, y: np.ndarray, p: np.ndarray, q: np.ndarray, pivot: int, least: float, shared: int,
           upper: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of x and y with a cosine of at least ``least`` for which ``pivot`` is the smallest
    they share; with ``upper``, y continues the rows of x and only later ones count."""
    common = np.zeros((len(p), len(q)), "int8")
    for column in q.T:
        common += (p[:, :, None] == column).any(axis=1)
    close = (common >= shared) & (x @ y.T >= least)
    if upper is not None:
        close &= np.arange(len(y)) > np.arange(len(x))[:, None] + upper
    a, b = np.nonzero(close)
    first = np.full(len(a), -1)
    for column in range(p.shape[1]):
        own = p[a, column]
        first = np.where((own[:, None] == q[b]).any(axis=1) & ((first < 0) | (own < first)), own, first)
    return a[first == pivot], b[first == pivot]


def _compare(rows: pa.Table, pivot: int, one: int, two: int, least: float, shared: int) -> pa.Table:
    """Links within block ``one`` or between it and ``two``: for each row the weight of its partners,
    and one row that it is connected to."""
    ids, weight, block = (rows[c].to_numpy() for c in ("vec_id", "n", "block"))
    order = np.argsort(block != one, kind="stable")
    ids, weight, x = ids[order], weight[order], _units(rows["embedding"])[order]
    pivots = np.stack(rows["pivots"].to_numpy())[order]
    split = int((block == one).sum())
    partners, label = np.zeros(len(ids), "int64"), np.arange(len(ids))
    for i in range(0, split, TILE):
        i_end = min(i + TILE, split)
        first, last = (i, split) if one == two else (split, len(ids))
        for j in range(first, last, TILE):
            j_end = min(j + TILE, last)
            a, b = _links(x[i:i_end], x[j:j_end], pivots[i:i_end], pivots[j:j_end], pivot, least, shared,
                          i - j if one == two else None)
            a, b = a + i, b + j
            np.add.at(partners, a, weight[b])
            np.add.at(partners, b, weight[a])
            while len(a):  # both ends take the smaller label until no link joins two labels
                low = np.minimum(label[a], label[b])
                np.minimum.at(label, label[a], low)
                np.minimum.at(label, label[b], low)
                label = label[label]
                differ = label[a] != label[b]
                a, b = a[differ], b[differ]
    while (label[label] != label).any():
        label = label[label]
    found = partners > 0
    return pa.table({"vec_id": ids[found], "links": partners[found], "to": ids[label[found]]})


def near_vectors(vectors: DataFrame, least: float = 0.98, n_pivots: int = N_PIVOTS, nearest: int = NEAREST,
                 shared: int = SHARED) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine is at least ``least``. NULL ids, NULL
    labels, and vectors that are NULL, empty, zero or hold NULL or non-finite parts link with nothing,
    nor do vectors of different lengths. Equal vectors are compared as one and counted as many.
    The pivots are the ``n_pivots`` vectors with the smallest hashes for each vector length; every
    vector is indexed. A link is missed only if two near vectors share fewer than ``shared`` of their
    ``nearest`` pivots.
    """
    valid = usable(F.col("embedding")) & F.exists("embedding", lambda v: v != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "embedding", "label", F.coalesce(valid, F.lit(False)).alias("valid"))
    copy = F.struct(F.xxhash64("label", "embedding").alias("a"), F.xxhash64("embedding", "label", F.lit(1)).alias("b"))
    rows = rows.withColumn("copy", F.when(F.col("valid"), copy))
    classes = materialize(rows.where("valid").groupBy("copy").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("n"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")).withColumn("dim", F.size("embedding")))
    sample: dict[int, np.ndarray] = {}
    for dim in [r["dim"] for r in classes.select("dim").distinct().collect()]:
        chosen = classes.where(F.col("dim") == dim).orderBy(F.xxhash64("embedding"), "vec_id").limit(n_pivots)
        sample[dim] = _units(pa.array([r["embedding"] for r in chosen.select("embedding").collect()]))

    def describe(batches):
        for batch in batches:
            dims, made = batch.column("dim").to_numpy(), np.empty(batch.num_rows, object)
            for dim in np.unique(dims):
                own = np.flatnonzero(dims == dim)
                near = _units(batch.column("embedding").take(pa.array(own))) @ sample[dim].T
                for i, p in zip(own, np.argsort(-near, axis=1, kind="stable")[:, :nearest].astype("int32")):
                    made[i] = p
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(made), pa.list_(pa.int32()))], [*batch.schema.names, "pivots"])

    kept = classes.select("vec_id", "n", "label", "dim", "embedding")
    schema = T.StructType([*kept.schema, T.StructField("pivots", T.ArrayType(T.IntegerType()))])
    index = kept.mapInArrow(describe, schema)
    lists = materialize(index).withColumn("pivot", F.explode("pivots"))
    key = ["dim", "label", "pivot"]
    blocks = lists.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    pairs = (lists.join(blocks, key).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other")))

    def compare(cell, rows):
        _, _, pivot, one, two = (v.as_py() for v in cell)
        return _compare(rows, pivot, one, two, least, min(shared, nearest, len(sample[cell[0].as_py()])))

    found = materialize(pairs.select(*key, "one", "two", "vec_id", "n", "embedding", "pivots", "block")
                        .groupBy(*key, "one", "two").applyInArrow(compare, "vec_id bigint, links bigint, to bigint"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("to").alias("b")))
    classes = (classes.select("copy", "vec_id", "n").join(links, "vec_id", "left")
               .join(groups, F.col("vec_id") == F.col("node"), "left")
               .select("copy", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                       F.coalesce("component", "vec_id").alias("component_id")))
    alone = rows.where("not valid").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (rows.where("valid").select("vec_id", "copy").join(classes, "copy").select(alone.columns).unionByName(alone)
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate embeddings and the one vector to keep of each."""
    return near_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding", "label"))
