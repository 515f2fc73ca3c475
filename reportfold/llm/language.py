"""The language of a text, by the letter sequences it has in common with texts of known language.

The kernel of two texts is the share of sequences of one to four letters that both have. Regression in
the space of that kernel needs only its values against some landmark texts (Nystroem's method). As the
kernel is a product of vectors that tell which sequences are present, landmarks and coefficients are one
matrix in the end, and batches of texts are scored by one matrix product each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reportfold.llm.batches import slices, utf8, with_columns
from reportfold.sources.tables import read_table

UNKNOWN = "und"
LENGTHS = 4  # of letter sequences, from 1 on
SEQUENCES = 1 << 16  # numbers that sequences are hashed to
SAMPLE = 300  # labelled texts of each language that are learned from
LANDMARKS = 40  # of each language
RIDGE = 1e-3
BATCH = 16  # texts in one matrix product
PIECE = 1 << 20  # letters of a text looked at together
_BLANK = 32


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def presence(texts: list[str]) -> np.ndarray:
    """One row for each text: which letter sequences it has. Case does not matter, and anything between
    letters is one blank. Texts without letters have an empty row."""
    found = np.zeros((len(texts), SEQUENCES), bool)
    for row, text in enumerate(texts):
        for start in range(0, len(text), PIECE):
            piece = f" {text[max(start - LENGTHS, 0):start + PIECE].lower()} "
            letters = np.frombuffer(piece.encode("utf-32-le", "replace"), "uint32")
            known = _is_letter()[letters]
            letters = np.where(known, letters, _BLANK)[np.concatenate([[True], known[1:] | known[:-1]])]
            if known.any():
                mixed = np.zeros(len(letters), "uint32")
                for n in range(LENGTHS):
                    mixed = (mixed[:len(letters) - n] + letters[n:]) * np.uint32(0x9E3779B1)
                    found[row, (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> np.uint32(16)] = True
    return found


def products(found: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Products of presence rows, scaled to length 1, with ``columns``: kernel values from 0 to 1 if those
    are scaled presence rows too."""
    size = np.array([np.count_nonzero(row) for row in found], "float32")
    return found.astype("float32") @ columns / np.sqrt(np.maximum(size, 1))[:, None]


@dataclass
class Model:
    """Languages, and for each the weights of all letter sequences."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        made = []
        for start in range(0, len(texts), BATCH):
            found = presence(texts[start:start + BATCH])
            if not self.languages:
                made += [(UNKNOWN, 0.0)] * len(found)
                continue
            scores = np.clip(products(found, self.weights), 0, 1)
            made += [(self.languages[best], float(own[best])) if some else (UNKNOWN, 0.0)
                     for best, own, some in zip(scores.argmax(axis=1), scores, found.any(axis=1))]
        return made


def fit(kernel: np.ndarray, languages: np.ndarray, landmarks: np.ndarray) -> Model:
    """One regression for each language against the rest. ``kernel`` holds the values of the sample's texts,
    whose languages are given, against the ``landmarks``, which are scaled presence columns."""
    names = sorted(set(languages.tolist()))
    size, basis = np.linalg.eigh((landmarks.T @ landmarks).astype("float64"))
    basis = basis[:, size > 1e-6] / np.sqrt(size[size > 1e-6])
    features = kernel @ basis
    wanted = (languages[:, None] == np.array(names)).astype("float64")
    solved = np.linalg.solve(features.T @ features + RIDGE * len(features) * np.eye(features.shape[1]), features.T @ wanted)
    return Model(names, (landmarks @ (basis @ solved)).astype("float32"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in four, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(True))


def train(docs: DataFrame, sample: int = SAMPLE, landmarks: int = LANDMARKS) -> Model:
    """Learn from at most ``sample`` whole texts of each ``lang`` of ``docs`` (doc_id, text, lang), the
    first ``landmarks`` of which are landmarks. Those with the smallest id hashes are taken. Held-out
    documents, and those without text or lang, are never read. Without any, all texts are of unknown language."""
    usable = docs.where("text is not null and lang is not null").where(~held_out(F.col("doc_id"))).select("doc_id", "lang")
    # Only ids of small hashes are ranked: three times as many as wanted, however many a language has.
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    few = (usable.join(usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")), "lang").withColumn("order", order)
           .where(F.col("order").cast("double") * F.col("n") <= 3.0 * sample * (1 << 40)).select("doc_id", "lang", "order").distinct())
    chosen = few.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("order", "doc_id"))).where(F.col("place") <= sample)
    texts = (docs.where("text is not null").select("doc_id", "lang", utf8("text").alias("utf8"))
             .join(F.broadcast(chosen), ["doc_id", "lang"]).dropDuplicates(["doc_id", "lang"]).select("lang", "place", "utf8"))

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "utf8"):
            for row in range(part.num_rows):
                found = presence([part.column("utf8")[row].as_py().decode("utf-8", "replace")])
                yield pa.RecordBatch.from_pydict({"bits": pa.array([np.packbits(found).tobytes()], pa.binary())})

    rows = texts.where(F.col("place") <= landmarks).mapInArrow(bits, "bits binary").collect()
    if not rows:
        return Model([], np.empty((SEQUENCES, 0), "float32"))
    marks = np.unpackbits(np.frombuffer(b"".join(r["bits"] for r in rows), "uint8").reshape(len(rows), -1), axis=1).T.astype("float32")
    marks /= np.sqrt(np.maximum(marks.sum(axis=0), 1))
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "utf8"):
            for start in range(0, part.num_rows, BATCH):
                own = part.slice(start, BATCH)
                found = presence([t.decode("utf-8", "replace") for t in own.column("utf8").to_pylist()])
                kernel = products(found, shared.value)
                yield pa.RecordBatch.from_arrays([own.column("lang"), pa.array([k.tobytes() for k in kernel], pa.binary())], ["lang", "kernel"])

    read = sorted((r["lang"], bytes(r["kernel"])) for r in texts.mapInArrow(values, "lang string, kernel binary").collect())
    kernel = np.frombuffer(b"".join(k for _, k in read), "float32").reshape(len(read), -1).astype("float64")
    return fit(kernel, np.array([lang for lang, _ in read]), marks)


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score``, from 0 to 1. Only the text enters them.

    Texts that are NULL or have no letter get ``und`` and 0. Columns with one of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(texts: pa.Array) -> dict[str, pa.Array]:
        made = shared.value.predict([t.decode("utf-8", "replace") for t in texts.to_pylist()])
        return {"lang_pred": pa.array([lang for lang, _ in made], pa.string()), "score": pa.array([s for _, s in made], pa.float64())}

    return with_columns(docs, task, "lang_pred string, score double", text="text")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    return predict(docs.select("doc_id", "text"), train(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
