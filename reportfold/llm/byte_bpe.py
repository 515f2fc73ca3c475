"""Byte-level BPE encoding and decoding of whole texts with a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportfold.llm.batches import with_columns
from reportfold.sources.tables import read_table

# How the byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SLICE = 1 << 20  # bytes of text encoded at once
SLICE_ROWS = 500  # rows decoded at once

# Characters encoded in one call; longer texts are cut at places where two matches always meet.
PART_CHARS = 1 << 17
WHITE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
BOUNDARY = re.compile(rf"(?<=\S)(?={WHITE})")
LONG_WHITE = re.compile(WHITE + "{%d,}" % PART_CHARS)


def rank_file(folder: str | None = None) -> str:
    """The 50k rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[tuple[str, bool]]:
    """Parts of ``text`` of about ``size`` characters whose encodings join to that of the text.

    No match of the split pattern holds white space after another character, so a cut before white
    space that follows a visible character never divides a match. A run of white space before a
    visible character is matched without its last character; very long runs are cut there and
    flagged, as they are one match that the pattern engine cannot hold.
    """
    start = 0
    for run in [*LONG_WHITE.finditer(text), None]:
        end = run.start() if run else len(text)
        while end - start > size and (cut := BOUNDARY.search(text, start + size, end)):
            yield text[start:cut.start()], False
            start = cut.start()
        if start < end:
            yield text[start:end], False
        if run:
            start = run.end() - (run.end() < len(text))
            yield text[run.start():start], True


def encode_text(encoding, text: str) -> np.ndarray:
    if len(text) <= PART_CHARS:
        return encoding.encode_to_numpy(text, disallowed_special=())
    return np.concatenate([
        np.array(encoding._core_bpe.encode_single_piece(part.encode()), "uint32") if single
        else encoding.encode_to_numpy(part, disallowed_special=()) for part, single in safe_parts(text)])


def encode(docs: DataFrame, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN,
           text: str = "text") -> DataFrame:
    """``docs`` plus ``token_ids array<int>``: the ids of each whole text, without special tokens.

    NULL and empty texts give an empty array; repeated rows are encoded each; bytes that are not
    UTF-8 count as U+FFFD. All other columns are kept, an earlier ``token_ids`` column is replaced.
    """
    with open(ranks_path or rank_file(), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def task(texts: pa.Array) -> dict[str, pa.Array]:
        encoding = _encoding(ranks.value, pattern)
        ids = [encode_text(encoding, t.decode("utf-8", "replace")) for t in texts.to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype("int32")
        return {"token_ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype("int32"))}

    return with_columns(docs, task, "token_ids array<int>", text=text, limit=SLICE)


def decode(tokens: DataFrame, ranks_path: str | None = None, ids: str = "token_ids") -> DataFrame:
    """``tokens`` plus ``decoded binary``: the bytes that each row's ids stand for.

    Bytes, not text: an id may end inside a character. NULL ids give no bytes. An id that the rank
    file lacks is an error. An earlier ``decoded`` column is replaced.
    """
    with open(ranks_path or rank_file(), "rb") as f:
        ranks = tokens.sparkSession.sparkContext.broadcast(f.read())
    columns = [c for c in tokens.columns if c != "decoded"]
    packed = tokens.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_bytes = _encoding(ranks.value, SPLIT_PATTERN).decode_bytes
        for rows in (b.column("row").slice(at, SLICE_ROWS) for b in batches for at in range(0, b.num_rows, SLICE_ROWS)):
            made = [decode_bytes(x.values.to_numpy() if x.is_valid else []) for x in rows.field(ids)]
            yield pa.RecordBatch.from_arrays([rows, pa.array(made, pa.binary())], ["row", "decoded"])

    schema = T.StructType([*packed.schema, T.StructField("decoded", T.BinaryType())])
    return packed.mapInArrow(run, schema).select("row.*", "decoded")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the ids again, and keep the digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by a space) and decoded_sha256;
    comparing them between vocabularies or library versions shows which texts encode differently.
    """
    coded = decode(encode(read_table(spark, root, "documents").select("doc_id", "text")).drop("text"))
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
