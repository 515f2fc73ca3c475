"""Exact byte-level BPE token counts for every prefix of a text, found by dynamic programming.

The count of a prefix follows from that of a shorter one: exactly one token can end at a position
such that merging would keep it apart from the token before it. The counts are stored as one byte
for each byte of text, the change from the prefix before, so that cutting a text to a budget or
pricing a part of it needs no tokenizer.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain, pairwise, zip_longest

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportfold.llm.batches import utf8, with_columns
from reportfold.sources.tables import read_table

# How byte-level tokenizers split a text. Letters, numbers and white space are those of Unicode.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+"
                      rf"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
WHITE_RUN = re.compile(rf"[{WHITE}]{{2,}}(?=[^{WHITE}])")

# Cut after its first letter, a contraction is no longer one piece but a quote and a letter.
CONTRACTIONS = {b"'re", b"'ve", b"'ll"}

# A task remembers the counts of so many pieces and the checks of so many token pairs.
KEPT_PIECES, KEPT_PAIRS = 400_000, 600_000
TEXT_BYTES = 4 * 1024 * 1024


def vocabulary_file(folder: str | None = None) -> str:
    """The 50k vocabulary in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Counts of all prefixes of a text under one vocabulary."""

    def __init__(self, vocabulary: str):
        content = json.loads(vocabulary)
        letters = byte_letters()
        self.special = [t["content"] for t in content["added_tokens"]]
        self.is_special = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        raw = {name: bytes(letters[c] for c in name) for name in content["model"]["vocab"]
               if name not in self.special}
        self.ids = {spelled: content["model"]["vocab"][name] for name, spelled in raw.items()}
        self.longest = max(map(len, self.ids))
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        self.rank: dict[tuple[int, int], int] = {}
        formed: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            left, right, whole = self.ids[raw[a]], self.ids[raw[b]], self.ids[raw[a] + raw[b]]
            self.rank[left, right] = rank
            formed.setdefault(whole, (rank, left, right))
        self.right_edge = {t: self._edge(t, formed, 2) for t in self.ids.values()}
        self.left_edge = {t: self._edge(t, formed, 1) for t in self.ids.values()}
        self.pairs: dict[int, bool] = {}
        self.pieces: dict[str, bytes] = {}

    @staticmethod
    def _edge(token: int, formed: dict[int, tuple[int, int, int]], side: int) -> list[tuple[int, int]]:
        """The tokens that stood at this edge of ``token`` while it was built, each with the rank of
        the merge that absorbed it."""
        edge, until = [], len(formed) + 1
        while True:
            edge.append((token, until))
            if token not in formed:
                return edge
            until, token = formed[token][0], formed[token][side]

    def _apart(self, left: int, right: int) -> bool:
        """Whether merging keeps the border between two neighbouring tokens.

        It is lost if two tokens that met there would merge before either was absorbed into its own
        side; among equal ranks, the leftmost merge comes first.
        """
        rank = self.rank
        for a, a_until in self.right_edge[left]:
            for b, b_until in self.left_edge[right]:
                merged = rank.get((a, b))
                if merged is not None and merged < a_until and merged <= b_until:
                    return False
        return True

    def learn(self, pieces: Iterable[str]) -> None:
        """Find the counts of every prefix of new pieces, in order, so that each continues from the
        prefix it shares with the one before."""
        ids, pairs, known = self.ids.get, self.pairs, self.pieces
        longest = self.longest
        before, last, begun, counts = b"", [-1], [0], [0]
        for data, text in sorted((p.encode(), p) for p in pieces):
            shared = 0
            for x, y in zip(before, data):
                if x != y:
                    break
                shared += 1
            del last[shared + 1:], begun[shared + 1:], counts[shared + 1:]
            for end in range(shared + 1, len(data) + 1):
                grown = begun[-1]  # most often, the last token grows by a byte
                for start in chain((grown,), range(max(0, end - longest), end)):
                    token = ids(data[start:end])
                    if token is None:
                        continue
                    if start:
                        pair = last[start] << 32 | token
                        apart = pairs.get(pair)
                        if apart is None:
                            if len(pairs) >= KEPT_PAIRS:
                                pairs.clear()
                            apart = pairs[pair] = self._apart(last[start], token)
                        if not apart:
                            continue
                    last.append(token)
                    begun.append(start)
                    counts.append(counts[start] + 1)
                    break
            before = data
            changes = bytes([b - a & 255 for a, b in pairwise(counts)])
            if len(data) == 3 and data in CONTRACTIONS:
                changes = b"\x01\x01" + bytes([counts[3] - 2 & 255])
            known[text] = changes

    def texts(self, texts: list[str]) -> list[bytes]:
        """The changes of the count along whole texts, one signed byte for each byte of UTF-8."""
        parts = [self.is_special.split(t) if self.special else [t] for t in texts]
        found = [[PIECE.findall(part) for part in own] for own in parts]
        if len(self.pieces) > KEPT_PIECES:
            self.pieces.clear()
        runs = {run for t in texts for run in WHITE_RUN.findall(t)}
        self.learn(runs.union(*(pieces for own in found for pieces in own)).difference(self.pieces))
        made = []
        for text, own, pieces in zip(texts, parts, found):
            changes = [b"".join(map(self.pieces.__getitem__, p)) for p in pieces]
            changes = [self._cut_in_white(part, c) if WHITE_RUN.search(part) else c for part, c in zip(own, changes)]
            special = [bytes(len(s.encode()) - 1) + b"\x01" for s in self.is_special.findall(text)] if len(own) > 1 else []
            made.append(b"".join(x for both in zip_longest(changes, special, fillvalue=b"") for x in both))
        return made

    def _cut_in_white(self, text: str, changes: bytes) -> bytes:
        """Before a visible character, white space is split before its last character; a text that
        ends right there has the run as one piece."""
        fixed, at, start = np.frombuffer(changes, "int8").copy(), 0, 0
        for run in WHITE_RUN.finditer(text):
            at += len(text[start:run.end()].encode())
            start = run.end()
            size = len(run[0].encode())
            extra = sum_of(self.pieces[run[0]]) - int(fixed[at - size:at].sum())
            fixed[at - 1] += extra
            fixed[at] -= extra
        return fixed.tobytes()


def sum_of(changes: bytes) -> int:
    return int(np.frombuffer(changes, "int8").sum())


@lru_cache(maxsize=2)
def _counter(vocabulary: str) -> PrefixCounter:
    return PrefixCounter(vocabulary)


def prefix_counts(docs: DataFrame, vocabulary_path: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` plus ``prefix_changes binary`` and ``n_tokens bigint``.

    Signed byte i of ``prefix_changes`` is the token count of the text's first i + 1 bytes less that
    of its first i. A special token inside the text counts once, at its last byte. NULL and empty
    texts have no bytes and 0 tokens; repeated rows are counted each; other columns are kept.
    """
    with open(vocabulary_path or vocabulary_file(), encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def task(texts: pa.Array) -> dict[str, pa.Array]:
        counter = _counter(vocabulary.value)
        changes = counter.texts([t.decode("utf-8", "replace") for t in texts.to_pylist()])
        return {"prefix_changes": pa.array(changes, pa.binary()),
                "n_tokens": pa.array([sum_of(c) for c in changes], pa.int64())}

    return with_columns(docs, task, "prefix_changes binary, n_tokens bigint", text=text, limit=TEXT_BYTES)


def tokens_in_prefix(changes: bytes, n_bytes: int) -> int:
    """The token count of a text's first ``n_bytes`` bytes."""
    return sum_of(changes[:n_bytes])


def longest_within(changes: bytes, budget: int) -> int:
    """The most bytes from a text's start that take at most ``budget`` tokens.

    The place may lie inside a character; step back to its first byte to cut text."""
    counts = np.concatenate([[0], np.cumsum(np.frombuffer(changes, "int8"), dtype="int64")])
    return int(np.flatnonzero(counts <= budget)[-1]) if budget >= 0 else 0


def over_limit(n_tokens: Column, limit: int) -> Column:
    return n_tokens > limit


def token_budget(spark: SparkSession, root: str, limit: int = 512) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds a context of ``limit``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.octet_length(utf8("text")).cast("long"))
    return prefix_counts(sized).select("doc_id", "n_bytes", "n_tokens", over_limit(F.col("n_tokens"), limit).alias("over_limit"))
