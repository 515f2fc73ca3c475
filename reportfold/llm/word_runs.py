"""Stretches of text that repeat the same words over and over, and texts without the repetition.

Texts become sequences of word numbers. A run that repeats a period q at least four times covers four
places in a row of the grid 0, q, 2q, ..., and all of them hold the same word; such places are the
candidates. How far a candidate's period really holds, on either side, is the longest common extension
of two places. A run-length grammar answers it: it replaces blocks of equal symbols and chosen pairs of
symbols by new ones, in turns, so equal stretches become equal symbols level by level.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportfold.llm.batches import with_columns

REPEATS = 4  # of the period that make a run
LEAST_WORDS = 6  # of a run
_MIX = np.uint64(0x9E3779B97F4A7C15)

_RUN = "struct<start:bigint,length:bigint,period:bigint>"
_RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Level:
    """One string of the grammar, and how its symbols are joined to those of the next level: in blocks of
    equal symbols if ``depth`` is even, else in pairs."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.symbols, n = symbols, len(symbols)
        blocks = depth % 2 == 0
        if blocks:
            self.begins = np.concatenate([[True], symbols[1:] != symbols[:-1]])
        else:  # a pair is joined where a symbol of the first class meets one of the second
            second = symbols.astype("uint64") * _MIX >> np.uint64(63 - depth // 2 % 32) & np.uint64(1) == 1
            if np.count_nonzero(second[:-1] & ~second[1:]) > np.count_nonzero(~second[:-1] & second[1:]):
                second = ~second
            self.begins = np.concatenate([[True], second[:-1] | ~second[1:]])
        self.first = np.flatnonzero(self.begins)  # place of each symbol of the next level
        self.parent = np.cumsum(self.begins) - 1
        size = np.diff(self.first, append=n)
        # Where two places have equal symbols, as many more are equal as the shorter rest says.
        self.rest = (self.first + size)[self.parent] - np.arange(n) if blocks else np.ones(n, "int64")
        self.above, joined = symbols[self.first], size > 1
        if joined.any():
            other = size[joined] if blocks else symbols[self.first[joined] + 1]
            self.above[joined] = symbols.max() + 1 + np.unique(self.above[joined] << 32 | other, return_inverse=True)[1]


class Grammar:
    """The levels of a sequence of numbers below 2^31, made only as far up as questions reach."""

    def __init__(self, sequence: np.ndarray):
        self.levels, self.top = [], sequence

    def level(self, depth: int) -> Level:
        if depth == len(self.levels):
            self.levels.append(Level(self.top, depth))
            self.top = self.levels[-1].above
        return self.levels[depth]

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols are equal from the places ``i`` and ``j`` on, i < j. The last symbol of the
        sequence must occur once.

        Both places climb while their symbols are equal and begin a symbol of the next level, if need be
        after one step. Where they differ, they climb down again and step over what is equal."""
        a, b, live, stopped = i.copy(), j.copy(), np.arange(len(i)), []

        def forward(level: Level, of: np.ndarray) -> None:
            x, y = a[of], b[of]
            step = np.where(level.symbols[x] == level.symbols[y], np.minimum(level.rest[x], level.rest[y]), 0)
            a[of], b[of] = x + step, y + step

        while len(live):
            level = self.level(len(stopped))
            aligned = level.begins[a[live]] & level.begins[b[live]]
            equal = level.symbols[a[live]] == level.symbols[b[live]]
            forward(level, live[~aligned])
            climbs = equal & level.begins[a[live]] & level.begins[b[live]]
            stopped.append(live[~climbs])
            live = live[climbs]
            a[live], b[live] = level.parent[a[live]], level.parent[b[live]]
        below = np.empty(0, "int64")
        for level, here in zip(reversed(self.levels[:len(stopped)]), reversed(stopped)):
            a[below], b[below] = level.first[a[below]], level.first[b[below]]
            forward(level, below)
            below = np.concatenate([below, here])
        return a - i


def _candidates(sequence: np.ndarray, period: int) -> np.ndarray:
    """Multiples g of a period that a run may cover: g, g + period, ... have equal symbols, REPEATS times,
    and places between them show the period too."""
    grid = sequence[::period]
    equal = grid[1:] == grid[:-1]
    row = len(equal) - REPEATS + 2
    g = np.flatnonzero(np.logical_and.reduce([equal[k:row + k] for k in range(REPEATS - 1)])) * period if row > 0 else grid[:0]
    for between in {1 % period, period // 2, period - 1} if len(g) else ():
        x = g + between
        g = g[(sequence[x] == sequence[x + period]) & (sequence[x] == sequence[x + 2 * period])]
    return g


def runs(sequence: np.ndarray, places: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """(start, end, period) of all runs that cover one of the candidates: ``places`` and their ``periods``,
    which ascend. The first and the last symbol of the sequence must occur once."""
    found, last, ahead, back = np.empty((0, 3), "int64"), len(sequence) - 1, Grammar(sequence), Grammar(sequence[::-1].copy())
    while len(periods):
        # Periods below twice the smallest one left are no multiples of each other.
        n = np.searchsorted(periods, 2 * periods[0])
        g, q, places, periods = places[:n], periods[:n], places[n:], periods[n:]
        # A stretch inside a run of a smaller period has no new one.
        reach = np.concatenate([[0], np.maximum.accumulate(found[:, 1])])[np.searchsorted(found[:, 0], g, "right")]
        new = reach <= g + (REPEATS - 1) * q
        g, q = g[new], q[new]
        start = g - back.common(last + 1 - g - q, last + 1 - g)
        end = g + q + ahead.common(g, g + q)
        long = end - start >= np.maximum(LEAST_WORDS, REPEATS * q)
        found = np.unique(np.concatenate([found, np.stack([start, end, q], 1)[long]]), axis=0)
        # The smallest period of a stretch is its period.
        found = found[np.concatenate([[True], (found[1:, :2] != found[:-1, :2]).any(axis=1)])[:len(found)]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def text_runs(texts: list[bytes]) -> list[tuple[list[bytes], np.ndarray]]:
    """The words of each text, and its runs as (start, end, period)."""
    words = [t.split() for t in texts]
    borders = np.cumsum([0, *(len(w) + 1 for w in words)])  # a number of its own stands between texts
    sequence = np.empty(borders[-1] + 1, "int64")
    for own, (start, end) in zip(words, pairwise(borders)):  # equal words of one text have one number
        sequence[start + 1:end] = np.fromiter(map({}.setdefault, own, count()), "int64", len(own))
    sequence[borders] = len(sequence) + np.arange(len(borders))
    by_period = [_candidates(sequence, q) for q in range(1, max(map(len, words), default=0) // REPEATS + 1)]
    g = np.concatenate([*by_period, np.empty(0, "int64")])
    q = np.repeat(np.arange(1, len(by_period) + 1), [len(x) for x in by_period])
    text = np.searchsorted(borders, g, "right") - 1
    inside = g + (REPEATS - 1) * q < borders[np.minimum(text + 1, len(texts))]
    g, q, text = g[inside], q[inside], text[inside]
    made = [np.empty((0, 3), "int64")] * len(texts)
    used = np.unique(text)
    if len(used):  # the grammar is made of the texts that have candidates
        part = np.concatenate([*(sequence[borders[i]:borders[i + 1]] for i in used), sequence[-1:]])
        starts = np.cumsum([0, *(borders[used + 1] - borders[used])])
        found = runs(part, g - (borders[used] - starts[:-1])[np.searchsorted(used, text)], q)
        for i, start, own in zip(used, starts, np.split(found, np.searchsorted(found[:, 0], starts[1:-1]))):
            made[i] = own - [start + 1, start + 1, 0]
    return list(zip(words, made))


def find_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus ``runs``, ``main_run`` and ``collapsed``.

    A run is a stretch of at least LEAST_WORDS words in which words q apart are equal, as long as REPEATS
    times q or longer, and not to be made longer; q is the smallest such number. ``runs`` lists start (word
    number from 0), length and period by start, then period. ``main_run`` is the one that repeats its period
    most often, the first among equals. ``collapsed`` is the text without the words that repeat earlier
    ones of a run, joined by single spaces. Words are parted by ASCII white space. NULL and empty texts have
    no run and collapse to the empty text. Other columns stay; those with one of these names are replaced.
    """
    def task(texts: pa.Array) -> dict[str, pa.Array]:
        all_runs, main, collapsed = [], [], []
        for words, found in text_runs(texts.to_pylist()):
            own = [{"start": s, "length": e - s, "period": q} for s, e, q in found.tolist()]
            all_runs.append(own)
            main.append(max(own, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None))
            if own:
                keep = np.ones(len(words), bool)
                for s, e, q in found:
                    keep[s + q:e] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            collapsed.append(b" ".join(words).decode("utf-8", "replace"))
        return {"runs": pa.array(all_runs, pa.list_(_RUN_TYPE)), "main_run": pa.array(main, _RUN_TYPE), "collapsed": pa.array(collapsed, pa.string())}

    return with_columns(docs, task, f"runs array<{_RUN}>, main_run {_RUN}, collapsed string", text=text)


def run_digests(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): its number of runs, its main run, and digests of all runs and
    of the collapsed text."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    main = F.col("main_run")
    return find_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *[main[c].alias(c) for c in ("start", "length", "period")],
        F.floor(1000 * main["length"] / main["period"]).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
