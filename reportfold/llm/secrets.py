"""Finding secrets in texts: known shapes, and strings that look random although words around do not.

Everything here is column expressions. Beside three fixed shapes, each long unbroken string gets a
battery of randomness tests within its inferred encoding: a chi-squared test of how evenly it uses
the alphabet, a runs test and a serial-correlation test of its values. A string that passes is reported
when it is far likelier as random characters of that encoding than as ordinary text, which keeps to
common letters and seldom changes between cases and digits, under a false-discovery bound over all
strings of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reportfold.session import materialize
from reportfold.sources.tables import read_table

# The fixed shapes: pattern of a match, group whose length counts, and its least length.
SHAPES = {
    "assign": (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

# Encodings by alphabet, the narrowest first.
ENCODINGS = (
    ("hex", "0123456789abcdef"),
    ("upper hex", "0123456789ABCDEF"),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("lower36", "abcdefghijklmnopqrstuvwxyz0123456789"),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
# Ordinary text: per cent of a to z among letters, and how often a lower-case letter, capital, digit or
# separator follows each of these.
LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.5, 0.8, 4.0, 2.4, 6.7, 7.5, 1.9, 0.5, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.5, 2.0, 0.5)
FOLLOWS = ((0.86, 0.05, 0.04, 0.05), (0.50, 0.38, 0.05, 0.07), (0.08, 0.07, 0.70, 0.15), (0.50, 0.24, 0.24, 0.02))
FALSE_SHARE = 0.01  # of the reported random strings that may be ordinary text
VETO = 3.5  # standard deviations from randomness in runs or serial correlation that clear a string
BINS = 2000  # of the p-values' logarithms, for the false-discovery bound


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as array<struct(start, end, kind, match)>, in code points.

    The gaps between matches give their places. Matches whose ``group`` is shorter than ``least``
    are dropped after they took their part of the text.
    """
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), 0).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), group).alias("value"))
    empty = F.expr("cast(array() as array<struct<start:int,end:int,kind:string,match:string>>)")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), x["match"].alias("match"))
        kept = F.coalesce(F.length(x["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(kept, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(found, start, step, lambda s: s["spans"])).otherwise(empty)


def _evidence(match: Column, size: int) -> Column:
    """How much likelier ``match`` is as random characters of an alphabet of ``size`` than as ordinary
    text, as a logarithm. Ordinary text gets x or more with a chance of exp(-x) at most."""
    letters = [-log(share / sum(LETTERS)) for share in LETTERS]
    costs = F.array(*map(F.lit, [*letters, *letters, *[log(10)] * 10, 0.0]))
    follows = F.array(*[F.lit(-log(share)) for row in FOLLOWS for share in row])
    known = F.lit("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
    body = F.split(F.regexp_replace(match, "=+$", ""), "")
    codes = F.transform(F.filter(body, lambda c: c != ""), lambda c: F.instr(known, c))

    def step(state: Column, code: Column) -> Column:
        kind = F.when(code == 0, 3).when(code <= 26, 0).when(code <= 52, 1).otherwise(2)
        change = F.when(state["kind"] < 0, 0.0).otherwise(F.get(follows, state["kind"] * 4 + kind))
        cost = F.get(costs, F.when(code == 0, 62).otherwise(code - 1))
        return F.struct(kind.alias("kind"), (state["total"] + change + cost - log(size)).alias("total"))

    start = F.struct(F.lit(-1).alias("kind"), F.lit(-log(len(ENCODINGS))).alias("total"))
    return F.greatest(F.aggregate(codes, start, step, lambda s: s["total"]), F.lit(0.0))


def _battery(match: Column, alphabet: str) -> Column:
    """struct(evidence, veto) of a string read as values of ``alphabet``."""
    size = len(alphabet)
    values = F.transform(F.split(match, ""), lambda c: F.instr(F.lit(alphabet), c).cast("double"))
    values = F.filter(values, lambda v: v > 0)  # padding and separators have no value

    def tests(v: Column) -> Column:
        n = F.size(v).cast("double")
        counts = F.aggregate(F.array_distinct(v), F.lit(0.0), lambda total, x: total + F.pow(
            F.size(F.filter(v, lambda y: y == x)).cast("double"), F.lit(2.0)))
        chi2 = counts * size / n - n
        pairs = F.arrays_zip(F.slice(v, 1, F.size(v) - 1).alias("a"), F.slice(v, 2, F.size(v) - 1).alias("b"))
        middle = (size + 1) / 2
        changes = F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle)))
        high = F.size(F.filter(v, lambda x: x > middle)).cast("double")
        expected = 2 * high * (n - high) / n
        runs = F.abs(changes - expected) / F.sqrt(F.greatest(expected * F.greatest(expected - 1, F.lit(0.0)) / n, F.lit(0.25)))
        variance = (size * size - 1) / 12
        serial = F.abs(F.aggregate(pairs, F.lit(0.0), lambda total, p: total + (p["a"] - middle) * (p["b"] - middle))) \
            / (variance * F.sqrt(n))
        uneven = (chi2 - (size - 1)) / F.lit((2.0 * (size - 1)) ** 0.5)
        return F.struct(_evidence(match, size).alias("evidence"), F.greatest(runs, serial, uneven).alias("veto"))

    return F.when(F.size(values) >= 16, _let(values, tests))


def randomness(match: Column) -> Column:
    """struct(evidence, veto) under the narrowest encoding that can hold ``match``.

    ``evidence`` is how much likelier the string is as a random one than as ordinary text; ``veto`` is the
    largest deviation from a random string. Only strings with a digit among letters are judged:
    an encoded secret of 20 characters lacks one with a chance of a few percent at most.
    """
    mixed = match.rlike("[0-9]") & match.rlike("[A-Za-z]")
    tests = [(match.rlike("^[" + alphabet.replace("/", "/_-") + "]+=*$"), _battery(match, alphabet))
             for _, alphabet in ENCODINGS]
    first = reduce(lambda rest, test: F.when(test[0], test[1]).otherwise(rest), reversed(tests[:-1]), tests[-1][1])
    return F.when(mixed, first)


def evidence_bound(candidates: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """One row with the least evidence that keeps the false-discovery share: column ``least``.

    The step-up rule over all strings, each weighted by its length relative to the mean: long
    strings, which the tests tell apart better, need less evidence. Binned evidence needs no sort.
    """
    bins = (candidates.groupBy(F.least(F.floor(F.col("evidence") * 10), F.lit(BINS)).alias("bin"))
            .agg(F.count(F.lit(1)).alias("n")))
    down = Window.orderBy(F.col("bin").desc())
    total = F.sum("n").over(Window.partitionBy())
    passes = F.exp(-F.col("bin") / 10) * total <= F.sum("n").over(down) * F.lit(false_share)
    return bins.select("bin", passes.alias("passes")).agg(
        F.coalesce(F.min(F.when(F.col("passes"), F.col("bin"))) / 10, F.lit(float("inf"))).alias("least"))


def find_secrets(docs: DataFrame, text: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """``docs`` without ``text``, plus ``base`` and ``added``: arrays of struct(start, end, kind, match).

    ``base`` holds the fixed shapes, ``added`` the random-looking strings outside them. NULL and empty
    texts have none; repeated rows get the same spans each, and count each for the bound. Other columns
    stay, whatever their names; those named base or added are replaced.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    names = [c for c in docs.columns if c not in (text, "base", "added")]
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in names]).alias("row")  # out of the way of columns made here
    base = F.concat(*[matches(body, pattern, kind, group, least) for kind, (pattern, group, least) in SHAPES.items()])
    found = materialize(docs.select(others, base.alias("base"), matches(body, CANDIDATE, RANDOM).alias("strings")))
    outside = F.filter("strings", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    judged = found.withColumn("strings", F.filter(F.transform(outside, lambda s: F.struct(
        s.alias("span"), F.length(s["match"]).alias("length"), randomness(s["match"]).alias("tests"))),
        lambda s: s["tests"].isNotNull()))
    strings = judged.select(F.explode("strings").alias("s")).select("s.length", "s.tests.evidence")
    mean = strings.agg(F.avg("length").alias("mean"))
    weighted = strings.crossJoin(F.broadcast(mean)).select((F.col("evidence") + F.log(F.col("length") / F.col("mean"))).alias("evidence"))
    facts = evidence_bound(weighted.withColumn("evidence", F.greatest("evidence", F.lit(0.0))), false_share).crossJoin(mean)
    chosen = F.transform(F.filter("strings", lambda s: (s["tests"]["veto"] < VETO) & (
        s["tests"]["evidence"] + F.log(s["length"] / F.col("mean")) >= F.col("least"))), lambda s: s["span"])
    return judged.crossJoin(F.broadcast(facts)).select(*[F.col(f"row.`{c}`") for c in names], "base", chosen.alias("added"))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, by start and then the order of kinds, joined by commas."""
    order = [*SHAPES, RANDOM]
    place = lambda s: F.array_position(F.array(*map(F.lit, order)), s["kind"])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("a"), place(s).alias("b"), s["end"].alias("c"), s["kind"].alias("d"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["d"], s["a"], s["c"])), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Places of secrets in every document: counts by shape, a digest of the fixed shapes, all spans."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, SHAPES), F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        written(F.concat("base", "added")).alias("spans"))
