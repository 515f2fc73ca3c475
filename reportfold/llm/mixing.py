"""Mixing sources to target weights by dependent rounding of fractional copy numbers.

Every document of a source should be taken the same fractional number of times. Pairs of documents
exchange words at random until one of the two has a whole number of copies; the other goes on to the
next pair. The exchange keeps both the expected copies of each document and the words taken in
total, so a source ends within one (small) document of its target.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reportfold.session import materialize
from reportfold.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5  # words the mix takes, as a share of all words
MOST_COPIES = 2.0  # of a source's own words
GROUP = 256  # documents rounded in one row; what is left of each goes up one level of the tree


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """The words each source should give: source, n_docs, source_size, target.

    Sources in code-point order, NULL last, take the weights in turn. No target exceeds
    ``most_copies`` times its source; what a capped source cannot give is shared among the others by
    weight. The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    cap = F.col("source_size") * F.lit(most_copies)
    # Sources reach their caps in the order of cap / weight while the common level rises.
    before = Window.orderBy(F.col("full_at"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) * F.lit(total_share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) \
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (sources.withColumn("weight", weight).withColumn("cap", cap)
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))  # it falls again once no source is capped
            .select("source", "n_docs", "source_size",
                    F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _chance(*parts: Column) -> Column:
    """A number from 0 to below 1 that follows from the values alone, so reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0 ** -53)


def _unit(unit: Column, share: Column) -> Column:
    return F.struct(unit["words"].alias("words"), unit["key"].alias("key"), unit["doc_id"].alias("doc_id"),
                    unit["size"].alias("size"), unit["n_rows"].alias("n_rows"), share.alias("share"))


def _exchange(a: Column, b: Column) -> Column:
    """Move words between two units until one is whole: (the whole one, the other)."""
    pair = lambda whole, share, other, rest: F.struct(
        _unit(whole, F.lit(share)).alias("whole"), _unit(other, F.greatest(F.lit(0.0), F.least(F.lit(1.0), rest))).alias("open"))
    taken = lambda u: u["share"] * u["words"]
    free = lambda u: (1 - u["share"]) * u["words"]
    to_a, to_b = F.least(free(a), taken(b)), F.least(taken(a), free(b))
    gain = (F.when(free(a) <= taken(b), pair(a, 1.0, b, b["share"] - free(a) / b["words"]))
            .otherwise(pair(b, 0.0, a, a["share"] + taken(b) / a["words"])))
    loss = (F.when(taken(a) <= free(b), pair(a, 0.0, b, b["share"] + taken(a) / b["words"]))
            .otherwise(pair(b, 1.0, a, a["share"] - free(b) / a["words"])))
    return (F.when(a["share"].isin(0.0, 1.0), F.struct(a.alias("whole"), b.alias("open")))
            .when(_chance(a["key"], b["key"]) * (to_a + to_b) < to_b, gain).otherwise(loss))


def _round_group(units: Column) -> Column:
    """Round the units of a group from the largest to the smallest: struct(done, open)."""
    ordered = F.reverse(F.array_sort(units))
    start = F.struct(F.slice(ordered, 1, 0).alias("done"), ordered[0].alias("open"))

    def step(state: Column, unit: Column) -> Column:
        return _let(_exchange(state["open"], unit), lambda x: F.struct(
            F.array_append(state["done"], x["whole"]).alias("done"), x["open"].alias("open")))

    return F.aggregate(F.slice(ordered, 2, F.greatest(F.size(ordered) - 1, F.lit(0))), start, step)


def copies(sizes: DataFrame, targets: DataFrame, group: int = GROUP) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, n_rows, source_size, target, copies.

    ``sizes`` has doc_id, source and size. Rows that agree in all three are one unit that is taken or
    left together (``n_rows`` tells how many), so repeated rows never pile up in one group. Documents
    without words take no part in the rounding and get the nearest whole number of copies.
    """
    units = sizes.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("n_rows"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (units.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("whole", F.floor(rate)).withColumn("share", rate - F.col("whole")))
    key = F.xxhash64("doc_id", "source", "size")
    rounding = (F.col("size") > 0) & (F.col("share") > 0)
    columns = ["doc_id", "source", "size", "n_rows", "source_size", "target", "whole", "share"]
    units = materialize(units.select(*columns, "n_docs", key.alias("key")))
    level = units.where(rounding).select(
        "source", F.pmod("key", F.ceil(F.col("n_docs") / group)).alias("part"),
        F.struct((F.col("size") * F.col("n_rows")).cast("double").alias("words"), "key", "doc_id", "size", "n_rows",
                 "share").alias("unit"))
    parts, done = units.agg(F.max(F.ceil(F.col("n_docs") / group))).first()[0] or 0, []
    while parts:
        rounded = materialize(level.groupBy("source", "part").agg(F.collect_list("unit").alias("units"))
                              .select("source", "part", _round_group(F.col("units")).alias("made")))
        done.append(rounded.select("source", F.explode("made.done").alias("unit")))
        level = rounded.select("source", F.floor(F.col("part") / group).alias("part"), F.col("made.open").alias("unit"))
        parts = 0 if parts == 1 else -(-parts // group)
    last = level.select("source", F.col("unit").withField(
        "share", (_chance(F.col("unit.key"), F.lit("last")) < F.col("unit.share")).cast("double")).alias("unit"))
    for part in done:
        last = last.unionByName(part)
    extra = last.select("source", "unit.doc_id", "unit.size", "unit.n_rows", F.col("unit.share").cast("long").alias("extra"))
    facts = targets.withColumnRenamed("source", "of")
    settled = (extra.join(facts, F.col("source").eqNullSafe(F.col("of")))
               .withColumn("copies", F.floor(F.col("target") / F.col("source_size")) + F.col("extra")))
    others = units.where(~rounding).withColumn("copies", F.col("whole") + F.round("share").cast("long"))
    result = ["doc_id", "source", "size", "n_rows", "source_size", "target", "copies"]
    return settled.select(result).unionByName(others.select(result))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """``docs`` (doc_id, source, text and any others) with every row repeated as often as the mix takes it."""
    sized = docs.select(*[F.col(f"`{c}`") for c in docs.columns], word_count("text").alias("_size"))
    sizes = materialize(sized.select("doc_id", "source", F.col("_size").alias("size")))
    plan = copies(sizes, materialize(source_targets(sizes, weights, total_share))).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_words"), F.col("copies").alias("_copies"))
    joined = sized.join(plan, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
                        & (F.col("_size") == F.col("_words")))
    return (joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix with the default weights takes, and its source's target."""
    docs = read_table(spark, root, "documents")
    sizes = materialize(docs.select("doc_id", "source", word_count("text").alias("size")))
    taken = copies(sizes, materialize(source_targets(sizes)))
    return (taken.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int"))))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))
