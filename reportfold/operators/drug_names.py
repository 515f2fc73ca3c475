"""Drug names as senders typed them, mapped to the names of the licensed product list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportfold.operators.joins import bounded_broadcast


def name_words(name: Column) -> Column:
    """The upper-cased words of a name: unbroken runs of letters, marks and decimal digits."""
    return F.regexp_extract_all(F.upper(name), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


def product_names(products: DataFrame) -> DataFrame:
    """Every trade name and ingredient of ``products`` once: its words joined by single spaces (product_name),
    their number (n_words) and the ingredients, as written, of the products that carry the name."""
    words = name_words(F.col("name"))
    return (products.select("ingredient", F.explode(F.array("trade_name", "ingredient")).alias("name"))
            .where(F.size(words) > 0).select(F.array_join(words, " ").alias("product_name"), F.size(words).alias("n_words"), "ingredient")
            .groupBy("product_name", "n_words").agg(F.collect_set("ingredient").alias("ingredients")))


def _phrases(words: Column, lengths: list[int]) -> Column:
    """All different runs of ``lengths`` neighbouring words, each joined by single spaces."""
    fitting = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.size(words))
    return F.array_distinct(F.flatten(F.transform(fitting, lambda n: F.transform(
        F.sequence(F.lit(1), F.size(words) - n + 1), lambda at: F.array_join(F.slice(words, at, n), " ")))))


def standardize_drug_names(drugnames: DataFrame, products: DataFrame) -> DataFrame:
    """For each different ``drugname``: the product names whose words stand in it side by side, and the
    ingredients of the products with those names.

    A product name within a longer one that is found too is left out. Letter case, punctuation and spaces
    do not matter, accents do. Both lists are sorted, and empty if nothing is found. Names are looked up
    by equality of whole phrases, so the work grows with the names' words, not with names times products.
    """
    names = drugnames.where("drugname is not null").select("drugname").distinct()
    known = product_names(products)
    lengths = sorted(r["n_words"] for r in known.select("n_words").distinct().collect())  # a few small numbers
    if not lengths:
        none = F.array().cast("array<string>")
        return names.select("drugname", none.alias("product_names"), none.alias("ingredients"))
    phrases = (names.select("drugname", name_words(F.col("drugname")).alias("words"))
               .select("drugname", F.explode(_phrases(F.col("words"), lengths)).alias("product_name")))
    found = (phrases.join(bounded_broadcast(known.drop("n_words")), "product_name")
             .groupBy("drugname").agg(F.collect_list(F.struct("product_name", "ingredients")).alias("found")))
    spaced = lambda match: F.concat(F.lit(" "), match["product_name"], F.lit(" "))
    longest = F.filter("found", lambda m: ~F.exists("found", lambda other: (
        other["product_name"] != m["product_name"]) & F.contains(spaced(other), spaced(m))))
    listed = found.select("drugname", longest.alias("found")).select(
        "drugname", F.array_sort("found.product_name").alias("product_names"),
        F.array_sort(F.array_distinct(F.flatten("found.ingredients"))).alias("ingredients"))
    empty = lambda c: F.coalesce(F.col(c), F.array().cast("array<string>")).alias(c)
    return names.join(listed, "drugname", "left").select("drugname", empty("product_names"), empty("ingredients"))
