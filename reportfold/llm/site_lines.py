"""Removing boilerplate lines: lines that too large a share of a site's pages contain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportfold.session import materialize
from reportfold.sources.tables import read_table

MAX_SHARE = 0.1  # of a site's pages that may hold a line
DEVIATIONS = 3.0  # by which the share of a line must be certain to exceed that

_HIDDEN = r"(?is)<!--.*?-->|<(script|style|head)\b.*?</\1\s*>"
_BLOCK = r"(?i)</?(?:p|div|br|li|ul|ol|tr|td|th|table|h[1-6]|nav|article|section|header|footer|aside|main|body|html|title)\b(?:\"[^\"]*+\"|'[^']*+'|[^'\">]++)*+>"
_TAG = r"</?[A-Za-z](?:\"[^\"]*+\"|'[^']*+'|[^'\">]++)*+>"


def html_text(html: Column) -> Column:
    """The visible text of a page, one line for each block of it."""
    text = F.regexp_replace(F.regexp_replace(html, _HIDDEN, "\n"), _BLOCK, "\n")
    return F.regexp_replace(F.regexp_replace(text, _TAG, ""), r"\s*\n\s*", "\n")


def host(url: Column) -> Column:
    """The host of a URL in lower case, without user and port."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def least_share(n: Column, pages: Column, deviations: float = DEVIATIONS) -> Column:
    """The smallest share of a site's pages that may well have a line which ``n`` of ``pages`` pages have:
    the lower end of Wilson's score interval. One page is where the line was found, so only the others
    are evidence, and a line of a single page has a share of 0."""
    k, m, z = n - 1, pages - 1, F.lit(deviations * deviations)
    return F.when(k > 0, (k + z / 2 - F.sqrt(z * (k * (m - k) / m + z / 4))) / (m + z)).otherwise(0.0)


def boilerplate(pages: DataFrame, site: str, text: str, max_share: float = MAX_SHARE,
                deviations: float = DEVIATIONS) -> DataFrame:
    """The boilerplate of each site: ``site`` and ``lines``, an array of 64-bit line hashes.

    A page counts once for each different line. Page and line counts are summed per task before the
    shuffle, so a site or line with a third of all rows moves a few rows only. A site has at most
    1 / ``max_share`` times as many boilerplate lines as its mean page has lines.
    """
    keys = F.array_distinct(F.transform(F.filter(F.split(F.col(text), "\n"), lambda x: F.trim(x) != ""), _line_key))
    # One further entry, NULL, counts the page itself.
    counts = (pages.where(F.col(site).isNotNull())
              .select(site, F.explode(F.concat(F.coalesce(keys, F.array().cast("array<bigint>")),
                                               F.array(F.lit(None).cast("bigint")))).alias("line"))
              .groupBy(site, "line").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    counts = materialize(counts)
    totals = counts.where("line is null").select(site, F.col("n").alias("pages"))
    return (counts.where("line is not null").join(totals, site).where(least_share(F.col("n"), F.col("pages"), deviations) > max_share)
            .groupBy(site).agg(F.collect_list("line").alias("lines")))


def drop_site_lines(pages: DataFrame, site: str = "source", text: str = "text", max_share: float = MAX_SHARE,
                    deviations: float = DEVIATIONS) -> DataFrame:
    """``pages`` with the boilerplate lines of each site removed from ``text``, plus ``n_dropped``.

    A line is dropped if certainly over ``max_share`` of the site's pages have it (see ``least_share``), so
    the fewer pages a site has, the more of them must agree; surrounding spaces do not matter. Every occurrence goes. Pages without a site, NULL and empty
    texts stay as they are; blank lines are never boilerplate. Repeated rows count as pages each.
    """
    found = materialize(boilerplate(pages, site, text, max_share, deviations)).withColumnRenamed(site, "_site")
    lines = F.split(F.col(text), "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("_lines", _line_key(x)) | (F.trim(x) == ""))
    cleaned = (pages.join(found.withColumnRenamed("lines", "_lines"), F.col(site) == F.col("_site"), "left")
               .withColumn("_kept", F.when(F.col("_lines").isNotNull(), kept)))
    return cleaned.select(
        *[F.coalesce(F.array_join("_kept", "\n"), F.col(text)).alias(text) if c == text else F.col(f"`{c}`")
          for c in pages.columns if c != "n_dropped"],
        F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)).cast("long").alias("n_dropped"))


def page_text_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every web page without the lines that its host repeats on many pages."""
    pages = read_table(spark, root, "pages").select("page_id", host(F.col("url")).alias("host"), html_text(F.col("html")).alias("text"))
    return drop_site_lines(pages, "host").select(
        "page_id", "host", F.size(F.split("text", "\n")).cast("long").alias("n_lines"), "n_dropped", "text")
