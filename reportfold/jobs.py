"""Named jobs: each reads the tables it needs from a folder of Parquet tables and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds one ``<table>.parquet`` per table. Jobs that
must write (the unique-case table, ingested releases, the product table) publish their tables below the
session's shared checkpoint folder, in a sub-folder named after ``root``, each under a fixed name that
a new run replaces. Jobs that only need the surviving reports read the published ones, as long as the
input files are still the same. Streaming jobs keep their folders and go on where they stopped.
"""

from __future__ import annotations

import hashlib
import logging
import os
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportfold.functions.text import tidy_name
from reportfold.layouts import CURRENT, LAYOUTS, LEGACY, REPORT_TABLES, with_rules
from reportfold.operators import changes, combine, drug_names, impute, near_cases, onset, profiles, quality, signals, survivors
from reportfold.plans import database, dedup, ingest
from reportfold.session import materialize, output_dir
from reportfold.sources import archives, csvio, pages, parse, published, zips
from reportfold.sources.tables import extend_country_codes, read_country_codes, read_table, read_tables
from reportfold.streaming import releases as streaming

DEDUP_INPUTS = ("demo", "drug", "reac", "demo_legacy", "drug_legacy", "reac_legacy", "country_code")


def _out(spark: SparkSession, root: str, *parts: str) -> str:
    """A folder for what a job writes about ``root``. The whole path names it, so that two data folders
    with equal last names never share results or streaming state."""
    whole = root.rstrip("/")
    return output_dir(spark, f"{os.path.basename(whole) or 'data'}-{hashlib.sha256(whole.encode()).hexdigest()[:16]}", *parts)


def _dedup_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, *DEDUP_INPUTS)


def published_tables(spark: SparkSession, root: str) -> str:
    """The folder below which the jobs publish what they made from ``root``; see ``sources.published``."""
    return _out(spark, root, "published")


def _publish(spark: SparkSession, root: str, name: str, table: DataFrame, inputs: str | None = None) -> DataFrame:
    return published.publish(spark, published_tables(spark, root), {name: table}, inputs)[name]


def _inputs(spark: SparkSession, root: str, *names: str) -> str:
    """Names the present files of some tables, and how the jobs of this library treat them."""
    return "1:" + published.input_version(read_tables(spark, root, *names).values())


# ---- surviving reports --------------------------------------------------------------------------

def _deduplicated(spark: SparkSession, root: str, name: str, tables: dict[str, DataFrame], inputs: str) -> DataFrame:
    """De-duplicate ``tables`` and publish the profiles of the surviving reports."""
    return _publish(spark, root, name, dedup.run(tables, distinct_reports=False).surviving_profiles, inputs)


def _surviving_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of the reports that survive de-duplication of the loaded tables."""
    inputs = _inputs(spark, root, *DEDUP_INPUTS)
    found = published.current(spark, published_tables(spark, root), "surviving_profiles", inputs)
    return found if found is not None else _deduplicated(spark, root, "surviving_profiles", _dedup_tables(spark, root), inputs)


def ingest_with_rules(spark: SparkSession, root: str, rules: dict[str, Callable[[DataFrame], DataFrame]]) -> dict[str, DataFrame]:
    """Ingest the landed releases with cleaning rules for some tables; return all 14 tables by name, with the
    archive, member and line_no of every row."""
    place = f"{published_tables(spark, root)}/with_rules"
    folder = f"{place}/{uuid.uuid4().hex}"
    ingest.ingest_releases(_lines(spark, root), folder, layouts=with_rules(rules))
    published.announce(spark, place, {name: f"{folder}/{name}" for name in LAYOUTS})
    return {name: published.current(spark, place, name) for name in LAYOUTS}


def ingest_with_cleaning_rules(spark: SparkSession, root: str) -> DataFrame:
    """The drug names of the landed releases, ingested without stray white space and in upper case."""
    def tidy(rows: DataFrame) -> DataFrame:
        return rows.withColumn("drugname", tidy_name(F.col("drugname")))

    tables = ingest_with_rules(spark, root, {"drug": tidy, "drug_legacy": tidy})
    return reduce(DataFrame.unionByName, [tables[name].select(F.lit(LAYOUTS[name].era).alias("era"), *parse.KEYS, "drugname")
                                          for name in ("drug", "drug_legacy")])


def _landed_tables(spark: SparkSession, root: str, anew: bool = False) -> dict[str, DataFrame]:
    """The 14 tables of the landed releases (release, then the layout's columns), ingested if they have
    changed since, or ``anew``."""
    place, inputs = published_tables(spark, root), _inputs(spark, root, "archive_lines")
    names = [f"landed_{name}" for name in LAYOUTS]
    found = published.catalog(spark, place)
    if anew or any(name not in found or found[name]["inputs"] != inputs for name in names):
        folder = f"{place}/landed/{uuid.uuid4().hex}"
        ingest.ingest_releases(_lines(spark, root), folder)
        published.announce(spark, place, {f"landed_{n}": f"{folder}/{n}" for n in [*LAYOUTS, "members", "ingest_audit"]}, inputs)
        found = published.catalog(spark, place)
    return {name: ingest.read_table(spark, found[f"landed_{name}"]["folder"], lay) for name, lay in LAYOUTS.items()}


def _surviving_profiles_with_landed(spark: SparkSession, root: str, anew: bool = False) -> DataFrame:
    """Profiles of the reports that survive de-duplication of the loaded tables and the landed releases."""
    inputs = _inputs(spark, root, *DEDUP_INPUTS, "archive_lines")
    found = None if anew else published.current(spark, published_tables(spark, root), "surviving_profiles_with_landed", inputs)
    if found is not None:
        return found
    tables = ingest.extend_report_tables(_dedup_tables(spark, root), _landed_tables(spark, root, anew))
    return _deduplicated(spark, root, "surviving_profiles_with_landed", tables, inputs)


# ---- cross-era tables -------------------------------------------------------------------------

def all_drug(spark: SparkSession, root: str) -> DataFrame:
    return combine.all_drug(read_table(spark, root, "drug"), read_table(spark, root, "drug_legacy"))


def all_outc(spark: SparkSession, root: str) -> DataFrame:
    return combine.all_outc(read_table(spark, root, "outc"), read_table(spark, root, "outc_legacy"))


# ---- profiles ---------------------------------------------------------------------------------

def drug_lists(spark: SparkSession, root: str) -> DataFrame:
    return profiles.drug_lists(read_table(spark, root, "drug"))


def reaction_lists(spark: SparkSession, root: str) -> DataFrame:
    return profiles.reaction_lists(read_table(spark, root, "reac"))


def drug_lists_legacy(spark: SparkSession, root: str) -> DataFrame:
    return profiles.drug_lists_legacy(read_table(spark, root, "drug_legacy"))


def reaction_lists_legacy(spark: SparkSession, root: str) -> DataFrame:
    return profiles.reaction_lists_legacy(read_table(spark, root, "reac_legacy"))


def current_profiles(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "demo", "drug", "reac")
    return profiles.current_profiles(t["demo"], t["drug"], t["reac"])


def legacy_profiles(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "demo_legacy", "drug_legacy", "reac_legacy")
    return profiles.legacy_profiles(t["demo_legacy"], t["drug_legacy"], t["reac_legacy"])


def standardize_legacy_country(spark: SparkSession, root: str) -> DataFrame:
    return profiles.standardize_legacy_country(read_table(spark, root, "demo_legacy"),
                                               read_table(spark, root, "country_code"))


def unmatched_country_names(spark: SparkSession, root: str) -> DataFrame:
    return profiles.unmatched_country_names(read_table(spark, root, "demo_legacy"),
                                            read_table(spark, root, "country_code"))


def merged_profiles(spark: SparkSession, root: str) -> DataFrame:
    return profiles.merged_profiles(_dedup_tables(spark, root))


# ---- imputation -------------------------------------------------------------------------------

def imputation_donors(spark: SparkSession, root: str) -> DataFrame:
    return impute.imputation_donors(merged_profiles(spark, root))


def _stored_merged_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The merged profiles stored once: a fill reads them three times (donors, rows to fill, rows
    passed through), and lazily each read would redo the scans and list shuffles."""
    return materialize(merged_profiles(spark, root))


def impute_event_dt(spark: SparkSession, root: str) -> DataFrame:
    return impute.impute_field(_stored_merged_profiles(spark, root), "event_dt")


def impute_age(spark: SparkSession, root: str) -> DataFrame:
    return impute.impute_field(_stored_merged_profiles(spark, root), "age")


def impute_sex(spark: SparkSession, root: str) -> DataFrame:
    return impute.impute_field(_stored_merged_profiles(spark, root), "sex")


def impute_country(spark: SparkSession, root: str) -> DataFrame:
    return impute.impute_field(_stored_merged_profiles(spark, root), "reporter_country")


def impute_demographics(spark: SparkSession, root: str) -> DataFrame:
    return impute.impute_demographics(_stored_merged_profiles(spark, root))


def impute_until_stable(spark: SparkSession, root: str) -> DataFrame:
    return impute.impute_until_stable(merged_profiles(spark, root))


# ---- survivors --------------------------------------------------------------------------------

def latest_report_per_case(spark: SparkSession, root: str) -> DataFrame:
    return dedup.run(_dedup_tables(spark, root)).latest


def incomplete_cases(spark: SparkSession, root: str) -> DataFrame:
    return dedup.run(_dedup_tables(spark, root)).incomplete


def collapse_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return dedup.run(_dedup_tables(spark, root)).kept


def fingerprint_duplicate_cases(spark: SparkSession, root: str) -> DataFrame:
    return dedup.run(_dedup_tables(spark, root)).dropped


def surviving_profiles(spark: SparkSession, root: str) -> DataFrame:
    return dedup.run(_dedup_tables(spark, root)).surviving_profiles


def deduplicate_cases(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: the unique-case table, published below the shared folder and read back."""
    found = _deduplicated(spark, root, "surviving_profiles", _dedup_tables(spark, root), _inputs(spark, root, *DEDUP_INPUTS))
    return _publish(spark, root, "unique_all_case", survivors.report_keys(found))


def dedup_summary(spark: SparkSession, root: str) -> DataFrame:
    r = dedup.run(_dedup_tables(spark, root))
    return quality.dedup_summary(r.merged, r.imputed, r.latest, r.incomplete, r.dropped, r.unique_cases)


def _survivors(spark: SparkSession, root: str) -> DataFrame:
    return survivors.report_keys(_surviving_profiles(spark, root))


def surviving_drugs(spark: SparkSession, root: str) -> DataFrame:
    return combine.surviving_distinct(read_table(spark, root, "drug"), read_table(spark, root, "drug_legacy"),
                                      list(LAYOUTS["drug"].columns) + ["isr"], _survivors(spark, root))


def surviving_reactions(spark: SparkSession, root: str) -> DataFrame:
    return combine.surviving_distinct(read_table(spark, root, "reac"), read_table(spark, root, "reac_legacy"),
                                      list(LAYOUTS["reac"].columns) + ["isr"], _survivors(spark, root))


def surviving_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return combine.surviving_distinct(read_table(spark, root, "outc"), read_table(spark, root, "outc_legacy"),
                                      list(LAYOUTS["outc"].columns) + ["isr"], _survivors(spark, root))


def drug_reaction_signals(spark: SparkSession, root: str) -> DataFrame:
    """How much more often each reaction is reported with a drug than without it."""
    tables = read_tables(spark, root, "drug", "reac", "drug_legacy", "reac_legacy")
    return signals.drug_reaction_signals(tables, _survivors(spark, root))


def drug_outcome_trends(spark: SparkSession, root: str) -> DataFrame:
    """How many reports had each outcome, for each drug and year."""
    tables = read_tables(spark, root, "drug", "outc", "drug_legacy", "outc_legacy")
    return signals.drug_outcome_trends(tables, _surviving_profiles(spark, root))


def product_reports(spark: SparkSession, root: str) -> DataFrame:
    """How many reports name each licensed application of the product list."""
    return signals.product_reports(load_reference_data(spark, root), read_table(spark, root, "drug"),
                                   read_table(spark, root, "drug_legacy"), _survivors(spark, root))


def probable_duplicate_cases(spark: SparkSession, root: str) -> DataFrame:
    """Surviving cases that agree in all but one field of the fingerprint."""
    return near_cases.probable_duplicate_cases(_surviving_profiles(spark, root))


def standardize_drug_names(spark: SparkSession, root: str) -> DataFrame:
    """The licensed product names and ingredients that each reported drug name contains."""
    reported = combine.cross_era(read_table(spark, root, "drug"), read_table(spark, root, "drug_legacy"), ["drugname"])
    return drug_names.standardize_drug_names(reported, load_reference_data(spark, root))


# ---- data quality -----------------------------------------------------------------------------

def duplicate_report_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_report_rows(read_tables(spark, root, *REPORT_TABLES), list(REPORT_TABLES))


def orphan_child_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_child_rows(read_tables(spark, root, *REPORT_TABLES))


# ---- landed archives --------------------------------------------------------------------------

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archive_lines")


def zip_archive_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the landed zip archives; unreadable archives and members are named in the log."""
    return member_lines(read_table(spark, root, "archive_zips")).drop("encoding")


def member_lines(archive_zips: DataFrame) -> DataFrame:
    """Lines of zip archives, with the encoding of each member."""
    lines, unreadable = zips.read_zips(archive_zips)
    for row in unreadable.toLocalIterator():
        logging.getLogger(__name__).warning("not readable: %s in archive %s", row["member"] or "everything", row["archive"])
    return lines


def archive_members(spark: SparkSession, root: str) -> DataFrame:
    return archives.archive_members(_lines(spark, root))


def missing_product_members(spark: SparkSession, root: str) -> DataFrame:
    return archives.missing_product_members(_lines(spark, root))


def route_members(spark: SparkSession, root: str) -> DataFrame:
    return archives.route_members(_lines(spark, root))


def header_layouts(spark: SparkSession, root: str) -> DataFrame:
    return archives.header_layouts(_lines(spark, root))


def _parser(era: str, entity: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return parse.parse(_lines(spark, root), era, entity)
    job.__name__ = f"parse_{entity}" + ("" if era == CURRENT else "_legacy")
    job.__doc__ = f"Parse {era}-era {entity.upper()} files of the landed archives into the {job.__name__[6:]} layout."
    return job


parse_demo = _parser(CURRENT, "demo")
parse_drug = _parser(CURRENT, "drug")
parse_indi = _parser(CURRENT, "indi")
parse_outc = _parser(CURRENT, "outc")
parse_reac = _parser(CURRENT, "reac")
parse_rpsr = _parser(CURRENT, "rpsr")
parse_ther = _parser(CURRENT, "ther")
parse_demo_legacy = _parser(LEGACY, "demo")
parse_drug_legacy = _parser(LEGACY, "drug")
parse_indi_legacy = _parser(LEGACY, "indi")
parse_outc_legacy = _parser(LEGACY, "outc")
parse_reac_legacy = _parser(LEGACY, "reac")
parse_rpsr_legacy = _parser(LEGACY, "rpsr")
parse_ther_legacy = _parser(LEGACY, "ther")


def load_country_lookup(spark: SparkSession, root: str, published_list: str, further_names: DataFrame) -> DataFrame:
    """The country lookup from the published comma-separated list and further names, published as a table."""
    return _publish(spark, root, "country_code", extend_country_codes(read_country_codes(spark, published_list), further_names))


def parse_products(spark: SparkSession, root: str) -> DataFrame:
    return parse.parse_products(_lines(spark, root))


def product_form_route(spark: SparkSession, root: str) -> DataFrame:
    return parse.product_form_route(parse.parse_products(_lines(spark, root)))


def load_reference_data(spark: SparkSession, root: str) -> DataFrame:
    """The product list of the latest product archive, published after its checks."""
    return _publish(spark, root, "nda", ingest.reference_products(_lines(spark, root), read_table(spark, root, "country_code")))


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    members = ingest.member_table(lines)
    return ingest.ingest_audit(ingest.stage_lines(lines, members), members)


def ingest_releases(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed releases into 14 published tables; return members and rows of each."""
    _landed_tables(spark, root, anew=True)
    place = published_tables(spark, root)
    return ingest.ingest_summary(*(published.current(spark, place, f"landed_{t}") for t in ("members", "ingest_audit")))


def normalized_demo_csv(spark: SparkSession, root: str) -> DataFrame:
    """parse_demo written as headerless comma-separated files per release and read back."""
    lines = _lines(spark, root)
    parsed = ingest.with_release(parse.parse(lines, CURRENT, "demo"), archives.route_members(lines))
    path = f"{published_tables(spark, root)}/normalized_demo_csv/{uuid.uuid4().hex}"
    csvio.write_normalized_csv(parsed, LAYOUTS["demo"], path)
    return csvio.read_normalized_csv(spark, LAYOUTS["demo"], path)


def load_normalized_tables(spark: SparkSession, root: str) -> DataFrame:
    """All 14 tables of the landed releases written as headerless comma-separated files and loaded back."""
    place = f"{published_tables(spark, root)}/normalized_csv"
    folder = f"{place}/{uuid.uuid4().hex}"
    for name, table in _landed_tables(spark, root).items():
        csvio.write_normalized_csv(table, LAYOUTS[name], f"{folder}/{name}")
    published.announce(spark, place, {name: f"{folder}/{name}" for name in LAYOUTS})
    return csvio.as_one_table(csvio.load_normalized_tables(
        spark, {name: t["folder"] for name, t in published.catalog(spark, place).items()}))


def skipped_members(spark: SparkSession, root: str) -> DataFrame:
    """Members of the landed archives that the ingest leaves out, with the reason."""
    return archives.skipped_members(_lines(spark, root))


def releases_to_unique_cases(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed releases, append them to the loaded report tables, de-duplicate everything."""
    found = _surviving_profiles_with_landed(spark, root, anew=True)
    return _publish(spark, root, "unique_all_case_with_landed", survivors.report_keys(found))


def unique_case_changes(spark: SparkSession, root: str) -> DataFrame:
    """What the landed releases change in the unique-case list."""
    return changes.table_changes(_survivors(spark, root), survivors.report_keys(_surviving_profiles_with_landed(spark, root)), "caseid")


def _surviving_landed(spark: SparkSession, root: str, entity: str, renames: dict[str, str]) -> DataFrame:
    landed = _landed_tables(spark, root)
    return combine.surviving_distinct(landed[entity], landed[f"{entity}_legacy"], list(LAYOUTS[entity].columns) + ["isr"],
                                      survivors.report_keys(_surviving_profiles_with_landed(spark, root)), renames)


def surviving_indications(spark: SparkSession, root: str) -> DataFrame:
    """Indications of the landed releases whose report survives de-duplication over all data."""
    return _surviving_landed(spark, root, "indi", {"drug_seq": "indi_drug_seq"})


def surviving_therapies(spark: SparkSession, root: str) -> DataFrame:
    """Therapy periods of the landed releases whose report survives de-duplication over all data."""
    return _surviving_landed(spark, root, "ther", {"drug_seq": "dsg_drug_seq"})


def surviving_report_sources(spark: SparkSession, root: str) -> DataFrame:
    """Report sources of the landed releases whose report survives de-duplication over all data."""
    return _surviving_landed(spark, root, "rpsr", {})


def time_to_onset(spark: SparkSession, root: str) -> DataFrame:
    """How many days after the start of a therapy the event set in, for each drug of the landed releases."""
    return onset.time_to_onset(surviving_therapies(spark, root), _landed_tables(spark, root))


def refresh_report_database(spark: SparkSession, root: str) -> DataFrame:
    """Publish the whole report database, all tables in one step; return the rows of each."""
    lines, place = _lines(spark, root), _out(spark, root, "report_database")
    tables = read_tables(spark, root, *REPORT_TABLES, "country_code")
    products = ingest.reference_products(lines, tables["country_code"])  # fails before anything is published
    made = database.report_tables(tables, _landed_tables(spark, root), products,
                                  survivors.report_keys(_surviving_profiles_with_landed(spark, root)))
    published.publish(spark, place, made)
    return database.row_counts({name: published.current(spark, place, name) for name in made})


# ---- listing pages ----------------------------------------------------------------------------

def page_archive_links(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_archive_links(read_table(spark, root, "release_pages"))


def first_page_link(spark: SparkSession, root: str) -> DataFrame:
    return pages.first_page_link(read_table(spark, root, "release_pages"))


def pending_archives(spark: SparkSession, root: str) -> DataFrame:
    links = pages.page_archive_links(read_table(spark, root, "release_pages"))
    return pages.pending_archives(links, _lines(spark, root).select("archive"))


# ---- streaming ----------------------------------------------------------------------------------

def _line_files(root: str) -> str:
    """The landed line files of ``root`` as a file-stream source pattern (new files are new batches)."""
    return f"{root.rstrip('/')}/archive_lines*.parquet"


def stream_new_releases(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed archive lines into the 14 tables (checkpointed), then summarize per archive."""
    return streaming.stream_new_releases(spark, _line_files(root), _out(spark, root, "stream"),
                                         _out(spark, root, "stream_checkpoint"))


def streaming_unique_cases(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed archive lines and keep the unique-case list current after every batch."""
    return streaming.streaming_unique_cases(spark, _dedup_tables(spark, root), _line_files(root),
                                            _out(spark, root, "stream_cases"),
                                            _out(spark, root, "stream_cases_checkpoint"))
