"""Probable duplicates, drug names and onset times against plain Python over the same rows."""

import datetime
import statistics
import unicodedata
from collections import defaultdict
from itertools import combinations

import pytest

from reportfold import jobs
from reportfold.layouts import FINGERPRINT_COLUMNS
from reportfold.operators.drug_names import standardize_drug_names
from reportfold.operators.near_cases import probable_duplicate_cases
from reportfold.operators.onset import time_to_onset


def differing_pairs(rows):
    """All pairs of rows with exactly five equal fields, by comparing each row with each other one."""
    pairs = set()
    for a, b in combinations(sorted((r for r in rows if r["caseid"] is not None), key=lambda r: r["caseid"].encode()), 2):
        differ = [c for c in FINGERPRINT_COLUMNS if a[c] is None or a[c] != b[c]]
        if len(differ) == 1:
            pairs.add((a["caseid"], b["caseid"], differ[0], a[differ[0]], b[differ[0]]))
    return pairs


def test_probable_duplicates_of_small_cases(spark):
    full = ("20240101", "65", "F", "DE", "A|B", "NAUSEA")
    cases = [("1", *full), ("10", *full[:2], "M", *full[3:]), ("2", *full[:2], None, *full[3:]), ("3", *full[:2], None, *full[3:]),
             ("4", "20240101", None, None, *full[3:]), (None, *full), ("5", *full[:4], "A", "B|NAUSEA")]
    profiles = spark.createDataFrame(cases, ", ".join(f"{c} string" for c in ("caseid", *FINGERPRINT_COLUMNS)))
    found = [tuple(r) for r in probable_duplicate_cases(profiles).collect()]
    assert len(found) == len(set(found)) == 6 and set(found) == differing_pairs(profiles.collect())
    assert ("2", "3", "sex", None, None) in found and ("1", "10", "sex", "F", "M") in found


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_probable_duplicates_of_all_cases(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    found = [tuple(r) for r in jobs.probable_duplicate_cases(spark, root).collect()]
    assert len(found) == len(set(found))
    assert set(found) == differing_pairs(jobs.surviving_profiles(spark, root).collect())


def words(name):
    kept = (c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in name.upper())
    return tuple("".join(kept).split())


def within(short, long):
    return any(long[i:i + len(short)] == short for i in range(len(long) - len(short) + 1))


def matches(name, products):
    """product_names and ingredients of a name, by comparing it with each product."""
    own, by_words = words(name), defaultdict(set)
    for trade_name, ingredient in products:
        for product_name in (trade_name, ingredient):
            if product_name is not None and words(product_name) and within(words(product_name), own):
                by_words[words(product_name)] |= {ingredient} - {None}
    kept = [w for w in by_words if not any(w != other and within(w, other) for other in by_words)]
    return sorted(map(" ".join, kept)), sorted(set().union(*(by_words[w] for w in kept)))


def test_drug_names_of_small_lists(spark):
    products = [("Velar", "velarimab"), ("VELAR FORTE", "velarimab; zinc"), ("--", "Zinc"), (None, "zinc"), ("Élan", None), (None, None)]
    names = ["velar-forte 5 mg", "VELAR, then Velar forte", "velarx", "", "zinc / velar", "elan", "élan", "?!", None, "zinc / velar"]
    found = standardize_drug_names(spark.createDataFrame([(n,) for n in names], "drugname string"),
                                   spark.createDataFrame(products, "trade_name string, ingredient string")).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == {n: matches(n, products) for n in names if n is not None}
    assert len(found) == 8 and matches("velar-forte 5 mg", products) == (["VELAR FORTE"], ["velarimab; zinc"])


def test_drug_names_without_products(spark):
    found = standardize_drug_names(spark.createDataFrame([("a",)], "drugname string"),
                                   spark.createDataFrame([], "trade_name string, ingredient string")).collect()
    assert [tuple(r) for r in found] == [("a", [], [])]


def test_drug_names_of_all_reports(spark, data_dir):
    root = f"{data_dir}/odd"
    products = {(r.trade_name, r.ingredient) for r in jobs.load_reference_data(spark, root).collect()}
    names = {r.drugname for r in jobs.all_drug(spark, root).collect()} - {None}
    found = jobs.standardize_drug_names(spark, root).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == {n: matches(n, products) for n in names} and len(found) == len(names)
    assert any(r.product_names for r in found)


def day(text):
    try:
        return datetime.datetime.strptime(text, "%Y%m%d").date() if text and len(text) == 8 and text.isascii() and text.isdigit() else None
    except ValueError:
        return None


def onsets(periods, tables):
    found = defaultdict(list)
    for key, suffix in (("primaryid", ""), ("isr", "_legacy")):
        names, starts, events = defaultdict(set), defaultdict(list), defaultdict(list)
        for r in tables[f"drug{suffix}"].collect():
            if None not in (r[key], r.drug_seq, r.drugname):
                names[r[key], r.drug_seq].add(r.drugname.upper())
        for r in tables[f"demo{suffix}"].collect():
            events[r[key]] += filter(None, [day(r.event_dt)])
        for r in periods.collect():
            if (r.isr is None) == (key == "primaryid") and day(r.start_dt):
                for name in names.get((r[key], r.dsg_drug_seq), ()):
                    starts[r[key], name].append(day(r.start_dt))
        for (report, name), dates in starts.items():
            if events[report] and min(events[report]) >= min(dates):
                found[name].append((min(events[report]) - min(dates)).days)
    return {name: (len(days), statistics.median(days)) for name, days in found.items()}


def test_onset_of_small_reports(spark):
    periods = spark.createDataFrame([("1", None, "1", "20240101"), ("1", None, "2", "20231231"), ("1", None, "1", "20240101"), ("2", None, "1", "20240230"),
                                     ("3", None, "1", "202401"), ("4", None, "1", "20240105"), ("5", None, None, "20240101"), (None, "1", "1", "20240102")],
                                    "primaryid string, isr string, dsg_drug_seq string, start_dt string")
    drugs = [("1", "1", "Abc"), ("1", "2", "ABC"), ("1", "2", None), ("2", "1", "abc"), ("3", "1", "abc"), ("4", "1", "abc"), ("5", None, "abc")]
    events = [("1", "20240110"), ("1", "20240104"), ("1", "2024"), ("2", "20240301"), ("3", "20240301"), ("4", "20240104"), ("5", "20240301")]
    tables = {f"{name}{suffix}": spark.createDataFrame(rows, f"{key} string, {columns}")
              for key, suffix in (("primaryid", ""), ("isr", "_legacy"))
              for name, rows, columns in (("drug", drugs, "drug_seq string, drugname string"), ("demo", events, "event_dt string"))}
    found = {r.drugname: (r.reports, r.median_days) for r in time_to_onset(periods, tables).collect()}
    assert found == {"ABC": (2, 3.0)} == onsets(periods, tables)


def test_onset_of_all_landed_reports(spark, data_dir):
    root = f"{data_dir}/odd"
    tables = {"demo": jobs.parse_demo, "drug": jobs.parse_drug, "demo_legacy": jobs.parse_demo_legacy, "drug_legacy": jobs.parse_drug_legacy}
    expected = onsets(jobs.surviving_therapies(spark, root), {name: job(spark, root) for name, job in tables.items()})
    found = jobs.time_to_onset(spark, root).collect()
    assert {r.drugname: (r.reports, r.median_days) for r in found} == expected and len(found) == len(expected) > 0
