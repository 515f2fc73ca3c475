"""Counts over surviving reports against plain Python over the same rows."""

from collections import Counter, defaultdict

import pytest

from reportfold import jobs


def report(row):
    return ("legacy", row.isr) if row.isr is not None else ("current", row.primaryid)


def values_by_report(rows, column, fold=str):
    found = defaultdict(set)
    for row in rows:
        if row[column] is not None:
            found[report(row)].add(fold(row[column]))
    return found


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def drugs(spark, root):
    return jobs.surviving_drugs(spark, root).select("primaryid", "isr", "drugname", "nda_num").collect()


def test_drug_reaction_signals(spark, root, drugs):
    by_drug = values_by_report(drugs, "drugname", str.upper)
    by_term = values_by_report(jobs.surviving_reactions(spark, root).collect(), "pt", str.upper)
    reports = by_drug.keys() & by_term.keys()
    pairs = Counter((d, t) for r in reports for d in by_drug[r] for t in by_term[r])
    with_drug = Counter(d for r in reports for d in by_drug[r])
    with_term = Counter(t for r in reports for t in by_term[r])
    expected = {}
    for (d, t), n in pairs.items():
        without = with_term[t] - n
        ratio = (n / with_drug[d]) / (without / (len(reports) - with_drug[d])) if without else None
        expected[d, t] = (n, with_drug[d], with_term[t], len(reports), ratio)
    found = jobs.drug_reaction_signals(spark, root).collect()
    assert {(r.drugname, r.pt): tuple(r)[2:] for r in found} == expected and len(found) == len(expected) > 0


def test_drug_outcome_trends(spark, root, drugs):
    by_drug = values_by_report(drugs, "drugname", str.upper)
    outcomes = values_by_report(jobs.surviving_outcomes(spark, root).collect(), "outc_cod")
    years = defaultdict(set)
    for row in jobs.surviving_profiles(spark, root).collect():
        year = (row.fda_dt or "")[:4]
        years[report(row)].add(int(year) if len(year) == 4 and all(c in "0123456789" for c in year) else None)
    counts, totals = Counter(), Counter()
    for r, names in by_drug.items():
        for d in names:
            for y in years[r]:
                totals[d, y] += 1
                for o in outcomes.get(r) or {None}:
                    counts[d, y, o] += 1
    found = jobs.drug_outcome_trends(spark, root).collect()
    assert {(r.drugname, r.year, r.outc_cod): (r.reports, r.drug_reports) for r in found} == {k: (n, totals[k[:2]]) for k, n in counts.items()}
    assert len(found) == len(counts) > 0


def test_product_reports(spark, root, drugs):
    reports = defaultdict(set)
    for row in drugs:
        if row.nda_num is not None:
            reports[row.nda_num.lstrip("0")].add(report(row))
    products = {(r.appl_no, r.ingredient) for r in jobs.load_reference_data(spark, root).collect() if r.appl_no is not None}
    found = jobs.product_reports(spark, root).collect()
    assert {(r.appl_no, r.ingredient): r.reports for r in found} == {p: len(reports[p[0].lstrip("0")]) for p in products}
    assert len(found) == len(products) > 0
