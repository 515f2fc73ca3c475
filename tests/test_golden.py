"""A hand-made set of 15 reports of seven cases in two eras with known survivors.

The reports are made up for the test; they cover text ordering of ids and ages, NULL dates that
win, legacy donors, unmatched country names, NULL drug lists and merges across different cases.
"""

import pytest
from reports import countries, table

from reportfold.operators import impute
from reportfold.plans import dedup


def _current(pid, case, ver, ifc, ev, age, sex, ctry, fda):
    return dict(primaryid=pid, caseid=case, caseversion=ver, i_f_code=ifc, event_dt=ev, age=age, sex=sex,
                reporter_country=ctry, fda_dt=fda)


def _legacy(isr, case, ifc, ev, age, sex, ctry, fda):
    return dict(isr=isr, case=case, i_f_cod=ifc, event_dt=ev, age=age, gndr_cod=sex, reporter_country=ctry,
                fda_dt=fda)


@pytest.fixture(scope="module")
def golden(spark):
    demo = [
        _current("1001", "100", "1", "I", "20130105", "65", "F", "US", "20130110"),
        _current("1002", "100", "2", "F", "20130105", None, "F", "US", "20130210"),
        _current("2001", "200", "1", "I", "20130105", "65", "F", "US", "20130115"),
        _current("3009", "300", "9", "F", "20130301", "9", "M", "GB", "20130401"),
        _current("30010", "300", "10", "F", "20130301", "65", "M", "GB", "20130501"),
        _current("30011", "300", "11", "F", "20130301", None, "M", "GB", "20130601"),
        _current("4001", "400", "1", "F", None, "40", "M", "DE", "20130120"),
        _current("5001", "500", "1", "I", "20130701", "30", "F", "FR", "20130710"),
        _current("5002", "500", "2", "F", None, None, "F", "FR", "20130810"),
        _current("9001", "900", "1", "I", "20130105", "65", "F", "US", "20130901"),
    ]
    drug = [dict(primaryid="1002", drugname="ASPIRIN"), dict(primaryid="1002", drugname="WARFARIN"),
            dict(primaryid="2001", drugname="warfarin"), dict(primaryid="2001", drugname="aspirin"),
            dict(primaryid="3009", drugname="INSULIN"), dict(primaryid="3009", drugname="INSULIN"),
            dict(primaryid="4001", drugname=None)]
    reac = [dict(primaryid="1002", pt="Nausea"), dict(primaryid="2001", pt="NAUSEA"),
            dict(primaryid="3009", pt="Rash"), dict(primaryid="4001", pt="Rash"), dict(primaryid="9001", pt="Nausea")]
    demo_legacy = [
        _legacy("7001", "400", "I", "20120110", "40", "M", "GERMANY", "20120201"),
        _legacy("7002", "600", "I", "20120301", "50", "F", "United States", "20120305"),
        _legacy("7003", "600", "F", "20120301", "50", "F", "ATLANTIS", "20120405"),
        _legacy("7004", "700", "I", "20120501", "20", "M", "JAPAN", None),
        _legacy("7005", "700", "F", "20120501", "20", None, "JAPAN", "20120601"),
    ]
    return {
        "demo": table(spark, "demo", demo), "drug": table(spark, "drug", drug), "reac": table(spark, "reac", reac),
        "demo_legacy": table(spark, "demo_legacy", demo_legacy),
        "drug_legacy": table(spark, "drug_legacy", [dict(isr="7003", drugname="DIGOXIN")]),
        "reac_legacy": table(spark, "reac_legacy", [dict(isr="7003", pt="Syncope")]),
        "country_code": countries(spark, [("Germany", "DE"), ("Japan", "JP"), ("UNITED STATES", "US")]),
    }


def test_unique_cases(golden):
    got = {tuple(r) for r in dedup.run(golden).unique_cases.collect()}
    assert got == {("200", "2001", None), ("300", "3009", None), ("400", "4001", None), ("500", "5002", None),
                   ("600", None, "7003"), ("700", None, "7004"), ("900", "9001", None)}


def test_exactly_five_values_imputed(golden):
    r = dedup.run(golden)
    filled = {(x["primaryid"] if x["isr"] is None else x["isr"], x["imputed_field_name"]):
              x[x["imputed_field_name"]] for x in r.imputed.where("imputed_field_name IS NOT NULL").collect()}
    assert filled == {("1002", "age"): "65", ("30011", "age"): "9", ("4001", "event_dt"): "20120110",
                      ("7003", "reporter_country"): "US", ("7005", "sex"): "M"}


def test_imputation_is_idempotent(golden):
    once = impute.impute_demographics(dedup.run(golden).merged)
    again = impute.impute_demographics(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_dropped_case_names_its_keeper(golden):
    assert [tuple(r) for r in dedup.run(golden).dropped.collect()] == [("100", "200")]


def test_summary_law(golden):
    r = dedup.run(golden)
    assert r.latest.count() - r.dropped.count() == r.unique_cases.count()
