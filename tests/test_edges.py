"""Edge cases of the text rules, the parsers and survivor selection, on rows built here."""

import pytest
from pyspark.sql import functions as F
from reports import countries, lines_frame, table

from reportfold.functions.text import split_fields
from reportfold.operators import profiles
from reportfold.plans import dedup, ingest
from reportfold.sources import archives, csvio, parse
from reportfold.layouts import LAYOUTS


def test_term_lists_are_sorted_by_code_point_then_upper_cased(spark):
    drug = table(spark, "drug", [dict(primaryid="1", drugname="b"), dict(primaryid="1", drugname="C"),
                                 dict(primaryid="2", drugname="A"), dict(primaryid="2", drugname="A"),
                                 dict(primaryid="3", drugname=None), dict(primaryid=None, drugname="X"),
                                 dict(primaryid="4", drugname="é|x")])
    got = dict(map(tuple, profiles.drug_lists(drug).collect()))
    assert got == {"1": "C|B", "2": "A|A", "3": None, "4": "É|X"}


def test_split_fields_quote_rule(spark):
    cases = {
        'a$"b$c"$d': ["a", "b$c", "d"],
        'a$b$': ["a", "b", ""],
        '$$': ["", "", ""],
        '5" PATCH$L7': ['5" PATCH', "L7"],
        '1$"unclosed$x': ["1", '"unclosed$x'],
        '"x"y"$z': ['x"y', "z"],
        '""$a': ["", "a"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.f for r in df.select("line", split_fields(F.col("line")).alias("f")).collect()}
    assert got == cases


def test_form_and_route(spark):
    df = spark.createDataFrame([("TABLET;ORAL",), ("a;b;c",), (";ORAL",), ("KIT",), (None,)], "dfroute string")
    got = {tuple(r) for r in parse.product_form_route(df).collect()}
    assert got == {("TABLET;ORAL", "TABLET", "ORAL"), ("a;b;c", "a;b", "b;c"), (";ORAL", "", "ORAL"),
                   ("KIT", None, None)}


def test_headers_bind_each_file_by_name(spark):
    lines = lines_frame(spark, {
        ("A.zip", "ascii/demo12q4.txt"): "primaryid$caseid$gndr_cod$age\n11$1$F$40",
        ("A.zip", "ascii/DEMO14Q3.TXT"): "﻿PRIMARYID$caseid$ AGE $sex$extra\n21$2$50$M$x\n22$3",
        ("A.zip", "ascii/demo15q1.txt"): "primaryid$sex$gndr_cod\r\n31$$F\r\n\r\n",
        ("A.zip", "ascii/drug12q4.txt"): 'primaryid$drugname$lot_nbr\n11$5" PATCH$L7',
    })
    demo = {r.primaryid: (r.caseid, r.age, r.sex) for r in parse.parse_current(lines, "demo").collect()}
    assert demo == {"11": ("1", "40", "F"), "21": ("2", "50", "M"), "22": ("3", None, None), "31": (None, None, "F")}
    drug = parse.parse_current(lines, "drug").collect()
    assert [(r.drugname, r.lot_num) for r in drug] == [('5" PATCH', "L7")]


def test_legacy_binds_by_position_and_drops_header_lines(spark):
    lines = lines_frame(spark, {("L.zip", "ASCII/REAC12Q1.TXT"): "ISR$PT\r\n7001$RASH$\r\n7002\r\n",
                                ("L.zip", "ASCII/STAT12Q1.TXT"): "ISR$STAT_COD$\n1$x$"})
    got = sorted(tuple(r)[3:] for r in parse.parse_legacy(lines, "reac").collect())
    assert got == [("7001", "RASH"), ("7002", None)]
    routes = {r.member: r.status for r in archives.route_members(lines).collect()}
    assert routes == {"ASCII/REAC12Q1.TXT": "routed", "ASCII/STAT12Q1.TXT": "skipped"}


def test_extraction_keeps_text_under_a_folders(spark):
    lines = lines_frame(spark, {("Z.zip", m): "x" for m in
                                ("ascii/a.txt", "ASII/b.TXT", "asci/c.txt", "ascii/d.pdf", "doc/e.txt")})
    kept = {r.member for r in archives.archive_members(lines).collect()}
    assert kept == {"ascii/a.txt", "ASII/b.TXT", "asci/c.txt"}


def test_missing_product_members(spark):
    lines = lines_frame(spark, {("p.zip", "products.txt"): "h", ("p.zip", "exclusivity.txt"): "h",
                                ("r.zip", "ascii/DEMO24Q3.TXT"): "h"})
    assert [tuple(r) for r in archives.missing_product_members(lines).collect()] == [("p.zip", "patent.txt")]


def test_normalized_csv_round_trip(spark, scratch):
    # Made-up values with outer spaces, separators, quotes and non-ASCII letters.
    values = [" lead", "trail ", "a,b", 'say "hi"', "x|y$z", "Zürich é", "", None, "cr\rin"]
    rows = [dict(primaryid=str(i), lit_ref=v) for i, v in enumerate(values)]
    df = table(spark, "demo", rows).withColumn("release", F.lit("24Q3"))
    csvio.write_normalized_csv(df, LAYOUTS["demo"], f"{scratch}/csv")
    back = csvio.read_normalized_csv(spark, LAYOUTS["demo"], f"{scratch}/csv")
    # An empty field is a missing value in this format, so '' comes back as NULL; all else is exact.
    want = sorted((r["primaryid"], r["lit_ref"] if r["lit_ref"] != "" else None) for r in rows)
    assert sorted((r.primaryid, r.lit_ref) for r in back.collect()) == want


def test_survivor_order_rules(spark):
    demo = table(spark, "demo", [dict(primaryid="80", caseid="8", fda_dt="2"),
                                 dict(primaryid=None, caseid=None, fda_dt="1"),
                                 dict(primaryid=None, caseid=None, fda_dt="3")])
    legacy = table(spark, "demo_legacy", [dict(isr="1", case="8", fda_dt="1"),
                                          dict(isr="2", case="9", i_f_cod="I", fda_dt="5"),
                                          dict(isr="3", case="9", i_f_cod="F", fda_dt="5"),
                                          dict(isr="4", case=None)])
    empty = {n: table(spark, n, []) for n in ("drug", "reac", "drug_legacy", "reac_legacy")}
    tables = dict(empty, demo=demo, demo_legacy=legacy, country_code=countries(spark, [("X", "XX")]))
    latest = {r.caseid: (r.database, r.isr, r.primaryid) for r in dedup.run(tables).latest.collect()}
    # Case 8: current id '80' ties the legacy '8'+'0', and the legacy era wins the tie.
    assert latest["8"] == ("LAERS", "1", "80")
    # Case 9: equal fda_dt, F beats I.
    assert latest["9"] == ("LAERS", "3", "90")
    # NULL caseid rows form one group: a legacy row with NULL case has a NULL id, which sorts first.
    assert latest[None] == ("LAERS", "4", None)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from reportfold.sources.tables import read_tables

    t = read_tables(spark, f"{data_dir}/odd", "demo", "drug", "reac", "demo_legacy", "drug_legacy", "reac_legacy",
                    "country_code")
    base = {tuple(r) for r in dedup.run(t).unique_cases.collect()}
    shuffled = {k: (v.repartition(7, F.rand(3)) if k != "country_code" else v) for k, v in t.items()}
    assert {tuple(r) for r in dedup.run(shuffled).unique_cases.collect()} == base
    assert len(base) == len({r[0] for r in base})


def test_repeated_demo_rows_change_nothing(spark, data_dir):
    from reportfold.sources.tables import read_tables

    t = read_tables(spark, f"{data_dir}/odd", "demo", "drug", "reac", "demo_legacy", "drug_legacy", "reac_legacy",
                    "country_code")
    base = {tuple(r) for r in dedup.run(t).unique_cases.collect()}
    doubled = dict(t, demo=t["demo"].unionByName(t["demo"]), demo_legacy=t["demo_legacy"].unionByName(t["demo_legacy"]))
    assert {tuple(r) for r in dedup.run(doubled).unique_cases.collect()} == base


def test_ingest_writes_each_table_once_per_rerun(spark, data_dir, scratch):
    from reportfold.sources.tables import read_table

    lines = read_table(spark, f"{data_dir}/odd", "archive_lines")
    first = {tuple(r) for r in ingest.ingest_releases(lines, f"{scratch}/out").collect()}
    second = {tuple(r) for r in ingest.ingest_releases(lines, f"{scratch}/out").collect()}
    assert first == second
    demo = ingest.read_ingested(spark, f"{scratch}/out", "current", "demo")
    assert demo.count() == parse.parse_current(lines, "demo").count()
    ingest.ingest_releases(lines.where("upper(member) not like '%DEMO%'"), f"{scratch}/out")
    assert ingest.read_ingested(spark, f"{scratch}/out", "current", "demo").count() == 0


def test_a_result_stays_readable_when_its_job_runs_again(spark, data_dir):
    from reportfold import jobs

    first = jobs.deduplicate_cases(spark, f"{data_dir}/odd")
    second = jobs.deduplicate_cases(spark, f"{data_dir}/odd")
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))


def test_equal_country_names_are_counted_in_the_error(spark):
    names = spark.createDataFrame([(f"{c}{i}",) for i in range(7) for c in "aA"], "country_name string")
    with pytest.raises(ValueError, match="^7 country names .*: A0, A1, A2, A3, A4$"):
        ingest.check_country_names(names)
