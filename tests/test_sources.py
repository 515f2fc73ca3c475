"""Sources: zip archives to lines, the CSV country lookup and the registry-driven CSV load."""

import io
import os
import zipfile

from pyspark.sql import functions as F
from reports import table

from reportfold.layouts import LAYOUTS
from reportfold.sources import archives, csvio, tables, zips


def test_zip_archives_become_lines(spark, scratch):
    # A made-up release archive.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("ascii/DEMO24Q3.TXT", "primaryid$caseid\n1$10\r\n2$20\n")
        zf.writestr("ASCII/STAT24Q3.TXT", "x")
        zf.writestr("doc/notes.txt", "notes")
    folder = os.path.join(scratch, "zips")
    os.makedirs(folder)
    with open(os.path.join(folder, "UCM1.zip"), "wb") as fh:
        fh.write(buf.getvalue())
    lines, _ = zips.read_zips(zips.landed_zips(spark, folder))
    got = sorted((r.archive, r.member, r.line_no, r.line) for r in lines.collect())
    assert got == [("UCM1.zip", "ASCII/STAT24Q3.TXT", 1, "x"),
                   ("UCM1.zip", "ascii/DEMO24Q3.TXT", 1, "primaryid$caseid"),
                   ("UCM1.zip", "ascii/DEMO24Q3.TXT", 2, "1$10\r"),
                   ("UCM1.zip", "ascii/DEMO24Q3.TXT", 3, "2$20")]
    kept = {r.member for r in archives.archive_members(lines).collect()}
    assert kept == {"ascii/DEMO24Q3.TXT", "ASCII/STAT24Q3.TXT"}


def test_country_codes_from_csv_keep_na(spark, scratch):
    path = os.path.join(scratch, "countries.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('country_name,country_code\nNamibia,NA\n"Korea, Republic of",KR\nÅland Islands,AX\n')
    std = tables.read_country_codes(spark, path)
    aliases = spark.createDataFrame([("European Union", "??")], "country_name string, country_code string")
    got = {tuple(r) for r in tables.extend_country_codes(std, aliases).collect()}
    assert got == {("Namibia", "NA"), ("Korea, Republic of", "KR"), ("Åland Islands", "AX"), ("European Union", "??")}


def test_normalized_tables_load_by_registry(spark, scratch):
    demo = table(spark, "demo", [dict(primaryid="1", caseid="2", sex="F")]).withColumn("release", F.lit("24Q3"))
    outc = table(spark, "outc_legacy", [dict(isr="7001", outc_cod="DE")]).withColumn("release", F.lit("12Q3"))
    csvio.write_normalized_csv(demo, LAYOUTS["demo"], f"{scratch}/norm/demo")
    csvio.write_normalized_csv(outc, LAYOUTS["outc_legacy"], f"{scratch}/norm/outc_legacy")
    loaded = csvio.load_normalized_tables(spark, {name: f"{scratch}/norm/{name}" for name in ("demo", "outc_legacy")})
    assert set(loaded) == {"demo", "outc_legacy"}
    assert [tuple(r) for r in loaded["outc_legacy"].collect()] == [("12Q3", "7001", "DE")]


def test_data_folders_with_equal_last_names_have_their_own_results(spark):
    from reportfold import jobs

    assert jobs._out(spark, "/a/data", "stream") != jobs._out(spark, "/b/data", "stream")
    assert jobs._out(spark, "/a/data/", "stream") == jobs._out(spark, "/a/data", "stream")


def test_lines_of_landed_zips(spark, data_dir):
    from reportfold import jobs

    root = f"{data_dir}/sf0.001"
    got = jobs.zip_archive_lines(spark, root)
    lines = spark.read.parquet(f"{root}/archive_lines.parquet").select(*got.columns)
    members = jobs.archive_members(spark, root).select("archive", "member").distinct()
    expected = lines.join(members, ["archive", "member"], "left_semi").select(*got.columns).distinct()
    assert got.count() == expected.count() > 0 and got.exceptAll(expected).isEmpty()


def test_damaged_members_and_other_encodings(spark):
    # Made-up archives: one with a damaged member and one in another encoding, one that is no zip file.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("ascii/DEMO24Q3.TXT", "Åland\n\ufeffSão Tomé\r\n")
        zf.writestr("ascii/DRUG24Q3.TXT", "café\n\nnaïve".encode("latin-1"))
        zf.writestr("ascii/REAC24Q3.TXT", "".join(f"{i * i}$" for i in range(1000)))
        zf.writestr("ascii/OUTC24Q3.TXT", "")
    content = bytearray(buf.getvalue())
    damaged = content.index(b"ascii/REAC24Q3.TXT") + 200
    content[damaged:damaged + 20] = b"\0" * 20
    table = spark.createDataFrame([("a.zip", content, None), ("bad.zip", bytearray(b"no zip"), None), ("none.zip", None, None)],
                                  "archive string, content binary, landed_at timestamp")
    lines, unreadable = zips.read_zips(table)
    assert {tuple(r) for r in unreadable.collect()} == {("a.zip", "ascii/REAC24Q3.TXT"), ("bad.zip", None), ("none.zip", None)}
    assert sorted(tuple(r) for r in lines.select("member", "line_no", "line", "encoding").collect()) == [
        ("ascii/DEMO24Q3.TXT", 1, "Åland", "UTF-8"), ("ascii/DEMO24Q3.TXT", 2, "\ufeffSão Tomé\r", "UTF-8"),
        ("ascii/DRUG24Q3.TXT", 1, "café", "ISO-8859-1"), ("ascii/DRUG24Q3.TXT", 2, "", "ISO-8859-1"),
        ("ascii/DRUG24Q3.TXT", 3, "naïve", "ISO-8859-1")]


def test_a_rule_changes_values_before_they_are_stored(spark, data_dir):
    from reportfold import jobs

    root = f"{data_dir}/odd"
    keys = ["archive", "member", "line_no"]
    found = {tuple(r) for r in jobs.ingest_with_cleaning_rules(spark, root).collect()}
    expected = {(era, *(r[k] for k in keys), " ".join((r.drugname or "").split()).upper() or None)
                for era, job in (("current", jobs.parse_drug), ("legacy", jobs.parse_drug_legacy)) for r in job(spark, root).collect()}
    assert found == expected
